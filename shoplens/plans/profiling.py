"""Profiling a table: sizes, missing values, distributions and data hygiene.

Each profile is one aggregation pass over the table, however many columns it
covers: per-column measures are expressions inside a single ``agg`` and the
one-row result is unpivoted.  Profiles of distinct values shuffle only the
(column, value) pairs that survive map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.metrics import percent
from ..functions.text import WS_CLASS, WS_SQL, is_blank, strip_sql, strip_ws

# Numeric customer measures that the profile describes.
MEASURE_COLUMNS = ["age", "total_orders", "total_spent", "avg_order_value"]
# Age values that look like placeholders rather than ages.
SUSPECT_AGES = [-1, 0, 150, 999]

_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")
_FIXED_WIDTH = {"bigint": 8, "double": 8, "int": 4, "float": 4, "smallint": 2, "tinyint": 1, "boolean": 1, "date": 4,
                "timestamp": 8, "timestamp_ntz": 8}


def _stack(one_row: DataFrame, labels: list[str], label_col: str, values: list[str]) -> DataFrame:
    """One-row aggregate with columns ``v{i}_{j}`` -> one row per label with ``values``."""
    parts = []
    for i, lab in enumerate(labels):
        parts.append(f"'{lab}'")
        parts.extend(f"`v{i}_{j}`" for j in range(len(values)))
    cols = ", ".join([label_col] + values)
    return one_row.selectExpr(f"stack({len(labels)}, {', '.join(parts)}) AS ({cols})")


def _agg_stack(df: DataFrame, label_col: str, rows: dict[str, list[Column]], values: list[str]) -> DataFrame:
    aggs = [e.alias(f"v{i}_{j}") for i, exprs in enumerate(rows.values()) for j, e in enumerate(exprs)]
    return _stack(df.agg(*aggs), list(rows), label_col, values)


def profile_overview(df: DataFrame) -> DataFrame:
    """rows, columns and columns per type family (numeric, boolean, text, other)."""
    types = [t for _, t in df.dtypes]
    numeric = sum(1 for t in types if t in _NUMERIC or t.startswith("decimal"))
    boolean = sum(1 for t in types if t == "boolean")
    text = sum(1 for t in types if t == "string")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(types)).cast("long").alias("columns"),
        F.lit(numeric).cast("long").alias("numeric_columns"),
        F.lit(boolean).cast("long").alias("boolean_columns"),
        F.lit(text).cast("long").alias("text_columns"),
        F.lit(len(types) - numeric - boolean - text).cast("long").alias("other_columns"),
    )


def profile_size(df: DataFrame) -> DataFrame:
    """Per column: non-NULL values and payload bytes (UTF-8 bytes for text, fixed width otherwise)."""
    rows = {}
    for c, t in df.dtypes:
        n = F.count(F.col(f"`{c}`"))
        if t == "string":
            b = F.coalesce(F.sum(F.octet_length(F.col(f"`{c}`"))), F.lit(0))
        else:
            b = n * F.lit(_FIXED_WIDTH.get(t, 8))
        rows[c] = [n.cast("long"), b.cast("long")]
    return _agg_stack(df, "column", rows, ["non_null", "bytes"])


def duplicate_keys(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """One row: repeated key values and the surplus rows they cause (NULL keys left out)."""
    no_nulls = F.lit(True)
    for k in keys:
        no_nulls = no_nulls & F.col(k).isNotNull()
    present = df.select(*keys).where(no_nulls)
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.lit(label).alias("key_columns"),
        F.count_if(F.col("n") > 1).cast("long").alias("duplicated_keys"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("surplus_rows"),
    )


def profile_duplicates(customers: DataFrame, items: DataFrame) -> DataFrame:
    return (
        duplicate_keys(customers, ["customer_id"], "customers.customer_id")
        .unionByName(duplicate_keys(customers, ["email"], "customers.email"))
        .unionByName(duplicate_keys(items, ["order_id", "line_no"], "order_items.order_id,line_no"))
    )


def profile_missing(df: DataFrame) -> DataFrame:
    """Per column: rows that are NULL (or empty text) and their percentage of all rows."""
    rows = {}
    total = F.count(F.lit(1))
    for c, t in df.dtypes:
        col = F.col(f"`{c}`")
        miss = F.count_if(col.isNull() | (col == "")) if t == "string" else F.count_if(col.isNull())
        rows[c] = [miss.cast("long"), percent(miss, total)]
    return _agg_stack(df, "column", rows, ["missing", "pct"])


def profile_numeric(df: DataFrame, cols: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Per measure column: non-NULL count, mean, min and max as DOUBLE."""
    rows = {
        c: [
            F.count(c).cast("long"),
            F.avg(F.col(c).cast("double")),
            F.min(F.col(c)).cast("double"),
            F.max(F.col(c)).cast("double"),
        ]
        for c in cols
    }
    return _agg_stack(df, "column", rows, ["count", "mean", "min", "max"])


def profile_suspect_ages(df: DataFrame, values: list[int] = SUSPECT_AGES, col: str = "age") -> DataFrame:
    """Rows holding each suspect value, zero counts included."""
    aggs = [F.count_if(F.col(col) == v).cast("long").alias(f"n{i}") for i, v in enumerate(values)]
    stack = ", ".join(f"CAST({v} AS BIGINT), n{i}" for i, v in enumerate(values))
    return df.agg(*aggs).selectExpr(f"stack({len(values)}, {stack}) AS (value, rows)")


def share_conditions() -> dict[str, Column]:
    """Profiling conditions over the customer table: name and predicate."""
    return {
        "zero_orders": F.col("total_orders") == 0,
        "zero_spent": F.col("total_spent") == 0,
        "zero_avg_order_value": F.col("avg_order_value") == 0,
        "negative_age": F.col("age") < 0,
        "age_25_to_45": F.col("age").between(25, 45),
    }


def profile_shares(df: DataFrame, conditions: dict[str, Column] | None = None) -> DataFrame:
    """Per condition: rows meeting it (NULL meets nothing) and their percentage."""
    conditions = conditions or share_conditions()
    total = F.count(F.lit(1))
    rows = {name: [F.count_if(p).cast("long"), percent(F.count_if(p), total)] for name, p in conditions.items()}
    return _agg_stack(df, "condition", rows, ["rows", "pct"])


def profile_skew(df: DataFrame, cols: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Population skewness per measure column, with direction and strength labels."""
    rows = {}
    for c in cols:
        x = F.col(c).cast("double")
        sk = F.when((F.count(x) > 0) & (F.var_pop(x) > 0), F.skewness(x))
        rows[c] = [sk]
    out = _agg_stack(df, "column", rows, ["skewness"])
    s = F.col("skewness")
    return out.withColumns(
        {
            "direction": F.when(s > 0, "right").when(s < 0, "left").otherwise("none"),
            "strength": F.when(F.abs(s) >= 1, "strong").when(F.abs(s) >= 0.5, "moderate").otherwise("weak"),
        }
    )


def profile_extremes(df: DataFrame, cols: list[str] = MEASURE_COLUMNS, k: int = 5) -> DataFrame:
    """The k highest and k lowest distinct values per column and how many rows hold each.

    Values are counted per (column, value) with map-side aggregation; the top-k
    windows are limited per task before their shuffle (WindowGroupLimit).
    """
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols]))
    ).where(F.col("value").isNotNull())
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    high = counts.withColumn("rank", F.row_number().over(Window.partitionBy("column").orderBy(F.desc("value"))))
    low = counts.withColumn("rank", F.row_number().over(Window.partitionBy("column").orderBy(F.asc("value"))))
    return (
        high.where(F.col("rank") <= k).withColumn("end", F.lit("high"))
        .unionByName(low.where(F.col("rank") <= k).withColumn("end", F.lit("low")))
        .select("column", "end", F.col("rank").cast("long"), "value", "rows")
    )


# Phone layouts, in the order they are tested (first match wins).
PHONE_FORMATS = ["missing", "extension", "parentheses", "international", "local"]


def phone_format(c: str = "phone") -> Column:
    p = F.col(c)
    return (
        F.when(p.isNull() | is_blank(p), F.lit("missing"))
        .when(p.rlike("[xX]"), F.lit("extension"))
        .when(p.contains("("), F.lit("parentheses"))
        .when(p.rlike(f"^{WS_CLASS}*\\+"), F.lit("international"))
        .otherwise(F.lit("local"))
    )


def phone_format_counts(df: DataFrame, col: str = "phone") -> DataFrame:
    """Rows per phone format (first match wins); all five formats returned."""
    fmt = phone_format(col)
    rows = {f: [F.count_if(fmt == f).cast("long")] for f in PHONE_FORMATS}
    return _agg_stack(df, "format", rows, ["rows"])


def email_quality_counts(df: DataFrame, col: str = "email") -> DataFrame:
    e = F.col(col)
    missing = e.isNull() | is_blank(e)
    present = ~missing
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).cast("long").alias("missing"),
        F.count_if(present & ~e.contains("@")).cast("long").alias("without_at"),
        F.count_if(present & (e != F.lower(e))).cast("long").alias("mixed_case"),
        F.count_if(present & (e != strip_ws(e))).cast("long").alias("padded"),
    )


# Date layouts tried on text date columns (see functions.dates.DATE_FORMATS).
CANDIDATE_FORMATS = ["YYYY-MM-DD", "YYYY-M-D", "DD/MM/YYYY", "MM/DD/YYYY", "YYYY/MM/DD"]


def date_string_formats(
    df: DataFrame, cols: tuple[str, ...] = ("signup_date", "last_order_date"), formats: list[str] = CANDIDATE_FORMATS
) -> DataFrame:
    """Per (column, format): values that parse in full as a real date, and non-NULL values."""
    aggs, labels = [], []
    for c in cols:
        for f in formats:
            i = len(labels)
            labels.append((c, f))
            aggs += [F.count(parse_date(c, f)).alias(f"p{i}"), F.count(c).alias(f"n{i}")]
    stack = ", ".join(f"'{c}', '{f}', p{i}, n{i}" for i, (c, f) in enumerate(labels))
    return df.agg(*aggs).selectExpr(f"stack({len(labels)}, {stack}) AS (column, format, parses, non_null)")


def text_hygiene_counts(df: DataFrame) -> DataFrame:
    """Per text column: padded values, and distinct values that differ only by case."""
    text_cols = [c for c, t in df.dtypes if t == "string"]
    rows = {c: [F.count_if(F.col(c) != strip_ws(c)).cast("long")] for c in text_cols}
    padded = _agg_stack(df, "column", rows, ["padded"])
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in text_cols]))
    ).where(F.col("value").isNotNull())
    distinct = pairs.groupBy("column", "value").count().withColumn("lower", F.lower("value"))
    variants = distinct.groupBy("column").agg(
        (F.count(F.lit(1)) - F.count_distinct("lower")).alias("case_variants")
    )
    return padded.join(variants, "column", "left").select(
        "column", "padded", F.coalesce("case_variants", F.lit(0)).cast("long").alias("case_variants")
    )


def consistency_breaches(df: DataFrame) -> DataFrame:
    """Customers breaking 'no orders means no spend, no average, no last date', both ways."""
    o, s, a = F.col("total_orders"), F.col("total_spent"), F.col("avg_order_value")
    last = F.col("last_order_date")
    has_last = last.isNotNull() & (last != "")
    rules = {
        "no_orders_but_spent": (o == 0) & (s != 0),
        "no_orders_but_average": (o == 0) & (a != 0),
        "no_orders_but_last_date": (o == 0) & has_last,
        "spent_nothing_but_orders": (s == 0) & (o > 0),
        "orders_but_no_last_date": (o > 0) & ~has_last,
    }
    return _agg_stack(df, "rule", {r: [F.count_if(p).cast("long")] for r, p in rules.items()}, ["rows"])


def purchaser_segments(df: DataFrame) -> DataFrame:
    """Active purchasers (orders > 0) and non-purchasers with counts, shares and spend."""
    active = F.coalesce(F.col("total_orders") > 0, F.lit(False))
    total = F.count(F.lit(1))
    rows = {
        "active_purchaser": [
            F.count_if(active).cast("long"),
            percent(F.count_if(active), total),
            F.sum(F.when(active, F.col("total_spent"))),
        ],
        "non_purchaser": [
            F.count_if(~active).cast("long"),
            percent(F.count_if(~active), total),
            F.sum(F.when(~active, F.col("total_spent"))),
        ],
    }
    return _agg_stack(df, "segment", rows, ["customers", "pct", "total_spent"])


# Reference SQL (DuckDB) for the customer profile.
_CUSTOMER_COLUMNS = [
    ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
    ("phone", "string"), ("gender", "string"), ("age", "bigint"), ("country", "string"), ("city", "string"),
    ("signup_date", "string"), ("signup_source", "string"), ("segment", "string"), ("total_orders", "bigint"),
    ("total_spent", "double"), ("avg_order_value", "double"), ("last_order_date", "string"),
    ("is_subscribed", "boolean"),
]
_TEXT = [c for c, t in _CUSTOMER_COLUMNS if t == "string"]


def _pct_sql(part: str) -> str:
    return f"CAST(round(CAST(100 * {part} AS DECIMAL(30, 8)) / CAST(count(*) AS DECIMAL(30, 8)), 2) AS DOUBLE)"


PROFILE_OVERVIEW_SQL = """
SELECT count(*) AS rows, 17 AS columns, 5 AS numeric_columns, 1 AS boolean_columns, 11 AS text_columns,
  0 AS other_columns
FROM customers
"""

PROFILE_SIZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS non_null, "
    + (f"coalesce(sum(octet_length(encode({c}))), 0)" if t == "string" else f"count({c}) * {1 if t == 'boolean' else 8}")
    + " AS bytes FROM customers"
    for c, t in _CUSTOMER_COLUMNS
)

PROFILE_DUPLICATES_SQL = """
SELECT 'customers.customer_id' AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicated_keys,
  coalesce(sum(n), 0) - count(*) AS surplus_rows
FROM (SELECT customer_id, count(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
UNION ALL
SELECT 'customers.email', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0) - count(*)
FROM (SELECT email, count(*) AS n FROM customers WHERE email IS NOT NULL GROUP BY email)
UNION ALL
SELECT 'order_items.order_id,line_no', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0) - count(*)
FROM (SELECT order_id, line_no, count(*) AS n FROM order_items
      WHERE order_id IS NOT NULL AND line_no IS NOT NULL GROUP BY order_id, line_no)
"""

PROFILE_MISSING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR {c} = ''" if t == "string" else "")
    + ") AS missing, "
    + _pct_sql(f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR {c} = ''" if t == "string" else "") + ")")
    + " AS pct FROM customers"
    for c, t in _CUSTOMER_COLUMNS
)

PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}::DOUBLE) AS mean, min({c})::DOUBLE AS min, "
    f"max({c})::DOUBLE AS max FROM customers"
    for c in MEASURE_COLUMNS
)

PROFILE_SUSPECT_AGES_SQL = "\nUNION ALL\n".join(
    f"SELECT {v}::BIGINT AS value, count(*) FILTER (WHERE age = {v}) AS rows FROM customers" for v in SUSPECT_AGES
)

_SHARE_SQL = {
    "zero_orders": "total_orders = 0",
    "zero_spent": "total_spent = 0",
    "zero_avg_order_value": "avg_order_value = 0",
    "negative_age": "age < 0",
    "age_25_to_45": "age BETWEEN 25 AND 45",
}

PROFILE_SHARES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS condition, count(*) FILTER (WHERE {p}) AS rows, "
    f"{_pct_sql(f'count(*) FILTER (WHERE {p})')} AS pct FROM customers"
    for n, p in _SHARE_SQL.items()
)

PROFILE_SKEW_SQL = "SELECT \"column\", s AS skewness, CASE WHEN s > 0 THEN 'right' WHEN s < 0 THEN 'left' ELSE 'none' END AS direction, CASE WHEN abs(s) >= 1 THEN 'strong' WHEN abs(s) >= 0.5 THEN 'moderate' ELSE 'weak' END AS strength FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CASE WHEN var_pop({c}::DOUBLE) > 0 THEN "
    f"avg(power({c}::DOUBLE - m, 3)) / power(avg(power({c}::DOUBLE - m, 2)), 1.5) END AS s "
    f"FROM customers, (SELECT avg({c}::DOUBLE) AS m FROM customers)"
    for c in MEASURE_COLUMNS
) + ")"

PROFILE_EXTREMES_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", 'high' AS \"end\", row_number() OVER (ORDER BY v DESC) AS rank, v AS value, n AS rows "
    f"FROM (SELECT {c}::DOUBLE AS v, count(*) AS n FROM customers WHERE {c} IS NOT NULL GROUP BY 1) "
    f"UNION ALL "
    f"SELECT '{c}', 'low', row_number() OVER (ORDER BY v ASC), v, n "
    f"FROM (SELECT {c}::DOUBLE AS v, count(*) AS n FROM customers WHERE {c} IS NOT NULL GROUP BY 1)"
    for c in MEASURE_COLUMNS
) + ") WHERE rank <= 5"

_PHONE_FORMAT_SQL = f"""CASE
  WHEN phone IS NULL OR {strip_sql('phone')} = '' THEN 'missing'
  WHEN regexp_matches(phone, '[xX]') THEN 'extension'
  WHEN contains(phone, '(') THEN 'parentheses'
  WHEN starts_with(ltrim(phone, {WS_SQL}), '+') THEN 'international'
  ELSE 'local' END"""

PHONE_FORMAT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS format, count(*) FILTER (WHERE {_PHONE_FORMAT_SQL} = '{f}') AS rows FROM customers"
    for f in PHONE_FORMATS
)

EMAIL_QUALITY_COUNTS_SQL = f"""
SELECT count(*) AS rows,
  count(*) FILTER (WHERE email IS NULL OR {strip_sql('email')} = '') AS missing,
  count(*) FILTER (WHERE NOT (email IS NULL OR {strip_sql('email')} = '') AND NOT contains(email, '@')) AS without_at,
  count(*) FILTER (WHERE NOT (email IS NULL OR {strip_sql('email')} = '') AND email <> lower(email)) AS mixed_case,
  count(*) FILTER (WHERE NOT (email IS NULL OR {strip_sql('email')} = '') AND email <> {strip_sql('email')}) AS padded
FROM customers
"""

_FORMAT_SQL = {
    "YYYY-MM-DD": ("[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}", "%Y-%m-%d"),
    "YYYY-M-D": ("[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}", "%Y-%m-%d"),
    "DD/MM/YYYY": ("[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}", "%d/%m/%Y"),
    "MM/DD/YYYY": ("[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}", "%m/%d/%Y"),
    "YYYY/MM/DD": ("[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}", "%Y/%m/%d"),
}

DATE_STRING_FORMATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{f}' AS format, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, '{shape}') AND try_strptime({c}, '{fmt}') IS NOT NULL) "
    f"AS parses, count({c}) AS non_null FROM customers".replace("{{", "{").replace("}}", "}")
    for c in ("signup_date", "last_order_date")
    for f, (shape, fmt) in _FORMAT_SQL.items()
)

TEXT_HYGIENE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} <> {strip_sql(c)}) AS padded, "
    f"count(DISTINCT {c}) - count(DISTINCT lower({c})) AS case_variants FROM customers"
    for c in _TEXT
)

CONSISTENCY_BREACHES_SQL = """
SELECT 'no_orders_but_spent' AS rule, count(*) FILTER (WHERE total_orders = 0 AND total_spent <> 0) AS rows
FROM customers
UNION ALL SELECT 'no_orders_but_average', count(*) FILTER (WHERE total_orders = 0 AND avg_order_value <> 0)
FROM customers
UNION ALL SELECT 'no_orders_but_last_date',
  count(*) FILTER (WHERE total_orders = 0 AND last_order_date IS NOT NULL AND last_order_date <> '') FROM customers
UNION ALL SELECT 'spent_nothing_but_orders', count(*) FILTER (WHERE total_spent = 0 AND total_orders > 0)
FROM customers
UNION ALL SELECT 'orders_but_no_last_date',
  count(*) FILTER (WHERE total_orders > 0 AND (last_order_date IS NULL OR last_order_date = '')) FROM customers
"""

PURCHASER_SEGMENTS_SQL = f"""
SELECT 'active_purchaser' AS segment, count(*) FILTER (WHERE total_orders > 0) AS customers,
  {_pct_sql('count(*) FILTER (WHERE total_orders > 0)')} AS pct,
  sum(total_spent) FILTER (WHERE total_orders > 0) AS total_spent
FROM customers
UNION ALL
SELECT 'non_purchaser', count(*) FILTER (WHERE coalesce(total_orders, 0) <= 0),
  {_pct_sql('count(*) FILTER (WHERE coalesce(total_orders, 0) <= 0)')},
  sum(total_spent) FILTER (WHERE coalesce(total_orders, 0) <= 0)
FROM customers
"""
