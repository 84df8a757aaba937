"""Declared column rules for leads, products, campaigns and the order feed.

All rule counts of a table come from one aggregation pass: each rule is a
``count_if`` in a single ``agg``, and the one-row result is unpivoted into one
row per rule.  Row-level checks return the failing rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date
from ..functions.text import is_missing, is_padded, missing_sql, strip_sql, strip_ws
from .leads import CLEANED_LEADS_CTE_SQL, LEAD_COLUMNS, age_out_of_range, numeric_age

# The lead column rules: the 13 columns, the ones that may not be missing, the gender
# codes and the date shape.
REQUIRED_LEAD_COLUMNS = ["location", "country", "date_joined", "lead_source", "is_subscribed"]
GENDER_CODES = ["M", "F", "Other"]
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


class LeadValidationError(ValueError):
    """Raised with every failing rule of a table, not only the first."""


def _unpivot(one_row: DataFrame, ids: list[tuple[str, str]], value: str) -> DataFrame:
    """Turn a one-row aggregate with columns ``c0..cn`` into rows of (column, rule, value)."""
    stack = ", ".join(f"'{c}', '{r}', `c{i}`" for i, (c, r) in enumerate(ids))
    return one_row.selectExpr(f"stack({len(ids)}, {stack}) AS (column, rule, {value})")


def _age(df: DataFrame) -> Column:
    return numeric_age("age") if dict(df.dtypes)["age"] == "string" else F.col("age").cast("double")


def lead_rule_counts(df: DataFrame) -> DataFrame:
    """``column, rule, failures`` for every lead column rule, zero counts included."""
    present = set(df.columns)
    ids: list[tuple[str, str]] = []
    aggs: list[Column] = []

    def add(column: str, rule: str, expr: Column) -> None:
        ids.append((column, rule))
        aggs.append(expr.cast("long").alias(f"c{len(aggs)}"))

    for c in LEAD_COLUMNS:
        add(c, "present", F.lit(0 if c in present else 1))
    for c in REQUIRED_LEAD_COLUMNS:
        if c in present:
            add(c, "not_null", F.count_if(is_missing(c)))
    if "email_address" in present:
        e = F.col("email_address")
        add("email_address", "contains_at", F.count_if(~is_missing(e) & ~e.contains("@")))
    if "age" in present:
        age = _age(df)
        add("age", "in_range", F.count_if(age_out_of_range(age)))
        add("age", "whole", F.count_if(age != F.floor(age)))
    if "gender" in present:
        g = F.col("gender")
        add("gender", "in_set", F.count_if(~is_missing(g) & ~g.isin(GENDER_CODES)))
    if "date_joined" in present:
        d = F.col("date_joined")
        add("date_joined", "date_shape", F.count_if(~is_missing(d) & ~d.rlike(DATE_SHAPE)))
    return _unpivot(df.agg(*aggs), ids, "failures")


def validate_leads(df: DataFrame) -> DataFrame:
    """Return ``df`` when every lead rule passes, else raise one error listing all failures."""
    counts = lead_rule_counts(df).where(F.col("failures") > 0).collect()
    if counts:
        listed = "; ".join(f"{r['column']} {r['rule']}: {r['failures']}" for r in counts)
        raise LeadValidationError(f"lead table breaks {len(counts)} rules: {listed}")
    return df


validate_customers = validate_leads
"""The lead-table check under the name used for the raw marketing customer file."""


def check_lead_columns(df: DataFrame) -> DataFrame:
    """``column, present, type_ok`` for each of the 13 lead columns.

    Text columns must be strings; ``age`` must be numeric with whole values, which
    is the only rule that reads values (one aggregate, only when age is numeric).
    """
    types = dict(df.dtypes)
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    cols = []
    for i, c in enumerate(LEAD_COLUMNS):
        if c not in types:
            ok = F.lit(False)
        elif c == "age":
            if types[c] in numeric or types[c].startswith("decimal"):
                a = F.col("age").cast("double")
                ok = F.count_if(a != F.floor(a)) == 0
            else:
                ok = F.lit(False)
        else:
            ok = F.lit(types[c] == "string")
        cols.append(F.struct(F.lit(c).alias("column"), F.lit(c in types).alias("present"), ok.alias("type_ok")))
    return df.agg(F.array(*cols).alias("checks")).select(F.inline("checks"))


def check_required_fields(df: DataFrame) -> DataFrame:
    """``column, missing`` for each required lead column present in ``df``."""
    cols = [c for c in REQUIRED_LEAD_COLUMNS if c in df.columns]
    aggs = [F.count_if(is_missing(c)).cast("long").alias(f"c{i}") for i, c in enumerate(cols)]
    return _unpivot(df.agg(*aggs), [(c, "not_null") for c in cols], "missing").select("column", "missing")


def _failing_rows(df: DataFrame, col: str, fails: Column) -> DataFrame:
    return df.where(fails).select("source_file", "line_no", F.col(col).alias("value"))


def check_email_contains_at(df: DataFrame) -> DataFrame:
    """Lead rows whose email is present but has no '@' (white space alone fails)."""
    e = F.col("email_address")
    return _failing_rows(df, "email_address", ~is_missing(e) & ~e.contains("@"))


def check_age_range(df: DataFrame) -> DataFrame:
    """Lead rows whose numeric age lies outside [0, 120]."""
    return _failing_rows(df, "age", age_out_of_range(_age(df)))


def check_gender_values(df: DataFrame) -> DataFrame:
    """Lead rows whose gender is present but not an allowed code."""
    g = F.col("gender")
    return _failing_rows(df, "gender", ~is_missing(g) & ~g.isin(GENDER_CODES))


def check_date_shape(df: DataFrame) -> DataFrame:
    """Lead rows whose join date is present but not shaped YYYY-MM-DD."""
    d = F.col("date_joined")
    return _failing_rows(df, "date_joined", ~is_missing(d) & ~d.rlike(DATE_SHAPE))


def validate_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``product_id, rule`` for each catalogue rule a product breaks."""
    known = categories.select("category_id").distinct().withColumn("known", F.lit(True))
    p = products.join(known, "category_id", "left")
    rules = F.array(
        F.when(F.col("known").isNull(), F.lit("unknown_category")),
        F.when(F.col("cost").isNull(), F.lit("cost_missing")),
        F.when(F.col("cost") > F.col("base_price"), F.lit("cost_above_price")),
        F.when(is_padded("name"), F.lit("name_padded")),
    )
    return p.select("product_id", F.explode(F.array_compact(rules)).alias("rule"))


def campaign_anomalies(campaigns: DataFrame) -> DataFrame:
    """``campaign_id, rule`` for each consistency rule a campaign breaks."""
    c = F.col
    rules = F.array(
        F.when(c("impressions") < 0, F.lit("negative_impressions")),
        F.when(c("clicks") > c("impressions"), F.lit("clicks_above_impressions")),
        F.when(c("conversions") > c("clicks"), F.lit("conversions_above_clicks")),
        F.when(c("spend") > c("budget"), F.lit("spend_above_budget")),
        F.when(c("spend").isNull(), F.lit("spend_missing")),
        F.when(c("end_date").isNull(), F.lit("end_missing")),
        F.when(c("end_date") < c("start_date"), F.lit("end_before_start")),
    )
    return campaigns.select("campaign_id", F.explode(F.array_compact(rules)).alias("rule"))


def order_feed_reason(order_date: str = "order_date", total: str = "total_amount") -> Column:
    """Why a feed row cannot be loaded (first reason that applies), or NULL."""
    d, t = F.col(order_date), F.col(total)
    return (
        F.when(d.isNull() | (strip_ws(d) == ""), F.lit("missing_date"))
        .when(iso_date(d).isNull(), F.lit("bad_date"))
        .when(t.isNull(), F.lit("missing_total"))
        .when(t < 0, F.lit("negative_total"))
    )


def split_order_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantined rows with ``reason``) of the order feed; repeats kept."""
    tagged = feed.withColumn("reason", order_feed_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def referential_integrity(
    items: DataFrame, feed: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """``check, rows, distinct_keys``: references that point at nothing, per relationship."""

    def dangling(name: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
        keys = parent.select(F.col(parent_key).alias(key)).distinct()
        bad = child.select(key).where(F.col(key).isNotNull()).join(keys, key, "left_anti")
        return bad.agg(
            F.lit(name).alias("check"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("distinct_keys"),
        )

    parts = [
        dangling("item_order", items, "order_id", feed, "order_id"),
        dangling("item_product", items, "product_id", products, "product_id"),
        dangling("item_customer", items, "customer_id", customers, "customer_id"),
        dangling("order_customer", feed, "customer_id", customers, "customer_id"),
        dangling("product_category", products, "category_id", categories, "category_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the validation questions.
_AGE_NUM_SQL = r"CASE WHEN regexp_full_match(age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(age AS DOUBLE) END"


def _lead_rules_sql(table: str, age: str) -> str:
    """Rule counts over ``table`` whose numeric age expression is ``age``."""
    parts = [f"SELECT '{c}' AS \"column\", 'present' AS rule, 0::BIGINT AS failures" for c in LEAD_COLUMNS]
    parts += [
        f"SELECT '{c}', 'not_null', count(*) FILTER (WHERE {missing_sql(c)}) FROM {table}"
        for c in REQUIRED_LEAD_COLUMNS
    ]
    parts += [
        f"SELECT 'email_address', 'contains_at', count(*) FILTER (WHERE NOT {missing_sql('email_address')} "
        f"AND NOT contains(email_address, '@')) FROM {table}",
        f"SELECT 'age', 'in_range', count(*) FILTER (WHERE {age} < 0 OR {age} > 120) FROM {table}",
        f"SELECT 'age', 'whole', count(*) FILTER (WHERE {age} <> floor({age})) FROM {table}",
        f"SELECT 'gender', 'in_set', count(*) FILTER (WHERE NOT {missing_sql('gender')} "
        f"AND gender NOT IN ('M', 'F', 'Other')) FROM {table}",
        f"SELECT 'date_joined', 'date_shape', count(*) FILTER (WHERE NOT {missing_sql('date_joined')} "
        f"AND NOT regexp_full_match(date_joined, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) FROM {table}",
    ]
    return "\nUNION ALL\n".join(parts)


VALIDATE_LEADS_SQL = _lead_rules_sql("leads", _AGE_NUM_SQL)

VALIDATE_CLEANED_LEADS_SQL = "WITH " + CLEANED_LEADS_CTE_SQL + _lead_rules_sql("cleaned", "age")

CHECK_LEAD_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", true AS present, {'false' if c == 'age' else 'true'} AS type_ok "
    f"FROM (SELECT count(*) FROM leads)"
    for c in LEAD_COLUMNS
)

CHECK_REQUIRED_FIELDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {missing_sql(c)}) AS missing FROM leads"
    for c in REQUIRED_LEAD_COLUMNS
)

CHECK_EMAIL_CONTAINS_AT_SQL = f"""
SELECT source_file, line_no, email_address AS value FROM leads
WHERE NOT {missing_sql('email_address')} AND NOT contains(email_address, '@')
"""

CHECK_AGE_RANGE_SQL = f"""
SELECT source_file, line_no, age AS value FROM leads WHERE {_AGE_NUM_SQL} < 0 OR {_AGE_NUM_SQL} > 120
"""

CHECK_GENDER_VALUES_SQL = f"""
SELECT source_file, line_no, gender AS value FROM leads
WHERE NOT {missing_sql('gender')} AND gender NOT IN ('M', 'F', 'Other')
"""

CHECK_DATE_SHAPE_SQL = f"""
SELECT source_file, line_no, date_joined AS value FROM leads
WHERE NOT {missing_sql('date_joined')} AND NOT regexp_full_match(date_joined, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
"""

VALIDATE_PRODUCTS_SQL = f"""
SELECT product_id, 'unknown_category' AS rule FROM products
WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT product_id, 'cost_missing' FROM products WHERE cost IS NULL
UNION ALL SELECT product_id, 'cost_above_price' FROM products WHERE cost > base_price
UNION ALL SELECT product_id, 'name_padded' FROM products WHERE name <> {strip_sql('name')}
"""

REFERENTIAL_INTEGRITY_CHECKS_SQL = """
SELECT 'item_order' AS "check", count(*) AS rows, count(DISTINCT order_id) AS distinct_keys FROM order_items
WHERE order_id NOT IN (SELECT order_id FROM order_feed)
UNION ALL
SELECT 'item_product', count(*), count(DISTINCT product_id) FROM order_items
WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'item_customer', count(*), count(DISTINCT customer_id) FROM order_items
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'order_customer', count(*), count(DISTINCT customer_id) FROM order_feed
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'product_category', count(*), count(DISTINCT category_id) FROM products
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
"""

CAMPAIGN_ANOMALIES_SQL = """
SELECT campaign_id, 'negative_impressions' AS rule FROM marketing_campaigns WHERE impressions < 0
UNION ALL SELECT campaign_id, 'clicks_above_impressions' FROM marketing_campaigns WHERE clicks > impressions
UNION ALL SELECT campaign_id, 'conversions_above_clicks' FROM marketing_campaigns WHERE conversions > clicks
UNION ALL SELECT campaign_id, 'spend_above_budget' FROM marketing_campaigns WHERE spend > budget
UNION ALL SELECT campaign_id, 'spend_missing' FROM marketing_campaigns WHERE spend IS NULL
UNION ALL SELECT campaign_id, 'end_missing' FROM marketing_campaigns WHERE end_date IS NULL
UNION ALL SELECT campaign_id, 'end_before_start' FROM marketing_campaigns WHERE end_date < start_date
"""

QUARANTINE_BAD_ORDERS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN order_date IS NULL OR {strip_sql('order_date')} = '' THEN 'missing_date'
    WHEN NOT regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         OR try_strptime(order_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
    WHEN total_amount IS NULL THEN 'missing_total'
    WHEN total_amount < 0 THEN 'negative_total' END AS reason
  FROM order_feed)
WHERE reason IS NOT NULL
"""
