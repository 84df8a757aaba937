"""Cleaning landed marketing leads.

Lead files land as CSV; each row keeps its ``source_file``, ``line_no`` and the
``received_at`` time of its file, which together give the input order.  The
cleaning job applies these steps in this fixed order, each one skipped when its
column is absent (only ``full_name`` is required):

1. drop rows whose ``full_name`` is missing or only white space;
2. strip Unicode white space from both ends of ``full_name`` and ``location``;
3. make ``age`` a DOUBLE (text that is not a signed decimal becomes NULL);
4. drop rows whose age lies outside [0, 120] (a NULL age stays);
5. drop rows whose email has visible text but no ``@``;
6. keep the first row in input order per exact email (missing emails are one group);
7. drop rows whose ``date_joined`` is not a real year-month-day date.

Deduplicating before the date check is deliberate: the first row of an email
decides, even when its own date later fails and so removes a valid twin.

Deduplication is a top-1-per-key aggregate, not a window, so the large
group of rows without an email never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.contact import decimal_value
from ..functions.dates import ymd_date
from ..functions.text import has_text, missing_sql, norm_label, null_if_missing, strip_sql, strip_ws
from ..operators.ranking import first_per_key

# The 13 text columns of a lead file, in file order.
LEAD_COLUMNS = [
    "full_name", "email_address", "age", "gender", "phone_number", "location", "country",
    "date_joined", "lead_source", "utm_campaign", "utm_medium", "notes", "is_subscribed",
]

# Columns giving the input order of landed lead rows.
INPUT_ORDER = ["received_at", "source_file", "line_no"]

# Plausible ages, both ends included.
AGE_RANGE = (0, 120)

# Columns of the cleaned lead output.
CLEAN_COLUMNS = ["source_file", "line_no"] + LEAD_COLUMNS

# Names of the cleaning steps that drop rows, in their order.
STEPS = ["blank_name", "bad_age", "bad_email", "duplicate_email", "bad_date"]


def _order_cols(df: DataFrame, order: list[str]) -> list[Column]:
    lacking = [c for c in order if c not in df.columns]
    if lacking:
        raise ValueError(f"keeping the first row per key needs the input order; columns {lacking} are absent")
    return [F.col(c) for c in order]


def numeric_age(c: str | Column = "age") -> Column:
    """Age as DOUBLE: text must be a signed decimal; numbers pass through."""
    return decimal_value(c)


def _age_value(df: DataFrame, col: str = "age") -> Column:
    dtype = dict(df.dtypes)[col]
    return numeric_age(col) if dtype == "string" else F.col(col).cast("double")


def drop_blank_names(df: DataFrame, col: str = "full_name") -> DataFrame:
    """Rows whose name is present and has a character that is not white space."""
    return df.where(has_text(col))


def strip_whitespace(df: DataFrame, cols: tuple[str, ...] = ("full_name", "location")) -> DataFrame:
    """Strip Unicode white space from both ends of ``cols``; NULL stays NULL."""
    return df.withColumns({c: strip_ws(c) for c in cols if c in df.columns})


def coerce_age(df: DataFrame, col: str = "age") -> DataFrame:
    """``age`` as DOUBLE; unparseable text becomes NULL and the row stays."""
    return df.withColumn(col, _age_value(df, col))


def age_out_of_range(age: Column, lo: float = AGE_RANGE[0], hi: float = AGE_RANGE[1]) -> Column:
    """True for a numeric age outside [lo, hi]; never NULL."""
    return F.coalesce((age < lo) | (age > hi), F.lit(False))


def filter_age_range(df: DataFrame, col: str = "age", lo: float = AGE_RANGE[0], hi: float = AGE_RANGE[1]) -> DataFrame:
    """Rows whose age is missing or within [lo, hi]; age comes back as DOUBLE."""
    out = coerce_age(df, col)
    return out.where(~age_out_of_range(F.col(col), lo, hi))


def email_lacks_at(c: str | Column = "email_address") -> Column:
    """True when the email has visible text but no '@'; never NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return has_text(c) & ~c.contains("@")


def filter_valid_email(df: DataFrame, col: str = "email_address") -> DataFrame:
    """Drop rows whose email is present, not blank and without '@'."""
    return df.where(~email_lacks_at(col))


def filter_valid_join_date(df: DataFrame, col: str = "date_joined") -> DataFrame:
    """Rows whose join date is a real year-month-day date; the column stays text."""
    return df.where(ymd_date(col).isNotNull())


def dedup_keep_first(df: DataFrame, key: str = "email_address", order: list[str] = INPUT_ORDER) -> DataFrame:
    """First row in the order of the columns ``order`` per exact key value; all missing keys form one group.

    Exact repeats of a kept row are dropped too.  Values are returned unchanged.
    """
    return first_per_key(df, null_if_missing(key), _order_cols(df, order))


def null_missing_text(df: DataFrame, cols: list[str] = LEAD_COLUMNS) -> DataFrame:
    """Missing-value markers in the text columns ``cols`` become NULL."""
    return df.withColumns({c: null_if_missing(c) for c, t in df.dtypes if c in cols and t == "string"})


def clean_leads(df: DataFrame, order: list[str] = INPUT_ORDER) -> DataFrame:
    """All cleaning steps in order; returns ``source_file, line_no`` and the lead columns present.

    With other ``order`` columns than the default, returns all columns but those.
    """
    if "full_name" not in df.columns:
        raise ValueError("lead cleaning needs a full_name column")
    out = null_missing_text(df)
    out = drop_blank_names(out)
    out = strip_whitespace(out)
    if "age" in out.columns:
        out = filter_age_range(out)
    if "email_address" in out.columns:
        out = filter_valid_email(out)
        out = dedup_keep_first(out, order=order)
    if "date_joined" in out.columns:
        out = filter_valid_join_date(out)
    if order != INPUT_ORDER:
        return out.drop(*order)
    return out.select(*[c for c in CLEAN_COLUMNS if c in out.columns])


def observed_clean_leads(df: DataFrame, order: list[str] = INPUT_ORDER) -> tuple[DataFrame, Observation, Observation]:
    """``clean_leads`` with row counts observed on its input and output.

    The counts arrive with the first action on the returned DataFrame (the write),
    so reporting costs no extra scan.
    """
    before, after = Observation("rows_before"), Observation("rows_after")
    counted = df.observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_leads(counted, order).observe(after, F.count(F.lit(1)).alias("rows"))
    return cleaned, before, after


def cleaning_report(df: DataFrame) -> DataFrame:
    """One row: ``rows_before`` (all input rows) and ``rows_after`` (rows the cleaning keeps)."""
    before = df.agg(F.count(F.lit(1)).alias("rows_before"))
    after = clean_leads(df).agg(F.count(F.lit(1)).alias("rows_after"))
    return before.crossJoin(after)


def lead_source_label(c: str | Column = "lead_source") -> Column:
    """lead_source trimmed and lower-cased; 'unknown' when missing or blank."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(has_text(c), norm_label(c)).otherwise(F.lit("unknown"))


def drop_reasons(df: DataFrame) -> DataFrame:
    """Every distinct landed row with ``copies`` and the cleaning step that drops it.

    ``reason`` is one of ``STEPS`` or NULL for a survivor; the extra copies of a
    row that reaches the deduplication step are duplicates of it, so they belong
    to ``duplicate_email`` (counted in ``extra_duplicates``).
    """
    # Rows equal in (source_file, line_no) are copies, so grouping on every column
    # counts them; text group keys keep this a hash aggregate.
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = null_missing_text(rows)
    age = numeric_age("age")
    early = (
        F.when(~has_text("full_name"), F.lit("blank_name"))
        .when(age_out_of_range(age), F.lit("bad_age"))
        .when(email_lacks_at("email_address"), F.lit("bad_email"))
    )
    rows = rows.withColumn("early", early)
    candidates = rows.where(F.col("early").isNull()).select("email_address", *INPUT_ORDER)
    winners = first_per_key(candidates, "email_address", [F.col(c) for c in INPUT_ORDER]).select(
        "source_file", "line_no", F.lit(True).alias("winner")
    )
    marked = rows.join(winners, ["source_file", "line_no"], "left")
    reason = (
        F.when(F.col("early").isNotNull(), F.col("early"))
        .when(F.col("winner").isNull(), F.lit("duplicate_email"))
        .when(ymd_date("date_joined").isNull(), F.lit("bad_date"))
    )
    extra = F.when(F.col("early").isNull() & F.col("winner").isNotNull(), F.col("copies") - 1).otherwise(F.lit(0))
    return marked.withColumn("reason", reason).withColumn("extra_duplicates", extra)


def lead_quality_by_source(df: DataFrame) -> DataFrame:
    """Per lead source: input rows, rows each step removed, and survivors.

    A row dropped before deduplication takes all its copies with it; a row that
    wins its email group counts once for its fate (bad_date or kept) and its
    extra copies count as duplicates.
    """
    needed = ["full_name", "email_address", "age", "date_joined", "lead_source", *INPUT_ORDER]
    r = drop_reasons(df.select(*needed)).withColumn("lead_source", lead_source_label("lead_source"))
    weight = F.when(F.col("extra_duplicates").isNotNull() & F.col("winner").isNotNull(), F.lit(1)).otherwise(
        F.col("copies")
    )
    r = r.withColumn("weight", weight)
    counts = []
    for step in STEPS:
        n = F.sum(F.when(F.col("reason") == step, F.col("weight")).otherwise(0))
        if step == "duplicate_email":
            n = n + F.sum("extra_duplicates")
        counts.append(n.cast("long").alias(step))
    kept = F.sum(F.when(F.col("reason").isNull(), F.col("weight")).otherwise(0)).cast("long").alias("kept")
    return r.groupBy("lead_source").agg(F.sum("copies").cast("long").alias("leads"), *counts, kept)


# Reference SQL (DuckDB) for the lead questions.
_NUM_SQL = r"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST({c} AS DOUBLE) END"
_YMD_SQL = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"
)
_TEXT_NULLED = ", ".join(f"CASE WHEN {missing_sql(c)} THEN NULL ELSE {c} END AS {c}" for c in LEAD_COLUMNS)
_HAS_TEXT = "(NOT {m} AND " + strip_sql("{c}") + " <> '')"


def _has_text_sql(c: str) -> str:
    return _HAS_TEXT.format(m=missing_sql(c), c=c)


DROP_BLANK_NAMES_SQL = f"SELECT * FROM leads WHERE {_has_text_sql('full_name')}"

STRIP_WHITESPACE_SQL = f"""
SELECT * REPLACE ({strip_sql('full_name')} AS full_name, {strip_sql('location')} AS location) FROM leads
"""

COERCE_AGE_SQL = f"SELECT * REPLACE ({_NUM_SQL.format(c='age')} AS age) FROM leads"

FILTER_AGE_RANGE_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({_NUM_SQL.format(c='age')} AS age) FROM leads)
WHERE age IS NULL OR age BETWEEN 0 AND 120
"""

FILTER_VALID_EMAIL_SQL = f"""
SELECT * FROM leads WHERE NOT ({_has_text_sql('email_address')} AND NOT contains(email_address, '@'))
"""

FILTER_VALID_JOIN_DATE_SQL = f"SELECT * FROM leads WHERE {_YMD_SQL.format(c='date_joined')}"

DEDUP_LEADS_KEEP_FIRST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN {missing_sql('email_address')} THEN NULL ELSE email_address END
    ORDER BY received_at, source_file, line_no) AS rn
  FROM leads)
WHERE rn = 1
"""

# The cleaning steps in their order, as a CTE list ending in ``cleaned``.
CLEANED_LEADS_CTE_SQL = f"""
t AS (SELECT source_file, line_no, received_at, {_TEXT_NULLED} FROM leads),
s1 AS (SELECT * FROM t WHERE full_name IS NOT NULL AND {strip_sql('full_name')} <> ''),
s2 AS (SELECT * REPLACE ({strip_sql('full_name')} AS full_name, {strip_sql('location')} AS location,
                         {_NUM_SQL.format(c='age')} AS age) FROM s1),
s3 AS (SELECT * FROM s2 WHERE age IS NULL OR age BETWEEN 0 AND 120),
s4 AS (SELECT * FROM s3
       WHERE NOT (email_address IS NOT NULL AND {strip_sql('email_address')} <> ''
                  AND NOT contains(email_address, '@'))),
s5 AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY email_address
                                      ORDER BY received_at, source_file, line_no) AS rn FROM s4)
       WHERE rn = 1),
cleaned AS (SELECT * EXCLUDE (received_at) FROM s5 WHERE {_YMD_SQL.format(c='date_joined')})
"""

CLEAN_LEADS_FILE_SQL = "WITH " + CLEANED_LEADS_CTE_SQL + "SELECT * FROM cleaned"

LEADS_CLEANING_REPORT_SQL = (
    "WITH " + CLEANED_LEADS_CTE_SQL
    + "SELECT (SELECT count(*) FROM leads) AS rows_before, (SELECT count(*) FROM cleaned) AS rows_after"
)

LEAD_QUALITY_BY_SOURCE_SQL = f"""
WITH t AS (
  SELECT source_file, line_no, received_at, {_TEXT_NULLED},
    row_number() OVER (ORDER BY received_at, source_file, line_no) AS rid
  FROM leads),
e AS (
  SELECT *, CASE
    WHEN full_name IS NULL OR {strip_sql('full_name')} = '' THEN 'blank_name'
    WHEN {_NUM_SQL.format(c='age')} < 0 OR {_NUM_SQL.format(c='age')} > 120 THEN 'bad_age'
    WHEN email_address IS NOT NULL AND {strip_sql('email_address')} <> ''
         AND NOT contains(email_address, '@') THEN 'bad_email' END AS early
  FROM t),
d AS (
  SELECT *, row_number() OVER (PARTITION BY email_address ORDER BY received_at, source_file, line_no, rid) AS rn
  FROM e WHERE early IS NULL),
r AS (
  SELECT lead_source, early AS reason FROM e WHERE early IS NOT NULL
  UNION ALL
  SELECT lead_source, CASE WHEN rn > 1 THEN 'duplicate_email'
                           WHEN NOT {_YMD_SQL.format(c='date_joined')} THEN 'bad_date' END FROM d)
SELECT CASE WHEN lead_source IS NULL OR {strip_sql('lead_source')} = '' THEN 'unknown'
            ELSE lower({strip_sql('lead_source')}) END AS src,
  count(*) AS leads,
  count(*) FILTER (WHERE reason = 'blank_name') AS blank_name,
  count(*) FILTER (WHERE reason = 'bad_age') AS bad_age,
  count(*) FILTER (WHERE reason = 'bad_email') AS bad_email,
  count(*) FILTER (WHERE reason = 'duplicate_email') AS duplicate_email,
  count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
  count(*) FILTER (WHERE reason IS NULL) AS kept
FROM r GROUP BY src
"""
