"""The CRM customer table: deduplication, normalization and order rollups.

The CRM keeps its own order rollup (``total_orders``, ``total_spent``); the order
feed is the source of truth, so rollups are recomputed from current orders and
compared.  Per-customer work aggregates orders first (map-side combined), so a
key account with far more orders than anyone else costs no single hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.contact import email_valid, normalize_email, standard_phone
from ..functions.dates import parse_date_any
from ..functions.text import is_blank, strip_sql
from ..operators.orders import CURRENT_ORDERS_SQL, orders_with_day
from ..operators.ranking import first_per_key, number_rows, restore_input_order

# Placeholder ages the CRM uses for "unknown".
SENTINEL_AGES = [-1, 0, 150, 999]
# Country calling code of the shop's phone numbers (India).
DEFAULT_COUNTRY_CODE = "91"
# Fill value for a missing gender.
DEFAULT_GENDER_FILL = "Unknown"
# Customer columns that hold dates as text.
DATE_COLUMNS = ["signup_date", "last_order_date"]


def best_customer_per_email(customers: DataFrame) -> DataFrame:
    """One customer per lower-cased email: the one with most orders, ties to the lowest id.

    A NULL ``total_orders`` loses; all NULL emails form one group.  Survivors keep
    every column unchanged, their email casing included.
    """
    order = [
        F.col("total_orders").isNull(),
        -F.col("total_orders"),
        F.col("customer_id"),
    ]
    return first_per_key(customers, F.lower("email"), order)


def dedup_customers_by_email(customers: DataFrame) -> DataFrame:
    """:func:`best_customer_per_email` plus ``position``, numbering survivors 1.. by customer_id."""
    return number_rows(best_customer_per_email(customers), [F.asc("customer_id")], "position")


def remove_duplicates(customers: DataFrame) -> DataFrame:
    """Deduplicated customers (see :func:`best_customer_per_email`) back in input order, columns unchanged."""
    return restore_input_order(best_customer_per_email(customers), ["customer_id"])


def parse_signup_dates(customers: DataFrame, cols: list[str] = DATE_COLUMNS) -> DataFrame:
    """Date text columns as DATE under the first layout that parses; others become NULL."""
    return customers.withColumns({c: parse_date_any(c) for c in cols if c in customers.columns})


def standardize_phones(customers: DataFrame, country_code: str = DEFAULT_COUNTRY_CODE) -> DataFrame:
    return customers.withColumn("phone", standard_phone("phone", country_code))


def normalize_emails(customers: DataFrame) -> DataFrame:
    """Adds ``email_normalized`` (trimmed, lower-cased) and ``email_valid``."""
    return customers.withColumn("email_normalized", normalize_email("email")).withColumn(
        "email_valid", email_valid("email_normalized")
    )


def null_sentinel_ages(customers: DataFrame, sentinels: list[int] = SENTINEL_AGES) -> DataFrame:
    """Placeholder ages become NULL; the row stays."""
    return customers.withColumn("age", F.when(~F.col("age").isin(sentinels), F.col("age")))


def impute_missing_gender(customers: DataFrame, fill: str = DEFAULT_GENDER_FILL) -> DataFrame:
    """NULL, empty or white-space gender becomes ``fill``; other values stay as they are."""
    g = F.col("gender")
    return customers.withColumn("gender", F.when(g.isNull() | is_blank(g), F.lit(fill)).otherwise(g))


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Deduplicated customers with normalized email (plus ``email_valid``), phone, age and dates.

    Gender is left as it is; :func:`clean_customers_table` fills it last.
    """
    out = best_customer_per_email(customers)
    out = normalize_emails(out).withColumn("email", F.col("email_normalized")).drop("email_normalized")
    out = standardize_phones(out)
    out = null_sentinel_ages(out)
    return parse_signup_dates(out)


def clean_customers_table(customers: DataFrame) -> DataFrame:
    """Deduplicated, normalized customers with missing gender filled, as the profile recommends."""
    return impute_missing_gender(normalize_customers(customers))


def customer_order_summary(feed: DataFrame) -> DataFrame:
    """Per customer in the feed: order count, spend, mean order, first and last order day."""
    orders = orders_with_day(feed).where(F.col("customer_id").isNotNull())
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_spent"),
        F.avg("total_amount").alias("avg_order_value"),
        F.min("day").alias("first_order_day"),
        F.max("day").alias("last_order_day"),
    )


def customer_summary_reconciliation(customers: DataFrame, feed: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Customers whose stored order count or spend disagrees with the order feed."""
    computed = customer_order_summary(feed).select(
        "customer_id", F.col("total_orders").alias("computed_orders"), F.col("total_spent").alias("computed_spent")
    )
    joined = customers.select(
        "customer_id", F.col("total_orders").alias("stored_orders"), F.col("total_spent").alias("stored_spent")
    ).join(computed, "customer_id", "left")
    joined = joined.withColumns(
        {
            "computed_orders": F.coalesce("computed_orders", F.lit(0)).cast("long"),
            "computed_spent": F.coalesce("computed_spent", F.lit(0.0)),
        }
    )
    differs = (F.col("stored_orders") != F.col("computed_orders")) | (
        F.abs(F.col("stored_spent") - F.col("computed_spent")) > tolerance
    )
    return joined.where(F.coalesce(differs, F.lit(False))).select(
        "customer_id", "stored_orders", "computed_orders", "stored_spent", "computed_spent"
    )


def inactive_customers(customers: DataFrame, feed: DataFrame, cutoff: str = "2024-07-01") -> DataFrame:
    """Customers with no order dated on or after ``cutoff``, with their last order day."""
    last = (
        orders_with_day(feed)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("day").alias("last_order_day"))
    )
    joined = customers.select("customer_id").join(last, "customer_id", "left")
    return joined.where(
        F.col("last_order_day").isNull() | (F.col("last_order_day") < F.lit(cutoff).cast("date"))
    )


_W = "WITH " + CURRENT_ORDERS_SQL

# Reference SQL (DuckDB) for the customer questions.
CUSTOMER_ORDER_SUMMARY_SQL = _W + """
SELECT customer_id, count(*) AS total_orders, coalesce(sum(total_amount), 0) AS total_spent,
  avg(total_amount) AS avg_order_value, min(day) AS first_order_day, max(day) AS last_order_day
FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_SUMMARY_RECONCILIATION_SQL = _W + """
SELECT * FROM (
  SELECT c.customer_id, c.total_orders AS stored_orders,
    (SELECT count(*) FROM orders o WHERE o.customer_id = c.customer_id) AS computed_orders,
    c.total_spent AS stored_spent,
    coalesce((SELECT sum(total_amount) FROM orders o WHERE o.customer_id = c.customer_id), 0) AS computed_spent
  FROM customers c)
WHERE stored_orders <> computed_orders OR abs(stored_spent - computed_spent) > 0.01
"""

INACTIVE_CUSTOMERS_SQL = _W + """
SELECT c.customer_id, (SELECT max(day) FROM orders o WHERE o.customer_id = c.customer_id) AS last_order_day
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.customer_id = c.customer_id AND o.day >= DATE '2024-07-01')
"""

DEDUP_CUSTOMERS_BY_EMAIL_SQL = """
SELECT * EXCLUDE (rn), row_number() OVER (ORDER BY customer_id) AS position FROM (
  SELECT *, row_number() OVER (
    PARTITION BY lower(email) ORDER BY total_orders DESC NULLS LAST, customer_id) AS rn
  FROM customers)
WHERE rn = 1
"""

_DATE_SQL = """coalesce(
  CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
    THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
    THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END,
  CASE WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
    THEN CAST(try_strptime({c}, '%Y/%m/%d') AS DATE) END)"""

PARSE_SIGNUP_DATES_SQL = f"""
SELECT customer_id, {_DATE_SQL.format(c="signup_date")} AS signup_date,
  {_DATE_SQL.format(c="last_order_date")} AS last_order_date
FROM customers
"""

_PHONE_DIGITS_SQL = "regexp_replace(regexp_replace(phone, '[xX].*$', ''), '[^0-9]', '', 'g')"
_PHONE_SQL = f"""(SELECT CASE WHEN length(n) = 10 THEN '+91' || n END FROM (
  SELECT CASE WHEN length(d) = 12 AND starts_with(d, '91') THEN substr(d, 3)
              WHEN length(d) = 11 AND starts_with(d, '0') THEN substr(d, 2) ELSE d END AS n
  FROM (SELECT {_PHONE_DIGITS_SQL} AS d)))"""

STANDARDIZE_PHONES_SQL = f"SELECT customer_id, {_PHONE_SQL} AS phone FROM customers"

_EMAIL_NORM_SQL = f"lower({strip_sql('email')})"

NORMALIZE_EMAILS_SQL = f"""
SELECT customer_id, e AS email_normalized,
  CASE WHEN e IS NULL OR e = '' THEN NULL
       ELSE regexp_full_match(e, '[^@\\s]+@[^@.\\s]+(\\.[^@.\\s]+)+') END AS email_valid
FROM (SELECT customer_id, {_EMAIL_NORM_SQL} AS e FROM customers)
"""

NULL_SENTINEL_AGES_SQL = """
SELECT customer_id, CASE WHEN age IN (-1, 0, 150, 999) THEN NULL ELSE age END AS age FROM customers
"""

IMPUTE_MISSING_GENDER_SQL = f"""
SELECT customer_id, CASE WHEN gender IS NULL OR {strip_sql('gender')} = '' THEN 'Unknown' ELSE gender END
  AS gender
FROM customers
"""

CLEAN_CUSTOMERS_TABLE_SQL = f"""
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY lower(email) ORDER BY total_orders DESC NULLS LAST, customer_id) AS rn
    FROM customers)
  WHERE rn = 1),
n AS (SELECT *, {_EMAIL_NORM_SQL} AS e FROM d)
SELECT customer_id, first_name, last_name, e AS email, {_PHONE_SQL} AS phone,
  CASE WHEN gender IS NULL OR {strip_sql('gender')} = '' THEN 'Unknown' ELSE gender END AS gender,
  CASE WHEN age IN (-1, 0, 150, 999) THEN NULL ELSE age END AS age, country, city,
  {_DATE_SQL.format(c="signup_date")} AS signup_date, signup_source, segment, total_orders, total_spent,
  avg_order_value, {_DATE_SQL.format(c="last_order_date")} AS last_order_date, is_subscribed,
  CASE WHEN e IS NULL OR e = '' THEN NULL
       ELSE regexp_full_match(e, '[^@\\s]+@[^@.\\s]+(\\.[^@.\\s]+)+') END AS email_valid
FROM n
"""
