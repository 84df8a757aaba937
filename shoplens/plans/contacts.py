"""One mailing list from customers and leads, with one row per email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.contact import email_valid, normalize_email
from ..functions.text import norm_label, strip_sql


def marketing_contact_list(customers: DataFrame, leads: DataFrame) -> DataFrame:
    """``email, customer_id, leads, lead_source, subscribed`` per valid normalized email.

    Any opt-out in either table wins over every opt-in.  Both sides are aggregated before they
    meet, so an address that recurs in many files costs one row per task.
    """
    yes = F.col("is_subscribed").cast("int")
    known = (
        customers.select(normalize_email("email").alias("email"), "customer_id", "total_orders", yes.alias("yes"))
        .where(email_valid("email"))
        .groupBy("email")
        .agg(
            F.max(F.struct("total_orders", (-F.col("customer_id")).alias("id"))).alias("top"),
            F.min("yes").alias("customer_yes"),
        )
        .select("email", (-F.col("top.id")).alias("customer_id"), "customer_yes")
    )
    says = norm_label("is_subscribed")
    yes = F.when(says.isin("true", "yes", "1"), 1).when(says.isin("false", "no", "0"), 0)
    place = ["received_at", "source_file", "line_no"]
    landed = (
        leads.select(normalize_email("email_address").alias("email"), *place, "lead_source", yes.alias("yes"))
        .where(email_valid("email"))
        .distinct()
        .groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.min(F.struct(*place, "lead_source")).alias("first"),
            F.min("yes").alias("lead_yes"),
        )
    )
    return known.join(landed, "email", "full").select(
        "email", "customer_id", F.coalesce("leads", F.lit(0)).alias("leads"), F.col("first.lead_source").alias("lead_source"),
        F.least("customer_yes", "lead_yes").cast("boolean").alias("subscribed"),
    )


_VALID = "regexp_full_match(email, '[^@]+@[^@.]+(\\.[^@.]+)+') AND NOT regexp_matches(email, '[\\s\\x{{a0}}\\x{{3000}}]')"

# Reference SQL (DuckDB): all rows of both tables in one list.
MARKETING_CONTACT_LIST_SQL = f"""
WITH c AS (SELECT *, lower({strip_sql('email')}) AS e FROM customers),
l AS (SELECT DISTINCT *, lower({strip_sql('email_address')}) AS e, lower({strip_sql('is_subscribed')}) AS s FROM leads),
every AS (
  SELECT e AS email, is_subscribed AS yes FROM c
  UNION ALL SELECT e, CASE WHEN s IN ('true', 'yes', '1') THEN true WHEN s IN ('false', 'no', '0') THEN false END FROM l)
SELECT email,
  (SELECT customer_id FROM c WHERE c.e = every.email ORDER BY total_orders DESC, customer_id LIMIT 1) AS customer_id,
  (SELECT count(*) FROM l WHERE l.e = every.email) AS leads,
  (SELECT lead_source FROM l WHERE l.e = every.email ORDER BY received_at, source_file, line_no LIMIT 1) AS lead_source,
  bool_and(yes) AS subscribed
FROM every WHERE {_VALID.replace('{{', '{').replace('}}', '}')} GROUP BY email
"""
