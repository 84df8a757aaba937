"""Customer identity resolution: one cluster per person across duplicate CRM records.

Two customers are the same person when their normalized emails are equal (and
look like addresses) or their standardized phones are equal; clusters follow
these links transitively, so A~B by email and B~C by phone puts A, B, C together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.contact import normalize_email, standard_phone
from ..functions.text import strip_sql
from ..operators.components import connected_components
from .customers import _PHONE_SQL


def contact_keys(email: str, phone: str, country_code: str = "91") -> list[Column]:
    """The usable email and the usable phone of a row as keys tagged by kind, each NULL if there is none."""
    address = normalize_email(email)
    usable_email = F.when((address != "") & address.contains("@"), F.concat(F.lit("email:"), address))
    return [usable_email, F.concat(F.lit("phone:"), standard_phone(phone, country_code))]


def identity_keys(customers: DataFrame, country_code: str = "91") -> DataFrame:
    """``customer_id, key``: each usable email and phone of a customer, tagged by kind."""
    keys = F.array_compact(F.array(*contact_keys("email", "phone", country_code)))
    return customers.select("customer_id", F.explode(keys).alias("key"))


def resolve_customer_identities(customers: DataFrame, country_code: str = "91") -> DataFrame:
    """``customer_id, cluster_id, cluster_size`` for every customer (size 1 when unlinked)."""
    comps = connected_components(identity_keys(customers, country_code), node="customer_id", key="key")
    clustered = customers.select("customer_id").join(comps, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id")
    )
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


# Reference SQL (DuckDB): clusters by recursive reachability over shared keys.
CUSTOMER_IDENTITY_RESOLUTION_SQL = f"""
WITH RECURSIVE k AS (
  SELECT customer_id, 'email:' || e AS key FROM (
    SELECT customer_id, lower({strip_sql('email')}) AS e FROM customers)
  WHERE e <> '' AND contains(e, '@')
  UNION ALL
  SELECT customer_id, 'phone:' || p FROM (
    SELECT customer_id, {_PHONE_SQL} AS p FROM customers)
  WHERE p IS NOT NULL),
edges AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM k a JOIN k b USING (key)),
reach(node, other) AS (
  SELECT customer_id, customer_id FROM customers
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other),
cl AS (SELECT node AS customer_id, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM cl
"""
