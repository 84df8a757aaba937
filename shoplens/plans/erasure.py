"""Erase customers who ask for it from every table that names them, and keep the sales figures.

A person may hold several customer records and appear among the leads.  All records that identity resolution
groups with a requested one go, and so do leads with an email or phone of a removed record.  Orders, order lines and ad
clicks stay, without the customer's id, so sums over them don't change.

The new tables are published together, and only if none of them still holds an erased id.  Published tables
are never changed, so delete the input and older versions once nobody reads them any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_sql
from ..session import written
from ..sources.versions import PublishedTables
from .customers import _PHONE_SQL
from .identity import CUSTOMER_IDENTITY_RESOLUTION_SQL, contact_keys, identity_keys, resolve_customer_identities

# Tables whose rows go, and tables that only lose the customer's id.
REMOVED_FROM = ["customers", "leads"]
ANONYMIZED = ["order_feed", "order_items", "campaign_clicks"]


def ids_divisible_by(tables: dict[str, DataFrame], divisor: int = 100) -> DataFrame:
    """``customer_id`` of every customer that any table names and whose id is divisible by ``divisor``."""
    found = None
    for name in ["customers", *ANONYMIZED]:
        ids = tables[name].select("customer_id").where(F.col("customer_id") % divisor == 0)
        found = ids if found is None else found.union(ids)
    return found.distinct()


def erased_ids(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Each requested ``customer_id`` and those of the same person's other records, once."""
    people = written(resolve_customer_identities(customers).select("customer_id", "cluster_id"), "people")
    asked = requests.select("customer_id").where("customer_id is not null")
    clusters = written(people.join(asked, "customer_id", "left_semi").select("cluster_id").distinct(), "erased-people")
    return asked.union(people.join(clusters, "cluster_id", "left_semi").select("customer_id")).distinct()


def without_customers(tables: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """The five tables without the customers in ``erased``, which has each ``customer_id`` once and is stored."""
    customers = tables["customers"]
    removed = customers.join(erased, "customer_id", "left_semi")
    keys = written(identity_keys(removed).select("key").distinct(), "erased-contacts")
    leads = tables["leads"]
    for key in contact_keys("email_address", "phone_number"):
        leads = leads.join(keys, key == keys["key"], "left_anti")
    new = {"customers": customers.join(erased, "customer_id", "left_anti").select(customers.columns), "leads": leads}
    flags = erased.select(F.col("customer_id").alias("__erased"))
    for name in ANONYMIZED:
        table = tables[name]
        kept_id = F.when(F.col("__erased").isNull(), F.col("customer_id"))
        joined = table.join(flags, F.col("customer_id") == F.col("__erased"), "left")
        new[name] = joined.withColumn("customer_id", kept_id).select(table.columns)
    return new


def _sizes(tables: dict[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """Rows, and rows without a customer id, of each table."""
    sizes = {}
    for name, table in tables.items():
        nameless = F.count_if(F.col("customer_id").isNull()) if name in ANONYMIZED else F.lit(0)
        sizes[name] = tuple(table.agg(F.count(F.lit(1)), nameless).first())
    return sizes


def erase_customers(published: PublishedTables, tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Publish ``tables`` without the customers in ``requests``; returns ``table, removed, anonymized, remaining``.

    ``tables`` has all of :data:`REMOVED_FROM` and :data:`ANONYMIZED`.  ``requests`` has ``customer_id``.  Raises ``ValueError`` and
    publishes nothing if a new table still holds an erased id or if sales rows got lost or doubled.  Running it
    again with the same requests on the result changes nothing.
    """
    tables = {name: tables[name] for name in [*REMOVED_FROM, *ANONYMIZED]}
    erased = written(erased_ids(tables["customers"], requests), "erased-customers")
    before = _sizes(tables)
    after = {}

    def check(new: dict[str, DataFrame]) -> None:
        after.update(_sizes(new))
        for name in ["customers", *ANONYMIZED]:
            if not new[name].join(erased, "customer_id", "left_semi").isEmpty():
                raise ValueError(f"{name} still holds the id of an erased customer")
        for name in ANONYMIZED:
            if after[name][0] != before[name][0]:
                raise ValueError(f"{name} had {before[name][0]} rows and would have {after[name][0]}")

    published.publish(without_customers(tables, erased), check)
    report = [(name, before[name][0] - rows, nameless - before[name][1], rows) for name, (rows, nameless) in after.items()]
    return published.spark.createDataFrame(report, "table string, removed bigint, anonymized bigint, remaining bigint")


# Reference SQL (DuckDB), for requests of all ids divisible by 100.
ERASE_CUSTOMER_DATA_SQL = f"""
WITH people AS ({CUSTOMER_IDENTITY_RESOLUTION_SQL}),
gone AS (SELECT * FROM customers WHERE customer_id IN (
  SELECT customer_id FROM people WHERE cluster_id IN (SELECT cluster_id FROM people WHERE customer_id % 100 = 0))),
emails AS (SELECT DISTINCT lower({strip_sql('email')}) AS e FROM gone WHERE contains(email, '@')),
phones AS (SELECT DISTINCT {_PHONE_SQL} AS p FROM gone),
marked AS (
  SELECT 'customers' AS "table", customer_id IN (SELECT customer_id FROM gone) AS removed, false AS anonymized FROM customers
  UNION ALL
  SELECT 'leads', coalesce(lower({strip_sql('email')}) IN (SELECT e FROM emails), false)
    OR coalesce({_PHONE_SQL} IN (SELECT p FROM phones WHERE p IS NOT NULL), false), false
  FROM (SELECT email_address AS email, phone_number AS phone FROM leads)
  UNION ALL
  SELECT t, false, coalesce(customer_id % 100 = 0 OR customer_id IN (SELECT customer_id FROM gone), false) FROM (
    SELECT 'order_feed' AS t, customer_id FROM order_feed
    UNION ALL SELECT 'order_items', customer_id FROM order_items
    UNION ALL SELECT 'campaign_clicks', customer_id FROM campaign_clicks))
SELECT "table", count(*) FILTER (WHERE removed) AS removed, count(*) FILTER (WHERE anonymized) AS anonymized,
  count(*) FILTER (WHERE NOT removed) AS remaining
FROM marked GROUP BY "table"
"""
