"""The order feed reduced to current orders.

The feed holds one row per status change of an order, some arriving late and
some sent twice.  An order's current version is its row with the greatest
``updated_at``; a tie goes to the status that comes later in the life cycle.

The version is encoded as one BIGINT (microseconds of ``updated_at`` times 8
plus the status rank), and every wanted column is taken with ``max_by`` of that
number.  With fixed-width columns (customer, total, day) the reduction is a
hash aggregate that combines map-side, so each task ships one candidate per
order; text columns (order date text, status, traffic source) are carried only
by the queries that need them.  No sort is needed, and the answer does not
depend on arrival order or batching: versions of one order differ in their
number unless they are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date

# Life-cycle order of order statuses; on equal update times the later one wins.
STATUS_ORDER = ["placed", "shipped", "delivered", "cancelled", "returned"]

# Statuses that take an order's revenue away.
LOST_STATUSES = ["cancelled", "returned"]

FEED_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status", "traffic_source", "updated_at"]

# Columns most order questions need: all fixed width, so the reduction hashes.
ORDER_DAY_COLUMNS = ["customer_id", "total_amount", "day"]

def status_rank(c: str | Column = "status") -> Column:
    """Position of a status in the life cycle (unknown statuses rank first)."""
    c = F.col(c) if isinstance(c, str) else c
    rank = F.lit(0)
    for i, s in enumerate(STATUS_ORDER, start=1):
        rank = F.when(c == s, F.lit(i)).otherwise(rank)
    return rank


def version_key(updated_at: str = "updated_at", status: str = "status") -> Column:
    """Sort key of an order version: later update first, then later status."""
    return F.struct(F.col(updated_at).alias("u"), status_rank(status).alias("r"))


def version_number(updated_at: str = "updated_at", status: str = "status") -> Column:
    """The version key as one BIGINT: microseconds since 1970 of ``updated_at`` * 8 + status rank."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col(updated_at).cast("timestamp_ntz"))
    return micros * F.lit(8) + status_rank(status)


def current_orders(feed: DataFrame, columns: list[str] | None = None, with_versions: bool = False) -> DataFrame:
    """One row per ``order_id``: the requested columns of its latest version.

    ``columns`` defaults to every feed column; ``day`` (the order date when it is a
    valid YYYY-MM-DD date) may be requested too.  ``with_versions`` adds
    ``versions``, the number of distinct rows of the order; rows equal in
    (order_id, status) are copies, so that is the number of distinct statuses.
    """
    wanted = columns if columns is not None else [c for c in feed.columns if c != "order_id"]
    src = feed.withColumn("__version", version_number())
    if "day" in wanted and "day" not in feed.columns:
        src = src.withColumn("day", iso_date("order_date"))
    aggs = [F.max_by(F.col(c), F.col("__version")).alias(c) for c in wanted]
    if with_versions:
        aggs.append(F.count_distinct("status").alias("versions"))
    return src.groupBy("order_id").agg(*aggs)


def orders_with_day(feed: DataFrame, *extra: str) -> DataFrame:
    """Current orders with ``customer_id, total_amount, day`` and any ``extra`` feed columns.

    ``day`` is the order date when it is exactly a valid YYYY-MM-DD date, else NULL.
    """
    return current_orders(feed, ORDER_DAY_COLUMNS + [c for c in extra if c not in ORDER_DAY_COLUMNS])


def period_start(day: str | Column, grain: str) -> Column:
    """First day of the calendar period holding ``day``; weeks start on Monday."""
    grains = {"day", "week", "month", "quarter", "year"}
    if grain not in grains:
        raise ValueError(f"grain must be one of {sorted(grains)}, not {grain!r}")
    d = F.col(day) if isinstance(day, str) else day
    if grain == "day":
        return d
    return F.date_trunc(grain, d).cast("date")


def month_start(day: str | Column = "day") -> Column:
    return period_start(day, "month")


# Reference SQL (DuckDB) for the current order of every order_id and its day; shared by
# the reference SQL of order-based plans (a CTE list: cur, orders).
CURRENT_ORDERS_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY updated_at DESC,
        CASE status WHEN 'placed' THEN 1 WHEN 'shipped' THEN 2 WHEN 'delivered' THEN 3
          WHEN 'cancelled' THEN 4 WHEN 'returned' THEN 5 ELSE 0 END DESC) AS rn
    FROM order_feed)
  WHERE rn = 1),
orders AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day
  FROM cur)
"""
