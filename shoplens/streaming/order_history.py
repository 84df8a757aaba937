"""Every order's full status history, and the state of all orders at any past moment.

The history is a log of the feed's rows, one partition per batch.  A batch only adds its own rows, however late they are, and
applying it again replaces its partition, so the work per batch doesn't grow with the history.  When a state was
valid follows from the order's next change; it is worked out when the history is read, so a late row finds its place by itself.
A look at one moment reads only rows up to it and needs no intervals.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.orders import FEED_COLUMNS, current_orders, status_rank
from ..sources.tables import SCHEMAS
from .tables import read_table

STATE_COLUMNS = ["status", "customer_id", "order_date", "total_amount", "traffic_source"]


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``order_id, valid_from, valid_to`` and the order's values in between; ``valid_to`` is NULL for the latest state.

    Rows of one order and moment count once, with the status that comes last in an order's life.  An order has a handful of
    changes, so its window is small.
    """
    life = Window.partitionBy("order_id").orderBy("updated_at", status_rank())
    rows = changes.withColumns({
        "valid_to": F.lead("updated_at").over(life),
        "last": F.lead(F.lit(False), 1, True).over(life),  # the next time can also be NULL because its row has none
    })
    last_of_moment = F.col("last") | ~F.col("valid_to").eqNullSafe(F.col("updated_at"))
    return rows.where(last_of_moment).select("order_id", F.col("updated_at").alias("valid_from"), "valid_to", *STATE_COLUMNS)


class OrderHistory:
    """The history kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Add rows of the order feed; fits ``foreachBatch``.  The same ``batch_id`` again replaces what it added before."""
        stamped = rows.select(*FEED_COLUMNS).distinct().withColumn("batch_id", F.lit(batch_id).cast("long"))
        stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.folder)

    def changes(self) -> DataFrame:
        return read_table(self.spark, self.folder, SCHEMAS["order_feed"] + ", batch_id BIGINT").drop("batch_id")

    def intervals(self) -> DataFrame:
        """Every state of every order with the time in which it was valid."""
        return validity_intervals(self.changes())

    def at(self, moment: datetime) -> DataFrame:
        """All orders as they were known to be at ``moment``, a time without zone like the feed's own."""
        return current_orders(self.changes().where(F.col("updated_at") <= F.lit(moment.isoformat()).cast("timestamp_ntz")))


# Reference SQL (DuckDB).
ORDER_STATUS_HISTORY_SQL = """
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, updated_at
    ORDER BY list_position(['placed', 'shipped', 'delivered', 'cancelled', 'returned'], status) DESC) AS rn
  FROM order_feed)
SELECT order_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to,
  status, customer_id, order_date, total_amount, traffic_source
FROM d WHERE rn = 1
"""
