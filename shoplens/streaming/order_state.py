"""Current order state and daily net revenue, kept up to date from a stream of feed files.

The order feed lands as files.  A Structured Streaming file source reads them
(the checkpoint records which files each micro-batch took, so a restart neither
skips nor repeats a file) and ``foreachBatch`` merges each batch into two tables:

- the **current orders**, one row per ``order_id`` with its latest version (latest
  ``updated_at``, then later status) and the statuses seen.  Each batch appends the new state of
  the orders it names and leaves all other rows alone; readers take the latest version.  Late
  rows win only when they are newer;
- the **daily deltas**, Parquet partitioned by ``batch_id``: what the batch's orders add
  to each day's figures after the batch, less what they added before.  An order whose day
  or status changes therefore moves between days and between net and lost revenue.
  Daily net revenue is the sum of all deltas per day; revenue deltas are DECIMAL, so the
  sums are exact.

Once the rows appended since the last full copy outnumber it, a batch stores all orders in full again.
By then as many rows were appended as the copy has, so on average a batch writes in proportion to
its own rows.  Rows from before the last but one full copy serve nobody.  The writer deletes
those that it wrote itself, and after a restart leaves the earlier ones to you.

Every batch builds on earlier batches only and overwrites only its own partitions (dynamic partition
overwrite), so replaying a batch after a crash rewrites the same rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import iso_date
from ..operators.orders import LOST_STATUSES, version_key
from ..session import delete_folder
from ..sources.tables import SCHEMAS
from .tables import read_table

STATE_SCHEMA = (
    "order_id BIGINT, customer_id BIGINT, order_date STRING, total_amount DOUBLE, status STRING, "
    "traffic_source STRING, updated_at TIMESTAMP_NTZ, statuses ARRAY<STRING>, day DATE, full BOOLEAN, batch_id BIGINT"
)
DELTA_SCHEMA = "day DATE, orders BIGINT, net_orders BIGINT, net_revenue DECIMAL(38,6), batch_id BIGINT"
_FEED_COLUMNS = ["customer_id", "order_date", "total_amount", "status", "traffic_source", "updated_at"]


def _version() -> Column:
    return F.struct(version_key().alias("k"), *[F.col(c) for c in _FEED_COLUMNS])


def _union(statuses: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(statuses)))


def reduce_versions(rows: DataFrame) -> DataFrame:
    """One row per order: the greatest version among ``rows`` and the union of their statuses.

    Works on raw feed rows and on stored rows (which carry ``statuses``) alike, so merging
    batch by batch gives the same answer as one pass.
    """
    statuses = F.col("statuses") if "statuses" in rows.columns else F.array(F.col("status"))
    return (
        rows.groupBy("order_id")
        .agg(F.max(_version()).alias("v"), _union(statuses).alias("statuses"))
        .select("order_id", *[F.col(f"v.{c}").alias(c) for c in _FEED_COLUMNS], "statuses")
        .withColumn("day", iso_date("order_date"))
    )


def merge_batch(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The orders of both as :func:`reduce_versions` leaves them, and what ``arrived`` changes.

    ``arrived`` tells whether a row of the batch names the order, and ``before`` holds its latest version among the
    stored rows, NULL if it is new.  Orders without an id match none of another batch.
    """
    rows = stored.withColumn("arrived", F.lit(False)).unionByName(arrived.withColumn("arrived", F.lit(True)))
    apart = F.when(F.col("order_id").isNull(), F.col("arrived"))
    return (
        rows.groupBy("order_id", apart.alias("apart"))
        .agg(
            F.max(_version()).alias("v"),
            _union(F.col("statuses")).alias("statuses"),
            F.max("arrived").alias("arrived"),
            F.max(F.when(~F.col("arrived"), _version())).alias("before"),
        )
        .select("order_id", *[F.col(f"v.{c}").alias(c) for c in _FEED_COLUMNS], "statuses", "arrived", "before")
        .withColumn("day", iso_date("order_date"))
    )


def contributions(orders: DataFrame, sign: int) -> DataFrame:
    """Each dated order's part in its day's figures, times ``sign``."""
    kept = ~F.col("status").isin(LOST_STATUSES) & F.col("total_amount").isNotNull()
    return orders.where(F.col("day").isNotNull()).select(
        "day",
        F.lit(sign).cast("long").alias("orders"),
        F.when(kept, F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("net_orders"),
        (F.when(kept, F.col("total_amount")).otherwise(F.lit(0.0)).cast("decimal(38,6)") * F.lit(sign)).alias(
            "net_revenue"
        ),
    )


def daily_from_orders(orders: DataFrame) -> DataFrame:
    """Per day with an order: orders, and count and sum of totals of orders not lost."""
    kept = ~F.col("status").isin(LOST_STATUSES)
    return (
        orders.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(kept, F.col("total_amount"))).alias("net_orders"),
            F.sum(F.when(kept, F.col("total_amount"))).alias("net_revenue"),
        )
    )


def _overwrite_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    """Replace exactly the partitions ``cols`` present in ``df``; other partitions stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def stored_versions(spark: SparkSession, state_path: str, start: int) -> DataFrame:
    """The rows stored since batch ``start``; an order may have several, and :func:`reduce_versions` leaves its latest state."""
    return read_table(spark, state_path, STATE_SCHEMA).where(F.col("batch_id") >= start)


def last_full_batch(spark: SparkSession, state_path: str) -> int:
    """The last batch that stored all orders, told by the names of the table's folders without opening its files."""
    context = spark.sparkContext
    full = context._jvm.org.apache.hadoop.fs.Path(f"{state_path}/batch_id=*/full=true")
    folders = full.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(full) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in folders), default=0)


def read_current_orders(spark: SparkSession, state_path: str) -> DataFrame:
    """The current-orders table: latest version of every order and its number of versions."""
    stored = stored_versions(spark, state_path, last_full_batch(spark, state_path))
    return reduce_versions(stored.drop("day")).select(
        "order_id", *_FEED_COLUMNS, F.size("statuses").cast("long").alias("versions")
    )


def read_daily_revenue(spark: SparkSession, daily_path: str) -> DataFrame:
    """Per day with a current order: orders, and count and sum of totals of orders not lost."""
    sums = (
        read_table(spark, daily_path, DELTA_SCHEMA)
        .groupBy("day")
        .agg(F.sum("orders").alias("orders"), F.sum("net_orders").alias("net_orders"),
             F.sum("net_revenue").alias("net_revenue"))
    )
    return sums.where(F.col("orders") > 0).select(
        "day",
        F.col("orders").cast("long").alias("orders"),
        F.col("net_orders").cast("long").alias("net_orders"),
        F.when(F.col("net_orders") > 0, F.col("net_revenue").cast("double")).alias("net_revenue"),
    )


class OrderStateWriter:
    """``foreachBatch`` function merging one micro-batch into the current orders and daily deltas."""

    def __init__(self, state_path: str, daily_path: str | None = None):
        self.state_path = state_path
        self.daily_path = daily_path
        self.sizes: dict[tuple[int, bool], int] | None = None  # rows of each stored batch, by its id and whether it is full
        self.written: set[int] = set()  # batches that this writer stored

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reduced = reduce_versions(batch).drop("day").persist()
        try:
            # Counted first: it decides what to read, and a batch known to be small is broadcast to the stored rows.
            changes = reduced.count()
            start, full_rows, later_rows = self._stored_rows(spark, batch_id)
            full = later_rows + changes > full_rows
            stored = stored_versions(spark, self.state_path, start).where(F.col("batch_id") < batch_id)
            stored = stored.drop("day", "full", "batch_id")
            if full:
                stored = stored.repartition("order_id")  # dealt out like the batch, whose rows then needn't move again
            else:
                stored = stored.join(reduced.select("order_id"), "order_id", "left_semi")
            merged = merge_batch(stored, reduced)
            try:
                if self.daily_path is not None:
                    # On disk, as a full copy can be far larger than the batch.  Counting fills it, since the deltas read it
                    # twice at once; they come first, since writing to the state makes Spark drop what was read from it.
                    merged.persist(StorageLevel.DISK_ONLY).count()
                    self._write_deltas(merged.where("arrived"), batch_id)
                self._store(merged.drop("arrived", "before"), full, batch_id, start)
            finally:
                merged.unpersist()
        finally:
            reduced.unpersist()

    def _stored_rows(self, spark: SparkSession, batch_id: int) -> tuple[int, int, int]:
        """The last full batch before ``batch_id``, its rows, and how many rows came after it.

        Only a writer's first batch counts what is stored, which takes the files' footers.
        """
        if self.sizes is None:
            counts = read_table(spark, self.state_path, STATE_SCHEMA).groupBy("batch_id", "full").count()
            self.sizes = {(r["batch_id"], r["full"]): r["count"] for r in counts.collect()}
        earlier = {key: rows for key, rows in self.sizes.items() if key[0] < batch_id}
        start = max((stored_id for stored_id, full in earlier if full), default=0)
        later_rows = sum(rows for (stored_id, _), rows in earlier.items() if stored_id > start)
        return start, earlier.get((start, True), 0), later_rows

    def _store(self, orders: DataFrame, full: bool, batch_id: int, start: int) -> None:
        size = Observation()
        stored = orders.observe(size, F.count(F.lit(1)).alias("rows"))
        stored = stored.withColumns({"full": F.lit(full), "batch_id": F.lit(batch_id).cast("long")})
        _overwrite_partitions(stored, self.state_path, ["batch_id", "full"])
        self.sizes[batch_id, full] = size.get["rows"]
        self.written.add(batch_id)
        if full:
            self.sizes = {key: rows for key, rows in self.sizes.items() if key[0] >= start}
            for old in [b for b in self.written if b < start]:
                delete_folder(orders.sparkSession, f"{self.state_path}/batch_id={old}")
                self.written.remove(old)

    def _write_deltas(self, changed: DataFrame, batch_id: int) -> None:
        before = changed.where(F.col("before").isNotNull()).select("before.*").withColumn("day", iso_date("order_date"))
        deltas = (
            contributions(changed, 1)
            .unionByName(contributions(before, -1))
            .groupBy("day")
            .agg(F.sum("orders").alias("orders"), F.sum("net_orders").alias("net_orders"),
                 F.sum("net_revenue").cast("decimal(38,6)").alias("net_revenue"))
            .where((F.col("orders") != 0) | (F.col("net_orders") != 0) | (F.col("net_revenue") != 0))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        _overwrite_partitions(deltas, self.daily_path, ["batch_id"])


def start_order_state_stream(
    spark: SparkSession,
    source_path: str,
    state_path: str,
    checkpoint_path: str,
    daily_path: str | None = None,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging landed feed files into the current orders (and daily revenue table).

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up files as they land.  Restarting with
    the same ``checkpoint_path`` resumes after the last committed batch.
    """
    stream = (
        spark.readStream.schema(SCHEMAS["order_feed"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_path)
    )
    writer = stream.writeStream.foreachBatch(OrderStateWriter(state_path, daily_path)).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_order_state(
    spark: SparkSession,
    source_path: str,
    state_path: str,
    checkpoint_path: str,
    daily_path: str | None = None,
    max_files_per_trigger: int = 1,
) -> None:
    """Process every landed file now and wait until done."""
    query = start_order_state_stream(
        spark, source_path, state_path, checkpoint_path, daily_path, max_files_per_trigger, available_now=True
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
