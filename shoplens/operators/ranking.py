"""Top-1 per key and numbering rows in a total order, without a single hot task.

Both tools avoid the two classic traps of deduplication and ranking at scale:

- A window partitioned by the key sends every row of a key to one task, so a
  hot key (all customers without an email, one key account) becomes one huge
  sort.  :func:`first_per_key` instead takes the minimum of a struct whose first
  fields are the sort key: an aggregate that combines map-side, so each task
  ships at most one candidate per key.
- ``row_number()`` over an unpartitioned window moves the whole table into one
  task.  :func:`number_rows` range-partitions by the order instead, numbers the
  rows inside each range and adds the sizes of all earlier ranges, taken from a
  per-range count whose size is the number of ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def first_per_key(df: DataFrame, key: Column | str, order: list[Column]) -> DataFrame:
    """One row per distinct ``key`` value: the row that sorts first by ``order``.

    ``order`` holds ascending sort expressions (negate or wrap values to sort the
    other way) and must end with columns that tell rows apart; rows that tie on all
    of them are copies and any one of them is returned.  NULL keys form one group.
    Returns the columns of ``df`` unchanged.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    sort = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    packed = F.struct(sort.alias("sort"), *[F.col(f"`{c}`") for c in df.columns])
    best = df.groupBy(key_col.alias("__key")).agg(F.min(packed).alias("__best"))
    return best.select(*[F.col(f"__best.`{c}`").alias(c) for c in df.columns])


def number_rows(
    df: DataFrame,
    order: list[Column],
    name: str = "row_number",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``name``: 1..n over the whole table in ``order`` (which must be a total order).

    The table is range-partitioned on ``order`` (Spark samples the keys to pick
    balanced bounds), sorted within each range, and each row's index inside its
    range comes from ``monotonically_increasing_id``.  A count per range, one row
    per range, gives each range's offset.  Only that small table is broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        # Without a number of ranges, adaptive execution merges them to fit the result's size.
        df.repartitionByRange(*([ranges] if ranges else []), *order)
        .sortWithinPartitions(*order)
        .withColumn("__range", F.spark_partition_id())
        .withColumn("__idx", F.monotonically_increasing_id() - F.shiftleft(F.col("__range").cast("long"), 33))
        # The range bounds come from sampling, and a recomputed upstream shuffle may
        # hand rows over in another order; checkpointing freezes ranges and indexes so
        # the size pass and the numbering pass see the same partitions.
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__range",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "__range")
        .withColumn(name, F.col("__offset") + F.col("__idx") + F.lit(1))
        .drop("__range", "__idx", "__offset")
    )


def restore_input_order(df: DataFrame, order: list[str], drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` sorted by its input-order columns, helper columns removed.

    A global sort: Spark range-partitions on ``order`` and sorts each range, so
    no single task holds the table.
    """
    return df.orderBy(*order).drop(*drop)
