"""Compare all rows of a group with each other, in bounded blocks, however large the group.

A group of up to ``block_rows`` rows is one comparison unit.  A larger one is dealt into
blocks by a hash of the row id, and each pair of blocks becomes a unit of its own, so no
task ever holds more than two blocks and a hot group spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = ["unit", "first_block", "second_block"]


def comparison_units(rows: DataFrame, group: str, row_id: str, block_rows: int) -> DataFrame:
    """Rows with ``unit, first_block, second_block`` and ``block``, partitioned and sorted by unit.

    A unit with ``first_block = second_block`` compares its rows with each other; any
    other unit compares rows of ``first_block`` with rows of ``second_block``.  Every two
    rows of a group meet in exactly one unit.  ``group`` and ``row_id`` are long columns.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    large = sizes.where(F.col("size") > block_rows).select(group, F.ceil(F.col("size") / block_rows).cast("int").alias("blocks"))
    dealt = rows.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), F.col(row_id)), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.withColumn("other", other).select(
        F.col(group).alias("unit"),
        F.least("block", "other").alias("first_block"),
        F.greatest("block", "other").alias("second_block"),
        "block",
        *[c for c in rows.columns if c != group],
    )
    return dealt.repartition(*UNIT).sortWithinPartitions(*UNIT)
