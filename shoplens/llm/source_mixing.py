"""Mix sources to target weights by capped water-filling, in whole and fractional repetitions.

Each source gets a share of the wanted number of words in proportion to its weight, but at
most ``max_epochs`` times its own size.  What the clamped sources cannot take is shared out
again among the others by weight, until no source is above its limit.

A source with a target of 1.4 times its size contributes every document once, and 0.4 of
its words once more.  That fraction takes whole documents in a seeded random order; only
the document at which the target is reached is cut.  So every source meets its target to
the word, and reruns choose the same documents.

The place in that order at which a source's fraction ends is found from word counts per
slice of the order, then inside a single slice.  No task sees a whole source.

Defined results: a null text has size 0 and is taken whole; rows with a null source form a
source of their own; rows with the same key stand at the same place of the order and share
a cut in proportion to their size; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``source, weight``: ``weights`` dealt in turn to the sources by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    chosen = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    return sources.select("source").distinct().withColumn("weight", chosen)


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (with ``source_size`` and ``weight``) and each one's ``target`` number of words.

    Only the level, the words per unit of weight, passes through the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        row = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)).alias("clamped"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if not row["open"]:
            break
        reached = (total - row["clamped"]) / row["open"]
        if reached <= level * (1 + 1e-12):
            break
        level = reached
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def place_in_order(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def mixing_plan(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: DataFrame | None = None,
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """``(sizes, plan)``: the size of every document, and one row per source.

    ``sizes``: ``key, source, size, place``.  ``plan``: ``source, source_size, target, whole``
    (full repetitions), ``end_place`` (documents before this place are taken once more) and
    ``end_share`` (the part taken of the document at that place).  ``weights`` has ``source,
    weight``; without it, sources weigh 5, 2 and 1 in turn.
    """
    sizes = written(
        docs.select(
            F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
            place_in_order(key, seed).alias("place"),
        ),
        "document-sizes",
    )
    slices = written(
        sizes.groupBy("source", F.shiftright("place", 64 - SLICE_BITS).alias("slice")).agg(F.sum("size").alias("size")),
        "slice-sizes",
    )
    sources = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = repeating_weights(sources) if weights is None else weights
    weighted = sources.join(
        weights.select(F.col("source").alias("__source"), "weight"), F.col("source").eqNullSafe(F.col("__source"))
    ).drop("__source")
    total = total_share * (slices.agg(F.sum("size")).first()[0] or 0)
    targets = water_fill(written(weighted, "source-weights"), total, max_epochs)
    targets = targets.withColumn("whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("long"))
    targets = targets.withColumn("extra", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))

    wanted = targets.where("extra > 0").select(F.col("source").alias("__source"), "extra")
    same = F.col("source").eqNullSafe(F.col("__source"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("slice")) - F.col("size")
    crossed = (
        slices.withColumn("before", before)
        .join(wanted, same)
        .where("before < extra and before + size >= extra")
        .select("__source", F.col("slice").alias("end_slice"), (F.col("extra") - F.col("before")).alias("left"))
    )
    inside = sizes.join(crossed, same & (F.shiftright("place", 64 - SLICE_BITS) == F.col("end_slice")))
    inside = inside.groupBy("source", "place", "left").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("place")) - F.col("size")
    ends = (
        inside.withColumn("before", before)
        .where("before < left and before + size >= left")
        .select(
            F.col("source").alias("__source"), F.col("place").alias("end_place"),
            ((F.col("left") - F.col("before")) / F.col("size")).alias("end_share"),
        )
    )
    plan = targets.join(ends, same, "left").select("source", "source_size", "target", "whole", "end_place", "end_share")
    return sizes, written(plan, "mixing-plan")


def _planned(rows: DataFrame, plan: DataFrame, source: str) -> DataFrame:
    """``rows`` beside their source's plan, whose columns start with two underscores."""
    marked = plan.select(*[F.col(c).alias(f"__{c}") for c in plan.columns])
    return rows.join(marked, F.col(source).eqNullSafe(F.col("__source")))


def _fraction(place: Column) -> Column:
    """The part of a document taken beyond the whole repetitions."""
    end = F.col("__end_place")
    return F.when(end.isNull() | (place > end), 0.0).when(place < end, 1.0).otherwise(F.col("__end_share"))


def words_taken(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", **options) -> DataFrame:
    """``key, size, source_size, target, taken`` for every document; options as in :func:`mixing_plan`."""
    sizes, plan = mixing_plan(docs, text, source, key, **options)
    taken = F.col("__whole") * F.col("size") + F.round(_fraction(F.col("place")) * F.col("size")).cast("long")
    return _planned(sizes, plan, "source").select(
        F.col("key").alias(key), "size", F.col("__source_size").alias("source_size"), F.col("__target").alias("target"),
        taken.alias("taken"),
    )


def mix(
    docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 7, **options
) -> DataFrame:
    """The mixture itself: rows of ``docs``, each as often as its source's target asks for.

    A document cut at the end of a source's target keeps its first words, joined by single
    spaces.  Options as in :func:`mixing_plan`.
    """
    _, plan = mixing_plan(docs, text, source, key, seed=seed, **options)
    part = _fraction(place_in_order(key, seed))
    rows = _planned(docs, plan, source).withColumn("__part", part)
    rows = rows.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("__whole")))).where("__copy < __whole or __part > 0")
    words = F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))
    kept = F.array_join(F.slice(words, 1, F.round(F.col("__part") * F.size(words)).cast("int")), " ")
    cut = (F.col("__copy") == F.col("__whole")) & (F.col("__part") < 1)
    return rows.withColumn(text, F.when(cut, kept).otherwise(F.col(text))).select(*[F.col(f"`{c}`") for c in docs.columns])
