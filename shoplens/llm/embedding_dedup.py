"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

Each table hashes a vector to the signs of its products with a few random hyperplanes.  Two
vectors at angle ``a`` share one sign with probability ``1 - a / pi``, so vectors above the
threshold share all signs of at least one of several tables with a probability that
:func:`table_layout` sets.  Vectors in the same bucket are compared exactly, in double
precision, so no link below the threshold is ever reported.

Equal vectors are compared once, as one vector with a count.  A bucket that grows large is
compared block by block on several tasks.  A pair that meets in several tables counts in
the first of them.  Each bucket passes on link counts and stars, never all its pairs.

Defined results: vectors that are null, zero, or hold a null or non-finite component link with
nothing, and neither do vectors of different lengths; a vector without links is its own
component; repeated rows link with each other; an empty table gives no rows.  Only the key
and the vector column are read, so other columns may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import written
from .batches import numpy_of, run_starts, whole_groups
from .block_pairs import UNIT, comparison_units
from .simhash_dedup import star_links

BLOCK_ROWS = 20_000


def table_layout(vectors: int, threshold: float, recall: float, bucket_rows: int = 1000) -> tuple[int, int]:
    """``(tables, bits)``: buckets of about ``bucket_rows`` vectors, and enough tables for ``recall``.

    ``recall`` is the chance to find a pair exactly at the threshold; closer pairs have more.
    """
    bits = max(4, math.ceil(math.log2(max(vectors, 1) / bucket_rows)))
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - meet)), bits


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, safe for very large and small values."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sign_codes(rows: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """One integer per vector and table: the signs of its products with that table's hyperplanes."""
    planes = np.random.default_rng([seed, rows.shape[1]]).standard_normal((rows.shape[1], tables * bits))
    signs = (rows @ planes > 0).reshape(len(rows), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _hashed(distinct: DataFrame, tables: int, bits: int, seed: int) -> DataFrame:
    """Each vector once per table: ``bucket, node, copies, turn, codes, vector``."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = numpy_of(pa.compute.list_value_length(batch.column(2)))
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                part = batch.take(pa.array(at))
                rows = numpy_of(part.column(2).flatten()).reshape(len(at), size).astype(np.float64)
                codes = sign_codes(unit_vectors(rows), tables, bits, seed)
                packed = [c.tobytes() for c in codes]
                vectors = [r.tobytes() for r in rows]
                for turn in range(tables):
                    bucket = (codes[:, turn] * tables + turn) * 1_000_003 + size
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket), part.column(0), part.column(1), pa.array(np.full(len(at), turn, np.int32)),
                         pa.array(packed, pa.binary()), pa.array(vectors, pa.binary())],
                        names=["bucket", "node", "copies", "turn", "codes", "vector"],
                    )

    schema = "bucket long, node long, copies long, turn int, codes binary, vector binary"
    return distinct.select("node", "copies", "vector").mapInArrow(spread, schema)


def _unit_links(
    rows: np.ndarray, codes: np.ndarray, copies: np.ndarray, turn: int, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link counts per row, and the links of this unit as stars."""
    counts = np.zeros(len(rows), dtype=np.int64)
    near = []
    step = max(1, (1 << 22) // max(len(right), 1))
    same = left is right
    for at in range(0, len(left), step):
        i, j = np.nonzero(rows[left[at : at + step]] @ rows[right].T >= threshold)
        i, j = left[at + i], right[j]
        if same:
            i, j = i[i < j], j[i < j]
        met = (codes[i, :turn] == codes[j, :turn]).any(axis=1)
        np.add.at(counts, i[~met], copies[j[~met]])
        np.add.at(counts, j[~met], copies[i[~met]])
        near.append(star_links(i[~met], j[~met]))
    i, j = star_links(np.concatenate([n[0] for n in near]), np.concatenate([n[1] for n in near]))
    return counts, i, j


def _compare(units: DataFrame, threshold: float) -> DataFrame:
    """``node, centre, links``: parts of each node's link count, and links that connect its neighbours."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, UNIT, rows=BLOCK_ROWS):
            node, copies, turn, block, first, second = (
                numpy_of(table[c]) for c in ("node", "copies", "turn", "block", "first_block", "second_block")
            )
            starts = run_starts(table, UNIT)
            ends = np.append(starts[1:], table.num_rows)
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                part = table.slice(s, e - s)
                rows = unit_vectors(np.frombuffer(b"".join(part["vector"].to_pylist())).reshape(e - s, -1))
                codes = np.frombuffer(b"".join(part["codes"].to_pylist()), dtype=np.int64).reshape(e - s, -1)
                every = np.arange(e - s)
                left, right = every, every
                if first[s] != second[s]:
                    left, right = every[block[s:e] == first[s]], every[block[s:e] == second[s]]
                if not len(left) or not len(right):
                    continue
                counts, i, j = _unit_links(rows, codes, copies[s:e], turn[s], left, right, threshold)
                linked = np.flatnonzero(counts)
                if len(linked):
                    centre = np.arange(e - s)
                    centre[i] = j
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node[s + linked]), pa.array(node[s + centre[linked]]), pa.array(counts[linked])],
                        names=["node", "centre", "links"],
                    )

    return units.mapInArrow(compare, "node long, centre long, links long")


def link_embeddings(
    vectors: DataFrame,
    vector: str = "embedding",
    key: str = "vec_id",
    threshold: float = 0.95,
    recall: float = 0.9999,
    seed: int = 11,
) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other rows at a cosine of ``threshold`` or more; ``component_id`` is
    the smallest key reachable over links; ``kept`` marks one row of each component.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists(vector, lambda x: x != 0)
    identity = [F.when(usable, F.xxhash64(F.lit(i), F.col(vector))).alias(f"h{i}") for i in (0, 1)]
    rows = vectors.select(F.col(key).alias("key"), *identity, F.col(vector).alias("vector"))
    distinct = rows.where("h0 is not null").groupBy("h0", "h1").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")
    )
    distinct = written(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    tables, bits = table_layout(distinct.count(), threshold, recall)
    units = comparison_units(_hashed(distinct, tables, bits, seed), "bucket", "node", BLOCK_ROWS)
    found = written(_compare(units, threshold), "vector-links")

    parts = connected_components(found.union(found.select("centre", "centre", "links")), "node", "centre")
    parts = written(parts, "vector-components").join(distinct.select("node", "first"), "node")
    firsts = parts.groupBy("component").agg(F.min("first").alias("component_id"))
    others = found.groupBy("node").agg(F.sum("links").alias("others"))
    nodes = (
        distinct.select("node", "h0", "h1", "first", "copies")
        .join(parts.join(firsts, "component").select("node", "component_id"), "node", "left")
        .join(others, "node", "left")
        .select(
            "h0", "h1", F.coalesce("component_id", "first").alias("component_id"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        )
    )
    component = F.coalesce("component_id", "key")
    return rows.drop("vector").join(nodes, ["h0", "h1"], "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("key") == component).alias("kept"),
    )
