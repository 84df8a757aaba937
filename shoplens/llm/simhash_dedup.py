"""SimHash near-duplicate groups, found with a grid join on segment bit counts.

A fingerprint holds one bit per majority vote of the hashes of a document's word
shingles, so near copies differ in few bits.  To find all fingerprints within ``d``
differing bits without comparing every two:

1. Cut the 64 bits into 16 segments of four and count the set bits of each.  Two
   fingerprints whose counts differ by ``m`` in total (the Manhattan distance) differ in
   at least ``m`` bits, so the distance between counts is a lower bound.
2. Split the 16 counts into two halves.  If the whole distance is at most ``d``, one
   half's is at most ``d // 2``.  Each half is a point of an integer grid, and two points
   within ``2 r`` of each other have a grid point within ``r`` of both.  Every fingerprint
   is therefore filed under all grid points within ``r = ceil(d // 2 / 2)`` of each half.
3. Fingerprints filed under the same grid point are compared exactly, by the bits in
   which they differ.

The search is exact: no link is lost and none is wrong.  Only distinct fingerprints are
compared, so copies cost nothing, and a group of near copies is passed on as a star around
one member rather than as all its pairs.

Defined results: a null text counts as empty; a text without words has fingerprint zero,
which links like any other; repeated rows share a group; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import written
from .batches import numpy_of, run_starts, whole_groups
from .block_pairs import UNIT, comparison_units

SEED = 42
SLICE = 1 << 17
BLOCK_ROWS = 50_000


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint of a text: bit ``b`` is set if over half the shingle hashes have it.

    A-Z count as a-z; words are separated by space, tab, line feed, vertical tab, form feed
    and carriage return; shingles are joined by one space and hashed by XXH64 with seed 42.
    A text with fewer words has one shingle, one without words the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(flat, dtype=np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(flat)][min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), SLICE):
        spans = zip(starts[at : at + SLICE], ends[at : at + SLICE], strict=False)
        hashes = np.array([digest(flat[s:e], SEED) for s, e in spans], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str, key: str, shingle_words: int) -> DataFrame:
    """``key, fp``: the fingerprint of each row, as a signed long with the same bits."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["key", "fp"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, fp long")


def grid_steps(radius: int, dimensions: int = 8) -> np.ndarray:
    """All integer steps of Manhattan length up to ``radius``, as multiples to add to a packed point."""
    steps = {(0,) * dimensions}
    for _ in range(radius):
        steps |= {
            tuple(v + sign * (i == axis) for i, v in enumerate(step))
            for step, axis, sign in product(steps, range(dimensions), (-1, 1))
        }
    weights = 256 ** np.arange(dimensions, dtype=object)
    return np.array(sorted(int(np.dot(step, weights)) for step in steps), dtype=np.int64)


def grid_points(fps: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The grid points each fingerprint is filed under, one row per fingerprint.

    Each half holds eight counts, one byte each.  The bytes start at 16 so that a step
    down never borrows from the next one, and the half's number is kept in the top bits.
    """
    nibbles = np.stack([(fps.view(np.uint64) >> np.uint64(4 * i)) & np.uint64(15) for i in range(16)], axis=1)
    counts = np.bitwise_count(nibbles).astype(np.int64) + 16
    places = 256 ** np.arange(8, dtype=np.int64)
    halves = [(counts[:, 8 * h : 8 * h + 8] * places).sum(axis=1) + (h << 62) for h in (0, 1)]
    return np.concatenate([half[:, None] + steps[None, :] for half in halves], axis=1)


def stars(fps: np.ndarray, left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints connected within ``max_bits``, as (fingerprint, centre).

    ``left`` and ``right`` are the positions to compare with each other; the links are one
    fewer than the members of each connected set.
    """
    bits = fps.view(np.uint64)
    step = max(1, (1 << 22) // max(len(right), 1))
    close = []
    for at in range(0, len(left), step):
        rows = left[at : at + step]
        near = np.bitwise_count(bits[rows][:, None] ^ bits[right][None, :]) <= max_bits
        i, j = np.nonzero(near)
        i, j = rows[i], right[j]
        apart = i != j
        close.append(star_links(i[apart], j[apart]))
    i, j = (np.concatenate(x) for x in zip(*close, strict=True)) if close else (np.zeros(0, int), np.zeros(0, int))
    i, j = star_links(i, j)
    return list(zip(fps[i].tolist(), fps[j].tolist(), strict=True))


def star_links(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connected sets as the links ``i - j``, each as a star around its smallest position."""
    if not len(i):
        return i, j
    nodes, ends = np.unique(np.concatenate([i, j]), return_inverse=True)
    a, b = ends[: len(i)], ends[len(i) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        new = np.minimum(new, new[label])
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def near_links(distinct: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``fp, centre``: links that connect all distinct fingerprints within ``max_bits`` of each other."""
    steps = grid_steps(-(-(max_bits // 2) // 2))

    def file_under(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                fps = numpy_of(batch.column(0).slice(at, 10_000))
                points = grid_points(fps, steps)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(points.ravel()), pa.array(np.repeat(fps, points.shape[1]))], names=["point", "fp"]
                )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, UNIT):
            fps, block, first, second = (numpy_of(table[c]) for c in ("fp", "block", "first_block", "second_block"))
            starts = run_starts(table, UNIT)
            ends = np.append(starts[1:], table.num_rows)
            links = set()
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                rows = np.arange(s, e)
                if first[s] == second[s]:
                    links.update(stars(fps, rows, rows, max_bits))
                else:
                    links.update(stars(fps, rows[block[s:e] == first[s]], rows[block[s:e] == second[s]], max_bits))
            if links:
                fp, centre = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(fp, pa.int64()), pa.array(centre, pa.int64())], names=["fp", "centre"])

    filed = distinct.select("fp").mapInArrow(file_under, "point long, fp long")
    return comparison_units(filed, "point", "fp", block_rows).mapInArrow(compare, "fp long, centre long")


def near_duplicate_groups(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``key, fingerprint, component_id``: groups of documents linked within ``max_bits`` differing bits.

    ``fingerprint`` has 16 lower-case hex digits; ``component_id`` is the smallest key
    reachable over links, the row's own included.  Only ``text`` and ``key`` are read, so
    other columns may have any name.
    """
    marked = written(fingerprints(docs, text, key, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fp").agg(F.min("key").alias("first")), "distinct-fingerprints")
    links = written(near_links(distinct, max_bits), "fingerprint-links")
    members = links.unionByName(links.select(F.col("centre").alias("fp"), "centre"))
    joined = connected_components(members, "fp", "centre").withColumnRenamed("component", "part")
    joined = written(joined, "fingerprint-components").join(distinct, "fp")
    firsts = joined.groupBy("part").agg(F.min("first").alias("component_id"))
    moved = joined.join(firsts, "part").select("fp", "component_id")
    groups = distinct.join(moved, "fp", "left").select("fp", F.coalesce("component_id", "first").alias("component_id"))
    return marked.join(groups, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with only the document of the smallest key of each near-duplicate group.

    Of rows that repeat a key and its text, one stays; rows without a key only go when
    their text repeats.  Options as in :func:`near_duplicate_groups`.
    """
    groups = near_duplicate_groups(docs, text, key, **options)
    kept = groups.where(F.col(key) == F.col("component_id")).select(F.col(key).alias("__key")).distinct()
    # One shuffle by key serves the join and the removal of repeated rows.
    rows = docs.join(kept, F.col(key) == F.col("__key"), "left").where(F.col("__key").isNotNull() | F.col(key).isNull())
    return rows.withColumn("__text", F.xxhash64(F.col(text))).dropDuplicates([key, "__text"]).select(*[F.col(f"`{c}`") for c in docs.columns])
