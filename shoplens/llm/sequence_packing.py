"""Best-fit packing of tokenized documents into fixed-length training sequences.

Packing documents one by one needs a single ordered pass over the corpus.  This module
packs their length histogram instead, which has one entry per length up to the capacity,
whatever the corpus holds:

1. Count the pieces of each length.
2. Plan with best-fit decreasing over the counts: lengths from long to short, each group
   of equal pieces into the open sequences with the least room that suffices.  The plan
   says, per run of equal pieces, in which sequences and at which offset they go.
3. Number the pieces of each length, and let each take the slot of its number.

Only documents longer than the capacity are cut.  Sequences have no gaps.

Defined results: a null text counts as empty and yields one piece with only the end token;
repeated rows are packed as often as they occur; an empty table gives no rows.  Only the
key and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from .batches import short_batches, texts_of
from .tokenizing import END_ID, encoder_for, tokenizer_json

CAPACITY = 2048
PLAN = "length int, first_rank long, last_rank long, first_sequence long, per_sequence int, first_offset int"


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length, as rows of :data:`PLAN`.

    Ranks ``first_rank`` to ``last_rank`` of a length fill the sequences from
    ``first_sequence`` on, ``per_sequence`` pieces in each, from ``first_offset``.
    """
    slots = []
    rooms: list[int] = []  # distinct amounts of room left, ascending
    open_at: dict[int, list[tuple[int, int]]] = {}  # room -> runs of sequences (first, number)
    sequences = 0

    def leave(room: int, first: int, number: int) -> None:
        if number and room:
            if room not in open_at:
                insort(rooms, room)
            open_at.setdefault(room, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = open_at[room].pop()
                if not open_at[room]:
                    del open_at[room], rooms[at]
            else:
                room, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = room // length
            placed = min(left, number * each)
            full, rest = divmod(placed, each)
            slots.append((length, rank, rank + placed - 1, first, each, capacity - room))
            leave(room - each * length, first, full)
            leave(room - rest * length, first + full, 1 if rest else 0)
            leave(room, first + full + (rest > 0), number - full - (rest > 0))
            rank, left = rank + placed, left - placed
    return slots


def token_pieces(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """``key, piece, start, length, ids_crc32`` of each document's tokens and end token, cut at ``capacity``.

    ``with_ids`` adds the token ids themselves, ``ids array<int>``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer, "word_bpe_49k.json"))
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        for batch in short_batches(batches):
            row, piece, length, crc, ids = [], [], [], [], []
            for i, t in enumerate(texts_of(batch.column(1))):
                tokens = encoder.encode(t) + end
                for n, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at : at + 4 * capacity]
                    row.append(i)
                    piece.append(n)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, dtype="<i4"))
            columns = [
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                pa.array(np.array(piece, dtype=np.int64) * capacity, pa.int64()), pa.array(length, pa.int64()),
                pa.array(crc, pa.int64()),
            ]
            names = ["key", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long{', ids array<int>' if with_ids else ''}"
    return rows.mapInArrow(cut, schema)


def number_within_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, from 0 within each length.

    A length that many pieces share is numbered in slices, one per shuffle partition, and
    each slice starts where the counts of the earlier ones end.
    """
    slices = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("slice", F.pmod(F.xxhash64("key", "piece", "ids_crc32"), F.lit(slices)).cast("int"))
    sizes = dealt.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy("length").orderBy("slice")) - F.col("size")
    sizes = sizes.select("length", "slice", before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "slice").orderBy("key", "piece", "ids_crc32"))
    return (
        dealt.withColumn("inside", inside)
        .join(sizes, ["length", "slice"])
        .withColumn("rank", F.col("before") + F.col("inside") - 1)
        .drop("slice", "inside", "before")
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` must be stored (it is read more than once) and have ``key, piece, length,
    ids_crc32``.  The plan's size depends on the capacity, not on the number of documents.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs: dict[int, list[tuple[int, int, int, int, int]]] = {}
    for length, *slot in plan_slots(counts, capacity):
        runs.setdefault(length, []).append(tuple(slot))
    plan = spark.createDataFrame(
        list(runs.items()),
        "length long, slots array<struct<first_rank:long,last_rank:long,first_sequence:long,per_sequence:long,first_offset:long>>",
    )
    numbered = number_within_length(pieces).join(F.broadcast(plan), "length")
    slot = F.get(F.filter("slots", lambda s: F.col("rank").between(s["first_rank"], s["last_rank"])), F.lit(0))
    placed = numbered.withColumn("slot", slot).withColumn("turn", F.col("rank") - F.col("slot.first_rank"))
    return placed.select(
        *pieces.columns,
        (F.col("slot.first_sequence") + F.floor(F.col("turn") / F.col("slot.per_sequence"))).alias("sequence_id"),
        (F.col("slot.first_offset") + F.col("turn") % F.col("slot.per_sequence") * F.col("length")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """``key, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every document."""
    pieces = written(token_pieces(docs, text, key, tokenizer, capacity, with_ids), "token-pieces")
    return pack(pieces, capacity).withColumnRenamed("key", key)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token sequences, from pieces packed ``with_ids``.

    A sequence has at most ``capacity`` pieces, so each group is small.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
