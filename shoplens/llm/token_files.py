"""Token ids in Arrow files of equal-length rows, for random access without copying.

A file is in Arrow's file format.  Its record batches have two fixed-size-list columns:
``ids``, ``row_tokens`` ids per row, and ``mask``, true where the row holds a real token.
Only a file's last row may be padded.  Rows of equal length lie at computed places, so a
reader maps the file into memory and slices any row or token range without decoding.  Ids take 16
bits when the vocabulary allows it.

A second file beside it lists the documents: ``key``, ``start`` (the document's first token in
the file) and ``n_tokens``.  The table that :func:`write_token_files` returns has one row
per pair of files, with the number of tokens in all earlier ones.

Tasks write under names of their own attempt, and only the files of finished tasks enter
that table, so a lost executor or a repeated task leaves no trace in the result.

Defined results: documents are in ascending key order, null keys first, repeated keys by a hash of their text;
a null text counts as empty and has only the end token; an empty table gives no files.
Only the key and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path, written
from .batches import short_batches, texts_of
from .tokenizing import END_ID, encoder_for, tokenizer_json

ROW_TOKENS = 2048
BATCH_ROWS = 256


class TokenWriter:
    """Appends token ids to one file; rows are written as soon as a batch of them is full."""

    def __init__(self, sink: pa.NativeFile, wide: bool, row_tokens: int = ROW_TOKENS):
        self.dtype = np.dtype("<u4" if wide else "<u2")
        self.row_tokens = row_tokens
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(self.dtype), row_tokens)), ("mask", pa.list_(pa.bool_(), row_tokens))]
        )
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.size = 0

    def append(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.size += len(ids)
        full = BATCH_ROWS * self.row_tokens
        if self.size >= full:
            flat = np.concatenate(self.held)
            whole = len(flat) // full * full
            for at in range(0, whole, full):
                self._write(flat[at : at + full], full)
            self.held, self.size = [flat[whole:]], len(flat) - whole

    def _write(self, ids: np.ndarray, tokens: int) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.row_tokens) for x in (ids, np.arange(len(ids)) < tokens)]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            flat = np.concatenate(self.held)
            self._write(np.pad(flat, (0, -len(flat) % self.row_tokens)), len(flat))
        self.file.close()


class TokenFile:
    """Random access to a file's rows and token ranges, without copying mapped memory."""

    def __init__(self, source: pa.NativeFile):
        self.file = pa.ipc.open_file(source)
        self.row_tokens = self.file.schema.field("ids").type.list_size
        self.batch_tokens = BATCH_ROWS * self.row_tokens

    def _flat(self, batch: int, column: str) -> pa.Array:
        return self.file.get_batch(batch).column(column).flatten()

    def row(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one row."""
        batch, at = divmod(number, BATCH_ROWS)
        part = [self._flat(batch, c).slice(at * self.row_tokens, self.row_tokens) for c in ("ids", "mask")]
        return part[0].to_numpy(), part[1].to_numpy(zero_copy_only=False)

    def ranges(self, start: int, tokens: int) -> Iterator[np.ndarray]:
        """The ids of a token range, one array per record batch that it touches."""
        while tokens:
            batch, at = divmod(start, self.batch_tokens)
            part = self._flat(batch, "ids").slice(at, tokens).to_numpy()
            yield part
            start, tokens = start + len(part), tokens - len(part)


def write_token_files(
    docs: DataFrame, folder: str, text: str = "text", key: str = "doc_id", tokenizer: str | None = None
) -> DataFrame:
    """Write all documents in key order; returns ``part, path, docs_path, tokens, before``, one row per file.

    ``folder`` must be shared by all machines.  ``before`` is the number of tokens in earlier files.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer, "byte_bpe_50k.json"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", F.xxhash64("text")]
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encoder = encoder_for(definition.value)
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"{root}/{task.partitionId():06d}-{task.taskAttemptId()}"
        end = np.array([END_ID], dtype="<u4").tobytes()
        start = 0
        with store.open_output_stream(f"{name}.arrow") as tokens, store.open_output_stream(f"{name}.docs.arrow") as index:
            writer = TokenWriter(tokens, encoder.tokenizer.get_vocab_size() > 1 << 16)
            schema = pa.schema([("key", first.schema.field(0).type), ("start", pa.int64()), ("n_tokens", pa.int64())])
            listing = pa.ipc.new_file(index, schema)
            for batch in short_batches(b for part in ([first], batches) for b in part):
                encoded = [encoder.encode(t) + end for t in texts_of(batch.column(1))]
                writer.append(np.frombuffer(b"".join(encoded), dtype="<u4"))
                counts = [len(ids) // 4 for ids in encoded]
                starts = start + np.cumsum([0, *counts[:-1]])
                start += sum(counts)
                listing.write_batch(pa.record_batch([batch.column(0), pa.array(starts), pa.array(counts, pa.int64())], schema=schema))
            writer.close()
            listing.close()
        yield pa.RecordBatch.from_pydict(
            {"part": [task.partitionId()], "path": [f"{name}.arrow"], "docs_path": [f"{name}.docs.arrow"], "tokens": [start]}
        )

    files = written(ordered.mapInArrow(write, "part long, path string, docs_path string, tokens long"), "token-file-list")
    return files.withColumn("before", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))


def read_documents(files: DataFrame, folder: str, key: str, key_type: str) -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` of every document, from the files alone.

    ``start`` counts the tokens of all documents before it, ``ids_crc32`` covers its ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        if isinstance(store, fs.LocalFileSystem):
            store = fs.LocalFileSystem(use_mmap=True)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as source, store.open_input_file(row["docs_path"]) as index:
                    tokens = TokenFile(source)
                    listing = pa.ipc.open_file(index)
                    for i in range(listing.num_record_batches):
                        docs = listing.get_batch(i)
                        digests = []
                        for start, count in zip(docs["start"].to_pylist(), docs["n_tokens"].to_pylist(), strict=True):
                            digest = 0
                            for ids in tokens.ranges(start, count):
                                digest = zlib.crc32(ids.astype("<u4"), digest)
                            digests.append(digest)
                        yield pa.RecordBatch.from_arrays(
                            [docs["key"], pa.compute.add(docs["start"], row["before"]), docs["n_tokens"], pa.array(digests, pa.int64())],
                            names=[key, "start", "n_tokens", "ids_crc32"],
                        )

    spread = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(read, f"`{key}` {key_type}, start long, n_tokens long, ids_crc32 long")


def tokenize_to_files(docs: DataFrame, text: str = "text", key: str = "doc_id", tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to token files in the shared work folder and read every document back."""
    folder = work_path(docs.sparkSession, "token-files")
    files = write_token_files(docs, folder, text, key, tokenizer)
    return read_documents(files, folder, key, docs.schema[key].dataType.simpleString())
