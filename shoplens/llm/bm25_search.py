"""Exact BM25 top-k search: sharded inverted index with block-max WAND pruning.

The documents stay where Spark reads them.  Each task builds an inverted index over
``SHARD_DOCS`` documents at a time and answers all queries from it, so nothing but word
counts and results is shuffled.  Inverse document frequencies and the mean length come
from the whole table, so scores from different shards compare exactly, and the best ``k`` of
all shards' best ``k`` are the best of all.

Within a shard, a query first adds up its rare words.  For its common words the index keeps
the greatest weight per block of documents.  As in WAND, a block is scored in full only for
the queries whose sums plus the block's upper bound could still enter their best ``k``.  These
queries share one matrix product per block.  The lowest score of a query's best ``k`` carries
over from shard to shard.  Nothing is pruned that could rank.

Queries lie in the shared work folder and are read batch by batch; no task holds all of them,
only the best ``k`` of each.

Defined results: words are separated by ASCII white space, A-Z count as a-z, and a query's repeated
words count once; a null or empty text matches nothing; ties rank by the smaller key; a
query with fewer than ``k`` matching documents returns those; repeated rows rank like
different documents; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path
from .batches import numpy_of

SHARD_DOCS = 4096
BLOCK_DOCS = 64
QUERIES = 1024
COMMON_SHARE = 1 / 32
K1, B = 1.2, 0.75
ROUNDING = 1e-9


def term_codes(text: str | None) -> np.ndarray:
    """One signed 64-bit code per word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)


class Shard:
    """An inverted index over a few thousand documents."""

    def __init__(self, keys: np.ndarray, codes: list[np.ndarray], mean_length: float):
        self.keys = keys
        lengths = np.array([len(c) for c in codes])
        self.terms, term = np.unique(np.concatenate(codes), return_inverse=True)
        pair, counts = np.unique(term * len(keys) + np.repeat(np.arange(len(keys)), lengths), return_counts=True)
        self.docs = (pair % len(keys)).astype(np.int32)
        norm = K1 * (1 - B + B * lengths / mean_length)
        self.weights = counts * (K1 + 1) / (counts + norm[self.docs])
        self.starts = np.searchsorted(pair, np.arange(len(self.terms) + 1) * len(keys))
        common = np.flatnonzero(np.diff(self.starts) > max(COMMON_SHARE * len(keys), 1))
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.blocks = -(-len(keys) // BLOCK_DOCS)
        self.dense = np.zeros((self.blocks, len(common), BLOCK_DOCS), dtype=np.float32)
        for row, t in enumerate(common):
            part = slice(self.starts[t], self.starts[t + 1])
            self.dense[self.docs[part] // BLOCK_DOCS, row, self.docs[part] % BLOCK_DOCS] = self.weights[part]
        self.block_max = self.dense.max(axis=2).T
        by_doc = np.argsort(self.docs.astype(np.uint16), kind="stable")  # a shard has fewer than 65,536 documents
        self.doc_terms = np.repeat(np.arange(len(self.terms), dtype=np.int32), np.diff(self.starts))[by_doc]
        self.doc_weights = self.weights[by_doc]
        self.doc_starts = np.append(0, np.cumsum(np.bincount(self.docs, minlength=len(keys))))
        self.idf = np.zeros(len(self.terms))

    def candidates(self, query: np.ndarray, at: np.ndarray, idf: np.ndarray, k: int, thresholds: np.ndarray) -> list[np.ndarray]:
        """For each query, the documents that could be among its best ``k`` and reach its threshold.

        ``query``, ``at`` and ``idf`` list the queries' terms, in order of the queries.  Sums are
        in single precision here, so each comparison leaves room for their rounding.
        """
        n = len(thresholds)
        room = 1 + (np.bincount(query, minlength=n) + 8) * 2.0**-22
        rows = self.row[at]
        weights = np.zeros((n, self.dense.shape[1]), dtype=np.float32)
        weights[query[rows >= 0], rows[rows >= 0]] = idf[rows >= 0]
        query, at, idf = query[rows < 0], at[rows < 0], idf[rows < 0]
        first, sizes = self.starts[at], self.starts[at + 1] - self.starts[at]
        ends = np.searchsorted(query, np.arange(n + 1))
        score = np.zeros((n, self.blocks * BLOCK_DOCS), dtype=np.float32)
        for i in range(n):
            own = slice(ends[i], ends[i + 1])
            size = sizes[own]
            places = np.repeat(first[own] - np.cumsum(size) + size, size) + np.arange(size.sum())
            score[i] = np.bincount(self.docs[places], self.weights[places] * np.repeat(idf[own], size), minlength=score.shape[1])
        lowest = np.maximum(thresholds, ROUNDING) - ROUNDING / 2
        bound = score.reshape(n, self.blocks, BLOCK_DOCS).max(axis=2) + weights @ self.block_max
        open_blocks = bound * room[:, None] >= lowest[:, None]
        for block, dense in enumerate(self.dense):
            asked = np.flatnonzero(open_blocks[:, block])
            part = slice(block * BLOCK_DOCS, (block + 1) * BLOCK_DOCS)
            if len(asked) == n:
                score[:, part] += weights @ dense
            elif len(asked):
                score[asked, part] += weights[asked] @ dense
        lowest = (lowest / room).astype(np.float32)
        many = np.flatnonzero(np.count_nonzero(score >= lowest[:, None], axis=1) > k)
        if len(many):
            lowest[many] = np.maximum(lowest[many], np.partition(score[many], -k, axis=1)[:, -k] / room[many] ** 2)
        found, doc = np.nonzero(score >= lowest[:, None])
        return np.split(doc, np.searchsorted(found, np.arange(1, n)))

    def scores(self, docs: np.ndarray, at: np.ndarray, idf: np.ndarray) -> np.ndarray:
        """The exact scores of some documents for one query."""
        self.idf[at] = idf
        first, sizes = self.doc_starts[docs], self.doc_starts[docs + 1] - self.doc_starts[docs]
        places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        parts = self.doc_weights[places] * self.idf[self.doc_terms[places]]
        self.idf[at] = 0
        return np.round(np.bincount(np.repeat(np.arange(len(docs)), sizes), parts, minlength=len(docs)) / ROUNDING) * ROUNDING


class Best:
    """The best ``k`` documents so far for each of some queries."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.keys = np.zeros((len(queries), k), dtype=np.int64)
        self.scores = np.zeros((len(queries), k))

    def search(self, shard: Shard, ends: np.ndarray, terms: np.ndarray, idf: np.ndarray) -> None:
        """Take in the documents of one more shard; query ``i`` has the terms from ``ends[i]`` to ``ends[i + 1]``."""
        query = np.repeat(np.arange(len(self.queries)), np.diff(ends))
        at = np.minimum(np.searchsorted(shard.terms, terms), len(shard.terms) - 1)
        known = shard.terms[at] == terms
        query, at, idf = query[known], at[known], idf[known]
        ends = np.searchsorted(query, np.arange(len(self.queries) + 1))
        for i, docs in enumerate(shard.candidates(query, at, idf, self.k, self.scores[:, -1])):
            if len(docs):
                own = slice(ends[i], ends[i + 1])
                keys = np.append(self.keys[i], shard.keys[docs])
                scores = np.append(self.scores[i], shard.scores(docs, at[own], idf[own]))
                order = np.lexsort((keys, -scores))[: self.k]
                self.keys[i], self.scores[i] = keys[order], scores[order]

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores)
        columns = [self.queries[query], self.keys[query, place], self.scores[query, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "key", "score"])


def _term_counts(texts: DataFrame) -> DataFrame:
    """``term, n``: the number of documents that hold each word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.unique(term_codes(t.as_py())) for t in batch.column(0)]
            terms, n = np.unique(np.concatenate(own), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], names=["term", "n"])

    return texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _query_terms(queries: DataFrame) -> DataFrame:
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.unique(term_codes(t.as_py())) for t in batch.column(1)]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(own)), [len(o) for o in own])))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(own))], names=["query", "term"])

    return queries.mapInArrow(split, "query long, term long")


def search(
    docs: DataFrame, queries: DataFrame, text: str = "text", key: str = "doc_id", query_key: str = "query_id", k: int = 10
) -> DataFrame:
    """``query_key, rank, key, score``: the ``k`` best documents for each query.

    Both tables have a ``text`` column; keys are integers.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")).where("key is not null")
    asked = queries.select(F.col(query_key).cast("long").alias("query"), F.col(text).cast("string").alias("text")).where("query is not null")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    stats = texts.agg(F.count(F.lit(1)).alias("docs"), F.avg(words).alias("mean")).first()
    mean_length = stats["mean"] or 1.0
    idf = F.log1p((stats["docs"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    folder = work_path(spark, "search-queries")
    weighted = _query_terms(asked).join(_term_counts(texts), "term").groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("term", idf.alias("idf")))).alias("terms")
    )
    weighted.select("query", "terms.term", "terms.idf").write.parquet(folder)

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        stored = pyarrow.dataset.dataset(root, filesystem=store, format="parquet")
        best: dict[int, Best] = {}
        for keys, codes in _shards(batches):
            if not any(map(len, codes)):
                continue
            shard = Shard(keys, codes, mean_length)
            for number, part in enumerate(stored.to_batches(batch_size=QUERIES, use_threads=False)):
                if number not in best:
                    best[number] = Best(numpy_of(part["query"]), k)
                ends = numpy_of(part["term"].offsets)
                terms, idfs = numpy_of(part["term"].flatten()), numpy_of(part["idf"].flatten())
                best[number].search(shard, ends - ends[0], terms, idfs)
            del shard, codes  # before the next ones are read
        for found in best.values():
            yield found.rows()

    # Each task returns its own best for every query, so there are as many tasks as cores, however many documents.
    found = texts.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(answer, "query long, key long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score")


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    keys: list[np.ndarray] = []
    codes: list[np.ndarray] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            keys.append(numpy_of(part.column(0)))
            codes += [term_codes(t.as_py()) for t in part.column(1)]
            if len(codes) >= SHARD_DOCS:
                yield np.concatenate(keys), codes
                keys, codes = [], []
    if codes:
        yield np.concatenate(keys), codes


def every_fiftieth(key: str) -> Column:
    """Chooses the documents that serve as queries when a table is searched with its own texts."""
    return F.col(key) % 50 == 0
