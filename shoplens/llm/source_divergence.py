"""Compare the word use of sources, over all terms that enough documents of a language hold.

Which terms those are is found by refining byte prefixes.  A term cannot be in more documents
than its prefixes are.  So the first pass counts the documents that hold each short prefix,
and every further pass counts longer prefixes of only those that reached the threshold, until
no term is left unfinished.  Rare terms, by far the most, are never counted in full.  The surviving
prefixes reach the tasks as a filter of bounded size; what it lets through by mistake is counted
exactly in the next pass.

A source's profile gives each kept term ``1 + floor(10**9 * (count + 2) / (total + 2 * terms))``
parts of a billion.  Two profiles differ at a term by ``(p - q)**2 // (p + q)``, and two sources
by the sum over all kept terms.  All of this is integer arithmetic.

Defined results: null text, language and source count as empty; terms are runs of ASCII letters
and non-ASCII characters, with A to Z lower-cased; repeated rows count each time; a group without
terms has an even profile; languages without kept terms give pairs with value 0; an empty
table gives no rows.  Only the three named columns are read, so other columns may have any name.
The list of (language, source) groups is sent to all tasks; the result has a row per pair of them, so
the list stays far smaller than the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from .key_filter import KeyFilter, build_filter
from .word_chunks import word_chunks, word_hashes

FIRST_PREFIX = 4
LETTERS = bytes(range(0x61, 0x7B))
TO_TERMS = bytes(b if b >= 0x80 or b in LETTERS else b + 32 if b + 32 in LETTERS and b < 0x5B else 0x20 for b in range(256))
MATRIX_CELLS = 1 << 20


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TO_TERMS).split()


def _grouped(docs: DataFrame, text: str, *columns: str) -> DataFrame:
    """The group's columns and the text's bytes, nulls as empty."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"group{i}") for i, c in enumerate(columns)]
    return docs.select(*filled, F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))


def _prefix_counter(length: int, earlier: int, kept: KeyFilter | None) -> Callable:
    """Counts the documents per prefix of ``length`` bytes whose first ``earlier`` bytes are in ``kept``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in word_chunks(batches, terms_of):
            sizes = pc.binary_length(chunk.distinct).to_numpy()
            wanted = sizes > earlier
            if kept is not None:
                wanted &= kept.has(word_hashes(chunk.group, pc.binary_slice(chunk.distinct, 0, earlier).to_pylist()))
            # A whole term and a longer one's equal beginning are different things to count.
            prefixes = pc.binary_slice(chunk.distinct, 0, length).dictionary_encode()
            key = 2 * prefixes.indices.to_numpy().astype(np.int64) + (sizes <= length)
            docs = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
            used = wanted[chunk.codes]
            span = 2 * len(prefixes.dictionary)
            found = np.sort(docs[used] * span + key[chunk.codes[used]])
            found = found[np.diff(found, prepend=-1) != 0] % max(span, 1)
            documents = np.bincount(found)
            keys = np.flatnonzero(documents)
            documents = documents[keys]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(chunk.group, len(keys)), prefixes.dictionary.take(pa.array(keys // 2)),
                    pa.array(keys % 2 == 1), pa.array(documents, pa.int64()),
                ],
                names=["lang", "prefix", "whole", "docs"],
            )

    return count


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = word_hashes(*(c.to_pylist() for c in batch.columns))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])


def filter_of(terms: DataFrame) -> KeyFilter:
    """A filter of rows of a language and the bytes of a term or prefix."""
    return build_filter(terms.mapInArrow(_hashed, "key long"), terms.count())


def frequent_terms(docs: DataFrame, text: str = "text", language: str = "lang", min_docs: int = 10) -> DataFrame:
    """``lang, term, docs``: every term that at least ``min_docs`` documents of its language hold; ``term`` is binary."""
    rows = _grouped(docs, text, language)
    length, earlier, kept = FIRST_PREFIX, 0, None
    found = []
    while True:
        counted = rows.mapInArrow(_prefix_counter(length, earlier, kept), "lang string, prefix binary, whole boolean, docs long")
        level = written(
            counted.groupBy("lang", "prefix", "whole").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs), "frequent-prefixes"
        )
        found.append(level.where("whole").select("lang", F.col("prefix").alias("term"), "docs"))
        longer = level.where("not whole").select("lang", "prefix")
        if longer.isEmpty():
            break
        length, earlier, kept = 2 * length, length, filter_of(longer)
    terms = found[0]
    for more in found[1:]:
        terms = terms.unionByName(more)
    return terms


def term_counts(docs: DataFrame, terms: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, term, n``: how often each source uses each of the ``terms`` of its language."""
    kept = filter_of(terms.select("lang", "term"))
    rows = _grouped(docs, text, language, source)
    # One group per (language, source), written so that the two parts can be told apart again.
    rows = rows.select(F.concat(F.length("group0").cast("string"), F.lit(":"), "group0", "group1").alias("group"), "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in word_chunks(batches, terms_of):
            size, _, names = chunk.group.partition(":")
            lang, name = names[: int(size)], names[int(size) :]
            n = np.bincount(chunk.codes, minlength=len(chunk.distinct))
            used = np.flatnonzero(kept.has(word_hashes(lang, chunk.distinct.to_pylist())))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(used)), pa.repeat(name, len(used)), chunk.distinct.take(pa.array(used)), pa.array(n[used], pa.int64())],
                names=["lang", "source", "term", "n"],
            )

    counted = rows.mapInArrow(count, "lang string, source string, term binary, n long")
    counted = counted.repartition("lang", "source", "term")  # distinct per chunk already, so no second count before the shuffle
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).join(terms, ["lang", "term"], "left_semi")


def parts_per_billion(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + 10**9 * count // total``, three digits at a time so that nothing leaves 64 bits."""
    share = np.zeros(np.broadcast(count, total).shape, dtype=np.int64)
    rest = count
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest = rest % total
    return share + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(
    docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source", min_docs: int = 10, top_terms: int = 10
) -> DataFrame:
    """``lang, source, part, item, value, rank``: how sources differ, and by which terms.

    Part ``pair`` has every other source of the same language as ``item``; part ``term`` the
    ``top_terms`` terms that set the source apart from its language by using them more.
    """
    terms = written(frequent_terms(docs, text, language, min_docs), "frequent-terms")
    counts = written(term_counts(docs, terms, text, language, source), "term-counts")
    groups = _grouped(docs, text, language, source).select(F.col("group0").alias("lang"), F.col("group1").alias("source")).distinct()
    groups = written(groups, "sources")
    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    kept = {r["lang"]: r["n"] for r in terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    sources: dict[str, list[tuple[str, int]]] = {}
    for r in totals.orderBy("lang", "source").collect():
        sources.setdefault(r["lang"], []).append((r["source"], r["total"] or 0))
    shared = docs.sparkSession.sparkContext.broadcast((sources, kept))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources, kept = shared.value
        for lang, terms, counted in _term_rows(batches, {k: [s for s, _ in v] for k, v in sources.items()}):
            own = np.array([n for _, n in sources[lang]], dtype=np.int64) + 2 * kept[lang]
            all_terms = own.sum() - 2 * kept[lang] * (len(own) - 1)
            p = parts_per_billion(counted + 2, own)
            for i in range(len(own)):
                values = _difference(p[:, i : i + 1], p).sum(axis=0)
                others = [s for j, (s, _) in enumerate(sources[lang]) if j != i]
                yield _part(lang, sources[lang][i][0], "pair", others, np.delete(values, i))
            q = parts_per_billion(counted.sum(axis=1) + 2, all_terms)
            for i in range(len(own)):
                more = np.flatnonzero((counted[:, i] > 0) & (p[:, i] > q))
                values = _difference(p[more, i], q[more])
                if len(more) > top_terms:
                    highest = values >= np.partition(values, -top_terms)[-top_terms]
                    more, values = more[highest], values[highest]
                best = sorted(zip((-values).tolist(), terms.take(pa.array(more)).to_pylist(), strict=True))[:top_terms]
                yield _part(lang, sources[lang][i][0], "term", [t.decode() for _, t in best], [-v for v, _ in best])

    by_term = counts.groupBy("lang", "term").agg(F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"))
    compared = written(by_term.mapInArrow(compare, "lang string, source string, part string, item string, value long"), "source-differences")
    # Languages without kept terms have no counts, but their sources still make pairs.
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    pairs = compared.where("part = 'pair'").unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    best = compared.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(best)


def _part(lang: str, source: str, part: str, items: list[str], values: Iterable[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.repeat(lang, len(items)), pa.repeat(source, len(items)), pa.repeat(part, len(items)), pa.array(items, pa.string()), pa.array(values, pa.int64())],
        names=["lang", "source", "part", "item", "value"],
    )


def _term_rows(batches: Iterable[pa.RecordBatch], sources: dict[str, list[str]]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """``language, terms, counts`` with a row per term and a column per source."""
    column = {lang: {s: i for i, s in enumerate(names)} for lang, names in sources.items()}
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(langs.indices, code))
            step = max(1, MATRIX_CELLS // len(sources[lang]))
            for at in range(0, rows.num_rows, step):
                part = rows.slice(at, step)
                counted = np.zeros((part.num_rows, len(sources[lang])), dtype=np.int64)
                names = part.column(2).flatten().dictionary_encode()
                order = np.array([column[lang][s] for s in names.dictionary.to_pylist()], dtype=np.int64)
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column(2)).to_numpy())
                counted[row, order[names.indices.to_numpy()]] = part.column(3).flatten().to_numpy()
                yield lang, part.column(1), counted
