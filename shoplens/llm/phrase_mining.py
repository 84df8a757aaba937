"""Find phrases whose words occur together far more often than apart.

Phrases are mined as in Toivonen's sampling method for frequent sets.  A sample of the documents
proposes words and shorter phrases that may be frequent.  One pass over all documents then counts
everything that these leave open: the proposals and their negative border, which are the
phrases that aren't proposed though both their parts (all but the last word, all but the first) are.
If a phrase of the border turns out to be frequent, longer phrases around it may be too, so another
pass counts those.  That goes on until no frequent phrase is left outside; it needs at most as many full
passes as a phrase has words.  The sample only decides how much is counted when: counts are exact and complete.

A phrase's score compares it with its most likely accidental cut into two parts, in whole
millionths: ``min over cuts of 10**6 * a * a // (l * r)``, with ``a``, ``l`` and ``r`` the occurrences of
the phrase and of the two parts.  A phrase that mostly occurs inside a longer candidate is left out.

Defined results: null text counts as empty, null languages as ``und``; pieces end at punctuation and line
ends, phrases never cross them; repeated rows count each time; an empty table gives no rows.  Only the
three named columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from .key_filter import KeyFilter, build_filter, mixed
from .word_chunks import word_chunks, word_hashes

SAMPLE_SHARE = 0.1
STOPS = b".,;:!?\n\x0b\x0c\r"
STOP = b"."
PREPARED = bytes(STOP[0] if b in STOPS else bytes([b]).lower()[0] for b in range(256))
NO_LANGUAGE = "und"
COUNTS = "lang string, words int, phrase string, n long"


def words_of(text: bytes) -> list[bytes]:
    """The text's words with A to Z lower-cased; a stop stands at the end of each piece."""
    return [*text.translate(PREPARED).replace(STOP, b" . ").split(), STOP]


def _longer(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of all but its last word and that of the last word."""
    return mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + following)


def _proposed(parts: np.ndarray, passes: list[KeyFilter]) -> np.ndarray:
    """At which places the last pass counts a phrase that no earlier pass has counted, by its two parts."""
    if not passes:
        return np.ones(len(parts) - 1, dtype=bool)
    wanted = None
    for filters in reversed(passes):
        member = filters.has(parts)
        both = member[:-1] & member[1:]
        wanted = both if wanted is None else wanted & ~both
    return wanted


def _phrase_counter(longest: int, passes: list[KeyFilter], with_words: bool) -> Callable:
    """Counts phrases of up to ``longest`` words per chunk; words=0 holds the number of all words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in word_chunks(batches, words_of):
            words, codes = chunk.distinct, chunk.codes
            texts = words.to_pylist()
            stop = np.fromiter((w == STOP for w in texts), bool, len(texts))
            if with_words:
                n = np.where(stop, 0, np.bincount(codes, minlength=len(texts)))
                used = np.flatnonzero(n)
                yield _counted(chunk.group, 0, pa.array([""]), n.sum(keepdims=True))
                yield _counted(chunk.group, 1, words.take(pa.array(used)).cast(pa.string()), n[used])
            hashed = word_hashes(chunk.group, texts)[codes]
            inside = ~stop[codes]
            whole, parts = inside, hashed
            for size in range(2, longest + 1):
                if len(parts) < 2:
                    break
                whole = whole[:-1] & inside[size - 1 :]
                at = np.flatnonzero(whole & _proposed(parts, passes))
                if len(at):
                    first, n = _distinct(codes, at, size, len(texts))
                    columns = [words.take(pa.array(codes[first + i])) for i in range(size)]
                    yield _counted(chunk.group, size, pc.binary_join_element_wise(*columns, b" ").cast(pa.string()), n)
                parts = _longer(parts[:-1], hashed[size - 1 :])

    return count


def _distinct(codes: np.ndarray, at: np.ndarray, size: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct phrase among those that start at ``at``, and how often it occurs."""
    key, room = codes[at], span
    for i in range(1, size):
        if room * span >= 1 << 62:
            distinct, key = np.unique(key, return_inverse=True)
            room = len(distinct)
        key, room = key * span + codes[at + i], room * span
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    return at[first], n


def _counted(group: str, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.repeat(group, len(phrases)), pa.repeat(pa.scalar(size, pa.int32()), len(phrases)), phrases, pa.array(n, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "n"])


def _phrase_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key under which filters hold a phrase."""
    for batch in batches:
        words = pc.split_pattern(batch.column(1).cast(pa.binary()), b" ")
        lengths = pc.list_value_length(words).to_numpy()
        langs = np.repeat(np.array(batch.column(0).to_pylist(), dtype=object), lengths).tolist()
        hashes = word_hashes(langs, words.flatten().to_pylist())
        first = np.cumsum(lengths) - lengths
        keys = hashes[first]
        for i in range(1, int(lengths.max(initial=1))):
            more = lengths > i
            keys[more] = _longer(keys[more], hashes[first[more] + i])
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])


def _parts_filter(phrases: DataFrame) -> KeyFilter:
    """A filter of phrases that can be part of a longer one."""
    return build_filter(phrases.select("lang", "phrase").mapInArrow(_phrase_keys, "key long"), phrases.count())


def frequent_phrases(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    longest: int = 3,
    min_count: int = 10,
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """``lang, words, phrase, n``: every phrase of up to ``longest`` words with at least ``min_count`` occurrences.

    A row with ``words`` 0 holds the number of all word occurrences of the language.
    """
    rows = docs.select(
        F.coalesce(F.col(language).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"),
        F.xxhash64(F.lit("phrase sample"), F.col(key)).alias("draw"),
    )

    def counted(part: DataFrame, size: int, passes: list[KeyFilter], with_words: bool, least: int) -> DataFrame:
        found = part.select("lang", "text").mapInArrow(_phrase_counter(size, passes, with_words), COUNTS)
        # A chunk's phrases are distinct already, so they go straight to their task, without a second count before the shuffle.
        found = found.repartition("lang", "words", "phrase").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
        return written(found.where((F.col("n") >= least) | (F.col("words") == 0)), "phrase-counts")

    sample = rows.where(F.pmod("draw", F.lit(1_000_000)) < int(1e6 * sample_share))
    basis = counted(sample, longest - 1, [], True, max(2, int(0.8 * min_count * sample_share))).where("words > 0")
    passes = [_parts_filter(basis)]
    found = counted(rows, longest, passes, True, min_count)
    while True:
        parts = found.where(F.col("words").between(1, longest - 1))
        if parts.join(basis, ["lang", "words", "phrase"], "left_anti").isEmpty():
            return found
        basis = parts
        passes.append(_parts_filter(basis))
        found = written(found.unionByName(counted(rows, longest, passes, False, min_count)), "phrase-counts")


def score_phrases(counts: DataFrame, longest: int = 3, min_inside: int = 50) -> DataFrame:
    """``lang, words, phrase, a, l, r, score`` of every phrase of two words and more in ``counts``.

    A phrase is left out if at least ``min_inside`` percent of its occurrences are, by count, inside one longer phrase.
    """
    phrases = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "words", "phrase", "a", "cut",
        F.array_join(F.slice("parts", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("parts", F.col("cut") + 1, F.col("words") - F.col("cut")), " ").alias("right"),
    )
    single = counts.where((F.col("words") > 0) & (F.col("words") < longest))
    cuts = cuts.join(single.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(single.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    cuts = cuts.withColumns({"above": wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "below": wide["l"] * wide["r"]})
    cuts = cuts.withColumn("score", F.expr("above div below"))
    best = cuts.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    spans = [(start, size) for size in range(2, longest) for start in range(longest - size + 1)]
    if spans:
        inner = F.explode(F.array(*[
            F.when((F.col("words") > size) & (F.col("words") >= start + size), F.array_join(F.slice("parts", start + 1, size), " ")) for start, size in spans
        ]))
        holders = phrases.select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
        best = best.join(holders, ["lang", "phrase"], "left").where(F.col("inside").isNull() | (100 * F.col("inside") < min_inside * F.col("a")))
    return best.select("lang", "words", "phrase", "a", "best.l", "best.r", "best.score")


def collocations(docs: DataFrame, top: int = 2000, longest: int = 3, min_count: int = 10, **columns: str) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language by score."""
    counts = frequent_phrases(docs, longest=longest, min_count=min_count, **columns)
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = score_phrases(counts, longest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
