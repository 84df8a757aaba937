"""Language identification with bit-sliced Bloom filters over character n-grams.

Training counts the letter n-grams of labelled documents per language.  An n-gram is
typical of a language when it makes up a larger share of that language's n-grams than
of the average language's.  All typical n-grams go into one Bloom filter whose cells
hold a bitmask instead of a bit: bit ``l`` of every cell is language ``l``'s own Bloom
filter.  A single lookup (AND of the cells an n-gram hashes to) therefore returns all
languages that contain the n-gram.

Prediction looks up every n-gram of the whole text and counts, per language, the masks
that have its bit.  A filter that is fuller reports more false members, so each count is
corrected by that language's false-positive rate before the languages are compared.

Defined results: a null text counts as empty; a text without a letter gets ``und`` and
score 0; ties go to the language with more training documents, then the smaller name;
repeated rows give repeated predictions; an empty table gives an empty result.  Without
any labelled document every prediction is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import short_batches, texts_of

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
SLICE_CHARS = 1 << 19
NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageFilter:
    """``cells[i, w]`` holds the bits of languages ``64 * w`` to ``64 * w + 63``."""

    languages: tuple[str, ...]
    cells: np.ndarray
    hashes: int
    false_positive: np.ndarray


def letter_runs(text: str) -> str:
    """Lower-cased words of letters, one space around each; empty if there is no letter."""
    words = NOT_LETTERS.sub(" ", text.lower()).strip()
    return f" {words} " if any(map(str.isalpha, words)) else ""  # signs like ½ count as word characters, but are no letters


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _slices(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of several texts at a time: (codes, document numbers, starts, ends).

    A text longer than a slice is cut into pieces that overlap by the longest n-gram
    less one, so that every n-gram start is seen once.
    """
    parts: list[str] = []
    docs: list[int] = []
    size = 0
    for doc, text in enumerate(texts):
        for at in range(0, len(text), SLICE_CHARS):
            parts.append(text[at : at + SLICE_CHARS + max(NGRAM_SIZES) - 1])
            docs.append(doc)
            size += len(parts[-1])
            if size >= SLICE_CHARS:
                yield _coded(parts, docs)
                parts, docs, size = [], [], 0
    if parts:
        yield _coded(parts, docs)


def _coded(parts: list[str], docs: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(p) for p in parts])
    return codes, np.array(docs), ends - [len(p) for p in parts], ends


def _ngrams(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the n-gram that starts at each position."""
    h = np.full(len(codes) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        h *= np.uint64(0x100000001B3)
        h += codes[i : len(codes) - n + 1 + i]
    return _mixed(h)


def _counted_range(starts: np.ndarray, ends: np.ndarray, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the n-grams of each piece begin and end; a piece's overlap belongs to the next piece."""
    stop = np.minimum(np.maximum(ends - n + 1, starts), starts + SLICE_CHARS)
    return np.minimum(starts, size), np.minimum(stop, size)


def count_ngrams(docs: DataFrame, text: str, language: str) -> DataFrame:
    """``language, ngram, n``: how often each hashed n-gram occurs in each language's documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            by_language: dict[str, list[str]] = {}
            for t, name in zip(texts_of(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                by_language.setdefault(name, []).append(letter_runs(t))
            for name, texts in by_language.items():
                for codes, _, starts, ends in _slices(texts):
                    for n in NGRAM_SIZES:
                        if len(codes) < n:
                            continue
                        grams = _ngrams(codes, n)
                        edge = np.zeros(len(grams) + 1, dtype=np.int64)
                        first, stop = _counted_range(starts, ends, n, len(grams))
                        np.add.at(edge, first, 1)
                        np.add.at(edge, stop, -1)
                        found, times = np.unique(grams[np.cumsum(edge[:-1]) > 0], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times)],
                            names=["language", "ngram", "n"],
                        )

    pairs = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where("language is not null")
    counted = pairs.mapInArrow(count, "language string, ngram long, n long")
    return counted.groupBy("language", "ngram").agg(F.sum("n").alias("n"))


def train(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    sample_per_language: int = 2000,
    min_share: float = 2e-5,
    hashes: int = 2,
) -> LanguageFilter:
    """Build the filter from labelled documents (rows with a null language are skipped).

    At most about ``sample_per_language`` documents of each language are used, chosen by
    a hash of ``key``.  An n-gram below ``min_share`` of its language's n-grams is left
    out, so a language holds at most ``len(NGRAM_SIZES) / min_share`` of them however
    large the corpus is, and the model fits in driver memory.
    """
    labelled = docs.where(F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"), F.col(key).alias("key")
    )
    sizes = {r["language"]: r["n"] for r in labelled.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = tuple(sorted(sizes, key=lambda name: (-sizes[name], name)))
    if not languages:
        return LanguageFilter((), np.zeros((1, 1), dtype=np.uint64), hashes, np.zeros(0))
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "key"), F.lit(1_000_000))
    kept = F.lit(False)
    for name in languages:
        kept |= (F.col("language") == name) & (draw < F.lit(int(1e6 * sample_per_language / sizes[name]) + 1))
    counts = count_ngrams(labelled.where(kept), "text", "language")
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "language").withColumn("share", F.col("n") / F.col("total"))
    mean = shares.groupBy("ngram").agg((F.sum("share") / len(languages)).alias("mean"))
    typical = (
        shares.where(F.col("share") >= min_share)
        .join(mean, "ngram")
        .where((F.col("share") > F.col("mean")) | F.lit(len(languages) == 1))
        .select("language", "ngram")
        .toPandas()
    )
    return build_filter(languages, typical["language"].to_numpy(), typical["ngram"].to_numpy(np.int64), hashes)


def build_filter(languages: tuple[str, ...], owner: np.ndarray, ngrams: np.ndarray, hashes: int) -> LanguageFilter:
    """Insert each n-gram into its language's slice; about eight cells per n-gram of the largest language."""
    index = {name: i for i, name in enumerate(languages)}
    numbers = np.array([index[name] for name in owner], dtype=np.int64)
    most = int(np.bincount(numbers, minlength=1).max()) if len(numbers) else 1
    size = 1 << max(10, (8 * most - 1).bit_length())
    cells = np.zeros((size, -(-len(languages) // 64)), dtype=np.uint64)
    for at in _positions(ngrams.view(np.uint64), size, hashes):
        np.bitwise_or.at(cells, (at, numbers // 64), np.uint64(1) << (numbers % 64).astype(np.uint64))
    fill = np.array([((cells[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilter(languages, cells, hashes, fill**hashes)


def _positions(ngrams: np.ndarray, size: int, hashes: int) -> Iterator[np.ndarray]:
    step = (ngrams >> np.uint64(40)) | np.uint64(1)
    for i in range(hashes):
        yield ((ngrams + np.uint64(i) * step) & np.uint64(size - 1)).astype(np.int64)


def score_texts(model: LanguageFilter, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The best language and its score for each text.

    The score is the share of the text's n-grams that the language contains, after the
    correction for false positives.
    """
    clean = [letter_runs(t) for t in texts]
    hits = np.zeros((len(texts), len(model.languages)))
    total = np.zeros(len(texts))
    size = len(model.cells)
    for codes, docs, starts, ends in _slices(clean):
        for n in NGRAM_SIZES:
            if len(codes) < n:
                continue
            grams = _ngrams(codes, n)
            first, stop = _counted_range(starts, ends, n, len(grams))
            np.add.at(total, docs, stop - first)
            for word in range(model.cells.shape[1]):
                masks = None
                for at in _positions(grams, size, model.hashes):
                    cells = model.cells[:, word][at]
                    masks = cells if masks is None else masks & cells
                for i in range(64 * word, min(64 * word + 64, len(model.languages))):
                    bits = ((masks >> np.uint64(i % 64)) & np.uint64(1)).astype(np.int32)
                    upto = np.concatenate([[0], np.cumsum(bits)])
                    np.add.at(hits[:, i], docs, upto[stop] - upto[first])
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    false = total[:, None] * model.false_positive
    share = np.clip((hits - false) / (1 - model.false_positive).clip(1e-9), 0, None) / np.maximum(total, 1)[:, None]
    best = share.argmax(axis=1)
    names = [model.languages[b] if c else UNDETERMINED for b, c in zip(best, clean, strict=True)]
    return names, np.where(total > 0, np.clip(share.max(axis=1), 0, 1), 0.0)


def predict(docs: DataFrame, model: LanguageFilter, text: str = "text", **keep: Column) -> DataFrame:
    """``lang_pred`` and ``score`` for every row, after the columns named in ``keep``.

    ``keep`` maps result names to expressions over ``docs``; no other column is read.
    """
    rows = docs.select(F.col(text).cast("string").alias("text"), *[c.alias(n) for n, c in keep.items()])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [*keep, "lang_pred", "score"]

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            names, scores = score_texts(shared.value, texts_of(batch.column(0)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=columns,
            )

    fields = rows.schema.fields[1:] + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return rows.mapInArrow(label, T.StructType(fields))


def held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold kept out of training: crc32 of the key's text is divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``: train on all folds but one, predict every document."""
    model = train(docs.where(~held_out()))
    return predict(docs, model, doc_id=F.col("doc_id"), held_out=held_out())


def keep_known_languages(docs: DataFrame, text: str = "text", language: str = "lang", min_score: float = 0.1) -> DataFrame:
    """``docs`` without the rows that are in none of the languages of its labelled rows.

    A row goes if its text has no letter or if less than ``min_score`` of its n-grams occur
    in its best language.  Rows without a label get the predicted one.  Without any
    labelled row nothing can be judged, and every row with a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, text, language))
    text_at, language_at = docs.columns.index(text), docs.columns.index(language)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            names, scores = score_texts(shared.value, texts_of(batch.column(text_at)))
            found = pa.array([None if n == UNDETERMINED else n for n in names], pa.string())
            if shared.value.languages:
                kept = pa.compute.and_(found.is_valid(), pa.array(scores >= min_score))
            else:
                kept = pa.array([bool(letter_runs(t)) for t in texts_of(batch.column(text_at))], pa.bool_())
            columns = list(batch.columns)
            columns[language_at] = pa.compute.coalesce(columns[language_at], found)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(kept)

    return docs.mapInArrow(keep, docs.schema)
