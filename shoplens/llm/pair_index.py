"""Byte-pair encoding and decoding with an index of pair occurrences.

A byte-level tokenizer cuts a text into words and merges neighbouring symbols inside each
word, always the pair with the lowest rank first.  Here all new words of a stretch of a
partition lie in one symbol sequence.  An index maps each pair's rank to all its positions
there.  Ranks are applied in ascending order, each at all its positions at once, and every
merge adds the two pairs it creates to their own lists.  A pair that loses a symbol stays in
its list until its turn and is then skipped.  Words seen before keep their ids, up to a fixed
number of words per worker.

A rank can be applied everywhere at once only if no merge makes room for one of a lower rank.
Trained vocabularies have that property; :class:`PairMerger` refuses others.

The ids equal ``Tokenizer.encode(text, add_special_tokens=False)`` for byte-level tokenizers
without normalizer, dropout, truncation and padding; texts of added tokens become their ids.

Defined results: a null text counts as empty and has no ids; null ids decode to an empty text;
repeated rows give repeated results; an empty table gives an empty one.  Only the text and the
columns named in ``keep`` are read, so other columns may have any name.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

from .batches import short_batches, texts_of
from .tokenizing import tokenizer_json

CACHED_WORDS = 500_000
MANY = 24  # from so many positions on, array operations are faster than a loop
# How byte-level vocabularies cut a text into words, for any text and for ASCII texts.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
# Outside these ranges Unicode versions differ in what a letter is, so the tokenizer's own cutter decides.
RECENT = re.compile("[^\0-ԯ -⁯₠-ꞿ가-￿\U0001f000-\U0001ffff]")

_mergers: dict[int, PairMerger] = {}


def byte_symbols() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable characters of Latin-1 stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(0x100 + others.index(b)) for b in range(256)]


class PairMerger:
    """Encodes texts to token ids, and decodes ids, with one byte-level tokenizer."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        spec = json.loads(definition)
        model, cut = spec["model"], spec["pre_tokenizer"] or {}
        if (
            model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges") or spec.get("normalizer")
            or cut.get("type") != "ByteLevel" or not cut["use_regex"] or cut["add_prefix_space"]
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        vocabulary = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.cutter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.size = max([*vocabulary.values(), *self.added.values()]) + 2
        symbols = byte_symbols()
        self.first_ids = np.array([vocabulary[s] for s in symbols])
        self.merges: list[tuple[int, int, int]] = []
        self.ranks: dict[int, int] = {}
        made = set(self.first_ids.tolist())
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            left, right, merged = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if merged in made or left not in made or right not in made:
                raise ValueError("a merge must come after those that make its parts, and make a new token")
            made.add(merged)
            self.merges.append((left, right, merged))
            self.ranks[left * self.size + right] = rank
        pairs = self.first_ids[:, None] * self.size + self.first_ids
        self.first_ranks = np.array([[self.ranks.get(p, -1) for p in row] for row in pairs.tolist()], dtype=np.int64)
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.token_bytes = [b""] * self.size
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, number in self.added.items():
            self.token_bytes[number] = token.encode()
        self.cached_words = cached_words
        self.words: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORDS.findall(text)
        if RECENT.search(text):
            return [text[start:end] for _, (start, end) in self.cutter.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def cut(self, text: str) -> list[str]:
        """The text's words; an added token is a word of its own."""
        if self.added_cut is None or not any(t in text for t in self.added):
            return self._words(text)
        found: list[str] = []
        for i, part in enumerate(self.added_cut.split(text)):
            found.extend([part] if i % 2 else self._words(part))
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids as unsigned 32-bit integers."""
        cut = [self.cut(t) for t in texts]
        new = set().union(*cut).difference(self.words)
        if len(self.words) + len(new) > self.cached_words:
            self.words = {}
            new = set().union(*cut)
        self.words.update({t: np.array([i], dtype="<u4").tobytes() for t, i in self.added.items()})
        learned = sorted(new.difference(self.added))
        self.words.update(zip(learned, self.merge([w.encode() for w in learned]), strict=True))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype="<u4") for words in cut]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        stop = self.size - 1  # stands between words and is part of no pair
        flat = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", dtype=np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words])
        edges = np.append(0, ends)
        symbol_array = self.first_ids[flat]
        symbol_array[edges] = stop
        rank_array = self.first_ranks[flat[:-1], flat[1:]]
        rank_array[edges[:-1]] = -1
        rank_array[ends - 1] = -1

        # The index: all positions of each rank, in ascending order.
        at = np.flatnonzero(rank_array >= 0)
        at = at[np.argsort(rank_array[at], kind="stable")]
        active, first = np.unique(rank_array[at], return_index=True)
        positions = dict(zip(active.tolist(), (p.tolist() for p in np.split(at, first[1:])), strict=True)) if len(at) else {}
        turns = sorted(positions)

        after_array = np.arange(1, len(flat) + 1)
        before_array = np.arange(-1, len(flat) - 1)
        symbols, after, before = memoryview(symbol_array), memoryview(after_array), memoryview(before_array)
        size, rank_of, merges = self.size, self.ranks.get, self.merges
        while turns:
            rank = heapq.heappop(turns)
            left, right, merged = merges[rank]
            places = positions.pop(rank)
            created: list[tuple[int, int]] = []
            if len(places) >= MANY and left != right:  # such occurrences never overlap, so they merge in one step
                i = np.array(places)
                j = after_array[i]
                valid = (symbol_array[i] == left) & (symbol_array[j] == right)
                i, j = i[valid], j[valid]
                k = after_array[j]
                symbol_array[i], symbol_array[j] = merged, -1
                after_array[i], before_array[k] = k, i
                h = before_array[i]
                created.extend(zip(h.tolist(), (symbol_array[h] * size + merged).tolist(), strict=True))
                created.extend(zip(i.tolist(), (merged * size + symbol_array[k]).tolist(), strict=True))
            else:
                for i in places:
                    j = after[i]
                    if symbols[i] != left or symbols[j] != right:
                        continue
                    k = after[j]
                    symbols[i], symbols[j] = merged, -1
                    after[i], before[k] = k, i
                    h = before[i]
                    created.append((h, symbols[h] * size + merged))
                    created.append((i, merged * size + symbols[k]))
            for place, pair in created:
                found = rank_of(pair)
                if found is not None:
                    if found in positions:
                        positions[found].append(place)
                    else:
                        positions[found] = [place]
                        heapq.heappush(turns, found)
        result = symbol_array
        alive = result >= 0
        ids = result[alive].astype("<u4").tobytes()
        bounds = 4 * (np.cumsum(alive)[edges] - 1)
        return [ids[start + 4 : end] for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids stand for; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def merger_for(definition: str) -> PairMerger:
    """The worker's merger for this tokenizer; its words outlive a single task."""
    key = hash(definition)
    if key not in _mergers:
        _mergers[key] = PairMerger(definition)
    return _mergers[key]


def encode_texts(docs: DataFrame, text: str = "text", tokenizer: str | None = None, **keep: Column) -> DataFrame:
    """The columns named in ``keep`` and ``ids``, the token ids of each whole text."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer, "byte_bpe_50k.json"))
    rows = docs.select(F.col(text).cast("string").alias("text"), *[c.alias(n) for n, c in keep.items()])
    names = [*keep, "ids"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_for(definition.value)
        for batch in short_batches(batches):
            found = merger.encode(texts_of(batch.column(0)))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, dtype="<u4"), *found]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], ids], names=names)

    return rows.mapInArrow(encode, T.StructType([*rows.schema.fields[1:], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(encoded: DataFrame, ids: str = "ids", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with one more column, the text that each row's ids stand for."""
    definition = encoded.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer, "byte_bpe_50k.json"))
    at, names = encoded.columns.index(ids), [*encoded.columns, text]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_for(definition.value)
        for batch in short_batches(batches):
            texts = [merger.decode(row or ()) for row in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=names)

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())]))


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, n_tokens`` and digests of every document's ids and of the text decoded from them."""
    decoded = decode_ids(encode_texts(docs, tokenizer=tokenizer, doc_id=F.col("doc_id")), tokenizer=tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
