"""Words of many documents as integer codes, so that tasks count them with array operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from .batches import short_batches

CHUNK_WORDS = 2_000_000


@dataclass(frozen=True)
class WordChunk:
    """The words of some whole documents of one group: ``distinct[codes]``, document after document."""

    group: str
    distinct: pa.BinaryArray
    codes: np.ndarray
    lengths: np.ndarray


def word_hashes(groups: str | list[str], words: list[bytes]) -> np.ndarray:
    """An unsigned 64-bit hash of each word together with its group: one for all words, or one for each."""
    if isinstance(groups, str):
        seed = xxhash.xxh64_intdigest(groups.encode())
        return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))
    seeds = {g: xxhash.xxh64_intdigest(g.encode()) for g in set(groups)}
    return np.fromiter((xxhash.xxh64_intdigest(w, seeds[g]) for g, w in zip(groups, words, strict=True)), np.uint64, len(words))


def word_chunks(
    batches: Iterable[pa.RecordBatch], words_of: Callable[[bytes], list[bytes]], chunk_words: int = CHUNK_WORDS
) -> Iterator[WordChunk]:
    """Chunks of about ``chunk_words`` words; a document is never cut.

    The batches hold the group's name and the text's UTF-8 bytes.
    """
    held: dict[str, tuple[list[bytes], list[int]]] = {}
    size = 0
    for batch in short_batches(batches):
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            found = words_of(text)
            words, lengths = held.setdefault(group, ([], []))
            words.extend(found)
            lengths.append(len(found))
            size += len(found)
            if size >= chunk_words:
                yield from _coded(held)
                held, size = {}, 0
    yield from _coded(held)


def _coded(held: dict[str, tuple[list[bytes], list[int]]]) -> Iterator[WordChunk]:
    for group, (words, lengths) in held.items():
        coded = pa.array(words, pa.binary()).dictionary_encode()
        yield WordChunk(group, coded.dictionary, coded.indices.to_numpy().astype(np.int64), np.array(lengths))
