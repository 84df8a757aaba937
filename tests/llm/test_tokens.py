"""Tokenizing, packing and token files (round trips against the tokenizer itself)."""

import bisect
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import sequence_packing as sp
from shoplens.llm import token_files as tf
from shoplens.llm.tokenizing import WordEncoder, tokenizer_json
from tests.llm.rows import documents, prose

PIECES = [" ", " ", "\n", "\t", "\x1c", "́", "a", "B.", "é", "Σ", "1", "7", "'s", ".", ",", "!", "<|endoftext|>", "中", "the", "  ", " ", "ﬁ"]
ROWS = [(i, prose(i, 5 + 13 * i), "en", "a") for i in range(40)] + [
    (100, None, None, None), (101, "", "en", "a"), (102, "! ! !", "en", "a"), (103, prose(7, 3000), "en", "a"), (103, prose(7, 3000), "en", "a"),
]


def ids_of(tokenizer, text):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_equals_whole_texts(name):
    encoder = WordEncoder(tokenizer_json(None, name), cached_words=50)
    rng = random.Random(1)
    assert encoder.rule
    for _ in range(5000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(12)))
        assert encoder.encode(text) == encoder.whole(text), text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_latin_letter_and_mark_equals_whole_texts(name):
    encoder = WordEncoder(tokenizer_json(None, name))
    for letter in filter(str.isalpha, map(chr, range(0x41, 0x260))):
        for text in (f"a {letter} b{letter}c!!\n{letter}d. {letter}?*", f"{letter} {letter}.e {letter}'s, {letter}. x"):
            assert encoder.encode(text) == encoder.whole(text), text


def test_a_known_word_is_not_encoded_again_before_marks(monkeypatch):
    encoder = WordEncoder(tokenizer_json(None, "byte_bpe_50k.json"))
    encoder.encode("the ma\u00f1ana tom! a*** b### c.")
    asked = []

    class Asked:
        def __getattr__(self, name):
            asked.append(name)
            raise AssertionError(name)

    monkeypatch.setattr(encoder, "tokenizer", Asked())
    assert len(encoder.encode("the ma\u00f1ana! tom*** ma\u00f1ana###")) and not asked


def test_plan_needs_as_few_sequences_as_packing_one_by_one():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.choice([7, 50, 200])
        counts = {rng.randint(1, capacity): rng.randint(1, 30) for _ in range(rng.randint(0, 40))}
        rooms, needed = [], 0
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                at = bisect.bisect_left(rooms, length)
                room = rooms.pop(at) if at < len(rooms) else capacity
                needed += room == capacity
                bisect.insort(rooms, room - length)
        used, placed = {}, {}
        for length, first, last, sequence, each, offset in sp.plan_slots(counts, capacity):
            for turn in range(last - first + 1):
                used.setdefault(sequence + turn // each, []).append((offset + turn % each * length, length))
                placed[length] = placed.get(length, 0) + 1
        assert placed == counts and len(used) == needed
        for parts in used.values():
            end = 0
            for offset, length in sorted(parts):
                assert offset == end
                end += length
            assert end <= capacity


def test_packed_sequences_hold_every_document(spark):
    docs = documents(spark, ROWS, "offset")
    packed = sp.pack_documents(docs, capacity=256, with_ids=True)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = {r.sequence_id: r.ids for r in sp.sequences(packed).collect()}
    texts = dict((i, t) for i, t, _, _ in ROWS)
    assert sum(r.length for r in rows) == sum(len(ids_of(tokenizer, t)) for _, t, _, _ in ROWS) == sum(map(len, whole.values()))
    for r in rows:
        want = ids_of(tokenizer, texts[r.doc_id])[r.start : r.start + 256]
        assert whole[r.sequence_id][r.offset : r.offset + r.length] == want.tolist()
        assert r.ids_crc32 == zlib.crc32(want.tobytes()) and r.start == 256 * r.piece
    assert sp.pack_documents(documents(spark, [])).count() == 0


def test_token_files_give_every_document_back(spark):
    got = sorted(tf.tokenize_to_files(documents(spark, ROWS, "start")).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    at = 0
    assert [r.doc_id for r in got] == sorted(i for i, _, _, _ in ROWS)
    texts = dict((i, t) for i, t, _, _ in ROWS)
    for r in got:
        ids = ids_of(tokenizer, texts[r.doc_id])
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert tf.tokenize_to_files(documents(spark, [])).count() == 0


def test_rows_and_masks_are_found_at_random(tmp_path):
    import pyarrow as pa

    path, ids = str(tmp_path / "t.arrow"), np.arange(40_000) % 60_000
    with pa.OSFile(path, "wb") as sink:
        writer = tf.TokenWriter(sink, wide=False, row_tokens=32)
        for at in range(0, len(ids), 777):
            writer.append(ids[at : at + 777])
        writer.append(np.array([5]))
        writer.close()
    file = tf.TokenFile(pa.memory_map(path))
    row, mask = file.row(700)
    assert row.tolist() == ids[700 * 32 : 701 * 32].tolist() and mask.all()
    row, mask = file.row(1250)
    assert row[0] == 5 and mask.tolist() == [True] + [False] * 31
    assert np.concatenate(list(file.ranges(8000, 20_000))).tolist() == ids[8000:28_000].tolist()
