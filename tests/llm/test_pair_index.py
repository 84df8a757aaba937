"""Pair-index encoding against the tokenizers library."""

import hashlib
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import pair_index
from shoplens.llm.tokenizing import tokenizer_json
from tests.llm.rows import documents, prose

PIECES = [" ", " ", "\n", "\t", "\x1c", "\x85", "́", "a", "aaa", "B.", "é", "Σ", "1", "½", "7", "'s", "'S", "!?", "<|endoftext|>", "<|end",
          "中文", "the", " committee", "  ", " ", "ﬁ", "\U0001f600", "\U00011db1", "Ᲊ", "\0"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_texts_equal_the_library(library):
    merger = pair_index.PairMerger(tokenizer_json(None, "byte_bpe_50k.json"), cached_words=300)
    rng = random.Random(5)
    for _ in range(300):
        texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(14))) for _ in range(20)]
        texts.append("".join(rng.choice("aeinrst") for _ in range(60)))
        for text, ids in zip(texts, merger.encode(texts), strict=True):
            want = library.encode(text, add_special_tokens=False).ids
            assert ids.tolist() == want, text
            assert merger.decode(ids.tolist()) == library.decode(want, skip_special_tokens=False) == text


def test_every_byte_and_broken_ids(library):
    merger = pair_index.PairMerger(tokenizer_json(None, "byte_bpe_50k.json"))
    for text in (bytes(range(128)).decode(), "".join(map(chr, range(128, 0x900))), "a" * 30_001, "ab" * 9_000, " " * 999 + "x"):
        ids = merger.encode([text])[0].tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
    rng = random.Random(6)
    for _ in range(200):
        ids = [rng.randrange(50257) for _ in range(6)]
        assert merger.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_documents_with_odd_rows(spark, library):
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, prose(3, 9000), "en", "a"), (3, prose(3, 9000), "en", "a"), (4, "é <|endoftext|> 中", "en", "a")]
    got = pair_index.encode_and_decode(documents(spark, rows, "ids")).collect()
    want = []
    for key, text, _, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((key, len(ids), *(hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text or ""))))
    assert sorted(map(tuple, got)) == sorted(want)
    assert pair_index.encode_and_decode(documents(spark, [])).count() == 0
    null_ids = spark.range(1).select(F.lit(None).cast("array<int>").alias("ids"))
    assert pair_index.decode_ids(null_ids).first().text == ""


def test_other_tokenizers_are_refused():
    spec = json.loads(tokenizer_json(None, "byte_bpe_50k.json"))
    spec["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="must come after"):
        pair_index.PairMerger(json.dumps(spec))
    with pytest.raises(ValueError, match="only plain"):
        pair_index.PairMerger(tokenizer_json(None, "word_bpe_49k.json"))
