"""Phrase mining against a plain count in Python."""

import random
import re
from collections import Counter

import pytest

from shoplens.llm import phrase_mining as pm
from tests.llm.rows import documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_count, top):
    """The best phrases of (doc_id, text, lang, source) rows, by their definition."""
    counts = {}
    for _, text, lang, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in frequent.items():
            if len(phrase) == 2 and any(phrase in (p[:2], p[1:]) and 100 * b >= 50 * a for p, b in frequent.items() if len(p) == 3):
                continue
            score, _, left, right = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["New", "york", "new", "City", "the", "of", "é", "été", "a", "x\x1cy", "\x00", "blue", "moon"]
    found = [(i, "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\r"]) for _ in range(60)), rng.choice(["en", None]), "a") for i in range(40)]
    found += [(100, None, None, None), (101, "", "fr", "a"), (102, " ,. ", "en", "a"), (103, "la la la la la la la la la la la la", "fr", "a")]
    return found + [(104, prose(9, 20_000), "en", "a"), (104, prose(9, 20_000), "en", "a")]


def test_phrases_equal_plain_count(spark, rows):
    got = pm.collocations(documents(spark, rows, "phrase"), top=150)
    assert sorted(map(tuple, got.collect())) == expected(rows, 10, 150)
    assert pm.collocations(documents(spark, [])).count() == 0


def test_sample_does_not_change_the_result(spark, rows):
    docs = documents(spark, rows)

    def mined(share):
        return sorted(map(tuple, pm.frequent_phrases(docs, sample_share=share).collect()))

    assert mined(0.0) == mined(0.1) == mined(1.0)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3 * 10**12 + 7, 3 * 10**12 + 11, 4 * 10**12 + 1
    counts = spark.createDataFrame([("en", 2, "x y", a), ("en", 1, "x", left), ("en", 1, "y", right)], pm.COUNTS)
    assert pm.score_phrases(counts).first().score == 10**6 * a * a // (left * right)


@pytest.mark.parametrize("longer", ["in new york", "new york in"])
def test_phrases_inside_a_longer_one_are_left_out(spark, longer):
    rows = [(i, longer if i % 3 else "new york", "en", "a") for i in range(30)]
    got = sorted(map(tuple, pm.collocations(documents(spark, rows)).collect()))
    assert got == expected(rows, 10, 2000) and [r[2] for r in got] == [longer]
