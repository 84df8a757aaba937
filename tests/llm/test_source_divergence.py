"""Source comparison against a plain count in Python."""

import re
from collections import Counter

import numpy as np

from shoplens.llm import source_divergence as sd
from shoplens.llm.key_filter import build_filter
from tests.llm.rows import documents, prose

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, top):
    """The comparison of (doc_id, text, lang, source) rows, by its definition."""
    counts, held = {}, {}
    for _, text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        held.setdefault(lang or "", Counter()).update(set(terms))
    found = []
    for lang, sources in counts.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def profile(count, kept=kept):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // total for t in kept}

        profiles = {s: profile(c) for s, c in sources.items()}
        q = profile(sum(sources.values(), Counter()))
        for s, p in profiles.items():
            pairs = [(-sum((p[t] - o[t]) ** 2 // (p[t] + o[t]) for t in kept), r.encode()) for r, o in profiles.items() if r != s]
            terms = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t.encode()) for t in kept if sources[s][t] and p[t] > q[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, i.decode(), -v, rank + 1) for rank, (v, i) in enumerate(sorted(items))]
    return sorted(found)


def result(df):
    return sorted(map(tuple, df.select("lang", "source", "part", "item", "value", "rank").collect()))


def test_comparison_equals_plain_count(spark):
    long = "x" * 300
    rows = [(i, prose(i % 30, 40 + i) + (" Ärger ÄRGER Zebra" if i % 3 else " zebra-stripes") + f" {long}{'y' if i % 2 else ''} {long}", "en", f"s{i % 4}") for i in range(60)]
    rows += [(100 + i, f"mot{i} été", "fr", "s1") for i in range(20)] + [(200, None, None, None), (201, "", "en", None), (202, "one", "de", "b"), (203, "two", "de", "a")]
    rows += [(300, prose(1, 12_000), "en", "s0"), (300, prose(1, 12_000), "en", "s0")]
    got = result(sd.compare_sources(documents(spark, rows, "term"), min_docs=10, top_terms=5))
    assert got == expected(rows, 10, 5)
    assert any(r[3].startswith("xxx") for r in got)
    assert sd.compare_sources(documents(spark, [])).count() == 0


def test_group_names_are_kept_apart(spark):
    rows = [(i, "same words here", lang, source) for i, (lang, source) in enumerate([("a", "1:b"), ("a1", ":b"), ("a", "b"), ("1", "a")] * 3)]
    assert result(sd.compare_sources(documents(spark, rows), min_docs=2)) == expected(rows, 2, 10)


def test_shares_are_exact_beyond_64_bits():
    count, total = np.array([0, 1, 7 * 10**14, 9 * 10**15]), np.array([3, 7, 9 * 10**14 + 1, 9 * 10**15])
    assert sd.parts_per_billion(count, total).tolist() == [1 + 10**9 * c // t for c, t in zip(count.tolist(), total.tolist(), strict=True)]


def test_filter_never_misses_a_member(spark):
    rng = np.random.default_rng(1)
    keys = rng.integers(-(2**63), 2**63 - 1, 5000)
    made = build_filter(spark.createDataFrame([(int(k),) for k in keys] + [(None,)], "key long"), 5000)
    assert made.has(keys.view(np.uint64)).all()
    assert made.has(rng.integers(-(2**63), 2**63 - 1, 5000).view(np.uint64)).mean() < 0.05
    assert not build_filter(spark.createDataFrame([], "key long"), 0).has(keys.view(np.uint64)).any()
