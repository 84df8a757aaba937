"""SimHash groups against a comparison of every two fingerprints."""

import numpy as np
import xxhash

from shoplens.llm import simhash_dedup as sh
from tests.llm.rows import documents, prose


def plain_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    n = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), seed=42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps):
    """``{id: smallest id reachable}`` by comparing every two."""
    ids = sorted(fps)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if group[a] < group[b] and (fps[a] ^ fps[b]).bit_count() <= 4:
                    group[b] = group[a]
                    changed = True
    return group


def test_fingerprints_follow_their_definition():
    for text in [None, "", " \t\x0b", "one", "One TWO three", "Ä B c d e", prose(1, 400), "a b c d e f", "x " * 300_000]:
        assert sh.simhash(text) == (plain_simhash(text) if len(text or "") < 10_000 else sh.simhash("x x x x"))


def test_groups_equal_brute_force(spark):
    base = prose(3, 300).split()
    rows = [(i, " ".join(base[:i] + ["changed"] + base[i + 1 :]), "en", "a") for i in range(30)]
    rows += [(100 + i, prose(50 + i, 60), "en", "a") for i in range(60)]
    rows += [(300, None, None, None), (301, "", "en", "a"), (302, rows[5][1], "en", "b"), (303, prose(50, 60), None, "a")]
    fps = {i: plain_simhash(t) for i, t, _, _ in rows}
    got = sh.near_duplicate_groups(documents(spark, rows, "fingerprint"))
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got.collect()} == {
        i: (fps[i], c) for i, c in plain_groups(fps).items()
    }


def test_grid_join_misses_no_pair_in_blocks(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.int64)
    fps = {int(c) for c in centres}
    for c in centres.tolist():
        for _ in range(20):
            c ^= sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 6), replace=False))
            fps.add(c)
    links = sh.near_links(spark.createDataFrame([(f,) for f in fps], "fp long"), 4, block_rows=7)
    group = plain_groups({f: f for f in fps})
    from shoplens.operators.components import connected_components

    members = links.union(links.select("centre", "centre"))
    got = {r.fp: r.component for r in connected_components(members, "fp", "centre").collect()}
    assert {f: got.get(f, f) for f in fps} == group


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", "en", "a"), (2, "A b c d e f", "en", "a"), (3, prose(9, 50), "en", "a"), (3, prose(9, 50), "en", "a")]
    docs = documents(spark, rows)
    kept = sh.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert sh.keep_one_per_group(documents(spark, [])).count() == 0
