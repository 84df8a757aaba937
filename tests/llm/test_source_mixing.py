"""Source mixing against a plain water-filling."""

from shoplens.llm import source_mixing as sm
from tests.llm.rows import documents, prose


def plain_targets(sizes, weights, total, epochs):
    """Clamp and share out again until no source is above its limit."""
    target = {}
    open_ = set(sizes)
    while open_:
        left = total - sum(target.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= epochs * sizes[s]}
        if not full:
            return target | share
        target |= {s: epochs * sizes[s] for s in full}
        open_ -= full
    return target


ROWS = [(i, prose(i, 20 + i % 50), "en", f"s{i % 7}" if i % 11 else None) for i in range(400)]
ROWS += [(1000 + i, prose(2000 + i, 300), "en", "hot") for i in range(100)]
ROWS += [(2000, None, None, "s1"), (2001, "", "en", "only-empty"), (5, prose(5, 25), "en", "s5")]


def test_targets_are_met_to_the_word(spark):
    got = sm.words_taken(documents(spark, ROWS, "target")).collect()
    assert len(got) == len(ROWS)
    source = {i: s for i, _, _, s in ROWS}
    sizes, taken, targets = {}, {}, {}
    for r in got:
        s = source[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r.taken
        targets[s] = r.target
        assert r.taken <= 2 * r["size"]
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want = plain_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for s in sizes:
        assert abs(targets[s] - want[s]) < 1e-6 * max(1, want[s]) and abs(taken[s] - want[s]) <= 2


def test_the_mixture_holds_the_words_taken(spark):
    docs = documents(spark, ROWS).repartition(5)
    words = {r.doc_id: r.taken for r in sm.words_taken(docs).where("doc_id <> 5").collect()}
    mixed = sm.mix(docs)
    assert mixed.columns == docs.columns
    found = {}
    for r in mixed.where("doc_id <> 5").collect():
        found[r.doc_id] = found.get(r.doc_id, 0) + len((r.text or "").split())
    assert {i: n for i, n in words.items() if n} == {i: n for i, n in found.items() if n}


def test_no_rows(spark):
    assert sm.words_taken(documents(spark, [])).count() == 0 and sm.mix(documents(spark, [])).count() == 0
