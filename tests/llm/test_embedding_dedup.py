"""Embedding links against all cosines."""

import numpy as np

from shoplens.llm import embedding_dedup as ed


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [rng.standard_normal(16) for _ in range(300)]
    rows += [rows[i % 5] + 0.12 * rng.standard_normal(16) for i in range(120)]
    rows += [rows[0]] * 50 + [rows[1] * 1e200, rows[2] * 1e-200]
    vectors = [[float(x) for x in r] for r in rows]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16, [], vectors[3][:8]]
    table = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in ed.link_embeddings(spark.createDataFrame(table, "vec_id long, embedding array<double>, n_links int")).collect()}
    unit = ed.unit_vectors(np.array(rows))
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.arange(len(rows))
    while True:
        new = np.minimum(label, np.where(near, label[None, :], len(rows)).min(axis=1))
        if (new == label).all():
            break
        label = new
    assert [got[i].n_links for i in range(len(rows))] == near.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == label.tolist()
    for i in range(len(rows), len(table)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ed, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(6)
    centre = rng.standard_normal(8)
    table = [(i, [float(x) for x in centre + 0.01 * rng.standard_normal(8)]) for i in range(100)]
    got = ed.link_embeddings(spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(99, 0)}


def test_no_rows(spark):
    assert ed.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
