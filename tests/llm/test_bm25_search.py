"""BM25 search against scoring every document."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import bm25_search as bm
from tests.llm.rows import documents, prose


def plain_search(rows, queries, k):
    words = [(i, (t or "").lower().split()) for i, t, _, _ in rows]
    df = Counter(w for _, ws in words for w in set(ws))
    mean = sum(len(ws) for _, ws in words) / len(words)
    for query, text in queries:
        scores = []
        for i, ws in words:
            tf, norm = Counter(ws), 1.2 * (0.25 + 0.75 * len(ws) / mean)
            score = sum(
                math.log1p((len(rows) - df[w] + 0.5) / (df[w] + 0.5)) * tf[w] * 2.2 / (tf[w] + norm)
                for w in set((text or "").lower().split()) if tf[w]
            )
            if score:
                scores.append((-round(score, 7), i))
        yield query, sorted(scores)[:k]


def test_results_equal_brute_force(spark):
    rows = [(i, prose(i % 170, 10 + i % 40), "en", "a") for i in range(200)] + [(500, None, None, None), (501, "", "en", "a"), (3, "rare word", "en", "a")]
    docs = documents(spark, rows, "rank").repartition(3)
    queries = [(r[0], r[1]) for r in rows if r[0] % 20 == 0] + [(900, "nothing matches zzz"), (901, None), (902, "RARE")]
    got = {}
    for r in bm.search(docs, spark.createDataFrame(queries, "query_id long, text string"), k=5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], -round(r.score, 7), r.doc_id))
    want = {q: [(n + 1, *s) for n, s in enumerate(found)] for q, found in plain_search(rows, queries, 5) if found}
    assert {q: sorted(v) for q, v in got.items()} == want


def test_no_rows(spark):
    empty = documents(spark, [])
    queries = empty.select(F.col("doc_id").alias("query_id"), "text")
    assert bm.search(empty, queries).count() == 0


def test_a_task_returns_only_the_best_of_all_its_shards():
    rows = [(i, prose(i % 70, 30 + i % 9), None, None) for i in range(400)]
    codes = [bm.term_codes(r[1]) for r in rows]
    terms = [np.unique(codes[i]) for i in (0, 7)]
    held = Counter(t for c in codes for t in set(c.tolist()))
    idf = [np.array([math.log1p((400 - held[t] + 0.5) / (held[t] + 0.5)) for t in own.tolist()]) for own in terms]
    best = bm.Best(np.array([0, 7]), 5)
    for at in range(0, 400, 80):
        shard = bm.Shard(np.arange(at, at + 80), codes[at : at + 80], sum(map(len, codes)) / 400)
        best.search(shard, np.array([0, len(terms[0]), len(terms[0]) + len(terms[1])]), np.concatenate(terms), np.concatenate(idf))
    want = {(q, key) for q, found in plain_search(rows, [(0, rows[0][1]), (7, rows[7][1])], 5) for _, key in found}
    got = best.rows().to_pydict()
    assert len(got["query"]) == 10 and set(zip(got["query"], got["key"], strict=True)) == want
