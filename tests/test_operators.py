"""Reusable operators: current orders, top-1 per key, global numbering, components (made-up rows)."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components, key_links
from shoplens.operators.orders import current_orders
from shoplens.operators.ranking import first_per_key, number_rows
from shoplens.sources.tables import SCHEMAS
from tests.conftest import plan_text

T = dt.datetime(2024, 3, 1, 12, 0, 0)


def feed_row(order_id, status, minutes, total=100.0):
    return (order_id, 7, "2024-03-01", total, status, "Email", T + dt.timedelta(minutes=minutes))


def test_latest_version_wins_whatever_the_arrival_order(spark):
    rows = [
        feed_row(1, "placed", 0),
        feed_row(1, "delivered", 60),
        feed_row(1, "shipped", 30),
        feed_row(2, "shipped", 10),
        feed_row(2, "cancelled", 10),
        feed_row(2, "shipped", 10),
        feed_row(3, "returned", 5),
        feed_row(3, "delivered", 5),
    ]
    expected = {1: ("delivered", 3), 2: ("cancelled", 2), 3: ("returned", 2)}
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, SCHEMAS["order_feed"]).repartition(3)
        got = {r.order_id: (r.status, r.versions) for r in current_orders(df, with_versions=True).collect()}
        assert got == expected


def test_first_per_key_handles_a_hot_null_key(spark):
    n = 2000
    rows = [(i, None if i % 3 else f"k{i % 7}", i % 11) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, key string, score long").repartition(8)
    out = first_per_key(df, "key", [-F.col("score"), F.col("id")])
    got = {r.key: r.id for r in out.collect()}
    best = {}
    for i, k, s in rows:
        if k not in best or (-s, i) < (-best[k][1], best[k][0]):
            best[k] = (i, s)
    assert got == {k: v[0] for k, v in best.items()}
    plan = plan_text(out)
    # A partial aggregate before the shuffle keeps one candidate per key per task.
    assert "partial_min" in plan and "Window" not in plan


def test_number_rows_is_a_dense_total_order(spark):
    rows = [(i, float(random.Random(i).randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v double")
    out = number_rows(df, [F.desc("v"), F.asc("id")], "n", ranges=5).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.n, r.id) for r in out) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def _brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        find(node)
        by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {node: min(g) for g in groups.values() for node in g}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 15)), min_size=1, max_size=60))
def test_components_match_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "node long, key long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _brute_components(pairs)


def test_components_follow_long_chains(spark):
    pairs = [(i, k) for i in range(30) for k in (i, i + 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "node long, key long")).collect()}
    assert set(got.values()) == {0}


def test_a_hot_key_is_split_over_several_tasks(spark):
    rows = spark.range(400_000, numPartitions=8).selectExpr("id AS node", "CASE WHEN id % 2 = 0 THEN -1 ELSE id DIV 4 END AS key")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        links = key_links(rows)
        assert len(links.toPandas()) == 199_999 + 100_000
        assert "skew=true" in links._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
