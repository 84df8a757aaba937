"""Streaming jobs over landed files built by the test (orders and leads made up): restart, replay, late rows."""

import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from shoplens.operators.orders import current_orders
from shoplens.plans.leads import clean_leads
from shoplens.sources.tables import SCHEMAS
from shoplens.streaming import order_state
from shoplens.streaming.leads_ingest import LeadTables, run_leads_ingest
from shoplens.streaming.order_state import (
    OrderStateWriter,
    daily_from_orders,
    read_current_orders,
    read_daily_revenue,
    reduce_versions,
    run_order_state,
)
from tests.conftest import plan_text

T = dt.datetime(2024, 6, 1, 8, 0, 0)


def land(spark, rows, schema, folder, name, stamp):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.utime(os.path.join(path, f), (stamp, stamp))


def order(oid, status, hours, day="2024-06-01", total=100.0):
    return (oid, 1, day, total, status, "Email", T + dt.timedelta(hours=hours))


BATCH_A = [order(1, "placed", 0), order(2, "placed", 1, "2024-06-02", 50.0)]
BATCH_B = [order(1, "shipped", 5), order(2, "cancelled", 6, "2024-06-02", 50.0), order(3, "placed", 7, "bad")]
# A late row: older than what is already known for order 1, arriving last.
BATCH_C = [order(1, "placed", 0), order(1, "delivered", 9), order(4, "placed", 2, "2024-05-30", 20.0)]


def test_order_state_survives_restart_and_late_rows(spark, tmp_path):
    landing = str(tmp_path / "landing")
    log, daily, ckpt = str(tmp_path / "log"), str(tmp_path / "daily"), str(tmp_path / "ckpt")
    now = time.time()
    land(spark, BATCH_A, SCHEMAS["order_feed"], landing, "a", now - 300)
    land(spark, BATCH_B, SCHEMAS["order_feed"], landing, "b", now - 200)
    glob = os.path.join(landing, "*", "*.parquet")
    run_order_state(spark, glob, log, ckpt, daily_path=daily)
    first = {r.order_id: r.status for r in read_current_orders(spark, log).collect()}
    assert first == {1: "shipped", 2: "cancelled", 3: "placed"}

    # Restart with the same checkpoint after a new file lands: only the new file is read.
    land(spark, BATCH_C, SCHEMAS["order_feed"], landing, "c", now - 100)
    run_order_state(spark, glob, log, ckpt, daily_path=daily)
    all_rows = spark.createDataFrame(BATCH_A + BATCH_B + BATCH_C, SCHEMAS["order_feed"])
    expected = sorted(tuple(r) for r in current_orders(all_rows, with_versions=True).collect())
    got = sorted(tuple(r) for r in read_current_orders(spark, log).collect())
    assert got == expected

    days = {str(r.day): (r.orders, r.net_orders, r.net_revenue) for r in read_daily_revenue(spark, daily).collect()}
    assert days == {"2024-06-01": (1, 1, 100.0), "2024-06-02": (1, 0, None), "2024-05-30": (1, 1, 20.0)}


def test_replaying_a_batch_changes_nothing(spark, tmp_path):
    log, daily = str(tmp_path / "log"), str(tmp_path / "daily")
    writer = OrderStateWriter(log, daily)
    a = spark.createDataFrame(BATCH_A, SCHEMAS["order_feed"])
    b = spark.createDataFrame(BATCH_B, SCHEMAS["order_feed"])
    writer(a, 0)
    writer(b, 1)
    before = sorted(tuple(r) for r in read_current_orders(spark, log).collect())
    daily_before = sorted(tuple(r) for r in read_daily_revenue(spark, daily).collect())
    writer(b, 1)
    writer(a, 0)
    assert sorted(tuple(r) for r in read_current_orders(spark, log).collect()) == before
    assert sorted(tuple(r) for r in read_daily_revenue(spark, daily).collect()) == daily_before


def test_batches_write_in_proportion_to_their_rows(spark, tmp_path):
    state = str(tmp_path / "state")
    writer = OrderStateWriter(state)
    rng = random.Random(5)
    latest = dict.fromkeys(range(1000), "placed")
    writer(spark.createDataFrame([order(i, "placed", 0) for i in latest], SCHEMAS["order_feed"]), 0)
    stored = 1000
    for batch_id in range(1, 15):
        ids = rng.sample(sorted(latest), 200)
        status = "shipped" if batch_id < 10 else "delivered"
        latest |= dict.fromkeys(ids, status)
        writer(spark.createDataFrame([order(i, status, batch_id) for i in ids], SCHEMAS["order_feed"]), batch_id)
        stored += spark.read.parquet(f"{state}/batch_id={batch_id}").count()
    # Full copies only in batches 6 and 12; the second one makes all rows before the first one useless.
    assert stored == 1000 + 12 * 200 + 2 * 1000
    kept = sorted(int(d.split("=")[1]) for d in os.listdir(state) if d.startswith("batch_id="))
    assert kept == list(range(6, 15))
    assert {r.order_id: r.status for r in read_current_orders(spark, state).collect()} == latest


@pytest.mark.parametrize("with_daily", [False, True])
def test_a_full_copy_reads_the_stored_orders_once(spark, tmp_path, monkeypatch, with_daily):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream; adaptive plans are printed twice
    state, scans = str(tmp_path / "state"), []
    write = order_state._overwrite_partitions

    def noted(df, path, cols):
        if path == state:
            scans.append(plan_text(df, "simple").count("FileScan parquet"))
        write(df, path, cols)

    monkeypatch.setattr(order_state, "_overwrite_partitions", noted)
    writer = OrderStateWriter(state, str(tmp_path / "daily") if with_daily else None)
    writer(session.createDataFrame(BATCH_A, SCHEMAS["order_feed"]), 0)
    writer(session.createDataFrame(BATCH_B, SCHEMAS["order_feed"]), 1)
    assert os.listdir(f"{state}/batch_id=1") == ["full=true"]
    assert scans == [0, 1]


def test_odd_batches_of_the_order_feed(spark, tmp_path):
    # Made-up rows: an empty batch, repeated rows, a row without values, and orders without an id, which match no other batch.
    state, daily = str(tmp_path / "state"), str(tmp_path / "daily")
    nameless = [order(None, "placed", 1), order(None, "placed", 2, total=30.0)]
    bare = (7, None, None, None, None, None, None)
    batches = [[], [order(1, "placed", 0)] * 2 + nameless[:1], [], [order(1, "placed", 0), bare, bare], nameless[1:]]
    for batch_id, rows in enumerate(batches):
        writer = OrderStateWriter(state, daily) if batch_id in (0, 3) else writer
        writer(spark.createDataFrame(rows, SCHEMAS["order_feed"]), batch_id)
    got = {r.order_id: (r.status, r.total_amount, r.versions) for r in read_current_orders(spark, state).collect()}
    assert got == {1: ("placed", 100.0, 1), 7: (None, None, 1), None: ("placed", 30.0, 1)}
    assert [tuple(r)[1:] for r in read_daily_revenue(spark, daily).collect()] == [(3, 3, 230.0)]


def test_daily_revenue_moves_with_status(spark):
    rows = spark.createDataFrame(BATCH_A + BATCH_B, SCHEMAS["order_feed"])
    got = {str(r.day): r.net_revenue for r in daily_from_orders(reduce_versions(rows)).collect()}
    assert got == {"2024-06-01": 100.0, "2024-06-02": None}


def lead(file, line, email, date="2023-05-07", received=T, name="Asha"):
    # Made-up lead rows.
    return (file, line, received, name, email, "30", "F", "9000000000", "Pune", "India", date, "web",
            None, None, None, "True")


def test_lead_ingest_matches_batch_cleaning_and_ignores_relanding(spark, tmp_path):
    f1 = [lead("in/a.csv", 1, "x@example.com", date="2023-02-30"), lead("in/a.csv", 2, None),
          lead("in/a.csv", 3, "y@example.com")]
    f2 = [lead("in/b.csv", 1, "x@example.com", received=T + dt.timedelta(days=1)),
          lead("in/b.csv", 2, "z@example.com", received=T + dt.timedelta(days=1)),
          lead("in/b.csv", 3, None, received=T + dt.timedelta(days=1))]
    landing = str(tmp_path / "landing")
    now = time.time()
    land(spark, f1, SCHEMAS["leads"], landing, "1", now - 300)
    land(spark, f2, SCHEMAS["leads"], landing, "2", now - 200)
    land(spark, f1, SCHEMAS["leads"], landing, "3", now - 100)
    tables = LeadTables(str(tmp_path / "ingested"), str(tmp_path / "report"))
    run_leads_ingest(spark, os.path.join(landing, "*", "*.parquet"), tables, str(tmp_path / "ckpt"))

    got = sorted((r.source_file, r.line_no) for r in tables.read_cleaned(spark).collect())
    whole = spark.createDataFrame(f1 + f2 + f1, SCHEMAS["leads"])
    expected = sorted((r.source_file, r.line_no) for r in clean_leads(whole).collect())
    assert got == expected == [("in/a.csv", 2), ("in/a.csv", 3), ("in/b.csv", 2)]

    report = sorted((r.batch_id, r.source_file, r.rows_before, r.rows_after) for r in tables.read_report(spark).collect())
    assert report == [(0, "in/a.csv", 3, 2), (1, "in/b.csv", 3, 1), (2, "in/a.csv", 3, 0)]
    assert tables.read_cleaned(spark).where(F.col("line_no").isNull()).count() == 0

    # However many files there are, a batch takes all that fit into its bytes.
    at_once = LeadTables(str(tmp_path / "ingested_at_once"), str(tmp_path / "report_at_once"))
    files = os.path.join(landing, "*", "*.parquet")
    run_leads_ingest(spark, files, at_once, str(tmp_path / "ckpt_at_once"), max_bytes_per_trigger=1 << 20)
    assert sorted((r.source_file, r.line_no) for r in at_once.read_cleaned(spark).collect()) == expected
    assert [r.batch_id for r in at_once.read_report(spark).select("batch_id").distinct().collect()] == [0]
