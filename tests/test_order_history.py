"""Order history: late and repeated rows, batches in any order, and looks at past moments."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shoplens.operators.orders import current_orders
from shoplens.sources.tables import SCHEMAS
from shoplens.sources.tables import read_table as read_shop_table
from shoplens.streaming.order_history import OrderHistory, validity_intervals
from tests.conftest import plan_text

DAY = datetime(2024, 5, 1)
PLACED, SHIPPED, BACK = ((1, 7, "2024-05-01", 9.0, s, "ads", DAY + timedelta(d)) for s, d in (("placed", 0), ("shipped", 2), ("returned", 5)))
TIED = (1, 7, "2024-05-01", 9.0, "placed", "ads", DAY + timedelta(2))


def test_late_rows_find_their_place(spark, tmp_path):
    history = OrderHistory(spark, str(tmp_path / "history"))
    assert history.intervals().count() == 0
    for batch, rows in enumerate([[PLACED, PLACED], [BACK], [SHIPPED, TIED, PLACED], [BACK]]):
        history.add_batch(spark.createDataFrame(rows, SCHEMAS["order_feed"]), batch)
    history.add_batch(spark.createDataFrame([BACK], SCHEMAS["order_feed"]), 1)  # once more
    got = [(r.valid_from, r.valid_to, r.status) for r in history.intervals().orderBy("valid_from").collect()]
    at = [DAY + timedelta(d) for d in (0, 2, 5)]
    assert got == [(at[0], at[1], "placed"), (at[1], at[2], "shipped"), (at[2], None, "returned")]
    assert [r.status for r in history.at(at[2] - timedelta(seconds=1)).collect()] == ["shipped"]
    assert history.at(at[0] - timedelta(seconds=1)).count() == 0


def test_intervals_shuffle_the_changes_once(spark):
    changes = spark.createDataFrame([PLACED, SHIPPED, TIED], SCHEMAS["order_feed"])
    assert plan_text(validity_intervals(changes), "simple").count("Exchange hashpartitioning") == 1


def test_intervals_of_odd_rows(spark):
    # Made-up rows: without a time, without an order id, without a status, and repeated.
    untimed, unshipped = (*PLACED[:6], None), (*SHIPPED[:6], None)
    nameless = [(None, *row[1:]) for row in (PLACED, SHIPPED)]
    bare = (2, None, None, None, None, None, None)
    rows = [PLACED, SHIPPED, TIED, TIED, SHIPPED, unshipped, untimed, untimed, *nameless, *nameless, bare, bare]
    got = validity_intervals(spark.createDataFrame(rows, SCHEMAS["order_feed"])).select("order_id", "valid_from", "valid_to", "status")
    placed, shipped = DAY, DAY + timedelta(2)
    expected = [(1, None, placed, "shipped"), (1, placed, shipped, "placed"), (1, shipped, None, "shipped"),
                (None, placed, shipped, "placed"), (None, shipped, None, "shipped"), (2, None, None, None)]
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, expected))


def test_any_moment_equals_a_replay_up_to_it(spark, sf0001, tmp_path):
    feed = read_shop_table(spark, sf0001, "order_feed")
    history = OrderHistory(spark, str(tmp_path / "history"))
    for batch in range(3):
        history.add_batch(feed.where(F.pmod(F.xxhash64("order_id", "status"), F.lit(3)) == batch), batch)
    columns = ["order_id", "status", "customer_id", "order_date", "total_amount", "traffic_source"]
    for moment in (datetime(2023, 3, 1), datetime(2024, 10, 9, 12)):
        limit = F.lit(moment.isoformat()).cast("timestamp_ntz")
        replay = current_orders(feed.where(F.col("updated_at") <= limit)).select(*columns)
        valid = history.intervals().where((F.col("valid_from") <= limit) & (F.col("valid_to").isNull() | (F.col("valid_to") > limit)))
        for state in (history.at(moment).select(*columns), valid.select(*columns)):
            assert state.count() == replay.count() > 0 and state.exceptAll(replay).isEmpty()
