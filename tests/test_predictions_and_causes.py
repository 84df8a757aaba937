"""Repeat-order scores on a later period, and causes planted in made-up sums."""

from datetime import date

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoplens.plans import repeat_orders as ro
from shoplens.plans.revenue_causes import slice_scores
from shoplens.sources.tables import SCHEMAS, read_table


def test_scores_rank_customers_and_ignore_later_rows(spark, data_root, tmp_path):
    feed = read_table(spark, f"{data_root}/sf0.1", "order_feed")
    model, quality = ro.learn(feed)
    assert quality["ranking"] > 0.55 and abs(quality["mean_score"] - quality["share_returned"]) < 0.1
    model.save(str(tmp_path / "model"))
    scored = ro.score(feed, PipelineModel.load(str(tmp_path / "model")))
    orders = ro.known_orders(feed, date(2100, 1, 1))
    again = orders.where("day >= '2024-10-01' and day < '2024-12-30'").select("customer_id", F.lit(1.0).alias("again")).distinct()
    tested = scored.join(again, "customer_id", "left").fillna(0.0, ["again"]).cache()
    assert BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="again").evaluate(tested) > 0.55
    means = tested.agg(F.avg("score"), F.avg("again")).first()
    assert abs(means[0] - means[1]) < 0.1

    early = feed.where("updated_at < timestamp_ntz'2024-10-01'")
    later = early.limit(500).withColumns({"updated_at": F.expr("timestamp_ntz'2024-10-01'"), "order_date": F.lit("2024-08-01")})
    model_again, _ = ro.learn(early.union(later))
    same = ro.score(early.union(later), model_again).withColumnRenamed("score", "other").join(scored, "customer_id", "full")
    assert same.where("other is null or score is null or abs(other - score) > 1e-9").isEmpty()


def test_models_work_in_a_session_with_observations(spark):
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = [(float(i % 2), *[0.0] * (len(ro.FEATURES) - 1)) for i in range(20)]
    labelled = spark.createDataFrame(rows, ro.FEATURES).withColumn("again", F.col(ro.FEATURES[0]))
    scored = ro.fit(labelled).transform(labelled)
    assert BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="again").evaluate(scored) == 1.0


def test_nothing_to_learn_from_is_an_error(spark):
    with pytest.raises(ValueError, match="nothing to learn from"):
        ro.learn(spark.createDataFrame([], SCHEMAS["order_feed"]))


def test_smallest_combination_with_the_loss_comes_first(spark):
    rows = [(s, c, n, 100.0, 5.0 if (s, c, n) == ("ads", "lamps", "in") else 98.0) for s in ("ads", "mail", "web") for c in ("lamps", "pens") for n in ("in", "us")]
    sums = spark.createDataFrame(rows, "source string, category string, country string, revenue_before double, revenue_after double")
    found = slice_scores(sums).orderBy(F.col("score").desc()).collect()
    best = found[0]
    assert (best.source, best.category, best.country, best.lost) == ("ads", "lamps", "in", 93.0)

    # Every slice equals a plain sum over its rows.
    for r in found:
        inside = [x for x in rows if all(v in (None, x[i]) for i, v in enumerate((r.source, r.category, r.country)))]
        b, a = sum(x[3] for x in inside), sum(x[4] for x in inside)
        expected = b * (sum(x[4] for x in rows) - a) / (sum(x[3] for x in rows) - b)
        assert float(r.revenue_before) == b and r.expected_after == pytest.approx(expected) and r.score == pytest.approx((expected - a) ** 2 / expected, abs=0.01)
    assert slice_scores(sums.limit(0)).isEmpty()
