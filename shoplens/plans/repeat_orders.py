"""Score how likely each customer is to order again soon, from a model fitted on earlier periods.

What is known about a customer on some day is summed up in a few figures: how many orders in all and lately, how long ago the
first and the last one were.  A logistic regression learns from the latest period that has already
ended which figures went with another order.  Before that, a model fitted one period earlier is tested on the period
that the final one learns from.  Only rows known before the cut-off are ever read, so later rows change no score.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date
from ..session import work_path, written

CUT_OFF = date(2024, 10, 1)
HORIZON_DAYS = 90
RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ["n_orders", "since_last", "since_first", "pace", *[f"orders_{d}" for d in RECENT_DAYS]]


def known_orders(feed: DataFrame, cut_off: date = CUT_OFF) -> DataFrame:
    """``customer_id, order_id, day, known_at`` of the orders in rows updated before ``cut_off``."""
    rows = feed.where(F.col("updated_at") < F.lit(cut_off.isoformat()).cast("timestamp_ntz")).withColumn("day", iso_date("order_date"))
    rows = rows.where("customer_id is not null and day is not null")
    return rows.groupBy("customer_id", "order_id", "day").agg(F.min("updated_at").alias("known_at"))


def customer_figures(orders: DataFrame, cut_off: date) -> DataFrame:
    """``customer_id`` and :data:`FEATURES` of everyone who had ordered, as far as known before ``cut_off``."""
    end = F.lit(cut_off.isoformat()).cast("date")
    known = orders.where((F.col("known_at") < end.cast("timestamp_ntz")) & (F.col("day") < end))
    age = F.datediff(end, "day")
    sums = known.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(age).alias("last"), F.max(age).alias("first"),
        *[F.count_if(age <= d).alias(f"n{d}") for d in RECENT_DAYS],
    )
    return sums.select(
        "customer_id", F.log1p("n").alias("n_orders"), F.log1p("last").alias("since_last"), F.log1p("first").alias("since_first"),
        F.log1p(F.col("n") / (F.col("first") + HORIZON_DAYS) * HORIZON_DAYS).alias("pace"),
        *[F.log1p(f"n{d}").alias(f"orders_{d}") for d in RECENT_DAYS],
    )


def labelled_figures(orders: DataFrame, cut_off: date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """The figures on ``cut_off`` with ``again``, 1.0 for customers who ordered within the horizon after it."""
    start, end = (F.lit(d.isoformat()).cast("date") for d in (cut_off, cut_off + timedelta(horizon_days)))
    buyers = orders.where((F.col("day") >= start) & (F.col("day") < end)).select("customer_id").distinct()
    figures = customer_figures(orders, cut_off)
    return figures.join(buyers.withColumn("again", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["again"])


def fit(labelled: DataFrame) -> PipelineModel:
    """A model of ``again``.

    It is stored and read back: a freshly fitted model holds on to the session, which Spark can't send to its tasks once
    anything in that session has been observed.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="figures")
    model = Pipeline(stages=[assembler, LogisticRegression(featuresCol="figures", labelCol="again", regParam=0.001)]).fit(labelled)
    path = work_path(labelled.sparkSession, "fitted-model")
    model.save(path)
    return PipelineModel.load(path)


def learn(feed: DataFrame, cut_off: date = CUT_OFF, horizon_days: int = HORIZON_DAYS) -> tuple[PipelineModel, dict[str, float]]:
    """The model for scores at ``cut_off``, and how well the same method did one period earlier.

    The quality has ``ranking`` (the share of pairs of a returning and another customer that are in the right order),
    ``mean_score`` and ``share_returned``.  Raises ``ValueError`` if nobody had ordered two periods before ``cut_off``.
    """
    orders = written(known_orders(feed, cut_off), "known-orders")
    period = timedelta(horizon_days)
    earlier, latest = (written(labelled_figures(orders, cut_off - n * period, horizon_days), "labelled") for n in (2, 1))
    if earlier.isEmpty():
        raise ValueError(f"no orders are known before {cut_off - 2 * period}, so there is nothing to learn from")
    tested = fit(earlier).transform(latest)
    ranking = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="again").evaluate(tested)
    means = tested.agg(F.avg(vector_to_array("probability")[1]).alias("score"), F.avg("again").alias("again")).first()
    return fit(latest), {"ranking": ranking, "mean_score": means["score"], "share_returned": means["again"]}


def score(feed: DataFrame, model: PipelineModel, cut_off: date = CUT_OFF) -> DataFrame:
    """``customer_id, score`` of everyone who had ordered before ``cut_off``.

    ``model`` comes from :func:`learn`, or from ``PipelineModel.load`` if an earlier run saved it.
    """
    scored = model.transform(customer_figures(known_orders(feed, cut_off), cut_off))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("score"))
