"""Forecast how many units of each product will be ordered in the next four weeks.

A forecast is the product's mean sales over some of the last four-week periods, times a growth factor.  How many
periods, which factor, and whether a bulk line counts in full are settings that suit the shop as a whole.
They are chosen by trying every combination on periods that have already ended, each forecast from what was known
before it began.  Only order rows known before the cut-off are read, so later rows change no forecast.

Order lines are summed per product and period first; all trials work on these sums, which grow with the catalogue only.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date
from ..operators.lines import distinct_lines
from ..operators.orders import version_number
from ..session import written

CUT_OFF = date(2024, 12, 1)
PERIOD_DAYS = 28
PERIODS_AVERAGED = (1, 2, 3, 4, 6, 8, 13)
GROWTH = tuple(round(0.8 + 0.05 * i, 2) for i in range(13))
BULK_UNITS = 10  # a line's units beyond these are left out where bulk orders don't count in full
TRIALS = 4  # periods before the cut-off that forecasts are tried on
SETTINGS = ["periods", "bulk", "growth"]
REPEAT_LAST = (1, True, 1.0)  # the settings that repeat the last period's sales

log = logging.getLogger(__name__)


def _periods_before(day: str, cut_off: date) -> Column:
    """0 for the last period before ``cut_off``, 1 for the one before it, and so on."""
    return F.floor((F.datediff(F.lit(cut_off.isoformat()).cast("date"), day) - 1) / PERIOD_DAYS).cast("int")


def period_sales(items: DataFrame, feed: DataFrame, cut_off: date = CUT_OFF) -> DataFrame:
    """``product_id, sold, known, units, usual_units``: sales of past periods, by when the orders became known.

    ``sold`` and ``known`` count periods back from ``cut_off``.
    """
    rows = feed.where(F.col("updated_at") < F.lit(cut_off.isoformat()).cast("timestamp_ntz"))
    rows = rows.select("order_id", iso_date("order_date").alias("day"), version_number().alias("version"), "updated_at")
    orders = rows.groupBy("order_id").agg(F.max_by("day", "version").alias("day"), F.min("updated_at").cast("date").alias("known_on"))
    orders = orders.where(F.col("day") < F.lit(cut_off.isoformat()).cast("date"))
    orders = orders.select("order_id", _periods_before("day", cut_off).alias("sold"), _periods_before("known_on", cut_off).alias("known"))
    orders = orders.where(F.col("sold") < TRIALS + max(PERIODS_AVERAGED))
    units = F.greatest("quantity", F.lit(0))
    return distinct_lines(items).join(orders, "order_id").groupBy("product_id", "sold", "known").agg(
        F.sum(units).alias("units"), F.sum(F.least(units, F.lit(BULK_UNITS))).alias("usual_units")
    )


def trial_forecasts(sales: DataFrame, periods: list[int]) -> DataFrame:
    """``product_id, period, actual, periods, bulk, growth, expected`` for every combination of settings.

    Each of ``periods`` is forecast from sales before it that were known before it; -1 is the period after the cut-off.
    Products without sales in a period and the ones before it have no row.
    """
    each = sales.withColumn("period", F.explode(F.array(*[F.lit(p) for p in periods])))
    back = F.col("sold") - F.col("period")
    usable = (back >= 1) & (F.col("known") > F.col("period"))
    means = [
        (F.coalesce(F.sum(F.when(usable & (back <= n), F.col(units))), F.lit(0)) / n).alias(f"{units}_{n}")
        for n in PERIODS_AVERAGED for units in ("units", "usual_units")
    ]
    actual = F.coalesce(F.sum(F.when(back == 0, F.col("units"))), F.lit(0)).alias("actual")
    summed = each.where(back >= 0).groupBy("product_id", "period").agg(actual, *means)
    choices = F.array(*[
        F.struct(F.lit(n).alias("periods"), F.lit(units == "units").alias("bulk"), F.col(f"{units}_{n}").alias("mean"))
        for n in PERIODS_AVERAGED for units in ("units", "usual_units")
    ])
    tried = summed.select("product_id", "period", "actual", F.explode(choices).alias("c")).select("product_id", "period", "actual", "c.*")
    tried = tried.withColumn("growth", F.explode(F.array(*[F.lit(g) for g in GROWTH])))
    return tried.withColumn("expected", F.col("mean") * F.col("growth")).drop("mean")


def choose_settings(sales: DataFrame) -> tuple[tuple[int, bool, float], dict[str, float]]:
    """The settings with the least error over the last periods, and how well the same choice did before.

    The quality has ``error`` and ``repeat_error``: the summed differences from real sales in the last period before
    the cut-off, for settings chosen from earlier periods only, and for repeating the sales of the period before it.
    """
    errors = trial_forecasts(sales, list(range(TRIALS))).groupBy("period", *SETTINGS).agg(
        F.sum(F.abs(F.col("actual") - F.col("expected"))).alias("error")
    )
    found = {(r.period, (r.periods, r.bulk, r.growth)): r.error for r in errors.collect()}  # one row per setting and period

    def best(periods: range) -> tuple[int, bool, float]:
        totals: dict[tuple[int, bool, float], float] = {}
        for (period, settings), error in found.items():
            if period in periods:
                totals[settings] = totals.get(settings, 0.0) + error
        return min(totals, key=lambda s: (totals[s], s), default=REPEAT_LAST)

    tested = best(range(1, TRIALS))
    quality = {"error": found.get((0, tested), 0.0), "repeat_error": found.get((0, REPEAT_LAST), 0.0)}
    return best(range(TRIALS)), quality


def forecast_demand(items: DataFrame, feed: DataFrame, products: DataFrame, cut_off: date = CUT_OFF) -> DataFrame:
    """``product_id, expected_units`` in the four weeks from ``cut_off`` on, one row per product.

    Products never sold before get 0.  The error on an earlier period goes to the log.
    """
    lines = items.select("order_id", "line_no", "customer_id", "product_id", "quantity", "unit_price", "discount")
    sales = written(period_sales(lines, feed, cut_off), "period-sales")
    settings, quality = choose_settings(sales)
    log.info("forecast from %s; tested on the last period before %s: %s", dict(zip(SETTINGS, settings, strict=True)), cut_off, quality)
    chosen = [F.col(c) == F.lit(v) for c, v in zip(SETTINGS, settings, strict=True)]
    forecast = trial_forecasts(sales, [-1]).where(chosen[0] & chosen[1] & chosen[2]).select("product_id", "expected")
    return products.select("product_id").join(forecast, "product_id", "left").select(
        "product_id", F.coalesce("expected", F.lit(0.0)).alias("expected_units")
    )
