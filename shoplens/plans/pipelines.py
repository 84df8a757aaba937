"""File-to-file jobs: lead cleaning, order feed quarantine and the clean customer table.

Each job reads its input, writes with as few actions as it can, and reports
counts observed during the write itself, so reporting costs no extra scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..sources.csv import PLACE, is_csv_path, open_reader, read_csv, read_written_csv, write_csv
from ..sources.tables import SCHEMAS
from .customers import impute_missing_gender, normalize_customers
from .leads import INPUT_ORDER, observed_clean_leads
from .validation import GENDER_CODES, order_feed_reason

# Types of the cleaned lead output.
CLEAN_LEADS_SCHEMA = (
    "source_file STRING, line_no BIGINT, full_name STRING, email_address STRING, age DOUBLE, gender STRING, "
    "phone_number STRING, location STRING, country STRING, date_joined STRING, lead_source STRING, "
    "utm_campaign STRING, utm_medium STRING, notes STRING, is_subscribed STRING"
)

# Why a feed row cannot be loaded, in the order the reasons are tested.
QUARANTINE_REASONS = ["missing_date", "bad_date", "missing_total", "negative_total"]


def read_leads(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Lead rows from CSV files or a Parquet table, and the columns that give their input order.

    CSV rows that carry no landing columns are ordered by file name and place in the file.
    """
    if not is_csv_path(path):
        return open_reader(spark, "parquet", [path]), INPUT_ORDER
    rows = read_csv(spark, path, with_place=True)
    if not set(INPUT_ORDER) <= set(rows.columns):
        return rows, PLACE
    landed = {"line_no": F.col("line_no").try_cast("bigint"), "received_at": F.col("received_at").try_cast("timestamp_ntz")}
    return rows.drop(*PLACE).withColumns(landed), INPUT_ORDER


def clean_leads_file(spark: SparkSession, input_path: str, output_path: str) -> dict[str, int]:
    """Clean leads and write the survivors as headed CSV to ``output_path``.

    The input needs a ``full_name`` column; steps whose column is absent are skipped.
    Earlier output at ``output_path`` is replaced.  Returns ``rows_before`` and
    ``rows_after``, observed while writing.
    """
    leads, order = read_leads(spark, input_path)
    cleaned, before, after = observed_clean_leads(leads, order)
    write_csv(cleaned, output_path)
    return {"rows_before": before.get["rows"], "rows_after": after.get["rows"]}


clean_customer_data = clean_leads_file
"""The lead cleaning job under the name used for the raw marketing customer file."""


def read_clean_leads(spark: SparkSession, path: str, schema: str = CLEAN_LEADS_SCHEMA) -> DataFrame:
    """Read back the output of :func:`clean_leads_file` with its types."""
    return read_written_csv(spark, path, schema)


def quarantine_order_feed(feed: DataFrame, orders_path: str, quarantine_path: str) -> dict[str, int]:
    """Write loadable feed rows to ``orders_path`` and the rest, with ``reason``, to ``quarantine_path``.

    Both outputs are Parquet and replace earlier output.  Returns rows per reason
    and ``loaded``, counted by observation during the two writes.
    """
    tagged = feed.withColumn("reason", order_feed_reason())
    bad_obs, good_obs = Observation("quarantined"), Observation("loaded")
    reasons = [F.count_if(F.col("reason") == r).alias(r) for r in QUARANTINE_REASONS]
    (
        tagged.where(F.col("reason").isNotNull())
        .observe(bad_obs, *reasons)
        .write.mode("overwrite")
        .parquet(quarantine_path)
    )
    (
        tagged.where(F.col("reason").isNull())
        .drop("reason")
        .observe(good_obs, F.count(F.lit(1)).alias("loaded"))
        .write.mode("overwrite")
        .parquet(orders_path)
    )
    return {**bad_obs.get, **good_obs.get}


def write_clean_customers(customers: DataFrame, output_path: str) -> dict[str, int]:
    """Write the cleaned customer table (Parquet); report rows and gender rule failures.

    The gender rule (M, F, Other) is checked before missing genders are filled,
    since the fill value ``Unknown`` is itself outside the rule.  The check is an
    observation on the write, not another scan.
    """
    obs = Observation("clean_customers")
    g = F.col("gender")
    checked = normalize_customers(customers).observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(g.isNotNull() & ~g.isin(GENDER_CODES)).alias("gender_rule_failures"),
    )
    impute_missing_gender(checked).write.mode("overwrite").parquet(output_path)
    return dict(obs.get)
