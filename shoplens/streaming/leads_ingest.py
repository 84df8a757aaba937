"""Incremental lead cleaning: clean lead files as they land, one lead per email across all files.

Landed lead files are read by a Structured Streaming file source in landing
order; ``foreachBatch`` applies the cleaning steps of the batch job to each
micro-batch and keeps two Parquet tables, each partitioned by ``batch_id``:

- ``ingested``: per batch, the first row of every email (missing emails as one
  NULL key) not seen in an earlier batch, with ``kept`` telling whether it also
  passed the date check.  The kept rows are the cleaned leads; all rows together
  are the emails already seen, so the first row per email in input order decides
  across all files, even when its date fails and so removes a later valid twin;
- ``report``: rows read and kept per landed source file.

A batch reads ``ingested`` only from earlier batches and overwrites only its own
partitions, so a replay after a crash gives the same rows and never doubles
them; the stream checkpoint records which files each batch took.  Files are
expected to land in input order (received_at, source_file); earlier output is
never changed by later files, and a file landed twice adds nothing, because all
of its emails (or its missing-email key) were seen the first time.

Looking up a batch's emails among the seen ones is a semi join with the batch's
email list as the build side, so the seen emails are only scanned (one string
column), never shuffled or built into a hash table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import ymd_date
from ..operators.ranking import first_per_key
from ..plans.leads import (
    CLEAN_COLUMNS,
    INPUT_ORDER,
    drop_blank_names,
    filter_age_range,
    filter_valid_email,
    null_missing_text,
    strip_whitespace,
)
from ..sources.tables import SCHEMAS
from .tables import files_per_batch, read_table

REPORT_SCHEMA = "source_file STRING, rows_before BIGINT, rows_after BIGINT, batch_id BIGINT"
INGESTED_SCHEMA = (
    "source_file STRING, line_no BIGINT, full_name STRING, email_address STRING, age DOUBLE, gender STRING, "
    "phone_number STRING, location STRING, country STRING, date_joined STRING, lead_source STRING, "
    "utm_campaign STRING, utm_medium STRING, notes STRING, is_subscribed STRING, kept BOOLEAN, batch_id BIGINT"
)


def _overwrite_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


class LeadTables:
    """Paths of the incremental lead tables."""

    def __init__(self, ingested: str, report: str):
        self.ingested, self.report = ingested, report

    def read_ingested(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.ingested, INGESTED_SCHEMA)

    def read_cleaned(self, spark: SparkSession) -> DataFrame:
        """The cleaned leads: every kept row of every batch."""
        return self.read_ingested(spark).where(F.col("kept")).select(*CLEAN_COLUMNS)

    def read_report(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.report, REPORT_SCHEMA)


class LeadBatchWriter:
    """``foreachBatch`` function cleaning one micro-batch of landed lead rows."""

    def __init__(self, tables: LeadTables):
        self.tables = tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is used by the cleaning and by the per-file counts; keep it
        # for the duration of the batch instead of reading its files twice.
        batch = batch.persist()
        try:
            self._write(batch, batch_id)
        finally:
            batch.unpersist()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bid = F.lit(batch_id).cast("long")
        rows = null_missing_text(batch)
        candidates = filter_valid_email(filter_age_range(strip_whitespace(drop_blank_names(rows))))
        firsts = first_per_key(candidates, "email_address", [F.col(c) for c in INPUT_ORDER])
        seen = self.tables.read_ingested(spark).where(F.col("batch_id") < batch_id).select("email_address")
        emails = firsts.select(F.col("email_address").alias("email"))
        hits = seen.join(emails, seen["email_address"].eqNullSafe(emails["email"]), "left_semi")
        new = firsts.join(
            hits.select(F.col("email_address").alias("seen_email")),
            firsts["email_address"].eqNullSafe(F.col("seen_email")),
            "left_anti",
        )
        ingested = new.select(*CLEAN_COLUMNS, ymd_date("date_joined").isNotNull().alias("kept")).withColumn(
            "batch_id", bid
        )
        _overwrite_batch(ingested, self.tables.ingested)
        kept = (
            self.tables.read_ingested(spark)
            .where((F.col("batch_id") == batch_id) & F.col("kept"))
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows_after"))
        )
        before = batch.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_before"))
        report = before.join(kept, "source_file", "left").select(
            "source_file",
            "rows_before",
            F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
            bid.alias("batch_id"),
        )
        _overwrite_batch(report, self.tables.report)


def start_leads_ingest(
    spark: SparkSession,
    source_path: str,
    tables: LeadTables,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start cleaning landed lead files (Parquet with the leads columns) into ``tables``.

    A batch takes up to ``max_bytes_per_trigger`` if given, however many files that are.
    """
    stream = (
        spark.readStream.schema(SCHEMAS["leads"])
        .options(**files_per_batch(max_files_per_trigger, max_bytes_per_trigger))
        .parquet(source_path)
    )
    writer = stream.writeStream.foreachBatch(LeadBatchWriter(tables)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_leads_ingest(
    spark: SparkSession,
    source_path: str,
    tables: LeadTables,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
) -> None:
    """Process every landed lead file now and wait until done."""
    query = start_leads_ingest(spark, source_path, tables, checkpoint_path, max_files_per_trigger, True, max_bytes_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
