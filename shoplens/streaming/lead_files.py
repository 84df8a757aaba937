"""Clean lead CSV files as they land, remembering every email in Spark's state store.

The stream takes whole files, so each file's columns are bound by its own header, in any order, and a
file that can't be used (no ``full_name`` column) is reported and set aside without stopping the others.
The rows that pass the row checks are grouped by email in a streaming aggregation.  Its state is
the first row of each email with the times of the first and the last batch that brought it.  Both times
are equal only when an email is new, and only new emails leave the aggregation.  So a batch looks up its own emails
in the state and never reads what earlier batches wrote.  The aggregation combines rows before its shuffle, so the many
rows without an email, which count as one key, don't meet in one task.

Two Parquet tables are kept, partitioned by ``batch_id``: the first row of each email, with ``kept`` telling
whether its date is valid too, and the report with a row per file.  A batch that is repeated after a crash gets the
same files, time and state from the checkpoint, and replaces its own partitions.

For many millions of emails, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which keeps state
on disk.  A file is parsed in one task, which holds its bytes and its text.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import ymd_date
from ..functions.text import has_text, strip_ws
from ..plans.leads import LEAD_COLUMNS, age_out_of_range, email_lacks_at, null_missing_text, numeric_age
from .tables import files_per_batch, read_table

FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
PARSED_FIELDS = ["source_file", "landed_at", "line_no", "rows_before", "problem", *LEAD_COLUMNS]
PARSED_SCHEMA = "source_file STRING, landed_at TIMESTAMP, line_no BIGINT, rows_before BIGINT, problem STRING, " + ", ".join(
    f"{c} STRING" for c in LEAD_COLUMNS
)
CLEANED_COLUMNS = ["source_file", *LEAD_COLUMNS]
FIRSTS_SCHEMA = (
    "source_file STRING, line_no BIGINT, "
    + ", ".join(f"{c} {'DOUBLE' if c == 'age' else 'STRING'}" for c in LEAD_COLUMNS)
    + ", kept BOOLEAN, batch_id BIGINT"
)
REPORT_SCHEMA = "source_file STRING, rows_before BIGINT, rows_after BIGINT, problem STRING, batch_id BIGINT"
ROWS_AT_ONCE = 10_000


def parse_lead_file(content: bytes) -> Iterator[list[str | None]]:
    """The lead columns of each data line of a headed CSV file, None for absent ones.

    Raises ``ValueError`` if the header has no ``full_name``.
    """
    lines = csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline=""))
    header = next(lines, [])
    if "full_name" not in header:
        raise ValueError("no full_name column")
    places = [header.index(c) if c in header else None for c in LEAD_COLUMNS]
    for values in lines:
        if values:
            yield [values[p] if p is not None and p < len(values) else None for p in places]


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per data line, and a last one per file (without a line number) with its number of lines."""
    types = {"landed_at": pa.timestamp("us", "UTC"), "line_no": pa.int64(), "rows_before": pa.int64()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, types.get(n, pa.string())) for n, c in zip(PARSED_FIELDS, columns, strict=True)], names=PARSED_FIELDS
        )

    for batch in batches:
        for name, landed_at, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows, line_no, problem = [], 0, None
            try:
                for values in parse_lead_file(content):
                    line_no += 1
                    rows.append((name, landed_at, line_no, None, None, *values))
                    if len(rows) == ROWS_AT_ONCE:
                        yield batch_of(rows)
                        rows = []
            except (ValueError, csv.Error) as error:
                problem = str(error)
            rows.append((name, landed_at, None, line_no, problem, *[None] * len(LEAD_COLUMNS)))
            yield batch_of(rows)


def new_leads(files: DataFrame, folder: str) -> DataFrame:
    """From a stream of whole files, in update mode: the first row of each new email, and a row per file.

    ``folder`` is the landing folder; a file's name is its path below it.
    """
    root = folder.split("://")[-1].rstrip("/") + "/"
    name = F.substring("path", F.instr("path", F.lit(root)) + len(root), F.length("path"))
    named = files.select(name.alias("source_file"), "modificationTime", "content")
    rows = null_missing_text(named.mapInArrow(_parse, PARSED_SCHEMA))
    is_file = F.col("line_no").isNull()
    usable = has_text("full_name") & ~age_out_of_range(numeric_age("age")) & ~email_lacks_at("email_address")
    rows = rows.where(is_file | usable).withColumns(
        {"full_name": strip_ws("full_name"), "location": strip_ws("location"), "age": numeric_age("age")}
    )
    file_key = F.when(is_file, F.concat_ws("\n", "source_file", F.col("landed_at").cast("string")))
    place = ["landed_at", "source_file", "line_no"]
    first = F.struct(*place, "rows_before", "problem", *LEAD_COLUMNS)
    seen = rows.withColumn("batch_time", F.current_timestamp())
    grouped = seen.groupBy(file_key.alias("file_key"), F.col("email_address").alias("email_key")).agg(
        F.min(first).alias("first"), F.min("batch_time").alias("since"), F.max("batch_time").alias("until")
    )
    return grouped.where("since = until").select("first.*")


class LeadFileTables:
    """The tables that cleaning landed lead files keeps."""

    def __init__(self, firsts: str, report: str):
        self.firsts, self.report = firsts, report

    def read_cleaned(self, spark: SparkSession) -> DataFrame:
        """The cleaned leads, one per email."""
        return read_table(spark, self.firsts, FIRSTS_SCHEMA).where("kept").select(*CLEANED_COLUMNS)

    def read_report(self, spark: SparkSession) -> DataFrame:
        """``rows_before, rows_after`` per file; ``problem`` tells why a file was set aside."""
        return read_table(spark, self.report, REPORT_SCHEMA)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one batch of :func:`new_leads`."""
        stamp = F.lit(batch_id).cast("long").alias("batch_id")
        batch = batch.persist()
        try:
            kept = ymd_date("date_joined").isNotNull().alias("kept")
            leads = batch.where("line_no is not null").select("source_file", "line_no", *LEAD_COLUMNS, kept, stamp)
            after = leads.groupBy("source_file").agg(F.count_if("kept").alias("rows_after"))
            files = batch.where("line_no is null").join(after, "source_file", "left")
            report = files.select("source_file", "rows_before", F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"), "problem", stamp)
            for table, path in ((leads, self.firsts), (report, self.report)):
                table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
        finally:
            batch.unpersist()


def start_lead_files(
    spark: SparkSession,
    folder: str,
    tables: LeadFileTables,
    checkpoint: str,
    max_files: int = 100,
    available_now: bool = True,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Start cleaning the CSV files below ``folder``: those there now, or with ``available_now=False`` all to come.

    Files are taken by modification time, up to ``max_files`` per batch, or up to ``max_bytes`` if
    given.  Within a batch the first row of an email is the one in the earliest file, so the result does not depend on either.
    """
    options = files_per_batch(max_files, max_bytes) | {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).options(**options).load(folder)
    writer = new_leads(files, folder).writeStream.outputMode("update").foreachBatch(tables.write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def clean_landed_files(
    spark: SparkSession, folder: str, tables: LeadFileTables, checkpoint: str, max_files: int = 100, max_bytes: int | None = None
) -> None:
    """Clean every file that has landed since the last run with this ``checkpoint``, then stop."""
    start_lead_files(spark, folder, tables, checkpoint, max_files, max_bytes=max_bytes).awaitTermination()
