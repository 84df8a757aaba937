"""Headed CSV in and out, with declared types bound by column name.

Spark's CSV reader binds an explicit schema by position, binds every file by the
first file's header, and only nulls empty fields; landed files reorder columns
and spell missing values as ``NA``, ``n/a``, ``NaN`` and the like.  So every
column is read as text under its own file's header name, missing-value tokens
become NULL, and each column is cast by name.  ``multiLine`` keeps quoted line
breaks inside one field.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import null_if_missing
from .tables import SCHEMAS

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def open_reader(spark: SparkSession, fmt: str, paths: list[str], **options) -> DataFrame:
    """``spark.read`` of ``paths`` that raises FileNotFoundError naming a missing path."""
    try:
        return spark.read.options(**options).format(fmt).load(paths)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or ""):
            raise FileNotFoundError(f"input not found: {', '.join(paths)}") from exc
        raise


def _as_struct(schema: str | T.StructType) -> T.StructType:
    return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


def _cast(c, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        low = F.lower(c)
        return F.when(low == "true", True).when(low == "false", False)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # Whole numbers may have been written as 28.0 by other tools; a fraction is not cut off.
        return F.when(c.rlike(r"^[+-]?[0-9]+(\.0*)?\z"), F.regexp_replace(c, r"\..*", "").try_cast(dtype))
    return c.try_cast(dtype)


# Read-side marker for a quoted empty field (``""``), so it can come back as empty
# text while an unquoted empty field reads as NULL.  Text never holds U+0000.
_EMPTY_MARK = "\u0000"

# Numbers without a leading zero, as written in CSV files.
WHOLE_RE = r"^[+-]?(0|[1-9][0-9]*)\z"
NUMBER_RE = r"^[+-]?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _layouts(spark: SparkSession, paths: list[str]) -> list[tuple[list[str], list[str]]]:
    """``(column names, files)`` per distinct header line, in order of the first file that has it."""
    lines = open_reader(spark, "text", paths).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id")).alias("place"),
    )
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    found = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    parsed = [(next(csv.reader([r["header"].lstrip("\ufeff")]), []), [unquote(f) for f in r["files"]]) for r in found]
    return sorted(parsed, key=lambda layout: layout[1][0])


# Helper columns that give a row's place: its file, the split's offset, and its place in the split.
PLACE = ["__file", "__split", "__row"]


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | T.StructType | None = None,
    na_tokens: bool = True,
    multi_line: bool = True,
    with_place: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read headed CSV files into typed columns, binding each file's columns by its own header.

    Spark binds every file by the first file's header, so files whose columns come
    in another order would mix up values.  Here each file's first line is looked up
    first, and the files of each distinct header are then read together, with
    Spark's own header handling.  A header must be one line.  With
    ``multi_line=False`` large files are split across tasks; fields must then hold no
    line breaks.

    ``schema`` names the wanted columns and types; without it, every column of
    any file comes back as text, NULL where a file lacks it.  Fields that are empty or,
    with ``na_tokens``, a missing-value token read as NULL; every other text is returned
    exactly, padding included.  Values that do not convert are NULL, or with ``strict``
    raise ``ValueError`` with their number per column.  ``with_place`` adds the columns
    :data:`PLACE`, which sort rows by file path and place in the file.  A header-only file
    gives zero rows; a missing path raises FileNotFoundError; a file lacking a wanted column
    raises ValueError.
    """
    paths = [path] if isinstance(path, str) else list(path)
    layouts = _layouts(spark, paths)
    struct = _as_struct(schema) if schema is not None else None
    if struct is None:
        names = dict.fromkeys(name for header, _ in layouts for name in header)
        struct = T.StructType([T.StructField(name, T.StringType()) for name in names])
    for header, files in layouts if schema is not None else []:
        lacking = [f.name for f in struct.fields if f.name not in header]
        if lacking:
            raise ValueError(f"CSV file {files[0]} has a header {header} lacking columns {lacking}")
    options = dict(_CSV_OPTIONS, multiLine=str(multi_line).lower())
    if not na_tokens:
        options["emptyValue"] = _EMPTY_MARK
    parts = []
    for header, files in layouts:
        raw = spark.read.options(**options).schema(", ".join(f"c{i} string" for i in range(len(header)))).csv(files)
        place = [
            F.col("_metadata.file_path").alias(PLACE[0]),
            F.col("_metadata.file_block_start").alias(PLACE[1]),
            F.monotonically_increasing_id().alias(PLACE[2]),
        ]
        texts = [
            (_present(f"c{header.index(f.name)}", na_tokens) if f.name in header else F.lit(None).cast("string")).alias(f.name)
            for f in struct.fields
        ]
        parts.append(raw.select(*texts, *(place if with_place else [])))
    if not parts:
        return spark.createDataFrame([], struct)
    text = reduce(DataFrame.unionAll, parts)
    if strict:
        failed = {name: n for name, n in conversion_failures(text, struct).items() if n}
        if failed:
            raise ValueError(f"CSV at {path} has values that do not convert, per column: {failed}")
    return text.select(*[_cast(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in struct.fields], *(PLACE if with_place else []))


def _present(name: str, na_tokens: bool):
    c = F.col(name)
    return null_if_missing(c) if na_tokens else F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)


def convert(text: DataFrame, schema: str | T.StructType) -> DataFrame:
    """Text columns cast to the types of ``schema``; values that do not convert are NULL."""
    return text.select(*[_cast(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in _as_struct(schema).fields])


def conversion_failures(text: DataFrame, schema: str | T.StructType) -> dict[str, int]:
    """For each column, the number of non-empty texts that do not convert to its type in ``schema``."""
    fields = _as_struct(schema).fields
    bad = [F.count_if(F.col(f"`{f.name}`").isNotNull() & _cast(F.col(f"`{f.name}`"), f.dataType).isNull()) for f in fields]
    row = text.agg(*[b.alias(f"n{i}") for i, b in enumerate(bad)]).first()
    return {f.name: row[i] for i, f in enumerate(fields)}


def infer_types(text: DataFrame) -> DataFrame:
    """``column, type, non_missing``: the first type that fits all present values of each text column.

    BOOLEAN, BIGINT, DOUBLE, else STRING.  Digits with a leading zero stay text, so ids and
    phone numbers survive.  Every value counts, in one pass.
    """
    names = text.columns
    counts = []
    for name in names:
        c = F.col(f"`{name}`")
        whole = c.rlike(WHOLE_RE) & c.try_cast("bigint").isNotNull()
        counts += [F.count(c), F.count_if(F.lower(c).isin("true", "false")), F.count_if(whole), F.count_if(c.rlike(NUMBER_RE))]
    row = text.agg(*[c.alias(f"n{i}") for i, c in enumerate(counts)])
    cells = F.array(*[
        F.struct(F.lit(name).alias("column"), *[F.col(f"n{4 * i + j}").alias(k) for j, k in enumerate(("n", "flags", "wholes", "numbers"))])
        for i, name in enumerate(names)
    ])
    fits = (
        F.when(F.col("n") == 0, "STRING").when(F.col("flags") == F.col("n"), "BOOLEAN")
        .when(F.col("wholes") == F.col("n"), "BIGINT").when(F.col("numbers") == F.col("n"), "DOUBLE").otherwise("STRING")
    )
    return row.select(F.inline(cells)).select("column", fits.alias("type"), F.col("n").alias("non_missing"))


def read_inferred_csv(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """Read CSV files nobody has described, with the types that :func:`infer_types` finds."""
    text = read_csv(spark, path, **options)
    types = {r["column"]: r["type"] for r in infer_types(text).collect()}
    kinds = {"STRING": T.StringType(), "BOOLEAN": T.BooleanType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType()}
    return text.select(*[_cast(F.col(f"`{c}`"), kinds[types[c]]).alias(c) for c in text.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV into folder ``path``, replacing earlier output.

    Fields with quotes, commas or line breaks are quoted with doubled quotes; NULL is
    an empty field while empty text is written as ``""``; padding is kept.
    """
    (
        df.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_written_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read back a folder written by :func:`write_csv` from ``df`` with columns ``schema``.

    Every file of the folder carries the same header in the schema's order, so
    columns bind by position without a per-file header pass.  NULL stays NULL,
    empty text stays empty, and missing-value tokens such as ``NA`` stay text.
    """
    struct = _as_struct(schema)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in struct.fields])
    options = dict(_CSV_OPTIONS, multiLine="true", emptyValue=_EMPTY_MARK, enforceSchema="false")
    raw = spark.read.options(**options).schema(text_schema).csv(path)

    def text(name: str):
        c = F.col(f"`{name}`")
        return F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)

    return raw.select([_cast(text(f.name), f.dataType).alias(f.name) for f in struct.fields])


def load_table_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed CSV export of one shop table with that table's declared types."""
    return read_csv(spark, path, SCHEMAS[table])


def is_csv_path(path: str) -> bool:
    """Whether a path names CSV input by its extension (``.csv`` file or folder)."""
    return path.lower().rstrip("/").endswith(".csv")


# Reference SQL (DuckDB): a CSV round trip of the catalogue gives the catalogue back.
CSV_SINK_SQL = "SELECT * FROM products"
