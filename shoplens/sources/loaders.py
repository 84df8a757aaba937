"""Typed loaders for the shop's orders, customers and products.

Each loader reads either a headed CSV export (path ending in ``.csv``) or a
Parquet table, keeps the declared column types and fails with
FileNotFoundError when the input is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import iso_date
from .csv import conversion_failures, convert, is_csv_path, load_table_csv, open_reader, read_csv
from .tables import SCHEMAS


class OrderDateError(ValueError):
    """Raised in strict mode when order dates fail to parse."""


def load_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A shop table from CSV or Parquet, with its declared column names and types."""
    if is_csv_path(path):
        return load_table_csv(spark, path, table)
    df = open_reader(spark, "parquet", [path])
    schema = SCHEMAS[table]
    cols = [f.strip().split(" ") for f in schema.split(",")]
    return df.select(*[F.col(name).cast(dtype) for name, dtype in cols])


def load_orders(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """The order feed with ``order_date`` as TIMESTAMP_NTZ at midnight, or NULL.

    Only text that is exactly a valid YYYY-MM-DD date converts.  With ``strict``
    the load fails, naming a few examples, when any non-NULL date does not parse.
    """
    feed = load_table(spark, path, "order_feed")
    if strict:
        bad = feed.where(F.col("order_date").isNotNull() & iso_date("order_date").isNull())
        examples = [r[0] for r in bad.select("order_date").limit(5).collect()]
        if examples:
            raise OrderDateError(f"order_date values that are not YYYY-MM-DD dates, e.g. {examples}")
    return feed.withColumn("order_date", iso_date("order_date").cast("timestamp_ntz"))


def load_orders_file(
    spark: SparkSession, path: str, types: dict[str, str], date_column: str = "order_date", strict: bool = False
) -> DataFrame:
    """Orders from a CSV file in the caller's own layout: exactly the columns and types of ``types``.

    Text ids such as C001 stay text.  ``date_column`` becomes the TIMESTAMP_NTZ at midnight when
    it is exactly a valid YYYY-MM-DD date, else NULL.  With ``strict``, values that do not
    convert raise an error; ``sources.csv.conversion_failures`` counts them.
    """
    raw = read_csv(spark, path, ", ".join(f"`{c}` STRING" for c in types))
    texts = {c: "STRING" if c == date_column else t for c, t in types.items()}
    schema = ", ".join(f"`{c}` {t}" for c, t in texts.items())
    if strict:
        failed = {c: n for c, n in conversion_failures(raw, schema).items() if n}
        if date_column in types:
            unread = raw.where(F.col(date_column).isNotNull() & iso_date(date_column).isNull()).count()
            failed |= {date_column: unread} if unread else {}
        if failed:
            raise ValueError(f"{path} has values that do not convert, per column: {failed}")
    orders = convert(raw, schema)
    if date_column not in types:
        return orders
    return orders.withColumn(date_column, iso_date(date_column).cast("timestamp_ntz"))


def load_customers(spark: SparkSession, path: str) -> DataFrame:
    """Customers with their 17 declared columns; dates stay text, nothing is trimmed."""
    return load_table(spark, path, "customers")


def load_products(spark: SparkSession, path: str) -> DataFrame:
    """The product catalogue; names keep quotes and padding."""
    return load_table(spark, path, "products")


# Reference SQL (DuckDB) for the loaders over the Parquet tables.
LOAD_ORDERS_SQL = """
SELECT * REPLACE (
  CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS order_date)
FROM order_feed
"""

LOAD_CUSTOMERS_SQL = "SELECT * FROM customers"

LOAD_PRODUCTS_SQL = "SELECT * FROM products"
