"""Access to the shop's tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The shop's tables and their declared column types.
SCHEMAS = {
    "customers": (
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, phone STRING, gender STRING, "
        "age BIGINT, country STRING, city STRING, signup_date STRING, signup_source STRING, segment STRING, "
        "total_orders BIGINT, total_spent DOUBLE, avg_order_value DOUBLE, last_order_date STRING, "
        "is_subscribed BOOLEAN"
    ),
    "leads": (
        "source_file STRING, line_no BIGINT, received_at TIMESTAMP_NTZ, full_name STRING, email_address STRING, "
        "age STRING, gender STRING, phone_number STRING, location STRING, country STRING, date_joined STRING, "
        "lead_source STRING, utm_campaign STRING, utm_medium STRING, notes STRING, is_subscribed STRING"
    ),
    "order_feed": (
        "order_id BIGINT, customer_id BIGINT, order_date STRING, total_amount DOUBLE, status STRING, "
        "traffic_source STRING, updated_at TIMESTAMP_NTZ"
    ),
    "order_items": (
        "order_id BIGINT, line_no BIGINT, customer_id BIGINT, product_id STRING, quantity BIGINT, "
        "unit_price DOUBLE, discount DOUBLE"
    ),
    "products": "product_id STRING, name STRING, category_id STRING, base_price BIGINT, cost BIGINT",
    "categories": "category_id STRING, name STRING, margin DOUBLE",
    "marketing_campaigns": (
        "campaign_id STRING, campaign_name STRING, channel STRING, campaign_type STRING, start_date DATE, "
        "end_date DATE, budget BIGINT, spend DOUBLE, impressions BIGINT, clicks BIGINT, conversions BIGINT, "
        "revenue DOUBLE"
    ),
    "campaign_clicks": "click_id BIGINT, campaign_id STRING, customer_id BIGINT, clicked_at TIMESTAMP_NTZ",
    "site_events": (
        "event_id BIGINT, visitor_id BIGINT, happened_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, event_type STRING, "
        "order_id BIGINT, campaign_id STRING, props STRING"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir``: ``<name>.parquet`` if present, else ``<name>``."""
    p = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(p):
        return p
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one shop table from Parquet; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class ShopTables:
    """Lazy handles on the shop's tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
