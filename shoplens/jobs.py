"""Every question as a job of ``(spark, tables_dir)`` over the shop's Parquet tables.

``tables_dir`` holds one ``<table>.parquet`` file or folder per table.  Each job
reads the tables it needs and returns a lazy DataFrame.  Jobs whose purpose is to
write (CSV output, quarantine, cleaned tables, incremental state) write to a
fresh folder under the session's checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from .operators.orders import current_orders, orders_with_day
from .plans import campaigns as cp
from .plans import catalog as cat
from .plans import customers as cu
from .plans import high_value as hv
from .plans import leads as ld
from .plans import pipelines as pl
from .plans import profiling as pf
from .plans import repeat_orders
from .plans import revenue as rv
from .plans import revenue_causes as causes
from .plans import segments as sg
from .plans import validation as va
from .plans.clicks import campaign_click_attribution as attribute_clicks
from .plans.contacts import marketing_contact_list as contact_list
from .plans.demand import forecast_demand
from .plans.dependencies import find_keys_and_dependencies as keys_of_tables
from .plans.erasure import ANONYMIZED, REMOVED_FROM, erase_customers, ids_divisible_by
from .plans.identity import resolve_customer_identities
from .plans.json_profile import profile_json
from .plans.sales_facts import publish_sales
from .plans.shared_buyers import buyers_shared_by_sources as shared_buyers
from .plans.shared_buyers import daily_buyers
from .session import work_path, written
from .sources import csv as csv_io
from .sources import loaders
from .sources.tables import SCHEMAS, ShopTables, table_path
from .sources.versions import PublishedTables
from .streaming.order_history import OrderHistory


def _t(spark: SparkSession, tables_dir: str) -> ShopTables:
    return ShopTables(spark, tables_dir)


# High-value customers and their parts.


def high_value_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return hv.high_value_customers(t.customers, t.order_feed, t.order_items, t.products, t.categories)


def products_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return hv.products_in_category(t.products, t.categories)


def categories_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hv.categories_like(_t(spark, tables_dir).categories)


def category_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return hv.category_buyers(t.order_items, t.products, t.categories)


def average_order_value_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hv.average_order_value_since(orders_with_day(_t(spark, tables_dir).order_feed))


def orders_above_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hv.orders_above_average(orders_with_day(_t(spark, tables_dir).order_feed, "order_date"))


def customers_with_qualifying_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return hv.customers_with_qualifying_orders(t.customers, t.order_feed, t.order_items, t.products, t.categories)


def filter_signed_up_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hv.filter_signed_up_since(_t(spark, tables_dir).customers)


def lifetime_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return hv.lifetime_spend(t.customers, t.order_feed)


def customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return hv.customers_by_spend(t.customers, t.order_feed)


# Order feed, customers and reconciliation.


def orders_current_state_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every order with its number of versions, from the whole feed."""
    return current_orders(_t(spark, tables_dir).order_feed, with_versions=True)


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.customer_order_summary(_t(spark, tables_dir).order_feed)


def customer_summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cu.customer_summary_reconciliation(t.customers, t.order_feed)


def inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cu.inactive_customers(t.customers, t.order_feed)


def order_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cat.order_total_reconciliation(t.order_feed, t.order_items)


def quarantine_bad_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the feed into a loadable orders table and a quarantine; return the quarantine."""
    quarantine = work_path(spark, "order_quarantine")
    pl.quarantine_order_feed(_t(spark, tables_dir).order_feed, work_path(spark, "orders_loaded"), quarantine)
    return spark.read.parquet(quarantine)


# Customer cleaning and normalization.


def dedup_customers_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.dedup_customers_by_email(_t(spark, tables_dir).customers)


def parse_signup_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.parse_signup_dates(_t(spark, tables_dir).customers).select("customer_id", *cu.DATE_COLUMNS)


def standardize_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.standardize_phones(_t(spark, tables_dir).customers).select("customer_id", "phone")


def normalize_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.normalize_emails(_t(spark, tables_dir).customers).select(
        "customer_id", "email_normalized", "email_valid"
    )


def null_sentinel_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.null_sentinel_ages(_t(spark, tables_dir).customers).select("customer_id", "age")


def impute_missing_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.impute_missing_gender(_t(spark, tables_dir).customers).select("customer_id", "gender")


def clean_customers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned customer table and return it as written."""
    out = work_path(spark, "clean_customers")
    pl.write_clean_customers(_t(spark, tables_dir).customers, out)
    return spark.read.parquet(out)


def customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_customer_identities(_t(spark, tables_dir).customers)


# Loaders and CSV.


def load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.load_orders(spark, table_path(tables_dir, "order_feed"))


def load_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.load_customers(spark, table_path(tables_dir, "customers"))


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.load_products(spark, table_path(tables_dir, "products"))


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue as headed CSV to a fresh folder and read it back with its types."""
    out = work_path(spark, "products_csv")
    csv_io.write_csv(_t(spark, tables_dir).products, out)
    return csv_io.read_written_csv(spark, out, SCHEMAS["products"])


# Leads.


def drop_blank_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.drop_blank_names(_t(spark, tables_dir).leads)


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.strip_whitespace(_t(spark, tables_dir).leads)


def coerce_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.coerce_age(_t(spark, tables_dir).leads)


def filter_age_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.filter_age_range(_t(spark, tables_dir).leads)


def filter_valid_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.filter_valid_email(_t(spark, tables_dir).leads)


def filter_valid_join_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.filter_valid_join_date(_t(spark, tables_dir).leads)


def dedup_leads_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.dedup_keep_first(_t(spark, tables_dir).leads)


def clean_leads_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed leads into a CSV folder and return the written rows."""
    out = work_path(spark, "clean_leads")
    pl.clean_leads_file(spark, table_path(tables_dir, "leads"), out)
    return pl.read_clean_leads(spark, out)


def leads_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.cleaning_report(_t(spark, tables_dir).leads)


def lead_quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.lead_quality_by_source(_t(spark, tables_dir).leads)


# Validation.


def validate_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.lead_rule_counts(_t(spark, tables_dir).leads)


def validate_cleaned_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.lead_rule_counts(ld.clean_leads(_t(spark, tables_dir).leads))


def check_lead_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.check_lead_columns(_t(spark, tables_dir).leads)


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.check_required_fields(_t(spark, tables_dir).leads)


def check_email_contains_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.check_email_contains_at(_t(spark, tables_dir).leads)


def check_age_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.check_age_range(_t(spark, tables_dir).leads)


def check_gender_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.check_gender_values(_t(spark, tables_dir).leads)


def check_date_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.check_date_shape(_t(spark, tables_dir).leads)


def validate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return va.validate_products(t.products, t.categories)


def referential_integrity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return va.referential_integrity(t.order_items, t.order_feed, t.customers, t.products, t.categories)


def campaign_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.campaign_anomalies(_t(spark, tables_dir).marketing_campaigns)


# Profiling.


def profile_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_overview(_t(spark, tables_dir).customers)


def profile_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_size(_t(spark, tables_dir).customers)


def profile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return pf.profile_duplicates(t.customers, t.order_items)


def profile_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_missing(_t(spark, tables_dir).customers)


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_numeric(_t(spark, tables_dir).customers)


def profile_suspect_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_suspect_ages(_t(spark, tables_dir).customers)


def profile_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_shares(_t(spark, tables_dir).customers)


def profile_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_skew(_t(spark, tables_dir).customers)


def profile_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_extremes(_t(spark, tables_dir).customers)


def phone_format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.phone_format_counts(_t(spark, tables_dir).customers)


def email_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.email_quality_counts(_t(spark, tables_dir).customers)


def date_string_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.date_string_formats(_t(spark, tables_dir).customers)


def text_hygiene_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.text_hygiene_counts(_t(spark, tables_dir).customers)


def consistency_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.consistency_breaches(_t(spark, tables_dir).customers)


def purchaser_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.purchaser_segments(_t(spark, tables_dir).customers)


# Campaigns.


def campaign_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.campaign_kpis(_t(spark, tables_dir).marketing_campaigns)


def campaign_kpis_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.campaign_kpis_by_channel(_t(spark, tables_dir).marketing_campaigns)


def campaign_window_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cp.campaign_window_orders(t.marketing_campaigns, t.order_feed)


# Revenue.


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.revenue_trend(_t(spark, tables_dir).order_feed)


def revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.revenue_change(_t(spark, tables_dir).order_feed)


def revenue_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.revenue_attribution(_t(spark, tables_dir).order_feed)


def order_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.order_value_histogram(_t(spark, tables_dir).order_feed)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.cohort_retention(_t(spark, tables_dir).order_feed)


def new_vs_returning_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.new_vs_returning_revenue(_t(spark, tables_dir).order_feed)


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.monthly_active_customers(_t(spark, tables_dir).order_feed)


def order_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.order_status_funnel(_t(spark, tables_dir).order_feed)


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.approx_distinct_buyers(_t(spark, tables_dir).order_feed)


def approx_order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.approx_order_value_percentiles(_t(spark, tables_dir).order_feed)


def repeat_purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.repeat_purchase_intervals(_t(spark, tables_dir).order_feed)


def lead_source_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sg.lead_source_conversion(t.leads, t.customers, t.order_feed)


def customer_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.customer_rfm_segments(_t(spark, tables_dir).order_feed)


# Catalogue.


def category_sales_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cat.category_sales_margin(t.order_items, t.products, t.categories)


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cat.top_products_per_category(t.order_items, t.products, t.categories)


def category_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cat.category_revenue_trend(t.order_items, t.order_feed, t.products, t.categories)


def category_revenue_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cat.category_revenue_attribution(t.order_items, t.order_feed, t.products, t.categories)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.approx_top_products(_t(spark, tables_dir).order_items)


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cat.product_return_rates(t.order_items, t.order_feed, t.products, t.categories)


def revenue_change_price_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cat.revenue_change_price_quantity(t.order_items, t.order_feed, t.products, t.categories)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cat.products_bought_together(t.order_items, t.products)


def campaign_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return attribute_clicks(t.campaign_clicks, t.marketing_campaigns, t.order_feed)


def marketing_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return contact_list(t.customers, t.leads)


def revenue_drop_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return causes.revenue_drop_causes(t.order_items, t.order_feed, t.products, t.categories, t.customers)


def sales_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the sales tables in the shared work folder and read the sales back."""
    t = _t(spark, tables_dir)
    tables = PublishedTables(spark, work_path(spark, "sales"))
    publish_sales(tables, t.order_items, t.order_feed, t.products, t.categories, t.customers)
    return tables.read("sales")


def repeat_order_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from earlier periods, save the model in the shared work folder and score with the saved one."""
    feed = _t(spark, tables_dir).order_feed
    model, _ = repeat_orders.learn(feed)
    path = work_path(spark, "repeat-order-model")
    model.save(path)
    return repeat_orders.score(feed, PipelineModel.load(path))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the whole feed as a history in the shared work folder and read every order's states back."""
    history = OrderHistory(spark, work_path(spark, "order-history"))
    history.add_batch(_t(spark, tables_dir).order_feed, 0)
    return history.intervals()


def profile_event_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the site events' JSON texts hold, with which types and how often."""
    return profile_json(_t(spark, tables_dir).site_events)


def buyers_shared_by_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily summaries of the buyers in the shared work folder and answer from these alone."""
    return shared_buyers(written(daily_buyers(_t(spark, tables_dir).order_feed), "daily-buyers"))


def find_keys_and_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns identify the rows of the order lines and the order feed, and which determine others."""
    t = _t(spark, tables_dir)
    return keys_of_tables({"order_items": t.order_items, "order_feed": t.order_feed})


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many units of each product will be ordered in the next four weeks."""
    t = _t(spark, tables_dir)
    return forecast_demand(t.order_items, t.order_feed, t.products)


def erase_customer_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the shop's tables without every customer whose id is divisible by 100, and count what changed."""
    t = _t(spark, tables_dir)
    tables = {name: getattr(t, name) for name in [*REMOVED_FROM, *ANONYMIZED]}
    return erase_customers(PublishedTables(spark, work_path(spark, "after-erasure")), tables, ids_divisible_by(tables))
