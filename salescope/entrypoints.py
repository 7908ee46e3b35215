"""Every job as ``fn(spark, tables_path) -> DataFrame``.

``tables_path`` is the folder holding the warehouse tables (``order_lines.parquet``,
``order_feed.parquet`` and the dimensions). Jobs that persist results write them under a
fresh run folder inside the shared ``spark.checkpoint.dir`` and return the written table.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from salescope import outputs
from salescope.commits import TableLog
from salescope.plans import (
    features, growth, insights, intervals, jobs, line_versions, neighbours, neural, outlook, profiling,
    quality, regression, reports, rollups, sales_mart, segmentation, summaries, timeseries,
)
from salescope.sources import feed
from salescope.sources.catalog import register_tables
from salescope.sources.tables import load_tables, read_table, table_path
from salescope.streaming import order_streams


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "order_lines")


def _report(name):
    def run(spark: SparkSession, path: str) -> DataFrame:
        return getattr(reports, name)(load_tables(spark, path))
    run.__name__ = name
    run.__doc__ = getattr(reports, name).__doc__
    return run


# ---------------------------------------------------------------- business reports
sales_totals = _report("sales_totals")
yearly_averages = _report("yearly_averages")
monthly_revenue_growth = _report("monthly_revenue_growth")
monthly_order_growth = _report("monthly_order_growth")
orders_by_month_weekday = _report("orders_by_month_weekday")
revenue_by_region = _report("revenue_by_region")
revenue_by_state = _report("revenue_by_state")
revenue_by_store = _report("revenue_by_store")
top_store_profiles = _report("top_store_profiles")
top_stores_per_region = _report("top_stores_per_region")
stores_vs_yearly_average = _report("stores_vs_yearly_average")
stores_above_yearly_store_average = _report("stores_above_yearly_store_average")
channel_totals = _report("channel_totals")
channel_revenue_by_year = _report("channel_revenue_by_year")
channel_revenue_by_region = _report("channel_revenue_by_region")
team_orders_by_channel = _report("team_orders_by_channel")
team_store_coverage = _report("team_store_coverage")
team_revenue = _report("team_revenue")
top_teams = _report("top_teams")
best_team_per_region_year = _report("best_team_per_region_year")
product_price_range = _report("product_price_range")
top_products_by_quantity = _report("top_products_by_quantity")
top_products_by_revenue = _report("top_products_by_revenue")
top_products_per_month = _report("top_products_per_month")
most_frequent_discount = _report("most_frequent_discount")
average_delivery_time = _report("average_delivery_time")
delivery_time_by_product = _report("delivery_time_by_product")
delivery_time_by_region = _report("delivery_time_by_region")
extreme_delivery_orders = _report("extreme_delivery_orders")
top_customers_by_orders = _report("top_customers_by_orders")
longest_standing_customers = _report("longest_standing_customers")
top_customer_stores = _report("top_customer_stores")
top_customer_per_channel = _report("top_customer_per_channel")


def sales_report_suite(spark: SparkSession, path: str) -> DataFrame:
    """Run all business reports and write each to its own table; returns the catalogue."""
    return jobs.sales_report_suite(load_tables(spark, path), outputs.run_folder(spark, "reports"))


# ---------------------------------------------------------------- rollups and monitoring

def customer_summary(spark, path):
    return rollups.customer_summary(_lines(spark, path))


def store_summary(spark, path):
    return rollups.store_summary(_lines(spark, path))


def channel_year_summary(spark, path):
    return rollups.channel_year_summary(_lines(spark, path))


def warehouse_revenue(spark, path):
    return rollups.warehouse_revenue(_lines(spark, path))


def team_id_revenue(spark, path):
    return rollups.team_id_revenue(_lines(spark, path))


def top_product_ids(spark, path):
    return rollups.top_product_ids(_lines(spark, path))


def top_store_ids(spark, path):
    return rollups.top_store_ids(_lines(spark, path))


def top_customer_ids(spark, path):
    return rollups.top_customer_ids(_lines(spark, path))


def daily_revenue(spark, path):
    return rollups.daily_revenue(_lines(spark, path))


def monthly_revenue(spark, path):
    return rollups.monthly_revenue(_lines(spark, path))


def monthly_channel_revenue(spark, path):
    return rollups.monthly_channel_revenue(_lines(spark, path))


def channel_revenue(spark, path):
    return rollups.channel_revenue(_lines(spark, path))


def channel_revenue_interval(spark, path):
    return rollups.channel_revenue_interval(_lines(spark, path))


def monthly_active_customers_approx(spark, path):
    return rollups.monthly_active_customers_approx(_lines(spark, path))


def line_revenue_quantiles_approx(spark, path):
    return rollups.line_revenue_quantiles_approx(_lines(spark, path))


def region_channel_monthly_kpis(spark, path):
    t = load_tables(spark, path)
    return rollups.region_channel_monthly_kpis(t.order_lines, t.store_locations, t.state_regions)


def customer_first_purchase_cohorts(spark, path):
    return rollups.customer_first_purchase_cohorts(_lines(spark, path))


# ---------------------------------------------------------------- profiling

def column_info(spark, path):
    return profiling.column_info(_lines(spark, path))


def describe_numeric(spark, path):
    return profiling.describe_numeric(_lines(spark, path))


def categorical_cardinality(spark, path):
    return profiling.categorical_cardinality(_lines(spark, path))


def numeric_histograms(spark, path):
    return profiling.numeric_histograms(_lines(spark, path))


def null_counts(spark, path):
    return profiling.null_counts(_lines(spark, path))


def duplicate_count(spark, path):
    return profiling.duplicate_count(_lines(spark, path))


def feature_correlation_matrix(spark, path):
    return profiling.correlation_matrix(features.correlation_inputs(_lines(spark, path)),
                                        features.CORRELATION_FEATURES)


# ---------------------------------------------------------------- data quality and the feed

def order_lines_dedup(spark, path):
    """Write the order-line table without reloaded copies."""
    out = outputs.run_folder(spark, "order_lines_dedup")
    return outputs.write_table(quality.dedup_lines(_lines(spark, path)), f"{out}/order_lines")


def order_lines_quality_flags(spark, path):
    t = load_tables(spark, path)
    return quality.quality_flags(t.order_lines, t.customers, t.products, t.store_locations,
                                 t.sales_teams)


def feed_ingest_validate(spark, path):
    """Validate the feed: quarantine rejected records, stage accepted ones."""
    out = outputs.run_folder(spark, "feed_ingest")
    accepted, rejected = feed.validate_feed(feed.read_order_feed(spark, table_path(path, "order_feed")))
    outputs.write_table(rejected, f"{out}/quarantine")
    return outputs.write_table(accepted, f"{out}/staging")


def feed_rejection_summary(spark, path):
    return feed.rejection_summary(feed.read_order_feed(spark, table_path(path, "order_feed")))


def feed_upsert_order_lines(spark, path):
    """Merge the latest valid feed version of each line into the order-line table."""
    out = outputs.run_folder(spark, "feed_upsert")
    accepted, rejected = feed.validate_feed(feed.read_order_feed(spark, table_path(path, "order_feed")))
    outputs.write_table(rejected, f"{out}/quarantine")
    staged = outputs.write_table(accepted, f"{out}/staging")
    return outputs.write_table(quality.merge_lines(_lines(spark, path), staged),
                               f"{out}/order_lines")


# ---------------------------------------------------------------- streams

def stream_daily_store_revenue(spark, path):
    out = outputs.run_folder(spark, "daily_store_revenue")
    folder, pattern = order_streams.table_source(spark, table_path(path, "order_lines"))
    order_streams.start_daily_store_revenue(spark, folder, out, pattern).awaitTermination()
    return outputs.write_table(order_streams.daily_store_revenue_table(spark, out), f"{out}/table")


def stream_hourly_load_monitor(spark, path):
    out = outputs.run_folder(spark, "hourly_load_monitor")
    folder, pattern = order_streams.table_source(spark, table_path(path, "order_lines"))
    order_streams.start_hourly_load_monitor(spark, folder, out, pattern).awaitTermination()
    return outputs.write_table(order_streams.hourly_load_table(spark, out), f"{out}/table")


def stream_feed_upsert(spark, path):
    out = outputs.run_folder(spark, "feed_upsert_stream")
    folder, pattern = order_streams.table_source(spark, table_path(path, "order_feed"))
    order_streams.start_feed_upsert(spark, folder, _lines(spark, path), out, pattern).awaitTermination()
    return order_streams.upserted_table(spark, out)


# ---------------------------------------------------------------- tables that other tools read

def sales_mart_build(spark, path):
    """Build the wide sales table in a database of the warehouse tables stored at ``path``."""
    database = f"sales_{zlib.crc32(path.encode()):08x}"
    register_tables(spark, database, path, outputs.run_folder(spark, "sales_database"))
    return sales_mart.build_sales_mart(spark, database)


def sales_drilldown_cube(spark, path):
    """Write the totals of every place, time and channel that a dashboard can drill down to."""
    t = load_tables(spark, path)
    cube = growth.sales_drilldown_cube(t.order_lines, t.store_locations, t.state_regions)
    return outputs.write_table(cube, outputs.run_folder(spark, "sales_cube"))


def customer_master(spark, path):
    t = load_tables(spark, path)
    return sales_mart.customer_master(t.customers, t.order_lines)


def revenue_change_drivers(spark, path):
    t = load_tables(spark, path)
    return growth.revenue_change_drivers(t.order_lines, t.store_locations, t.state_regions)


def promotion_results(spark, path):
    t = load_tables(spark, path)
    return growth.promotion_results(t.order_lines, t.products, read_table(spark, path, "promotions"))


def store_neighbours(spark, path):
    return neighbours.store_neighbours(_lines(spark, path), read_table(spark, path, "store_locations"))


def team_performance_intervals(spark, path):
    return intervals.team_performance_intervals(_lines(spark, path))


def trailing_revenue_quantiles(spark, path):
    """Store a summary of each day's revenues and follow the last 28 days from these."""
    days = outputs.write_table(summaries.daily_revenue_summaries(_lines(spark, path)),
                               outputs.run_folder(spark, "daily_summaries"))
    return summaries.trailing_quantiles(days)


def channel_customer_overlap(spark, path):
    """Store a sketch of each year's and channel's customers and compare all pairs of these."""
    sketches = outputs.write_table(summaries.customer_sketches(_lines(spark, path)),
                                   outputs.run_folder(spark, "customer_sketches"))
    return summaries.customer_overlap(sketches)


# ---------------------------------------------------------------- stored tables under correction

def order_line_history(spark, path):
    """Every version of each order line with the time it held."""
    feed_rows = feed.read_order_feed(spark, table_path(path, "order_feed"))
    log = TableLog(spark, outputs.run_folder(spark, "order_line_history"))
    return line_versions.update_history(log, _lines(spark, path), feed_rows,
                                        line_versions.label_of(line_versions.last_batch(feed_rows)))


def nightly_sales_refresh(spark, path):
    """Apply the feed to the order lines and report how each order month changed."""
    feed_rows = feed.read_order_feed(spark, table_path(path, "order_feed"))
    log = TableLog(spark, outputs.run_folder(spark, "nightly_sales"))
    return line_versions.refresh_sales(log, _lines(spark, path), feed_rows,
                                       line_versions.label_of(line_versions.last_batch(feed_rows)))


# ---------------------------------------------------------------- features and models

def channel_warehouse_codes(spark, path):
    return features.category_codes(_lines(spark, path))


def price_features(spark, path):
    return features.price_features(_lines(spark, path))


def price_train_test_split(spark, path):
    return features.price_train_test_split(_lines(spark, path))


def time_ordered_folds(spark, path):
    return features.time_ordered_folds(_lines(spark, path))


def min_max_scaled_features(spark, path):
    return features.min_max_scaled_features(_lines(spark, path))


def customer_elbow_curve(spark, path):
    return segmentation.customer_elbow_curve(_lines(spark, path))


def store_elbow_curve(spark, path):
    return segmentation.store_elbow_curve(_lines(spark, path))


def customer_segments(spark, path):
    return segmentation.customer_segments(_lines(spark, path))


def store_segments(spark, path):
    return segmentation.store_segments(_lines(spark, path))


def segment_transition(spark, path):
    return segmentation.segment_transition(_lines(spark, path))


def store_segment_transition(spark, path):
    return segmentation.store_segment_transition(_lines(spark, path))


def customer_segment_profile(spark, path):
    return segmentation.customer_segment_profile(segmentation.customer_segments(_lines(spark, path)))


def store_segment_profile(spark, path):
    return segmentation.store_segment_profile(segmentation.store_segments(_lines(spark, path)))


def price_linear_model(spark, path):
    return regression.price_linear_model(_lines(spark, path))


def price_linear_metrics(spark, path):
    return regression.price_linear_metrics(_lines(spark, path))


def price_forest_model(spark, path):
    return regression.price_forest_model(_lines(spark, path))


def revenue_lstm(spark, path):
    return neural.revenue_lstm(_lines(spark, path))


def revenue_lstm_history(spark, path):
    return neural.revenue_lstm_history(_lines(spark, path))


def feed_price_check(spark, path):
    """Save the price model of the order lines and compare the feed's prices with it."""
    folder = outputs.run_folder(spark, "price_model")
    regression.save_price_model(_lines(spark, path), folder)
    accepted, _ = feed.validate_feed(feed.read_order_feed(spark, table_path(path, "order_feed")))
    return regression.check_prices(accepted, folder)


def customer_retention_scores(spark, path):
    return outlook.customer_retention_scores(_lines(spark, path))


def store_monthly_forecasts(spark, path):
    return outlook.store_monthly_forecasts(_lines(spark, path))


def segmentation_and_price_job(spark, path):
    return jobs.segmentation_and_price_job(_lines(spark, path),
                                           outputs.run_folder(spark, "segmentation_and_price"))


# ---------------------------------------------------------------- time series

def daily_revenue_filled(spark, path):
    return timeseries.daily_revenue_filled(_lines(spark, path))


def revenue_differences(spark, path):
    return timeseries.revenue_differences(_lines(spark, path))


def adf_stationarity_test(spark, path):
    return timeseries.adf_stationarity_test(_lines(spark, path))


def acf_differences(spark, path):
    return timeseries.acf_differences(_lines(spark, path))


def pacf_differences(spark, path):
    return timeseries.pacf_differences(_lines(spark, path))


def arima_fit(spark, path):
    return timeseries.arima_fit(_lines(spark, path))


def arima_residual_tests(spark, path):
    return timeseries.arima_residual_tests(_lines(spark, path))


def arima_forecast(spark, path):
    return timeseries.arima_forecast(_lines(spark, path))


def arima_backtest(spark, path):
    return timeseries.arima_backtest(_lines(spark, path))


def store_revenue_forecasts(spark, path):
    return timeseries.store_revenue_forecasts(_lines(spark, path))


def channel_stationarity_tests(spark, path):
    return timeseries.channel_stationarity_tests(_lines(spark, path))


def arima_order_search(spark, path):
    return timeseries.arima_order_search(_lines(spark, path))


def channel_revenue_forecasts(spark, path):
    return timeseries.channel_revenue_forecasts(_lines(spark, path))


def store_forecast_backtest(spark, path):
    return timeseries.store_forecast_backtest(_lines(spark, path))


def revenue_forecast_job(spark, path):
    return jobs.revenue_forecast_job(_lines(spark, path),
                                     outputs.run_folder(spark, "revenue_forecast"))


# ---------------------------------------------------------------- operational insights
def _insight(name):
    def run(spark: SparkSession, path: str) -> DataFrame:
        return insights.INSIGHTS[name](load_tables(spark, path))
    run.__name__ = name
    run.__doc__ = insights.INSIGHTS[name].__doc__
    return run


product_margin_by_region = _insight("product_margin_by_region")
load_delay_by_channel = _insight("load_delay_by_channel")
late_load_revenue_by_month = _insight("late_load_revenue_by_month")
discount_effect_on_quantity = _insight("discount_effect_on_quantity")
customer_repeat_rate = _insight("customer_repeat_rate")
warehouse_daily_backlog = _insight("warehouse_daily_backlog")
products_bought_together = _insight("products_bought_together")
