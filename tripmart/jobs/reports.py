"""Report jobs over the star schema built from a data folder.

The fact and dimensions are built in the same plan as the report, so
Catalyst prunes every column the report does not use down to the landing
scan and pushes its filters there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.columns import load_order
from tripmart.jobs.warehouse import fact_view, landing
from tripmart.operators import merge
from tripmart.plans import models, reports
from tripmart.sources.feeds import union_feeds
from tripmart.sources.tables import LANDING_KEY, read_codes, read_table


def fct_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, tips, mean distance and duration per pickup day."""
    return reports.daily_trips(fact_view(spark, data_dir))


def fct_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same measures per pickup zone."""
    land = landing(spark, data_dir)
    return reports.location_stats(models.build_fact(land), models.dim_location(models.stg_trips(land)))


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean duration by payment type, unmatched kept."""
    dim = models.dim_payment_type(read_codes(spark, data_dir, "payment_codes"))
    return reports.revenue_by_payment_type(fact_view(spark, data_dir), dim)


def revenue_by_rate_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare by rate category, unmatched kept."""
    dim = models.dim_rate_code(read_codes(spark, data_dir, "rate_codes"))
    return reports.revenue_by_rate_category(fact_view(spark, data_dir), dim)


def vendor_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and tips per vendor and data month."""
    dim = models.dim_vendor(read_codes(spark, data_dir, "vendor_codes"))
    return reports.vendor_monthly_summary(fact_view(spark, data_dir), dim)


def star_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, duration and fare per mile by month, weekday, hour."""
    return reports.star_metrics(fact_view(spark, data_dir), models.dim_date(spark), models.dim_time(spark))


def metrics_by_attributes(
    spark: SparkSession, data_dir: str, attributes: tuple[str, ...] = ("payment_type_name", "vendor_name", "month_number", "time_period"),
) -> DataFrame:
    """Trips, revenue, duration and fare per mile by the named attributes, with
    subtotals for every subset of them."""
    land = landing(spark, data_dir)
    dimensions = {
        "dim_payment_type": models.dim_payment_type(read_codes(spark, data_dir, "payment_codes")),
        "dim_vendor": models.dim_vendor(read_codes(spark, data_dir, "vendor_codes")),
        "dim_rate_code": models.dim_rate_code(read_codes(spark, data_dir, "rate_codes")),
        "dim_location": models.dim_location(models.stg_trips(land)), "dim_date": models.dim_date(spark), "dim_time": models.dim_time(spark),
    }
    return reports.metrics_by_attributes(models.build_fact(land), dimensions, list(attributes))


def taxis_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis on a trip at once in every clock hour, each trip's latest version."""
    latest = merge.latest_per_key(landing(spark, data_dir), LANDING_KEY, load_order("_dlt_load_id"))
    return reports.taxis_under_way(models.int_trips_enriched(models.stg_trips(latest)))


def trips_by_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, speed and rush share by period of day and weekend."""
    return reports.trips_by_time_period(
        fact_view(spark, data_dir), models.dim_date(spark), models.dim_time(spark)
    )


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue for every pickup-to-dropoff zone pair."""
    land = landing(spark, data_dir)
    return reports.zone_flow_matrix(models.build_fact(land), models.dim_location(models.stg_trips(land)))


def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "yellow": read_table(spark, data_dir, "feed_yellow"),
        "green": read_table(spark, data_dir, "feed_green"),
        "fhvhv": read_table(spark, data_dir, "feed_fhvhv"),
    }


def union_trip_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yellow, green and high-volume feeds in one conformed schema."""
    return union_feeds(feeds(spark, data_dir))


def feed_monthly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, fares and distance per feed in 2023."""
    return reports.feed_monthly_comparison(union_trip_feeds(spark, data_dir))


def approx_distinct_zones_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pickup zones per day, exact trip counts."""
    return reports.approx_distinct_zones_per_day(landing(spark, data_dir))


def approx_fare_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 fare per data month."""
    return reports.approx_fare_quantiles_by_month(landing(spark, data_dir))


def restated_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the update batch changes in the trips and revenue of each day."""
    order = load_order("_dlt_load_id")
    before = merge.latest_per_key(landing(spark, data_dir), LANDING_KEY, order)
    after = merge.upsert(before, read_table(spark, data_dir, "trip_updates"), LANDING_KEY, order)
    return reports.restated_days(models.build_fact(before), models.build_fact(after))
