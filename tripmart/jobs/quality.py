"""Data quality jobs over the landing table and the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import load_order, load_time, timestamp_literal
from tripmart.jobs.warehouse import fact_view, landing, write_warehouse
from tripmart.operators import quality
from tripmart.plans import checks, models
from tripmart.sources.tables import LANDING_KEY, read_codes, read_table
from tripmart.sources.warehouse import Warehouse


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing keys in more than one row, with their counts."""
    return quality.check_unique(landing(spark, data_dir), LANDING_KEY)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every landing column, in one pass."""
    return quality.null_counts(landing(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing values outside each coded column's list, with counts."""
    return quality.check_accepted_values(landing(spark, data_dir), checks.LANDING_ACCEPTED_VALUES)


def _dims(spark: SparkSession, data_dir: str, land: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_date": models.dim_date(spark),
        "dim_time": models.dim_time(spark),
        "dim_location": models.dim_location(models.stg_trips(land)),
        "dim_payment_type": models.dim_payment_type(read_codes(spark, data_dir, "payment_codes")),
        "dim_rate_code": models.dim_rate_code(read_codes(spark, data_dir, "rate_codes")),
        "dim_vendor": models.dim_vendor(read_codes(spark, data_dir, "vendor_codes")),
    }


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys with no row in their dimension, for all nine relations."""
    land = landing(spark, data_dir)
    return checks.fact_relationship_orphans(models.build_fact(land), _dims(spark, data_dir, land))


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows breaking each range rule, in one pass."""
    return quality.expression_failures(fact_view(spark, data_dir), checks.fact_expression_rules())


def check_fact_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows dated outside the calendar dimension."""
    return checks.fact_date_range(fact_view(spark, data_dir), models.dim_date(spark))


def check_orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact location keys with no row in the location dimension."""
    land = landing(spark, data_dir)
    return checks.orphan_locations(models.build_fact(land), models.dim_location(models.stg_trips(land)))


def check_positive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue-generating fact rows whose total is not positive."""
    dim = models.dim_payment_type(read_codes(spark, data_dir, "payment_codes"))
    return checks.positive_revenue_violations(fact_view(spark, data_dir), dim)


def freshness(landing_df: DataFrame, now: dt.datetime, warn_after_hours: float,
              error_after_hours: float) -> DataFrame:
    """Age of the newest load at `now`, with a pass, warn or error status.

    One global aggregate; an empty table gives NULL time and age, 'error'.
    """
    now_ts = timestamp_literal(now)
    newest = landing_df.agg(F.max(load_order("_dlt_load_id")).alias("newest"))
    age = (F.unix_micros(now_ts) - F.unix_micros(F.col("newest_load_at"))) / F.lit(3.6e9)
    return (
        newest.select(load_time(F.col("newest").cast("string")).alias("newest_load_at"))
        .select("newest_load_at", age.alias("age_hours"))
        .withColumn(
            "status",
            F.when(F.col("age_hours") <= warn_after_hours, "pass")
            .when(F.col("age_hours") <= error_after_hours, "warn")
            .otherwise("error"),
        )
    )


def check_freshness(spark: SparkSession, data_dir: str,
                    now: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),
                    warn_after_hours: float = 24, error_after_hours: float = 168) -> DataFrame:
    """How old the newest landing load is at `now`, with a status."""
    return freshness(landing(spark, data_dir), now, warn_after_hours, error_after_hours)


def test_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then run every declared test on what was built:
    one row per test with its failure count and status."""
    wh = Warehouse.for_run(spark, "test_warehouse")
    _, written = write_warehouse(
        spark,
        wh,
        landing(spark, data_dir),
        read_codes(spark, data_dir, "payment_codes"),
        read_codes(spark, data_dir, "rate_codes"),
        read_codes(spark, data_dir, "vendor_codes"),
    )
    return checks.run_test_suite(written)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing row with the first staging or validity rule it breaks
    (NULL if none). Rejected rows are written to a quarantine table with
    their reason; staging (the `stg_trips` view) reads only accepted rows."""
    land = landing(spark, data_dir)
    flagged = land.withColumn("reason", checks.rejection_reason())
    wh = Warehouse.for_run(spark, "quarantine")
    wh.write(flagged.filter(F.col("reason").isNotNull()), "rejected_trips", schema="quarantine")
    accepted = flagged.filter(F.col("reason").isNull()).drop("reason")
    models.stg_trips(accepted).createOrReplaceTempView("stg_trips")
    return flagged.select("unique_id", "_dlt_load_id", "_dlt_id", "reason")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landing rows per data month and first broken rule, with
    their share of the month's rows: where and why trips fail to reach
    the fact. One scan, combined map-side."""
    land = landing(spark, data_dir).withColumn("reason", checks.rejection_reason())
    per_month = land.groupBy("_data_year", "_data_month").agg(F.count(F.lit(1)).alias("month_rows"))
    rejected = (
        land.filter(F.col("reason").isNotNull())
        .groupBy("_data_year", "_data_month", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return rejected.join(per_month, ["_data_year", "_data_month"]).select(
        "_data_year", "_data_month", "reason", "rows", (F.col("rows") / F.col("month_rows")).alias("share")
    )


# Spellings that reports expect of payment type names.
PAYMENT_NAMES = ["Credit Card", "Cash", "No Charge", "Dispute", "Unknown", "Voided Trip"]


def check_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """One test of each kind over part of a table, with rows tested and failed."""
    land, june = landing(spark, data_dir), F.col("_data_month") == 6
    payment_types = models.dim_payment_type(read_codes(spark, data_dir, "payment_codes"))
    vendors = read_codes(spark, data_dir, "vendor_codes")
    return quality.scoped_counts({
        "unique": (land, june, quality.is_unique("unique_id")),
        "not_null": (land, F.col("payment_type") != 0, quality.is_not_null("passenger_count")),
        "accepted_values": (payment_types, F.col("payment_type_key") != "-1", quality.is_accepted("payment_type_name", PAYMENT_NAMES)),
        "relationships": (land, june, quality.refers_to("vendor_id", vendors, "vendor_id")),
        "expression": (land, F.col("payment_type") == 2, quality.holds(F.col("total_amount") >= 0)),
    })


def find_repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that deliver a trip again, each with the trip's first row."""
    out = None
    for taxi_type in ("yellow", "green", "fhvhv"):
        repeats = quality.repeated_rows(read_table(spark, data_dir, f"feed_{taxi_type}"), ["source_file", "file_row"])
        repeats = repeats.select(F.lit(taxi_type).alias("taxi_type"), "*")
        out = repeats if out is None else out.unionByName(repeats)
    return out
