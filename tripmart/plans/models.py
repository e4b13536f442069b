"""The trip star schema: staging, enrichment, dimensions and the fact.

Each model is a function from DataFrames to a DataFrame, so raw, staging,
enrichment and fact compose into one logical plan that Catalyst optimizes
as a whole. The fact needs no join at all: its foreign keys are hashes of
natural codes, computed row by row, and the dimensions hash the same codes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import timestamp_literal
from tripmart.functions.keys import (
    UNKNOWN_KEY,
    date_key,
    nullable_foreign_key,
    surrogate_key,
    time_key,
)
from tripmart.functions.trips import (
    MAX_TRIP_MINUTES,
    minute_boundaries,
    payment_type_label,
    trip_speed_mph,
)

# Calendar span of the date dimension, both ends included.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Full English day and month names; Sunday is day 0.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Default load time stamped on enriched rows when the caller gives none.
DEFAULT_LOADED_AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

STG_COLUMNS = [
    "unique_id", "vendor_id", "pickup_location_id", "dropoff_location_id", "rate_code_id",
    "store_and_fwd_flag", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "payment_type", "payment_type_name", "fare_amount", "extra_amount",
    "mta_tax_amount", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "taxi_type", "data_year", "data_month",
]

FACT_COLUMNS = [
    "trip_key", "pickup_date_key", "pickup_time_key", "dropoff_date_key", "dropoff_time_key",
    "pickup_location_key", "dropoff_location_key", "payment_type_key", "rate_code_key",
    "vendor_key", "trip_id", "store_and_fwd_flag", "taxi_type", "passenger_count",
    "trip_distance_miles", "trip_duration_minutes", "fare_amount", "extra_amount",
    "mta_tax_amount", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "airport_fee", "total_amount", "trip_speed_mph", "data_year",
    "data_month", "_loaded_at",
]


def staging_filter() -> Column:
    """Rows with positive distance, fare and total; NULL fails.

    Plain comparisons, so Parquet can skip row groups on their statistics.
    """
    return (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0) & (F.col("total_amount") > 0)


def stg_trips(landing: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """Renamed landing columns with a payment label, positive amounts only.

    Columns named in `carry` (such as a per-row load time) follow the 24
    staging columns unchanged.
    """
    return landing.filter(staging_filter()).select(
        F.col("unique_id"),
        F.col("vendor_id"),
        F.col("pu_location_id").alias("pickup_location_id"),
        F.col("do_location_id").alias("dropoff_location_id"),
        F.col("ratecode_id").alias("rate_code_id"),
        F.col("store_and_fwd_flag"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("passenger_count"),
        F.col("trip_distance"),
        F.col("payment_type"),
        payment_type_label("payment_type").alias("payment_type_name"),
        F.col("fare_amount"),
        F.col("extra").alias("extra_amount"),
        F.col("mta_tax").alias("mta_tax_amount"),
        F.col("tip_amount"),
        F.col("tolls_amount"),
        F.col("improvement_surcharge"),
        F.col("total_amount"),
        F.col("congestion_surcharge"),
        F.col("airport_fee"),
        F.col("_taxi_type").alias("taxi_type"),
        F.col("_data_year").alias("data_year"),
        F.col("_data_month").alias("data_month"),
        *[F.col(c) for c in carry],
    )


def validity_filter(pickup="pickup_datetime", dropoff="dropoff_datetime") -> Column:
    """Trips that end after they start and cross at most a day of minutes."""
    p, d = F.col(pickup), F.col(dropoff)
    return (p < d) & (minute_boundaries(p, d) <= MAX_TRIP_MINUTES)


def int_trips_enriched(stg: DataFrame, loaded_at: Column | dt.datetime | None = None, carry: list[str] | tuple = ()) -> DataFrame:
    """Staged trips with surrogate and dimension keys, duration and speed.

    `loaded_at` is a TIMESTAMP column (for example the load time of each
    row) or an instant; it defaults to a fixed time so rebuilds are equal.
    Columns named in `carry` follow unchanged.
    """
    if loaded_at is None:
        loaded = timestamp_literal(DEFAULT_LOADED_AT)
    elif isinstance(loaded_at, dt.datetime):
        loaded = timestamp_literal(loaded_at)
    else:
        loaded = loaded_at
    duration = minute_boundaries("pickup_datetime", "dropoff_datetime")
    return stg.filter(validity_filter()).select(
        F.col("unique_id"),
        surrogate_key("unique_id").alias("trip_key"),
        date_key("pickup_datetime").alias("pickup_date_key"),
        date_key("dropoff_datetime").alias("dropoff_date_key"),
        time_key("pickup_datetime").alias("pickup_time_key"),
        time_key("dropoff_datetime").alias("dropoff_time_key"),
        nullable_foreign_key("pickup_location_id").alias("pickup_location_key"),
        nullable_foreign_key("dropoff_location_id").alias("dropoff_location_key"),
        nullable_foreign_key("payment_type").alias("payment_type_key"),
        nullable_foreign_key("rate_code_id").alias("rate_code_key"),
        nullable_foreign_key("vendor_id").alias("vendor_key"),
        F.col("store_and_fwd_flag"),
        F.col("taxi_type"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
        F.col("passenger_count"),
        F.col("trip_distance").alias("trip_distance_miles"),
        F.col("fare_amount"),
        F.col("extra_amount"),
        F.col("mta_tax_amount"),
        F.col("tip_amount"),
        F.col("tolls_amount"),
        F.col("improvement_surcharge"),
        F.col("congestion_surcharge"),
        F.col("airport_fee"),
        F.col("total_amount"),
        duration.alias("trip_duration_minutes"),
        trip_speed_mph("trip_distance", duration).alias("trip_speed_mph"),
        F.col("data_year"),
        F.col("data_month"),
        loaded.alias("_loaded_at"),
        *[F.col(c) for c in carry],
    )


def fct_trips(enriched: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """The trip fact: enriched rows without the raw timestamps, unique_id
    renamed trip_id. Repeats are kept; columns named in `carry` follow."""
    return enriched.withColumnRenamed("unique_id", "trip_id").select(*FACT_COLUMNS, *carry)


def build_fact(landing: DataFrame, loaded_at=None) -> DataFrame:
    """Landing rows all the way to fact rows, as one narrow plan."""
    return fct_trips(int_trips_enriched(stg_trips(landing), loaded_at))


def all_types_fact(trips: DataFrame) -> DataFrame:
    """Fact rows of conformed trips of any taxi type, which have `unique_id`,
    `data_year` and `data_month` besides the conformed columns. High-volume
    hire trips have no total, so only theirs is not tested."""
    total = (F.col("taxi_type") == "fhvhv") | (F.col("total_amount") > 0)
    valid = (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0) & total & validity_filter()
    duration = minute_boundaries("pickup_datetime", "dropoff_datetime")
    return trips.filter(valid).select(
        surrogate_key("unique_id").alias("trip_key"),
        date_key("pickup_datetime").alias("pickup_date_key"),
        time_key("pickup_datetime").alias("pickup_time_key"),
        date_key("dropoff_datetime").alias("dropoff_date_key"),
        time_key("dropoff_datetime").alias("dropoff_time_key"),
        nullable_foreign_key("pickup_location_id").alias("pickup_location_key"),
        nullable_foreign_key("dropoff_location_id").alias("dropoff_location_key"),
        nullable_foreign_key("payment_type").alias("payment_type_key"),
        nullable_foreign_key("vendor_id").alias("vendor_key"),
        F.col("unique_id").alias("trip_id"),
        "taxi_type",
        "hvfhs_license_num",
        F.col("trip_distance").alias("trip_distance_miles"),
        duration.alias("trip_duration_minutes"),
        trip_speed_mph("trip_distance", duration).alias("trip_speed_mph"),
        "fare_amount", "tip_amount", "tolls_amount", "total_amount", "data_year", "data_month",
    )


# ---------------------------------------------------------------- spines


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One `date_day` per day from start to end, both included; none if the
    end is before the start. Generated in parallel by `spark.range`."""
    n = (end - start).days + 1
    return spark.range(max(n, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def date_spine_between(start: Column, end: Column) -> Column:
    """Array of the days from start to end, both included; NULL if end < start."""
    return F.when(end >= start, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))


def time_spine(spark: SparkSession) -> DataFrame:
    """1,440 rows: `minute_of_day` and `time_of_day` as 'HH:MM:00'."""
    m = F.col("id").cast("int")
    return spark.range(1440).select(
        m.alias("minute_of_day"),
        F.format_string("%02d:%02d:00", F.floor(m / 60).cast("int"), m % 60).alias("time_of_day"),
    )


# ---------------------------------------------------------------- dimensions


def _name_of(index: Column, names: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar dimension. Sunday is day 0, weeks are ISO-8601, names are
    full English, and no field depends on the session time zone or locale."""
    d = F.col("date_day")
    dow = (F.dayofweek(d) - 1).cast("int")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d.alias("date_day"),
        dow.alias("day_of_week"),
        _name_of(dow + 1, DAY_NAMES).alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        _name_of(F.month(d), MONTH_NAMES).alias("month_name"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year_number"),
        dow.isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def calendar_days(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    return max((end - start).days + 1, 0)


def dim_time(spark: SparkSession) -> DataFrame:
    """Time-of-day dimension, one row per minute, periods by inclusive hour."""
    m = F.col("minute_of_day")
    h = F.floor(m / 60).cast("int")
    mi = (m % 60).cast("int")
    return time_spine(spark).select(
        (h * 100 + mi).cast("int").alias("time_key"),
        F.col("time_of_day"),
        h.alias("hour_24"),
        F.when(h == 0, 12).when(h > 12, h - 12).otherwise(h).cast("int").alias("hour_12"),
        mi.alias("minute"),
        F.when(h < 12, "AM").otherwise("PM").alias("am_pm"),
        F.when(h.between(5, 11), "Morning")
        .when(h.between(12, 16), "Afternoon")
        .when(h.between(17, 20), "Evening")
        .otherwise("Night")
        .alias("time_period"),
        (h.between(7, 9) | h.between(16, 19)).alias("rush_hour_flag"),
        (h.between(7, 9) | h.between(17, 20) | h.between(22, 23)).alias("is_peak_hour"),
    )


def dim_location(stg: DataFrame) -> DataFrame:
    """Zones seen at pickup or drop-off in staging, plus the unknown row.

    One scan: both ids are exploded into one column and de-duplicated with a
    map-side partial aggregate, so only distinct zones reach the shuffle.
    """
    ids = (
        stg.select(F.explode(F.array("pickup_location_id", "dropoff_location_id")).alias("location_id"))
        .filter(F.col("location_id").isNotNull())
        .distinct()
    )
    zones = ids.select(
        F.md5(F.col("location_id").cast("string")).alias("location_key"),
        F.col("location_id").cast("bigint").alias("location_id"),
        F.lit("Unknown").alias("borough"),
        F.concat(F.lit("Zone "), F.col("location_id").cast("string")).alias("zone_name"),
        F.lit("Unknown").alias("service_zone"),
    )
    unknown = stg.sparkSession.createDataFrame(
        [(UNKNOWN_KEY, -1, "Unknown", "Unknown", "Unknown")],
        "location_key string, location_id bigint, borough string, zone_name string, service_zone string",
    )
    return zones.unionByName(unknown)


def _code_dimension(codes: DataFrame, key_name: str, code_col: str, unknown_row: tuple, ddl: str) -> DataFrame:
    keyed = codes.select(F.md5(F.col(code_col).cast("string")).alias(key_name), *codes.columns)
    unknown = codes.sparkSession.createDataFrame([unknown_row], ddl)
    return keyed.unionByName(unknown)


def dim_payment_type(payment_codes: DataFrame) -> DataFrame:
    return _code_dimension(
        payment_codes,
        "payment_type_key",
        "payment_type_code",
        (UNKNOWN_KEY, -1, "Unknown", "Other", False),
        "payment_type_key string, payment_type_code int, payment_type_name string, "
        "payment_category string, is_revenue_generating boolean",
    )


def dim_rate_code(rate_codes: DataFrame) -> DataFrame:
    return _code_dimension(
        rate_codes,
        "rate_code_key",
        "rate_code_id",
        (UNKNOWN_KEY, -1, "Unknown", "Other", False),
        "rate_code_key string, rate_code_id int, rate_code_name string, rate_category string, "
        "is_flat_rate boolean",
    )


def dim_vendor(vendor_codes: DataFrame) -> DataFrame:
    return _code_dimension(
        vendor_codes,
        "vendor_key",
        "vendor_id",
        (UNKNOWN_KEY, -1, "Unknown", "UNK"),
        "vendor_key string, vendor_id int, vendor_name string, vendor_abbreviation string",
    )


def calendar_gaps(landing: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pickup and drop-off date keys of the landing table inside the
    calendar's span that have no calendar row (empty when it covers them).
    Keys are de-duplicated map-side before meeting the calendar."""
    keys = landing.select(F.explode(F.array(
        date_key("tpep_pickup_datetime"), date_key("tpep_dropoff_datetime"))).alias("date_key"))
    lo = calendar.agg(F.min("date_key")).scalar()
    hi = calendar.agg(F.max("date_key")).scalar()
    wanted = keys.filter(F.col("date_key").between(lo, hi)).distinct()
    return wanted.join(calendar.select("date_key"), "date_key", "left_anti")


def clock_gaps(landing: DataFrame, clock: DataFrame) -> DataFrame:
    """Pickup and drop-off minutes of day (hour * 60 + minute) of the
    landing table with no row in a minute-of-day clock."""
    def minute_of_day(c):
        return (F.hour(c) * 60 + F.minute(c)).cast("int")

    minutes = landing.select(F.explode(F.array(
        minute_of_day("tpep_pickup_datetime"), minute_of_day("tpep_dropoff_datetime"))).alias("minute_of_day"))
    wanted = minutes.filter(F.col("minute_of_day").isNotNull()).distinct()
    return wanted.join(clock.select("minute_of_day"), "minute_of_day", "left_anti")
