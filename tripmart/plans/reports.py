"""Aggregate reports over the star schema.

Every report aggregates with Spark's partial (map-side) aggregation, so a
hot key such as a busy pickup zone is combined inside each task before the
shuffle and never lands whole on one reducer. Dimensions of a known or
checked size are broadcast; facts are never shuffled for a join.
Money is summed exactly to the cent as decimals, then returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import money_sum
from tripmart.operators.joins import bounded_broadcast, broadcast_if_small
from tripmart.plans import models


def _trip_measures(distance="trip_distance_miles", duration="trip_duration_minutes"):
    return [
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("tip_amount").alias("total_tips"),
        F.avg(distance).alias("avg_distance"),
        F.avg(duration).alias("avg_duration"),
    ]


def daily_trips(fact: DataFrame) -> DataFrame:
    """Trips, revenue, tips, mean distance and duration per pickup day."""
    return fact.groupBy("pickup_date_key").agg(*_trip_measures())


def location_stats(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """The same measures per pickup zone, with the zone id from the
    dimension. Aggregating first leaves at most one row per zone key to
    join, so the join input is tiny whatever the fact's size."""
    per_key = fact.groupBy("pickup_location_key").agg(*_trip_measures())
    zones = dim_location.select(
        F.col("location_key").alias("pickup_location_key"), "location_id"
    ).dropDuplicates(["pickup_location_key"])
    return per_key.join(zones, "pickup_location_key", "left").select(
        "pickup_location_key", "location_id", "trips", "total_revenue", "total_tips",
        "avg_distance", "avg_duration",
    )


def revenue_by_payment_type(fact: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per payment type name; fact rows
    whose key has no dimension row form the NULL group."""
    dim = broadcast_if_small(dim_payment_type.select("payment_type_key", "payment_type_name"))
    return (
        fact.join(dim, "payment_type_key", "left")
        .groupBy("payment_type_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money_sum("total_amount").alias("revenue"),
            F.avg("trip_duration_minutes").alias("avg_duration"),
        )
    )


def revenue_by_rate_category(fact: DataFrame, dim_rate_code: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per rate category; unmatched keys form
    the NULL group."""
    dim = broadcast_if_small(dim_rate_code.select("rate_code_key", "rate_category"))
    return (
        fact.join(dim, "rate_code_key", "left")
        .groupBy("rate_category")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money_sum("total_amount").alias("revenue"),
            F.avg("fare_amount").alias("avg_fare"),
        )
    )


def vendor_monthly_summary(fact: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """Trips, revenue and tips per vendor name and data month."""
    dim = broadcast_if_small(dim_vendor.select("vendor_key", "vendor_name"))
    return (
        fact.join(dim, "vendor_key", "left")
        .groupBy("vendor_name", "data_year", "data_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money_sum("total_amount").alias("revenue"),
            money_sum("tip_amount").alias("tips"),
        )
    )


def _calendar_and_clock(fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame,
                        date_cols: list[str], time_cols: list[str], date_rows: int) -> DataFrame:
    dates = bounded_broadcast(
        dim_date.select(F.col("date_key").alias("pickup_date_key"), *date_cols), date_rows
    )
    times = bounded_broadcast(
        dim_time.select(F.col("time_key").alias("pickup_time_key"), *time_cols), 1440
    )
    return fact.join(dates, "pickup_date_key", "inner").join(times, "pickup_time_key", "inner")


def star_metrics(fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame,
                 date_rows: int = models.calendar_days()) -> DataFrame:
    """Trips, revenue, mean duration and fare per mile by pickup month,
    weekday and hour. Facts outside the calendar drop in the inner join."""
    joined = _calendar_and_clock(
        fact, dim_date, dim_time, ["month_number", "day_of_week_name"], ["hour_24"], date_rows
    )
    fare = F.sum(F.col("fare_amount").cast("decimal(18,2)")).cast("double")
    miles = F.sum("trip_distance_miles")
    return joined.groupBy("month_number", "day_of_week_name", "hour_24").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("revenue"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
        F.when(miles != 0, fare / miles).alias("fare_per_mile"),
    )


def trips_by_time_period(fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame,
                         date_rows: int = models.calendar_days()) -> DataFrame:
    """Trips, revenue, mean speed and rush-hour share by period of day and
    weekend flag."""
    joined = _calendar_and_clock(
        fact, dim_date, dim_time, ["is_weekend"], ["time_period", "rush_hour_flag"], date_rows
    )
    trips = F.count(F.lit(1))
    return joined.groupBy("time_period", "is_weekend").agg(
        trips.alias("trips"),
        money_sum("total_amount").alias("revenue"),
        F.avg("trip_speed_mph").alias("avg_speed"),
        (F.count_if(F.col("rush_hour_flag")) / trips).alias("rush_share"),
    )


def zone_flow_matrix(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup-to-dropoff zone pair.

    Pairs are aggregated before the zone ids are looked up, so the lookup
    joins at most one row per pair present, never the raw fact.
    """
    pairs = fact.groupBy("pickup_location_key", "dropoff_location_key").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("revenue"),
        F.avg("trip_distance_miles").alias("avg_distance"),
    )
    zones = dim_location.select("location_key", "location_id").dropDuplicates(["location_key"])
    pu = zones.select(F.col("location_key").alias("pickup_location_key"),
                      F.col("location_id").alias("pickup_location_id"))
    do = zones.select(F.col("location_key").alias("dropoff_location_key"),
                      F.col("location_id").alias("dropoff_location_id"))
    return (
        pairs.join(pu, "pickup_location_key", "left")
        .join(do, "dropoff_location_key", "left")
        .select("pickup_location_key", "dropoff_location_key", "pickup_location_id",
                "dropoff_location_id", "trips", "revenue", "avg_distance")
    )


def feed_monthly_comparison(conformed: DataFrame, year: int = 2023) -> DataFrame:
    """Monthly trips, fare total and mean distance per feed for one year."""
    p = F.col("pickup_datetime")
    return (
        conformed.filter((p >= F.lit(f"{year}-01-01").cast("timestamp_ntz"))
                         & (p < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz")))
        .groupBy("taxi_type", F.month(p).alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money_sum("fare_amount").alias("fare_total"),
            F.avg("trip_distance").alias("avg_distance"),
        )
    )


def approx_distinct_zones_per_day(landing: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact trips and an estimate of distinct pickup zones per pickup date.

    The estimate comes from a mergeable HyperLogLog sketch (Apache
    DataSketches, 2^lg_config_k buckets): it keeps an exact list of hashed
    values while a group is small and switches to a fixed-size sketch as it
    grows, so small days are counted without collisions and large groups
    stay within about 1% (relative standard error 1.04 / 2^(k/2)). Sketches
    are partial aggregates merged across partitions; no zone values are
    collected.
    """
    sketch = F.hll_sketch_agg("pu_location_id", lg_config_k)
    return landing.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_estimate(sketch).alias("approx_zones"),
    )


def approx_fare_quantiles_by_month(landing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile fare per data month from a
    mergeable quantile sketch (relative rank error 1 / accuracy)."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        landing.groupBy("_data_month")
        .agg(F.count("fare_amount").alias("n"), q.alias("_q"))
        .select(
            "_data_month",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips and revenue per pickup day in two versions of the fact. Each is
    reduced to one row a day before they meet."""
    sides = []
    for fact, side in ((before, "before"), (after, "after")):
        day = fact.groupBy("pickup_date_key").agg(F.count("*").alias(f"trips_{side}"), money_sum("total_amount").alias(f"revenue_{side}"))
        sides.append(day)
    both = sides[0].join(sides[1], "pickup_date_key", "full_outer")
    return both.select("pickup_date_key", "trips_before", "trips_after", "revenue_before", "revenue_after").na.fill(0)


# The fact's key into each dimension that reports can take attributes from; zones are
# those of the pickup.
ATTRIBUTE_KEYS = {
    "dim_payment_type": ("payment_type_key", "payment_type_key"), "dim_vendor": ("vendor_key", "vendor_key"),
    "dim_rate_code": ("rate_code_key", "rate_code_key"), "dim_location": ("pickup_location_key", "location_key"),
    "dim_date": ("pickup_date_key", "date_key"), "dim_time": ("pickup_time_key", "time_key"),
}


def metrics_by_attributes(fact: DataFrame, dimensions: dict[str, DataFrame], attributes: list[str]) -> DataFrame:
    """Trips, revenue, mean duration and fare per mile by any attributes of the six
    dimensions, with subtotals for every subset of them.

    `grouped_by` names a row's subset; an attribute outside it is NULL, as is one
    without a dimension row. The fact is read once and reduced to one row for each
    combination of values; only these rows are added up for the subsets.
    """
    owners = {a: [name for name in ATTRIBUTE_KEYS if a in dimensions[name].columns] for a in attributes}
    unclear = [a for a, found in owners.items() if len(found) != 1]
    if unclear or len(owners) != len(attributes):
        raise ValueError(f"not an attribute of one dimension, or named twice: {', '.join(unclear or attributes)}")
    joined = fact
    for name in dict.fromkeys(found[0] for found in owners.values()):
        key, own_key = ATTRIBUTE_KEYS[name]
        own = [a for a, found in owners.items() if found == [name]]
        side = dimensions[name].select(F.col(own_key).alias("_key"), *[F.col(a).alias(f"_{a}") for a in own])
        joined = joined.join(broadcast_if_small(side), F.col(key) == F.col("_key"), "left").drop("_key")
    cents = "decimal(18,2)"
    finest = joined.groupBy(*[F.col(f"_{a}").alias(a) for a in attributes]).agg(
        F.count("*").alias("n"), F.sum(F.col("total_amount").cast(cents)).alias("total"), F.sum(F.col("fare_amount").cast(cents)).alias("fare"),
        F.sum("trip_distance_miles").alias("miles"), F.sum("trip_duration_minutes").alias("minutes"), F.count("trip_duration_minutes").alias("timed"),
    )
    within = F.array_compact(F.array(*[F.when(F.grouping(a) == 0, F.lit(a)) for a in attributes]))
    return finest.cube(*attributes).agg(
        within.alias("subset"), F.sum("n").alias("trips"), F.sum("total").cast("double").alias("revenue"),
        F.when(F.sum("timed") > 0, F.sum("minutes") / F.sum("timed")).alias("avg_duration"),
        F.when(F.sum("miles") != 0, F.sum("fare").cast("double") / F.sum("miles")).alias("fare_per_mile"),
    ).select(F.array_join("subset", ",").alias("grouped_by"), *attributes, "trips", "revenue", "avg_duration", "fare_per_mile")


EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _wall_micros(c: str) -> Column:
    """Microseconds of a wall-clock time since 1970, whatever the session's zone."""
    seconds = f"(datediff({c}, DATE'1970-01-01') * 86400L + hour({c}) * 3600 + minute({c}) * 60 + extract(SECOND FROM {c}))"
    return F.expr(f"CAST({seconds} * 1000000 AS BIGINT)")


def _wall_time(micros: str) -> Column:
    return F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, CAST({micros} AS DECIMAL(24, 0)) / 1000000)")


def taxis_under_way(trips: DataFrame) -> DataFrame:
    """How many trips are under way at once in every clock hour, at most and on average.

    A trip counts from its pickup up to, but not at, its drop-off. It is cut at the full
    hours, so that each hour is counted on its own; changes at the same moment are added
    up before they are put in order, which bounds the rows of the busiest hour.
    """
    hour = 3_600_000_000
    spans = trips.select(_wall_micros("pickup_datetime").alias("start"), _wall_micros("dropoff_datetime").alias("stop"))
    parts = spans.select("start", "stop", F.explode(F.expr(f"sequence(start div {hour}, (stop - 1) div {hour})")).alias("hour"))
    begin, end = F.greatest("start", F.col("hour") * hour), F.least("stop", (F.col("hour") + 1) * hour)
    changes = parts.select("hour", F.inline(F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change"), (F.col("start") >= F.col("hour") * hour).cast("int").alias("started"), (end - begin).alias("time")),
        F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started"), F.lit(0).cast("long").alias("time")),
    )))
    moments = changes.groupBy("hour", "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"), F.sum("time").alias("time"))
    under_way = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = moments.withColumn("under_way", under_way).groupBy("hour").agg(
        F.sum("started").alias("trips_started"), F.max(F.struct("under_way", (-F.col("at")).alias("before"))).alias("peak"), (F.sum("time") / hour).alias("avg_trips"),
    )
    return peaks.select(
        _wall_time(f"hour * {hour}").alias("hour_start"), "trips_started", F.col("peak.under_way").alias("peak_trips"),
        _wall_time("-peak.before").alias("peak_at"), "avg_trips",
    )
