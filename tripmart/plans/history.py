"""Every version of a trip with the time span in which it was the current one.

A load that repeats a trip unchanged starts no version. Spans of a trip never overlap
and leave no gap, so a report as of any date takes the version whose span holds it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import load_order, load_time
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.tables import LANDING_COLUMNS, LANDING_KEY

TRIP_VALUES = LANDING_COLUMNS[LANDING_COLUMNS.index("vendor_id") : LANDING_COLUMNS.index("airport_fee") + 1]
HISTORY_COLUMNS = [LANDING_KEY, "version", *TRIP_VALUES, "valid_from", "valid_to", "is_current"]


def _versions(states: DataFrame) -> DataFrame:
    """Versions from states (key, values, valid_from, earlier: versions before them)."""
    of_trip = Window.partitionBy(LANDING_KEY).orderBy("valid_from")
    # Column by column, as NaN and the two zeros are equal that way.
    unchanged = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(of_trip)) for c in TRIP_VALUES])
    first = F.lag(F.lit(1)).over(of_trip).isNull()
    starts = states.withColumn("starts", first | ~unchanged).where("starts")
    end = F.lead("valid_from").over(of_trip)
    version = F.max("earlier").over(Window.partitionBy(LANDING_KEY)) + F.row_number().over(of_trip)
    return starts.select(LANDING_KEY, version.cast("long").alias("version"), *TRIP_VALUES, "valid_from", end.alias("valid_to"), end.isNull().alias("is_current"))


def _states(rows: DataFrame, rank: int) -> DataFrame:
    return rows.where(F.col(LANDING_KEY).isNotNull()).select(
        LANDING_KEY, load_order("_dlt_load_id").alias("load"), load_time("_dlt_load_id").alias("valid_from"),
        F.struct(F.lit(rank).alias("rank"), *TRIP_VALUES).alias("state"),
    )


def trip_history(loads: list[DataFrame]) -> DataFrame:
    """The history of all trips in the given landing rows. Of rows with one key and load
    id, that of the later element of `loads` counts. Rows without a key have none."""
    states = reduce(DataFrame.unionByName, [_states(rows, rank) for rank, rows in enumerate(loads)])
    one = states.groupBy(LANDING_KEY, "load").agg(F.max("state").alias("state"), F.max("valid_from").alias("valid_from"))
    return _versions(one.select(LANDING_KEY, *[f"state.{c}" for c in TRIP_VALUES], "valid_from", F.lit(0).alias("earlier")))


def extended_history(history: DataFrame, load: DataFrame) -> DataFrame:
    """`history` with a later load added. Only the current versions of the load's trips
    are opened again; all others stay as they are."""
    keys = broadcast_if_small(load.select(F.col(LANDING_KEY).alias("_key")).where("_key IS NOT NULL").distinct())
    same = history[LANDING_KEY] == keys["_key"]
    current = history.join(keys, same & history["is_current"], "left_semi")
    kept = history.join(keys, same & history["is_current"], "left_anti")
    states = _states(load, 0).groupBy(LANDING_KEY, "load").agg(F.max("state").alias("state"), F.max("valid_from").alias("valid_from"))
    new = states.select(LANDING_KEY, *[f"state.{c}" for c in TRIP_VALUES], "valid_from", F.lit(0).alias("earlier"))
    old = current.select(LANDING_KEY, *TRIP_VALUES, "valid_from", (F.col("version") - 1).alias("earlier"))
    return kept.unionByName(_versions(old.unionByName(new)))
