"""What a change of the landing table would do to every model, before it is made.

Staging, enriched trips and the fact are made row by row, so a trip that the change
does not touch is the same in all of them. Only touched trips are built from both
versions and compared; the others are counted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.tables import LANDING_KEY
from tripmart.sources.warehouse import Warehouse, cut_lineage

TRIP_MODELS = {"raw_trips": "unique_id", "stg_trips": "unique_id", "int_trips_enriched": "unique_id", "fct_trips": "trip_key"}
CODE_MODELS = ["dim_date", "dim_time", "dim_payment_type", "dim_rate_code", "dim_vendor"]


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, change) of the rows that were added, removed or modified between two tables
    with one row for each key. NULL equals NULL, NaN equals NaN and 0.0 equals -0.0."""
    def side(df: DataFrame, name: str) -> DataFrame:
        # A hash passes over NULLs, so where they are is hashed as well.
        values = [F.col(c) for c in df.columns]
        return df.select(F.col(key).alias("key"), F.xxhash64(*values, *[c.isNull() for c in values]).alias(name))

    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "modified")
    joined = side(before, "old").join(side(after.select(before.columns), "new"), "key", "full_outer")
    return joined.select(F.col("key").cast("string").alias("key"), change.alias("change")).where("change IS NOT NULL")


def model_changes(build: Callable[[DataFrame], dict[str, DataFrame]], before: DataFrame, after: DataFrame, touched: DataFrame, wh: Warehouse) -> DataFrame:
    """(model, rows_before, rows_after, rows_added, rows_removed, rows_modified).

    `build` makes the models from landing rows, which have one row for each trip;
    `touched` has the keys of all trips that may differ. The changed keys of every
    model are written to `wh` as `previews.changed_keys`.
    """
    before, keys = cut_lineage(before), broadcast_if_small(touched.toDF("_touched"))
    old, new = ({name: rows for name, rows in build(cut_lineage(side.join(keys, side[LANDING_KEY] == F.col("_touched"), "left_semi"))).items()} for side in (before, after))
    whole, later = build(before), build(after)
    parts = {name: changed_keys(old[name], new[name], key) for name, key in TRIP_MODELS.items()}
    parts["dim_location"] = changed_keys(whole["dim_location"], later["dim_location"], "location_key")
    found = reduce(DataFrame.unionByName, [part.select(F.lit(name).alias("model"), "key", "change") for name, part in parts.items()])
    found = wh.write(found, "changed_keys", schema="previews")
    sizes = reduce(DataFrame.unionByName, [whole[name].agg(F.count("*").alias("rows_before")).withColumn("model", F.lit(name)) for name in [*parts, *CODE_MODELS]])
    kinds = [F.coalesce(F.count_if(F.col("change") == kind), F.lit(0)).alias(f"rows_{kind}") for kind in ("added", "removed", "modified")]
    counted = sizes.join(found.groupBy("model").agg(*kinds), "model", "left").na.fill(0)
    return counted.select("model", "rows_before", (F.col("rows_before") + F.col("rows_added") - F.col("rows_removed")).alias("rows_after"), "rows_added", "rows_removed", "rows_modified")
