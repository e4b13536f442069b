"""Incremental and partitioned maintenance of the trip fact.

The fact is partitioned by data year and month. A trip's key comes from its
landing id, which names the file's year and month, so a trip never moves
between partitions; an upsert therefore reads and rewrites only the
partitions that hold an old or a new version of a batch key, leaving every
other partition's files untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import load_time
from tripmart.operators import merge
from tripmart.plans import models
from tripmart.sources.tables import LANDING_COLUMNS, LANDING_KEY
from tripmart.sources.warehouse import Warehouse, cut_lineage

FACT_PARTITIONS = ["data_year", "data_month"]
FACT_KEY = "trip_key"


def fact_schema(fact: DataFrame) -> T.StructType:
    return T.StructType([fact.schema[c] for c in models.FACT_COLUMNS])


def read_fact(wh: Warehouse, table: str, schema: T.StructType) -> DataFrame:
    """The partitioned fact with its declared types, in fact column order."""
    return wh.read(table, table_schema=schema).select(*models.FACT_COLUMNS)


def rebalanced(fact: DataFrame) -> DataFrame:
    """Fact rows grouped by partition for writing, so each month gets a few
    right-sized files however the input was split; adaptive execution
    splits a hot month over several tasks and merges small ones."""
    return fact.hint("rebalance", *FACT_PARTITIONS)


def write_partitioned(wh: Warehouse, table: str, fact: DataFrame) -> DataFrame:
    """Write the whole fact partitioned by data year and month."""
    wh.write(rebalanced(fact.select(*models.FACT_COLUMNS)), table, partition_by=FACT_PARTITIONS)
    return read_fact(wh, table, fact_schema(fact))


def _partition_filter(parts: DataFrame) -> Column:
    """A filter on the partition columns matching any of `parts`' rows.

    `parts` holds the distinct (year, month) pairs touched by a batch: at
    most one per month, so collecting them to plan the filter is bounded by
    the calendar, not by the data.
    """
    cond = F.lit(False)
    for row in parts.collect():
        match = F.lit(True)
        for c in FACT_PARTITIONS:
            match = match & (F.col(c) == F.lit(row[c]))
        cond = cond | match
    return cond


def upsert_partitions(wh: Warehouse, table: str, batch: DataFrame, schema: T.StructType) -> DataFrame:
    """Merge fact rows into the partitioned fact on trip_key.

    A batch key replaces its fact row, new keys are added and other rows
    stay. The batch must hold one row per key. A trip's key names its file's
    month, so its old version lives in the partition of its new one: only the
    partitions of the batch are read. They are rewritten if they hold a key of the
    batch; a batch of new trips adds its own files and leaves the others as they are.
    """
    batch = batch.select(*models.FACT_COLUMNS)
    if not wh.exists(table):
        wh.write(batch, table, partition_by=FACT_PARTITIONS)
        return read_fact(wh, table, schema)
    # The batch feeds several steps (partition list, merge, write): write it
    # once to the shared folder rather than recompute its plan for each.
    batch = cut_lineage(batch)
    current = read_fact(wh, table, schema)
    affected = current.filter(_partition_filter(batch.select(*FACT_PARTITIONS).distinct()))
    if affected.isEmpty() or merge.matching_rows(affected, batch, FACT_KEY).isEmpty():
        wh.append_partitions(batch, table, FACT_PARTITIONS)
        return read_fact(wh, table, schema)
    merged = merge.replace_by_key(affected, batch, FACT_KEY)
    wh.overwrite_partitions(rebalanced(merged.select(*models.FACT_COLUMNS)), table, FACT_PARTITIONS)
    return read_fact(wh, table, schema)


def loaded_fact_rows(landing: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """Fact rows for landing rows, stamped with their own load time; columns named in
    `carry` follow."""
    stamped = landing.withColumn("_loaded_at", load_time("_dlt_load_id"))
    staged = models.stg_trips(stamped, carry=["_loaded_at", *carry])
    return models.fct_trips(models.int_trips_enriched(staged, F.col("_loaded_at"), carry), carry)


def latest_fact_rows(landing: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """Fact rows for landing rows, one per trip_key: the valid version loaded last, and
    among equals the one with the greatest `carry` columns, which follow.

    Versions meet as landed rows, which are half as wide as fact rows with their hashed
    keys; keys are derived for the rows that stay.
    """
    valid = models.staging_filter() & models.validity_filter("tpep_pickup_datetime", "tpep_dropoff_datetime")
    versions = landing.where(valid).select(*[c for c in LANDING_COLUMNS if c != "_dlt_id"], *carry)
    newest = F.struct(load_time("_dlt_load_id"), *carry)
    return loaded_fact_rows(merge.latest_per_key(versions, LANDING_KEY, newest), carry)


def incremental_load(wh: Warehouse, table: str, landing: DataFrame) -> DataFrame:
    """Bring the fact up to date from the landing table.

    The watermark is the fact's newest `_loaded_at` (a scalar subquery);
    landing rows loaded strictly after it (all of them when the fact is
    empty or absent) are staged, enriched, reduced to the latest version
    per trip_key and upserted. Fact rows without a newer version stay, even
    if their trip is no longer valid. Running it again changes nothing.
    """
    loaded = load_time("_dlt_load_id")
    if wh.exists(table):
        watermark = wh.read(table).agg(F.max("_loaded_at")).scalar()
        fresh = landing.filter(watermark.isNull() | (loaded > watermark))
    else:
        fresh = landing
    batch = latest_fact_rows(fresh)
    return upsert_partitions(wh, table, batch, fact_schema(batch))


def reload_months(wh: Warehouse, table: str, landing: DataFrame, months: list[tuple[int, int]],
                  loaded_at=None) -> DataFrame:
    """Rebuild the fact partitions of the given (year, month) pairs from
    the landing rows of those months; other partitions are untouched, and a
    reloaded month left with no rows loses its partition folder."""
    cond = F.lit(False)
    for year, month in months:
        cond = cond | ((F.col("_data_year") == year) & (F.col("_data_month") == month))
    rebuilt = models.build_fact(landing.filter(cond), loaded_at).cache()
    try:
        present = {(r["data_year"], r["data_month"])
                   for r in rebuilt.select(*FACT_PARTITIONS).distinct().collect()}
        if present:
            wh.overwrite_partitions(rebalanced(rebuilt), table, FACT_PARTITIONS)
        for year, month in months:
            if (year, month) not in present:
                wh.remove_partition(table, {"data_year": year, "data_month": month})
    finally:
        rebuilt.unpersist()
    return read_fact(wh, table, fact_schema(rebuilt))


def full_refresh(wh: Warehouse, table: str, landing: DataFrame) -> DataFrame:
    """Replace the fact by one built from nothing. Returns, for each trip that
    the old fact held, the rows that the new one has for it (0: dropped)."""
    # Staged rows move to their months before they get their wide hashed keys.
    staged = models.stg_trips(landing).hint("rebalance", *FACT_PARTITIONS)
    rebuilt = cut_lineage(models.fct_trips(models.int_trips_enriched(staged)))
    counts = rebuilt.groupBy(FACT_KEY).agg(F.count("*").alias("refresh_rows"))
    kept = wh.read(table).select(FACT_KEY, "trip_id").join(counts, FACT_KEY, "left").na.fill(0, ["refresh_rows"])
    kept = cut_lineage(kept)
    wh.write(rebuilt, table, partition_by=FACT_PARTITIONS)
    return kept
