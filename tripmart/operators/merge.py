"""Keyed loads: latest versions, upserts and schema-evolving appends.

Reducing to one row per key uses an aggregate (the greatest struct of the
ordering value and the row), not a window: Spark combines rows of a key
inside each task before the shuffle, so a key that holds a third of the
rows is reduced map-side instead of being sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.joins import broadcast_if_small


def latest_per_key(df: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per key: the row with the greatest `order`. Ties are broken
    by the row's own values, so the result is deterministic. NULL keys are
    kept as one group."""
    cols = df.columns
    packed = F.struct(order.alias("_order"), F.struct(*[F.col(f"`{c}`") for c in cols]).alias("_row"))
    return (
        df.groupBy(F.col(f"`{key}`").alias("_key"))
        .agg(F.max(packed).alias("_best"))
        .select("_best._row.*")
    )


def evolve_to(batch: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Batch columns matched by name and cast to the target's types, in
    target order; target columns the batch lacks are NULL; batch columns
    the target lacks follow at the end, in batch order."""
    batch_cols = set(batch.columns)
    target_names = [f.name for f in target_schema.fields]
    cols = []
    for f in target_schema.fields:
        if f.name in batch_cols:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [c for c in batch.columns if c not in set(target_names)]
    return batch.select(*cols, *[F.col(f"`{c}`") for c in extra])


def evolved_schema(target_schema: T.StructType, batch_schema: T.StructType) -> T.StructType:
    names = {f.name for f in target_schema.fields}
    return T.StructType(list(target_schema.fields) + [f for f in batch_schema.fields if f.name not in names])


def widen(df: DataFrame, schema: T.StructType) -> DataFrame:
    """`df` with every column of `schema` (missing ones NULL), in its order."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def append_evolving(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows then batch rows, no duplicate check. Batch columns are
    cast to the target's types; new batch columns are added to the schema
    and read NULL for target rows."""
    aligned = evolve_to(batch, target.schema)
    schema = evolved_schema(target.schema, aligned.schema)
    return widen(target, schema).unionByName(widen(aligned, schema))


def upsert(target: DataFrame, batch: DataFrame, key: str, order: Column | None = None) -> DataFrame:
    """Merge a batch into a target on `key`.

    The batch is first reduced to one row per key by `order` (latest wins);
    without an order, a key given twice is an error. Target rows whose key
    is in the batch are replaced, new keys inserted, other rows kept
    unchanged, repeats included. Keys match exactly; a NULL key matches
    nothing. New batch columns evolve the schema.
    """
    aligned = evolve_to(batch, target.schema)
    if order is None:
        dupes = aligned.groupBy(key).count().filter(F.col("count") > 1)
        if not dupes.isEmpty():
            raise ValueError(f"batch has repeated values of {key!r} and no order to pick one")
        reduced = aligned
    else:
        reduced = latest_per_key(aligned.withColumn("_merge_order", order), key, F.col("_merge_order")).drop(
            "_merge_order"
        )
    return replace_by_key(target, reduced, key)


def matching_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows that `replace_by_key` would replace."""
    keys = broadcast_if_small(batch.select(F.col(f"`{key}`").alias("_batch_key")))
    return target.join(keys, target[f"`{key}`"] == keys["_batch_key"], "left_semi")


def replace_by_key(target: DataFrame, reduced: DataFrame, key: str) -> DataFrame:
    """`upsert` for a batch that has the target's types and one row per key already."""
    schema = evolved_schema(target.schema, reduced.schema)
    keys = reduced.select(F.col(f"`{key}`").alias("_batch_key")).filter(F.col("_batch_key").isNotNull())
    # A batch is usually far smaller than its target: when a bounded count
    # shows it, its keys are broadcast and the target is never shuffled.
    keys = broadcast_if_small(keys)
    kept = target.join(keys, target[f"`{key}`"] == keys["_batch_key"], "left_anti")
    return widen(kept, schema).unionByName(widen(reduced, schema))


def upsert_newest(target: DataFrame, batch: DataFrame, key: str, order: Column) -> DataFrame:
    """Merge a batch of the target's columns such that the row with the greatest
    `order` stays for every key of the batch, be it the target's or the batch's.

    Batches may thus come late, out of order or twice: what they leave is the same.
    Of the target, only rows whose key is in the batch are compared.
    """
    keys = broadcast_if_small(batch.select(F.col(key).alias("_batch_key")).where("_batch_key IS NOT NULL").distinct())
    same = target[key] == keys["_batch_key"]
    rivals = target.join(keys, same, "left_semi").unionByName(batch)
    return target.join(keys, same, "left_anti").unionByName(latest_per_key(rivals, key, order))
