"""Snapshots of tables and the differences between them.

Profiles (row count, columns, fingerprint, sample) are ordinary tables, so
comparing snapshots is a join of profile rows. Two versions of a table are
compared by hashes of key ranges first; only rows of ranges that differ are
joined on the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.checksum import checksum_aggregates, checksum_text
from tripmart.functions.columns import timestamp_literal
from tripmart.operators.joins import MAX_BROADCAST_ROWS, estimated_bytes
from tripmart.sources.warehouse import cut_lineage

TABLE_KEY = ["schema_name", "table_name"]


# ------------------------------------------------------------ saved snapshots


def snapshot_pairs(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with the previous one of its warehouse, by taken_at
    then snapshot_id: (warehouse, before_id, after_id). The window runs over
    one row per snapshot, not over the tables or their contents."""
    ids = snapshots.groupBy("warehouse", "snapshot_id").agg(F.min("taken_at").alias("taken_at"))
    w = Window.partitionBy("warehouse").orderBy("taken_at", "snapshot_id")
    return (
        ids.withColumn("before_id", F.lag("snapshot_id").over(w))
        .filter(F.col("before_id").isNotNull())
        .select("warehouse", "before_id", F.col("snapshot_id").alias("after_id"))
    )


def paired_tables(snapshots: DataFrame) -> DataFrame:
    """Tables of each consecutive pair, matched on (schema_name, table_name):
    one row per pair and table in either snapshot, with the before side's
    and after side's profile (NULL where the table is absent)."""
    profiles = snapshots.dropDuplicates(["snapshot_id", *TABLE_KEY]).select(
        "snapshot_id", *TABLE_KEY, "row_count", "checksum", "columns"
    )
    pairs = snapshot_pairs(snapshots)

    def side(id_col: str, prefix: str) -> DataFrame:
        p = profiles.select(
            F.col("snapshot_id").alias(id_col), *TABLE_KEY,
            *[F.col(c).alias(f"{prefix}{c}") for c in ("row_count", "checksum", "columns")],
            F.lit(True).alias(f"{prefix}present"),
        )
        return pairs.join(p, id_col, "inner")

    before = side("before_id", "b_")
    after = side("after_id", "a_")
    return before.join(after, ["warehouse", "before_id", "after_id", *TABLE_KEY], "full_outer")


def diff_table_set(snapshots: DataFrame) -> DataFrame:
    """Tables present in only one snapshot of a consecutive pair."""
    t = paired_tables(snapshots)
    return t.filter(F.col("b_present").isNull() | F.col("a_present").isNull()).select(
        "warehouse", "before_id", "after_id", *TABLE_KEY,
        F.when(F.col("b_present").isNull(), "added").otherwise("removed").alias("change"),
    )


def diff_schema(snapshots: DataFrame) -> DataFrame:
    """Columns added, removed or retyped in tables present in both snapshots
    of a pair; matched by exact name, order ignored, types as exact text."""
    t = paired_tables(snapshots).filter(F.col("b_present") & F.col("a_present"))
    keys = ["warehouse", "before_id", "after_id", *TABLE_KEY]
    # Tables whose column sets are equal need no column-level comparison.
    t = t.filter(~F.array_sort(F.col("b_columns")).eqNullSafe(F.array_sort(F.col("a_columns"))))
    b = t.select(*keys, F.explode("b_columns").alias("c")).select(
        *keys, F.col("c.name").alias("column_name"), F.col("c.type").alias("old_type"))
    a = t.select(*keys, F.explode("a_columns").alias("c")).select(
        *keys, F.col("c.name").alias("column_name"), F.col("c.type").alias("new_type"))
    cols = b.join(a, [*keys, "column_name"], "full_outer")
    change = (
        F.when(F.col("old_type").isNull() & F.col("new_type").isNotNull(), "added")
        .when(F.col("new_type").isNull() & F.col("old_type").isNotNull(), "removed")
        .when(~F.col("old_type").eqNullSafe(F.col("new_type")), "type_changed")
    )
    return cols.select(*keys, "column_name", change.alias("change"), "old_type", "new_type").filter(
        F.col("change").isNotNull()
    )


def _count_changes(t: DataFrame) -> dict[str, Column]:
    b, a = F.col("b_row_count"), F.col("a_row_count")
    known = b.isNotNull() & a.isNotNull()
    modified = known & (b == a) & F.col("b_checksum").isNotNull() & F.col("a_checksum").isNotNull() & (
        F.col("b_checksum") != F.col("a_checksum")
    )
    return {"known": known, "modified": modified}


def diff_row_counts(snapshots: DataFrame) -> DataFrame:
    """Row count changes of tables in both snapshots of a pair; modified is
    1 when counts are equal and known and both checksums differ."""
    t = paired_tables(snapshots).filter(F.col("b_present") & F.col("a_present"))
    b, a = F.col("b_row_count"), F.col("a_row_count")
    ch = _count_changes(t)
    return t.select(
        "warehouse", "before_id", "after_id", *TABLE_KEY,
        b.alias("before_count"), a.alias("after_count"),
        F.when(ch["known"], F.greatest(F.lit(0), a - b)).alias("rows_added"),
        F.when(ch["known"], F.greatest(F.lit(0), b - a)).alias("rows_removed"),
        F.when(ch["known"], F.when(ch["modified"], 1).otherwise(0)).cast("int").alias("rows_modified"),
    )


def compare_snapshots(snapshots: DataFrame) -> DataFrame:
    """One summary row per consecutive pair: tables added, removed, with
    schema, count or content changes, and whether anything changed."""
    t = paired_tables(snapshots)
    both = F.col("b_present") & F.col("a_present")
    ch = _count_changes(t)
    schema_changed = both & ~F.array_sort(F.col("b_columns")).eqNullSafe(F.array_sort(F.col("a_columns")))
    count_changed = both & ch["known"] & (F.col("b_row_count") != F.col("a_row_count"))
    per_pair = t.groupBy("warehouse", "before_id", "after_id").agg(
        F.count_if(F.col("b_present").isNull()).alias("tables_added"),
        F.count_if(F.col("a_present").isNull()).alias("tables_removed"),
        F.count_if(F.coalesce(schema_changed, F.lit(False))).alias("tables_schema_changed"),
        F.count_if(F.coalesce(count_changed, F.lit(False))).alias("tables_count_changed"),
        F.count_if(F.coalesce(both & ch["modified"], F.lit(False))).alias("tables_content_changed"),
    )
    pairs = snapshot_pairs(snapshots)
    counts = ["tables_added", "tables_removed", "tables_schema_changed", "tables_count_changed",
              "tables_content_changed"]
    out = pairs.join(per_pair, ["warehouse", "before_id", "after_id"], "left").select(
        "warehouse", "before_id", "after_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
    return out.withColumn("has_changes", F.greatest(*[F.col(c) for c in counts]) > 0)


# ------------------------------------------------------------ taking snapshots


def column_list(schema: T.StructType) -> list[tuple[int, str, str]]:
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]


def snapshot_tables(
    tables: dict[str, DataFrame],
    snapshot_id: str,
    taken_at: dt.datetime,
    label: str | None,
    sample_rows: int = 10,
) -> tuple[DataFrame, DataFrame]:
    """Profiles of every table under one snapshot id, time and label, and
    their ordered columns: (table profiles, column profiles).

    All tables are profiled in one job: a union of one-row aggregates
    (count and fingerprint of every row), and a union of at most
    `sample_rows` JSON rows per table, joined once by table name.
    """
    spark = next(iter(tables.values())).sparkSession
    stats = None
    samples = None
    for name, df in tables.items():
        schema = df.schema
        one = df.agg(*checksum_aggregates(schema)).select(
            F.lit(name).alias("table_name"),
            F.col("_ck_rows").alias("row_count"),
            F.lit(len(schema.fields)).alias("column_count"),
            checksum_text(schema).alias("checksum"),
        )
        sample = df.limit(sample_rows).select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("j"),
        )
        stats = one if stats is None else stats.unionByName(one)
        samples = sample if samples is None else samples.unionByName(sample)
    grouped = samples.groupBy("table_name").agg(F.collect_list("j").alias("sample"))
    header = [F.lit(snapshot_id).alias("snapshot_id"), timestamp_literal(taken_at).alias("taken_at"),
              F.lit(label).cast("string").alias("label")]
    table_profiles = stats.join(grouped, "table_name", "left").select(
        *header, "table_name", "row_count", "column_count", "checksum",
        F.coalesce("sample", F.array().cast("array<string>")).alias("sample"),
    )
    rows = [(snapshot_id, name, pos, col, typ) for name, df in tables.items() for pos, col, typ in column_list(df.schema)]
    column_profiles = spark.createDataFrame(
        rows, "snapshot_id string, table_name string, position int, name string, type string"
    )
    return table_profiles, column_profiles


# ------------------------------------------------------------ live comparisons


def schema_changes(before: T.StructType, after: T.StructType) -> dict[str, list[str]]:
    """Columns added, removed and retyped between two schemas, by exact name
    (sorted lists)."""
    b = {f.name: f.dataType.simpleString() for f in before.fields}
    a = {f.name: f.dataType.simpleString() for f in after.fields}
    return {
        "added": sorted(set(a) - set(b)),
        "removed": sorted(set(b) - set(a)),
        "type_changed": sorted(n for n in set(a) & set(b) if a[n] != b[n]),
    }


def diff_against_current(spark: SparkSession, baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Count change and column changes from a baseline to the current table.

    Both counts are scalar subqueries of one single-row query.
    """
    changes = schema_changes(baseline.schema, current.schema)
    before = baseline.agg(F.count(F.lit(1))).scalar()
    after = current.agg(F.count(F.lit(1))).scalar()

    def names(values: list[str]) -> Column:
        return F.array(*[F.lit(v) for v in values]).cast("array<string>")

    any_schema_change = any(changes.values())
    return spark.range(1).select(
        before.alias("rows_before"),
        after.alias("rows_after"),
        (after - before).alias("row_count_change"),
        names(changes["added"]).alias("columns_added"),
        names(changes["removed"]).alias("columns_removed"),
        names(changes["type_changed"]).alias("columns_type_changed"),
        (F.lit(any_schema_change) | (after != before)).alias("has_changes"),
    )


# Ranges of the first comparison of two tables, and mean rows of a range in the second.
WIDE_RANGES = 4096
NARROW_ROWS = 8


def _differing_ranges(sides: list[DataFrame], ranges: int) -> DataFrame:
    """(range, rows) of the key ranges whose hashes differ between two sides."""
    before, after = (
        side.groupBy(F.pmod("_place", F.lit(ranges)).alias("range"))
        .agg(F.struct(F.count("*").alias("rows"), F.bit_xor("_content").alias("hash")).alias(name))
        for side, name in zip(sides, ("before", "after"))
    )
    rows = F.greatest("before.rows", "after.rows")
    return before.join(after, "range", "full_outer").where(~F.col("before").eqNullSafe(F.col("after"))).select("range", rows.alias("rows"))


def rows_of_differing_ranges(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables without most of the rows that they share.

    Ranges of the hashed key are compared by row count and a 64-bit hash of their rows:
    first wide ones, which each task adds up for itself, then narrow ones within those
    that differ. Only numbers and hashes are shuffled. What is left out is equal, but for
    a chance of 1 in 2**64 for each range. Each table is read up to three times, so pass
    tables that are written, not long plans.
    """
    # A NULL leaves a hash as it was, hence the flags.
    content = F.xxhash64(key, *columns, *(F.col(c).isNull() for c in columns))
    sides = [side.select(key, *columns, F.xxhash64(key).alias("_place"), content.alias("_content")) for side in (before, after)]
    wide = cut_lineage(_differing_ranges(sides, WIDE_RANGES))
    number, rows = wide.agg(F.count("*"), F.sum("rows")).first()
    in_wide = F.pmod("_place", F.lit(WIDE_RANGES)).alias("range")
    sides = [side.withColumn("range", in_wide).join(F.broadcast(wide), "range", "left_semi") for side in sides]
    if number:
        ranges = WIDE_RANGES * max(1, rows // (number * NARROW_ROWS))
        narrow = cut_lineage(_differing_ranges(sides, ranges))
        # A list too long to broadcast would cost a shuffle of the rows, as their join does.
        if narrow.count() <= MAX_BROADCAST_ROWS:
            in_narrow = F.pmod("_place", F.lit(ranges)).alias("range")
            sides = [side.withColumn("range", in_narrow).join(F.broadcast(narrow), "range", "left_semi") for side in sides]
    return tuple(side.select(key, *columns) for side in sides)


def diff_rows(before: DataFrame, after: DataFrame, key: str, columns: list[str], direct_bytes: int = 64 << 20) -> DataFrame:
    """Keys added, removed or modified between two versions of a table with
    one row per key: (key, change, changed_columns). NULL equals NULL and
    NaN equals NaN; changed_columns is sorted and empty unless modified. Only rows of key
    ranges that differ are joined, unless the tables are no larger than `direct_bytes`,
    where a join of all rows is done sooner."""
    cols = sorted(c for c in columns if c != key)
    if estimated_bytes(before) + estimated_bytes(after) > direct_bytes:
        before, after = rows_of_differing_ranges(before, after, key, cols)
    b = before.select(F.col(key), *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    a = after.select(F.col(key), *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_in_a"))
    j = b.join(a, key, "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")), F.lit(c)) for c in cols
    ]))
    change = (
        F.when(F.col("_in_b").isNull(), "added")
        .when(F.col("_in_a").isNull(), "removed")
        .when(F.size(changed) > 0, "modified")
    )
    return (
        j.select(F.col(key), change.alias("change"), changed.alias("_changed"))
        .filter(F.col("change").isNotNull())
        .select(
            key, "change",
            F.when(F.col("change") == "modified", F.col("_changed"))
            .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        )
    )
