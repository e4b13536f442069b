"""Snapshots of live tables that stay, and read only what is new.

A table's fingerprint is a sum over its rows, so it is also the sum of its files'
fingerprints. Each file is profiled once; a later snapshot lists the table's files,
which needs no read of them, looks up the known ones by path, length and time of
change, and reads the others. Months that a merge has not touched cost nothing.

Profiles are kept in a lasting warehouse, one partition for each snapshot, in the form
that `tripmart.operators.changes` compares.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.checksum import checksum_aggregates, checksum_text, schema_text
from tripmart.functions.columns import timestamp_literal
from tripmart.sources.lasting import LastingWarehouse
from tripmart.sources.warehouse import cut_lineage

FILE = ["file", "length", "changed", "layout"]
FILE_PROFILES = "file string, length long, changed timestamp, layout string, _ck_rows long, _ck_hi decimal(38,0), _ck_lo decimal(38,0), run string"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _files(table: DataFrame, name: str, path: str) -> DataFrame:
    """A table's files; `layout` stands for its columns, which a file's fingerprint
    depends on."""
    listed = table.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    return listed.select(
        F.lit(name).alias("table_name"), F.col("path").alias("file"), "length",
        F.col("modificationTime").alias("changed"), F.md5(F.lit(schema_text(table.schema))).alias("layout"),
    )


def _profiled(table: DataFrame, paths: list[str], base: str) -> DataFrame:
    """Row count and fingerprint sums of some of a table's files."""
    about = {"file": "file_path", "length": "file_size", "changed": "file_modification_time"}
    reader = table.sparkSession.read.schema(table.schema)
    if not paths[0].endswith(base.split(":", 1)[-1].lstrip("/")):  # a folder, whose partition columns count
        reader = reader.option("basePath", base)
    rows = reader.parquet(*paths)
    by = [F.col(f"_metadata.{field}").alias(name) for name, field in about.items()]
    return rows.groupBy(*by, F.md5(F.lit(schema_text(table.schema))).alias("layout")).agg(*checksum_aggregates(table.schema))


def take_snapshot(
    wh: LastingWarehouse, tables: dict[str, str], warehouse: str, snapshot_id: str, taken_at: dt.datetime,
    label: str | None = None, schema_name: str = "main", sample_rows: int = 10,
) -> DataFrame:
    """Profile the Parquet tables at the given paths, by name, and append the profiles
    to the warehouse's history, which is returned. A table that cannot be read is an
    error, and nothing is appended then."""
    spark = wh.spark
    frames = {name: spark.read.parquet(path) for name, path in tables.items()}
    files = cut_lineage(_union([_files(frames[name], name, path) for name, path in tables.items()]))
    known = wh.read("snapshots", "file_profiles", ["run"], T._parse_datatype_string(FILE_PROFILES)).dropDuplicates(FILE)
    # As many paths as Spark itself lists to read the tables.
    fresh: dict[str, list[str]] = {}
    for row in files.join(known, FILE, "left_anti").select("table_name", "file").collect():
        fresh.setdefault(row.table_name, []).append(row.file)
    if fresh:
        wh.append(_union([_profiled(frames[name], paths, tables[name]) for name, paths in fresh.items()]), "snapshots", "file_profiles", snapshot_id)
        known = wh.read("snapshots", "file_profiles", ["run"], known.schema).dropDuplicates(FILE)
    sums = files.join(known, FILE, "left").groupBy("table_name").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_ck_rows", "_ck_hi", "_ck_lo")])
    sums = cut_lineage(sums)
    samples = _union([
        df.limit(sample_rows).select(F.lit(name).alias("table_name"), F.to_json(F.struct("*")).alias("row")) for name, df in frames.items()
    ]).groupBy("table_name").agg(F.collect_list("row").alias("sample"))

    def profile(name: str, schema: T.StructType) -> DataFrame:
        columns = [F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type")) for f in schema.fields]
        return sums.where(F.col("table_name") == name).select(
            F.lit(snapshot_id).alias("snapshot_id"), F.lit(warehouse).alias("warehouse"), timestamp_literal(taken_at).alias("taken_at"),
            F.lit(label).cast("string").alias("label"), F.lit(schema_name).alias("schema_name"), "table_name",
            F.col("_ck_rows").alias("row_count"), checksum_text(schema).alias("checksum"), F.array(*columns).alias("columns"),
        )

    profiles = _union([profile(name, df.schema) for name, df in frames.items()]).join(samples, "table_name", "left")
    return wh.append(profiles, "snapshots", "table_profiles", snapshot_id)


def table_changes(history: DataFrame, before_id: str, after_id: str) -> DataFrame:
    """What changed between two snapshots, for each table that both have."""
    def side(snapshot_id: str, prefix: str) -> DataFrame:
        found = history.where(F.col("snapshot_id") == snapshot_id)
        return found.select("schema_name", "table_name", *[F.col(c).alias(f"{prefix}_{c}") for c in ("row_count", "checksum", "columns")])

    same_count = F.col("before_row_count") == F.col("after_row_count")
    return side(before_id, "before").join(side(after_id, "after"), ["schema_name", "table_name"]).select(
        "table_name", F.col("before_row_count").alias("before_count"), F.col("after_row_count").alias("after_count"),
        (F.array_sort("before_columns") != F.array_sort("after_columns")).alias("schema_changed"),
        (~same_count).alias("count_changed"), (same_count & (F.col("before_checksum") != F.col("after_checksum"))).alias("content_changed"),
    )
