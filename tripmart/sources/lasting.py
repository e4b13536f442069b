"""A warehouse that outlives the run: tables that are replaced in one step.

Every publication of a table goes to a new folder, `{root}/{schema}/{table}/version=n`.
Spark marks a folder as complete when all its files are written, and only then does it
count; so a reader sees the old content or the new one, never half of either, and a
run that breaks off leaves nothing behind but files that nobody reads.

A partitioned table is replaced by partition: the newest complete version that holds a
partition has its rows. A run that touches one month writes one month, whatever the
size of the table. Old versions stay until the owner of the folder removes them.

Tables are also registered in Spark's catalog, whose entries are switched to the new
folders. Sessions whose catalog doesn't last find the tables by the warehouse's folder.
One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.sources.warehouse import _filesystem, cut_lineage

VERSION = "version"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder that later applications find as well: one in Spark's warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on any Hadoop-compatible store, in order."""
    path, fs = _filesystem(spark, pattern)
    return sorted(x.getPath().toString() for x in fs.globStatus(path) or [])


class LastingWarehouse:
    """Tables under one root, registered in databases named `{prefix}{schema}`."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark, self.root, self.prefix = spark, root.rstrip("/"), prefix

    def _table(self, schema: str, table: str) -> str:
        return f"{self.root}/{schema}/{table}"

    def _current(self, schema: str, table: str, partition_by: list[str]) -> dict[str, str]:
        """The newest complete folder of every partition, by its path below the
        version; of a table without partitions, by ''."""
        path = self._table(schema, table)
        whole = {x.rsplit("/", 1)[0] for x in _folders(self.spark, f"{path}/{VERSION}=*/_SUCCESS")}
        below = "".join(f"/{c}=*" for c in partition_by)
        found = {}
        for folder in _folders(self.spark, f"{path}/{VERSION}=*{below}"):
            parts = folder.rsplit("/", len(partition_by))
            if parts[0] in whole:
                found["/".join(parts[1:])] = folder
        return found

    def exists(self, schema: str, table: str) -> bool:
        return bool(_folders(self.spark, f"{self._table(schema, table)}/{VERSION}=*/_SUCCESS"))

    def read(self, schema: str, table: str, partition_by: list[str] | None = None, columns: T.StructType | None = None) -> DataFrame:
        """The table's current rows. With `columns`, a table that has no rows yet
        reads as empty, and all have these columns and types."""
        folders = list(self._current(schema, table, partition_by or []).values())
        if not folders and columns is not None:
            return self.spark.createDataFrame([], columns)
        if not folders:
            raise FileNotFoundError(f"no complete version of {schema}.{table} under {self.root}")
        reader = self.spark.read.option("basePath", self._table(schema, table))
        reader = reader.schema(columns) if columns is not None else reader.option("mergeSchema", "true")
        found = reader.parquet(*folders)
        return found.select(columns.names) if columns is not None else found.drop(VERSION)

    def publish(self, rows: DataFrame, schema: str, table: str, partition_by: list[str] | None = None, columns: T.StructType | None = None) -> DataFrame:
        """Replace the table, or the partitions that `rows` has; return the table."""
        partition_by = partition_by or []
        path = self._table(schema, table)
        versions = [int(x.rsplit("=", 1)[1]) for x in _folders(self.spark, f"{path}/{VERSION}=*")]
        # Padded, so that names sort as numbers do.
        target = f"{path}/{VERSION}={max(versions, default=0) + 1:010d}"
        if partition_by:
            rows.hint("rebalance", *partition_by).write.option("compression", "zstd").partitionBy(*partition_by).parquet(target)
        else:
            rows.write.parquet(target)
        self._register(schema, table, rows.schema, partition_by)
        return self.read(schema, table, partition_by, columns)

    def append(self, rows: DataFrame, schema: str, table: str, run: str) -> DataFrame:
        """Add rows as the partition of one run; a run repeated replaces its own.
        Returns all rows, with the run's name in the column `run`."""
        self.publish(rows.selectExpr("*", f"'{run}' AS run"), schema, table, ["run"])
        return self.read(schema, table, ["run"])

    def _register(self, schema: str, table: str, columns: T.StructType, partition_by: list[str]) -> None:
        """Point the catalog's entry at the current folders."""
        sql, database = self.spark.sql, f"`{self.prefix}{schema}`"
        name, current = f"{database}.`{table}`", self._current(schema, table, partition_by)
        sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
        parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        known = self.spark.catalog.tableExists(name)
        if known and [f.name for f in self.spark.table(name).schema] != [f.name for f in columns if f.name not in partition_by] + partition_by:
            sql(f"DROP TABLE {name}")  # an external table: its files stay
            known = False
        if not known:
            place = current.get("") or self._table(schema, table)
            sql(f"CREATE TABLE {name} ({fields}) USING parquet {parts} LOCATION '{place}'")
        elif not partition_by:
            sql(f"ALTER TABLE {name} SET LOCATION '{current['']}'")
        for below, folder in current.items() if partition_by else ():
            spec = ", ".join("`{}`='{}'".format(*x.split("=", 1)) for x in below.split("/"))
            sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{folder}'")
            sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(name)

    def attach(self) -> list[str]:
        """Register every table found under the root, for a session whose catalog
        doesn't know them; returns their names."""
        names = []
        for path in sorted({x.rsplit(f"/{VERSION}=", 1)[0] for x in _folders(self.spark, f"{self.root}/*/*/{VERSION}=*/_SUCCESS")}):
            schema, table = path.rsplit("/", 2)[1:]
            partition_by, below = [], f"{path}/{VERSION}=*"
            while inner := [x for x in _folders(self.spark, f"{below}/*=*")]:
                partition_by.append(inner[0].rsplit("/", 1)[1].split("=", 1)[0])
                below += f"/{partition_by[-1]}=*"
            self._register(schema, table, self.read(schema, table, partition_by).schema, partition_by)
            names.append(f"{self.prefix}{schema}.{table}")
        return names


def merge_partitions(
    wh: LastingWarehouse, schema: str, table: str, batch: DataFrame, partition_by: list[str],
    columns: T.StructType, merge: Callable[[DataFrame, DataFrame], DataFrame], touched: list[tuple] | None = None,
) -> DataFrame:
    """Publish `merge(old, batch)` for the partitions that the batch has rows for,
    where `old` are their current rows; all other partitions stay as they are.
    `touched` names these partitions if they are known."""
    if touched is None:
        batch = cut_lineage(batch)
        touched = [tuple(x) for x in batch.select(*partition_by).distinct().collect()]
    held = [reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(partition_by, values)]) for values in touched]
    old = wh.read(schema, table, partition_by, columns).where(reduce(or_, held, F.lit(False)))
    return wh.publish(merge(old, batch), schema, table, partition_by, columns)
