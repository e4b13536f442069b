"""Where jobs write: Parquet tables in the cluster's shared folder.

The shared folder is the one the session names as its checkpoint folder
(`spark.checkpoint.dir`), which on a cluster lives on storage every executor
can reach. Only when the session names none (a local test) is one set, under
Spark's own warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from its settings if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared folder and read it back.

    The result's plan is a plain scan, so iterative jobs keep short plans,
    and a lost executor costs a re-read, not a recomputation. One job
    writes it (a reliable RDD checkpoint would compute the plan twice), and
    the scan carries file statistics the optimizer can size joins with.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


class Warehouse:
    """Tables as Parquet folders under one root, `{root}/{schema}/{table}`.

    One writer at a time is assumed, as for any folder of Parquet files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Tables this object created in this run; only their folders may
        # ever be removed by it.
        self._created: set[str] = set()

    @classmethod
    def for_run(cls, spark: SparkSession, name: str) -> "Warehouse":
        return cls(spark, run_dir(spark, name))

    def path(self, table: str, schema: str = "main") -> str:
        return f"{self.root}/{schema}/{table}"

    def exists(self, table: str, schema: str = "main") -> bool:
        return path_exists(self.spark, self.path(table, schema))

    def read(self, table: str, schema: str = "main", merge_schema: bool = False,
             table_schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        if table_schema is not None:
            reader = reader.schema(table_schema)
        return reader.parquet(self.path(table, schema))

    def overwrite_partitions(self, df: DataFrame, table: str, partition_by: list[str],
                             schema: str = "main") -> None:
        """Replace only the partitions that `df` has rows for; files of
        other partitions are not touched. A plan that reads the table is
        checkpointed first."""
        target = self.path(table, schema)
        if _reads_path(df, target):
            df = cut_lineage(df)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(*partition_by).parquet(target))

    def append_partitions(self, df: DataFrame, table: str, partition_by: list[str], schema: str = "main") -> None:
        """Add rows to a partitioned table; the files it has stay as they are."""
        df.write.mode("append").option("compression", "zstd").partitionBy(*partition_by).parquet(self.path(table, schema))

    def remove_partition(self, table: str, values: dict[str, object], schema: str = "main") -> bool:
        """Remove one partition folder of a table this object created in
        this run; returns whether a folder was removed."""
        target = self.path(table, schema)
        if target not in self._created:
            raise ValueError(f"{target} was not created in this run; not removing its partitions")
        sub = "/".join(f"{k}={v}" for k, v in values.items())
        return delete_path(self.spark, f"{target}/{sub}")

    def write(
        self,
        df: DataFrame,
        table: str,
        schema: str = "main",
        mode: str = "overwrite",
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Write `df` as the table and return the table read back.

        Overwriting a table that `df` itself reads would delete the input
        before it is read, so such plans are checkpointed first.
        """
        target = self.path(table, schema)
        exists = path_exists(self.spark, target)
        if mode == "overwrite" and exists and _reads_path(df, target):
            df = cut_lineage(df)
        if not exists:
            self._created.add(target)
        writer = df.write.mode(mode).option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.read(table, schema, merge_schema=(mode == "append"))


def _reads_path(df: DataFrame, path: str) -> bool:
    """Whether the plan of `df` scans files under `path`."""
    try:
        files = df.inputFiles()
    except Exception:
        return True
    stripped = path.replace("file:", "")
    return any(stripped in f.replace("file:", "") for f in files)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible store."""
    hpath, fs = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> bool:
    hpath, fs = _filesystem(spark, path)
    return bool(fs.delete(hpath, True))
