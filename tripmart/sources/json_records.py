"""JSON records with types inferred from the records themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def infer_json_records(df: DataFrame, json_col: str, keep: list[str], scratch_path: str) -> DataFrame:
    """Parse a column of JSON objects into columns, one per field name seen.

    The schema is inferred by Spark's JSON reader over all records (a
    distributed pass whose per-partition schemas are merged), from a text
    copy of the column written to `scratch_path`. Integers give bigint, any
    decimal point or exponent gives double, and date-time text stays
    string. Absent fields and JSON null are NULL.
    """
    spark = df.sparkSession
    df.select(F.col(json_col)).filter(F.col(json_col).isNotNull()).write.mode("overwrite").text(scratch_path)
    schema = spark.read.option("prefersDecimal", "false").json(scratch_path).schema
    parsed = df.select(*keep, F.from_json(F.col(json_col), schema).alias("_rec"))
    return parsed.select(*keep, *[F.col("_rec").getField(f.name).alias(f.name) for f in schema.fields])
