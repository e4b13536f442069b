"""Order-independent content fingerprints of tables.

Each row is encoded column by column with a NULL marker and a length prefix,
so NULL differs from '' and values cannot slide between columns. The MD5 of
that encoding gives two 60-bit integers per row; their sums over all rows,
as decimals that cannot overflow, together with the row count and the
column list, form the fingerprint. Sums commute, so the result is the same
for any row order and any partitioning, and it is computed with ordinary
partial aggregation: no sort and no shuffle of the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _value_text(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, T.TimestampType):
        # An instant: encode it independently of the session time zone.
        return F.unix_micros(c).cast("string")
    if isinstance(dt, T.BinaryType):
        return F.hex(c)
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c, {"ignoreNullFields": "false"})
    return c.cast("string")


def row_encoding(schema: T.StructType) -> Column:
    """One string per row: for each column 'N' if NULL, else 'V<len>:<text>'."""
    parts = []
    for field in schema.fields:
        text = _value_text(field)
        parts.append(
            F.when(F.col(f"`{field.name}`").isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.concat(*parts) if parts else F.lit("")


def row_hash_parts(schema: T.StructType) -> tuple[Column, Column]:
    """Two independent 60-bit integers from the MD5 of the row encoding."""
    h = F.md5(row_encoding(schema))
    hi = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(h, 16, 15), 16, 10).cast("decimal(38,0)")
    return hi, lo


def schema_text(schema: T.StructType) -> str:
    """Ordered column names and types, as part of the fingerprint."""
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)


def checksum_aggregates(schema: T.StructType) -> list[Column]:
    """Aggregates whose results feed `checksum_text`: row count and two sums."""
    hi, lo = row_hash_parts(schema)
    return [
        F.count(F.lit(1)).alias("_ck_rows"),
        F.sum(hi).alias("_ck_hi"),
        F.sum(lo).alias("_ck_lo"),
    ]


def checksum_text(schema: T.StructType) -> Column:
    """32-hex fingerprint from the aggregates of `checksum_aggregates`."""
    return F.md5(
        F.concat_ws(
            "#",
            F.lit(schema_text(schema)),
            F.col("_ck_rows").cast("string"),
            F.coalesce(F.col("_ck_hi").cast("string"), F.lit("0")),
            F.coalesce(F.col("_ck_lo").cast("string"), F.lit("0")),
        )
    )


def table_checksum(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Row count and fingerprint of the whole table, or per group of `by`.

    The fingerprint covers every column of `df` (the group columns included).
    """
    schema = df.schema
    aggs = checksum_aggregates(schema)
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return grouped.select(
        *(by or []),
        F.col("_ck_rows").alias("row_count"),
        checksum_text(schema).alias("checksum"),
    )
