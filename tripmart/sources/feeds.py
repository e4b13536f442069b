"""Monthly trip feeds: reading, landing and conforming.

A feed is one Parquet file per taxi type and month, named
`{type}_tripdata_{YYYY}-{MM}.parquet`. Landing a feed is a narrow plan: it
renames columns, derives ids from the file name and row position, and stamps
the load; no row moves between partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import nan_to_null
from tripmart.functions.names import normalized_names
from tripmart.operators.merge import append_evolving
from tripmart.sources.tables import LANDING_COLUMNS, LANDING_SCHEMA
from tripmart.sources.warehouse import path_exists

FEED_FILE_PATTERN = r"([a-z]+)_tripdata_(\d{4})-(\d{2})"
TAXI_TYPES = ["yellow", "green", "fhvhv", "fhv"]

# Columns whose capitals do not follow the words in their names.
LANDED_NAMES = {"PUlocationID": "pu_location_id", "DOlocationID": "do_location_id", "dropOff_datetime": "dropoff_datetime"}


def month_files(spark: SparkSession, folder: str, taxi_types: list[str], months: list[tuple[int, int]]) -> dict[str, list[str]]:
    """Paths of the monthly files of each taxi type for (year, month) pairs, planned
    from their names. Nothing is read; a file that is not there is an error."""
    unknown = set(taxi_types) - set(TAXI_TYPES)
    if unknown:
        raise ValueError(f"no such taxi type: {', '.join(sorted(unknown))}")
    paths = {t: [f"{folder.rstrip('/')}/{t}_tripdata_{year}-{month:02d}.parquet" for year, month in sorted(set(months))] for t in taxi_types}
    missing = [path for own in paths.values() for path in own if not path_exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"no monthly file: {', '.join(missing)}")
    return paths


def month_range(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """All (year, month) pairs from `first` to `last`, both included."""
    return [(n // 12, n % 12 + 1) for n in range(first[0] * 12 + first[1] - 1, last[0] * 12 + last[1])]


def read_monthly_files(spark: SparkSession, paths: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Monthly files with an explicit schema, or else with all columns that any of them
    has, plus `source_file` and `file_row` (the row's position in its file, from 0)."""
    if schema is None:
        schema = spark.read.option("mergeSchema", "true").parquet(*paths).schema
    base = T.StructType([f for f in schema.fields if f.name not in ("source_file", "file_row")])
    df = spark.read.schema(base).parquet(*paths)
    return df.select(
        *[F.col(f"`{f.name}`") for f in base.fields],
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.row_index").alias("file_row"),
    )


def file_year(source_file) -> Column:
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, FEED_FILE_PATTERN, 2).cast("bigint")


def file_month(source_file) -> Column:
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, FEED_FILE_PATTERN, 3).cast("bigint")


def trip_row_id(taxi_type, source_file="source_file", file_row="file_row") -> Column:
    """`{type}_{year}_{month}_{row}`, the month unpadded."""
    parts = [file_year(source_file), file_month(source_file), F.col(file_row)]
    return F.concat_ws("_", taxi_type, *[p.cast("string") for p in parts])


def land_feed(feed: DataFrame, taxi_type: str, load_id: str) -> DataFrame:
    """Feed rows as landing rows.

    unique_id is `{type}_{year}_{month}_{row}` with the month unpadded and
    the row counted from 0 in its file; year and month come from the file
    name, never from the timestamps. Column names become snake_case (a
    collision is an error), NaN becomes NULL, and every row gets the load id
    and a row id `_dlt_id` that is distinct per row and stable for the same
    input and load id.
    """
    trip_cols = [c for c in feed.columns if c not in ("source_file", "file_row")]
    new_names = normalized_names(trip_cols, LANDED_NAMES)
    dtypes = dict(feed.dtypes)
    renamed = []
    for old, new in zip(trip_cols, new_names):
        c = F.col(f"`{old}`")
        if dtypes[old] in ("double", "float"):
            c = nan_to_null(c)
        renamed.append(c.alias(new))
    year = file_year("source_file")
    month = file_month("source_file")
    unique_id = trip_row_id(F.lit(taxi_type))
    landed = feed.select(
        unique_id.alias("unique_id"),
        *renamed,
        F.lit(taxi_type).alias("_taxi_type"),
        year.alias("_data_year"),
        month.alias("_data_month"),
        F.lit(load_id).alias("_dlt_load_id"),
        F.md5(F.concat_ws("|", F.lit(load_id), unique_id)).alias("_dlt_id"),
    )
    return conform_to_landing(landed)


def land_feeds(feeds: dict[str, DataFrame], load_id: str) -> DataFrame:
    """The feeds of several taxi types (by type) as one landing table. Columns
    of one name are shared, in the type of the landing table or else of the
    first feed; a column that a feed lacks is NULL in its rows."""
    out = None
    for taxi_type, feed in feeds.items():
        landed = land_feed(feed, taxi_type, load_id)
        out = landed if out is None else append_evolving(out, landed)
    return out


def conform_to_landing(df: DataFrame) -> DataFrame:
    """Landing columns in landing order and types, missing ones NULL; all other
    columns follow unchanged."""
    present = set(df.columns)
    cols = []
    for f in LANDING_SCHEMA.fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *[F.col(f"`{c}`") for c in df.columns if c not in LANDING_COLUMNS])


def cap_rows_per_file(feed: DataFrame, n: int) -> DataFrame:
    """The first n rows of every file (positions 0 to n-1); a narrow filter
    that Parquet statistics can prune."""
    return feed.filter(F.col("file_row") < F.lit(n))


# How each feed names the columns of the conformed trip schema.
CONFORMED_SCHEMA = T.StructType(
    [
        T.StructField("taxi_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_row", T.LongType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pickup_location_id", T.LongType()),
        T.StructField("dropoff_location_id", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("hvfhs_license_num", T.StringType()),
    ]
)

FEED_COLUMN_MAPS = {
    "yellow": {
        "pickup_datetime": "tpep_pickup_datetime",
        "dropoff_datetime": "tpep_dropoff_datetime",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "trip_distance": "trip_distance",
        "fare_amount": "fare_amount",
        "tip_amount": "tip_amount",
        "tolls_amount": "tolls_amount",
        "total_amount": "total_amount",
        "payment_type": "payment_type",
        "vendor_id": "VendorID",
    },
    "green": {
        "pickup_datetime": "lpep_pickup_datetime",
        "dropoff_datetime": "lpep_dropoff_datetime",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "trip_distance": "trip_distance",
        "fare_amount": "fare_amount",
        "tip_amount": "tip_amount",
        "tolls_amount": "tolls_amount",
        "total_amount": "total_amount",
        "payment_type": "payment_type",
        "vendor_id": "VendorID",
    },
    "fhvhv": {
        "pickup_datetime": "pickup_datetime",
        "dropoff_datetime": "dropoff_datetime",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "trip_distance": "trip_miles",
        "fare_amount": "base_passenger_fare",
        "tip_amount": "tips",
        "tolls_amount": "tolls",
        "hvfhs_license_num": "hvfhs_license_num",
    },
}


def without_nan(feed: DataFrame) -> DataFrame:
    """The feed with NULL for every NaN."""
    return feed.select(*[nan_to_null(c).alias(c) if t in ("double", "float") else F.col(c) for c, t in feed.dtypes])


def conform_feed(feed: DataFrame, taxi_type: str, column_map: dict[str, str] | None = None) -> DataFrame:
    """One feed in the conformed trip schema; unmapped columns are NULL."""
    mapping = column_map if column_map is not None else FEED_COLUMN_MAPS[taxi_type]
    cols = []
    for f in CONFORMED_SCHEMA.fields:
        if f.name == "taxi_type":
            c = F.lit(taxi_type)
        elif f.name in ("source_file", "file_row"):
            c = F.col(f.name)
        elif f.name in mapping:
            src = F.col(f"`{mapping[f.name]}`")
            if f.name == "payment_type":
                # Whole doubles (green) become integers; a fraction cannot.
                src = F.bround(src, 0)
            c = src
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return feed.select(*cols)


def union_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Conform each feed and union them by name; a plain union, no shuffle."""
    out = None
    for taxi_type, df in feeds.items():
        conformed = conform_feed(df, taxi_type)
        out = conformed if out is None else out.unionByName(conformed)
    return out


__all__ = [
    "CONFORMED_SCHEMA",
    "LANDING_COLUMNS",
    "cap_rows_per_file",
    "conform_feed",
    "conform_to_landing",
    "land_feed",
    "read_monthly_files",
    "union_feeds",
]
