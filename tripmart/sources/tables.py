"""Input tables of the trip warehouse and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The landing table: one row per trip as loaded, in landed column order.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecode_id", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.LongType()),
        T.StructField("do_location_id", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("_taxi_type", T.StringType()),
        T.StructField("_data_year", T.LongType()),
        T.StructField("_data_month", T.LongType()),
        T.StructField("_dlt_load_id", T.StringType()),
        T.StructField("_dlt_id", T.StringType()),
    ]
)
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]
LANDING_KEY = "unique_id"

# The monthly yellow-taxi file in the publisher's layout, plus the file name
# and row position that identify each row.
YELLOW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_row", T.LongType()),
    ]
)

PAYMENT_CODES_SCHEMA = T.StructType(
    [
        T.StructField("payment_type_code", T.IntegerType()),
        T.StructField("payment_type_name", T.StringType()),
        T.StructField("payment_category", T.StringType()),
        T.StructField("is_revenue_generating", T.BooleanType()),
    ]
)
RATE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("rate_code_name", T.StringType()),
        T.StructField("rate_category", T.StringType()),
        T.StructField("is_flat_rate", T.BooleanType()),
    ]
)
VENDOR_CODES_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("vendor_abbreviation", T.StringType()),
    ]
)
CODE_LIST_SCHEMAS = {
    "payment_codes": PAYMENT_CODES_SCHEMA,
    "rate_codes": RATE_CODES_SCHEMA,
    "vendor_codes": VENDOR_CODES_SCHEMA,
}

# Every table of the trip data set, by name.
TRIP_TABLES = [
    "landed_trips",
    "trip_updates",
    "feed_yellow",
    "feed_green",
    "feed_fhvhv",
    "payment_codes",
    "rate_codes",
    "vendor_codes",
    "lineage_nodes",
    "table_snapshots",
    "source_edits",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, `{data_dir}/{name}.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_code_list(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A code list with its declared types, from Parquet or a CSV with header."""
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, schema=schema)
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_codes(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_code_list(spark, table_path(data_dir, name), CODE_LIST_SCHEMAS[name])
