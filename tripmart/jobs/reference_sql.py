"""Reference SQL for the jobs whose result SQL can state exactly.

Each constant computes, in plain SQL (DuckDB dialect) over the input tables
registered as views under their own names, what the job of the same name
returns. The tests run both and compare the results, so the Spark plans
are checked against an independent formulation rather than against
themselves. Jobs whose output is open (generated ids, load times,
estimates, fingerprints) have no entry.
"""

from __future__ import annotations

# Fixed load time stamped on enriched rows by the warehouse jobs.
LOADED_AT_SQL = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"


def _foreign_key(code: str) -> str:
    return (
        f"CASE WHEN {code} IS NULL OR isnan(CAST({code} AS DOUBLE)) THEN '-1' "
        f"ELSE md5(CAST(CAST(round_even(CAST({code} AS DOUBLE), 0) AS BIGINT) AS VARCHAR)) END"
    )


def _date_key(ts: str) -> str:
    return f"CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS INTEGER)"


def _time_key(ts: str) -> str:
    return f"CAST(hour({ts}) * 100 + minute({ts}) AS INTEGER)"


def _money(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18, 2))) AS DOUBLE)"


STG_TRIPS_BODY = """
SELECT unique_id, vendor_id, pu_location_id AS pickup_location_id, do_location_id AS dropoff_location_id,
       ratecode_id AS rate_code_id, store_and_fwd_flag, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Other' END
         AS payment_type_name,
       fare_amount, extra AS extra_amount, mta_tax AS mta_tax_amount, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       _taxi_type AS taxi_type, _data_year AS data_year, _data_month AS data_month
FROM landed_trips
WHERE trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
"""

ENRICHED_BODY = f"""
SELECT unique_id, md5(unique_id) AS trip_key,
       {_date_key('pickup_datetime')} AS pickup_date_key,
       {_date_key('dropoff_datetime')} AS dropoff_date_key,
       {_time_key('pickup_datetime')} AS pickup_time_key,
       {_time_key('dropoff_datetime')} AS dropoff_time_key,
       {_foreign_key('pickup_location_id')} AS pickup_location_key,
       {_foreign_key('dropoff_location_id')} AS dropoff_location_key,
       {_foreign_key('payment_type')} AS payment_type_key,
       {_foreign_key('rate_code_id')} AS rate_code_key,
       {_foreign_key('vendor_id')} AS vendor_key,
       store_and_fwd_flag, taxi_type, pickup_datetime, dropoff_datetime, passenger_count,
       trip_distance AS trip_distance_miles, fare_amount, extra_amount, mta_tax_amount, tip_amount,
       tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, total_amount,
       minutes AS trip_duration_minutes,
       CASE WHEN minutes > 0
            THEN round(trip_distance / (CAST(minutes AS DOUBLE) / 60.0) * 100.0) / 100.0 END AS trip_speed_mph,
       data_year, data_month, {LOADED_AT_SQL} AS _loaded_at
FROM (
  SELECT *, CAST((CAST(dropoff_datetime AS DATE) - CAST(pickup_datetime AS DATE)) * 1440
              + (hour(dropoff_datetime) - hour(pickup_datetime)) * 60
              + (minute(dropoff_datetime) - minute(pickup_datetime)) AS BIGINT) AS minutes
  FROM stg
) timed
WHERE pickup_datetime < dropoff_datetime AND minutes <= 1440
"""

FACT_BODY = """
SELECT trip_key, pickup_date_key, pickup_time_key, dropoff_date_key, dropoff_time_key,
       pickup_location_key, dropoff_location_key, payment_type_key, rate_code_key, vendor_key,
       unique_id AS trip_id, store_and_fwd_flag, taxi_type, passenger_count, trip_distance_miles,
       trip_duration_minutes, fare_amount, extra_amount, mta_tax_amount, tip_amount, tolls_amount,
       improvement_surcharge, congestion_surcharge, airport_fee, total_amount, trip_speed_mph,
       data_year, data_month, _loaded_at
FROM enriched
"""

DIM_DATE_BODY = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       d AS date_day,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       dayname(d) AS day_of_week_name,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(month(d) AS INTEGER) AS month_number,
       monthname(d) AS month_name,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date,
       CAST(last_day(d) AS DATE) AS month_end_date,
       CAST(quarter(d) AS INTEGER) AS quarter_number,
       'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name,
       CAST(year(d) AS INTEGER) AS year_number,
       dayofweek(d) IN (0, 6) AS is_weekend,
       false AS is_holiday
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY)) days
"""

DIM_TIME_BODY = """
SELECT CAST(h * 100 + mi AS INTEGER) AS time_key,
       lpad(CAST(h AS VARCHAR), 2, '0') || ':' || lpad(CAST(mi AS VARCHAR), 2, '0') || ':00' AS time_of_day,
       CAST(h AS INTEGER) AS hour_24,
       CAST(CASE WHEN h = 0 THEN 12 WHEN h > 12 THEN h - 12 ELSE h END AS INTEGER) AS hour_12,
       CAST(mi AS INTEGER) AS minute,
       CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm,
       CASE WHEN h BETWEEN 5 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN h BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_period,
       (h BETWEEN 7 AND 9) OR (h BETWEEN 16 AND 19) AS rush_hour_flag,
       (h BETWEEN 7 AND 9) OR (h BETWEEN 17 AND 20) OR (h BETWEEN 22 AND 23) AS is_peak_hour
FROM (SELECT range // 60 AS h, range % 60 AS mi FROM range(0, 1440)) minutes
"""

DIM_LOCATION_BODY = """
SELECT md5(CAST(location_id AS VARCHAR)) AS location_key, CAST(location_id AS BIGINT) AS location_id,
       'Unknown' AS borough, 'Zone ' || CAST(location_id AS VARCHAR) AS zone_name, 'Unknown' AS service_zone
FROM (SELECT pickup_location_id AS location_id FROM stg UNION SELECT dropoff_location_id FROM stg) ids
WHERE location_id IS NOT NULL
UNION ALL
SELECT '-1', -1, 'Unknown', 'Unknown', 'Unknown'
"""

DIM_PAYMENT_TYPE_BODY = """
SELECT md5(CAST(payment_type_code AS VARCHAR)) AS payment_type_key, CAST(payment_type_code AS INTEGER) AS payment_type_code,
       payment_type_name, payment_category, is_revenue_generating
FROM payment_codes
UNION ALL SELECT '-1', -1, 'Unknown', 'Other', false
"""

DIM_RATE_CODE_BODY = """
SELECT md5(CAST(rate_code_id AS VARCHAR)) AS rate_code_key, CAST(rate_code_id AS INTEGER) AS rate_code_id,
       rate_code_name, rate_category, is_flat_rate
FROM rate_codes
UNION ALL SELECT '-1', -1, 'Unknown', 'Other', false
"""

DIM_VENDOR_BODY = """
SELECT md5(CAST(vendor_id AS VARCHAR)) AS vendor_key, CAST(vendor_id AS INTEGER) AS vendor_id,
       vendor_name, vendor_abbreviation
FROM vendor_codes
UNION ALL SELECT '-1', -1, 'Unknown', 'UNK'
"""

STAR = f"""
WITH stg AS ({STG_TRIPS_BODY}),
enriched AS ({ENRICHED_BODY}),
fact AS ({FACT_BODY}),
dim_date AS ({DIM_DATE_BODY}),
dim_time AS ({DIM_TIME_BODY}),
dim_location AS ({DIM_LOCATION_BODY}),
dim_payment_type AS ({DIM_PAYMENT_TYPE_BODY}),
dim_rate_code AS ({DIM_RATE_CODE_BODY}),
dim_vendor AS ({DIM_VENDOR_BODY})
"""

# ---------------------------------------------------------------- models

STG_TRIPS_SQL = STG_TRIPS_BODY
INT_TRIPS_ENRICHED_SQL = f"{STAR} SELECT * FROM enriched"
FCT_TRIPS_SQL = f"{STAR} SELECT * FROM fact"
DIM_DATE_SQL = DIM_DATE_BODY
DIM_TIME_SQL = DIM_TIME_BODY
DIM_LOCATION_SQL = f"{STAR} SELECT * FROM dim_location"
DIM_PAYMENT_TYPE_SQL = DIM_PAYMENT_TYPE_BODY
DIM_RATE_CODE_SQL = DIM_RATE_CODE_BODY
DIM_VENDOR_SQL = DIM_VENDOR_BODY
TIME_SPINE_SQL = """
SELECT CAST(range AS INTEGER) AS minute_of_day,
       lpad(CAST(range // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(range % 60 AS VARCHAR), 2, '0') || ':00'
         AS time_of_day
FROM range(0, 1440)
"""
DATE_SPINE_SQL = """
WITH bounds AS (
  SELECT min(make_date(CAST(_data_year AS INTEGER), CAST(_data_month AS INTEGER), 1)) AS s,
         last_day(max(make_date(CAST(_data_year AS INTEGER), CAST(_data_month AS INTEGER), 1))) AS e
  FROM landed_trips
)
SELECT CAST(range AS DATE) AS date_day FROM bounds, range(bounds.s, bounds.e + INTERVAL 1 DAY, INTERVAL 1 DAY)
"""
RESOLVE_DIMENSION_KEY_SQL = """
SELECT unique_id, coalesce(CAST(vendor_id AS VARCHAR), '-1') AS vendor_key FROM landed_trips
"""

# ---------------------------------------------------------------- reports

FCT_DAILY_TRIPS_SQL = f"""{STAR}
SELECT pickup_date_key, count(*) AS trips, {_money('total_amount')} AS total_revenue,
       {_money('tip_amount')} AS total_tips, avg(trip_distance_miles) AS avg_distance,
       avg(trip_duration_minutes) AS avg_duration
FROM fact GROUP BY pickup_date_key
"""

FCT_LOCATION_STATS_SQL = f"""{STAR}
SELECT f.pickup_location_key, any_value(l.location_id) AS location_id, count(*) AS trips,
       {_money('f.total_amount')} AS total_revenue, {_money('f.tip_amount')} AS total_tips,
       avg(f.trip_distance_miles) AS avg_distance, avg(f.trip_duration_minutes) AS avg_duration
FROM fact f LEFT JOIN dim_location l ON f.pickup_location_key = l.location_key
GROUP BY f.pickup_location_key
"""

REVENUE_BY_PAYMENT_TYPE_SQL = f"""{STAR}
SELECT p.payment_type_name, count(*) AS trips, {_money('f.total_amount')} AS revenue,
       avg(f.trip_duration_minutes) AS avg_duration
FROM fact f LEFT JOIN dim_payment_type p ON f.payment_type_key = p.payment_type_key
GROUP BY p.payment_type_name
"""

REVENUE_BY_RATE_CATEGORY_SQL = f"""{STAR}
SELECT r.rate_category, count(*) AS trips, {_money('f.total_amount')} AS revenue, avg(f.fare_amount) AS avg_fare
FROM fact f LEFT JOIN dim_rate_code r ON f.rate_code_key = r.rate_code_key
GROUP BY r.rate_category
"""

VENDOR_MONTHLY_SUMMARY_SQL = f"""{STAR}
SELECT v.vendor_name, f.data_year, f.data_month, count(*) AS trips, {_money('f.total_amount')} AS revenue,
       {_money('f.tip_amount')} AS tips
FROM fact f LEFT JOIN dim_vendor v ON f.vendor_key = v.vendor_key
GROUP BY v.vendor_name, f.data_year, f.data_month
"""

STAR_METRICS_SQL = f"""{STAR}
SELECT d.month_number, d.day_of_week_name, t.hour_24, count(*) AS trips, {_money('f.total_amount')} AS revenue,
       avg(f.trip_duration_minutes) AS avg_duration,
       CASE WHEN sum(f.trip_distance_miles) <> 0
            THEN {_money('f.fare_amount')} / sum(f.trip_distance_miles) END AS fare_per_mile
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key JOIN dim_time t ON f.pickup_time_key = t.time_key
GROUP BY d.month_number, d.day_of_week_name, t.hour_24
"""

TRIPS_BY_TIME_PERIOD_SQL = f"""{STAR}
SELECT t.time_period, d.is_weekend, count(*) AS trips, {_money('f.total_amount')} AS revenue,
       avg(f.trip_speed_mph) AS avg_speed,
       CAST(count(*) FILTER (WHERE t.rush_hour_flag) AS DOUBLE) / count(*) AS rush_share
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key JOIN dim_time t ON f.pickup_time_key = t.time_key
GROUP BY t.time_period, d.is_weekend
"""

ZONE_FLOW_MATRIX_SQL = f"""{STAR}
SELECT f.pickup_location_key, f.dropoff_location_key,
       any_value(pu.location_id) AS pickup_location_id, any_value(dz.location_id) AS dropoff_location_id,
       count(*) AS trips, {_money('f.total_amount')} AS revenue, avg(f.trip_distance_miles) AS avg_distance
FROM fact f
LEFT JOIN dim_location pu ON f.pickup_location_key = pu.location_key
LEFT JOIN dim_location dz ON f.dropoff_location_key = dz.location_key
GROUP BY f.pickup_location_key, f.dropoff_location_key
"""

UNION_TRIP_FEEDS_SQL = """
SELECT 'yellow' AS taxi_type, source_file, file_row, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount,
       CAST(payment_type AS BIGINT) AS payment_type, VendorID AS vendor_id, CAST(NULL AS VARCHAR) AS hvfhs_license_num
FROM feed_yellow
UNION ALL
SELECT 'green', source_file, file_row, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       trip_distance, fare_amount, tip_amount, tolls_amount, total_amount,
       CAST(round_even(payment_type, 0) AS BIGINT), VendorID, CAST(NULL AS VARCHAR)
FROM feed_green
UNION ALL
SELECT 'fhvhv', source_file, file_row, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
       trip_miles, base_passenger_fare, tips, tolls, CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT),
       CAST(NULL AS BIGINT), hvfhs_license_num
FROM feed_fhvhv
"""

FEED_MONTHLY_COMPARISON_SQL = f"""
WITH feeds AS ({UNION_TRIP_FEEDS_SQL})
SELECT taxi_type, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS trips,
       {_money('fare_amount')} AS fare_total, avg(trip_distance) AS avg_distance
FROM feeds
WHERE pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2024-01-01'
GROUP BY taxi_type, month(pickup_datetime)
"""

# ---------------------------------------------------------------- quality

LANDING_COLUMNS = [
    "unique_id", "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "ratecode_id", "store_and_fwd_flag", "pu_location_id", "do_location_id", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "_taxi_type", "_data_year", "_data_month", "_dlt_load_id", "_dlt_id",
]

CHECK_UNIQUE_SQL = """
SELECT unique_id, count(*) AS n FROM landed_trips WHERE unique_id IS NOT NULL GROUP BY unique_id HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM landed_trips"
    for c in LANDING_COLUMNS
)

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'payment_type' AS column_name, CAST(payment_type AS VARCHAR) AS value, count(*) AS n
FROM landed_trips WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 2
UNION ALL
SELECT 'store_and_fwd_flag', store_and_fwd_flag, count(*)
FROM landed_trips WHERE store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN ('N', 'Y') GROUP BY 2
UNION ALL
SELECT 'ratecode_id',
       CASE WHEN lower(CAST(ratecode_id AS VARCHAR)) LIKE '%nan' THEN 'NaN'
            WHEN ratecode_id = floor(ratecode_id) THEN CAST(TRY_CAST(ratecode_id AS BIGINT) AS VARCHAR)
            ELSE CAST(ratecode_id AS VARCHAR) END,
       count(*)
FROM landed_trips
WHERE ratecode_id IS NOT NULL AND NOT coalesce(ratecode_id IN (1, 2, 3, 4, 5, 6, 99), false)
GROUP BY 2
"""

_RELATIONS = [
    ("pickup_date_key", "dim_date", "date_key"),
    ("dropoff_date_key", "dim_date", "date_key"),
    ("pickup_time_key", "dim_time", "time_key"),
    ("dropoff_time_key", "dim_time", "time_key"),
    ("pickup_location_key", "dim_location", "location_key"),
    ("dropoff_location_key", "dim_location", "location_key"),
    ("payment_type_key", "dim_payment_type", "payment_type_key"),
    ("rate_code_key", "dim_rate_code", "rate_code_key"),
    ("vendor_key", "dim_vendor", "vendor_key"),
]

CHECK_RELATIONSHIPS_SQL = STAR + "\nUNION ALL\n".join(
    f"SELECT '{col}' AS column_name, CAST(f.{col} AS VARCHAR) AS orphan_key, count(*) AS n "
    f"FROM fact f WHERE f.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {dim} d WHERE d.{key} = f.{col}) GROUP BY f.{col}"
    for col, dim, key in _RELATIONS
)

CHECK_EXPRESSION_SQL = f"""{STAR}
SELECT 'total_amount_nonneg' AS check_name, count(*) FILTER (WHERE NOT (total_amount >= 0)) AS failures FROM fact
UNION ALL SELECT 'distance_nonneg', count(*) FILTER (WHERE NOT (trip_distance_miles >= 0)) FROM fact
UNION ALL SELECT 'duration_nonneg', count(*) FILTER (WHERE trip_duration_minutes IS NOT NULL
                                                     AND NOT (trip_duration_minutes >= 0)) FROM fact
UNION ALL SELECT 'passengers_0_to_9', count(*) FILTER (WHERE passenger_count IS NOT NULL
                                                       AND NOT (passenger_count BETWEEN 0 AND 9)) FROM fact
"""

CHECK_FACT_DATE_RANGE_SQL = f"""{STAR}
SELECT f.trip_key, f.pickup_date_key, f.dropoff_date_key, b.lo AS min_date_key, b.hi AS max_date_key
FROM fact f, (SELECT min(date_key) AS lo, max(date_key) AS hi FROM dim_date) b
WHERE f.pickup_date_key < b.lo OR f.pickup_date_key > b.hi OR f.dropoff_date_key < b.lo OR f.dropoff_date_key > b.hi
"""

CHECK_ORPHAN_LOCATIONS_SQL = f"""{STAR}
SELECT DISTINCT k.location_type, k.orphan_key
FROM (SELECT 'pickup' AS location_type, pickup_location_key AS orphan_key FROM fact
      UNION ALL SELECT 'dropoff', dropoff_location_key FROM fact) k
LEFT JOIN dim_location l ON k.orphan_key = l.location_key
WHERE l.location_key IS NULL
"""

CHECK_POSITIVE_REVENUE_SQL = f"""{STAR}
SELECT f.trip_key, f.total_amount, p.payment_type_name, p.is_revenue_generating
FROM fact f JOIN dim_payment_type p ON f.payment_type_key = p.payment_type_key
WHERE p.is_revenue_generating = true AND f.total_amount <= 0
"""

QUARANTINE_INVALID_TRIPS_SQL = """
SELECT unique_id, _dlt_load_id, _dlt_id,
  CASE WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance_not_positive'
       WHEN NOT coalesce(fare_amount > 0, false) THEN 'fare_not_positive'
       WHEN NOT coalesce(total_amount > 0, false) THEN 'total_not_positive'
       WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
            OR NOT (tpep_dropoff_datetime > tpep_pickup_datetime) THEN 'dropoff_not_after_pickup'
       WHEN (CAST(tpep_dropoff_datetime AS DATE) - CAST(tpep_pickup_datetime AS DATE)) * 1440
            + (hour(tpep_dropoff_datetime) - hour(tpep_pickup_datetime)) * 60
            + (minute(tpep_dropoff_datetime) - minute(tpep_pickup_datetime)) > 1440 THEN 'duration_over_day'
  END AS reason
FROM landed_trips
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH flagged AS ({QUARANTINE_INVALID_TRIPS_SQL.replace("SELECT unique_id, _dlt_load_id, _dlt_id,", "SELECT _data_year, _data_month,")}),
months AS (SELECT _data_year, _data_month, count(*) AS month_rows FROM flagged GROUP BY 1, 2)
SELECT f._data_year, f._data_month, f.reason, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / any_value(m.month_rows) AS share
FROM flagged f JOIN months m USING (_data_year, _data_month)
WHERE f.reason IS NOT NULL
GROUP BY f._data_year, f._data_month, f.reason
"""

# ---------------------------------------------------------------- loads and edits

_LANDING_SELECT = ", ".join(LANDING_COLUMNS)
_NEW_COLUMNS = "weather_condition, traffic_level, driver_rating"

LATEST_TRIP_VERSIONS_SQL = f"""
SELECT {_LANDING_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY CAST(_dlt_load_id AS DECIMAL(24, 6)) DESC) AS rn
  FROM landed_trips) ranked
WHERE rn = 1
"""

LOAD_MERGE_SQL = f"""
WITH batch AS (
  SELECT {_LANDING_SELECT}, {_NEW_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY CAST(_dlt_load_id AS DECIMAL(24, 6)) DESC) AS rn
    FROM trip_updates) ranked
  WHERE rn = 1
)
SELECT {_LANDING_SELECT}, CAST(NULL AS VARCHAR) AS weather_condition, CAST(NULL AS VARCHAR) AS traffic_level,
       CAST(NULL AS DOUBLE) AS driver_rating
FROM landed_trips t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.unique_id = t.unique_id)
UNION ALL
SELECT * FROM batch
"""

LOAD_APPEND_SQL = f"""
SELECT {_LANDING_SELECT}, CAST(NULL AS VARCHAR) AS weather_condition, CAST(NULL AS VARCHAR) AS traffic_level,
       CAST(NULL AS DOUBLE) AS driver_rating
FROM landed_trips
UNION ALL
SELECT {_LANDING_SELECT}, {_NEW_COLUMNS} FROM trip_updates
"""

_FEED_DOUBLES = [
    "passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
]


def _no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


INGEST_TRIP_MONTH_SQL = f"""
WITH f AS (
  SELECT *, CAST(regexp_extract(source_file, '([a-z]+)_tripdata_(\\d{{4}})-(\\d{{2}})', 2) AS BIGINT) AS y,
            CAST(regexp_extract(source_file, '([a-z]+)_tripdata_(\\d{{4}})-(\\d{{2}})', 3) AS BIGINT) AS m
  FROM feed_yellow
), ids AS (
  SELECT *, 'yellow_' || CAST(y AS VARCHAR) || '_' || CAST(m AS VARCHAR) || '_' || CAST(file_row AS VARCHAR) AS uid
  FROM f
)
SELECT uid AS unique_id, VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       {_no_nan('passenger_count')} AS passenger_count, {_no_nan('trip_distance')} AS trip_distance,
       {_no_nan('RatecodeID')} AS ratecode_id, store_and_fwd_flag, PULocationID AS pu_location_id,
       DOLocationID AS do_location_id, payment_type, {_no_nan('fare_amount')} AS fare_amount,
       {_no_nan('extra')} AS extra, {_no_nan('mta_tax')} AS mta_tax, {_no_nan('tip_amount')} AS tip_amount,
       {_no_nan('tolls_amount')} AS tolls_amount, {_no_nan('improvement_surcharge')} AS improvement_surcharge,
       {_no_nan('total_amount')} AS total_amount, {_no_nan('congestion_surcharge')} AS congestion_surcharge,
       {_no_nan('Airport_fee')} AS airport_fee, 'yellow' AS _taxi_type, y AS _data_year, m AS _data_month,
       '1704067200.000000' AS _dlt_load_id, md5('1704067200.000000|' || uid) AS _dlt_id
FROM ids
"""

LOAD_HISTORY_SQL = """
SELECT _dlt_load_id,
       make_timestamptz(CAST(CAST(_dlt_load_id AS DECIMAL(24, 6)) * 1000000 AS BIGINT)) AS loaded_at,
       count(*) AS rows, count(DISTINCT unique_id) AS trips,
       min(_data_year * 100 + _data_month) AS first_month, max(_data_year * 100 + _data_month) AS last_month
FROM landed_trips GROUP BY _dlt_load_id
"""

INGEST_ROW_CAP_SQL = "SELECT * FROM feed_yellow WHERE file_row < 10000"

EXTRACT_TO_PARQUET_SQL = """
SELECT * FROM landed_trips ORDER BY unique_id, _dlt_load_id, _dlt_id LIMIT 100000
"""

SYNC_PARQUET_TO_TABLE_SQL = "SELECT 'trips' AS table_name, count(*) AS row_count FROM landed_trips"

DELETE_BY_KEY_SQL = """
SELECT * FROM landed_trips t
WHERE NOT EXISTS (SELECT 1 FROM source_edits e
                  WHERE e.action = 'delete_row' AND e.pk_value = t.unique_id)
"""

_LANDING_TYPES = {
    "unique_id": "VARCHAR", "vendor_id": "BIGINT", "tpep_pickup_datetime": "TIMESTAMP",
    "tpep_dropoff_datetime": "TIMESTAMP", "passenger_count": "DOUBLE", "trip_distance": "DOUBLE",
    "ratecode_id": "DOUBLE", "store_and_fwd_flag": "VARCHAR", "pu_location_id": "BIGINT",
    "do_location_id": "BIGINT", "payment_type": "BIGINT", "fare_amount": "DOUBLE", "extra": "DOUBLE",
    "mta_tax": "DOUBLE", "tip_amount": "DOUBLE", "tolls_amount": "DOUBLE", "improvement_surcharge": "DOUBLE",
    "total_amount": "DOUBLE", "congestion_surcharge": "DOUBLE", "airport_fee": "DOUBLE", "_taxi_type": "VARCHAR",
    "_data_year": "BIGINT", "_data_month": "BIGINT", "_dlt_load_id": "VARCHAR", "_dlt_id": "VARCHAR",
}

INSERT_ROWS_SQL = "SELECT * FROM landed_trips\nUNION ALL\nSELECT " + ", ".join(
    f"TRY_CAST(json_extract_string(payload, '$.{c}') AS {t}) AS {c}" for c, t in _LANDING_TYPES.items()
) + "\nFROM source_edits WHERE action = 'add_row' AND json_extract_string(payload, '$.unique_id') IS NOT NULL"

ADD_COLUMN_SQL = "SELECT *, CAST(1.0 AS DOUBLE) AS surge_multiplier FROM landed_trips"

DROP_COLUMN_SQL = "SELECT * EXCLUDE (store_and_fwd_flag) FROM landed_trips"

# ---------------------------------------------------------------- tables

TABLE_PAGE_SQL = f"""
SELECT {_LANDING_SELECT}, (SELECT count(*) FROM landed_trips) AS total_count, CAST(11 AS INTEGER) AS page
FROM landed_trips
ORDER BY total_amount DESC NULLS LAST, unique_id, _dlt_load_id, _dlt_id
LIMIT 100 OFFSET 1000
"""

TABLE_FILTER_SQL = "SELECT * FROM landed_trips WHERE pu_location_id = 132 AND payment_type = 1"

_TRIP_TABLES = [
    ("landed_trips", 25), ("trip_updates", 28), ("feed_yellow", 21), ("feed_green", 22), ("feed_fhvhv", 26),
    ("payment_codes", 4), ("rate_codes", 4), ("vendor_codes", 3), ("lineage_nodes", 10),
    ("table_snapshots", 10), ("source_edits", 6),
]

TABLE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, 'table' AS kind, CAST({n} AS INTEGER) AS column_count, count(*) AS row_count "
    f"FROM {name}"
    for name, n in _TRIP_TABLES
)

_LANDING_SPARK_TYPES = {
    "VARCHAR": "string", "BIGINT": "bigint", "TIMESTAMP": "timestamp_ntz", "DOUBLE": "double",
}

TABLE_PREVIEW_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{c}', '{_LANDING_SPARK_TYPES[t]}', true)" for i, (c, t) in enumerate(_LANDING_TYPES.items())
) + ") AS cols(position, column_name, data_type, nullable), (SELECT count(*) AS row_count FROM landed_trips) n"

ADHOC_SQL_SQL = """
SELECT p.payment_category, v.vendor_name, count(*) AS trips,
       CAST(sum(CAST(t.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM landed_trips t
LEFT JOIN payment_codes p ON t.payment_type = p.payment_type_code
LEFT JOIN vendor_codes v ON t.vendor_id = v.vendor_id
WHERE t.total_amount > 0
GROUP BY p.payment_category, v.vendor_name
"""

# ---------------------------------------------------------------- snapshots and lineage

_PAIRS = """
ids AS (SELECT warehouse, snapshot_id, min(taken_at) AS taken_at FROM table_snapshots GROUP BY 1, 2),
pairs AS (
  SELECT warehouse, before_id, snapshot_id AS after_id FROM (
    SELECT warehouse, snapshot_id,
           lag(snapshot_id) OVER (PARTITION BY warehouse ORDER BY taken_at, snapshot_id) AS before_id
    FROM ids) x
  WHERE before_id IS NOT NULL
),
prof AS (SELECT DISTINCT ON (snapshot_id, schema_name, table_name) * FROM table_snapshots),
b AS (SELECT p.*, s.schema_name, s.table_name, s.row_count, s.checksum, s.columns
      FROM pairs p JOIN prof s ON s.snapshot_id = p.before_id),
a AS (SELECT p.*, s.schema_name, s.table_name, s.row_count, s.checksum, s.columns
      FROM pairs p JOIN prof s ON s.snapshot_id = p.after_id),
both_sides AS (
  SELECT coalesce(b.warehouse, a.warehouse) AS warehouse, coalesce(b.before_id, a.before_id) AS before_id,
         coalesce(b.after_id, a.after_id) AS after_id, coalesce(b.schema_name, a.schema_name) AS schema_name,
         coalesce(b.table_name, a.table_name) AS table_name,
         b.row_count AS b_count, a.row_count AS a_count, b.checksum AS b_sum, a.checksum AS a_sum,
         b.columns AS b_cols, a.columns AS a_cols, b.table_name IS NOT NULL AS in_b, a.table_name IS NOT NULL AS in_a
  FROM b FULL OUTER JOIN a
    ON b.warehouse = a.warehouse AND b.before_id = a.before_id AND b.after_id = a.after_id
   AND b.schema_name = a.schema_name AND b.table_name = a.table_name
)
"""

DIFF_TABLE_SET_SQL = f"""
WITH {_PAIRS}
SELECT warehouse, before_id, after_id, schema_name, table_name,
       CASE WHEN in_b THEN 'removed' ELSE 'added' END AS change
FROM both_sides WHERE NOT (in_b AND in_a)
"""

DIFF_ROW_COUNTS_SQL = f"""
WITH {_PAIRS}
SELECT warehouse, before_id, after_id, schema_name, table_name, b_count AS before_count, a_count AS after_count,
       CASE WHEN b_count IS NOT NULL AND a_count IS NOT NULL THEN greatest(0, a_count - b_count) END AS rows_added,
       CASE WHEN b_count IS NOT NULL AND a_count IS NOT NULL THEN greatest(0, b_count - a_count) END AS rows_removed,
       CAST(CASE WHEN b_count IS NULL OR a_count IS NULL THEN NULL
                 WHEN b_count = a_count AND b_sum IS NOT NULL AND a_sum IS NOT NULL AND b_sum <> a_sum THEN 1
                 ELSE 0 END AS INTEGER) AS rows_modified
FROM both_sides WHERE in_b AND in_a
"""

DIFF_SCHEMA_SQL = f"""
WITH {_PAIRS},
bc AS (SELECT warehouse, before_id, after_id, schema_name, table_name, unnest(b_cols, recursive := true)
       FROM both_sides WHERE in_b AND in_a),
ac AS (SELECT warehouse, before_id, after_id, schema_name, table_name, unnest(a_cols, recursive := true)
       FROM both_sides WHERE in_b AND in_a)
SELECT coalesce(bc.warehouse, ac.warehouse) AS warehouse, coalesce(bc.before_id, ac.before_id) AS before_id,
       coalesce(bc.after_id, ac.after_id) AS after_id, coalesce(bc.schema_name, ac.schema_name) AS schema_name,
       coalesce(bc.table_name, ac.table_name) AS table_name, coalesce(bc.name, ac.name) AS column_name,
       CASE WHEN bc.name IS NULL THEN 'added' WHEN ac.name IS NULL THEN 'removed' ELSE 'type_changed' END AS change,
       bc.type AS old_type, ac.type AS new_type
FROM bc FULL OUTER JOIN ac
  ON bc.warehouse = ac.warehouse AND bc.before_id = ac.before_id AND bc.after_id = ac.after_id
 AND bc.schema_name = ac.schema_name AND bc.table_name = ac.table_name AND bc.name = ac.name
WHERE bc.name IS NULL OR ac.name IS NULL OR bc.type IS DISTINCT FROM ac.type
"""

COMPARE_SNAPSHOTS_SQL = f"""
WITH {_PAIRS},
per_pair AS (
  SELECT warehouse, before_id, after_id,
         count(*) FILTER (WHERE NOT in_b) AS tables_added,
         count(*) FILTER (WHERE NOT in_a) AS tables_removed,
         count(*) FILTER (WHERE in_b AND in_a AND list_sort(b_cols) IS DISTINCT FROM list_sort(a_cols))
           AS tables_schema_changed,
         count(*) FILTER (WHERE in_b AND in_a AND b_count IS NOT NULL AND a_count IS NOT NULL AND b_count <> a_count)
           AS tables_count_changed,
         count(*) FILTER (WHERE in_b AND in_a AND b_count IS NOT NULL AND a_count IS NOT NULL AND b_count = a_count
                          AND b_sum IS NOT NULL AND a_sum IS NOT NULL AND b_sum <> a_sum) AS tables_content_changed
  FROM both_sides GROUP BY 1, 2, 3
)
SELECT p.warehouse, p.before_id, p.after_id,
       coalesce(tables_added, 0) AS tables_added, coalesce(tables_removed, 0) AS tables_removed,
       coalesce(tables_schema_changed, 0) AS tables_schema_changed,
       coalesce(tables_count_changed, 0) AS tables_count_changed,
       coalesce(tables_content_changed, 0) AS tables_content_changed,
       greatest(coalesce(tables_added, 0), coalesce(tables_removed, 0), coalesce(tables_schema_changed, 0),
                coalesce(tables_count_changed, 0), coalesce(tables_content_changed, 0)) > 0 AS has_changes
FROM pairs p LEFT JOIN per_pair c USING (warehouse, before_id, after_id)
"""

LINEAGE_EDGES_SQL = """
SELECT DISTINCT source, target FROM (
  SELECT unnest(depends_on) AS source, id AS target FROM lineage_nodes) e
WHERE source IS NOT NULL
"""

LINEAGE_NODE_LAYERS_SQL = f"""
WITH e AS ({LINEAGE_EDGES_SQL}),
deps AS (SELECT source AS id, list_sort(list(DISTINCT target)) AS dependents FROM e GROUP BY source)
SELECT n.id,
  CASE WHEN n.resource_type = 'source' THEN 'source'
       WHEN n.resource_type = 'seed' THEN 'seed'
       WHEN contains(lower(n.path), 'raw') OR contains(lower(array_to_string(n.fqn, '/')), 'raw')
            OR starts_with(n.name, 'raw_') THEN 'raw'
       WHEN contains(lower(n.path), 'staging') OR contains(lower(array_to_string(n.fqn, '/')), 'staging')
            OR starts_with(n.name, 'stg_') THEN 'staging'
       WHEN contains(lower(n.path), 'intermediate') OR contains(lower(array_to_string(n.fqn, '/')), 'intermediate')
            OR starts_with(n.name, 'int_') THEN 'intermediate'
       WHEN (contains(lower(n.path), 'marts') OR contains(lower(array_to_string(n.fqn, '/')), 'marts'))
            AND starts_with(n.name, 'dim_') THEN 'marts_dim'
       WHEN (contains(lower(n.path), 'marts') OR contains(lower(array_to_string(n.fqn, '/')), 'marts'))
            AND starts_with(n.name, 'fct_') THEN 'marts_fact'
       WHEN contains(lower(n.path), 'marts') OR contains(lower(array_to_string(n.fqn, '/')), 'marts') THEN 'marts'
       ELSE 'unknown' END AS layer,
  coalesce(d.dependents, CAST([] AS VARCHAR[])) AS dependents
FROM lineage_nodes n LEFT JOIN deps d ON n.id = d.id
"""

_FACT_NODE = "(SELECT max(id) FROM lineage_nodes WHERE starts_with(name, 'fct_'))"

LINEAGE_UPSTREAM_SQL = f"""
WITH RECURSIVE e AS ({LINEAGE_EDGES_SQL}),
up(id) AS (
  SELECT source FROM e WHERE target = {_FACT_NODE}
  UNION
  SELECT e.source FROM e JOIN up ON e.target = up.id
)
SELECT id AS ancestor_id FROM up WHERE id <> {_FACT_NODE}
"""

LINEAGE_DOWNSTREAM_SQL = f"""
WITH RECURSIVE e AS ({LINEAGE_EDGES_SQL}),
down(id) AS (
  SELECT target FROM e WHERE source = 'source.fleet_dw.landing.trips'
  UNION
  SELECT e.target FROM e JOIN down ON e.source = down.id
)
SELECT id AS descendant_id FROM down
WHERE id <> 'source.fleet_dw.landing.trips' AND id IN (SELECT id FROM lineage_nodes)
"""

LINEAGE_SELECT_SQL = f"""
WITH RECURSIVE e AS ({LINEAGE_EDGES_SQL}),
up(id) AS (
  SELECT source FROM e WHERE target = {_FACT_NODE}
  UNION SELECT e.source FROM e JOIN up ON e.target = up.id
),
down(id) AS (
  SELECT target FROM e WHERE source = {_FACT_NODE}
  UNION SELECT e.target FROM e JOIN down ON e.source = down.id
),
tagged AS (
  SELECT id, 0 AS r FROM lineage_nodes WHERE id = {_FACT_NODE}
  UNION ALL SELECT id, 1 FROM up WHERE id <> {_FACT_NODE}
  UNION ALL SELECT id, 2 FROM down WHERE id <> {_FACT_NODE} AND id IN (SELECT id FROM lineage_nodes)
)
SELECT id, CASE min(r) WHEN 0 THEN 'self' WHEN 1 THEN 'upstream' ELSE 'downstream' END AS relation
FROM tagged GROUP BY id
"""


SURROGATE_KEY_SQL = """
SELECT unique_id, _dlt_id, md5(coalesce(CAST(vendor_id AS VARCHAR), '') || '|' || coalesce(CAST(pu_location_id AS VARCHAR), '')
       || '|' || coalesce(CAST(do_location_id AS VARCHAR), '') || '|' || coalesce(store_and_fwd_flag, '')) AS surrogate_key
FROM landed_trips
"""

CHECK_SCOPED_SQL = """
SELECT 'unique' AS check_name, count(*) AS rows_in_scope, count(*) FILTER (unique_id IS NOT NULL AND n > 1) AS failures
FROM (SELECT unique_id, count(*) OVER (PARTITION BY unique_id) AS n FROM landed_trips WHERE _data_month = 6)
UNION ALL
SELECT 'not_null', count(*), count(*) FILTER (passenger_count IS NULL) FROM landed_trips WHERE payment_type <> 0
UNION ALL
SELECT 'accepted_values', count(*), count(*) FILTER (payment_type_name NOT IN ('Credit Card', 'Cash', 'No Charge', 'Dispute', 'Unknown', 'Voided Trip'))
FROM payment_codes WHERE payment_type_code IS NOT NULL
UNION ALL
SELECT 'relationships', count(*), count(*) FILTER (vendor_id NOT IN (SELECT vendor_id FROM vendor_codes WHERE vendor_id IS NOT NULL))
FROM landed_trips WHERE _data_month = 6
UNION ALL
SELECT 'expression', count(*), count(*) FILTER (total_amount < 0) FROM landed_trips WHERE payment_type = 2
"""


METRICS_BY_ATTRIBUTES_SQL = f"""{STAR}
SELECT concat_ws(',', CASE WHEN grouping(payment_type_name) = 0 THEN 'payment_type_name' END,
                 CASE WHEN grouping(vendor_name) = 0 THEN 'vendor_name' END,
                 CASE WHEN grouping(month_number) = 0 THEN 'month_number' END,
                 CASE WHEN grouping(time_period) = 0 THEN 'time_period' END) AS grouped_by,
       payment_type_name, vendor_name, month_number, time_period, count(*) AS trips,
       {_money('f.total_amount')} AS revenue, avg(f.trip_duration_minutes) AS avg_duration,
       CASE WHEN sum(f.trip_distance_miles) <> 0
            THEN {_money('f.fare_amount')} / sum(f.trip_distance_miles) END AS fare_per_mile
FROM fact f LEFT JOIN dim_payment_type p ON f.payment_type_key = p.payment_type_key
LEFT JOIN dim_vendor v ON f.vendor_key = v.vendor_key LEFT JOIN dim_date d ON f.pickup_date_key = d.date_key
LEFT JOIN dim_time t ON f.pickup_time_key = t.time_key
GROUP BY CUBE (payment_type_name, vendor_name, month_number, time_period)
HAVING count(*) > 0
"""

_TRIP_VALUES = [
    "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "ratecode_id",
    "store_and_fwd_flag", "pu_location_id", "do_location_id", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]

TRIP_HISTORY_SQL = f"""
WITH loads AS (
  SELECT unique_id, _dlt_load_id, {', '.join(_TRIP_VALUES)}, 1 AS source FROM landed_trips
  UNION ALL SELECT unique_id, _dlt_load_id, {', '.join(_TRIP_VALUES)}, 2 FROM trip_updates),
states AS (
  SELECT *, CAST(_dlt_load_id AS DECIMAL(24, 6)) AS load FROM loads
  QUALIFY row_number() OVER (PARTITION BY unique_id, CAST(_dlt_load_id AS DECIMAL(24, 6)) ORDER BY source DESC) = 1),
starts AS (
  SELECT *, make_timestamptz(CAST(load * 1000000 AS BIGINT)) AS valid_from FROM states
  WINDOW trip AS (PARTITION BY unique_id ORDER BY load)
  QUALIFY lag(1) OVER trip IS NULL OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER trip' for c in _TRIP_VALUES)})
SELECT unique_id, row_number() OVER trip AS version, {', '.join(_TRIP_VALUES)}, valid_from,
       lead(valid_from) OVER trip AS valid_to, lead(valid_from) OVER trip IS NULL AS is_current
FROM starts WINDOW trip AS (PARTITION BY unique_id ORDER BY load)
"""

TAXIS_UNDER_WAY_SQL = f"""
WITH trips AS (
  SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM ({LATEST_TRIP_VERSIONS_SQL})
  WHERE trip_distance > 0 AND fare_amount > 0 AND total_amount > 0 AND tpep_pickup_datetime < tpep_dropoff_datetime
    AND date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 1440),
hours AS (
  SELECT p, d, unnest(generate_series(date_trunc('hour', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
  FROM trips),
moments AS (SELECT DISTINCT h, greatest(p, h) AS m FROM hours),
under_way AS (
  SELECT m.h, m.m, count(*) AS n FROM moments m JOIN hours t ON m.h = t.h AND t.p <= m.m AND m.m < t.d GROUP BY ALL),
peaks AS (SELECT h, max(n) AS peak FROM under_way GROUP BY h)
SELECT h.h AS hour_start, count(*) FILTER (h.p >= h.h) AS trips_started, any_value(k.peak) AS peak_trips,
       any_value((SELECT min(u.m) FROM under_way u WHERE u.h = k.h AND u.n = k.peak)) AS peak_at,
       sum(date_diff('microsecond', greatest(h.p, h.h), least(h.d, h.h + INTERVAL 1 HOUR))) / 3.6e9 AS avg_trips
FROM hours h JOIN peaks k ON h.h = k.h GROUP BY h.h
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "stg_trips": STG_TRIPS_SQL,
        "int_trips_enriched": INT_TRIPS_ENRICHED_SQL,
        "fct_trips": FCT_TRIPS_SQL,
        "fct_partitioned": FCT_TRIPS_SQL,
        "dim_date": DIM_DATE_SQL,
        "dim_time": DIM_TIME_SQL,
        "dim_location": DIM_LOCATION_SQL,
        "dim_payment_type": DIM_PAYMENT_TYPE_SQL,
        "dim_rate_code": DIM_RATE_CODE_SQL,
        "dim_vendor": DIM_VENDOR_SQL,
        "time_spine": TIME_SPINE_SQL,
        "date_spine": DATE_SPINE_SQL,
        "resolve_dimension_key": RESOLVE_DIMENSION_KEY_SQL,
        "fct_daily_trips": FCT_DAILY_TRIPS_SQL,
        "fct_location_stats": FCT_LOCATION_STATS_SQL,
        "revenue_by_payment_type": REVENUE_BY_PAYMENT_TYPE_SQL,
        "revenue_by_rate_category": REVENUE_BY_RATE_CATEGORY_SQL,
        "vendor_monthly_summary": VENDOR_MONTHLY_SUMMARY_SQL,
        "star_metrics": STAR_METRICS_SQL,
        "trips_by_time_period": TRIPS_BY_TIME_PERIOD_SQL,
        "zone_flow_matrix": ZONE_FLOW_MATRIX_SQL,
        "union_trip_feeds": UNION_TRIP_FEEDS_SQL,
        "feed_monthly_comparison": FEED_MONTHLY_COMPARISON_SQL,
        "check_unique": CHECK_UNIQUE_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
        "check_relationships": CHECK_RELATIONSHIPS_SQL,
        "check_expression": CHECK_EXPRESSION_SQL,
        "check_fact_date_range": CHECK_FACT_DATE_RANGE_SQL,
        "check_orphan_locations": CHECK_ORPHAN_LOCATIONS_SQL,
        "check_positive_revenue": CHECK_POSITIVE_REVENUE_SQL,
        "quarantine_invalid_trips": QUARANTINE_INVALID_TRIPS_SQL,
        "quarantine_summary": QUARANTINE_SUMMARY_SQL,
        "load_history": LOAD_HISTORY_SQL,
        "latest_trip_versions": LATEST_TRIP_VERSIONS_SQL,
        "load_merge": LOAD_MERGE_SQL,
        "load_append": LOAD_APPEND_SQL,
        "ingest_trip_month": INGEST_TRIP_MONTH_SQL,
        "ingest_row_cap": INGEST_ROW_CAP_SQL,
        "extract_to_parquet": EXTRACT_TO_PARQUET_SQL,
        "sync_parquet_to_table": SYNC_PARQUET_TO_TABLE_SQL,
        "delete_by_key": DELETE_BY_KEY_SQL,
        "insert_rows": INSERT_ROWS_SQL,
        "add_column": ADD_COLUMN_SQL,
        "drop_column": DROP_COLUMN_SQL,
        "table_page": TABLE_PAGE_SQL,
        "table_filter": TABLE_FILTER_SQL,
        "table_inventory": TABLE_INVENTORY_SQL,
        "table_preview": TABLE_PREVIEW_SQL,
        "adhoc_sql": ADHOC_SQL_SQL,
        "diff_table_set": DIFF_TABLE_SET_SQL,
        "diff_row_counts": DIFF_ROW_COUNTS_SQL,
        "diff_schema": DIFF_SCHEMA_SQL,
        "compare_snapshots": COMPARE_SNAPSHOTS_SQL,
        "lineage_edges": LINEAGE_EDGES_SQL,
        "lineage_node_layers": LINEAGE_NODE_LAYERS_SQL,
        "lineage_upstream": LINEAGE_UPSTREAM_SQL,
        "lineage_downstream": LINEAGE_DOWNSTREAM_SQL,
        "lineage_select": LINEAGE_SELECT_SQL,
        "surrogate_key": SURROGATE_KEY_SQL,
        "check_scoped": CHECK_SCOPED_SQL,
        "metrics_by_attributes": METRICS_BY_ATTRIBUTES_SQL,
        "trip_history": TRIP_HISTORY_SQL,
        "taxis_under_way": TAXIS_UNDER_WAY_SQL,
    }
