"""Small landing tables built row by row for tests."""

from __future__ import annotations

import datetime as dt

from tripmart.sources.tables import LANDING_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trip(unique_id: str, pickup: str | None, dropoff: str | None, **values) -> dict:
    """A landing row with sensible defaults; keyword values override."""
    row = {
        "unique_id": unique_id,
        "vendor_id": 1,
        "tpep_pickup_datetime": ts(pickup) if pickup else None,
        "tpep_dropoff_datetime": ts(dropoff) if dropoff else None,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecode_id": 1.0,
        "store_and_fwd_flag": "N",
        "pu_location_id": 100,
        "do_location_id": 120,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 1.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 11.8,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "_taxi_type": "yellow",
        "_data_year": 2023,
        "_data_month": 6,
        "_dlt_load_id": "1685600000.000000",
        "_dlt_id": f"id_{unique_id}",
    }
    row.update(values)
    return row


def landing(spark, rows: list[dict]):
    names = [f.name for f in LANDING_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LANDING_SCHEMA)
