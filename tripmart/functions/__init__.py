"""Column functions: keys, trip measures, fingerprints and name rules."""

from tripmart.functions.checksum import table_checksum
from tripmart.functions.columns import load_order, load_time, money_sum, nan_to_null
from tripmart.functions.keys import (
    UNKNOWN_KEY,
    date_key,
    nullable_foreign_key,
    resolve_dimension_key,
    surrogate_key,
    time_key,
    unknown_key,
    unknown_key_hash,
)
from tripmart.functions.names import normalized_names, snake_case
from tripmart.functions.trips import minute_boundaries, payment_type_label, trip_speed_mph

__all__ = [
    "UNKNOWN_KEY",
    "date_key",
    "load_order",
    "load_time",
    "minute_boundaries",
    "money_sum",
    "nan_to_null",
    "normalized_names",
    "nullable_foreign_key",
    "payment_type_label",
    "resolve_dimension_key",
    "snake_case",
    "surrogate_key",
    "table_checksum",
    "time_key",
    "trip_speed_mph",
    "unknown_key",
    "unknown_key_hash",
]
