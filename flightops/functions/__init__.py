"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation and never call back into Python."""

from flightops.functions.calendar import flight_date, iso_week
from flightops.functions.hashing import flight_key, hash_below, hash_threshold_hex
from flightops.functions.routes import directed_route, merged_route

__all__ = [
    "directed_route",
    "flight_date",
    "flight_key",
    "hash_below",
    "hash_threshold_hex",
    "iso_week",
    "merged_route",
]
