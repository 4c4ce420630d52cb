"""Readers for trip tables and their lookup tables."""

from cabmeter.sources.tables import (
    GREEN_SCHEMA,
    YELLOW_SCHEMA,
    read_green,
    read_payment_types,
    read_rate_codes,
    read_table,
    read_trips_csv,
    read_yellow,
    read_zones,
    register_trips_view,
)

__all__ = ["GREEN_SCHEMA", "YELLOW_SCHEMA", "read_green", "read_payment_types", "read_rate_codes",
           "read_table", "read_trips_csv", "read_yellow", "read_zones", "register_trips_view"]
