"""Readers and writers for legs, passengers, landed lines, tables and reports."""
from wayfare.sources.tables import (
    read_legs,
    read_legs_csv,
    read_lines,
    read_passengers,
    read_passengers_csv,
    read_table,
    table_path,
)

__all__ = [
    "read_legs",
    "read_legs_csv",
    "read_lines",
    "read_passengers",
    "read_passengers_csv",
    "read_table",
    "table_path",
]
