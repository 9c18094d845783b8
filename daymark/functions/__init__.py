"""Column expressions shared by the operators: clocks, days and type matching."""

from daymark.functions.clocks import (
    day_start,
    instant,
    millis,
    millis_to_instant,
    utc_date,
)
from daymark.functions.text import matches_types

__all__ = ["day_start", "instant", "millis", "millis_to_instant", "utc_date", "matches_types"]
