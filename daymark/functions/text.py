"""String predicates used by the event filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches_types(event_type: Column, types: Iterable[str]) -> Column:
    """True when the lower-cased type equals a listed type; white space is not trimmed.

    NULL types give NULL, which filters treat as false.
    """
    wanted = sorted({t.lower() for t in types})
    return F.lower(event_type).isin(wanted)
