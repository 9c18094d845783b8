"""DataFrame -> DataFrame operators that the report jobs compose."""

from daymark.operators.aggregate import kpi_aggregate
from daymark.operators.enrich import attach_side_measures, enrich_left, loss_measures
from daymark.operators.filters import (
    filter_equals,
    filter_event_types,
    filter_from_date,
    filter_ingest_window,
    filter_received_window,
)
from daymark.operators.versions import latest_per_key, number_versions

__all__ = [
    "kpi_aggregate",
    "attach_side_measures",
    "enrich_left",
    "loss_measures",
    "filter_equals",
    "filter_event_types",
    "filter_from_date",
    "filter_ingest_window",
    "filter_received_window",
    "latest_per_key",
    "number_versions",
]
