"""Typed table reads and dataset routing."""

from daymark.sources.tables import EventSources, read_table, table_path
from daymark.sources.routing import env_routed_projects, resolve_dataset

__all__ = ["EventSources", "read_table", "table_path", "env_routed_projects", "resolve_dataset"]
