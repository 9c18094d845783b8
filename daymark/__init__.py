"""daymark: keep daily KPI report marts up to date from payment event tables on Spark.

The library works out a refresh window from a log of earlier runs, re-reads that window so
late events restate days already reported, keeps the newest version of each payment,
enriches and aggregates the result, and replaces the report's tail of an append-only mart
together with an audit row, so that a failed run changes nothing a reader sees.

Everything is a DataFrame transformation planned by Catalyst; the only Python that runs on
executors is a per-partition numbering helper and the streaming state functions.
"""

from daymark.session import configure_session, scratch_dir

__all__ = ["configure_session", "scratch_dir"]
