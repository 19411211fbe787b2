"""Structured Streaming jobs that incrementally update tables as new files arrive.

The jobs never drop late data, so they do not use watermarks. All writes are idempotent, which
turns Spark's at-least-once micro-batch delivery into exactly-once results.
"""

from caseload.streaming.alerts import stream_occupancy_alerts
from caseload.streaming.ingest import stream_ingest_cases_files
from caseload.streaming.monitoring import stream_daily_load_counts, stream_feed_outages
from caseload.streaming.views import stream_country_day_overview, stream_process_cases

__all__ = [
    "stream_country_day_overview",
    "stream_daily_load_counts",
    "stream_feed_outages",
    "stream_ingest_cases_files",
    "stream_occupancy_alerts",
    "stream_process_cases",
]
