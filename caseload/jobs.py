"""Registry of all jobs, by area and name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from caseload import streaming
from caseload.plans import (
    audits,
    epidemiology,
    incremental,
    models,
    processed,
    rawzone,
    reports,
)
from caseload.streaming.alerts import OccupancyAlerts
from caseload.streaming.ingest import CasesIngest
from caseload.streaming.job import StreamingJob
from caseload.streaming.monitoring import FeedOutages, LoadCounts
from caseload.streaming.views import CountryDayOverview, LiveCases

AREAS = (
    rawzone,
    processed,
    incremental,
    streaming,
    audits,
    reports,
    epidemiology,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(area, name) for area in AREAS for name in area.__all__
}

# Streaming jobs that can read a live inbox. The JOBS entries of the same name replay a stored feed.
STREAMS: dict[str, type[StreamingJob]] = {
    "stream_country_day_overview": CountryDayOverview,
    "stream_daily_load_counts": LoadCounts,
    "stream_feed_outages": FeedOutages,
    "stream_ingest_cases_files": CasesIngest,
    "stream_occupancy_alerts": OccupancyAlerts,
    "stream_process_cases": LiveCases,
}
