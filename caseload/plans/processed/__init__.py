"""Build, store and publish the five processed-zone tables from the raw extracts."""

from caseload.plans.processed.cases import (
    process_cases_by_continent,
    process_cases_deaths,
)
from caseload.plans.processed.cleaning import clean_case_reports
from caseload.plans.processed.delivered import process_delivered_files
from caseload.plans.processed.hospital import (
    process_hospital_daily,
    process_hospital_weekly,
    route_hospital_indicators,
)
from caseload.plans.processed.population import process_population
from caseload.plans.processed.refresh import refresh_processed_database

__all__ = [
    "clean_case_reports",
    "process_cases_by_continent",
    "process_cases_deaths",
    "process_delivered_files",
    "process_hospital_daily",
    "process_hospital_weekly",
    "process_population",
    "refresh_processed_database",
    "route_hospital_indicators",
]
