"""The raw zone: listing, validating, ingesting and parsing delivered files."""

from caseload.plans.rawzone.export import export_cases_files
from caseload.plans.rawzone.extracts import describe_population_extract, land_extracts
from caseload.plans.rawzone.ingest import ingest_raw_zone
from caseload.plans.rawzone.inventory import (
    check_file_headers,
    find_redelivered_files,
    list_raw_zone,
)
from caseload.plans.rawzone.lookup import refresh_country_lookup
from caseload.plans.rawzone.population import (
    infer_population_schema,
    unpivot_population_files,
)
from caseload.plans.rawzone.quarantine import quarantine_bad_lines
from caseload.plans.rawzone.typed import convert_testing_files, parse_hospital_files

__all__ = [
    "check_file_headers",
    "convert_testing_files",
    "describe_population_extract",
    "export_cases_files",
    "find_redelivered_files",
    "infer_population_schema",
    "ingest_raw_zone",
    "land_extracts",
    "list_raw_zone",
    "parse_hospital_files",
    "quarantine_bad_lines",
    "refresh_country_lookup",
    "unpivot_population_files",
]
