"""Incremental loads: updates to partitioned tables and the revision history of each record."""

from caseload.plans.incremental.append import append_since_last_load
from caseload.plans.incremental.history import (
    case_change_feed,
    case_revision_history,
    cases_as_of,
    reporting_delay,
)
from caseload.plans.incremental.layout import (
    merge_table_schema,
    write_partitioned_cases,
)
from caseload.plans.incremental.restate import restate_hospital_partitions
from caseload.plans.incremental.rollback import roll_back_case_loads
from caseload.plans.incremental.upsert import upsert_case_reports
from caseload.plans.incremental.weekly import refresh_hospital_weekly_incrementally

__all__ = [
    "append_since_last_load",
    "case_change_feed",
    "case_revision_history",
    "cases_as_of",
    "merge_table_schema",
    "refresh_hospital_weekly_incrementally",
    "reporting_delay",
    "restate_hospital_partitions",
    "roll_back_case_loads",
    "upsert_case_reports",
    "write_partitioned_cases",
]
