"""Data quality audits for dropped or duplicated rows and anomalous reports."""

from caseload.plans.audits.accounting import (
    audit_lookup_duplicates,
    audit_repeated_reports,
    audit_unmatched_countries,
    audit_week_labels,
    reconcile_processed_rows,
)
from caseload.plans.audits.coverage import track_source_populations
from caseload.plans.audits.inspection import (
    preview_hospital_reports,
    profile_cases_columns,
    spot_check_country_day,
    spot_check_hospital_country,
)
from caseload.plans.audits.names import match_country_names, resolve_country_aliases
from caseload.plans.audits.plausibility import (
    audit_age_shares,
    audit_icu_occupancy,
    audit_testing_rates,
    detect_count_spikes,
    find_reporting_gaps,
    reconcile_weekly_cases,
    verify_rate_14_day,
    weekday_reporting_pattern,
)
from caseload.plans.audits.sketches import (
    approx_daily_count_quantiles,
    approx_distinct_reporters,
    approx_dominant_reporters,
)

__all__ = [
    "approx_daily_count_quantiles",
    "approx_distinct_reporters",
    "approx_dominant_reporters",
    "audit_age_shares",
    "audit_icu_occupancy",
    "audit_lookup_duplicates",
    "audit_repeated_reports",
    "audit_testing_rates",
    "audit_unmatched_countries",
    "audit_week_labels",
    "detect_count_spikes",
    "find_reporting_gaps",
    "match_country_names",
    "preview_hospital_reports",
    "profile_cases_columns",
    "reconcile_processed_rows",
    "reconcile_weekly_cases",
    "resolve_country_aliases",
    "spot_check_country_day",
    "spot_check_hospital_country",
    "track_source_populations",
    "verify_rate_14_day",
    "weekday_reporting_pattern",
]
