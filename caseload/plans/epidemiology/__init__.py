"""Epidemiology metrics: running totals, incidence, waves, transmission and hospital occupancy."""

from caseload.plans.epidemiology.beds import (
    cases_to_hospital_lag,
    fit_occupancy_model,
    smooth_occupancy_trend,
)
from caseload.plans.epidemiology.curves import (
    absorb_negative_corrections,
    cumulative_cases_deaths,
    high_incidence_episodes,
    lagged_case_fatality,
    rolling_incidence,
)
from caseload.plans.epidemiology.transmission import (
    backproject_infections,
    estimate_reproduction_number,
)

__all__ = [
    "absorb_negative_corrections",
    "backproject_infections",
    "cases_to_hospital_lag",
    "cumulative_cases_deaths",
    "estimate_reproduction_number",
    "fit_occupancy_model",
    "high_incidence_episodes",
    "lagged_case_fatality",
    "rolling_incidence",
    "smooth_occupancy_trend",
]
