"""The presentation zone: reporting tables and rankings for dashboards."""

from caseload.plans.reports.backlogs import spread_case_backlogs
from caseload.plans.reports.demography import (
    age_band_headcounts,
    mortality_by_age_structure,
    population_ageing_trend,
)
from caseload.plans.reports.model import build_reporting_model
from caseload.plans.reports.occupancy import (
    fill_occupancy_gaps,
    peak_hospital_load,
    weekly_hospital_occupancy,
)
from caseload.plans.reports.world import (
    continent_month_rollup,
    testing_by_continent,
    top_countries_by_week,
)

__all__ = [
    "age_band_headcounts",
    "build_reporting_model",
    "continent_month_rollup",
    "fill_occupancy_gaps",
    "mortality_by_age_structure",
    "peak_hospital_load",
    "population_ageing_trend",
    "spread_case_backlogs",
    "testing_by_continent",
    "top_countries_by_week",
    "weekly_hospital_occupancy",
]
