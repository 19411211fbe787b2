"""Models trained across all countries: forecasting, surge prediction, nowcasting and clustering."""

from caseload.plans.models.deaths import forecast_weekly_deaths
from caseload.plans.models.nowcast import backtest_case_nowcast, nowcast_case_counts
from caseload.plans.models.peers import cluster_countries_by_age
from caseload.plans.models.surge import predict_hospital_surge

__all__ = [
    "backtest_case_nowcast",
    "cluster_countries_by_age",
    "forecast_weekly_deaths",
    "nowcast_case_counts",
    "predict_hospital_surge",
]
