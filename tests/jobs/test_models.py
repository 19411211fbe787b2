"""Evaluate the models on held-out data and check for data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, when

from caseload.indicators import AGE_BANDS, CASES, DEATHS, HOSPITAL_OCCUPANCY
from caseload.plans import models
from caseload.plans.models.deaths import FEATURES, forecast_deaths, fit_death_model
from caseload.plans.models.nowcast import nowcast
from caseload.plans.models.peers import build_age_profiles, cluster_countries
from caseload.plans.models.surge import predict_surges
from caseload.sources.tables import read_table
from tests.support import assert_same_rows, to_multiset, make_df, sample_dir, table


@pytest.fixture(scope="module")
def sample(spark):
    return lambda name: read_table(spark, sample_dir("sf0.01"), name)


def triple_values_from(df, column: str, start_date: str):
    """Triple the values of `column` on or after `start_date` and repartition the result."""
    scaled = when(col("date") >= start_date, col(column) * 3).otherwise(col(column))
    return df.withColumn(column, scaled).repartition(5)


def test_death_forecast_beats_naive_baseline_without_leakage(sample):
    cases = sample("cases_deaths")
    forecasts = forecast_deaths(cases, "2021-01-04")
    result = forecasts.toPandas()
    assert len(result) > 500 and (result.predicted_deaths >= 0).all()
    error = (result.predicted_deaths - result.actual_deaths).abs().sum()
    assert error < 0.9 * (result.previous_deaths - result.actual_deaths).abs().sum()

    perturbed = forecast_deaths(
        triple_values_from(cases, "daily_count", "2021-01-18"), "2021-01-04"
    )
    before, after = (
        df.where("week_start <= '2021-01-18'").drop("actual_deaths")
        for df in (forecasts, perturbed)
    )
    assert_same_rows(after, before)


def test_forecast_requires_four_consecutive_complete_weeks(spark):
    def make_week_rows(week: int, indicator: str, *counts: int) -> list[dict]:
        days = (date(2020, 12, 7) + timedelta(7 * week + 6 * end) for end in (0, 1))
        report = {"country": "A", "country_code": "A", "indicator": indicator}
        return [
            {**report, "date": str(day), "daily_count": n}
            for day, n in zip(days, counts)
        ]

    deaths = [
        row for week in range(12) for row in make_week_rows(week, DEATHS, 10 * week, -1)
    ]
    cases = [
        row
        for week in range(12)
        if week != 6
        for row in make_week_rows(week, CASES, 100)
    ]
    result = forecast_deaths(table(spark, "cases_deaths", deaths + cases), "2021-01-04")
    assert to_multiset(
        result.select("week_start", "actual_deaths", "previous_deaths")
    ) == to_multiset(
        [
            (date(2021, 1, 4), 39, 29),
            (date(2021, 1, 11), 49, 39),
            (date(2021, 2, 15), 99, 89),
            (date(2021, 2, 22), 109, 99),
        ]
    )


def test_death_model_moves_smoothly_from_baseline_as_training_set_grows(spark):
    def fit_lag_weight(num_rows: int) -> float:
        doubling_row = dict.fromkeys(FEATURES, 0.0) | {
            "deaths_1": 50.0,
            "actual_deaths": 100,
        }
        training = spark.range(num_rows).withColumns(
            {k: lit(v) for k, v in doubling_row.items()}
        )
        return fit_death_model(training).weights["deaths_1"]

    weight_0, weight_1, weight_59, weight_60 = map(fit_lag_weight, (0, 1, 59, 60))
    assert 1 == weight_0 < weight_1 < 1.9 < weight_59 < weight_60 < weight_59 + 0.01


def test_surge_labels_match_hand_computed_examples(spark):
    wednesday = date(2020, 12, 2)
    series = {
        "exactly a quarter": {0: 20, 14: 25},
        "just under": {0: 100, 14: 124.9},
        "too few beds": {0: 19.9, 14: 90},
        "no outcome": {0: 50, 13: 90, 15: 90},
        "thursday": {1: 50, 15: 90},
        "too early": {-7: 50, 7: 90},
    }
    rows = [
        (
            name,
            HOSPITAL_OCCUPANCY,
            wednesday + timedelta(days),
            None,
            beds / 2,
            source,
            None,
        )
        for name, values in series.items()
        for days, beds in values.items()
        for source in "ab"
    ]
    hospital = table(spark, "hospital_admissions", rows)
    result = predict_surges(table(spark, "cases_deaths", []), hospital, "2020-12-01")
    assert to_multiset(result.drop("surge_probability")) == to_multiset(
        [
            ("exactly a quarter", wednesday, 20, True),
            ("just under", wednesday, 100, False),
        ]
    )


def test_surge_model_has_high_auc_without_leakage(sample):
    cases = sample("cases_deaths")
    hospital = sample("hospital_admissions")
    predictions = predict_surges(cases, hospital, "2020-12-01")
    result = predictions.toPandas()
    positives = result.surged.sum()
    negatives = (~result.surged).sum()
    assert (
        min(positives, negatives) >= 50 and result.surge_probability.between(0, 1).all()
    )
    rank_sum = result.surge_probability.rank()[result.surged].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) > 0.85

    perturbed = predict_surges(
        triple_values_from(cases, "daily_count", "2020-12-03"),
        triple_values_from(hospital, "value", "2020-12-03"),
        "2020-12-01",
    )
    before, after = (
        df.where("reported_date = '2020-12-02'").drop("surged")
        for df in (predictions, perturbed)
    )
    assert_same_rows(after, before)


def test_country_clusters_are_compact_and_deterministic(sample):
    profiles = build_age_profiles(sample("population_by_age"))
    clusters = cluster_countries(profiles)
    result = clusters.join(profiles, "country_code").toPandas()
    points = result[list(AGE_BANDS)].to_numpy()
    centroids = result.groupby("cluster_id")[list(AGE_BANDS)].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert result.distance.to_numpy() == pytest.approx(
        distances[result.index, result.cluster_id]
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.2 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(cluster_countries(profiles.repartition(3)), clusters)


@pytest.mark.parametrize("places", [[1], [1, 1, 2], [1] * 50 + [1.1, 1.2, 1.3, 90]])
def test_few_distinct_points_each_get_their_own_cluster(spark, places):
    schema = "country_code string, " + ", ".join(f"{band} double" for band in AGE_BANDS)
    profiles = make_df(
        spark, schema, [(str(n), *[float(x)] * 6) for n, x in enumerate(places)]
    )
    result = cluster_countries(profiles).collect()
    assert {row.cluster_id for row in result} == set(range(len(set(places))))
    assert [row.distance for row in result] == pytest.approx([0] * len(places))


def test_nowcast_beats_reported_counts(spark):
    scores = models.backtest_case_nowcast(spark, sample_dir("sf0.1")).toPandas()
    assert sorted(scores.age_days) == [1, 2, 3, 4, 5, 6, 7]
    baseline_error = (scores.final_total - scores.reported_total).abs().sum()
    assert (
        scores.final_total - scores.expected_total
    ).abs().sum() < 0.5 * baseline_error
    assert scores.median_error.sum() < scores.reported_error.sum()
    assert scores.band_coverage.between(0.85, 0.99).all()


def test_nowcast_ignores_updates_loaded_after_as_of_date(sample):
    cases = sample("cases_deaths")
    updates = sample("case_updates")
    as_of = date(2021, 3, 24)
    updates_as_of = updates.where("created_date < '2021-03-25'")
    assert_same_rows(
        nowcast(cases, updates_as_of, as_of), nowcast(cases, updates, as_of)
    )


@pytest.mark.parametrize("stray_day", ["2021-01-10", "2021-04-12"])
def test_nowcast_is_robust_to_outlier_row_from_another_source(spark, sample, stray_day):
    cases = sample("cases_deaths")
    updates = sample("case_updates")
    outlier = {"country": "Stray", "source": "s", "indicator": CASES, "date": stray_day}
    outlier |= {
        "daily_count": 5,
        "update_id": -1,
        "created_date": datetime.fromisoformat(stray_day),
    }
    before, after = (
        nowcast(cases, df).toPandas().set_index(["country", "source", "reported_date"])
        for df in (updates, updates.union(table(spark, "case_updates", [outlier])))
    )
    after = after.drop("Stray", errors="ignore")
    assert len(before) > 500 and set(before.index) == set(after.index)
    abs_diff = (after.expected_count - before.expected_count).abs()
    assert abs_diff.sum() < 0.001 * before.expected_count.sum()


def make_case_updates(spark, rows: list[tuple]):
    """Build case updates from (source, days after Monday 2021-03-01, load delay in days, count)."""
    return make_df(
        spark, "source string, day int, age int, daily_count int", rows
    ).select(
        monotonically_increasing_id().alias("update_id"),
        lit("A").alias("country"),
        lit("confirmed cases").alias("indicator"),
        "source",
        "daily_count",
        expr("string(date '2021-03-01' + day)").alias("date"),
        expr("date '2021-03-01' + day + age")
        .cast("timestamp_ntz")
        .alias("created_date"),
    )


def test_nowcast_corrects_for_consistent_delay_and_underreporting(spark):
    versions = [("prompt", 1, 100), ("late", 3, 50), ("late", 5, 100)]
    rows = [
        (source, day, delay, count)
        for day in range(40)
        for source, delay, count in versions
    ]
    updates = make_case_updates(spark, rows)
    result = nowcast(updates.limit(0), updates, as_of="2021-04-10").collect()
    assert len(result) == 14
    assert to_multiset(
        (row.source, row.mean_delay_days) for row in result if row.age_days == 1
    ) == to_multiset([("prompt", 1), ("late", 3)])
    assert [row.expected_count for row in result] == pytest.approx([100] * 14, rel=0.15)


def test_nowcast_uses_every_load_by_default(spark):
    rows = [(source, day, 1, 100) for day in range(30) for source in "abcd"] + [
        ("a", 29, 40, 777)
    ]
    updates = make_case_updates(spark, rows)
    last_day = nowcast(updates.limit(0), updates).where("reported_date = '2021-03-30'")
    assert to_multiset(
        last_day.select("source", "reported_count", "expected_count")
    ) == to_multiset(
        [("a", 777, 777), ("b", 100, 100), ("c", 100, 100), ("d", 100, 100)]
    )


def test_nowcast_distinguishes_overdue_from_not_due_reports(spark):
    days = range(42)
    rows = [("late", day, 3, 100) for day in days]
    rows += [("weekdays", day, 1, 100) for day in days if day % 7 < 5]
    extract = make_case_updates(
        spark, [(f"closed {n}", day, 0, 100) for day in range(-30, 0) for n in "123"]
    )
    result = nowcast(extract, make_case_updates(spark, rows), as_of="2021-04-12").where(
        "age_days = 1"
    )
    assert to_multiset(
        result.select("source", "standing", "median_count")
    ) == to_multiset([("late", "overdue", 100), ("weekdays", "not_due", 0)])


@pytest.mark.parametrize("name", models.__all__)
def test_models_handle_edge_case_and_empty_input(spark, awkward_dir, empty_dir, name):
    job = getattr(models, name)
    assert job(spark, empty_dir).collect() == []
    options = {"as_of": "2021-03-14"} if job is models.backtest_case_nowcast else {}
    result = job(spark, awkward_dir, **options).toPandas()
    estimates = result.drop(
        columns=["reported_count", "mean_delay_days"], errors="ignore"
    )
    assert (
        len(result) > 0
        and np.isfinite(estimates.select_dtypes("number").to_numpy(float)).all()
    )
