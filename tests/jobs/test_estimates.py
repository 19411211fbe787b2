"""Test jobs with no SQL equivalent using brute-force results, error bounds or exact round trips."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, when

from caseload.expected import build_expected_sql
from caseload.plans import audits, epidemiology, rawzone
from caseload.plans.audits.sketches import (
    find_frequent_values,
    estimate_distinct_reporters,
    build_reporter_sketches,
)
from caseload.sources.extracts import EXTRACTS
from tests.property.test_laws import edit_distance
from tests.support import to_multiset, query, sample_dir, write_tables


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.01")


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in query(data_dir, sql).to_pylist()]


def test_fuzzy_name_matching_matches_brute_force(spark, data_dir):
    lookup_names = {
        name for name, in query_rows(data_dir, "SELECT country FROM country_lookup")
    } - {None}
    reported_names = {
        name for _, name in query_rows(data_dir, build_expected_sql("report_countries"))
    } - {None}
    expected = []
    for name in reported_names - lookup_names:
        distances = (
            (edit_distance(name.strip().lower(), k.strip().lower()), k)
            for k in lookup_names
        )
        candidates = sorted(pair for pair in distances if pair[0] <= 1)
        distance, match = candidates[0] if candidates else (None, None)
        expected.append((name, match, distance, len(candidates)))
    assert to_multiset(audits.match_country_names(spark, data_dir)) == to_multiset(
        expected
    )


def reference_deconvolution(cases_by_day: dict[int, int]) -> dict[int, float]:
    report_days = range(min(cases_by_day), max(cases_by_day) + 1)
    infections = dict.fromkeys(range(report_days[0] - 9, report_days[-1] - 2), 1.0)
    for _ in range(10):
        ratios = {}
        for day in report_days:
            predicted = sum(infections[day - delay] for delay in range(3, 10)) / 7
            ratios[day] = (
                max(cases_by_day.get(day, 0), 0) / predicted if predicted else 0
            )
        for day in infections:
            window_ratios = [
                ratios[day + delay] for delay in range(3, 10) if day + delay in ratios
            ]
            infections[day] *= sum(window_ratios) / len(window_ratios)
    return infections


def test_backprojection_matches_reference_implementation(spark, awkward_dir):
    cases_by_country = defaultdict(dict)
    for country, day, cases in query_rows(
        awkward_dir, build_expected_sql("daily_cases")
    ):
        cases_by_country[country][day.toordinal()] = cases
    expected = {
        (country, day): infections
        for country, series in cases_by_country.items()
        for day, infections in reference_deconvolution(series).items()
    }
    actual = epidemiology.backproject_infections(spark, awkward_dir).collect()
    assert len(actual) == len(expected)
    assert {(c, day.toordinal()): x for c, day, x in actual} == pytest.approx(
        expected, rel=1e-9
    )


def test_backprojection_of_a_single_day(spark, tmp_path):
    report = {"country": "A", "country_code": "A", "indicator": "confirmed cases"}
    cases = [{**report, "date": "2020-05-10", "daily_count": 70}]
    infections_df = epidemiology.backproject_infections(
        spark, write_tables(tmp_path, cases_deaths=cases)
    )
    rows = infections_df.orderBy("infection_date").collect()
    assert [row.infections for row in rows] == pytest.approx([70] * 7)
    assert str(rows[0].infection_date + timedelta(days=9)) == "2020-05-10"


def test_approx_quantiles_are_within_rank_error_bounds(spark, data_dir):
    groups = query_rows(
        data_dir,
        f"SELECT indicator, date[:7], list(daily_count) FROM ({build_expected_sql('dated_case_reports')})"
        " WHERE indicator IN ('confirmed cases', 'deaths') AND country_code IS NOT NULL"
        " AND daily_count IS NOT NULL AND day IS NOT NULL GROUP BY ALL",
    )
    counts = {
        (indicator, month): np.array(values) for indicator, month, values in groups
    }
    actual = audits.approx_daily_count_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.row_count for row in actual} == {
        k: len(v) for k, v in counts.items()
    }
    for row in actual:
        values = counts[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1


def test_distinct_reporter_count_is_exact_at_low_cardinality(spark, data_dir):
    expected = query_rows(
        data_dir,
        "SELECT continent, coalesce(month, 'all'), count(*), count(DISTINCT (country, source))"
        f" FROM (SELECT *, date[:7] AS month FROM ({build_expected_sql('dated_case_reports')}))"
        " WHERE country IS NOT NULL AND source IS NOT NULL AND day IS NOT NULL"
        " GROUP BY continent, ROLLUP (month)",
    )
    assert to_multiset(
        audits.approx_distinct_reporters(spark, data_dir)
    ) == to_multiset(expected)


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    cases_df = spark.range(0, 200_000, 1, 1).select(
        lit("Europe").alias("continent"),
        (col("id") % 1000).cast("string").alias("country"),
        floor(col("id") / 1000).cast("string").alias("source"),
        when(col("id") < 150_000, "2020-03-02").otherwise("2020-04-02").alias("date"),
    )

    def estimate_by_month(df) -> dict:
        estimates_df = estimate_distinct_reporters(build_reporter_sketches(df))
        return dict(estimates_df.select("report_month", "reporter_estimate").collect())

    baseline = estimate_by_month(cases_df)
    assert baseline == pytest.approx(
        {"2020-03": 150_000, "2020-04": 50_000, "all": 200_000}, rel=0.05
    )
    assert estimate_by_month(cases_df.union(cases_df).repartition(7)) == baseline


def assert_heavy_hitters(estimates: dict, exact_counts: Counter) -> None:
    total = sum(exact_counts.values())
    assert {
        v for v, n in exact_counts.items() if v is not None and n >= 0.01 * total
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert value is not None and exact_counts[value] >= 0.005 * total
        assert abs(estimate - exact_counts[value]) <= 0.005 * total


def test_dominant_reporters(spark, data_dir):
    actual = audits.approx_dominant_reporters(spark, data_dir).collect()
    for column in ("country", "source"):
        exact_counts = Counter(
            value
            for value, in query_rows(data_dir, f"SELECT {column} FROM cases_deaths")
        )
        assert_heavy_hitters(
            {row[1]: row[2] for row in actual if row.column_name == column},
            exact_counts,
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_col = when(col("id") % 100 == 0, "just enough").when(
        col("id") % 210 == 1, "too few"
    )
    value_col = value_col.otherwise(col("id").cast("string"))
    df = spark.range(0, 300_000, 1, 5).select(value_col.alias("v"))
    estimates = {
        row.column_value: row.row_estimate
        for row in find_frequent_values(df, ["v"]).collect()
    }
    assert_heavy_hitters(estimates, Counter(df.toArrow()["v"].to_pylist()))


@pytest.mark.parametrize(
    "job",
    [
        audits.approx_daily_count_quantiles,
        audits.approx_distinct_reporters,
        audits.approx_dominant_reporters,
        audits.match_country_names,
        epidemiology.backproject_infections,
        rawzone.land_extracts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_landed_extracts_round_trip(spark, awkward_dir, tmp_path):
    report = rawzone.land_extracts(spark, awkward_dir, root=str(tmp_path)).collect()
    assert {row.dataset for row in report} == set(EXTRACTS)
    for row in report:
        files = list((tmp_path / "raw" / row.dataset).glob("part-*"))
        assert row.intact
        assert row.file_count == len(files)
        assert row.size_bytes == sum(file.stat().st_size for file in files)
        assert [(row.row_count,)] == query_rows(
            awkward_dir, f"SELECT count(*) FROM {row.dataset}"
        )


def test_landing_detects_round_trip_mismatch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        testing=[{"country": "broken\nname"}],
        dataset_definitions=[("testing", "raw", "t", ",", '"', "\\", [], [])],
    )
    assert not rawzone.land_extracts(spark, data_dir).first().intact


def test_year_column_with_flagged_value_is_inferred_as_string(spark, tmp_path):
    rows = [
        {"indic_de_geo_time": "PC_Y0_14,AT", "y2018": "14.4 ", "y2019": "14.5 "},
        {"indic_de_geo_time": "PC_Y0_14,BE", "y2018": "17.0 ", "y2019": "16.9 p"},
    ]
    data_dir = write_tables(tmp_path, population_by_age=rows)
    report_df = rawzone.describe_population_extract(spark, data_dir)
    column_types = dict(report_df.select("column_name", "data_type").collect())
    assert (len(column_types), column_types["2018 "], column_types["2019 "]) == (
        13,
        "double",
        "string",
    )
