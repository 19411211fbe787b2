"""Check the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from caseload.jobs import JOBS
from caseload.operators import spelling
from caseload.plans import audits, epidemiology, reports
from tests.support import make_df, get_executed_plan, sample_dir

# These jobs trigger no Spark actions, so all of their work appears in the plan.
LAZY_JOBS = [
    *epidemiology.__all__,
    *(
        name
        for name in reports.__all__
        if not name.endswith(("_report", "_model", "_tables"))
    ),
    *(
        name
        for name in audits.__all__
        if name.startswith(("audit_", "reconcile_", "spot_"))
    ),
    "case_change_feed",
    "cases_as_of",
    "detect_count_spikes",
    "find_reporting_gaps",
    "reporting_delay",
    "track_source_populations",
]


@pytest.fixture
def plan(spark, awkward_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_executed_plan(JOBS[name](spark, awkward_dir))


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_join_single_partition_or_row_wise_python_udf(plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan(name)
    )


@pytest.mark.parametrize("name", sorted(set(LAZY_JOBS) - {"audit_unmatched_countries"}))
def test_no_broadcast_when_auto_broadcast_is_disabled(plan, settings, name):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in plan(name)


@pytest.mark.parametrize("name", epidemiology.__all__)
def test_time_series_shuffle_once_to_aggregate_and_once_to_sort(plan, name):
    joins_populations = name in ("rolling_incidence", "high_incidence_episodes")
    assert plan(name).count("Exchange hashpartitioning") <= 2 + joins_populations


@pytest.mark.parametrize("name", ["case_change_feed", "cases_as_of"])
def test_records_without_updates_are_filtered_before_shuffle(spark, name):
    assert "_set_bits" in get_executed_plan(JOBS[name](spark, sample_dir("sf0.01")))


def test_spot_check_pushes_down_filters_and_prunes_columns(plan):
    scan = re.search(
        r"PushedFilters: \[(.*?)\], ReadSchema: (.*)", plan("spot_check_country_day")
    )
    assert (
        "EqualTo(country_code,GBR)" in scan[1] and "EqualTo(date,2020-10-25)" in scan[1]
    )
    assert "rate_14_day" not in scan[2]


def test_url_column_is_pruned_from_reports(plan):
    assert "url" not in plan("peak_hospital_load")


def test_top_n_limits_are_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan("top_countries_by_week"))
    assert "TakeOrderedAndProject(limit=1000" in plan("preview_hospital_reports")


def test_each_line_is_split_only_once(plan):
    assert plan("parse_hospital_files").count("regexp_extract_all") == 1


def test_file_layout_join_does_not_shuffle_line_text(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    unpivot_plan = get_executed_plan(
        JOBS["unpivot_population_files"](spark, sample_dir("sf0.01"))
    )
    assert "Exchange hashpartitioning" not in unpivot_plan


def test_spelling_variant_bytes_grow_linearly_with_name_length(spark):
    def measure_variant_bytes(length: int) -> int:
        names = spelling.assign_text_ids(
            make_df(spark, "name string", [("ab" * (length // 2),)])
        )
        return spelling.generate_deletion_variants(names, -1, -2).toArrow().nbytes

    assert measure_variant_bytes(4000) < 10.1 * measure_variant_bytes(400)
