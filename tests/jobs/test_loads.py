"""Repeated, out-of-order and interrupted loads produce the same tables."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc

from caseload import schemas
from caseload.expected import build_expected_sql
from caseload.indicators import (
    CASES,
    HOSPITAL_ADMISSIONS,
    HOSPITAL_OCCUPANCY,
    ICU_ADMISSIONS,
)
from caseload.ledger import JobRun
from caseload.plans import incremental, rawzone
from caseload.plans.incremental.append import UpdateArchive
from caseload.plans.incremental.layout import (
    filter_date_range,
    write_partitioned_by_month,
)
from caseload.plans.incremental.restate import HospitalReportsTable
from caseload.plans.incremental.upsert import CaseReportsTable
from caseload.plans.incremental.weekly import WeeklyAdmissionsTable
from caseload.plans.processed.cases import overwrite_continent_partitions
from caseload.plans.rawzone.ingest import RawZone
from caseload.plans.rawzone.lookup import write_lookup
from caseload.sinks.partitioned import PartitionedTable
from caseload.sources.deliveries import Deliveries
from caseload.sources.tables import read_table
from tests.awkward import OLD_DAYS, make_calendar_rows
from tests.support import (
    Stop,
    assert_same_rows,
    to_multiset,
    list_data_files,
    get_executed_plan,
    query,
    inject_failure,
    table,
    write_tables,
)


def march(day: int) -> datetime:
    return datetime(2021, 3, day)


def case(day: str | None, count: int | None, **overrides) -> dict:
    return {
        "country": "A",
        "indicator": CASES,
        "date": day,
        "daily_count": count,
        **overrides,
    }


def get_rewritten_partitions(files_before: dict, path: str) -> list[str]:
    return sorted(
        name
        for name, files in list_data_files(path).items()
        if files_before.get(name) != files
    )


def test_upsert_ignores_order_and_replays_and_preserves_other_partitions(
    spark, tmp_path
):
    reports = CaseReportsTable(spark, str(tmp_path))
    extract = [
        case("2020-05-01", 1),
        case("2020-05-01", 2),
        case("2020-06-01", 9),
        case(None, 4),
    ]
    reports.load(table(spark, "cases_deaths", extract), loaded_at=march(20))
    files_before = list_data_files(tmp_path)

    newer = [case("2020-05-01", None, update_id=1, created_date=march(9))]
    older = [case("2020-05-01", 7, update_id=2, created_date=march(5))]
    for batch in (newer, older, newer + older):
        reports.merge(table(spark, "case_updates", batch))

    assert get_rewritten_partitions(files_before, tmp_path) == ["report_month=2020-05"]
    assert to_multiset(
        reports.read().drop("country", "indicator", "source")
    ) == to_multiset(
        [
            ("2020-05-01", None, 1, march(9)),
            ("2020-06-01", 9, None, march(20)),
            (None, 4, None, march(20)),
        ]
    )


def test_interrupted_upsert_resumes_without_repeating_initial_load(
    spark, awkward_dir, tmp_path, monkeypatch
):
    options = {"target": str(tmp_path), "borders": [march(3), march(20)]}
    inject_failure(monkeypatch, CaseReportsTable, "merge", call_no=2, after=True)
    with pytest.raises(Stop):
        incremental.upsert_case_reports(spark, awkward_dir, **options)
    inject_failure(monkeypatch, CaseReportsTable, "load")
    assert_same_rows(
        incremental.upsert_case_reports(spark, awkward_dir, **options),
        query(awkward_dir, build_expected_sql("upsert_case_reports")),
    )


def test_weekly_rates_are_restated_independently(spark, tmp_path):
    def make_rate_row(
        week: str, indicator: str, value: float | None, **overrides
    ) -> dict:
        return {
            "country": "A",
            "year_week": week,
            "indicator": indicator,
            "value": value,
            **overrides,
        }

    weekly = WeeklyAdmissionsTable(
        spark, str(tmp_path), table(spark, "dim_date", make_calendar_rows(OLD_DAYS))
    )
    extract = [
        make_rate_row("2020-W50", HOSPITAL_ADMISSIONS, 1.0),
        make_rate_row("2020-W50", ICU_ADMISSIONS, 2.0),
        make_rate_row("2021-W02", ICU_ADMISSIONS, 3.0),
    ]
    weekly.load(table(spark, "hospital_admissions", extract))
    files_before = list_data_files(tmp_path)
    newer = [
        make_rate_row(
            "2020-W50", ICU_ADMISSIONS, None, update_id=2, created_date=march(4)
        )
    ]
    older = [
        make_rate_row(
            "2020-W50", ICU_ADMISSIONS, 8.0, update_id=1, created_date=march(4)
        )
    ]
    for batch in (newer, older, newer):
        weekly.merge(table(spark, "hospital_updates", batch))

    assert get_rewritten_partitions(files_before, tmp_path) == ["week_month=2020-12"]
    assert to_multiset(
        weekly.read().drop("country", "source", "reported_year_week")
    ) == to_multiset(
        [("2020-12-07", 1.0, None, march(4)), ("2021-01-11", None, 3.0, None)]
    )


def test_restate_preserves_other_rows_in_partition(spark, tmp_path):
    def make_occupancy_row(day: date | None, value: float, **overrides) -> dict:
        return {
            "indicator": HOSPITAL_OCCUPANCY,
            "date": day,
            "value": value,
            **overrides,
        }

    may_1 = date(2020, 5, 1)
    may_2 = date(2020, 5, 2)
    june_1 = date(2020, 6, 1)
    reports = HospitalReportsTable(spark, str(tmp_path))
    extract = [
        make_occupancy_row(may_1, 1),
        make_occupancy_row(may_1, 1),
        make_occupancy_row(may_2, 2),
        make_occupancy_row(may_2, 2),
        make_occupancy_row(june_1, 3),
    ]
    reports.load(table(spark, "hospital_admissions", extract))
    files_before = list_data_files(tmp_path)
    metadata = {"update_id": 1, "created_date": march(1)}
    updates = table(
        spark,
        "hospital_updates",
        [
            make_occupancy_row(may_1, 5, **metadata),
            make_occupancy_row(None, 9, **metadata),
        ],
    )

    for removed_count in (2, 1):
        summary = reports.restate(updates).drop("indicator")
        assert to_multiset(summary) == to_multiset(
            [("2020-05", 3, removed_count, 1, 9.0), ("2020-06", 1, 0, 0, 3.0)]
        )
    assert get_rewritten_partitions(files_before, tmp_path) == ["report_month=2020-05"]


@pytest.mark.parametrize(
    ("owner", "method"), [(PartitionedTable, "write_partition"), (JobRun, "close")]
)
def test_failure_before_watermark_commit_creates_no_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, owner, method
):
    updates = read_table(spark, awkward_dir, "hospital_updates")
    archive = UpdateArchive(spark, str(tmp_path), schemas.HOSPITAL_UPDATES)
    archive.append_new(updates.where("created_date < '2021-03-04'"))
    inject_failure(monkeypatch, owner, method)
    with pytest.raises(Stop):
        archive.append_new(updates.where("created_date < '2021-03-25'"))
    archive.append_new(updates)
    archive.append_new(updates)

    assert_same_rows(archive.table.read().select(updates.columns), updates.distinct())
    assert all(
        name.startswith("created_day=") for name in list_data_files(archive.table.path)
    )
    last_run = archive.log.read().orderBy(desc("run_no")).first()
    assert (last_run.run_no, last_run.appended_rows, last_run.table_rows) == (
        3,
        0,
        1200,
    )


def simulate_partial_commit(table_dir: Path, run_partition: str) -> None:
    """Simulate an interrupted commit that left one of a run's partitions uncommitted."""
    first, *others = sorted(table_dir.glob(f"*/{run_partition}"))
    assert others
    first.rename(table_dir / "_uncommitted")


@pytest.mark.parametrize("moment", ["between runs", "in mid-commit", "before the mark"])
def test_restarted_append_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, monkeypatch, moment
):
    if moment == "between runs":
        inject_failure(monkeypatch, JobRun, "close", after=True)
    else:
        inject_failure(
            monkeypatch, PartitionedTable, "overwrite_partitions", call_no=2, after=True
        )
    with pytest.raises(Stop):
        incremental.append_since_last_load(spark, awkward_dir, target=str(tmp_path))
    if moment == "in mid-commit":
        simulate_partial_commit(tmp_path / "table", "run_no=2")

    for _ in range(2):
        log = incremental.append_since_last_load(
            spark, awkward_dir, target=str(tmp_path)
        )
        assert_same_rows(
            log, query(awkward_dir, build_expected_sql("append_since_last_load"))
        )
    updates = read_table(spark, awkward_dir, "hospital_updates").distinct()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table").select(updates.columns), updates
    )


@pytest.mark.parametrize("moment", ["between runs", "in mid-commit", "before closing"])
def test_restarted_ingest_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, monkeypatch, moment
):
    if moment == "between runs":
        inject_failure(monkeypatch, JobRun, "close", after=True)
    else:
        inject_failure(monkeypatch, JobRun, "close", call_no=2)
    with pytest.raises(Stop):
        rawzone.ingest_raw_zone(spark, awkward_dir, target=str(tmp_path))
    if moment == "in mid-commit":
        simulate_partial_commit(tmp_path / "lines", "load_run=2")

    for _ in range(2):
        ingested = rawzone.ingest_raw_zone(spark, awkward_dir, target=str(tmp_path))
        assert_same_rows(
            ingested, query(awkward_dir, build_expected_sql("ingest_raw_zone"))
        )


@pytest.mark.parametrize("method", ["rewrite", "_publish"])
def test_resumed_rollback_fully_reverts_faulty_loads(
    spark, awkward_dir, tmp_path, monkeypatch, method
):
    options = {"start": march(15), "end": march(29), "target": str(tmp_path / "ours")}
    merged = incremental.upsert_case_reports(
        spark, awkward_dir, target=options["target"]
    )
    faulty_predicate = "created_date >= '2021-03-15' AND created_date < '2021-03-29'"
    withdrawn = to_multiset(
        merged.where(faulty_predicate).select("update_id", "daily_count")
    )
    inject_failure(monkeypatch, PartitionedTable, method)
    with pytest.raises(Stop):
        incremental.roll_back_case_loads(spark, awkward_dir, **options)
    changes = incremental.roll_back_case_loads(spark, awkward_dir, **options).collect()
    assert (
        to_multiset((row.withdrawn_update_id, row.withdrawn_count) for row in changes)
        == withdrawn
    )
    assert {row.action for row in changes} == {
        "earlier_update",
        "initial_row",
        "deleted",
    }

    actual, expected = (
        CaseReportsTable(spark, f"{tmp_path}/{name}/table")
        for name in ("ours", "never")
    )
    files_before = list_data_files(actual.table.path)
    assert to_multiset(
        incremental.roll_back_case_loads(spark, awkward_dir, **options)
    ) == to_multiset(changes)
    assert list_data_files(actual.table.path) == files_before

    updates = read_table(spark, awkward_dir, "case_updates")
    actual.merge(updates)
    expected.load(read_table(spark, awkward_dir, "cases_deaths"), march(1))
    expected.merge(updates.where(f"NOT ({faulty_predicate})"))
    assert_same_rows(actual.read(), expected.read())


def test_rollback_can_empty_a_partition_and_preserves_others(spark, tmp_path):
    updates = [case("2020-07-01", 5, update_id=1, created_date=march(22))]
    data_dir = write_tables(
        tmp_path, cases_deaths=[case("2020-05-01", 1)], case_updates=updates
    )
    incremental.upsert_case_reports(spark, data_dir, target=f"{tmp_path}/t")
    files_before = list_data_files(tmp_path / "t/table")
    changes = incremental.roll_back_case_loads(spark, data_dir, target=f"{tmp_path}/t")
    assert changes.collect() == [
        ("A", CASES, "2020-07-01", None, "deleted", 1, 5, None, None)
    ]
    assert list_data_files(tmp_path / "t/table") == {
        **files_before,
        "report_month=2020-07": [],
    }


def test_rollback_preserves_files_without_withdrawn_rows(spark, tmp_path):
    extract = [case("2020-05-01", 1, country=None), case("2020-05-02", 4)] * 2
    updates = [
        case("2020-05-01", 5, country=None, update_id=1, created_date=march(22))
    ] * 2
    data_dir = write_tables(tmp_path, cases_deaths=extract, case_updates=updates)
    incremental.upsert_case_reports(spark, data_dir, target=f"{tmp_path}/t")
    reports = CaseReportsTable(spark, f"{tmp_path}/t/table")
    (unaffected_file,) = (
        reports.read().where("update_id IS NULL").select("_metadata.file_name").first()
    )
    incremental.roll_back_case_loads(spark, data_dir, target=f"{tmp_path}/t")
    assert (
        unaffected_file in list_data_files(reports.table.path)["report_month=2020-05"]
    )
    assert to_multiset(reports.read().select("country", "daily_count")) == to_multiset(
        [(None, 2), ("A", 8)]
    )


def test_rollback_handles_edge_cases_and_rerun_after_later_load(
    spark, tmp_path, settings
):
    # The threshold fits one hash, so the two records without a valid date cannot be broadcast.
    settings({"spark.sql.autoBroadcastJoinThreshold": "8"})
    extract = [
        case("2020-05-01", 1, country=None),
        case("2020-05-02", 4),
        case(None, 3),
    ] * 2
    updates = [
        case("2020-05-01", 5, country=None, update_id=1, created_date=march(22)),
        case(None, None, update_id=2, created_date=march(2)),
        case(None, 6, update_id=3, created_date=march(23)),
        case("", 7, update_id=4, created_date=march(24)),
    ]
    data_dir = write_tables(tmp_path, cases_deaths=extract, case_updates=updates * 2)

    def run_rollback():
        changes = incremental.roll_back_case_loads(
            spark, data_dir, target=f"{tmp_path}/t"
        )
        return to_multiset(
            changes.select("withdrawn_update_id", "action", "update_id", "daily_count")
        )

    undated_changes = [(3, "earlier_update", 2, None), (4, "deleted", None, None)]
    assert run_rollback() == to_multiset(
        [(1, "initial_row", None, 2), *undated_changes]
    )
    later_updates = [
        case("2020-05-01", 9, country=None, update_id=5, created_date=march(30))
    ]
    CaseReportsTable(spark, f"{tmp_path}/t/table").merge(
        table(spark, "case_updates", later_updates)
    )
    assert run_rollback() == to_multiset(
        [(1, "earlier_update", 5, 9), *undated_changes]
    )


def test_interrupted_ingest_resumes_with_its_original_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    deliveries = Deliveries.read(spark, awkward_dir)
    raw_zone = RawZone(spark, str(tmp_path))
    inject_failure(monkeypatch, JobRun, "close")
    with pytest.raises(Stop):
        raw_zone.land(deliveries.where(col("created_date") < "2021-04-01"))

    assert [raw_zone.land(deliveries) for _ in range(2)] == [1, 2]
    files_before = list_data_files(raw_zone.lines.path)
    raw_zone.land(deliveries)
    assert list_data_files(raw_zone.lines.path) == files_before
    assert_same_rows(
        raw_zone.lines.read(), query(awkward_dir, build_expected_sql("ingest_raw_zone"))
    )


def test_rerun_overwrites_only_requested_continents(spark, tmp_path):
    def overwrite(continents: list[str], counts: dict[str, int]):
        cases = [
            case("d", n, continent=name, country_code="C") for name, n in counts.items()
        ]
        stored = overwrite_continent_partitions(
            table(spark, "cases_deaths", cases), str(tmp_path), continents
        )
        return dict(stored.select("continent", "cases_count").collect())

    overwrite(["Asia", "Europe", "Oceania"], {"Asia": 1, "Europe": 2, "Oceania": 3})
    assert overwrite(["Asia", "Oceania"], {"Asia": 10, "Europe": 20}) == {
        "Asia": 10,
        "Europe": 2,
    }


def test_month_partitions_keep_all_rows_and_are_pruned_by_date_range(
    spark, awkward_dir, tmp_path
):
    cases = read_table(spark, awkward_dir, "cases_deaths")
    stored = write_partitioned_by_month(cases, str(tmp_path))
    assert_same_rows(stored.drop("report_month"), cases)
    # Corrupt these files so that any attempt to read them fails.
    for month in ("unknown", "2021-01"):
        for file in (tmp_path / f"report_month={month}").glob("*.parquet"):
            file.write_text("not Parquet")
    filtered = filter_date_range(stored, "2020-10-20", date(2020, 12, 2))
    assert "PartitionFilters: [isnotnull(report_month" in get_executed_plan(filtered)
    assert {row.date for row in filtered.collect()} == {
        "2020-10-25",
        "2020-12-01",
        "2020-12-02",
    }


def test_lookup_can_be_refreshed_in_place(spark, awkward_dir, tmp_path):
    initial = rawzone.refresh_country_lookup(spark, awkward_dir, target=str(tmp_path))
    expected = initial.toArrow()
    deliveries = Deliveries.read(spark, awkward_dir)
    refreshed = write_lookup(initial, deliveries, str(tmp_path))
    old_files_only = deliveries.where(col("created_date") < "2021-03-10")
    assert_same_rows(write_lookup(refreshed, old_files_only, str(tmp_path)), expected)


def test_every_validated_line_is_written_to_exactly_one_table(
    spark, awkward_dir, tmp_path
):
    quarantined = rawzone.quarantine_bad_lines(spark, awkward_dir, target=str(tmp_path))
    accepted = spark.read.parquet(f"{tmp_path}/verdict=accepted")
    datasets = ("cases_deaths", "hospital_admissions", "testing", "country_lookup")
    lines = Deliveries.read(spark, awkward_dir).of(*datasets).data_lines()
    assert_same_rows(accepted.union(quarantined).select(lines.columns), lines)


def test_export_quarantines_invalid_lines(spark, awkward_dir, tmp_path):
    rawzone.export_cases_files(spark, awkward_dir, target=str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    expected = query(
        awkward_dir,
        f"SELECT file_id FROM ({build_expected_sql('typed_case_lines')}) WHERE continent = 'Europe'"
        " AND country_code IS NOT NULL AND (day IS NULL OR daily_count IS NULL)",
    )
    assert_same_rows(rejected.select("file_id"), expected)
    lines = read_table(spark, awkward_dir, "raw_lines")
    assert rejected.join(lines, lines.columns, "anti").isEmpty()
