"""Test shuffle volume, writes and task sizes when tables exceed the configured size thresholds."""

import re
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import input_file_name, spark_partition_id, udf

from caseload import schemas
from caseload.expected import build_expected_sql
from caseload.indicators import CASES, HOSPITAL_OCCUPANCY
from caseload.jobs import JOBS
from caseload.operators.sizes import estimate_num_partitions
from caseload.plans.incremental.upsert import (
    DEFAULT_LOAD_TIME,
    CaseReportsTable,
    build_initial_load,
)
from caseload.plans.processed.cases import cases_with_codes
from caseload.plans.processed.cleaning import clean_reports
from caseload.plans.processed.delivered import MergedReports, _repartition_by_reporter
from caseload.session import with_defaults
from caseload.sinks.partitioned import PartitionedTable
from caseload.sources import extracts
from caseload.sources.deliveries import Deliveries
from caseload.sources.tables import read_table
from caseload.storage import materialize
from tests.support import (
    Stop,
    assert_same_rows,
    get_executed_plan,
    query,
    inject_failure,
    table,
    write_tables,
)

COUNTRY_DAYS = [
    (f"Land {country_id}", date(2020, month, day))
    for country_id, month, day in product(range(200), range(3, 7), range(1, 26))
]


@pytest.fixture(scope="module")
def grown_dir(tmp_path_factory) -> str:
    """Write four months of synthetic reports, with about 25 restated values per month."""
    common_fields = {
        "country_code": "LND",
        "continent": "Europe",
        "population": "1000",
        "source": "Office",
    }
    cases = [
        {
            "country": name,
            "indicator": CASES,
            "date": str(day),
            "daily_count": day.day - 3,
            **common_fields,
        }
        | {"rate_14_day": "1.5"}
        for name, day in COUNTRY_DAYS
    ]
    hospital_reports = [
        {"country": name, "indicator": HOSPITAL_OCCUPANCY, "date": day, "value": 2.0}
        for name, day in COUNTRY_DAYS
    ]
    update_fields = {
        "created_date": datetime(2021, 3, 23),
        "daily_count": 77,
        "value": 77.0,
    }
    case_updates, hospital_updates = (
        [
            {**row, **update_fields, "update_id": update_id}
            for update_id, row in enumerate(rows[::199])
        ]
        for rows in (cases, hospital_reports)
    )
    column_names = schemas.CASES_DEATHS.names
    column_types = [field.dataType.simpleString() for field in schemas.CASES_DEATHS]
    lines = [
        column_names,
        *([str(row[name]) for name in column_names] for row in case_updates),
    ]
    return write_tables(
        tmp_path_factory.mktemp("grown"),
        cases_deaths=cases,
        hospital_admissions=hospital_reports,
        case_updates=case_updates,
        hospital_updates=hospital_updates,
        dataset_definitions=[
            ("cases_deaths", "raw", "cases", ",", '"', "\\", column_names, column_types)
        ],
        raw_files=[
            {
                "file_id": 1,
                "dataset": "cases_deaths",
                "file_path": "a.csv",
                **update_fields,
            }
        ],
        raw_lines=[
            {"file_id": 1, "line_no": line_no, "line_text": ",".join(fields)}
            for line_no, fields in enumerate(lines, 1)
        ],
    )


@pytest.fixture
def run(spark, grown_dir):
    """Return a function that runs a job and checks its output against the reference SQL."""

    def run_and_verify(name: str) -> DataFrame:
        result_df = JOBS[name](spark, grown_dir)
        assert_same_rows(result_df, query(grown_dir, build_expected_sql(name)))
        return result_df

    return run_and_verify


def add_pre_write_hook(monkeypatch, hook) -> None:
    original_write = DataFrameWriter.parquet

    def write_with_hook(writer, *args, **options):
        hook(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_hook)


@pytest.fixture
def shuffled(spark, settings, monkeypatch) -> list[float]:
    """Record each write's shuffle row counts, with broadcasts limited to two months of changes."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "500"})
    row_counts = []

    def record_shuffle_counts(rows: DataFrame) -> None:
        rows.toArrow()
        plan = spark._jvm.PythonSQLUtils.explainString(
            rows._jdf.queryExecution(), "formatted"
        )
        row_counts.extend(
            map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan))
        )

    add_pre_write_hook(monkeypatch, record_shuffle_counts)
    return row_counts


def with_read_counter(rows: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing `read_counter` each time a job reads one."""

    def increment_counter() -> bool:
        read_counter.add(1)
        return True

    return rows.where(udf(increment_counter, "boolean").asNondeterministic()())


@pytest.fixture
def stored_reads(spark, monkeypatch) -> Accumulator:
    """Count the rows read from the published partitions of any table."""
    original_scan = PartitionedTable._scan
    read_counter = spark.sparkContext.accumulator(0)

    def scan_with_counter(partitioned_table, paths):
        df = original_scan(partitioned_table, paths)
        return (
            df
            if "/_redo/" in partitioned_table.path
            else with_read_counter(df, read_counter)
        )

    monkeypatch.setattr(PartitionedTable, "_scan", scan_with_counter)
    return read_counter


def test_default_config_persists_until_last_context_exits(spark):
    first, second = (
        with_defaults(spark, {"spark.caseload.example": "1"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.caseload.example") == "1"
    assert spark.conf.get("spark.caseload.example", None) is None


def test_replay_sets_max_concurrent_writers_during_write(spark, grown_dir, monkeypatch):
    def check_config_and_abort(_df: DataFrame) -> None:
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) == "32"
        raise Stop

    add_pre_write_hook(monkeypatch, check_config_and_abort)
    with pytest.raises(Stop):
        JOBS["stream_daily_load_counts"](spark, grown_dir)


def test_deliveries_shuffle_only_affected_reports(run, shuffled):
    run("process_delivered_files")
    # Case and hospital reports each need an aggregation and a lookup join, and hospital reports
    # also need a sort. The merge adds no large shuffle.
    assert 0 < sum(count > len(COUNTRY_DAYS) / 10 for count in shuffled) <= 5


@pytest.mark.parametrize("broadcast_limit", ["500", "10m"])
def test_delivery_reads_stored_reports_once(
    spark, grown_dir, tmp_path, settings, stored_reads, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    tables = {name: read_table(spark, grown_dir, name) for name in schemas.TABLES}
    reports = MergedReports(spark, str(tmp_path), tables["dataset_definitions"])
    reports.take(Deliveries.read(spark, grown_dir), tables)
    assert len(COUNTRY_DAYS) <= stored_reads.value < 1.1 * len(COUNTRY_DAYS)


def test_restatements_shuffle_only_affected_reports(run, shuffled):
    run("restate_hospital_partitions")
    assert 0 < sum(shuffled) < len(COUNTRY_DAYS) / 10


def test_initial_load_and_upsert_shuffle_extract_once(run, shuffled):
    run("upsert_case_reports")
    assert len(COUNTRY_DAYS) <= sum(shuffled) < 1.1 * len(COUNTRY_DAYS)


def test_rollback_does_not_reshuffle_extract_or_table(run, shuffled, tmp_path):
    run("roll_back_case_loads").write.parquet(str(tmp_path / "effects"))
    assert [count for count in shuffled if count > len(COUNTRY_DAYS) / 50] == [
        len(COUNTRY_DAYS)
    ]


def test_rollback_scans_extract_once_and_does_not_reread_output(
    spark, grown_dir, tmp_path, settings, stored_reads, monkeypatch
):
    # The broadcast threshold fits 25 hashes: March's updates exceed it and April's do not.
    settings({"spark.sql.autoBroadcastJoinThreshold": "200"})
    cases = query(grown_dir, "FROM cases_deaths WHERE date < '2020-05'").to_pylist()
    update_fields = {"created_date": datetime(2021, 3, 23), "daily_count": 77}
    restated = cases[:30] + cases[50:60]
    updates = [
        {**row, **update_fields, "update_id": update_id}
        for update_id, row in enumerate(restated)
    ]
    data_dir = write_tables(tmp_path, cases_deaths=cases, case_updates=updates)
    JOBS["upsert_case_reports"](spark, data_dir, target=f"{tmp_path}/t")

    scanned_files, stored_reads.value = [], 0
    add_pre_write_hook(
        monkeypatch, lambda rows: scanned_files.extend(rows.inputFiles())
    )
    rollback_df = JOBS["roll_back_case_loads"](spark, data_dir, target=f"{tmp_path}/t")
    assert_same_rows(
        rollback_df, query(data_dir, build_expected_sql("roll_back_case_loads"))
    )
    assert sum(file.endswith("cases_deaths.parquet") for file in scanned_files) == 1
    # One scan finds the rows to roll back, and one rewrites their files: March and five April rows.
    assert stored_reads.value == len(cases) + len(cases) // 2 + 5


@pytest.fixture
def small_tasks(settings) -> None:
    settings({"spark.caseload.taskRows": "500"})


def assert_bounded_tasks(rows: DataFrame) -> None:
    partition_sizes = [
        size for _, size in rows.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(COUNTRY_DAYS) and max(partition_sizes) <= 1500
    assert not re.search(r"Exchange .*\n.*partial_(sum|count)", get_executed_plan(rows))


def test_load_reads_extract_twice_and_limits_months_per_task(
    spark, grown_dir, tmp_path, small_tasks, monkeypatch
):
    reports = CaseReportsTable(spark, str(tmp_path))
    read_counter = spark.sparkContext.accumulator(0)
    cases_df = read_table(spark, grown_dir, "cases_deaths")
    reports.load(with_read_counter(cases_df, read_counter), DEFAULT_LOAD_TIME)
    assert read_counter.value == 2 * len(COUNTRY_DAYS)
    # One file per task, plus one for each of the three month boundaries.
    assert len(reports.read().inputFiles()) <= estimate_num_partitions(cases_df) + 3

    add_pre_write_hook(monkeypatch, assert_bounded_tasks)
    reports.load(cases_df, DEFAULT_LOAD_TIME)


def test_load_splits_hot_key_and_aggregates_malformed_rows(
    spark, tmp_path, small_tasks, settings
):
    settings({"spark.caseload.hotKeyRows": "100"})
    # A series with null keys and synthetic invalid dates, which all fall in one partition.
    invalid_rows = [{"date": f"day {i}", "daily_count": i or None} for i in range(3000)]
    cases_df = table(
        spark, "cases_deaths", [*invalid_rows, {}, {"date": "2020-05-01"}] * 2
    )
    reports = CaseReportsTable(spark, str(tmp_path))
    reports.load(cases_df, DEFAULT_LOAD_TIME)
    assert_same_rows(
        reports.read(),
        build_initial_load(cases_df, DEFAULT_LOAD_TIME).drop("report_month"),
    )
    assert (
        reports.read().groupBy(input_file_name()).count().where("count > 500").isEmpty()
    )


def test_processing_sizes_partitions_without_count_action(
    spark, grown_dir, small_tasks, monkeypatch
):
    table_names = ("cases_deaths", "country_lookup", "hospital_admissions")
    cases_df, lookup_df, hospital_df = (
        read_table(spark, grown_dir, name) for name in table_names
    )
    num_partitions = estimate_num_partitions(cases_df)
    inject_failure(monkeypatch, type(cases_df), "count")
    for df in (
        cases_with_codes(cases_df, lookup_df),
        _repartition_by_reporter(hospital_df),
    ):
        assert f", {num_partitions}), REPARTITION_BY_NUM" in get_executed_plan(df)


@pytest.mark.parametrize("copies", [0, 2])
def test_partition_sizing_handles_empty_input_null_keys_and_duplicates(spark, copies):
    hospital_df = table(
        spark, "hospital_admissions", [{}, {"country": "", "value": 1.0}] * copies
    )
    assert_same_rows(_repartition_by_reporter(materialize(hospital_df)), hospital_df)

    null_country_row = {
        "continent": "Europe",
        "country_code": "LND",
        "indicator": CASES,
        "daily_count": 3,
    }
    cases_df = table(spark, "cases_deaths", [{}, null_country_row] * copies)
    enriched_df = cases_with_codes(
        cases_df, table(spark, "country_lookup", [{}] * copies)
    )
    assert enriched_df.select("country", "cases_count").collect() == (
        [(None, 6)] if copies else []
    )


def test_duplicates_are_counted_in_bounded_partitions(spark, grown_dir, small_tasks):
    tables = (
        read_table(spark, grown_dir, name)
        for name in ("cases_deaths", "country_lookup")
    )
    assert_bounded_tasks(clean_reports(*tables))


def test_14_day_sums_use_bounded_partitions(run, small_tasks):
    assert_bounded_tasks(run("verify_rate_14_day"))


@pytest.fixture
def files_read(monkeypatch) -> dict[str, list[int]]:
    """Record the input file sizes, in bytes, for each extract that is read."""
    original_read = extracts.Extract.read
    file_sizes = {}

    def read_and_record_sizes(extract, spark, path):
        file_sizes[extract.name] = [
            file.stat().st_size for file in Path(path).glob("part-*")
        ]
        return original_read(extract, spark, path)

    monkeypatch.setattr(extracts.Extract, "read", read_and_record_sizes)
    return file_sizes


def test_extracts_are_staged_as_compressed_files(run, files_read):
    run("refresh_processed_database")
    for name in ("cases_deaths", "hospital_admissions"):
        assert 0 < sum(files_read[name]) < 10 * len(COUNTRY_DAYS)


def test_landed_files_are_compressed_unless_gzip_is_disabled(spark, grown_dir):
    compressed = JOBS["land_extracts"](spark, grown_dir).first()
    uncompressed = JOBS["land_extracts"](spark, grown_dir, gzip=False).first()
    assert (
        compressed.intact
        and uncompressed.intact
        and compressed.row_count == uncompressed.row_count == len(COUNTRY_DAYS)
    )
    assert (
        compressed.file_count == uncompressed.file_count
        and compressed.size_bytes < uncompressed.size_bytes / 5
    )


def test_branches_are_written_without_a_sort(spark, run, monkeypatch):
    plans = []

    def capture_write_plan(rows: DataFrame) -> None:
        if "branch" not in rows.columns:
            return
        schema_ddl = rows.schema.toDDL().replace(" NOT NULL", "")
        spark.sql(
            f"CREATE TABLE branches ({schema_ddl}) USING parquet PARTITIONED BY (branch)"
        )
        explain_sql = "EXPLAIN INSERT INTO branches BY NAME SELECT * FROM {rows}"
        plans.append(spark.sql(explain_sql, rows=rows).first()[0])
        spark.sql("DROP TABLE branches")

    add_pre_write_hook(monkeypatch, capture_write_plan)
    run("route_hospital_indicators")
    (plan,) = plans
    assert "WriteFiles" in plan and not re.search("Sort|Exchange", plan)


def test_compressed_extract_is_split_into_files_for_parallel_reads(
    run, files_read, monkeypatch
):
    monkeypatch.setattr(extracts, "ROWS_PER_FILE", len(COUNTRY_DAYS) // 10)
    run("process_cases_deaths")
    assert len(files_read["cases_deaths"]) == 10
    assert sum(files_read["cases_deaths"]) < 10 * len(COUNTRY_DAYS)


@pytest.mark.parametrize("hot_key_rows", ["100000", "101"])
def test_daily_series_use_bounded_partitions(run, small_tasks, settings, hot_key_rows):
    settings({"spark.caseload.hotKeyRows": hot_key_rows})
    assert_bounded_tasks(run("absorb_negative_corrections"))
