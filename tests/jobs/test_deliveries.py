"""End-to-end tests from delivered files on disk to the processed tables, using synthetic data."""

from datetime import datetime
from pathlib import Path

import pytest

from caseload import schemas
from caseload.ledger import JobRun
from caseload.plans import processed, rawzone
from caseload.plans.processed.delivered import MergedReports
from caseload.plans.rawzone.landing import land_folder, join_files_and_lines
from caseload.sources.deliveries import Deliveries
from caseload.sources.tables import read_table
from tests.golden.files import FILES
from tests.support import Stop, to_multiset, query, inject_failure, table

LINES = [
    "header",
    "",
    ' "Şøž", 東島\t😀 ',
    "same",
    "same",
    "x" * 100,
    "a\x0bb c",
    "",
    "",
]


@pytest.fixture
def definitions(spark, awkward_dir):
    return read_table(spark, awkward_dir, "dataset_definitions")


def write_delivery_files(directory: Path, files: dict[str, str]) -> str:
    for path, text in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(text.encode())
    return str(directory)


@pytest.mark.parametrize("range_bytes", [1, 7, 1 << 20])
def test_line_numbers_are_independent_of_split_size(definitions, tmp_path, range_bytes):
    files = {
        "raw/testing/a b/year=1/[x]*%20.csv": "\n".join(LINES) + "\n",
        "raw/testing/_empty.csv": "",
        "raw/testingx/.windows.csv.gz": "one\r\n\r\nunended",
    }
    source_dir = write_delivery_files(tmp_path / "in box", files)
    landed = land_folder(source_dir, definitions, f"{tmp_path}/data", range_bytes)
    populated_path, empty_path, unmatched_path = files
    assert to_multiset(join_files_and_lines(landed)) == to_multiset(
        [
            *(
                (populated_path, line_no, "testing", line)
                for line_no, line in enumerate(LINES, 1)
            ),
            (empty_path, 0, "testing", None),
            *(
                (unmatched_path, line_no, None, line)
                for line_no, line in enumerate(["one", "", "unended"], 1)
            ),
        ]
    )


def test_landing_ingests_each_file_once_across_failures_and_reruns(
    spark, definitions, tmp_path, monkeypatch
):
    target = f"{tmp_path}/data"
    source_dir = write_delivery_files(
        tmp_path / "in", {"raw/testing/1.csv": FILES["testing"]}
    )
    inject_failure(monkeypatch, JobRun, "close")
    with pytest.raises(Stop):
        land_folder(source_dir, definitions, target)
    write_delivery_files(
        tmp_path / "in", {"raw/cases_deaths/2.csv": FILES["cases_deaths"]}
    )
    for _ in range(2):
        landed = land_folder(source_dir, definitions, target)
        assert (landed.files.count(), landed.lines.count()) == (2, 13)
        definitions = read_table(spark, target, "dataset_definitions")

    assert rawzone.ingest_raw_zone(spark, target).count() == 11
    quarantined_df = rawzone.quarantine_bad_lines(spark, target)
    assert quarantined_df.select("line_no", "bad_column").collect() == [
        (5, "daily_count")
    ]


def test_merge_handles_skipped_files_malformed_lines_and_late_files(
    spark, definitions, tmp_path
):
    header = ",".join(schemas.TESTING.names)
    file_specs = {
        1: (
            10,
            [
                header,
                "A,,2020-W10,1,,,,,",
                "A,,2020-W10,2,,,,,",
                "B,,2020-W10,many,,,,,",
            ],
        ),
        2: (11, ["area,week", "A,,2020-W10,3,,,,,"]),
        4: (5, [header, "A,,2020-W10,4,,,,,", "C,,,5,,,,,"]),
    }
    file_specs[3] = (12, file_specs[1][1])
    files = [
        (file_id, "testing", str(file_id), datetime(2021, 3, day))
        for file_id, (day, _) in file_specs.items()
    ]
    lines = [
        (file_id, *line)
        for file_id, (_, content) in file_specs.items()
        for line in enumerate(content, 1)
    ]
    deliveries = Deliveries(
        table(spark, "raw_files", files), table(spark, "raw_lines", lines)
    )
    existing_rows = [
        {"country": name, "year_week": "2020-W10", "new_cases": 9} for name in "AABB"
    ]
    extracts = {
        name: table(spark, name, []) for name in ("cases_deaths", "hospital_admissions")
    }
    extracts["testing"] = table(spark, "testing", existing_rows)

    reports = MergedReports(spark, str(tmp_path), definitions)
    reports.take(deliveries.where(deliveries.files.file_id <= 2), extracts)
    reports.take(deliveries, extracts)
    assert to_multiset(
        reports.files.read().select("file_id", "run_no", "skip_reason")
    ) == to_multiset(
        [
            (1, 1, None),
            (2, 1, "header: different"),
            (3, 2, "copy of file 1"),
            (4, 2, None),
        ]
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/lines").where(
        "verdict = 'quarantined'"
    )
    assert quarantined_df.select("file_id", "line_no", "bad_column").collect() == [
        (1, 4, "new_cases")
    ]
    assert to_multiset(
        reports.read()["testing"].select("country", "new_cases")
    ) == to_multiset([("A", 2), ("B", 9), ("B", 9), ("C", 5)])
