from datetime import datetime
from pathlib import Path

import pytest

from caseload.cli import main
from caseload.jobs import JOBS
from tests.support import to_multiset, table


def test_list_describes_every_job(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}" in listing for name in JOBS)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_run_passes_options_and_saves(spark, awkward_dir, tmp_path):
    options = ["--set", "size=3", "--save", str(tmp_path), "--show", "0"]
    main(["run", "preview_hospital_reports", "--data", awkward_dir, *options])
    assert to_multiset(
        spark.read.parquet(str(tmp_path)).select("row_no")
    ) == to_multiset([(1,), (2,), (3,)])


def test_refresh_builds_selected_tables_from_files(spark, paths, tmp_path, capsys):
    file_args = [
        f"--file={name}={paths[name]}" for name in ("cases_deaths", "country_lookup")
    ]
    target_args = ["--database", "from_cli", "--location", str(tmp_path)]
    main(["refresh", "--table", "cases_deaths_delta", *file_args, *target_args])
    assert "cases_deaths_delta" in capsys.readouterr().out
    assert spark.table("from_cli.cases_deaths_delta").count() == 4


def test_query_finds_table_missing_from_catalog(spark, awkward_dir, tmp_path, capsys):
    target_args = ["--database", "ages", "--location", str(tmp_path)]
    options = ["--set", "keep_all_bands=true", "--show", "0"]
    main(["run", "process_population", "--data", awkward_dir, *options, *target_args])
    spark.sql("DROP TABLE ages.population_delta")
    main(
        [
            "query",
            "SELECT count(age_group_15_24) > 0 FROM ages.population_delta",
            *target_args,
        ]
    )
    assert "true" in capsys.readouterr().out


def test_load_upserts_into_table_created_by_run(spark, awkward_dir, tmp_path):
    target = str(tmp_path / "reports")
    updates_path = str(tmp_path / "updates")
    main(
        [
            "run",
            "upsert_case_reports",
            "--data",
            awkward_dir,
            "--set",
            f"target={target}",
        ]
    )
    update = dict(
        update_id=1, country="New", daily_count=5, created_date=datetime(2021, 5, 1)
    )
    table(spark, "case_updates", [update]).write.parquet(updates_path)
    main(["load", "case_reports", "--updates", updates_path, "--target", target])
    stored_df = spark.read.parquet(f"{target}/table")
    assert (
        stored_df.count() > 1
        and stored_df.where("country = 'New'").first().daily_count == 5
    )


def test_stream_processes_available_data_and_terminates(spark, tmp_path, capsys):
    updates = [
        {"country": "A", "created_date": datetime(2021, 3, day)} for day in (1, 4)
    ]
    table(spark, "case_updates", updates).write.parquet(f"{tmp_path}/inbox")
    inbox_arg = f"--inbox=case_updates={tmp_path}/inbox"
    main(["stream", "stream_feed_outages", inbox_arg, "--target", f"{tmp_path}/job"])
    assert "72.0" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("run rolling_incidence --data d --set days=3", "no option days"),
        ("run process_testing --data d --database x", "go together"),
        ("refresh --database x --location y --file testing=t", "country_lookup"),
        ("load weekly_admissions --updates u --target t", "needs --data"),
        ("stream stream_process_cases --target t", "case_updates"),
        ("stream stream_process_cases --target t --inbox case_updates", "NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
