from datetime import date

import pytest

from caseload import schemas, storage
from caseload.functions.delimited import TSV
from caseload.ledger import JobRun
from caseload.sinks.files import (
    append_with_schema_evolution,
    write_branches,
    write_parquet,
)
from caseload.sources import definitions
from caseload.sources.files import list_files, read_delimited
from tests.support import Stop, to_multiset, make_df, table


def test_explicit_schema_maps_by_position_and_nulls_malformed_fields(spark, tmp_path):
    # Intentionally malformed rows.
    (tmp_path / "a.csv").write_text(
        'x,y,z\n12.0," a,\\"b\\" ",2020-03-02\n7,,soon,extra\n8\n'
    )
    schema = schemas.columns(n=schemas.INT, text=schemas.STRING, day=schemas.DATE)
    assert to_multiset(read_delimited(spark, str(tmp_path), schema)) == to_multiset(
        [(None, ' a,"b" ', date(2020, 3, 2)), (7, None, None), (8, None, None)]
    )


def test_columns_default_to_string_without_schema_inference(spark, paths):
    def read_dtypes(**options):
        return read_delimited(
            spark, paths["population_by_age"], dialect=TSV, **options
        ).dtypes

    key = ("indic_de,geo\\time", "string")
    assert read_dtypes() == [key, ("2018 ", "string"), ("2019 ", "string")]
    assert read_dtypes(infer_types=True) == [
        key,
        ("2018 ", "double"),
        ("2019 ", "string"),
    ]


def test_dataset_definitions_configure_path_and_read_options(
    spark, tmp_path, monkeypatch
):
    definitions_df = table(
        spark,
        "dataset_definitions",
        [
            ("typed", "raw", "a/b", ";", "'", "\\", ["name", "n"], ["string", "int"]),
            ("late", "raw", "a/b", ";", "'", "\\", [], []),
        ],
    )
    (tmp_path / "raw/a/b").mkdir(parents=True)
    (tmp_path / "raw/a/b/1.csv").write_text("p;q\n'x;y';3\n")
    typed_df, untyped_df = (
        d.read(spark, str(tmp_path))
        for d in definitions.load_definitions(definitions_df)
    )
    assert typed_df.first().asDict() == {"name": "x;y", "n": 3}
    assert untyped_df.first().asDict() == {"p": "x;y", "q": "3"}

    monkeypatch.setattr(definitions, "MAX_DEFINITIONS", 1)
    with pytest.raises(ValueError, match="settings table"):
        definitions.load_definitions(definitions_df)


def test_list_files(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep/a.csv").write_text("é\n", encoding="utf-8")
    (tmp_path / "b.tsv").write_text("12345")
    files_df = list_files(spark, str(tmp_path)).select("file_name", "size_bytes")
    assert to_multiset(files_df) == to_multiset([("a.csv", 3), ("b.tsv", 5)])


def test_empty_branch_is_overwritten_and_stays_readable(spark, tmp_path, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for rows in ([("a", 1), ("b", 2)], [("a", 3)]):
        write_branches(
            make_df(spark, "side string, n int", rows), "side", "ab", str(tmp_path)
        )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/side=a")) == to_multiset([(3,)])
    assert spark.read.parquet(f"{tmp_path}/side=b").dtypes == [("n", "int")]
    assert spark.read.parquet(f"{tmp_path}/side=b").isEmpty()


def test_schema_evolution_does_not_rewrite_existing_files(spark, tmp_path):
    write_parquet(make_df(spark, "a int", [(1,)]), str(tmp_path))
    old_files = set(tmp_path.glob("*.parquet"))
    merged_df = append_with_schema_evolution(
        make_df(spark, "b string, a int", [("x", 2)]), str(tmp_path)
    )
    assert to_multiset(merged_df.select("a", "b")) == to_multiset([(1, None), (2, "x")])
    assert old_files < set(tmp_path.glob("*.parquet"))


def test_intermediate_data_uses_configured_shared_folder(spark):
    shared_folder = spark.conf.get(storage.SHARED_FOLDER_SETTING)
    assert all(
        shared_folder in path
        for path in storage.materialize(spark.range(3)).inputFiles()
    )
    with storage.WorkFolder(spark, "scratch") as folder:
        assert folder.startswith(shared_folder) and storage.exists(spark, folder)
    assert not storage.exists(spark, folder) and storage.exists(spark, shared_folder)


def test_job_run_is_resumable_until_closed(spark, tmp_path):
    completed_steps = []

    def fail():
        raise Stop

    first_run = JobRun(spark, str(tmp_path))
    first_run.once("a", lambda: completed_steps.append("a"))
    with pytest.raises(Stop):
        first_run.once("b", fail)

    resumed_run = JobRun(spark, str(tmp_path))
    for step in "ab":
        resumed_run.once(step, lambda step=step: completed_steps.append(step))
    resumed_run.close()
    assert (
        completed_steps,
        resumed_run.number,
        JobRun(spark, str(tmp_path)).number,
    ) == (["a", "b"], 1, 2)


def test_scratch_space_cleans_up_only_data_materialized_in_scope(spark):
    before_df = storage.materialize(spark.range(1))
    with storage.scratch_space(spark):
        inside_df = storage.materialize(spark.range(1))
    after_df = storage.materialize(spark.range(1))
    files_exist = [
        storage.exists(spark, df.inputFiles()[0])
        for df in (before_df, inside_df, after_df)
    ]
    assert files_exist == [True, False, True]
