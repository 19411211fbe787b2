from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from caseload.sinks import serving
from caseload.sinks.serving import IncompletePublicationError, ServingDatabase
from tests.support import to_multiset, make_df, table


@pytest.fixture
def database(spark) -> ServingDatabase:
    return ServingDatabase.embedded(spark)


def table_names(database: ServingDatabase) -> set[str]:
    catalog_rows = database.spark.read.jdbc(database.url, "SYS.SYSTABLES").collect()
    return {row.TABLENAME for row in catalog_rows if row.TABLETYPE == "T"}


def simulate_duplicate_writes(monkeypatch, times: int) -> None:
    """Duplicate the rows of the next `times` writes to simulate a task retry after a commit."""
    original_overwrite = ServingDatabase._overwrite
    remaining = [True] * times

    def overwrite_with_duplicates(self, df, *args):
        original_overwrite(
            self, df.union(df) if remaining and remaining.pop() else df, *args
        )

    monkeypatch.setattr(ServingDatabase, "_overwrite", overwrite_with_duplicates)


@pytest.mark.parametrize("values", [[-5, None, 7, 10**9], [None], []])
def test_parallel_read_returns_all_rows(spark, database, values):
    df = make_df(spark, "n int", [(value,) for value in values])
    database.publish(df, "T")
    assert to_multiset(database.read("T", "n")) == to_multiset(df)
    assert to_multiset(database.read("T", "n", bounds=(0, 8))) == to_multiset(df)
    assert to_multiset(database.read_by_remainder("T", "n")) == to_multiset(df)


def test_partition_bounds_query_is_pushed_down(spark, database, monkeypatch):
    database.publish(spark.range(3, 9), "T")
    original_read, calls = ServingDatabase._read, []

    def read_spy(self, source, **options):
        calls.append((source, options))
        return original_read(self, source, **options)

    monkeypatch.setattr(ServingDatabase, "_read", read_spy)
    database.read("T", "id")
    (bounds_query, _), (_, options) = calls
    assert 'MIN("id")' in bounds_query and (
        options["lowerBound"],
        options["upperBound"],
    ) == ("3", "8")


@pytest.mark.parametrize("truncate", [False, True])
def test_publish_writes_non_finite_values_as_null_without_changing_schema(
    spark, database, truncate
):
    database = replace(database, truncate=truncate)
    values = [1.5, None, float("nan"), float("inf"), float("-inf")]
    df = make_df(spark, "n int, rate double", enumerate(values))
    database.publish(df.limit(1), "dbo.T")
    database.publish(df, "dbo.T")
    expected = to_multiset([(0, 1.5), (1, None), (2, None), (3, None), (4, None)])
    assert to_multiset(spark.read.jdbc(database.url, "dbo.T")) == expected

    with pytest.raises(Py4JJavaError):
        replace(database, keep_non_finite=True).publish(df, "dbo.T")
    assert to_multiset(
        spark.read.jdbc(database.url, "dbo.T")
    ) == expected and table_names(database) == {"T"}


def test_schema_change_replaces_table_unless_truncate_is_set(spark, database):
    database.publish(spark.range(3), "T")
    with pytest.raises(ValueError, match="columns"):
        replace(database, truncate=True).publish(spark.range(1).toDF("other"), "T")
    assert database.count("T") == 3
    database.publish(spark.range(1).toDF("other"), "T")
    assert database.read("T", "other").collect() == [(0,)]


def test_failure_in_last_statement_rolls_back_both_tables(spark, database):
    database.publish_together({"A": spark.range(2), "B": spark.range(3)})
    database._transact(['ALTER TABLE B ADD CHECK ("id" < 5)'])
    with pytest.raises(Py4JJavaError, match="constraint"):
        database.publish_together(
            {"A": spark.range(9).toDF("new"), "B": spark.range(9)}
        )
    assert (database.count("A"), database.count("B"), table_names(database)) == (
        2,
        3,
        {"A", "B"},
    )


def test_upsert_distinguishes_keys_by_nulls_case_and_trailing_spaces(spark, database):
    keys = [(name, day) for name in ("a", "a ", "A", " ", None) for day in (1, None)]
    for value, batch_keys in enumerate((keys[1:], keys[:2], keys[-1:], [])):
        df = make_df(
            spark,
            "name string, day int, value int",
            [(*key, value) for key in batch_keys],
        )
        database.upsert(df, "dbo.T", ["name", "day"])
    expected_values = [1, 1, 0, 0, 0, 0, 0, 0, 0, 2]
    assert to_multiset(database.read("dbo.T", "day")) == to_multiset(
        (*k, v) for k, v in zip(keys, expected_values)
    )


def test_publish_retries_after_duplicate_write(spark, database, monkeypatch):
    simulate_duplicate_writes(monkeypatch, times=1)
    database.publish(spark.range(5), "T")
    assert database.count("T") == 5


def test_persistent_row_count_mismatch_raises(spark, database, monkeypatch):
    simulate_duplicate_writes(monkeypatch, times=2)
    with pytest.raises(IncompletePublicationError, match="10 rows instead of 5"):
        database.publish(spark.range(5), "T")


def test_credentials_are_read_from_environment_and_omitted_from_repr(
    spark, settings, monkeypatch
):
    assert ServingDatabase.configured(spark) is None
    # The JDBC URL and credentials are dummy values for this test.
    settings({serving.URL_SETTING: "jdbc:example://db.example/reports"})
    monkeypatch.setenv(serving.USER_ENV_VAR, "made-up-user")
    monkeypatch.setenv(serving.PASSWORD_ENV_VAR, "made-up-password")
    configured = ServingDatabase.configured(spark)
    assert configured.properties == {
        "user": "made-up-user",
        "password": "made-up-password",
    }
    assert "made-up" not in repr(configured) and "db.example" not in repr(configured)
