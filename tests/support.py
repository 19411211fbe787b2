"""Shared test helpers for building small tables and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseload import schemas
from caseload.operators.skew import ROWS_PER_TASK_SETTING

# Force the large-data code paths: disable automatic broadcast joins and treat most keys as hot.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK_SETTING: "3",
}


class Stop(Exception):
    """Raised to simulate the process being interrupted."""


def sample_dir(name: str) -> str:
    """Return the path to a sample dataset, such as 'sf0.001'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame with the schema of the input table `name`."""
    return make_df(spark, schemas.TABLES[name], rows)


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def list_data_files(folder: Path | str) -> dict[str, list[str]]:
    """List a table's Parquet files by partition. Rewriting a partition changes its file names."""
    return {
        partition.name: sorted(file.name for file in partition.rglob("*.parquet"))
        for partition in Path(folder).glob("*=*")
    }


def inject_failure(
    monkeypatch, target, method: str, call_no: int = 1, *, after: bool = False
) -> None:
    """Patch a method to raise `Stop` on call `call_no`. If `after` is set, that call runs first."""
    original = getattr(target, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(target, method, wrapper)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if name in float_columns:
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-9, equal_nan=True
            )
            is_equal &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            is_equal = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        if not is_equal.all():
            mismatch_index = int(np.argmin(is_equal))
            left, right = (
                t.slice(mismatch_index, 1).to_pylist()[0] for t in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {(~is_equal).sum()} rows:\n{left}\n{right}"
            )
