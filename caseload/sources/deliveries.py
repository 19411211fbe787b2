"""Files delivered to the raw zone, stored as a table of files and a table of their lines.

A file's lines are never gathered into a single partition, so one very large delivery is
parallelized across the cluster just like many small ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode_outer

from caseload.functions.delimited import field_at, split_fields
from caseload.operators.joins import lookup_join
from caseload.sources.tables import read_table


@dataclass(frozen=True)
class Deliveries:
    """`files` has one row per file_id, `lines` one per file_id and line_no."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Deliveries":
        return cls(
            read_table(spark, data_dir, "raw_files"),
            read_table(spark, data_dir, "raw_lines"),
        )

    def where(self, condition: Column) -> "Deliveries":
        """Filter to the files that match `condition`."""
        return Deliveries(self.files.where(condition), self.lines)

    def of(self, *datasets: str) -> "Deliveries":
        return self.where(col("dataset").isin(*datasets))

    def headers(self) -> DataFrame:
        """Return `file_id` and `header` for each file whose first line is not empty."""
        first_lines = self.lines.where((col("line_no") == 1) & (col("line_text") != ""))
        return first_lines.select("file_id", col("line_text").alias("header")).join(
            self.files, "file_id", "semi"
        )

    def data_lines(self, *file_columns: str) -> DataFrame:
        """Return the non-empty lines after the header, joined to their file's `file_columns`."""
        lines = self.lines.where((col("line_no") > 1) & (col("line_text") != ""))
        return lookup_join(
            lines, self.files.select("file_id", *file_columns), "file_id", "inner"
        )


def add_fields_array(lines: DataFrame, fields: Column) -> DataFrame:
    """Add a `fields` array column that is evaluated once per line.

    The expression is wrapped in a generator because the optimizer would otherwise inline the whole
    split into every downstream filter, once for each field that the filter references.
    """
    return lines.select("*", explode_outer(array(fields)).alias("fields"))


def extract_fields_by_position(
    lines: DataFrame, positions: Mapping[str, Column | int]
) -> DataFrame:
    """Add one string column per name, taken from the comma-separated field at its position."""
    return (
        add_fields_array(lines, split_fields("line_text"))
        .withColumns(
            {name: field_at("fields", index) for name, index in positions.items()}
        )
        .drop("fields")
    )


def extract_fields_in_order(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse fields into string columns in order. Missing fields are null; extras are ignored."""
    return extract_fields_by_position(
        lines, {name: index for index, name in enumerate(names)}
    )
