"""Validate delivered lines against their dataset definitions before loading."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, size, when

from caseload.functions.delimited import split_fields
from caseload.functions.parsing import to_type
from caseload.operators.reshape import first_match
from caseload.sinks.files import write_branches
from caseload.sources.definitions import DatasetDefinition, load_definitions
from caseload.sources.deliveries import Deliveries, add_fields_array
from caseload.sources.tables import read_table
from caseload.storage import generate_folder_path

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def _first_invalid_column(definition: DatasetDefinition) -> Column:
    type_checks = []
    for index, (name, data_type) in enumerate(definition.columns):
        if data_type != "string":
            field = get("fields", index)
            is_invalid = (field != "") & to_type(field, data_type).isNull()
            type_checks.append(when(is_invalid, lit(name)))
    return coalesce(*type_checks, lit(None).cast("string"))


def validate_lines(
    deliveries: Deliveries, definitions: Sequence[DatasetDefinition]
) -> DataFrame:
    """Return the data lines of datasets with declared columns, setting `reason` on invalid ones.

    A line is invalid if its field count is wrong or a field cannot be cast to its declared type.
    If the field count is correct, `bad_column` names the first field that fails the cast. All
    datasets are validated in a single scan.
    """
    with_schema = [definition for definition in definitions if definition.columns]

    def dispatch_by_dataset(
        rule: Callable[[DatasetDefinition], Column], data_type: str
    ) -> Column:
        branches = [when(col("dataset") == d.dataset, rule(d)) for d in with_schema]
        return coalesce(*branches, lit(None).cast(data_type))

    lines = add_fields_array(
        deliveries.of(*(definition.dataset for definition in with_schema)).data_lines(
            "dataset"
        ),
        dispatch_by_dataset(
            lambda d: split_fields("line_text", d.dialect), "array<string>"
        ),
    )
    field_count_diff = size("fields") - dispatch_by_dataset(
        lambda d: lit(len(d.columns)), "int"
    )
    reason = first_match(
        {
            "too_few_fields": field_count_diff < 0,
            "too_many_fields": field_count_diff > 0,
            "bad_value": col("bad_column").isNotNull(),
        }
    )
    bad_column = when(
        field_count_diff == 0, dispatch_by_dataset(_first_invalid_column, "string")
    )
    return lines.withColumn("bad_column", bad_column).select(
        "file_id",
        "line_no",
        "dataset",
        reason.alias("reason"),
        "bad_column",
        "line_text",
    )


def write_validated_lines(
    deliveries: Deliveries, definitions: Sequence[DatasetDefinition], target: str
) -> dict[str, DataFrame]:
    """Store checked lines in the tables `target/verdict=accepted` and `.../verdict=quarantined`."""
    verdict = when(col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    validated = validate_lines(deliveries, definitions).withColumn("verdict", verdict)
    return write_branches(validated, "verdict", (ACCEPTED, QUARANTINED), target)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Split delivered lines into accepted and quarantined tables and return the latter."""
    tables = write_validated_lines(
        Deliveries.read(spark, data_dir),
        load_definitions(read_table(spark, data_dir, "dataset_definitions")),
        target or generate_folder_path(spark, "checked_lines"),
    )
    return tables[QUARANTINED]
