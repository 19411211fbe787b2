"""Maintain the country dimension, with one row per country name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from caseload import schemas
from caseload.operators.reshape import union_all
from caseload.operators.versions import newest_rows
from caseload.plans.rawzone.typed import LINE_KEYS, read_by_position
from caseload.sinks.files import write_parquet
from caseload.sources.deliveries import Deliveries
from caseload.sources.tables import read_table
from caseload.storage import WorkFolder, materialize, generate_folder_path

_TEXT_ATTRIBUTES = ("country_code_2_digit", "country_code_3_digit", "continent")


def _deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Keep one row per country: highest population, then lowest string attributes, nulls last."""
    sort_keys = [col("population").isNull(), -col("population").cast("bigint")]
    for name in _TEXT_ATTRIBUTES:
        sort_keys += [col(name).isNull(), col(name)]
    value_columns = [name for name in lookup.columns if name != "country"]
    top_row = min_by(struct(*value_columns), struct(*sort_keys))
    return (
        lookup.groupBy("country").agg(top_row.alias("best")).select("country", "best.*")
    )


def upsert_lookup(lookup: DataFrame, deliveries: Deliveries) -> DataFrame:
    """Upsert delivered rows into the lookup, keeping the latest record for each country.

    `lookup` is the manually maintained table or a previous result of this function. In the latter
    case, its created_date prevents a redelivered old file from overwriting newer data.
    """
    schema = schemas.COUNTRY_LOOKUP
    lines = deliveries.of("country_lookup").data_lines("created_date")
    updates = read_by_position(lines, schema).select(
        *schema.names, "created_date", *LINE_KEYS
    )
    candidates = union_all([updates, _deduplicate_lookup(lookup)]).where(
        "country IS NOT NULL"
    )
    return newest_rows(candidates, ["country"], ["created_date", *LINE_KEYS]).drop(
        *LINE_KEYS
    )


def write_lookup(lookup: DataFrame, deliveries: Deliveries, target: str) -> DataFrame:
    """Overwrite the dimension at `target`, which may be where `lookup` was read from.

    The merged rows are staged in the shared folder first and remain there if the overwrite fails.
    """
    staging = WorkFolder(lookup.sparkSession, "merged_lookup")
    stored = write_parquet(
        materialize(upsert_lookup(lookup, deliveries), staging.path), target
    )
    staging.discard()
    return stored


def refresh_country_lookup(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert delivered lookup files into the country dimension and write the result."""
    return write_lookup(
        read_table(spark, data_dir, "country_lookup"),
        Deliveries.read(spark, data_dir),
        target or generate_folder_path(spark, "country_dimension"),
    )
