"""Star schema for the dashboards: case and hospital fact tables with four shared dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    replace,
    when,
)
from pyspark.sql.types import StructField, StructType

from caseload import schemas
from caseload.functions.rates import is_finite
from caseload.ledger import JobRun
from caseload.operators.joins import lookup_join
from caseload.operators.keys import (
    KEY_MAPPING_SCHEMA,
    UNKNOWN_KEY,
    assign_surrogate_keys,
)
from caseload.operators.reshape import union_all
from caseload.plans.audits.names import group_country_aliases
from caseload.session import run_concurrently
from caseload.sinks.catalog import Database
from caseload.sinks.partitioned import PartitionedTable
from caseload.sources.tables import read_table
from caseload.storage import materialize, scratch_space

# Maps each input table to its fact table and measure column.
FACTS = {
    "cases_deaths": ("fact_cases", "daily_count"),
    "hospital_admissions": ("fact_hospital", "value"),
}
NAMED_DIMENSIONS = ("country", "source", "indicator")

_KEY_REGISTRY_SCHEMA = StructType(
    [*KEY_MAPPING_SCHEMA, StructField("load_no", schemas.INT)]
)


def write_star_schema(inputs: Mapping[str, DataFrame], database: Database) -> None:
    """Overwrite `dim_country`, `dim_source`, `dim_indicator`, `dim_date` and the tables in `FACTS`.

    Each report becomes one fact row. Null or unmatched values reference the dimension's unknown
    member (key 0). Assigned surrogate keys are persisted under the database location, and an
    interrupted load is rerun using the keys from the last completed load.
    """
    spark = database.spark
    database.create()
    run = JobRun(spark, f"{database.location}/_model_loads")

    def write_dimension(column: str) -> DataFrame:
        """Write a dimension table and return its value-to-key mapping."""
        key_column = f"{column}_key"
        if column == "date":
            date_key = replace("date", lit("-")).cast("bigint")
            members = key_mapping = inputs["dim_date"].withColumn(key_column, date_key)
        else:
            active_keys = _update_key_registry(inputs, column, database, run)
            members = (
                active_keys.select("key", "member").distinct().toDF(key_column, column)
            )
            key_mapping = active_keys.select("key", "name").toDF(key_column, column)
        unknown_member = spark.range(
            UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
        ).toDF(key_column)
        database.overwrite(f"dim_{column}", union_all([members, unknown_member]))
        return key_mapping.select(column, key_column)

    dimensions = (*NAMED_DIMENSIONS, "date")
    lookups = dict(
        zip(dimensions, run_concurrently(spark, write_dimension, dimensions))
    )

    def write_fact_table(dataset: str) -> None:
        table, measure = FACTS[dataset]
        facts = inputs[dataset].select(
            *NAMED_DIMENSIONS, col("date").cast("string"), measure
        )
        for column, key_mapping in lookups.items():
            facts = lookup_join(facts, key_mapping, column).drop(column)
        database.overwrite(
            table, facts.fillna(UNKNOWN_KEY, [f"{name}_key" for name in lookups])
        )

    run_concurrently(spark, write_fact_table, FACTS)
    run.close()


def _get_dimension_members(inputs: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Map each `name` in a column to its `member`: the name itself, or its canonical country."""
    names = (
        union_all(inputs[dataset].select(column) for dataset in FACTS)
        .dropna()
        .distinct()
    )
    if column != "country":
        return names.select(col(column).alias("name"), col(column).alias("member"))
    aliases = group_country_aliases(
        [inputs["cases_deaths"], inputs["testing"]], inputs["country_lookup"]
    )
    member = coalesce("lookup_country", "group_name", "country").alias("member")
    return names.join(aliases, "country", "full").select(
        col("country").alias("name"), member
    )


def _update_key_registry(
    inputs: Mapping[str, DataFrame], column: str, database: Database, run: JobRun
) -> DataFrame:
    path = f"{database.location}/_keys/{column}"
    registry = PartitionedTable(database.spark, path, _KEY_REGISTRY_SCHEMA, ["load_no"])
    with scratch_space(database.spark):
        names = materialize(_get_dimension_members(inputs, column))
        previous_keys = registry.read([run.number - 1])
        registry.write_partition(
            run.number, assign_surrogate_keys(names, previous_keys)
        )
    return registry.read([run.number]).where("in_use")


def aggregate_monthly_totals(database: Database) -> DataFrame:
    """Aggregate monthly row counts, distinct known source counts and sums of finite measures.

    Reads only the stored star schema.
    """
    facts = union_all(
        database.read(table).withColumns(
            {"dataset": lit(dataset), "figure": col(measure).cast("double")}
        )
        for dataset, (table, measure) in FACTS.items()
    )
    months = database.read("dim_date").select("date_key", "year_month")
    totals = (
        lookup_join(facts, months, "date_key", "inner")
        .groupBy("dataset", "country_key", "indicator_key", "year_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct(nullif("source_key", lit(UNKNOWN_KEY))).alias(
                "source_count"
            ),
            F.sum(when(is_finite("figure"), col("figure"))).alias("total"),
        )
    )
    for column in ("country", "indicator"):
        totals = lookup_join(
            totals, database.read(f"dim_{column}"), f"{column}_key", "inner"
        )
    return totals.select(
        "dataset",
        "country",
        "indicator",
        "year_month",
        "row_count",
        "source_count",
        "total",
    )


def build_reporting_model(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Write the case and hospital star schema and return its totals per country and month."""
    database = database or Database.fresh(spark, "model")
    table_names = (*FACTS, "testing", "country_lookup", "dim_date")
    write_star_schema(
        {name: read_table(spark, data_dir, name) for name in table_names}, database
    )
    return aggregate_monthly_totals(database)
