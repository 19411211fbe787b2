"""Export delivered case files directly to a folder of processed CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from caseload.indicators import CASE_MEASURES
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import first_match, pivot_sum
from caseload.plans.dimensions import get_country_attributes
from caseload.plans.processed.cases import DEFAULT_CONTINENT, filter_national_reports
from caseload.plans.rawzone.typed import LINE_KEYS, parse_case_lines
from caseload.sinks.files import write_delimited, write_parquet
from caseload.sources.deliveries import Deliveries
from caseload.sources.files import read_delimited
from caseload.sources.tables import read_table
from caseload.storage import WorkFolder, materialize, generate_folder_path


def export_cases(
    lines: DataFrame,
    lookup: DataFrame,
    csv_folder: str,
    rejects_folder: str,
    continent: str = DEFAULT_CONTINENT,
) -> None:
    """Aggregate one continent's case lines by country, day and source, and write them as CSV.

    Lines without a valid date or an integer count are written to `rejects_folder` with their file
    ID and line number. The lines are parsed once for both outputs.
    """
    reject_reason = first_match(
        {
            "bad_date": col("reported_date").isNull(),
            "bad_count": col("daily_count").isNull(),
        }
    )
    keys = ["country", "reported_date", "source"]
    parsed = filter_national_reports(parse_case_lines(lines), [continent]).select(
        *LINE_KEYS,
        *keys,
        "indicator",
        "daily_count",
        reject_reason.alias("reason"),
        when(reject_reason.isNotNull(), col("line_text")).alias("line_text"),
    )
    with WorkFolder(lines.sparkSession, "parsed_cases") as work_dir:
        parsed = materialize(parsed, work_dir)
        rejected = parsed.where("reason IS NOT NULL").select(
            *LINE_KEYS, "reason", "line_text"
        )
        write_parquet(rejected, rejects_folder)
        sums = pivot_sum(
            parsed.where("reason IS NULL"), keys, "daily_count", CASE_MEASURES
        )
        enriched = lookup_join(
            sums, get_country_attributes(lookup, "country_code_2_digit"), "country"
        )
        write_delimited(
            enriched.select(*keys, "country_code_2_digit", *CASE_MEASURES), csv_folder
        )


def export_cases_files(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export Europe's delivered cases to `target/csv`, and read them back as string columns."""
    target = target or generate_folder_path(spark, "cases_export")
    export_cases(
        Deliveries.read(spark, data_dir).of("cases_deaths").data_lines(),
        read_table(spark, data_dir, "country_lookup"),
        csv_folder=f"{target}/csv",
        rejects_folder=f"{target}/rejected",
    )
    return read_delimited(spark, f"{target}/csv")
