"""The six full extracts in their published format: delimited files with a header row."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseload import schemas
from caseload.functions.delimited import CSV, TSV, Dialect
from caseload.operators.reshape import rename
from caseload.session import run_concurrently
from caseload.sinks.files import write_delimited
from caseload.sources.files import read_delimited
from caseload.sources.tables import read_table
from caseload.storage import WorkFolder

# The published header of the population file. The trailing space in year names is intentional.
POPULATION_KEY_HEADER = "indic_de,geo\\time"

# Gzip files are not splittable, so cap the rows per exported file to allow parallel reads.
ROWS_PER_FILE = 100_000


def population_year_header(year: int) -> str:
    return f"{year} "


@dataclass(frozen=True)
class Extract:
    """The file format of one extract.

    `schema` is None if the column names come from the file header. `header` maps table columns
    to their published names where the two differ.
    """

    name: str
    schema: StructType | None
    dialect: Dialect = CSV
    header: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return read_delimited(spark, path, self.schema, self.dialect)

    def write(self, rows: DataFrame, path: str, **options: object) -> None:
        """Write rows in this format, passing `options` to `write_delimited`."""
        write_delimited(rename(rows, self.header), path, self.dialect, **options)


EXTRACTS = {
    extract.name: extract
    for extract in (
        Extract("cases_deaths", schemas.CASES_DEATHS),
        Extract("hospital_admissions", schemas.HOSPITAL_ADMISSIONS),
        Extract("testing", schemas.TESTING),
        Extract("country_lookup", schemas.COUNTRY_LOOKUP),
        Extract("dim_date", schemas.DIM_DATE),
        Extract(
            "population_by_age",
            schema=None,
            dialect=TSV,
            header={
                "indic_de_geo_time": POPULATION_KEY_HEADER,
                **{
                    f"y{year}": population_year_header(year)
                    for year in schemas.POPULATION_YEARS
                },
            },
        ),
    )
}


def export_tables_to_files(
    spark: SparkSession, data_dir: str, names: Iterable[str], folder: str
) -> dict[str, str]:
    """Export extract tables unchanged to `folder/<name>` as gzip files and return the paths."""
    paths = {name: f"{folder}/{name}" for name in names}

    def export_table(name: str) -> None:
        rows = read_table(spark, data_dir, name)
        EXTRACTS[name].write(rows, paths[name], gzip=True, rows_per_file=ROWS_PER_FILE)

    run_concurrently(spark, export_table, paths)
    return paths


@contextmanager
def as_files(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Iterator[dict[str, str]]:
    """Export extract tables to temporary files and yield their paths for use in a `with` block."""
    with WorkFolder(spark, "extracts") as folder:
        yield export_tables_to_files(spark, data_dir, names, folder)
