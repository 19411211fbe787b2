"""Dataset definitions for the loader: each dataset's file location, format and schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseload import schemas
from caseload.functions.delimited import Dialect
from caseload.sources.files import read_delimited

MAX_DEFINITIONS = 1_000

_TYPES = {
    "string": schemas.STRING,
    "int": schemas.INT,
    "double": schemas.DOUBLE,
    "date": schemas.DATE,
}


@dataclass(frozen=True)
class DatasetDefinition:
    """Configuration for one dataset.

    `columns` holds (name, type) pairs, or is empty if the columns come from the file header.
    """

    dataset: str
    container: str
    folder_path: str
    dialect: Dialect
    columns: tuple[tuple[str, str], ...]

    @property
    def schema(self) -> StructType | None:
        if not self.columns:
            return None
        return schemas.columns(
            **{name: _TYPES[data_type] for name, data_type in self.columns}
        )

    def location(self, root: str) -> str:
        return f"{root}/{self.container}/{self.folder_path}"

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the files in this dataset's folder under the storage account `root`."""
        return read_delimited(spark, self.location(root), self.schema, self.dialect)


def load_definitions(definitions: DataFrame) -> list[DatasetDefinition]:
    """Fetch the settings table, so that each dataset's rules can be compiled into the plan."""
    rows = definitions.take(MAX_DEFINITIONS + 1)
    if len(rows) > MAX_DEFINITIONS:
        raise ValueError(
            f"more than {MAX_DEFINITIONS} dataset definitions: not a settings table"
        )
    return [
        DatasetDefinition(
            dataset=row.dataset,
            container=row.container,
            folder_path=row.folder_path,
            dialect=Dialect(row.column_delimiter, row.quote_char, row.escape_char),
            columns=tuple(zip(row.column_names, row.column_types, strict=True)),
        )
        for row in rows
    ]
