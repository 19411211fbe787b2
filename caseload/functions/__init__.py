"""Column expressions that use only built-in Spark functions and never fail on invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted_column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots, commas or backticks."""
    return col("`" + name.replace("`", "``") + "`")
