"""Shared build steps for the processed tables: read files, transform, store and publish."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caseload.sinks.catalog import Database
from caseload.sinks.serving import ServingDatabase
from caseload.sources.extracts import EXTRACTS, as_files
from caseload.storage import scratch_space


@dataclass(frozen=True)
class ProcessedTable:
    """Definition of a processed-zone table: its names, input extracts and transformation.

    `transform` receives one DataFrame per entry in `inputs`. If `read_back_by` is set, the serving
    table is read back, range-partitioned on that column, and returned instead of the stored table.
    """

    name: str
    serving_name: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]
    merge_schema: bool = False
    read_back_by: str | None = None

    def with_options(self, **options: object) -> "ProcessedTable":
        """Return a copy with `options` bound as keyword arguments to `transform`."""
        return replace(self, transform=partial(self.transform, **options))

    def named(
        self, name: str | None = None, serving_name: str | None = None
    ) -> "ProcessedTable":
        """Return a copy with the given names. The serving name may be schema-qualified."""
        return replace(
            self, name=name or self.name, serving_name=serving_name or self.serving_name
        )

    def build(
        self,
        paths: Mapping[str, str],
        database: Database,
        serving: ServingDatabase | None = None,
    ) -> DataFrame:
        """Rebuild the table from `paths`, which maps each extract name to a file or folder."""
        sources = {
            name: EXTRACTS[name].read(database.spark, paths[name])
            for name in self.inputs
        }
        return self.build_from_rows(sources, database, serving)

    def build_from_rows(
        self,
        sources: Mapping[str, DataFrame],
        database: Database,
        serving: ServingDatabase | None = None,
    ) -> DataFrame:
        """Rebuild the table from DataFrames of its input extracts.

        The serving database is loaded from the stored table, so the transformation runs once and
        both copies are consistent.
        """
        with scratch_space(database.spark):
            transformed = self.transform(*(sources[name] for name in self.inputs))
            stored = database.overwrite(
                self.name, transformed, merge_schema=self.merge_schema
            )
        if serving is None:
            return stored
        serving.publish(stored, self.serving_name)
        return (
            serving.read(self.serving_name, self.read_back_by)
            if self.read_back_by
            else stored
        )

    def build_from_tables(
        self,
        spark: SparkSession,
        data_dir: str,
        database: Database | None = None,
        serving: ServingDatabase | None = None,
    ) -> DataFrame:
        """Run `build` on extracts stored as Parquet tables.

        Defaults to a new target database and the serving database configured for the session.
        """
        with as_files(spark, data_dir, self.inputs) as paths:
            return self.build(
                paths,
                database or Database.fresh(spark, "processed"),
                serving or ServingDatabase.configured(spark),
            )
