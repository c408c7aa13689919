"""Read access to the input tables in a data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from climbout.model import SOURCES, Source
from climbout.schemas import AIRPORT_LIST, DIM_AIRPORT, SOURCE_FILES, STAGING, Table
from climbout.session import run_concurrently
from climbout.sources.deliveries import read_delivery_folder, read_delivery_table
from climbout.sources.warehouse import Warehouse


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


class Tables:
    """Reader for the tables at ``data_dir``. Published warehouse tables take precedence over ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.stored = Warehouse(spark, data_dir)

    def read(self, table: Table) -> DataFrame:
        if table.name in self.stored:
            return self.stored.read(table.name).select(*table.columns)
        return self.spark.read.schema(table.ddl).parquet(self._parquet_path(table))

    def staging(self, source: Source) -> DataFrame:
        return self.read(STAGING[source])

    def all_staging(self) -> dict[Source, DataFrame]:
        return {source: self.staging(source) for source in SOURCES}

    def checked_staging(self) -> dict[Source, DataFrame]:
        """Return the staging tables after validating each schema with ``require_columns``."""
        run_concurrently(self.spark, self.require_columns, STAGING.values())
        return self.all_staging()

    @cached_property
    def airports(self) -> DataFrame:
        """The stored airport dimension if it exists, otherwise the manually maintained list."""
        return self.read(
            DIM_AIRPORT if DIM_AIRPORT.name in self.stored else AIRPORT_LIST
        )

    @property
    def has_airport_list(self) -> bool:
        return AIRPORT_LIST.name in self.stored or self.stored.folder.exists(
            f"{AIRPORT_LIST.name}.parquet"
        )

    def delivery_lines(self, csv_dir: str | None = None) -> DataFrame:
        """Read CSV lines from the files in ``csv_dir`` if given, otherwise from the ``source_files`` table."""
        if csv_dir is None:
            return read_delivery_table(self.read(SOURCE_FILES))
        return read_delivery_folder(self.spark, csv_dir)

    def require_columns(self, table: Table) -> None:
        """Raise ``SchemaError`` if a declared column is missing or has the wrong type.

        Without this check, a missing column would silently be read as nulls.
        """
        if table.name in self.stored:
            actual_types = dict(self.stored.read(table.name).dtypes)
        else:
            actual_types = dict(
                self.spark.read.parquet(self._parquet_path(table)).dtypes
            )
        mismatches = [
            f"{name} {data_type}"
            for name, data_type in table.columns.items()
            if actual_types.get(name) != data_type
        ]
        if mismatches:
            raise SchemaError(f"{table.name} lacks {', '.join(mismatches)}")

    def _parquet_path(self, table: Table) -> str:
        return self.stored.folder.path(f"{table.name}.parquet")
