"""A directory of Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory in place loses the old table if the job fails, and cannot update several
tables atomically. Every write therefore goes to a new directory, and publishing adds one small versioned
catalog file that lists the directories making up each table. Nothing is ever deleted.
"""

from __future__ import annotations

import copy
import threading
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from climbout.functions.columns import sql_name
from climbout.session import WRITE_DEFAULTS, run_concurrently, set_defaults
from climbout.sources.files import Folder
from climbout.sources.scratch import new_scratch_dir

CATALOG_DIR = "_catalog"
PARTITION_COLUMN = "part"
COMPRESSION = "zstd"

# Limit the memory buffered for each file that a task has open.
SMALL_BUFFER_OPTIONS = {"parquet.page.size": 128 << 10, "parquet.block.size": 8 << 20}

# Version of the partitioning scheme. Partitions written under another version may contain any rows.
LAYOUT_VERSION = 2

_PUBLISH_LOCK = threading.Lock()


@dataclass(frozen=True)
class TableFiles:
    """A table snapshot: its schema and each directory's partition value (None if unpartitioned)."""

    schema: str
    folders: Mapping[str, str | None]

    @classmethod
    def none_like(cls, df: DataFrame) -> TableFiles:
        """Return an empty table with the schema of ``df``."""
        return cls(_schema_ddl(df), {})

    def holding(self, partitions: Collection[object]) -> TableFiles:
        """Prune to the directories that may contain rows of the given partitions."""
        selected = {None, *map(str, partitions)}
        folders = {
            folder: partition
            for folder, partition in self.folders.items()
            if partition in selected
        }
        return TableFiles(self.schema, folders)

    def unsplit(self) -> TableFiles:
        return TableFiles(self.schema, dict.fromkeys(self.folders))

    def carve(
        self, predicate: Callable[[str], bool], schema_df: DataFrame
    ) -> TableFiles:
        """Return the partitions matching ``predicate`` as a separate table with the schema of ``schema_df``."""
        return TableFiles(
            _schema_ddl(schema_df),
            {
                folder: None
                for folder, partition in self.folders.items()
                if predicate(partition)
            },
        )


class Warehouse:
    """The latest published tables under ``root``, or a new scratch warehouse if no root is given.

    An instance reads the snapshot it opened until its own next publish, so a report sees a consistent
    star schema. Each table must have a single writer at a time. Multiple processes can write to one
    warehouse only on a file system where rename fails if the target exists, such as HDFS.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or new_scratch_dir(spark))
        self.folder = Folder(spark, self.root)
        self._version = 0
        self._tables: dict[str, TableFiles] = {}
        self._batches: dict[str, int] = {}
        self._views: dict[str, str] = {}
        if catalog_files := self.folder.children(CATALOG_DIR):
            self._open(int(catalog_files[-1].removesuffix(".json")))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def read(
        self, name: str, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read a published table, optionally pruned to the directories that may contain ``partitions``."""
        if name not in self:
            raise LookupError(
                f"{self.root} has no table {name}, only {self.table_names}"
            )
        files = self._tables[name]
        return self.load(files if partitions is None else files.holding(partitions))

    def load(self, files: TableFiles) -> DataFrame:
        """Read a table snapshot, whether or not it has been published."""
        if not files.folders:
            fields = StructType.fromDDL(files.schema).fields
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in fields
            ]
            return self.spark.range(0).select(*null_columns).filter(F.lit(False))
        return self.spark.read.schema(files.schema).parquet(
            *map(self.folder.path, files.folders)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        gather: bool = True,
    ) -> TableFiles:
        """Write ``df`` without publishing it, in one subdirectory per value of ``partition_expr``.

        ``partition_expr`` must be low-cardinality and non-null. ``gather`` rebalances the rows by
        partition value, so that each task writes one large file instead of a small file per partition.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        if partition_expr is None:
            df.write.parquet(self.folder.path(folder), compression=COMPRESSION)
            return TableFiles(_schema_ddl(df), {folder: None})
        partitioned_df = df.withColumn(PARTITION_COLUMN, partition_expr)
        if gather:
            partitioned_df = partitioned_df.hint("rebalance", PARTITION_COLUMN)
        write_partitioned(partitioned_df, PARTITION_COLUMN, self.folder.path(folder))
        children = self.folder.children(folder)
        folders = {
            f"{folder}/{child}": child.removeprefix(f"{PARTITION_COLUMN}=")
            for child in children
        }
        return TableFiles(_schema_ddl(df), folders)

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_exprs: Mapping[str, Column] | None = None,
    ) -> dict[str, TableFiles]:
        """Write several tables concurrently without publishing them."""

        def write_table(name: str) -> TableFiles:
            return self.write(name, tables[name], (partition_exprs or {}).get(name))

        return dict(zip(tables, run_concurrently(self.spark, write_table, tables)))

    def extended(self, name: str, new_files: TableFiles) -> TableFiles:
        """Return a new snapshot that appends ``new_files`` to the published table, if there is one."""
        current_files = self._tables.get(name, new_files)
        return TableFiles(
            current_files.schema, {**current_files.folders, **new_files.folders}
        )

    def rewrite(
        self,
        name: str,
        partitions: Collection[object],
        partition_expr: Column,
        change: Callable[[DataFrame], DataFrame],
    ) -> TableFiles:
        """Apply ``change`` to only the directories of ``partitions`` and return the new snapshot.

        Existing rows are read already clustered by partition and are written as is. ``change`` should
        therefore avoid shuffling where possible, and recluster any rows it does shuffle by partition.
        """
        current_files = self._tables[name]
        if not partitions:
            return current_files
        affected_files = current_files.holding(partitions)
        new_files = self.write(
            name,
            change(self.load(affected_files)),
            partition_expr,
            gather=None in affected_files.folders.values(),
        )
        unchanged_folders = {
            key: value
            for key, value in current_files.folders.items()
            if key not in affected_files.folders
        }
        return TableFiles(new_files.schema, {**unchanged_folders, **new_files.folders})

    def draft(self, tables: Mapping[str, TableFiles]) -> Warehouse:
        """Return a copy of the warehouse that includes these unpublished tables, for chaining changes."""
        draft_warehouse = copy.copy(self)
        draft_warehouse._tables = {**self._tables, **tables}
        return draft_warehouse

    def publish(
        self,
        tables: Mapping[str, TableFiles | None],
        batch_ids: Mapping[str, int] | None = None,
        views: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically commit these tables along with the IDs of the micro-batches they include.

        A table mapped to None is dropped from the catalog.
        """
        with _PUBLISH_LOCK:
            while True:
                live_tables = {
                    name: files
                    for name, files in {**self._tables, **tables}.items()
                    if files
                }
                catalog = {
                    "layout": LAYOUT_VERSION,
                    "tables": {
                        name: asdict(files) for name, files in live_tables.items()
                    },
                    "batches": {**self._batches, **(batch_ids or {})},
                    "views": {**self._views, **(views or {})},
                }
                try:
                    self.folder.create_json(_catalog_file(self._version + 1), catalog)
                    break
                except FileExistsError:
                    self._open(self._version + 1)
            self._open(self._version + 1)
            for name in (
                {*tables, *(views or ())} & self._views.keys() & self._tables.keys()
            ):
                self._define_view(name)

    def expose(self, names: Collection[str], database: str | None = None) -> None:
        """Register tables as SQL views, which are refreshed whenever the tables are published again.

        Views in a ``database`` are visible to everyone sharing Spark's catalog; others are session-scoped.
        """
        if database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_name(database)}")
        self.publish(
            {}, views={name: database or self._views.get(name, "") for name in names}
        )

    def read_by_name(self, name: str) -> DataFrame:
        """Read an exposed table through its SQL view."""
        return self.spark.table(
            ".".join(map(sql_name, filter(None, (self._views[name], name))))
        )

    def replace(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> DataFrame:
        """Write and publish one table, then read it back."""
        self.publish({name: self.write(name, df, partition_expr)})
        return self.read(name)

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_exprs: Mapping[str, Column] | None = None,
    ) -> None:
        """Write several tables and publish them atomically."""
        self.publish(self.write_all(tables, partition_exprs))

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of a stream's last published micro-batch, or -1 if there is none."""
        return self._batches.get(stream_name, -1)

    def live_folders(self) -> list[str]:
        """List the data directories in use; a retention policy may delete all others."""
        folders = {
            folder for files in self._tables.values() for folder in files.folders
        }
        return sorted(map(self.folder.path, folders))

    def _open(self, version: int) -> None:
        catalog = self.folder.read_json(_catalog_file(version))
        self._version = version
        self._tables = {
            name: TableFiles(**files) for name, files in catalog["tables"].items()
        }
        self._batches = catalog["batches"]
        self._views = catalog.get("views", {})
        if catalog.get("layout") != LAYOUT_VERSION:
            self._tables = {
                name: files.unsplit() for name, files in self._tables.items()
            }

    def _define_view(self, name: str) -> None:
        files = self._tables[name]
        database = self._views[name]
        columns = self.load(TableFiles(files.schema, {})).dtypes
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {sql_name(column)}" for column, dtype in columns
        )
        select_list = ", ".join(sql_name(column) for column, _ in columns)
        root = unquote(self.folder.uri)
        selects = [
            f"SELECT {select_list} FROM parquet.{sql_name(f'{root}/{folder}')}"
            for folder in files.folders
        ]
        view_prefix = f"VIEW {sql_name(database)}." if database else "TEMPORARY VIEW "
        query = " UNION ALL ".join(selects) or f"SELECT {null_columns} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE {view_prefix}{sql_name(name)} AS {query}")


def write_partitioned(df: DataFrame, column: str, path: str) -> None:
    """Write Parquet partitioned by ``column``. A task sorts only if it sees very many distinct values."""
    set_defaults(df.sparkSession, WRITE_DEFAULTS)
    df.write.options(**SMALL_BUFFER_OPTIONS).partitionBy(column).parquet(
        path, compression=COMPRESSION
    )


def collect_partition_values(df: DataFrame, partition_expr: Column) -> list[object]:
    """Collect the distinct partition values in ``df``. These are years or months, so the list is short."""
    return [row[0] for row in df.select(partition_expr).distinct().collect()]


def _catalog_file(version: int) -> str:
    return f"{CATALOG_DIR}/{version:010d}.json"


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
