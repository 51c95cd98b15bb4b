"""Parquet tables in one catalog schema, with crash-safe writes that never lose stored rows.

Every table is a regular external table under the schema's root. Table definitions (columns and data
folder) and views are also persisted next to the data, so a session without a persistent metastore
can register them again. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import secrets
import threading
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from welltally.errors import MissingInputError
from welltally.session import TABLE_WRITE_CONF, temporary_conf_defaults
from welltally.sources.files import TempFolder, HadoopPath
from welltally.sources.scratch import create_scratch_folder, write_parquet
from welltally.sources.streams import build_file_stream_reader

PENDING_MARKER = "_PENDING"
APPLIED_MARKER = "_APPLIED"
VIEW_FOLDER = "views"
# A write commits every finished task under its attempt ID, which defaults to 0. A unique ID per
# write prevents it from committing files that a killed job left uncommitted.
WRITE_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class Partition:
    """A table's partition column, with an expression to derive it if the input lacks it."""

    column: str
    derive: Callable[[], Column] | None = None

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df`` if it is derived."""
        return df.withColumn(self.column, self.derive()) if self.derive else df

    def gather(self, df: DataFrame) -> DataFrame:
        """Like :meth:`assign`, but also rebalance by a derived column, splitting skewed values."""
        return self.assign(df).hint("rebalance", self.column) if self.derive else df


@dataclass(frozen=True)
class Table:
    """A table's name, description, keys and partitioning.

    A frequently updated table stores its new row versions in a small ``revisions`` table.
    """

    name: str
    quality: str
    comment: str
    keys: tuple[str, ...] = ()
    partition: Partition | None = None
    revisions: Table | None = None


@dataclass(frozen=True)
class _TableDefinition:
    version: int
    folder: str
    columns: dict[str, str]


class Lakehouse:
    """Manages the tables, views and streaming checkpoints of one schema."""

    def __init__(
        self, spark: SparkSession, schema: str, root: str | None = None
    ) -> None:
        """Open or create ``schema``. Files go under ``root``, by default the schema's location."""
        self.spark = spark
        self.schema = schema
        if root is None:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
            self.root = HadoopPath(spark, spark.catalog.getDatabase(schema).locationUri)
        else:
            self.root = HadoopPath(spark, root).qualified()
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_string(self.root.path)}"
            )
        self._definitions: dict[str, _TableDefinition] = {}
        self._lock = threading.RLock()
        for view_dir in (self.root / VIEW_FOLDER).children():
            if metadata := view_dir.latest_note():
                self._register_view(view_dir.name, **metadata)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the cluster's checkpoint directory."""
        folder = create_scratch_folder(spark)
        return cls(spark, folder.name, folder.path)

    def full_name(self, table: Table) -> str:
        """Return the schema-qualified table name."""
        return f"{self.schema}.{table.name}"

    def checkpoint_path(self, table: Table) -> str:
        """Return the checkpoint location of the stream that writes to ``table``."""
        return (self.root / table.name / "checkpoint").path

    def exists(self, table: Table) -> bool:
        """Return whether the table was created, in this session or an earlier one."""
        return self._open(table) is not None

    def data_folder(self, table: Table) -> HadoopPath:
        """Return the folder containing the table's current data files."""
        return self.root / table.name / self._require(table).folder

    def read(self, table: Table) -> DataFrame:
        """Refresh the table and return its current rows."""
        self._require(table)
        self.spark.catalog.refreshTable(self.full_name(table))
        return self.spark.table(self.full_name(table))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read a partitioned table as a stream with at-least-once semantics.

        A rewritten partition is emitted again in full. Missing files are therefore safe to ignore:
        the files that replaced them contain all of their rows.
        """
        reader = build_file_stream_reader(
            self.spark, self.read(table).schema, files_per_batch
        )
        return reader.option("ignoreMissingFiles", True).parquet(
            self.data_folder(table).path
        )

    def quality_mark(self, table: Table) -> str | None:
        """Return the ``quality`` table property from the catalog."""
        self._require(table)
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(table)}")
        return dict(properties.collect()).get("quality")

    def partitions(self, table: Table) -> list[str]:
        """Return the table's partition values, parsed from its folder names."""
        name_parts = (
            folder.name.partition("=") for folder in self.data_folder(table).children()
        )
        return [
            value for column, _, value in name_parts if column == table.partition.column
        ]

    def create_view(self, name: str, query: str, **tables: Table) -> DataFrame:
        """Create or replace a persistent view; ``query`` names unpartitioned ``tables`` in braces."""
        sources = {
            key: [table.name, table.quality, table.comment]
            for key, table in tables.items()
        }
        self._register_view(name, query, sources)
        view_dir = self.root / VIEW_FOLDER / name
        metadata = {"query": query, "sources": sources}
        if view_dir.latest_note() != metadata:
            view_dir.add_note(metadata)
        return self.read_view(name)

    def read_view(self, name: str) -> DataFrame:
        """Return the view's current rows."""
        if not self.spark.catalog.tableExists(f"{self.schema}.{name}"):
            raise MissingInputError(
                f"View {self.schema}.{name} does not exist. Publish it first."
            )
        return self.spark.table(f"{self.schema}.{name}")

    def declare(self, table: Table, columns: Sequence[tuple[str, str]]) -> None:
        """Create an empty table from (name, type) ``columns`` if it does not exist."""
        with self._lock:
            if not self.exists(table):
                self._define(table, _TableDefinition(0, "data", dict(columns)))
                self.data_folder(table).publish("_CREATED")

    def add_columns(self, table: Table, columns: Sequence[tuple[str, str]]) -> None:
        """Add any missing ``columns`` to the table schema. They are null for existing rows."""
        definition = self._require(table)
        if new_columns := {
            name: data_type
            for name, data_type in columns
            if name not in definition.columns
        }:
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD COLUMNS ({_format_column_ddl(new_columns)})"
            )
            merged_columns = definition.columns | new_columns
            self._define(
                table,
                _TableDefinition(
                    definition.version + 1, definition.folder, merged_columns
                ),
            )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite an unpartitioned table's data and schema; ``df`` may read from that table.

        The table alternates between two folders and switches only once the inactive one is fully
        written, so a failure at any point leaves the previous data intact.
        """
        version = self._require(table).version + 1 if self.exists(table) else 0
        definition = _TableDefinition(version, f"data_{version % 2}", dict(df.dtypes))
        write_parquet(
            df, (self.root / table.name / definition.folder).path, "overwrite"
        )
        self._define(table, definition)

    def append(self, table: Table, df: DataFrame, gathered: bool = False) -> None:
        """Append ``df`` to a partitioned table.

        Set ``gathered`` to skip the shuffle if ``df`` is already clustered by partition.
        """
        apply_partitioning = (
            table.partition.assign if gathered else table.partition.gather
        )
        self._write_partitions(table, apply_partitioning(df), "append")

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``. Rerun after a failure."""
        self._write_partitions(table, table.partition.gather(df), "overwrite")

    def rewrite_partitions(
        self, table: Table, df: DataFrame, partition_values: Sequence[int] = ()
    ) -> None:
        """Like :meth:`replace_partitions`, for a ``df`` that reads the partitions it overwrites.

        ``df`` cannot be recomputed once the overwrite has started, so it is staged first and
        :meth:`finish_rewrites` can complete an interrupted overwrite. Partitions listed in
        ``partition_values`` are overwritten even if ``df`` has no rows for them.
        """
        staging_dir = TempFolder(self.root / table.name / "rewrites", "rewrite")
        write_parquet(df, staging_dir.path)
        staging_dir.publish(PENDING_MARKER, json.dumps(list(partition_values)))
        self._apply_rewrite(table, staging_dir)
        staging_dir.discard()

    def finish_rewrites(self, table: Table) -> None:
        """Apply rewrites left pending by a failed job. The writer calls this before reading."""
        for staging_dir in (self.root / table.name / "rewrites").children():
            if (staging_dir / PENDING_MARKER).exists():
                self._apply_rewrite(table, staging_dir)

    def _apply_rewrite(self, table: Table, staging_dir: HadoopPath) -> None:
        schema = _format_column_ddl(self._require(table).columns)
        staged_df = self.spark.read.schema(schema).parquet(staging_dir.path)
        written_values = self._write_partitions(table, staged_df, "overwrite")
        partition_col = table.partition.column
        for value in set(json.loads((staging_dir / PENDING_MARKER).read_text())) - set(
            written_values
        ):
            partition_dir = self.data_folder(table) / f"{partition_col}={value}"
            staged_df.drop(partition_col).limit(0).write.parquet(
                partition_dir.path, mode="overwrite"
            )
        (staging_dir / PENDING_MARKER).rename(staging_dir / APPLIED_MARKER)

    def _write_partitions(self, table: Table, df: DataFrame, mode: str) -> list:
        self.declare(table, df.dtypes)
        partition_col = table.partition.column
        observation = Observation()
        writer = (
            df.observe(observation, F.collect_set(partition_col).alias("values"))
            .write.option("partitionOverwriteMode", "dynamic")
            .option(WRITE_ATTEMPT_OPTION, secrets.randbits(31))
        )
        try:
            with temporary_conf_defaults(df.sparkSession, TABLE_WRITE_CONF):
                writer.parquet(
                    self.data_folder(table).path, mode, partitionBy=partition_col
                )
            if written_values := observation.get["values"]:
                partition_specs = " ".join(
                    f"PARTITION ({partition_col} = {_quote_sql_string(str(v))})"
                    for v in written_values
                )
                self.spark.sql(
                    f"ALTER TABLE {self.full_name(table)} ADD IF NOT EXISTS {partition_specs}"
                )
        except BaseException:
            # Files and catalog may be out of sync; evict the definition so reopening repairs it.
            self._definitions.pop(table.name, None)
            raise
        return written_values

    def _require(self, table: Table) -> _TableDefinition:
        definition = self._open(table)
        if definition is None:
            raise MissingInputError(
                f"Table {self.full_name(table)} does not exist. Run the job that writes it first."
            )
        return definition

    def _open(self, table: Table) -> _TableDefinition | None:
        with self._lock:
            if table.name not in self._definitions:
                if metadata := (self.root / table.name / "definitions").latest_note():
                    self._register(table, _TableDefinition(**metadata))
                    if table.partition:
                        self.spark.catalog.recoverPartitions(self.full_name(table))
            return self._definitions.get(table.name)

    def _define(self, table: Table, definition: _TableDefinition) -> None:
        with self._lock:
            self._definitions.pop(table.name, None)
            (self.root / table.name / "definitions").add_note(asdict(definition))
            self._register(table, definition)

    def _register_view(
        self, name: str, query: str, sources: dict[str, list[str]]
    ) -> None:
        tables = {key: Table(*source) for key, source in sources.items()}
        for table in tables.values():
            self._require(table)
        table_names = {key: self.full_name(table) for key, table in tables.items()}
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.schema}.{name} AS {query.format(**table_names)}"
        )

    def _register(self, table: Table, definition: _TableDefinition) -> None:
        name = self.full_name(table)
        location = _quote_sql_string((self.root / table.name / definition.folder).path)
        is_registered = self.spark.catalog.tableExists(name)
        if is_registered and dict(self.spark.table(name).dtypes) == definition.columns:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            if is_registered:
                self.spark.sql(f"DROP TABLE {name}")
            partition_clause = (
                f"PARTITIONED BY ({table.partition.column})" if table.partition else ""
            )
            self.spark.sql(
                f"""CREATE TABLE {name} ({_format_column_ddl(definition.columns)}) USING parquet
                    {partition_clause} LOCATION {location} COMMENT {_quote_sql_string(table.comment)}
                    TBLPROPERTIES (quality = {_quote_sql_string(table.quality)})"""
            )
        self._definitions[table.name] = definition


def _format_column_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
