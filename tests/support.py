"""Test helpers for building small inputs, injecting job failures and comparing results."""

from __future__ import annotations

import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from welltally.sources.archive import SCHEMAS
from welltally.sources.lakehouse import Lakehouse, Table
from welltally.sqlfiles import load_sql

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def utc_timestamp(text: str) -> datetime:
    """Parse ``2024-03``, ``2024-03-05`` or ``2024-03-05 07:00`` as a UTC timestamp."""
    iso_text = f"{text}-01" if len(text) == len("2024-03") else text
    return datetime.fromisoformat(iso_text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table(
        {
            name: pa.array(values, ARROW_TYPES[data_type])
            for (name, data_type), values in zip(fields, columns, strict=True)
        }
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_parquet_file(directory: Path, schema: str, rows) -> None:
    """Add one Parquet file to a streaming source directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows), directory / f"{uuid.uuid4().hex}.parquet"
    )


def write_text_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_archive(directory: Path, **tables) -> str:
    """Write an archive with the given rows and return its path. Omitted tables are empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def reopen_lakehouse(lake: Lakehouse) -> Lakehouse:
    """Return a lakehouse over the same files with an empty catalog, simulating a new session."""
    return Lakehouse(lake.spark, f"test_{uuid.uuid4().hex}", lake.root.path)


def list_data_files(lake: Lakehouse, table: Table) -> set[Path]:
    return set(Path(urlparse(lake.data_folder(table).path).path).rglob("*.parquet"))


@contextmanager
def capture_shuffle_row_counts(spark: SparkSession):
    """Yield a list that is filled on exit with each stage's shuffle write record count."""
    spark_context = spark.sparkContext._jsc.sc()
    row_counts = []
    first_stage_id = spark_context.dagScheduler().nextStageId()
    yield row_counts
    spark_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, spark_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            row_counts.append(
                spark_context.statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteRecords()
            )


def quality_mark(lake: Lakehouse, table: Table) -> str:
    return (
        lake.spark.sql(f"SHOW TBLPROPERTIES {lake.full_name(table)} ('quality')")
        .first()
        .value
    )


@contextmanager
def crash_after(target, func_name: str):
    """Inject a failure right after ``target.func_name`` runs and expect the block to raise it."""
    original = getattr(target, func_name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("stopped on purpose")

    with patch.object(target, func_name, call_then_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def crash_mid_rewrite(lake: Lakehouse, table: Table, partition: str):
    """Inject and expect a failure after a rewrite empties ``partition``, before it is refilled."""

    def empty_partition_then_fail(*_):
        for file in list_data_files(lake, table):
            if file.parent.name == partition:
                file.unlink()
        raise OSError("stopped on purpose")

    with patch.object(
        Lakehouse, "_apply_rewrite", empty_partition_then_fail
    ), pytest.raises(OSError):
        yield


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order, with timestamps in UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str, query_name: str) -> tuple[list[str], list[tuple]]:
    """Run the named SQL query over an archive and return its column names and rows."""
    result = _run_sql_as_arrow(data_dir, query_name)
    return result.column_names, _to_tuples(result)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that rows are equal, including duplicates, within floating-point tolerance."""
    actual, expected = (
        collect_rows(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, data_dir: str, query_name: str, ordered: bool = False
) -> None:
    """Assert that ``df`` matches the named SQL query's result, as in :func:`assert_same_rows`.

    Only rows that aren't exactly equal are compared in Python.
    """
    actual, expected = df.toArrow(), _run_sql_as_arrow(data_dir, query_name)
    assert (actual.column_names, actual.num_rows) == (
        expected.column_names,
        expected.num_rows,
    )
    if not ordered:
        actual, expected = _sort_table(actual), _sort_table(expected)
    mismatch_mask = pa.repeat(False, actual.num_rows)
    for actual_col, expected_col in zip(actual.columns, expected.columns):
        null_mismatch = pc.xor(actual_col.is_null(), expected_col.is_null())
        mismatch_mask = pc.or_(
            mismatch_mask,
            pc.coalesce(pc.not_equal(actual_col, expected_col), null_mismatch),
        )
    assert_same_rows(
        *(_to_tuples(table.filter(mismatch_mask)) for table in (actual, expected)),
        ordered=True,
    )


def _run_sql_as_arrow(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(load_sql(query_name)).to_arrow_table()
    utc_columns = [
        (
            column.cast(ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result.columns
    ]
    return pa.table(utc_columns, names=result.column_names)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_table(table: pa.Table) -> pa.Table:
    keys = [
        pc.round(key, 5) if pa.types.is_floating(key.type) else key
        for key in table.columns
    ]
    sort_order = [(name, "ascending") for name in table.column_names]
    return table.take(
        pc.sort_indices(pa.table(keys, names=table.column_names), sort_order)
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return repr(got) == repr(wanted) or math.isclose(
            got, wanted, rel_tol=1e-10, abs_tol=1e-8
        )
    return got == wanted


def _sort_key(row: tuple) -> list:
    values = (round(value, 5) if isinstance(value, float) else value for value in row)
    return [(0, 0) if value is None else (1, value) for value in values]
