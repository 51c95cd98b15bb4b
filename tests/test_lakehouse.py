"""Tests for lakehouse tables: state after an interrupted write and files rewritten by upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    quality_mark,
    reopen_lakehouse,
    capture_shuffle_row_counts,
    crash_mid_rewrite,
)
from welltally.errors import MissingInputError
from welltally.jobs.compaction import compact_partitions
from welltally.operators import footprint
from welltally.operators.upsert import upsert
from welltally.sources.lakehouse import Partition, Table
from welltally.sources.scratch import staged_table

UNPARTITIONED_TABLE = Table("plain", "gold", "The operator's notes", ("key",))
PARTITIONED_TABLE = Table(
    "parted", "silver", "Notes by part", ("key",), Partition("part")
)
NOTES_SCHEMA = "key int, note string, part int"
EXISTING_ROWS = [(None, "old", 0), (1, "old", 0), (2, "old", 1), (3, "old", 2)]


def test_missing_table_error_includes_table_name(lake):
    with pytest.raises(MissingInputError, match="plain does not exist"):
        lake.read(UNPARTITIONED_TABLE)


def test_table_overwritten_from_itself_is_readable_in_new_session(spark, lake):
    lake.replace(UNPARTITIONED_TABLE, make_df(spark, NOTES_SCHEMA, EXISTING_ROWS))
    lake.replace(
        UNPARTITIONED_TABLE,
        lake.read(UNPARTITIONED_TABLE).selectExpr("sum(key) AS total"),
    )
    lake.replace(
        UNPARTITIONED_TABLE,
        lake.read(UNPARTITIONED_TABLE).selectExpr("total + 1 AS total"),
    )
    for lakehouse in (lake, reopen_lakehouse(lake)):
        assert_same_rows(lakehouse.read(UNPARTITIONED_TABLE).select("total"), [(7,)])
        assert quality_mark(lakehouse, UNPARTITIONED_TABLE) == "gold"
        assert (
            spark.catalog.getTable(lakehouse.full_name(UNPARTITIONED_TABLE)).description
            == UNPARTITIONED_TABLE.comment
        )


def test_failed_replace_preserves_existing_rows(spark, lake):
    lake.replace(UNPARTITIONED_TABLE, make_df(spark, NOTES_SCHEMA, EXISTING_ROWS))
    failing_df = lake.read(UNPARTITIONED_TABLE).withColumn(
        "note", F.expr("if(key = 3, raise_error('no'), 'new')")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        lake.replace(UNPARTITIONED_TABLE, failing_df)
    assert_same_rows(lake.read(UNPARTITIONED_TABLE), EXISTING_ROWS)
    assert_same_rows(reopen_lakehouse(lake).read(UNPARTITIONED_TABLE), EXISTING_ROWS)


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_upsert_is_null_safe_and_idempotent(spark, lake, table):
    changes = [(None, "new", 0), (4, "new", 0), (5, None, 7)]
    for rows in (EXISTING_ROWS, changes, changes, []):
        upsert(lake, table, make_df(spark, NOTES_SCHEMA, rows))
    assert_same_rows(lake.read(table), EXISTING_ROWS[1:] + changes)


@pytest.mark.parametrize(
    "words", [footprint.FILTER_WORDS, 1], ids=["roomy", "saturated"]
)
def test_key_filter_saturation_does_not_affect_results(spark, lake, monkeypatch, words):
    monkeypatch.setattr(footprint, "FILTER_WORDS", words)
    changes = [
        (None, "new", 0),
        (2, "new", 1),
        *((key, "new", 1) for key in range(10, 300)),
    ]
    batch_df = make_df(spark, NOTES_SCHEMA, changes)
    upsert(lake, PARTITIONED_TABLE, make_df(spark, NOTES_SCHEMA, EXISTING_ROWS))
    key_filter = footprint.PartitionKeyFilter(batch_df, PARTITIONED_TABLE)
    existing_df = lake.read(PARTITIONED_TABLE)
    assert_same_rows(
        key_filter.narrow(existing_df),
        EXISTING_ROWS[:3] if words == 1 else EXISTING_ROWS[::2],
    )
    assert_same_rows(key_filter.matching(existing_df), EXISTING_ROWS[::2])
    assert_same_rows(key_filter.others(existing_df), EXISTING_ROWS[1::2])
    upsert(lake, PARTITIONED_TABLE, batch_df)
    assert_same_rows(lake.read(PARTITIONED_TABLE), changes + EXISTING_ROWS[1::2])


def test_large_upsert_does_not_shuffle_affected_partitions(spark, lake, settings):
    def make_notes_df(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "int(id) AS key", "'note' AS note", "0 AS part"
        )

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    upsert(lake, PARTITIONED_TABLE, make_notes_df(0, 2_000_000))
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        upsert(lake, PARTITIONED_TABLE, make_notes_df(1_999_000, 2_599_000))
    assert (
        max(shuffle_counts) == 600_000
        and lake.read(PARTITIONED_TABLE).count() == 2_599_000
    )


def test_compacts_only_partitions_with_too_many_small_files(spark, lake):
    batches = [EXISTING_ROWS, [(7, "new", 0)], [(8, "new", 0), (9, "new", 1)]]
    for rows in batches:
        lake.append(PARTITIONED_TABLE, make_df(spark, NOTES_SCHEMA, rows).coalesce(1))
    compact_partitions(lake, PARTITIONED_TABLE, max_small_files=2)
    assert_same_rows(lake.read(PARTITIONED_TABLE), sum(batches, []))
    partition_dirs = sorted(
        file.parent.name for file in list_data_files(lake, PARTITIONED_TABLE)
    )
    assert partition_dirs == ["part=0", "part=1", "part=1", "part=2"]


def test_upsert_rewrites_only_partitions_with_changed_rows(spark, lake):
    upsert(lake, PARTITIONED_TABLE, make_df(spark, NOTES_SCHEMA, EXISTING_ROWS))
    files_before = list_data_files(lake, PARTITIONED_TABLE)
    upsert(
        lake,
        PARTITIONED_TABLE,
        make_df(spark, NOTES_SCHEMA, [(1, "new", 0), (2, "old", 1), (9, "new", 2)]),
    )
    files_after = list_data_files(lake, PARTITIONED_TABLE)
    assert {file.parent.name for file in files_before - files_after} == {"part=0"}
    assert {file.parent.name for file in files_after - files_before} == {
        "part=0",
        "part=2",
    }


def test_next_upsert_recovers_partition_emptied_by_interrupted_rewrite(spark, lake):
    upsert(lake, PARTITIONED_TABLE, make_df(spark, NOTES_SCHEMA, EXISTING_ROWS))
    with crash_mid_rewrite(lake, PARTITIONED_TABLE, "part=0"):
        upsert(
            lake, PARTITIONED_TABLE, make_df(spark, NOTES_SCHEMA, [(None, "new", 0)])
        )
    lake = reopen_lakehouse(lake)
    upsert(lake, PARTITIONED_TABLE, make_df(spark, NOTES_SCHEMA, [(8, "new", 0)]))
    assert_same_rows(
        lake.read(PARTITIONED_TABLE),
        [(None, "new", 0), (8, "new", 0), *EXISTING_ROWS[1:]],
    )


def test_staged_table_uses_configured_checkpoint_directory(spark):
    checkpoint_uri = f"file://{spark.conf.get('spark.checkpoint.dir')}/"
    with staged_table(spark, make_df(spark, NOTES_SCHEMA, EXISTING_ROWS)) as staged_df:
        assert_same_rows(staged_df, EXISTING_ROWS)
        assert all(file.startswith(checkpoint_uri) for file in staged_df.inputFiles())
