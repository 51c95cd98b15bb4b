"""Test bronze CSV ingestion: lossless round trips and exactly-once processing across restarts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    list_data_files,
    write_text_file,
    quality_mark,
    reopen_lakehouse,
    collect_rows,
    crash_after,
)
from welltally.errors import MissingInputError
from welltally.functions.csv_text import RECORDS_PER_BLOCK, split_blocks, split_records
from welltally.quality_log import read_ingested_counts
from welltally.sources.feeds import COSTS, PRICES, PRODUCTION
from welltally.sources.landing import LandingZone
from welltally.streaming import bronze
from welltally.streaming.bronze import (
    bronze_costs,
    bronze_prices,
    bronze_production,
    update_bronze,
)
from welltally.tables import BRONZE, MALFORMED

HEADER = "pozo_id,fecha,aceite_bbl,gas_m3,agua_bbl\n"
QUERIES = {PRODUCTION: bronze_production, COSTS: bronze_costs, PRICES: bronze_prices}


@pytest.mark.parametrize("feed", QUERIES, ids=lambda feed: feed.name)
def test_rows_round_trip_through_csv(spark, awkward_archive, awkward_rows, feed):
    rows = [tuple(value or None for value in row) for row in awkward_rows[feed.archive]]
    result_df = QUERIES[feed](spark, awkward_archive)
    assert result_df.columns == [*feed.columns, "_source"]
    valid_rows = [row for row in rows if row[0] or feed is not PRODUCTION]
    assert_same_rows(result_df.drop("_source"), valid_rows)
    assert all(
        f"/{feed.name}/" in path for (path,) in collect_rows(result_df, "_source")
    )


def test_empty_feed_returns_no_rows(spark, empty_archive):
    assert collect_rows(bronze_production(spark, empty_archive)) == []


def test_ingests_and_counts_each_file_exactly_once_across_restarts(lake, tmp_path):
    feed_dir = tmp_path / "production"
    landing_dir = str(tmp_path)
    write_text_file(
        feed_dir / "a.csv",
        HEADER + "W1,2025-01-01,5,1,1\n" * 2 + ",2025-01-01,-1,1,1\n",
    )
    write_text_file(feed_dir / "site" / "b.csv", HEADER + "W2,2025-01-01,s/d,1,1\n")
    with crash_after(bronze, "log_counts"):
        update_bronze(lake, PRODUCTION, landing_dir, files_per_batch=1)

    lake = reopen_lakehouse(lake)
    update_bronze(lake, PRODUCTION, landing_dir)
    write_text_file(feed_dir / "restored.csv", HEADER + "W3,2020-01-01,7,1,1\n")
    os.utime(feed_dir / "restored.csv", (1e9, 1e9))
    for _ in range(2):
        update_bronze(lake, PRODUCTION, landing_dir)

    bronze_df = lake.read(BRONZE[PRODUCTION]).filter(
        "source_file = _source AND landed_at IS NOT NULL"
    )
    assert_same_rows(
        bronze_df.selectExpr(
            "pozo_id", "aceite_bbl", "substring_index(_source, '/', -1)"
        ),
        [
            *[("W1", "5", "a.csv")] * 2,
            ("W2", "s/d", "b.csv"),
            ("W3", "7", "restored.csv"),
        ],
    )
    assert_same_rows(
        read_ingested_counts(lake).drop("table_name"),
        [("valid_oil", 3, 2), ("not_null_pozo", 4, 1)],
    )
    assert quality_mark(lake, BRONZE[PRODUCTION]) == "bronze"


def test_uses_per_file_headers_and_evolves_schema_for_new_columns(lake, tmp_path):
    write_text_file(
        tmp_path / "prices" / "a.csv",
        "\N{BOM}PRECIO_USD_BBL,fecha\r\n70.5,2025-01-01\r\n",
    )
    update_bronze(lake, PRICES, str(tmp_path))
    write_text_file(
        tmp_path / "prices" / "b.csv", "fecha,Presión (bar),period\n2025-02-01,8,Q1"
    )
    write_text_file(
        tmp_path / "prices" / "c.csv", "precio_usd_bbl,fecha\n72,2025-03-01\n"
    )
    with crash_after(bronze, "_store_rows"):
        update_bronze(lake, PRICES, str(tmp_path))
    update_bronze(lake := reopen_lakehouse(lake), PRICES, str(tmp_path))
    assert_same_rows(
        lake.read(BRONZE[PRICES]).select(
            *PRICES.fields, "presión %28bar%29", "%70eriod"
        ),
        [
            ("2025-01-01", "70.5", None, None),
            ("2025-02-01", None, "8", "Q1"),
            ("2025-03-01", "72", None, None),
        ],
    )


@pytest.mark.parametrize("one_line_rows", [False, True])
def test_quarantines_and_counts_malformed_lines_without_losing_valid_rows(
    lake, tmp_path, one_line_rows
):
    # Synthetic errors: a decimal comma, an unclosed quote, a stray closing quote, a truncated line.
    malformed_lines = [
        "W1,2024-01-01,12,5,900,3",
        'W2,2024-01-01,"7,1,1',
        'W4,2024-01-01,7,1,1"',
        "W6,20",
    ]
    lines = [
        *malformed_lines[:2],
        "W3,2024-01-01,8,1,1",
        malformed_lines[2],
        '"W5",,"9,5",,',
        malformed_lines[3],
    ]
    write_text_file(tmp_path / "production" / "a.csv", HEADER + "\n".join(lines))
    update_bronze(
        lake, PRODUCTION, LandingZone(str(tmp_path), one_line_rows=one_line_rows)
    )

    bronze_df = lake.read(BRONZE[PRODUCTION]).select("pozo_id", "aceite_bbl")
    assert_same_rows(bronze_df, [("W3", "8"), ("W5", "9,5")])
    quarantined_df = lake.read(MALFORMED[PRODUCTION]).selectExpr(
        "right(file_path, 5)", "line"
    )
    assert_same_rows(quarantined_df, [("a.csv", line) for line in malformed_lines])
    counts_df = read_ingested_counts(lake).filter("rule_name = 'well_formed'")
    assert collect_rows(counts_df, "passed", "failed") == [(2, 4)]


def test_splits_large_file_of_one_line_rows_across_tasks(lake, tmp_path):
    wells = [(f"W{number}",) for number in range(30_000)]
    lines = "".join(f"{well},2025-01-01,5,1,1\n" for (well,) in wells)
    write_text_file(tmp_path / "production" / "all.csv", HEADER + lines)
    update_bronze(lake, PRODUCTION, LandingZone(str(tmp_path), one_line_rows=True))
    assert_same_rows(lake.read(BRONZE[PRODUCTION]).select("pozo_id"), wells)
    assert len(list_data_files(lake, BRONZE[PRODUCTION])) > 1


def test_raises_on_missing_directory_or_header_mismatch(lake, tmp_path):
    with pytest.raises(MissingInputError, match="costs feed has no folder"):
        update_bronze(lake, COSTS, str(tmp_path))
    write_text_file(tmp_path / "costs" / "a.csv", "pozo_id,fecha,opex_usd\n")
    write_text_file(tmp_path / "costs" / "b.csv", "fecha,pozo_id,opex_usd\n")
    with pytest.raises(Exception, match="csv has another header"):
        update_bronze(lake, COSTS, LandingZone(str(tmp_path), one_line_rows=True))


@pytest.mark.parametrize("size", [1, 2, 5])
def test_splitting_into_blocks_preserves_records(spark, size):
    # Random files built from CSV special characters, most of them with malformed quoting.
    fragments = ["a", "é", ",", '"', '"', "\n", "\r\n", "\r", "\ufeff"]
    rng = random.Random(size)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    files_df = spark.createDataFrame(
        [(t, t.removeprefix("\ufeff")) for t in texts], ["text", "bare"]
    )
    records_by_block = F.transform(split_blocks(F.col("text"), size), split_records)
    for blocks, records in files_df.select(
        records_by_block, split_records(F.col("bare"))
    ).collect():
        assert all(1 <= len(block) <= size for block in blocks)
        assert [record for block in blocks for record in block] == records


def test_multi_block_file_uses_one_header_and_keeps_all_rows(lake, tmp_path):
    wells = [f"W{n}" for n in range(2 * RECORDS_PER_BLOCK + 5)]
    lines = "".join(f'{well},2025-01-01,"see\nnote",1,1\n' for well in wells)
    write_text_file(
        tmp_path / "production" / "a.csv",
        "\ufeff" + "\n" * RECORDS_PER_BLOCK + HEADER + lines,
    )
    update_bronze(lake, PRODUCTION, str(tmp_path))
    bronze_df = lake.read(BRONZE[PRODUCTION]).select("pozo_id", "aceite_bbl")
    assert_same_rows(bronze_df, [(well, "see\nnote") for well in wells])
    assert not lake.exists(MALFORMED[PRODUCTION])
