"""Tests for ingesting CSV uploads from real directories. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    write_text_file,
    reopen_lakehouse,
    collect_rows,
    run_sql,
    crash_after,
)
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.landing import stream_upload_folder
from welltally.streaming.uploads import (
    bronze_schema_evolution,
    update_uploads,
    update_wide_uploads,
)
from welltally.tables import (
    MALFORMED_UPLOADS,
    MALFORMED_WIDE_UPLOADS,
    UPLOADS,
    WIDE_UPLOADS,
)


@pytest.fixture
def upload(spark, tmp_path):
    """Return a function that adds a file to the upload directory and returns a stream over it."""

    def add_file(path: str, text: str):
        write_text_file(tmp_path / "uploads" / path, text)
        return stream_upload_folder(spark, str(tmp_path / "uploads"))

    return add_file


def test_each_line_is_stored_or_quarantined_exactly_once_after_restart(lake, upload):
    with crash_after(Lakehouse, "replace_partitions"):
        update_uploads(
            lake, upload("costs/a.csv", "opex_usd,POZO_ID,horas\n5,C1,8\n12,5,C2,8\n")
        )
    lake = reopen_lakehouse(lake)
    update_uploads(lake, upload("prices/2025/b.csv", 'fecha\n2025-01-01\n"2025-02'))

    assert_same_rows(
        lake.read(UPLOADS).select(
            "feed", "pozo_id", "fecha", "opex_usd", "extra_fields"
        ),
        [
            ("costs", "C1", None, "5", "horas=8"),
            ("prices", None, "2025-01-01", None, None),
        ],
    )
    assert_same_rows(
        lake.read(MALFORMED_UPLOADS).selectExpr(
            "right(file_path, 5)", "data_line_no", "line"
        ),
        [("a.csv", 2, "12,5,C2,8"), ("b.csv", 2, '"2025-02')],
    )


def test_schema_evolution_adds_new_columns_and_rescues_type_mismatches(lake, upload):
    update_wide_uploads(lake, upload("costs/a.csv", "pozo_id,horas\nC1,8\n"))
    with crash_after(Lakehouse, "add_columns"):
        stream = upload("costs/b.csv", "pozo_id,visita,horas\nC2,2025-1-2,n/a\n")
        update_wide_uploads(lake, stream)
    lake = reopen_lakehouse(lake)
    update_wide_uploads(
        lake, upload("costs/c.csv", "pozo_id,bar,a b,feed\nC3,1.5,x,y\nC4,2,,\n")
    )

    wide_df = lake.read(WIDE_UPLOADS)
    assert_same_rows(
        wide_df.selectExpr(
            "pozo_id", "horas", "visita", "bar", "`a b`", "`%66eed`", "_rescued"
        ),
        [
            ("C1", 8, None, None, None, None, None),
            ("C2", None, date(2025, 1, 2), None, None, None, [("horas", "n/a")]),
            ("C3", None, None, 1.5, "x", "y", None),
            ("C4", None, None, 2.0, None, None, None),
        ],
    )


def test_infers_types_for_arbitrary_headers_without_losing_lines(lake, upload):
    headers = ["Presión", "horas op", "a`b.c", "", *(f"c{i}" for i in range(501))]
    values = ["1.5", "8", "2025-01-02", "x", *map(str, range(501))]
    update_wide_uploads(
        lake, upload("costs/a.csv", f"{','.join(headers)}\n{','.join(values)}\n1,2")
    )
    wide_df = lake.read(WIDE_UPLOADS)
    assert collect_rows(
        wide_df, "presión", "horas op", "a%60b%2ec", "%", "c500", "_rescued"
    ) == [(1.5, 8, date(2025, 1, 2), "x", 500, None)]
    assert collect_rows(lake.read(MALFORMED_WIDE_UPLOADS), "data_line_no", "line") == [
        (2, "1,2")
    ]


@pytest.mark.parametrize("tables", ["archive", "awkward_archive", "empty_archive"])
def test_wide_table_contains_every_well_formed_line(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    columns, expected_rows = run_sql(data_dir, "upload_csv_ingest")
    wide_df = bronze_schema_evolution(spark, data_dir)
    assert_same_rows(wide_df.select(columns[:-1]), [row[:-1] for row in expected_rows])
    extra_fields_df = wide_df.drop(*columns).dropna(how="all")
    assert extra_fields_df.count() == sum(row[-1] is not None for row in expected_rows)
