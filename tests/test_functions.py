"""Tests that compare column expressions with pure Python. The malformed input is synthetic."""

from __future__ import annotations

import csv
import math
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.support import utc_timestamp, make_df, collect_rows
from welltally.functions.calendar import (
    month_start,
    month_start_after,
    period_from_timestamp,
    to_utc_date,
)
from welltally.functions.csv_text import split_fields
from welltally.functions.numeric import round_half_away
from welltally.functions.parsing import parse_date, parse_integer, parse_number

MUTATION_CHARS = ["", *"019-+.,eEdDfFxpT: \t\n\0\x7f\N{NO-BREAK SPACE}５"]


def generate_single_char_edits(texts) -> set[str]:
    """Return every variant of the texts with one character inserted, replaced or deleted."""
    return {
        text[:position] + char + text[position + n_replaced :]
        for text in texts
        for position in range(len(text) + 1)
        for char in MUTATION_CHARS
        for n_replaced in (0, 1)
    }


def reference_parse_date(text: str) -> date | None:
    match = re.fullmatch(
        r" *(\d{4})-(\d\d?)-(\d\d?)(?:[ T].*)?", text, re.ASCII | re.DOTALL
    )
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def reference_parse_number(text: str) -> float | None:
    is_decimal = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def reference_parse_integer(text: str) -> int | None:
    is_integer = re.fullmatch(r" *[+-]?\d+ *", text, re.ASCII)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


@pytest.mark.parametrize(
    ("parse", "plain", "seeds"),
    [
        (
            parse_date,
            reference_parse_date,
            {*EDGE_CASE_DATES, *generate_single_char_edits(["2024-2-29"])},
        ),
        (
            parse_number,
            reference_parse_number,
            {
                *EDGE_CASE_NUMBERS,
                "0x1.8p1",
                "-1.5e999",
                *generate_single_char_edits(["0.25"]),
            },
        ),
        (
            parse_integer,
            reference_parse_integer,
            {*EDGE_CASE_NUMBERS, str(2**63), str(-(2**63))},
        ),
    ],
    ids=["dates", "numbers", "integers"],
)
def test_parsers_accept_exactly_their_grammar(spark, parse, plain, seeds):
    texts_df = make_df(
        spark,
        "text string",
        [(text,) for text in generate_single_char_edits(seeds - {None})],
    )
    parsed = collect_rows(texts_df.select("text", parse("text")))
    assert [(text, value) for text, value in parsed if value != plain(text)] == []


def test_split_fields_matches_strict_csv_reader(spark):
    def reference_split_fields(line: str) -> list[str] | None:
        field_pattern = r'("([^"]|"")*"|[^",]*)'
        return (
            next(csv.reader([line]))
            if re.fullmatch(f"{field_pattern}(,{field_pattern})*", line)
            else None
        )

    lines = [
        ("".join(chars),)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    parsed = collect_rows(
        make_df(spark, "line string", lines).select("line", split_fields(F.col("line")))
    )
    assert [
        (line, fields)
        for line, fields in parsed
        if fields != reference_split_fields(line)
    ] == []


def test_rounded_products_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randint(-9999, 9999) / 100, rng.randint(1, 10**6) / 10) for _ in range(999)
    ]
    rounded_df = make_df(spark, "price double, oil double", pairs).select(
        "price", "oil", round_half_away("(price * oil)", 2)
    )
    for price, oil, revenue in collect_rows(rounded_df):
        exact = Decimal(str(price)) * Decimal(str(oil))
        assert revenue == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_calendar_functions_use_utc(spark):
    timestamps_df = make_df(
        spark,
        "t timestamp",
        [(utc_timestamp("2024-03-01 00:30"),), (utc_timestamp("1969-12-31 23:00"),)],
    )
    result_df = timestamps_df.withColumn("day", to_utc_date("t")).select(
        "day", month_start("day"), month_start_after("t", 1), period_from_timestamp("t")
    )
    assert collect_rows(result_df) == [
        (date(2024, 3, 1), utc_timestamp("2024-03"), utc_timestamp("2024-04"), 202403),
        (
            date(1969, 12, 31),
            utc_timestamp("1969-12"),
            utc_timestamp("1970-01"),
            196912,
        ),
    ]
