"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_CHARACTERS = r"a-z0-9\p{L}\p{M}\p{N}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_array(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def normalized_words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters and digits; null yields an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def normalized_lines(text: Column) -> Column:
    """Normalize text to its :func:`normalized_words`, separated by spaces and original newlines."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_replace(lowercased, rf"[^ \n{WORD_CHARACTERS}]+", " ")


def with_overlap_group(
    spans: DataFrame, partition_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``stretch``, a group ID shared by touching or overlapping spans within a partition."""
    window = Window.partitionBy(*partition_cols).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "stretch", F.coalesce(F.col(start_col) > prev_max_end, F.lit(True))
    )
    return flagged_df.withColumn("stretch", F.count_if("stretch").over(window))
