"""Strict parsing of feed strings: anything that is not a well-formed date or number becomes null.

A plain cast is too lenient: it accepts ``2024`` as a date, and ``NaN``, ``1d`` or ``0x1p3`` as
numbers. Each cast is therefore guarded by a regex, which also avoids per-row cast failures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^ *+(?!0000)[0-9]{4}-[0-9]{1,2}+-[0-9]{1,2}+(?:[ T]|\z)"
INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Fast path for typical measure values: too short to overflow, so no finiteness check is needed.
SHORT_NUMBER_PATTERN = r"^[0-9]{1,20}+\.?+[0-9]*+\z"


def parse_date(text: str) -> Column:
    """Parse column ``text`` as a year-month-day date, ignoring any suffix after a space or T."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{DATE_PATTERN}' THEN try_cast({text} AS DATE) END"
    )


def parse_number(text: str) -> Column:
    """Parse column ``text`` as a finite double, allowing a sign, exponent and space padding."""
    cast_sql = f"try_cast({text} AS DOUBLE)"
    return F.expr(f"""CASE WHEN {text} RLIKE r'{SHORT_NUMBER_PATTERN}'
                   OR {text} RLIKE r'{NUMBER_PATTERN}' AND abs({cast_sql}) < double('inf')
                 THEN {cast_sql} END""")


def parse_integer(text: str) -> Column:
    """Parse column ``text`` as a 64-bit integer, allowing a sign and space padding."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT) END"
    )


def empty_to_null(text: str) -> Column:
    """Replace empty strings in column ``text`` with null. Whitespace-only values are preserved."""
    return F.expr(f"nullif({text}, '')")
