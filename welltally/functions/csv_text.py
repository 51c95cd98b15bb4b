"""Strict CSV parsing with built-in Spark expressions.

Spark's CSV reader assumes one header per folder and silently repairs malformed quoting. Here each
file has its own header, and malformed lines must be distinguishable from valid ones.
"""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers never backtrack, which avoids a JVM stack overflow on very long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
MULTILINE_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
LINE_END_PATTERN = r"(?:\r?\n|\z)"
# Matches, in order: an unquoted line, a properly quoted record, or a line with malformed quoting.
RECORD_PATTERN = (
    rf'[^"\r\n]*+|{MULTILINE_FIELD_PATTERN}(?:,{MULTILINE_FIELD_PATTERN})*+|[^\n]*?'
)
RECORDS_PER_BLOCK = 1000


def split_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping any leading byte-order mark."""
    return F.array_remove(F.split(text, r"^\uFEFF|\r?\n"), "")


def split_blocks(text: Column, max_records: int = RECORDS_PER_BLOCK) -> Column:
    """Split file contents into blocks of at most ``max_records`` complete records.

    A leading byte-order mark is stripped, and no block starts with an empty line. An array of
    blocks uses far less memory than an array of individual records.
    """
    pattern = rf"(?:^\uFEFF)?+(?:\r?\n)*+((?>(?:{RECORD_PATTERN}){LINE_END_PATTERN}){{1,{max_records}}}+)"
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern)), "")


def split_records(block: Column) -> Column:
    """Split a block into non-empty records, allowing line breaks in properly quoted fields.

    A record with malformed quoting ends at the line break, so it cannot consume later records.
    """
    return F.array_remove(
        F.regexp_extract_all(block, F.lit(f"({RECORD_PATTERN}){LINE_END_PATTERN}")), ""
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into trimmed, lowercase names, or null if it is malformed."""
    return F.transform(split_fields(line), lambda name: F.lower(F.trim(name)))


def encode_column_name(name: str, reserved_names: Collection[str]) -> str:
    """Encode a header name as a collision-free column name, leaving it unchanged if possible.

    Characters that a catalog could reject or treat as equivalent are percent-encoded. So is the
    first character of a name that is in ``reserved_names`` or starts with an underscore.
    """

    def encode_char(index: int, char: str) -> str:
        is_case_ambiguous = len(char.upper()) == 1 and char.upper().lower() != char
        is_reserved = index == 0 and (char == "_" or name in reserved_names)
        if (char.isalnum() or char in "_ ") and not (is_case_ambiguous or is_reserved):
            return char
        return "".join(f"%{byte:02x}" for byte in char.encode())

    return "".join(encode_char(*entry) for entry in enumerate(name)) or "%"


def decode_column_name(column: str) -> str:
    """Recover the original header name. Inverse of :func:`encode_column_name`."""
    return "" if column == "%" else unquote(column)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"),
        F.transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
