"""Deterministic deduplication to one delivery per key, regardless of row order or partitioning.

Deduplication is an aggregate, so each task partially aggregates its duplicates before the shuffle.
A hot key, such as a meter resending one well-day many times, shuffles only one row per task. Every
key includes the date column, ``fecha``, and null is treated as a valid key value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def group_deliveries(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group ``rows`` by ``keys`` for a min or max aggregate over a struct.

    Spark runs this as a sort-based aggregate and compares an eight-byte prefix of the first key
    before fetching full rows. Leading with a number derived from all keys resolves nearly every
    comparison on the prefix alone.
    """
    sort_prefix = f"shiftleft(bigint(unix_date(fecha)), 32) + hash({', '.join(keys)})"
    return rows.groupBy(F.expr(sort_prefix), *keys)


def delivery_sort_key(
    measures: Sequence[str], struct_col: str = "", added: Sequence[str] = ()
) -> str:
    """Build SQL for a struct that sorts deliveries by landing time, file and measures, nulls last.

    Measures are finite, so NaN, which Spark sorts above every number, is a safe sentinel for null.
    The ``added`` string columns break any remaining ties. If ``struct_col`` is given, fields are
    read from that struct column.
    """
    prefix = f"{struct_col}." if struct_col else ""
    fields = [f"coalesce({prefix}{name}, double('nan')) AS {name}" for name in measures]
    for index, name in enumerate(added):
        fields += [f"{prefix}`{name}` IS NULL AS _lacks_{index}", f"{prefix}`{name}`"]
    return (
        f"struct({', '.join([f'{prefix}landed_at', f'{prefix}source_file', *fields])})"
    )


def extract_measures(struct_col: str, measures: Sequence[str]) -> list[str]:
    """Build SQL to extract measures from a :func:`delivery_sort_key` struct, restoring nulls."""
    return [f"nanvl({struct_col}.{name}, NULL) AS {name}" for name in measures]


def keep_first_delivery(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    added: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``rows``, keeping the earliest record for each key."""
    sort_key = delivery_sort_key(measures, added=added)
    earliest_df = group_deliveries(rows, keys).agg(F.expr(f"min({sort_key}) AS kept"))
    other_cols = (f"kept.`{name}`" for name in ("source_file", "landed_at", *added))
    return earliest_df.selectExpr(
        *keys, *extract_measures("kept", measures), *other_cols
    )


def correction_sort_key(measures: Sequence[str], struct_col: str = "") -> str:
    """Like :func:`delivery_sort_key`, but for ``max``, where null must sort below any number."""
    prefix = f"{struct_col}." if struct_col else ""
    return f"struct({', '.join(prefix + name for name in ('landed_at', 'source_file', *measures))})"


def keep_last_delivery(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Deduplicate ``rows``, keeping the latest record and the first landing time for each key."""
    latest_df = group_deliveries(rows, keys).agg(
        F.expr(f"max({correction_sort_key(measures)}) AS kept"),
        F.min("landed_at").alias("first_landed_at"),
    )
    value_cols = (f"kept.{name}" for name in (*measures, "source_file", "landed_at"))
    return latest_df.select(*keys, *value_cols, "first_landed_at")
