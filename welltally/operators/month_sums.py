"""Monthly sums of each well-day's first delivery, without sorting days that have no duplicates.

Deduplication requires a shuffle and a sort of full rows. A day with a single record needs neither,
so it is pre-aggregated into its month on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltally.operators.dedupe import keep_first_delivery
from welltally.operators.footprint import KeyBloomFilter
from welltally.sources.feeds import LINEAGE_COLUMNS
from welltally.tables import WELL_DAY_KEY


def find_duplicate_day_candidates(rows: DataFrame) -> DataFrame:
    """Return duplicated well-days, plus all days of a well-month where a day has over two records.

    Each well-month is summarized by two bitmasks: the days present and the days with an odd record
    count. If these account for all of its records, only the days with an even count are duplicated.
    """
    day_bit = "shiftleft(1, coalesce(day(fecha), 1) - 1)"
    seen_mask = f"bit_or({day_bit})"
    even_mask = f"bit_or({day_bit}) ^ bit_xor({day_bit})"
    monthly_df = rows.groupBy("pozo_id", F.trunc("fecha", "month").alias("month")).agg(
        F.expr(
            f"if(count(*) = bit_count({seen_mask}) + bit_count({even_mask}), {even_mask}, {seen_mask}) AS days"
        )
    )
    return (
        monthly_df.filter("days != 0")
        .withColumn("offset", F.explode(F.lit(list(range(31)))))
        .filter("bit_get(days, offset) = 1")
        .select("pozo_id", F.date_add("month", "offset").alias("fecha"))
    )


def deduplicate_for_monthly_sums(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return rows whose ``measures`` sum per well-month to those of :func:`keep_first_delivery`.

    Days that may have duplicates keep their first delivery. The remaining days of each well-month
    are pre-aggregated into one row dated the first of the month.
    """
    flagged_df = KeyBloomFilter(find_duplicate_day_candidates(rows), WELL_DAY_KEY).mark(
        rows, "_contested"
    )
    is_candidate = F.col("_contested")
    group_date = (
        F.when(is_candidate, F.col("fecha"))
        .otherwise(F.trunc("fecha", "month"))
        .alias("fecha")
    )
    record_cols = (
        F.when(is_candidate, F.col(name)).alias(name)
        for name in (*LINEAGE_COLUMNS, *measures)
    )
    aggregated_df = flagged_df.groupBy(
        "pozo_id", group_date, is_candidate, *record_cols
    ).agg(*(F.sum(name).alias(f"_{name}") for name in measures))
    measure_cols = {
        name: F.expr(f"if(_contested, {name}, _{name})") for name in measures
    }
    deduped_df = keep_first_delivery(
        aggregated_df.withColumns(measure_cols), [*WELL_DAY_KEY, "_contested"], measures
    )
    return deduped_df.select(*WELL_DAY_KEY, *measures)
