"""Co-locate rows by key and partition them for the target table in a single shuffle.

A plain aggregate spreads each month across all tasks, so writing its result needs a second shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.sources.lakehouse import Table

HASH_SLOTS = 1024
SHUFFLED_ROW_BYTES = 64
MIN_ROWS_PER_CORE = 20_000

CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]


class BalancedPartitioner:
    """Partitions ``rows`` into similarly sized tasks, each covering adjacent periods of ``table``.

    The first key, the well ID, is hashed into slots, and large periods are split on slot
    boundaries. Each well-month therefore stays in one file and can be aggregated without a shuffle.
    The rows are counted once up front, and the number of tasks scales with the row count.
    """

    def __init__(self, rows: DataFrame, table: Table) -> None:
        spark = rows.sparkSession
        self._keys = table.keys
        self._period = table.partition.derive()
        self._slot = F.pmod(F.xxhash64(table.keys[0]), F.lit(HASH_SLOTS))
        max_task_rows = ceil(_advisory_partition_bytes(spark) / SHUFFLED_ROW_BYTES)
        period_stats = sorted(
            rows.groupBy(self._period.alias("period"), self._slot.alias("slot"))
            .count()
            .groupBy("period")
            .agg(
                F.expr(f"sum(least(count, {max_task_rows})) AS size"),
                F.expr(
                    f"collect_list(if(count > {max_task_rows}, slot, NULL)) AS crowded"
                ),
            )
            .collect()
        )
        self.periods = [stats.period for stats in period_stats]
        self._crowded = sorted(
            {slot for stats in period_stats for slot in stats.crowded}
        )
        total_rows = sum(stats.size for stats in period_stats)
        num_cores = min(
            spark.sparkContext.defaultParallelism, total_rows // MIN_ROWS_PER_CORE
        )
        self._tasks = max(ceil(total_rows / max_task_rows), num_cores, 1)
        self._widths = [stats.size * self._tasks / total_rows for stats in period_stats]

    def reduce(self, rows: DataFrame, combine_fn: CombineFn) -> DataFrame:
        """Reduce to one row per key with ``combine_fn(rows, keys)``, partitioned by period.

        ``combine_fn`` must accept its own output as input: a skewed slot that would fill a task on
        its own, such as that of a meter sending many duplicates, is pre-aggregated first.
        """
        if self._crowded:
            is_skewed = self._slot.isin(self._crowded)
            rows = rows.filter(~is_skewed).unionByName(
                combine_fn(rows.filter(is_skewed), self._keys)
            )
        task_ranges = {
            "_period": pa.array(self.periods, pa.int32()),
            "_start": pa.array(
                [*accumulate(self._widths, initial=0)][:-1], pa.float64()
            ),
            "_width": pa.array(self._widths, pa.float64()),
        }
        task_ranges_df = F.broadcast(
            rows.sparkSession.createDataFrame(pa.table(task_ranges))
        )
        task_id = F.coalesce(
            F.col("_start") + F.col("_width") * self._slot / HASH_SLOTS, F.lit(0)
        )
        partitioned_df = (
            rows.join(task_ranges_df, self._period == F.col("_period"), "left")
            .withColumn("_task", task_id.cast("int"))
            .drop(*task_ranges)
            .repartitionById(self._tasks, "_task")
        )
        return combine_fn(partitioned_df, [*self._keys, "_task"]).drop("_task")


def _advisory_partition_bytes(spark: SparkSession) -> int:
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit)
