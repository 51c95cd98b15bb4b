"""Production deduplication with bounded state, using a watermark and excluding late readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from welltally.functions.calendar import day_start, to_utc_date
from welltally.operators.dedupe import delivery_sort_key, keep_first_delivery
from welltally.operators.expectations import enforce_rules
from welltally.operators.footprint import PartitionKeyFilter
from welltally.operators.upsert import upsert
from welltally.plans.silver import parse_valid_lines, parse_with_raw
from welltally.session import ROCKSDB_STATE_CONF, temporary_conf_defaults
from welltally.sources.archive import stream_archive
from welltally.sources.feeds import PRODUCTION
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.scratch import staged_table
from welltally.streaming.runner import run_available_now, add_batch_id
from welltally.tables import TIMELY_PRODUCTION, UNTIMELY_PRODUCTION

HORIZON_DAYS = 35
INPUT_OBSERVATION_NAME = "timely_lines"


def deduplicate_timely_readings(
    lines: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return an update stream with the first timely reading of each well-day.

    ``lines`` are expected in landing order. Only timely readings advance the watermark. They are
    never dated after their landing day, so a bad date cannot push the watermark ahead, and a day
    behind the watermark can receive no more timely readings. Spark evicts the state for such days.
    """
    timely_df = (
        parse_valid_lines(lines, PRODUCTION)
        .filter(_is_timely(horizon_days))
        .withColumn("day", day_start("fecha"))
        .withWatermark("day", f"{horizon_days + 1} days")
    )
    return keep_first_delivery(
        timely_df, [*PRODUCTION.keys, "day"], PRODUCTION.measures
    ).drop("day")


def update_timely_production(
    lake: Lakehouse, lines: DataFrame, horizon_days: int = HORIZON_DAYS
) -> None:
    """Upsert the first timely readings, and write rejected lines unmodified to a side table.

    A rejected line's ``reason`` is ``untimely``, or ``behind_watermark`` for a timely line whose
    file was read so far out of landing order that its day's state had been evicted. Of the valid
    lines, only duplicates are in neither table. Finding ``behind_watermark`` lines requires a join
    with the stored readings, which is skipped if an identical batch passed the watermark with no
    drops during this run.
    """
    fingerprint_aggs = _fingerprint_aggregates(lines)
    timely_df = deduplicate_timely_readings(
        lines.observe(INPUT_OBSERVATION_NAME, *fingerprint_aggs), horizon_days
    )

    def upsert_timely(updates_df: DataFrame, _batch_id: int) -> None:
        # Every evaluation of the batch updates the state store, so evaluate it exactly once.
        if not lake.exists(TIMELY_PRODUCTION):
            upsert(lake, TIMELY_PRODUCTION, _rebind_to_session(lake.spark, updates_df))
            return
        with staged_table(lake.spark, updates_df) as readings:
            if not readings.isEmpty():
                upsert(lake, TIMELY_PRODUCTION, readings)

    def write_rejected(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = enforce_rules(
            parse_with_raw(batch_df, PRODUCTION), PRODUCTION.bronze_rules
        )
        rejected_df = valid_df.filter(~_is_timely(horizon_days)).selectExpr(
            "raw.*", "'untimely' AS reason"
        )
        if tuple(batch_df.agg(*fingerprint_aggs).first()) not in no_drop_fingerprints:
            dropped_df = _find_watermark_dropped_readings(
                lake, valid_df.filter(_is_timely(horizon_days)), horizon_days
            )
            rejected_df = rejected_df.union(
                dropped_df.selectExpr("raw.*", "'behind_watermark'")
            )
        lake.replace_partitions(
            UNTIMELY_PRODUCTION, add_batch_id(rejected_df, batch_id)
        )

    with temporary_conf_defaults(lake.spark, ROCKSDB_STATE_CONF):
        no_drop_fingerprints = _get_fingerprints_without_drops(
            run_available_now(
                timely_df, lake, TIMELY_PRODUCTION, upsert_timely, output_mode="update"
            )
        )
    lake.declare(
        TIMELY_PRODUCTION, TIMELY_PRODUCTION.partition.assign(timely_df).dtypes
    )
    lake.declare(
        UNTIMELY_PRODUCTION, add_batch_id(lines.withColumn("reason", F.lit(""))).dtypes
    )
    run_available_now(lines, lake, UNTIMELY_PRODUCTION, write_rejected)


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a batch to ``spark``. Stateful streams disable AQE, needed to rebalance by month."""
    columns = (F.lit(None).cast(dtype).alias(name) for name, dtype in batch_df.dtypes)
    return spark.range(0).select(*columns).union(batch_df)


def _fingerprint_aggregates(lines: DataFrame) -> list[Column]:
    """Return aggregate expressions that fingerprint a batch regardless of row order."""
    quoted_columns = [f"`{name}`" for name in lines.columns]
    return [
        F.count("*").alias("lines"),
        F.sum(F.hash(*quoted_columns)).alias("hash_sum"),
        F.bit_xor(F.xxhash64(*quoted_columns)).alias("hash_bits"),
    ]


def _get_fingerprints_without_drops(query: StreamingQuery) -> set[tuple]:
    """Return the fingerprints of recent batches in which the watermark dropped no rows."""
    return {
        tuple(progress.observedMetrics[INPUT_OBSERVATION_NAME])
        for progress in query.recentProgress
        if INPUT_OBSERVATION_NAME in progress.observedMetrics
        and [operator.numRowsDroppedByWatermark for operator in progress.stateOperators]
        == [0]
    }


def _find_watermark_dropped_readings(
    lake: Lakehouse, readings: DataFrame, horizon_days: int
) -> DataFrame:
    """Find timely ``readings`` for evicted days that have no earlier or equal stored delivery."""
    stored_df = lake.read(TIMELY_PRODUCTION)
    last_period = max(map(int, lake.partitions(TIMELY_PRODUCTION)), default=0)
    latest_date = (
        stored_df.filter(F.col("period") == last_period).agg(F.max("fecha")).first()[0]
    )
    expired_df = readings.filter(F.datediff(F.lit(latest_date), "fecha") > horizon_days)
    sort_key = delivery_sort_key(PRODUCTION.measures)
    matching_df = PartitionKeyFilter(expired_df, TIMELY_PRODUCTION).narrow(stored_df)
    first_deliveries = matching_df.selectExpr(
        "pozo_id AS well", "fecha AS day", f"{sort_key} AS first"
    )
    return expired_df.join(
        first_deliveries,
        F.expr(f"pozo_id = well AND fecha = day AND first <= {sort_key}"),
        "anti",
    )


def _is_timely(horizon_days: int) -> Column:
    return (
        F.datediff(to_utc_date("landed_at"), "fecha")
        .between(0, horizon_days)
        .eqNullSafe(True)
    )


def stream_timely_dedupe(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the first reading per well and day that landed within ``horizon_days`` of that day."""
    lake = Lakehouse.scratch(spark)
    lines = stream_archive(spark, data_dir, PRODUCTION.archive)
    update_timely_production(lake, lines, horizon_days)
    return lake.read(TIMELY_PRODUCTION).select(*PRODUCTION.columns)
