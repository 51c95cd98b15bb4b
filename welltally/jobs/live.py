"""Update the streaming tables derived from the feeds between gold rebuilds."""

from __future__ import annotations

from functools import partial

from welltally.concurrency import run_concurrently
from welltally.jobs.corrections import update_corrections
from welltally.sources.feeds import PRICES, PRODUCTION
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.landing import Source, stream_feed_csv
from welltally.streaming.margin import update_daily_margin
from welltally.streaming.monitor import update_landing_quality
from welltally.streaming.monthly import update_monthly_production
from welltally.streaming.status import update_latest_readings
from welltally.streaming.timely import HORIZON_DAYS, update_timely_production
from welltally.tables import SILVER


def update_live_tables(lake: Lakehouse) -> None:
    """Propagate new bronze and silver rows to their downstream tables."""
    update_tasks = (
        partial(update_monthly_production, lake),
        partial(update_daily_margin, lake, lake.read(SILVER[PRICES])),
        partial(update_latest_readings, lake),
        partial(update_corrections, lake),
    )
    run_concurrently(lake.spark, update_tasks)


def watch_landing(
    lake: Lakehouse, source: Source, horizon_days: int = HORIZON_DAYS
) -> None:
    """Check new raw production files for rule violations and late-arriving readings."""
    raw_df = stream_feed_csv(lake.spark, source, PRODUCTION)
    update_tasks = (
        partial(update_landing_quality, lake, raw_df),
        partial(update_timely_production, lake, raw_df, horizon_days),
    )
    run_concurrently(lake.spark, update_tasks)
