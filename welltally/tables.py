"""Definitions of all tables maintained by the batch and streaming jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from welltally.functions.calendar import period_from_date, period_from_timestamp
from welltally.sources.feeds import FEEDS, PRICES
from welltally.sources.lakehouse import Partition, Table

WELL_DAY_KEY = ("pozo_id", "fecha")
WELL_MONTH_KEY = ("pozo_id", "mes")
WELL_PERIOD_KEY = ("pozo_id", "period")

# A replayed micro-batch overwrites its own partition, so its rows are stored exactly once.
BY_BATCH = Partition("batch_id")
BY_DATE_MONTH = Partition("period", lambda: period_from_date("fecha"))
BY_MONTH = Partition("period", lambda: period_from_timestamp("mes"))
# There is at most one price quote per day, so monthly partitions would be too small.
BY_DATE_YEAR = Partition("period", lambda: period_from_date("trunc(fecha, 'year')"))

BRONZE = {
    feed: Table(
        f"bronze_{feed.name}",
        "bronze",
        f"Lines of the {feed.name} feed as delivered, with the file that brought them",
        partition=BY_BATCH,
    )
    for feed in FEEDS
}
MALFORMED = {
    feed: Table(
        f"bronze_{feed.name}_malformed",
        "bronze",
        f"Lines of the {feed.name} feed that do not fit their header, as they were sent",
        partition=BY_BATCH,
    )
    for feed in FEEDS
}
WITHDRAWN = {
    feed: Table(
        f"bronze_{feed.name}_withdrawn",
        "bronze",
        f"Lines of withdrawn {feed.name} files",
    )
    for feed in FEEDS
}
SILVER = {
    feed: Table(
        f"silver_{feed.name}",
        "silver",
        f"The {feed.name} feed, typed, with the first delivery of each {' and '.join(feed.keys)}",
        feed.keys,
        BY_DATE_YEAR if feed is PRICES else BY_DATE_MONTH,
    )
    for feed in FEEDS
}

ACCEPTED_PRODUCTION = Table(
    "production_accepted", "bronze", "Raw readings that pass every rule"
)
QUARANTINED_PRODUCTION = Table(
    "production_quarantine",
    "bronze",
    "Raw readings that break a rule, with the rules' names",
)
UNTIMELY_PRODUCTION = Table(
    "production_untimely",
    "bronze",
    "Readings set aside, with the reason",
    partition=BY_BATCH,
)
UPLOADS = Table(
    "bronze_uploads",
    "bronze",
    "Well-formed lines of uploaded files",
    partition=BY_BATCH,
)
MALFORMED_UPLOADS = Table(
    "bronze_uploads_malformed",
    "bronze",
    "Unreadable lines of uploaded files",
    partition=BY_BATCH,
)
WIDE_UPLOADS = Table(
    "bronze_uploads_wide",
    "bronze",
    "Lines of uploaded files, with a typed column for each new header name",
    partition=BY_BATCH,
)
MALFORMED_WIDE_UPLOADS = replace(
    MALFORMED_UPLOADS, name="bronze_uploads_wide_malformed"
)

TIMELY_PRODUCTION = Table(
    "production_timely",
    "silver",
    "The first timely reading of each day",
    WELL_DAY_KEY,
    BY_DATE_MONTH,
)
CORRECTED_PRODUCTION = Table(
    "production_corrected",
    "silver",
    "The latest reading of each day, unless its revisions hold a later one",
    WELL_DAY_KEY,
    BY_DATE_MONTH,
    Table(
        "production_corrected_revisions",
        "silver",
        "Corrections not yet compacted",
        WELL_DAY_KEY,
    ),
)

KPIS = Table(
    "gold_monthly_kpis",
    "gold",
    "Volumes, costs and KPIs by well and month",
    WELL_MONTH_KEY,
)
KPI_SNAPSHOT = Table(
    "gold_monthly_kpis_tbl",
    "gold",
    "Copy of the KPIs for dashboards and features",
    WELL_MONTH_KEY,
)
INCREMENTAL_KPIS = Table(
    "gold_incremental_kpis",
    "gold",
    "The monthly KPIs, kept load by load",
    WELL_MONTH_KEY,
    BY_MONTH,
)
MONTHLY_PRODUCTION = Table(
    "gold_monthly_production",
    "gold",
    "Month-to-date volumes by well",
    WELL_MONTH_KEY,
    BY_MONTH,
)
DAILY_MARGIN = Table(
    "gold_daily_margin",
    "gold",
    "Operating margin by well and day",
    WELL_DAY_KEY,
    BY_DATE_MONTH,
)
MARGIN_PRICES = Table(
    "gold_daily_margin_prices", "gold", "The prices that the margins are at"
)
LATEST_READINGS = Table(
    "gold_well_board", "gold", "The latest reading of each well", ("pozo_id",)
)
FEATURES = Table(
    "gold_features_ml", "gold", "KPIs with model features and labels", WELL_MONTH_KEY
)
FEATURE_HISTORY = Table(
    "gold_features_at_close",
    "gold",
    "Model features as known at each month's close",
    WELL_MONTH_KEY,
)
PREDICTIONS = Table(
    "gold_predictions", "gold", "Next month's oil for each well", WELL_MONTH_KEY
)
RISK = Table(
    "gold_risk", "gold", "Each well's chance of a loss next month", WELL_MONTH_KEY
)
PREDICTION_HISTORY = Table(
    "gold_prediction_history",
    "gold",
    "The last published oil forecasts of every month",
    WELL_MONTH_KEY,
    Partition("mes_micros", lambda: F.unix_micros("mes")),
)

QUALITY_LOG = Table(
    "quality_log", "log", "Rule counts by table and batch", partition=Partition("entry")
)
LANDING_QUALITY_LOG = Table(
    "landing_quality_log",
    "log",
    "Ingestion rule counts by landing day",
    partition=BY_BATCH,
)
WITHDRAWN_FILES = Table(
    "withdrawn_files",
    "log",
    "Files that must stay out of the tables",
    ("feed", "source_file"),
)
RUN_LOG = Table(
    "run_log", "log", "Starts and ends of training runs", partition=Partition("entry")
)
RUN_SUMMARY = Table(
    "run_summary", "log", "Imported runs with their metrics", ("run_id",)
)
