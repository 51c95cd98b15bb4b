"""Run jobs and reports against the tables in a catalog schema."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltally.errors import WelltallyError
from welltally.jobs.backfill import rebuild_feature_history
from welltally.jobs.compaction import compact_partitions
from welltally.jobs.end_to_end import (
    publish_gold,
    publish_outlook,
    run_all,
    score_and_publish,
)
from welltally.jobs.export import export_feeds
from welltally.jobs.incremental import apply_load
from welltally.jobs.live import update_live_tables, watch_landing
from welltally.jobs.medallion import iter_archived_loads, refresh, replay_archive
from welltally.jobs.quality import check_stored_tables
from welltally.jobs.withdrawal import withdraw_files
from welltally.models.backtest import backtest
from welltally.models.registry import ModelRegistry
from welltally.models.release import (
    MODEL_NAME,
    forecast_from_rates,
    build_rate_features,
    release_if_better,
)
from welltally.models.run_log import DEFAULT_EXPERIMENT, RunLog
from welltally.models.scoring import score_risk
from welltally.models.training import (
    OIL_BOOSTING,
    OIL_FOREST,
    RISK_FOREST,
    train_oil_model,
    train_risk_model,
)
from welltally.models.tuning import run_grid_search
from welltally.operators.upsert import compact_revisions
from welltally.reports import REPORTS
from welltally.session import build_session
from welltally.sources.feeds import COSTS, FEEDS, PRODUCTION
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.landing import LandingZone, stream_upload_folder
from welltally.streaming.timely import HORIZON_DAYS
from welltally.streaming.uploads import update_uploads, update_wide_uploads
from welltally.tables import CORRECTED_PRODUCTION, SILVER

MODELS = {
    "oil": (train_oil_model, OIL_FOREST),
    "boosted": (train_oil_model, OIL_BOOSTING),
    "risk": (train_risk_model, RISK_FOREST),
}
SCORERS = {"oil": score_and_publish, "risk": score_risk}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    try:
        result = args.run(Lakehouse(spark, args.schema, args.root), args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.rows, truncate=False)
    except WelltallyError as error:
        print(f"welltally: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    common_opts = ArgumentParser(add_help=False)
    common_opts.add_argument(
        "--schema", default="wells", help="catalog schema that holds the tables"
    )
    common_opts.add_argument(
        "--root", help="folder for their files, if not the schema's location"
    )
    common_opts.add_argument(
        "--conf", action="append", default=[], help="Spark setting as KEY=VALUE"
    )

    landing_opts = ArgumentParser(add_help=False)
    landing_opts.add_argument(
        "source", help="folder that holds one CSV folder for each feed"
    )
    feed_names = tuple(feed.name for feed in FEEDS)
    landing_opts.add_argument(
        "--folders",
        nargs=3,
        default=feed_names,
        metavar=feed_names,
        help="the names of these folders",
    )
    landing_opts.add_argument(
        "--one-line-rows",
        action="store_true",
        help="no field holds a line break: split big files",
    )

    output_opts = ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    output_opts.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )

    experiment_opts = ArgumentParser(add_help=False)
    experiment_opts.add_argument(
        "--experiment", default=DEFAULT_EXPERIMENT, help="whose runs to use"
    )

    parser = ArgumentParser(prog="welltally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, parents=[*parents, common_opts]
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "run-all",
        _run_all,
        "refresh, publish, train and score",
        landing_opts,
        output_opts,
        experiment_opts,
    )
    refresh_parser = add_command(
        "refresh",
        _refresh,
        "take new CSV files to bronze, silver and gold",
        landing_opts,
    )
    refresh_parser.add_argument(
        "--files-per-batch", type=int, help="cut a large backlog into batches"
    )
    add_command(
        "publish", _publish, "rebuild the KPI snapshot, dashboard views and features"
    )
    train_parser = add_command(
        "train", _train, "train, test and log a model", output_opts, experiment_opts
    )
    train_parser.add_argument("model", choices=MODELS)
    train_parser.add_argument("--trees", type=int, help="number of trees")
    train_parser.add_argument("--depth", type=int, help="greatest depth of a tree")
    add_command(
        "tune",
        _tune,
        "train and log several sizes of the oil forest",
        output_opts,
        experiment_opts,
    )
    add_command(
        "backtest",
        _backtest,
        "replay monthly retraining over the last months",
        output_opts,
    )
    score_parser = add_command(
        "score",
        _score,
        "score the latest month with the best logged model",
        experiment_opts,
    )
    score_parser.add_argument("model", choices=SCORERS)
    add_command(
        "outlook",
        _outlook,
        "train and score both models and show all wells",
        output_opts,
        experiment_opts,
    )
    add_command(
        "release",
        _release,
        "register a rate model if it beats the no-change forecast",
        output_opts,
    )
    forecast_parser = add_command(
        "forecast", _forecast, "forecast oil with the registered model", output_opts
    )
    forecast_parser.add_argument(
        "--version", type=int, help="an earlier version instead of the current"
    )
    add_command(
        "backfill", _backfill, "store the features as they stood at each month's close"
    )
    report_parser = add_command(
        "report", _report, "run an analysis on the stored tables", output_opts
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    add_command(
        "live",
        _live,
        "update monthly volumes, daily margins, well board and corrections",
    )
    watch_parser = add_command(
        "watch", _watch, "count rule failures and set aside late readings", landing_opts
    )
    watch_parser.add_argument(
        "--horizon-days", type=int, default=HORIZON_DAYS, help="longest delay"
    )
    add_command(
        "check", _check, "count all rules and quarantine broken readings", output_opts
    )
    uploads_parser = add_command(
        "uploads", _process_uploads, "ingest CSV files whose headers vary"
    )
    uploads_parser.add_argument(
        "source", help="folder that holds one folder of uploads for each feed"
    )
    uploads_parser.add_argument(
        "--widen", action="store_true", help="add a column for each new header"
    )
    load_parser = add_command(
        "load", _load, "merge one Parquet load into silver and the incremental KPIs"
    )
    load_parser.add_argument(
        "number", type=int, help="the load's place in the series, from 0"
    )
    load_parser.add_argument("archive", help="folder with the load's three feed tables")
    withdraw_parser = add_command(
        "withdraw", _withdraw, "take faulty files back out of all three layers"
    )
    withdraw_parser.add_argument("feed", choices=feed_names)
    withdraw_parser.add_argument(
        "files", nargs="+", help="their paths, as in the column source_file"
    )
    add_command(
        "compact",
        _compact,
        "merge silver's small files and fold in gathered corrections",
    )
    replay_parser = add_command(
        "replay", _replay, "deliver archived feeds to new CSV folders", landing_opts
    )
    replay_parser.add_argument(
        "--archive", required=True, help="folder with the three feed tables"
    )
    export_parser = add_command(
        "export", _export, "write the silver tables as CSV folders"
    )
    export_parser.add_argument(
        "target", help="folder to hold one CSV folder for each feed"
    )
    return parser


def _source(args: Namespace) -> LandingZone:
    return LandingZone(args.source, dict(zip(FEEDS, args.folders)), args.one_line_rows)


def _run_all(lake: Lakehouse, args: Namespace) -> DataFrame:
    return run_all(lake, _source(args), experiment=args.experiment)


def _refresh(lake: Lakehouse, args: Namespace) -> None:
    refresh(lake, _source(args), args.files_per_batch)


def _publish(lake: Lakehouse, _args: Namespace) -> None:
    publish_gold(lake)


def _train(lake: Lakehouse, args: Namespace) -> DataFrame:
    train_fn, default_params = MODELS[args.model]
    n_estimators = args.trees or default_params.n_estimators
    max_depth = args.depth or default_params.max_depth
    run_log = RunLog(lake, args.experiment)
    result = train_fn(
        run_log, replace(default_params, n_estimators=n_estimators, max_depth=max_depth)
    )
    return (
        run_log.runs()
        .filter(f"run_id = '{result.run_id}'")
        .select("run_id", *result.metrics)
    )


def _tune(lake: Lakehouse, args: Namespace) -> DataFrame:
    return run_grid_search(RunLog(lake, args.experiment))


def _backtest(lake: Lakehouse, _args: Namespace) -> DataFrame:
    return backtest(lake)


def _score(lake: Lakehouse, args: Namespace) -> None:
    SCORERS[args.model](RunLog(lake, args.experiment))


def _outlook(lake: Lakehouse, args: Namespace) -> DataFrame:
    return publish_outlook(lake, args.experiment)


def _release(lake: Lakehouse, _args: Namespace) -> DataFrame:
    evaluation_df = release_if_better(lake, lake.read(SILVER[PRODUCTION]))
    return evaluation_df.select("rmse", "naive_rmse", "released").limit(1)


def _forecast(lake: Lakehouse, args: Namespace) -> DataFrame:
    latest_period = max(map(int, lake.partitions(SILVER[PRODUCTION])), default=0)
    features = build_rate_features(
        lake.read(SILVER[PRODUCTION]).filter(F.col("period") == latest_period)
    )
    return forecast_from_rates(
        ModelRegistry(lake, MODEL_NAME).load(args.version), features
    )


def _backfill(lake: Lakehouse, _args: Namespace) -> None:
    rebuild_feature_history(
        lake, lake.read(SILVER[PRODUCTION]), lake.read(SILVER[COSTS])
    )


def _report(lake: Lakehouse, args: Namespace) -> DataFrame:
    return REPORTS[args.name](lake)


def _live(lake: Lakehouse, _args: Namespace) -> None:
    update_live_tables(lake)


def _watch(lake: Lakehouse, args: Namespace) -> None:
    watch_landing(lake, _source(args), args.horizon_days)


def _check(lake: Lakehouse, _args: Namespace) -> DataFrame:
    return check_stored_tables(lake)


def _process_uploads(lake: Lakehouse, args: Namespace) -> None:
    update_fn = update_wide_uploads if args.widen else update_uploads
    update_fn(lake, stream_upload_folder(lake.spark, args.source))


def _load(lake: Lakehouse, args: Namespace) -> None:
    apply_load(lake, args.number, next(iter_archived_loads(lake.spark, args.archive)))


def _withdraw(lake: Lakehouse, args: Namespace) -> None:
    rows = [(args.feed, path) for path in args.files]
    withdraw_files(
        lake, lake.spark.createDataFrame(rows, "feed string, source_file string")
    )


def _compact(lake: Lakehouse, _args: Namespace) -> None:
    for table in SILVER.values():
        compact_partitions(lake, table)
    compact_revisions(lake, CORRECTED_PRODUCTION)


def _replay(lake: Lakehouse, args: Namespace) -> None:
    replay_archive(lake.spark, args.archive, _source(args))


def _export(lake: Lakehouse, args: Namespace) -> None:
    export_feeds(
        lake.spark, {feed: lake.read(SILVER[feed]) for feed in FEEDS}, args.target
    )
