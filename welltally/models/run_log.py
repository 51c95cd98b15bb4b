"""Table-backed experiment tracking: start and end entries and an artifact directory per run."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welltally.errors import MissingInputError
from welltally.functions.numeric import is_finite
from welltally.models.fitted import Model
from welltally.plans.runs import FINISHED, METRICS
from welltally.sources.files import HadoopPath
from welltally.sources.lakehouse import Lakehouse
from welltally.tables import RUN_LOG

DEFAULT_EXPERIMENT = "well_forecasts"
RUN_COLUMNS = {
    "experiment_id": "bigint",
    "experiment": "string",
    "run_name": "string",
    "run_status": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "params": "map<string,string>",
    **dict.fromkeys((*METRICS, "naive_rmse"), "double"),
    "artifact_path": "string",
    "run_id": "string",
    "entry": "string",
}


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


def get_latest_entries(log_df: DataFrame) -> DataFrame:
    """Return the latest entry per run: the end entry if present, otherwise the start entry."""
    run_window = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("end_time"))
    return (
        log_df.withColumn("entry", F.row_number().over(run_window))
        .filter("entry = 1")
        .drop("entry")
    )


@dataclass
class Run:
    """An active training run. Values added to ``metrics`` are logged when the run ends."""

    name: str
    params: Mapping[str, object]
    metrics: dict[str, float] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=_utc_now)


class RunLog:
    """Append-only log of one experiment's runs, safe for concurrent runs and readers."""

    def __init__(self, lake: Lakehouse, experiment: str = DEFAULT_EXPERIMENT) -> None:
        self.lake = lake
        self.experiment = experiment
        lake.declare(RUN_LOG, list(RUN_COLUMNS.items()))
        lake.add_columns(RUN_LOG, list(RUN_COLUMNS.items()))

    @contextmanager
    def start(self, run_name: str, params: Mapping[str, object]) -> Iterator[Run]:
        """Log a run as RUNNING, and as FINISHED only if the ``with`` block completes."""
        run = Run(run_name, params)
        self._record(run, "RUNNING", end_time=None)
        try:
            yield run
        except BaseException as exc:
            self._record(
                run, "FAILED" if isinstance(exc, Exception) else "KILLED", _utc_now()
            )
            raise
        self._record(run, FINISHED, _utc_now())

    def runs(self) -> DataFrame:
        """Return the experiment's runs in any status, with non-finite metrics set to null."""
        runs_df = get_latest_entries(
            self.lake.read(RUN_LOG).filter(F.col("experiment") == self.experiment)
        )
        return runs_df.withColumns(
            {name: F.when(is_finite(name), F.col(name)) for name in METRICS}
        )

    def finished_runs(self, run_name: str) -> DataFrame:
        """Return the runs named ``run_name`` that finished successfully."""
        return self.runs().filter(
            (F.col("run_status") == FINISHED) & (F.col("run_name") == run_name)
        )

    def save_model(self, run_id: str, artifact: str, model: Model) -> None:
        """Save ``model`` as the run's ``artifact``."""
        model.save((self._folder(run_id) / artifact).path)

    def load_model(self, run_id: str, artifact: str) -> Model:
        """Load the model that a run saved as ``artifact``."""
        model_path = self._folder(run_id) / artifact
        if not model_path.exists():
            raise MissingInputError(f"Run {run_id} has no saved {artifact}.")
        return Model.load(self.lake.spark, model_path.path)

    def _folder(self, run_id: str) -> HadoopPath:
        return self.lake.root / "models" / run_id

    def _record(self, run: Run, status: str, end_time: datetime | None) -> None:
        param_literals = (
            F.lit(str(item)) for pair in run.params.items() for item in pair
        )
        values = {
            "experiment_id": zlib.crc32(self.experiment.encode()),
            "experiment": self.experiment,
            "run_name": run.name,
            "run_status": status,
            "start_time": run.start_time,
            "end_time": end_time,
            "params": F.create_map(*param_literals),
            "artifact_path": self._folder(run.run_id).path,
            "run_id": run.run_id,
            "entry": f"{run.run_id}-{status}",
            **run.metrics,
        }
        columns = (
            F.lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in RUN_COLUMNS.items()
        )
        self.lake.replace_partitions(
            RUN_LOG, self.lake.spark.range(0, 1, 1, 1).select(*columns)
        )
