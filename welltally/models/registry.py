"""Model registry that lets jobs load a model by name and version instead of by run ID."""

from __future__ import annotations

import json

from welltally.errors import MissingInputError
from welltally.models.fitted import Model
from welltally.models.run_log import RunLog
from welltally.sources.lakehouse import Lakehouse


class ModelRegistry:
    """Versions of one model, numbered from 1. The latest is current; registration is atomic."""

    def __init__(self, lake: Lakehouse, name: str) -> None:
        self._lake, self._name = lake, name
        self._folder = lake.root / "registry" / name

    def register(self, run_id: str, artifact: str) -> int:
        """Register a run's saved model as the current version and return the version number."""
        return self._folder.add_note({"run_id": run_id, "artifact": artifact})

    def current_version(self) -> int | None:
        """Return the current version number, or None if no version is registered."""
        return len(self._folder.notes()) or None

    def load(self, version: int | None = None) -> Model:
        """Load the given model version, defaulting to the current one."""
        version_files = self._folder.notes()
        version = len(version_files) if version is None else version
        if not 1 <= version <= len(version_files):
            raise MissingInputError(
                f"Model {self._name} has no version {version or 'yet'}."
            )
        return RunLog(self._lake).load_model(
            **json.loads(version_files[version - 1].read_text())
        )
