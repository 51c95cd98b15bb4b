"""Hadoop FileSystem path helpers for marker files and small metadata files."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A file or folder accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def qualified(self) -> HadoopPath:
        """Return the fully qualified path, including its scheme."""
        return HadoopPath(
            self.spark, self._system.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[HadoopPath]:
        """Return this folder's entries sorted by name, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._hadoop_path)
        )
        return [self / name for name in sorted(names)]

    def any_data_file(self) -> HadoopPath | None:
        """Return any non-empty, non-hidden file under this folder, without a full listing."""
        entries = self._system.listStatusIterator(self._hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            child = self / entry.getPath().getName()
            if child.name.startswith(("_", ".")):
                continue
            if entry.isDirectory():
                if data_file := child.any_data_file():
                    return data_file
            elif entry.getLen() > 0:
                return child
        return None

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        stream = self._system.open(self._hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes = "") -> None:
        """Atomically write a small file into this folder."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._hadoop_path)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.rename(self / name)

    def notes(self) -> list[HadoopPath]:
        """List the JSON metadata files written to this folder by :meth:`add_note`, oldest first."""
        return [child for child in self.children() if child.name.endswith(".json")]

    def latest_note(self) -> dict | None:
        """Return the parsed content of the latest metadata file, or None if there is none."""
        metadata_files = self.notes()
        return json.loads(metadata_files[-1].read_text()) if metadata_files else None

    def add_note(self, metadata: dict) -> int:
        """Write ``metadata`` as the next numbered JSON file and return the new file count."""
        count = len(self.notes())
        self.publish(f"{count:010d}.json", json.dumps(metadata))
        return count + 1

    def rename(self, target: HadoopPath) -> None:
        """Rename this file to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Cannot rename {self.path} to {target.path}.")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TempFolder(HadoopPath):
    """A uniquely named temporary folder. This is the only kind of path the library deletes."""

    def __init__(self, parent: HadoopPath, label: str) -> None:
        super().__init__(parent.spark, (parent / f"{label}_{uuid.uuid4().hex}").path)

    def discard(self) -> None:
        """Recursively delete the folder and everything this run wrote to it."""
        self._system.delete(self._hadoop_path, True)
