"""Named, versioned storage of fitted transformers and models for reuse across runs."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from tallyloom.sources import filesystem

M = TypeVar("M", bound=MLReadable)


@dataclass(frozen=True)
class Artifact:
    """A versioned model artifact.

    Each save writes a new version before updating ``current.json``, so a failed save leaves the previous one intact.
    """

    spark: SparkSession
    folder: str

    def save(self, model: MLWritable, notes: Mapping[str, Any] | None = None) -> None:
        """Save a model as a new version, with ``notes`` as that version's metadata."""
        version = uuid.uuid4().hex
        model.save(f"{self.folder}/{version}")
        filesystem.write_json(
            self.spark,
            f"{self.folder}/current.json",
            {"version": version, "notes": notes or {}},
        )

    def load(self, kind: type[M]) -> M:
        """Load the current version. Raise ``FileNotFoundError`` if none has been saved."""
        return kind.load(f"{self.folder}/{self._current()['version']}")

    def notes(self) -> dict[str, Any]:
        """Return the metadata saved with the current version."""
        return self._current()["notes"]

    def version(self) -> str | None:
        """Return the current version ID, or ``None`` if no version has been saved."""
        return (
            self._current()["version"]
            if filesystem.exists(self.spark, f"{self.folder}/current.json")
            else None
        )

    def _current(self) -> dict[str, Any]:
        return filesystem.read_json(self.spark, f"{self.folder}/current.json")
