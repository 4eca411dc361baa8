"""Atomic commits for files written by Spark.

Output is always written to a new folder and becomes visible once a numbered manifest file references it. Readers
see either the old or the new version, an interrupted run leaves the old version intact, and nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from tickstrata.sources.files import Folder


class Step(NamedTuple):
    """A writer's unit of work, such as a micro-batch or a scheduled run, with a monotonically increasing number."""

    writer: str
    number: int


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a dataset. Version 0 means nothing has been committed yet."""

    number: int = 0
    paths: Sequence[str] = ()
    schema: dict | None = None
    steps: dict[str, int] = field(default_factory=dict)

    def includes(self, step: Step | None) -> bool:
        """Return whether ``step`` has already been committed as of this version."""
        return (
            step is not None
            and step.writer in self.steps
            and self.steps[step.writer] >= step.number
        )


class Manifest:
    """The version log of a dataset, for one writer at a time. Paths are relative to ``data``, or full URIs."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.data = Folder(spark, f"{location}/data")
        self._versions = Folder(spark, f"{location}/versions")

    def current(self) -> Version:
        """Return the latest committed version."""
        latest_file = self._versions.last_match("*.json")
        return (
            Version(**json.loads(self._versions.read_text(latest_file)))
            if latest_file
            else Version()
        )

    @staticmethod
    def new_path() -> str:
        """Return a unique folder name for a new write."""
        return uuid.uuid4().hex

    def resolve(self, path: str) -> str:
        """Resolve a manifest path to a location that Spark can read."""
        return path if ":/" in path else f"{self.data.path}/{path}"

    def publish(
        self,
        base: Version,
        paths: Sequence[str],
        schema: dict | None = None,
        step: Step | None = None,
    ) -> None:
        """Commit ``paths`` as the next version after ``base``. Fails if another writer has committed it first."""
        steps = {**base.steps, step.writer: step.number} if step else base.steps
        version = Version(base.number + 1, list(paths), schema or base.schema, steps)
        self._versions.create_text(
            f"{version.number:012d}.json", json.dumps(asdict(version))
        )

    def unreferenced(self) -> list[str]:
        """List the folders not referenced by the current version, for the storage retention policy to expire."""
        referenced = {path.split("/")[0] for path in self.current().paths}
        return [
            self.resolve(name) for name in self.data.names() if name not in referenced
        ]
