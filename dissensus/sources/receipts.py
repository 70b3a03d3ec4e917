"""Commit markers: small JSON files that mark an output as complete and record its inputs."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from dissensus.sources import filesystem


@dataclass(frozen=True)
class CommitMarker:
    """A marker invalidated before its output is rebuilt and written afterwards, so partial writes never appear complete."""

    spark: SparkSession
    path: str

    def read(self) -> dict:
        """Return the marker's metadata, or an empty dict if it is missing, invalidated or truncated."""
        if not filesystem.exists(self.spark, self.path):
            return {}
        try:
            return json.loads(filesystem.read_bytes(self.spark, self.path))
        except json.JSONDecodeError:
            return {}

    def withdraw(self) -> None:
        if filesystem.exists(self.spark, self.path):
            self.leave({})

    def leave(self, metadata: dict) -> None:
        filesystem.write_bytes(self.spark, self.path, json.dumps(metadata).encode())
