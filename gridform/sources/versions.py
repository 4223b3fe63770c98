"""Versioned folders with atomic commits.

Every write goes to a new numbered subfolder and becomes visible only once its manifest is written. An
interrupted job therefore leaves the last committed version intact.
"""

import json

from pyspark.sql import SparkSession

from gridform.sources.files import list_dir, path_exists, read_bytes, write_bytes

MANIFEST = "_manifest.json"


class VersionedFolder:
    """A folder of numbered versions. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def location(self, version: int) -> str:
        """Return the path of a version's subfolder."""
        return f"{self.path}/{version:06d}"

    def versions(self) -> list[int]:
        """List all versions, committed or not, oldest first."""
        return sorted(
            int(name) for name in list_dir(self.spark, self.path) if name.isdecimal()
        )

    def next_version(self) -> int:
        """Return the next unused version number."""
        return max(self.versions(), default=0) + 1

    def commit(self, version: int, manifest: dict) -> None:
        """Make a fully written version current by writing its manifest."""
        write_bytes(
            self.spark,
            f"{self.location(version)}/{MANIFEST}",
            json.dumps(manifest).encode(),
        )

    def current(self) -> dict | None:
        """Return the manifest of the latest committed version, or None before the first commit."""
        for version in reversed(self.versions()):
            manifest_path = f"{self.location(version)}/{MANIFEST}"
            if path_exists(self.spark, manifest_path):
                return json.loads(read_bytes(self.spark, manifest_path))
        return None
