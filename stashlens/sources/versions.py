"""Versioned folders that keep state, models and snapshots readable while a new version is written."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from stashlens.sources.files import Location

RETAINED_VERSIONS = 3


class VersionStore:
    """Stores each version in a folder. The highest-numbered file in ``_current`` points to the latest.

    Concurrency is optimistic: if two writers start from the same version, the second commit fails.
    Each writer keeps its last ``RETAINED_VERSIONS`` and deletes its older ones, never another writer's.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._seen = 0
        self._written: list[Location] = []

    def exists(self) -> bool:
        return self._number() > 0

    def current_folder(self) -> str:
        if not (version := self._number()):
            raise FileNotFoundError(f"Nothing has been stored at {self._path}.")
        return f"{self._path}/{self._pointer(version).read_text()}"

    def add(self, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` on a new folder, commit it as the current version and return its path."""
        version = self._number() + 1
        folder_name = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        write_fn(f"{self._path}/{folder_name}")
        self._pointer(version).create_text(folder_name)
        self._written.append(Location(self._spark, f"{self._path}/{folder_name}"))
        if len(self._written) > RETAINED_VERSIONS:
            self._written.pop(0).remove()
        return f"{self._path}/{folder_name}"

    def _number(self) -> int:
        # Version numbers are contiguous, so an exponential search finds the latest in few lookups.
        step = 1
        while step:
            if self._pointer(self._seen + step).exists():
                self._seen, step = self._seen + step, step * 2
            else:
                step //= 2
        return self._seen

    def _pointer(self, version: int) -> Location:
        return Location(self._spark, f"{self._path}/_current/{version:010d}")
