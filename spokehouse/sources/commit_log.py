"""Commit log for atomic writes to plain folders.

A job writes to a uniquely named folder, then commits by appending a small numbered log entry that
points to it. Readers use the latest entry. An interrupted job adds no entry, so its files are never
visible. Nothing is overwritten, so the previous version stays readable until the next is committed.
"""

import json
import re
from bisect import bisect_left
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from spokehouse.sources.filesystem import FileSystem

_PARTS_PER_ENTRY = 64


class CommitLog:
    """A single-writer log of sequentially numbered JSON entries under ``<folder>/_commits``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystem(spark)
        self.folder = self._files.qualified(folder)

    def _entry_path(self, commit_number: int) -> str:
        return f"{self.folder}/_commits/{commit_number:010d}.json"

    def _is_free(self, commit_number: int) -> bool:
        return not self._files.exists(self._entry_path(commit_number))

    def last(self) -> tuple[int, dict]:
        """Return the latest commit number and its entry, or ``(0, {})`` if the log is empty."""
        # Commit numbers are contiguous, so exponential search avoids listing a long-running stream's log.
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        commit_number = bisect_left(range(1, upper_bound), True, key=self._is_free)
        return commit_number, (
            json.loads(self._files.read_text(self._entry_path(commit_number)))
            if commit_number
            else {}
        )

    def current(self) -> dict:
        return self.last()[1]

    def commit(self, entry: dict, after: int | None = None) -> None:
        """Append an entry. If ``after`` is given, fail if another job has committed since that commit number."""
        previous_commit_number = self.last()[0] if after is None else after
        self._files.create_text(
            self._entry_path(previous_commit_number + 1), json.dumps(entry)
        )

    def extended(self, manifest: dict, parts: list[str]) -> dict:
        """Return the manifest with ``parts`` added. A large one spills to a file so later entries don't repeat it."""
        updated_manifest = {
            "parts": manifest.get("parts", []) + parts,
            "earlier": manifest.get("earlier"),
        }
        if len(updated_manifest["parts"]) <= _PARTS_PER_ENTRY:
            return updated_manifest
        manifest_path = f"_commits/parts-{uuid4().hex}.json"
        self._files.create_text(
            f"{self.folder}/{manifest_path}", json.dumps(updated_manifest)
        )
        return {"parts": [], "earlier": manifest_path}

    def all_parts(self, manifest: dict) -> list[str]:
        parts = list(manifest.get("parts", []))
        while manifest.get("earlier"):
            manifest = json.loads(
                self._files.read_text(f"{self.folder}/{manifest['earlier']}")
            )
            parts += manifest["parts"]
        return parts


def new_version_name() -> str:
    """Generate a unique version folder name that sorts chronologically."""
    return f"v{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def version_path(path: str) -> str | None:
    """Return the path suffix starting at the last folder named by ``new_version_name``, or None if there is none."""
    match = re.fullmatch(r"(?:.*/)?(v\d{8}T\d{6}-[0-9a-f]{12}[^/]*/.*)", path)
    return match and match[1]
