"""Versioned output directories, so a job can replace its output without modifying the previous version.

Each write goes to a new directory such as ``_version=00000007`` and is committed by adding its metadata file.
Readers ignore uncommitted directories left by interrupted jobs, and a job can safely read the data it replaces.
This module never deletes data. Only one writer at a time is supported per root.
"""

import json
import re

from pyspark.sql import SparkSession

from tickerloom.sources import files

VERSION_COLUMN = "_version"


class VersionStore:
    """Manages the version directories under one root, each with a JSON metadata file of the given name."""

    def __init__(self, spark: SparkSession, root: str, description_file: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.description_file = description_file

    def folder(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.root}/{VERSION_COLUMN}={version:08d}"

    def started(self) -> list[int]:
        """List all version numbers, committed or not, oldest first."""
        matches = (
            re.fullmatch(rf"{VERSION_COLUMN}=(\d+)", name)
            for name in files.list_child_names(self.spark, self.root)
        )
        return [int(match[1]) for match in matches if match]

    def next_number(self) -> int:
        """Return the version number for the next write."""
        return max(self.started(), default=0) + 1

    def finish(self, version: int, metadata: dict) -> None:
        """Commit a version by staging its metadata file and renaming it into place."""
        path = f"{self.folder(version)}/{self.description_file}"
        files.create_text_file(
            self.spark, f"{path}.draft", json.dumps(metadata, indent=1)
        )
        files.rename(self.spark, f"{path}.draft", path)

    def latest(self) -> tuple[int, dict] | None:
        """Return the number and metadata of the latest committed version, or ``None`` if there is none."""
        for version in reversed(self.started()):
            path = f"{self.folder(version)}/{self.description_file}"
            if files.exists(self.spark, path):
                return version, json.loads(files.read_text(self.spark, path))
        return None
