"""Folders with versions: each is written in full and then published; readers see the latest.

The marker that publishes a version is an empty file whose name tells the version, because
creating a file takes effect at once on every file system.  A version whose writer was cut
off has no marker, so it is never read, and what was published before stays in use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ..session import create_empty, list_names


def new_version(folder: str) -> str:
    """Path of a version yet to be written."""
    return f"{folder.rstrip('/')}/versions/{uuid.uuid4().hex[:16]}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a version that is written in full the current one of its folder."""
    folder, _, name = version.rpartition("/versions/")
    latest = max((int(n.split("-")[0]) for n in list_names(spark, f"{folder}/published")), default=0)
    create_empty(spark, f"{folder}/published/{latest + 1:09d}-{name}")


def current(spark: SparkSession, folder: str) -> str | None:
    """Path of the version published last, or None."""
    names = list_names(spark, f"{folder.rstrip('/')}/published")
    return f"{folder.rstrip('/')}/versions/{max(names).split('-')[1]}" if names else None
