"""Versioned outputs that are replaced atomically on each run.

Each run writes a new version directory under the output location and adds a commit marker once
all writes finish. Readers use the latest committed version, so a failed run leaves the previous
output intact and jobs still reading it are unaffected. Versions from previous runs are never
deleted; retention is up to the owner of the location.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dialworth.session import run_concurrently
from dialworth.sources import filesystem

_VERSION = re.compile(r"v(\d{8})-[0-9a-f]{8}")
_MARKER = "_PUBLISHED"


def _list_versions(spark: SparkSession, location: str) -> list[str]:
    """List version directory names, newest first, including uncommitted versions."""
    return sorted(
        filter(_VERSION.fullmatch, filesystem.list_directory(spark, location)),
        reverse=True,
    )


@contextmanager
def new_version(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new version path and commit it as the current version if the block succeeds."""
    versions = _list_versions(spark, location)
    next_version = int(_VERSION.fullmatch(versions[0]).group(1)) + 1 if versions else 1
    version_dir = f"{location}/v{next_version:08d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    filesystem.write_text(spark, f"{version_dir}/{_MARKER}", "")


def current_version(spark: SparkSession, location: str) -> str:
    """Return the directory of the latest committed version."""
    for name in _list_versions(spark, location):
        if filesystem.exists(spark, f"{location}/{name}/{_MARKER}"):
            return f"{location}/{name}"
    raise FileNotFoundError(f"Nothing has been published at {location}")


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each table as Parquet to a subdirectory named after it."""
    run_concurrently(
        spark,
        [
            partial(df.write.parquet, f"{output_dir}/{name}")
            for name, df in tables.items()
        ],
    )


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], location: str
) -> None:
    """Atomically publish ``tables`` as the new version at ``location``."""
    with new_version(spark, location) as version_dir:
        write_tables(spark, tables, version_dir)


def read_published(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table from the current version."""
    return spark.read.parquet(f"{current_version(spark, location)}/{name}")


class SnapshotPublisher:
    """A ``foreachBatch`` sink that publishes each complete-mode result as a new version.

    Replaying a batch after a failure is safe because it republishes the same rows. The sink
    retains the latest ``versions_kept`` of the versions that this instance has written.
    """

    def __init__(self, location: str, name: str, versions_kept: int = 5) -> None:
        self._location = location
        self._name = name
        self._versions_kept = versions_kept
        self._own_folders: list[str] = []

    def __call__(self, snapshot_df: DataFrame, batch_id: int) -> None:
        spark = snapshot_df.sparkSession
        with new_version(spark, self._location) as version_dir:
            snapshot_df.write.parquet(f"{version_dir}/{self._name}")
        self._own_folders.append(version_dir)
        if len(self._own_folders) > self._versions_kept:
            file_system, oldest_path = filesystem.resolve_path(
                spark, self._own_folders.pop(0)
            )
            file_system.delete(oldest_path, True)
