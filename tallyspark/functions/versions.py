"""Result folders of repeated jobs, of which every run writes a new version.

A run writes into a folder of its own and publishes it when all is written. So
readers always see the outputs of one whole run, a result that is still being
read outlives the next run, and a run that was stopped can be taken up again.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """(file system, path) of a path on whatever storage it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    files, place = _located(spark, path)
    files.create(place, True).close()


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _located(spark, path)
    return files.exists(place)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` completely."""
    return exists(spark, f"{path}/_SUCCESS")


class Versions:
    """The versions of one job's outputs under ``root``.

    Each is a folder named by its time. The newest name in ``_published`` is the
    one to read; names are only ever added, so two runs at once do no harm. Old
    versions stay until they are expired from outside.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _newest(self, state: str) -> str | None:
        files, place = _located(self.spark, f"{self.root}/{state}")
        return max((f.getPath().getName() for f in files.listStatus(place)), default=None) if files.exists(place) else None

    def begin(self) -> str:
        """Folder of a new version."""
        name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        mark(self.spark, f"{self.root}/_begun/{name}")
        return f"{self.root}/{name}"

    def resume(self) -> str:
        """Folder of the newest version if that was never published, else of a new one."""
        begun = self._newest("_begun")
        if begun is None or exists(self.spark, f"{self.root}/_published/{begun}"):
            return self.begin()
        return f"{self.root}/{begun}"

    def publish(self, folder: str) -> None:
        """Make a version from ``begin`` or ``resume`` the one to read."""
        mark(self.spark, f"{self.root}/_published/{folder.rsplit('/', 1)[1]}")

    def current(self) -> str | None:
        """Folder of the newest published version."""
        name = self._newest("_published")
        return name and f"{self.root}/{name}"
