"""Tables that a job rewrites whole, never without a complete copy.

Every rewrite goes to a folder of its own. Only after it has finished does an
entry in the table's ``commits`` make it the current version, so a run that
stops during the write leaves the old table as it was. Earlier versions stay
until their owner deletes them. One job at a time may rewrite a table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from leadloom.sources.shared_files import exists

COMMITS = "committed boolean, version bigint, folder string"
_COMMIT = re.compile(r"/version=(\d+)/folder=([^/]+)/")


def _newest(spark: SparkSession, root: str) -> tuple[int, str]:
    """Number and folder of the last commit. Commits are told by their paths, so no Spark job runs."""
    if not exists(f"{root}/commits"):
        return 0, "version-0"
    files = spark.read.schema(COMMITS).parquet(f"{root}/commits").inputFiles()
    commits = [(int(m[1]), m[2]) for m in map(_COMMIT.search, files) if m]
    return max(commits, default=(0, "version-0"))


def current_version(spark: SparkSession, root: str) -> str:
    """The folder that holds the current version of the table at ``root``; it may not exist yet."""
    return f"{root}/{_newest(spark, root)[1]}"


def rewrite(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Make what ``write(folder)`` writes the current version of the table at ``root``; returns that folder."""
    version = _newest(spark, root)[0] + 1
    folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
    write(f"{root}/{folder}")
    commit = spark.createDataFrame([(True, version, folder)], COMMITS).coalesce(1)
    commit.write.mode("append").partitionBy("version", "folder").parquet(f"{root}/commits")
    return f"{root}/{folder}"
