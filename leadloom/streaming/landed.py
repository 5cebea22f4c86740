"""Landed exports as a stream of announcements.

An export may land as any number of files, and exports may land in any order.
The landing folder holds the rows under ``exports/export_no=<n>/`` and a small
announcement per finished export under ``finished/``. A stream reads only the
announcements; each announced export is then read whole from its folder. An
export that is announced again, because more of its files landed, is processed
again as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom.sources.schemas import REACTIONS


def land_exports(reactions: DataFrame, root: str) -> None:
    """Add export rows to the landing folder ``root``, then announce their exports as finished.

    The rows of an export are brought together first, so it lands as few files
    however many tasks read it; a large one still is written by several tasks.
    """
    reactions.hint("rebalance", "export_no").write.mode("append").partitionBy("export_no").parquet(f"{root}/exports")
    reactions.select(F.col("export_no").cast("bigint")).distinct().coalesce(1).write.mode("append").parquet(f"{root}/finished")


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    """All landed export rows; a filter on ``export_no`` reads only that export's files."""
    return spark.read.schema(REACTIONS).parquet(f"{root}/exports").select(*REACTIONS.fieldNames())


def run_per_batch(
    spark: SparkSession,
    root: str,
    handle: Callable[[list[int]], None],
    checkpoint_dir: str,
    name: str,
) -> None:
    """Call ``handle`` with the export numbers of every new announcement, ascending, and wait until done.

    ``availableNow`` processes everything announced so far and ends; a restart
    with the same checkpoint resumes after the last finished batch.
    """

    def batch(announced: DataFrame, batch_id: int) -> None:
        handle(sorted({int(r[0]) for r in announced.collect()}))

    query: StreamingQuery = (
        spark.readStream.schema("export_no bigint")
        .parquet(f"{root}/finished")
        .writeStream.queryName(name)
        .foreachBatch(batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
