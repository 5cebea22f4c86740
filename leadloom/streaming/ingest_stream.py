"""Incremental ingest: each landed export is one load of the warehouse.

All exports of a batch that the warehouse lacks are ingested together, each as
the load ``load_id = export_no``. Exports that it has already, because a batch
is replayed or more of their files landed, follow one by one. A load writes its
own warehouse partition and is compared with all other loads. So a batch
replayed after a crash rewrites the same rows instead of appending them twice,
and an export that lands late or in several files adds no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.plans.ingest import ingest_exports, run_ingest
from leadloom.sources.warehouse import LOAD_COLUMN, Warehouse
from leadloom.streaming.landed import read_exports, run_per_batch


def stream_ingest(spark: SparkSession, root: str, links: DataFrame, warehouse: Warehouse, checkpoint_dir: str) -> None:
    """Ingest every announced export below ``root`` that is not yet processed, and wait until done."""

    def handle(exports: list[int]) -> None:
        landed = read_exports(spark, root)
        known = {load for table in warehouse.tables for load in warehouse.load_ids(table)}
        if new := [e for e in exports if e not in known]:
            ingest_exports(landed, links, warehouse, new)
        for export_no in (e for e in exports if e in known):
            run_ingest(landed.where(F.col("export_no") == export_no), links, warehouse, load_id=export_no)

    run_per_batch(spark, root, handle, checkpoint_dir, "ingest_reactions_stream")


def load_report(exports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """``(export_no, table_name, rows_loaded)`` for every export and stored table (0 when nothing new)."""
    tables = F.explode(F.array(*[F.lit(t) for t in warehouse.tables])).alias("table_name")
    grid = exports.select("export_no").distinct().select("export_no", tables)
    loaded = None
    for t in warehouse.tables:
        part = warehouse.loads(t).select(
            F.col(LOAD_COLUMN).alias("export_no"), F.lit(t).alias("table_name"), F.col("rows").alias("rows_loaded")
        )
        loaded = part if loaded is None else loaded.unionByName(part)
    out = grid.join(loaded, ["export_no", "table_name"], "left")
    return out.select("export_no", "table_name", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"))
