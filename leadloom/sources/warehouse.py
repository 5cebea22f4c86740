"""Append-only warehouse tables stored as Parquet datasets.

Each stored table (``contacts``, ``companies``, ``posts``) is a folder
partitioned by ``load_id``: the rows present before any load carry
:data:`SEED_LOAD`, and every later load writes its delta into its own
partition with dynamic partition overwrite. That makes a load idempotent:
re-running load ``k`` after a crash rewrites partition ``k`` with the same
rows instead of appending them twice, and the rows a load added are exactly
the rows of its partition. Many small loads are gathered into few files by
:meth:`Warehouse.compact`. A change to rows already stored writes a new
version of the whole table (see :mod:`leadloom.sources.versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from leadloom.sources.schemas import STORED_SCHEMAS
from leadloom.sources.versions import current_version, rewrite

SEED_LOAD = -1
LOAD_COLUMN = "load_id"


class Warehouse:
    """The three stored tables of the lead warehouse under one root folder."""

    tables = ("contacts", "companies", "posts")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        """The folder of the table's current version."""
        return current_version(self.spark, f"{self.root}/{table}")

    def _schema(self, table: str) -> StructType:
        return StructType([*STORED_SCHEMAS[table].fields, StructField(LOAD_COLUMN, LongType())])

    def create(self, seeds: dict[str, DataFrame] | None = None) -> Warehouse:
        """Create new tables, holding ``seeds[table]`` (if given) as the pre-existing rows."""
        seeds = seeds or {}
        for table in self.tables:
            cols = STORED_SCHEMAS[table].fieldNames()
            seed = seeds.get(table)
            if seed is None:
                seed = self.spark.createDataFrame([], STORED_SCHEMAS[table])
            self.append(table, seed.select(*cols), SEED_LOAD)
        return self

    def read(self, table: str, except_load: int | None = None) -> DataFrame:
        """Stored rows (stored columns only); with ``except_load``, without those of that load.

        A load compares its rows with every load but its own earlier attempt,
        so exports may land in any order. The load filter is a partition filter.
        """
        df = self.spark.read.schema(self._schema(table)).parquet(self.path(table))
        if except_load is not None:
            df = df.where(F.col(LOAD_COLUMN) != F.lit(except_load))
        return df.select(*STORED_SCHEMAS[table].fieldNames())

    def read_load(self, table: str, load_id: int) -> DataFrame:
        """The rows that load ``load_id`` appended to ``table``."""
        df = self.spark.read.schema(self._schema(table)).parquet(self.path(table))
        return df.where(F.col(LOAD_COLUMN) == F.lit(load_id)).select(*STORED_SCHEMAS[table].fieldNames())

    def loads(self, table: str) -> DataFrame:
        """Rows appended per load: ``(load_id, rows)`` for every non-empty load."""
        df = self.spark.read.schema(self._schema(table)).parquet(self.path(table))
        return df.groupBy(LOAD_COLUMN).agg(F.count(F.lit(1)).alias("rows"))

    def load_ids(self, table: str) -> set[int]:
        """Numbers of the loads that have rows in ``table``; one small number per load."""
        return {r[0] for r in self.read_all(table).select(LOAD_COLUMN).distinct().collect()}

    def append(self, table: str, df: DataFrame, load_id: int) -> int:
        """Write ``df`` as load ``load_id`` of ``table``, replacing an earlier attempt of the same load.

        Returns the number of rows written, counted during the write.
        """
        written = Observation(f"{table}_load_{load_id}")
        rows = df.withColumn(LOAD_COLUMN, F.lit(load_id)).observe(written, F.count(F.lit(1)).alias("rows"))
        self.append_loads(table, rows)
        return int(written.get["rows"])

    def append_loads(self, table: str, df: DataFrame) -> None:
        """Write rows of several loads, told apart by ``load_id``; earlier attempts of those loads are replaced."""
        out = df.select(
            *[F.col(c).cast("string").alias(c) for c in STORED_SCHEMAS[table].fieldNames()],
            F.col(LOAD_COLUMN).cast("bigint").alias(LOAD_COLUMN),
        )
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_COLUMN)
        writer.parquet(self.path(table))

    def compact(self, table: str) -> tuple[int, int]:
        """Rewrite ``table`` into few files without repeated rows; returns the rows before and after.

        Of rows that are equal in every column one stays. All loads become the
        table's base rows, so a later attempt of one of them finds its rows
        stored and adds nothing. Spark sizes the files by the table's size
        (``spark.sql.adaptive.advisoryPartitionSizeInBytes``). Readers see the
        old version until the new one is complete.
        """
        before = Observation(f"{table}_before")
        stored = self.read(table).observe(before, F.count(F.lit(1)).alias("rows"))
        rows = stored.distinct().withColumn(LOAD_COLUMN, F.lit(SEED_LOAD).cast("bigint"))
        self.replace(table, rows.hint("rebalance"))
        return int(before.get["rows"]), self.read(table).count()

    def read_all(self, table: str) -> DataFrame:
        """Stored rows with their ``load_id``."""
        return self.spark.read.schema(self._schema(table)).parquet(self.path(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Make ``df`` (stored columns plus ``load_id``) the new version of ``table``, keeping its load partitions.

        ``df`` may derive from the table itself: the version it reads stays in place.
        """
        rows = df.select(*STORED_SCHEMAS[table].fieldNames(), LOAD_COLUMN)
        rewrite(self.spark, f"{self.root}/{table}", rows.write.partitionBy(LOAD_COLUMN).parquet)
