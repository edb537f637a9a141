"""Stream sources and an idempotent keyed result table for ``foreachBatch`` sinks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyscope.sources.io import conform
from supplyscope.sources.schemas import SCHEMAS


#: Files that one micro-batch takes unless a caller says otherwise, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 1000


def stream_path(path: str) -> str:
    """A path the file source accepts: a single file is turned into a one-file glob."""
    if re.search(r"[*?\[{]", path) or not path.endswith(".parquet"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` at ``path`` with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return conform(reader.parquet(stream_path(path)), table)


class BatchLog:
    """A table written once per micro-batch into its own ``batch_id`` partition.

    Rewriting a batch replaces only that partition, so a batch replayed after
    a failure overwrites its earlier partial output instead of duplicating it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        if self.schema is None:
            return self.spark.read.parquet(self.path)
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        return self.spark.read.schema(full).parquet(self.path)


class KeyedResult(BatchLog):
    """Latest row per key across batches: each batch upserts the keys it updated.

    Every ``snapshot_every`` batches the latest rows are written as a snapshot
    (``<path>_snapshots/upto=<batch>``), so a read combines one snapshot with
    the batches after it instead of the whole update log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        schema: T.StructType | None = None,
        snapshot_every: int = 10,
    ):
        super().__init__(spark, path, schema)
        self.keys, self.snapshot_every = keys, max(int(snapshot_every), 1)
        self.snapshots = f"{self.path}_snapshots"

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        if (int(batch_id) + 1) % self.snapshot_every == 0:
            latest = self._latest(upto=int(batch_id))
            (
                latest.withColumn("upto", F.lit(int(batch_id)).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("upto")
                .parquet(self.snapshots)
            )

    def _snapshot(self, upto: int | None) -> tuple[DataFrame | None, int]:
        """The newest snapshot taken at or before ``upto`` and its batch id (-1 if none)."""
        try:
            snaps = self.spark.read.parquet(self.snapshots)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None, -1
            raise
        if upto is not None:
            snaps = snaps.where(F.col("upto") <= upto)
        newest = snaps.agg(F.max("upto")).collect()[0][0]
        if newest is None:
            return None, -1
        return snaps.where(F.col("upto") == newest).drop("upto"), int(newest)

    def _latest(self, upto: int | None = None) -> DataFrame:
        log = BatchLog.read(self)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        snap, since = self._snapshot(upto)
        log = log.where(F.col("batch_id") > since)
        if snap is not None:
            log = log.unionByName(snap.withColumn("batch_id", F.lit(since).cast("long")))
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def read(self) -> DataFrame:
        return self._latest()
