"""Shared pieces of the streaming jobs.

Streams read Parquet files from a folder as they appear. Each micro-batch is
handed to ``foreachBatch``; every write made there goes to a folder named by
the batch id and is overwritten when Spark re-runs that batch after a stop, so
the sinks see each batch exactly once. Running totals are kept as one small
snapshot per batch: snapshot N = snapshot N-1 plus batch N.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.storage import path_exists


def read_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``folder`` whose names match ``pattern``."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process every file available now through ``handler``, then stop.

    The checkpoint records which files each batch read and which batches
    finished; running again with the same checkpoint picks up only new files,
    and re-runs a batch that had not finished.
    """
    query = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one batch's rows to ``root/batch_id=<id>``, replacing a previous attempt."""
    path = f"{root}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch` under ``root`` (empty when none)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop("batch_id")


class RunningTotals:
    """Per-key counters updated per batch, one snapshot per batch id."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], counters: Sequence[str], schema: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.keys, self.counters, self.schema = list(keys), list(counters), schema

    def _snapshot(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def previous(self, batch_id: int) -> DataFrame:
        path = self._snapshot(batch_id - 1)
        if batch_id == 0 or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(path)

    def add(self, batch_counts: DataFrame, batch_id: int) -> None:
        prev = self.previous(batch_id)
        both = prev.unionByName(batch_counts.select(*self.keys, *self.counters))
        total = both.groupBy(*self.keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in self.counters])
        total.write.mode("overwrite").parquet(self._snapshot(batch_id))

    def latest(self) -> DataFrame:
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        snaps = self.spark.read.parquet(self.root)
        last = snaps.agg(F.max("batch_id")).first()[0]
        return snaps.filter(F.col("batch_id") == last).drop("batch_id")


def first_sightings(stream: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """A streaming aggregation by ``keys`` that tells new keys from repeats.

    Every micro-batch stamps its rows with the batch time; the aggregation
    keeps the first and last stamp per key. ``carry`` columns are equal on all
    copies of a key, so they join the grouping, which keeps the aggregation
    hash-based. Run it in update mode: a row whose first and last stamps are
    equal was seen for the first time in that batch (see :func:`new_keys`).
    Unlike a plain de-duplication, the aggregation combines copies map-side,
    so a key with a very large number of copies does not load one task.
    """
    stamped = stream.withColumn("_seen", F.current_timestamp())
    return stamped.groupBy(*keys, *carry).agg(F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))


def new_keys(batch: DataFrame) -> DataFrame:
    """The rows of an update-mode batch of :func:`first_sightings` that are new keys."""
    return batch.filter(F.col("_first") == F.col("_last")).drop("_first", "_last")
