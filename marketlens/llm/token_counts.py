"""Count the tokens of every document in flat token files without an index.

A flat file is a run of fixed-width little-endian ids in which one id ends each document. Files are
read in blocks by many tasks; each searches its block for the end id at once. A prefix scan over the
blocks of a file then carries the last end before each block, which stitches documents that lie
across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.columns import saved

BLOCK_IDS = 4_000_000


def flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``bytes`` of the files below ``folder``, without reading them."""
    return spark.read.format("binaryFile").load(folder).select("path", F.col("length").alias("bytes"))


def block_ends(batches: Iterator[pa.RecordBatch], end_id: int, width: int, block_ids: int) -> Iterator[pa.RecordBatch]:
    """The positions of the end id in each block, counted in ids from the start of the file."""
    from pyarrow import fs

    for batch in batches:
        for path, block, size in zip(*batch.to_pydict().values()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as f:
                data = f.read_at(min(block_ids * width, size - block * block_ids * width), block * block_ids * width)
            ends = np.flatnonzero(np.frombuffer(data, f"<u{width}") == end_id) + block * block_ids
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([block], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "ends"])


def count_tokens(files: DataFrame, end_id: int, width: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per document: ``path``, ``doc_no`` (from 0 in its file), ``start`` and ``n_tokens``, the end id included.

    ``files`` has ``path`` and ``bytes``. Ids after the last end are a document without an end and count
    as one. Empty files have no documents; equal rows of ``files`` are read once.
    """
    size = block_ids * width
    blocks = files.select("path", "bytes").distinct().filter("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("bytes") - 1) / size))).alias("block"), "bytes")
    spread = blocks.repartition("path", "block")
    found = saved(spread.mapInArrow(lambda b: block_ends(b, end_id, width, block_ids), "path string, block long, ends array<long>"), "token_ends")
    before = W.partitionBy("path").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    scan = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last_before"))
    ends = found.join(scan, ["path", "block"]).select("path", "docs_before", "last_before", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("last_before")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    closed = ends.select("path", (F.col("docs_before") + F.col("i")).alias("doc_no"), start.alias("start"), (F.col("end") + 1 - start).alias("n_tokens"))
    totals = found.groupBy("path").agg(F.sum(F.size("ends")).alias("doc_no"), (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("start"))
    rest = files.select("path", "bytes").distinct().join(totals, "path").select(
        "path", "doc_no", "start", (F.floor(F.col("bytes") / width) - F.col("start")).cast("long").alias("n_tokens")).filter("n_tokens > 0")
    return closed.union(rest)
