"""Token ids in Parquet files that can be read a column, a range of ids or a document at a time.

Rows are in ascending ``doc_id`` order over all files. Ids are a list column with a dictionary, so an
id costs two bytes or less; ids, counts and places are delta-encoded. Row groups are small and pages
carry an index, so a reader of some documents or of the counts alone skips the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.columns import saved
from marketlens.llm.tokens import Encoder, text_chunks

END_ID = 1
LAYOUT = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "PARQUET_2_0",
}


def encoded_rows(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``shard`` (this task), ``place`` (ids before the document in it), ``n_tokens`` and ``ids``."""
    encoder, shard, place = Encoder(tokenizer), TaskContext.get().partitionId(), 0
    for batch in batches:
        for rows in text_chunks(batch, "text"):
            ids, bounds = encoder(rows.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype(np.int32)
            bounds = bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.full(len(rows), shard, np.int32)), pa.array(bounds[:-1] + place),
                 pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                ["doc_id", "shard", "place", "n_tokens", "ids"])
            place += int(bounds[-1])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encodes every whole text, appends ``end_id`` and writes the ids below ``path``.

    A null text has the end id alone. Null ids come first; rows with equal ids are ordered by text.
    An empty table writes files without rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    rows = ordered.mapInArrow(lambda batches: encoded_rows(batches, tokenizer, end_id),
                              "doc_id long, shard int, place long, n_tokens long, ids array<int>")
    rows.write.options(**LAYOUT).parquet(path)


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """``shard`` and ``before``, the ids in all earlier shards, from the files' counts alone."""
    held = spark.read.parquet(path).groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    earlier = F.sum("held").over(W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1))
    return held.select("shard", F.coalesce(earlier, F.lit(0)).alias("before"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        data = np.ascontiguousarray(lists.values.to_numpy(), "<u4").view(np.uint8)
        bounds = lists.offsets.to_numpy().astype(np.int64) * 4
        sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*batch.schema.names[:-1], "ids_crc32"])


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of its ids as 32-bit integers."""
    read = spark.read.parquet(path).select("doc_id", "shard", "place", "n_tokens", "ids")
    sums = read.mapInArrow(_checksums, "doc_id long, shard int, place long, n_tokens long, ids_crc32 long")
    starts = saved(document_starts(spark, path), "token_shards")
    return sums.join(starts, "shard").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
