"""Drop lines that many documents share, keeping them in one document.

Line hashes are range-partitioned and sorted by (hash, document descending, position), so
a streamed pass meets each shared line's keeper, the largest ``doc_id``, first. Document and
position are part of the range key: a line that a third of all documents share spans
many tasks. The few documents of a line that lies across a partition edge are decided
together in a second, small step.

The result is a compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from marketlens.llm.columns import LOWER, SPACE_CHARS, UPPER, saved, text_of

MIN_CHARS = 40
MIN_DOCS = 5

FOUND = "h1 long, h2 long, doc_id long, digest long, pos int, open boolean"


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line of at least ``min_chars`` code points, with a 128-bit hash of its key.

    A key is the line without white space at both ends and with A-Z in lower case.
    """
    lowered = F.translate(text_of(), UPPER, LOWER)
    lines = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.posexplode(F.split(lowered, "\n")).alias("pos", "line"))
    keys = lines.withColumn("key", F.btrim("line", F.lit(SPACE_CHARS))).filter(F.char_length("key") >= min_chars)
    return keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "digest", "pos")


def shared_lines(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Streams sorted line hashes; returns the lines to drop, and those that a partition edge leaves open.

    At most the lines of ``min_docs`` documents are held back at a time.
    """
    out: list[tuple] = []
    run, held, docs, last, at_edge = None, [], 0, None, True

    def close(ends_here: bool) -> None:
        if at_edge or ends_here:
            out.extend((*run, *row[:3], True) for row in held)
        elif docs >= min_docs:
            out.extend((*run, *row[:3], False) for row in held if row[3] > 1)

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 6
        out.clear()
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["h1", "h2", "doc_id", "digest", "pos", "open"])

    for batch in batches:
        h1, h2 = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        same = (h1[1:] == h1[:-1]) & (h2[1:] == h2[:-1])
        # Hashes that occur once matter only where the batch, and so perhaps the partition, begins or ends.
        keep = np.concatenate([[True], same]) | np.concatenate([same, [True]])
        rows = batch.filter(pa.array(keep)).to_pydict()
        for a, b, doc, digest, pos in zip(*rows.values()):
            if (a, b) != run:
                if run is not None:
                    close(False)
                    at_edge = False
                run, held, docs, last = (a, b), [], 0, None
            if docs == 0 or doc != last:
                docs, last = docs + 1, doc
            if docs <= min_docs:
                held.append((doc, digest, pos, docs))
            else:
                out.append((a, b, doc, digest, pos, False))
        yield flush()
    if run is not None:
        close(True)
        yield flush()


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id``, ``digest`` (hash of the text) and ``pos`` (from 0) of every line to drop."""
    hashes = saved(line_hashes(docs, min_chars), "line_hashes")
    ordered = (hashes.repartitionByRange("h1", "h2", F.col("doc_id").desc_nulls_last(), "digest", "pos")
               .sortWithinPartitions("h1", "h2", F.col("doc_id").desc_nulls_last(), "digest", "pos"))
    found = saved(ordered.mapInArrow(lambda batches: shared_lines(batches, min_docs), FOUND), "shared_lines")
    # A line across an edge is held by min_docs documents at most for each partition it touches.
    line = W.partitionBy("h1", "h2")
    keeper = F.max(F.coalesce("doc_id", F.lit(-2**63))).over(line)
    edge = (found.filter("open").withColumn("n", F.size(F.collect_set(F.coalesce("doc_id", F.lit(-2**63))).over(line)))
            .withColumn("keeper", keeper).filter((F.col("n") >= min_docs) & (F.coalesce("doc_id", F.lit(-2**63)) != F.col("keeper"))))
    columns = ["doc_id", "digest", "pos"]
    return found.filter("not open").select(*columns).union(edge.select(*columns))


@F.udf(BinaryType(), useArrow=True)
def keep_bitmap(dropped: list[int]) -> bytes:
    """The zlib-compressed bits of a document's lines, lowest bit first; 1 keeps a line, as do bits past the end."""
    keep = np.ones(max(dropped) // 8 * 8 + 8, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep, bitorder="little").tobytes())


@F.udf(StringType(), useArrow=True)
def apply_bitmap(text: str | None, bitmap: bytes | None) -> str | None:
    """The lines of ``text`` that ``bitmap`` keeps; null without a bitmap."""
    if bitmap is None:
        return None
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little").astype(bool).tolist()
    lines = text.split("\n")
    return "\n".join([line for line, kept in zip(lines, keep) if kept] + lines[len(keep):])


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """The documents that lose lines: ``doc_id``, ``digest``, ``n_dropped`` and ``keep_lines``, a bitmap."""
    lost = dropped_lines(docs, min_chars, min_docs).groupBy("doc_id", "digest").agg(F.collect_set("pos").alias("dropped"))
    return saved(lost.select("doc_id", "digest", F.size("dropped").cast("long").alias("n_dropped"),
                             keep_bitmap("dropped").alias("keep_lines")), "line_bitmaps")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    Lines of at least ``min_chars`` code points found in at least ``min_docs`` documents stay only in
    the largest ``doc_id`` that holds them. A null or empty text is one empty line. Null ids count as
    one document below all others; equal rows lose the same lines. An empty table gives an empty table.
    """
    bitmaps = line_bitmaps(docs, min_chars, min_docs).alias("lost")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest")).alias("docs")
    joined = rows.join(bitmaps, F.col("docs.id").eqNullSafe(F.col("lost.doc_id")) & (F.col("docs.digest") == F.col("lost.digest")), "left")
    text = text_of("row.text")
    changed = apply_bitmap(F.when(F.col("keep_lines").isNotNull(), text), "keep_lines")
    return joined.select("row", F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), F.coalesce(changed, text).alias("kept_text"))
