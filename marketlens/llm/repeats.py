"""Remove passages that documents repeat from one another, word for word.

Seeds are winnowed: of the seed-long word runs in every window of ``min_words`` words, the one with the
smallest hash is picked. The choice depends on the window's words alone, so two documents that share a
window also share its seed. Documents are joined on their seeds; each seed that different texts share is
extended to both sides to every window that picked it, and a window stays in the smallest ``doc_id``
that holds it. Neighbouring windows form the maximal repeats.

Text without a shared seed, most of it, costs one hash per picked run. Exact copies are recognised by
their whole text and need no seeds. Every step groups with a partial result per task or joins a unique
side, so a passage that a third of all documents hold is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import saved, text_of
from marketlens.llm.shingles import CHUNK_BYTES, run_hashes, word_hashes
from marketlens.llm.tokens import text_chunks

MIN_WORDS = 13
SEED_WORDS = 5
#: Stands for a null id, below all others.
NO_ID = -2**63


def windows(texts: pa.Array, min_words: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """Of every window of ``min_words`` words: its text, first word, seed's place, seed's hash and own hash."""
    words, bounds = word_hashes(texts, lower=False)
    last = len(words) - min_words + 1
    if last < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    seeds = run_hashes(words, seed_words)
    choices = np.lib.stride_tricks.sliding_window_view(seeds[:len(words) - seed_words + 1], min_words - seed_words + 1)
    start = np.flatnonzero(text[:last] == text[min_words - 1:])
    place = start + choices.argmin(axis=1)[start]
    return text[start], start - bounds[text[start]], place, seeds[place].view(np.int64), run_hashes(words, min_words)[start].view(np.int64)


def _seeds(batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int) -> Iterator[pa.RecordBatch]:
    """The picked seeds of every text, each with the text's ``key``."""
    for batch in batches:
        for rows in text_chunks(batch, "text", CHUNK_BYTES):
            text, _, place, seed, _ = windows(rows.column("text"), min_words, seed_words)
            one = np.unique(place, return_index=True)[1]
            yield pa.RecordBatch.from_arrays([rows.column("key").take(pa.array(text[one])), pa.array(seed[one])], ["key", "seed"])


def _extended(batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int) -> Iterator[pa.RecordBatch]:
    """The windows around the shared ``seeds`` of every text."""
    for batch in batches:
        for rows in text_chunks(batch, "text", CHUNK_BYTES):
            text, start, _, seed, window = windows(rows.column("text"), min_words, seed_words)
            shared = np.isin(seed, rows.column("seeds").flatten().to_numpy())
            at = pa.array(text[shared])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(at), rows.column("digest").take(at), pa.array(start[shared].astype(np.int32)),
                 pa.array(seed[shared]), pa.array(window[shared])], ["doc_id", "digest", "start", "seed", "window"])


def repeated_windows(docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """The documents that repeat a smaller ``doc_id``: ``doc_id``, ``digest`` (hash of the text) and ``starts``.

    ``starts`` holds the first words (from 0) of the repeated windows; null stands for all, in an exact copy.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text_of()).alias("digest"),
                        F.xxhash64(F.lit(1), text_of()).alias("check"), text_of().alias("text"))
    same = ["digest", "check"]
    first = saved(texts.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")), "first_copies")
    copies = texts.select("doc_id", *same).join(first.filter("doc_id < last").select(*same, F.col("doc_id").alias("first")), same)

    seeds = lambda key: texts.select(F.col(key).alias("key"), "text").mapInArrow(lambda b: _seeds(b, min_words, seed_words), "key long, seed long")
    shared = seeds("digest").groupBy("seed").agg(F.min("key").alias("a"), F.max("key").alias("b")).filter("a < b").select("seed")
    # Ids take less room in a shuffle than hashes.
    held = seeds("doc_id").join(saved(shared, "shared_seeds"), "seed").groupBy("key").agg(F.collect_set("seed").alias("seeds"))
    marked = saved(first.join(held, F.col("doc_id") == F.col("key")).select("doc_id", "digest", "seeds"), "seeded_texts")
    extended = saved(texts.select("doc_id", "digest", "text").join(marked, ["doc_id", "digest"]).mapInArrow(
        lambda b: _extended(b, min_words, seed_words), "doc_id long, digest long, start int, seed long, window long"), "extended_seeds")
    # Written first, the keepers leave Spark free to split the windows of a passage that very many documents hold.
    keepers = saved(extended.groupBy("seed", "window").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n")).filter("n > 1").drop("n"), "keepers")
    repeats = extended.join(keepers, ["seed", "window"]).filter("doc_id > keeper")
    return repeats.groupBy("doc_id", "digest").agg(F.collect_set("start").alias("starts")).union(
        copies.filter("doc_id > first").select("doc_id", "digest", F.lit(None).cast("array<int>")).distinct())


def covered(n_words: int, starts: np.ndarray | None, min_words: int) -> np.ndarray:
    """Which of a text's words lie in a repeated window; no ``starts`` stand for every window."""
    edges = np.zeros(n_words + 1, np.int64)
    starts = np.arange(n_words - min_words + 1) if starts is None else starts
    edges[starts] += 1
    edges[starts + min_words] -= 1
    return np.cumsum(edges)[:n_words] > 0


KEPT = "struct<n_words:int,kept_text:string,repeats:array<struct<start:int,words:int>>>"


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with ``n_words``, ``n_removed``, ``kept_text`` and ``repeats``.

    Words are separated by ASCII white space and compared as they are. Every passage of at least ``min_words``
    words that also stands in a document with a smaller ``doc_id`` is removed; passages are judged on the texts as they came.
    ``repeats`` lists the maximal ones (``start`` and ``words``); the other words are joined by single spaces.

    A null text is empty. Null ids count as one document below all others. Rows that share an id do not
    repeat each other, and equal rows lose the same words. An empty table gives an empty table.
    """

    def keep(texts: pa.Array, changed: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, change, start in zip(texts, changed.to_pylist(), starts):
            words, repeats = text.as_py().encode().split(), []
            n_words = len(words)
            if change:
                gone = covered(n_words, np.asarray(start.values) if start.is_valid else None, min_words)
                ends = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).reshape(-1, 2).tolist()
                repeats = [{"start": a, "words": b - a} for a, b in ends]
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            out.append({"n_words": n_words, "kept_text": b" ".join(words).decode(), "repeats": repeats})
        return pa.array(out, pa.struct([("n_words", pa.int32()), ("kept_text", pa.string()),
                                        ("repeats", pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32())])))]))

    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.xxhash64(text_of()).alias("digest"))
    joined = rows.join(repeated_windows(docs, min_words, seed_words).withColumn("changed", F.lit(True)), ["doc_id", "digest"], "left")
    kept = joined.select("row", F.arrow_udf(keep, KEPT)(text_of("row.text"), F.coalesce("changed", F.lit(False)), "starts").alias("kept"))
    removed = F.aggregate("kept.repeats", F.lit(0), lambda total, r: total + r["words"])
    return kept.select("row", F.col("kept.n_words").cast("long").alias("n_words"), removed.cast("long").alias("n_removed"),
                       "kept.kept_text", "kept.repeats")
