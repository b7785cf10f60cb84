"""Turns the document table into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a table; ``run`` writes every stage's table
below the session's checkpoint folder and reads it again for the next. All stages but the last keep
the columns of the documents.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.columns import saved, text_of
from marketlens.llm.line_dedup import drop_shared_lines
from marketlens.llm.line_rules import line_quality
from marketlens.llm.near_dedup import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.source_mix import mixed_documents
from marketlens.llm.tokens import tokenizer_json
from marketlens.sources.tables import read_table


def _with_text(docs: DataFrame, rows: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` from struct ``row``, with ``text`` replaced and counted anew."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that fail the quality rules, and documents that are rejected."""
    judged = line_quality(docs.select(F.struct("*").alias("row"), "text")).filter("quality.kept")
    return _with_text(docs, judged, F.col("quality.clean_text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps long lines that many documents share in one document; documents left without text go."""
    kept = drop_shared_lines(docs).filter(F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    return _with_text(docs, kept, F.col("kept_text"))


def _with_row_id(docs: DataFrame) -> DataFrame:
    """Every row as struct ``row``, with its ``text``, ``row_id``, equal only for rows with equal id and text, and ``shared``, whether other rows may have it.

    It is the document's id. Where several texts have one id, all but one of them get a number above 2^62 from
    their hash, as do texts without an id.
    """
    key = F.xxhash64(text_of())
    repeated = docs.groupBy("doc_id").agg(F.min(key).alias("first_key"), F.count("*").alias("n")).filter("n > 1 and doc_id is not null")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text").join(saved(repeated.select("doc_id", "first_key"), "repeated_ids"), "doc_id", "left")
    hashed = F.xxhash64("doc_id", text_of()).bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    own = F.col("doc_id").isNotNull() & (F.col("first_key").isNull() | (F.col("first_key") == key))
    return rows.select("row", "text", F.when(own, F.col("doc_id").cast("long")).otherwise(hashed).alias("row_id"),
                       (F.col("doc_id").isNull() | F.col("first_key").isNotNull()).alias("shared"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, and one of several rows with equal id and text."""
    rows = _with_row_id(docs)
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"))
    rows = rows.drop("text")
    left = rows.join(groups.filter("not kept").select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti")
    return left.filter("not shared").union(left.filter("shared").dropDuplicates(["row_id"])).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats, cuts and leaves out documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' token ids into training sequences."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", clean_lines),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``tables_dir``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
