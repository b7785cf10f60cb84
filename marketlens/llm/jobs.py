"""Ready-made text jobs: each reads its table from a folder and returns one row per document or piece."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.chat_format import format_chats, read_loss, read_turns
from marketlens.llm.columns import saved
from marketlens.llm.conversation_repair import conversation_digests, repair_conversations
from marketlens.llm.license_scan import scan_licenses
from marketlens.llm.line_dedup import drop_shared_lines
from marketlens.llm.line_rules import line_quality
from marketlens.llm.near_dedup import Likeness, near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.repeats import drop_repeats
from marketlens.llm.source_mix import mix_sources
from marketlens.llm.token_files import read_digests, write_token_files
from marketlens.llm.tokens import tokenizer_json
from marketlens.llm.vector_codes import compress_vectors
from marketlens.sources.tables import read_table
from marketlens.workspace import new_work_dir


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-based quality statistics and verdict of every document."""
    judged = line_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_share")])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources by target weight takes from every document."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "part_from", "part_words")


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and digest of every document after shared lines are dropped."""
    done = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return done.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Formats chat records (``conv_id``, ``record``) and reads turns and loss-bearing text back from the output."""
    read = format_chats(records).select("conv_id", "layout", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("loss_text"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "layout")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of every document in id order, and reads place, count and checksum back."""
    path = new_work_dir(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_json())
    return read_digests(spark, path)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed training sequences."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), Likeness(words=4))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and digest of every document after passages that smaller ids hold are removed."""
    done = drop_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return done.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and errors of every usable vector, with the error of its label and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    coded = saved(coded, "vector_codes")
    labels = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """The report on every conversation of ``turns``, with a digest of the repaired one."""
    report, repaired = repair_conversations(turns)
    digests = conversation_digests(repaired).select(F.col("conv_id").alias("id"), "sha256")
    nothing = F.sha2(F.lit(""), 256)
    return report.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id").withColumn(
        "repaired_sha256", F.coalesce("sha256", nothing)).drop("sha256")
