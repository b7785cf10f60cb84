"""The streaming jobs. Each reads Parquet files from a folder as a stream.

Every job takes the folder to watch, a file-name pattern, and a work folder
holding its checkpoint and output tables. Calling a job again with the same
work folder resumes where it stopped: files already processed are not read
again and a batch that did not finish is re-run, with its writes replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.columns import MEASURES
from marketlens.operators.evaluation import confusion_aggs, recommendation_aggs
from marketlens.operators.quotes import quote_rule_breaks
from marketlens.sources import quote_drops as drops
from marketlens.storage import BarTable
from marketlens.streaming.common import (
    RunningTotals,
    first_sightings,
    new_keys,
    read_batches,
    read_stream,
    run_to_end,
    write_batch,
)

_TYPED_SCHEMA = (
    "line_id bigint, file_name string, trade_date date, ticker string, "
    + ", ".join(f"{m} {'bigint' if m == 'Volume' else 'double'}" for m in MEASURES)
    + ", LABEL int"
)
_REJECT_SCHEMA = "line_id bigint, file_name string, line_no int, reason string, line string"
_HEADER_SCHEMA = "file_name string, _names array<string>, _ok boolean"
_WAITING_SCHEMA = "line_id bigint, file_name string, line_no int, line string, since timestamp"


def stream_quote_drops(spark: SparkSession, folder: str, work_dir: str, pattern: str = "*.parquet",
                       max_files_per_trigger: int | None = None, header_wait: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Parse CSV drop lines as they arrive; returns all accepted typed rows.

    Per batch: new headers are added to a header table; the batch's data lines
    and lines still waiting for their header are parsed against every header
    seen so far; accepted rows and rejected lines are written under the batch
    id, and lines whose header has not arrived wait for a later batch. The first
    batch after ``header_wait`` rejects them as ``bad_header``, as the batch job does.
    """
    headers_root, accepted_root = f"{work_dir}/headers", f"{work_dir}/accepted"
    rejected_root, waiting_root = f"{work_dir}/quarantine", f"{work_dir}/waiting"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("line_id", "file_name", "line_no", "line").persist()
        write_batch(drops.header_layouts(lines), headers_root, batch_id)
        headers = spark.read.parquet(headers_root).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        waiting = spark.createDataFrame([], _WAITING_SCHEMA)
        prev = f"{waiting_root}/batch_id={batch_id - 1}"
        from marketlens.storage import path_exists

        if batch_id > 0 and path_exists(spark, prev):
            waiting = spark.read.parquet(prev)
        now = dt.datetime.now(dt.timezone.utc)
        todo = lines.filter(F.col("line_no") != 1).withColumn("since", F.lit(now)).unionByName(waiting)
        known = headers.select("file_name").distinct()
        unknown = todo.join(known, "file_name", "left_anti")
        overdue = F.col("since") < F.lit(now - header_wait)
        ready = todo.join(known, "file_name", "left_semi").unionByName(unknown.filter(overdue))
        parsed = drops.parse_lines(ready, headers).persist()
        write_batch(drops.accepted_rows(parsed), accepted_root, batch_id)
        write_batch(drops.rejected_lines(parsed), rejected_root, batch_id)
        write_batch(unknown.filter(~overdue), waiting_root, batch_id)
        parsed.unpersist()
        lines.unpersist()

    source = read_stream(spark, folder, pattern, max_files_per_trigger)
    run_to_end(source, handle, f"{work_dir}/checkpoint")
    return read_batches(spark, accepted_root, _TYPED_SCHEMA)


def stream_current_quotes(spark: SparkSession, folder: str, work_dir: str, pattern: str = "*.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert delivered quotes into the bar table per batch; returns the table.

    No row is dropped for lateness: every row reaches the merge, which keeps
    the latest (loaded_at, obs_id) version of each bar whatever the batch order.
    """
    table = BarTable(spark, f"{work_dir}/bars")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, f"batch-{batch_id}")

    source = read_stream(spark, folder, pattern, max_files_per_trigger)
    run_to_end(source, handle, f"{work_dir}/checkpoint")
    return table.read()


_REC_SCHEMA = "run_id string, model string, hold_or_buy bigint, sell_or_avoid bigint"
_EVAL_SCHEMA = "run_id string, model string, n bigint, hits bigint, tn bigint, fp bigint, fn bigint, tp bigint"


def _direction_sightings(spark, folder, pattern, max_files_per_trigger) -> DataFrame:
    """Direction scores aggregated by score_id across batches (streaming state)."""
    scores = read_stream(spark, folder, pattern, max_files_per_trigger)
    rows = scores.filter(F.col("task") == "direction").select("score_id", "run_id", "model", "actual", "prediction")
    return first_sightings(rows, ["score_id"], ["run_id", "model", "actual", "prediction"])


def stream_recommendation_counts(spark: SparkSession, folder: str, work_dir: str, pattern: str = "*.parquet",
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running hold-or-buy and sell-or-avoid counts per run and model."""
    totals = RunningTotals(spark, f"{work_dir}/counts", ["run_id", "model"], ["hold_or_buy", "sell_or_avoid"], _REC_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals.add(new_keys(batch).groupBy("run_id", "model").agg(*recommendation_aggs()), batch_id)

    rows = _direction_sightings(spark, folder, pattern, max_files_per_trigger)
    run_to_end(rows, handle, f"{work_dir}/checkpoint", output_mode="update")
    return totals.latest()


def stream_score_evaluation(spark: SparkSession, folder: str, work_dir: str, pattern: str = "*.parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running confusion counts and accuracy per run and model."""
    totals = RunningTotals(
        spark, f"{work_dir}/evaluation", ["run_id", "model"], ["n", "hits", "tn", "fp", "fn", "tp"], _EVAL_SCHEMA
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = new_keys(batch).filter(F.col("actual").isNotNull() & F.col("prediction").isNotNull())
        counts = scored.groupBy("run_id", "model").agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.count_if(F.col("actual") == F.col("prediction")).cast("bigint").alias("hits"),
            *confusion_aggs(),
        )
        totals.add(counts, batch_id)

    rows = _direction_sightings(spark, folder, pattern, max_files_per_trigger)
    run_to_end(rows, handle, f"{work_dir}/checkpoint", output_mode="update")
    out = totals.latest()
    return out.select("run_id", "model", "tn", "fp", "fn", "tp", F.try_divide(F.col("hits"), F.col("n")).alias("accuracy"))


def stream_quote_validation_counts(spark: SparkSession, folder: str, work_dir: str, pattern: str = "*.parquet",
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of distinct obs_ids breaking each validation rule.

    Only flagged (obs_id, rule) pairs enter the streaming state, so the state
    grows with the rule breaks, not with all delivered rows.
    """
    totals = RunningTotals(spark, f"{work_dir}/counts", ["rule"], ["n"], "rule string, n bigint")
    quarantine = f"{work_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = new_keys(batch).persist()
        write_batch(flagged, quarantine, batch_id)
        totals.add(flagged.groupBy("rule").agg(F.count(F.lit(1)).cast("bigint").alias("n")), batch_id)
        flagged.unpersist()

    quotes = read_stream(spark, folder, pattern, max_files_per_trigger)
    flagged = first_sightings(quote_rule_breaks(quotes), ["obs_id", "rule"])
    run_to_end(flagged, handle, f"{work_dir}/checkpoint", output_mode="update")
    return totals.latest()
