"""Streams and arrival-day merges: stop, resume, and end equal to the batch result."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from marketlens.operators.quotes import current_quotes
from marketlens.sql_definitions import (
    CURRENT_QUOTES,
    LOAD_QUOTE_DROPS,
    RECOMMENDATION_COUNTS,
    STREAM_QUOTE_VALIDATION_COUNTS,
    STREAM_SCORE_EVALUATION,
)
from marketlens.streaming import jobs as streams
from tests.compare import differences, duckdb_for, rows_of_spark, rows_of_sql

FOLDER = "sf0.001"


def split_into_files(src: str, dst: str, sort_by: str, parts: int) -> list[str]:
    """Write ``src`` sorted by ``sort_by`` as ``parts`` Parquet files; returns their paths."""
    table = pq.read_table(src).sort_by(sort_by)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dst}/part-{i:03d}.parquet"
        paths.append(path)
        pq.write_table(table.slice(i * size, size), path)
    return paths


def staged_run(run, spark, tables, table, sort_by, work_dir):
    """Run a stream over the first half of the files, then again after the rest arrive."""
    staging, source = f"{work_dir}/all", f"{work_dir}/source"
    os.makedirs(staging)
    os.makedirs(source)
    paths = split_into_files(f"{tables}/{table}.parquet", staging, sort_by, 6)
    for p in paths[:3]:
        os.link(p, f"{source}/{os.path.basename(p)}")
    run(spark, source, f"{work_dir}/job", max_files_per_trigger=1)
    for p in paths[3:]:
        os.link(p, f"{source}/{os.path.basename(p)}")
    first = run(spark, source, f"{work_dir}/job", max_files_per_trigger=2)
    again = run(spark, source, f"{work_dir}/job", max_files_per_trigger=2)
    return rows_of_spark(first), rows_of_spark(again)


CASES = [
    (streams.stream_current_quotes, "quotes", "loaded_at", CURRENT_QUOTES),
    (streams.stream_quote_drops, "quote_lines", "line_id", LOAD_QUOTE_DROPS),
    (streams.stream_recommendation_counts, "model_scores", "scored_at", RECOMMENDATION_COUNTS),
    (streams.stream_score_evaluation, "model_scores", "scored_at", STREAM_SCORE_EVALUATION),
    (streams.stream_quote_validation_counts, "quotes", "loaded_at", STREAM_QUOTE_VALIDATION_COUNTS),
]


@pytest.mark.parametrize("run, table, sort_by, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_resumes_without_loss_or_duplicates(spark, data_root, work_dir, run, table, sort_by, sql):
    tables = f"{data_root}/{FOLDER}"
    got, again = staged_run(run, spark, tables, table, sort_by, work_dir.replace("file:", ""))
    want = rows_of_sql(duckdb_for(tables), sql)
    assert differences(got, want) == []
    assert differences(again, want) == []


@pytest.mark.parametrize("run, table, sort_by, sql", [CASES[2], CASES[3], CASES[4]], ids=["recommendations", "evaluation", "validation"])
def test_copies_arriving_in_a_later_batch_count_once(spark, data_root, work_dir, run, table, sort_by, sql):
    tables = f"{data_root}/{FOLDER}"
    root = work_dir.replace("file:", "")
    source = f"{root}/source"
    os.makedirs(source)
    paths = split_into_files(f"{tables}/{table}.parquet", source, sort_by, 3)
    # The first file is delivered again after the others, as a re-sent drop.
    pq.write_table(pq.read_table(paths[0]), f"{source}/part-999.parquet")
    got = rows_of_spark(run(spark, source, f"{root}/job", max_files_per_trigger=1))
    assert differences(got, rows_of_sql(duckdb_for(tables), sql)) == []


def test_lines_whose_header_never_comes_are_rejected_after_a_while(spark, work_dir):
    schema, source = "line_id long, file_name string, line_no int, line string", f"{work_dir}/source"
    # Made-up drops: the first file has no header, the second has one.
    arrivals = [[(1, "a.csv", 2, "1,2"), (2, "a.csv", 3, "# note")], [(3, "b.csv", 1, "Open,High"), (4, "b.csv", 2, "1,2")],
                [(5, "b.csv", 3, "3,4")]]
    rejected = []
    for lines, wait in zip(arrivals, (dt.timedelta(hours=1), dt.timedelta(hours=1), dt.timedelta(0))):
        spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(source)
        accepted = streams.stream_quote_drops(spark, source, f"{work_dir}/job", header_wait=wait)
        rejected.append([(r.line_id, r.reason) for r in spark.read.parquet(f"{work_dir}/job/quarantine").collect()])
    assert rejected == [[], [], [(1, "bad_header")]]
    assert sorted(r.line_id for r in accepted.collect()) == [4, 5]
