"""Parsing raw CSV drops of quotes, one text line per row, with quarantine.

Each file's first line is its header and decides the layout of its data
lines. Parsing is done with Spark SQL string functions: each data line meets
its file's header through a join on the file name, fields are matched to
columns by the header position, and every value is checked with a pattern
before it is cast. Nothing runs in Python per line.

Rules:

* One trailing carriage return is dropped from every line, and a leading
  byte-order mark from the header.
* Header names match Date, Ticker, the 12 measures and LABEL, ignoring case
  and surrounding spaces; a file with an unknown or repeated name is rejected
  whole (reason ``bad_header`` on each data line).
* Fields are split on commas, trimmed, and lose one pair of enclosing double
  quotes; empty, NA, N/A, null and - (any case) are NULL.
* Blank lines and lines starting with # are skipped.
* A data line is accepted when it has the header's field count
  (else ``field_count``) and every non-null field parses (else ``bad_value``):
  Date as yyyy-mm-dd, Volume as an integer, LABEL as 0 or 1, the rest as
  signed decimals such as -12.5 or 3.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.columns import LABEL, MEASURES

DROP_COLUMNS = ["Date", "Ticker", *MEASURES, LABEL]

# Field texts that mean "no value", compared in lower case.
NULL_TOKENS = ["", "na", "n/a", "null", "-"]

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
LABEL_PATTERN = r"^[01]$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

TYPED_COLUMNS = [
    "line_id", "file_name", "trade_date", "ticker", *MEASURES, LABEL,
]
REJECT_COLUMNS = ["line_id", "file_name", "line_no", "reason", "line"]


def _without_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def header_layouts(lines: DataFrame) -> DataFrame:
    """(file_name, _names, _ok): canonical column names of each file's header.

    ``_names`` holds NULL for an unknown name; ``_ok`` is false when a name is
    unknown or repeated.
    """
    canon = F.create_map(*[x for c in DROP_COLUMNS for x in (F.lit(c.lower()), F.lit(c))])
    text = F.regexp_replace(_without_cr(F.col("line")), "^﻿", "")
    raw = F.transform(F.split(text, ",", -1), lambda x: F.lower(F.trim(x)))
    names = F.transform(raw, lambda x: F.try_element_at(canon, x))
    ok = ~F.exists(names, lambda x: x.isNull()) & (F.size(F.array_distinct(names)) == F.size(names))
    return lines.filter(F.col("line_no") == 1).select("file_name", names.alias("_names"), ok.alias("_ok"))


def _unquote(f: Column) -> Column:
    """Trim spaces, then remove one pair of enclosing double quotes."""
    t = F.trim(f)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)


def _field(f: Column) -> Column:
    return F.when(F.lower(f).isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(f)


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every non-header line with its status, reason and typed values.

    status is 'accepted', 'rejected' or 'skipped'; ``headers`` comes from
    :func:`header_layouts` (for a stream, all headers seen so far). Each stage
    is its own projection, so every field is cut, unquoted and looked up once
    per line.
    """
    clean = _without_cr(F.col("line"))
    data = lines.filter(F.col("line_no") != 1).select(
        "line_id", "file_name", "line_no", "line",
        F.transform(F.transform(F.split(clean, ",", -1), _unquote), _field).alias("_f"),
        ((F.trim(clean) == "") | clean.startswith("#")).alias("_skip"),
    )
    joined = data.join(headers, "file_name", "left")
    raw_cols = []
    for c in DROP_COLUMNS:
        pos = F.array_position(F.col("_names"), F.lit(c)).cast("int")
        raw_cols.append(F.when(pos > 0, F.try_element_at(F.col("_f"), pos)).alias(f"_r_{c}"))
    staged = joined.select(
        "line_id", "file_name", "line_no", "line", "_skip", F.coalesce(F.col("_ok"), F.lit(False)).alias("_ok"),
        (F.size("_f") == F.size("_names")).alias("_count_ok"), *raw_cols,
    )
    raw = {c: F.col(f"_r_{c}") for c in DROP_COLUMNS}
    staged = staged.withColumn("_date", F.try_to_timestamp(raw["Date"], F.lit("yyyy-MM-dd")).cast("date"))
    checks = [
        raw["Date"].isNull() | (raw["Date"].rlike(DATE_PATTERN) & F.col("_date").isNotNull()),
        raw["Volume"].isNull() | (raw["Volume"].rlike(INTEGER_PATTERN) & raw["Volume"].try_cast("bigint").isNotNull()),
        raw[LABEL].isNull() | raw[LABEL].rlike(LABEL_PATTERN),
    ]
    checks += [raw[c].isNull() | raw[c].rlike(DECIMAL_PATTERN) for c in MEASURES if c != "Volume"]
    values_ok = checks[0]
    for c in checks[1:]:
        values_ok = values_ok & c
    reason = (
        F.when(F.col("_skip"), F.lit(None))
        .when(~F.col("_ok"), F.lit("bad_header"))
        .when(~F.col("_count_ok"), F.lit("field_count"))
        .when(~values_ok, F.lit("bad_value"))
    )
    judged = staged.withColumn("reason", reason)
    status = F.when(F.col("_skip"), "skipped").when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    typed = [
        F.col("_date").alias("trade_date"),
        F.upper(F.trim(raw["Ticker"])).alias("ticker"),
        *[
            (raw[c].try_cast("bigint") if c == "Volume" else raw[c].try_cast("double")).alias(c)
            for c in MEASURES
        ],
        raw[LABEL].try_cast("int").alias(LABEL),
    ]
    return judged.select("line_id", "file_name", "line_no", "line", status.alias("status"), "reason", *typed)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed quote rows of the accepted lines."""
    return parsed.filter(F.col("status") == "accepted").select(*TYPED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """(line_id, file_name, line_no, reason, line) of the rejected lines."""
    return parsed.filter(F.col("status") == "rejected").select(*REJECT_COLUMNS)


def line_counts(parsed: DataFrame) -> DataFrame:
    """(file_name, accepted, skipped, rejected) per file."""
    s = F.col("status")
    return parsed.groupBy("file_name").agg(
        F.count_if(s == "accepted").cast("bigint").alias("accepted"),
        F.count_if(s == "skipped").cast("bigint").alias("skipped"),
        F.count_if(s == "rejected").cast("bigint").alias("rejected"),
    )


def load_quote_drops(lines: DataFrame) -> DataFrame:
    """All non-header lines of ``lines`` parsed against their own file's header."""
    return parse_lines(lines, header_layouts(lines))
