"""The CSV drop parser on hand-made lines, and result-table round trips."""

import pytest

from marketlens.sources import quote_drops as drops
from marketlens.sources.sinks import read_result_table, write_result_table

MEASURES = "Open,High,Low,Close,Volume,InterestRate,ExchangeRate,VIX,Gold,Oil,TEDSpread,EFFR"
GOOD = "1.5,2,1,1.75,100,0.1,1.2,15.5,1200,60.1,0.3,0.2"

# Made-up drop files for the test: a tidy one, one with a byte-order mark and
# lower-case reordered names, one whose header repeats a name, and one with
# no header line at all.
LINES = [
    ("a.csv", 1, f"Date,Ticker,{MEASURES},LABEL\r"),
    ("a.csv", 2, f"2020-01-02, abc ,{GOOD},1\r"),
    ("a.csv", 3, f'2020-01-03,"XY",{GOOD},0'),
    ("a.csv", 4, "   "),
    ("a.csv", 5, "# comment, not data"),
    ("a.csv", 6, f"2020-01-02,abc,{GOOD}"),
    ("a.csv", 7, f"2020-01-02,abc,{GOOD.replace('100', '100k')},1"),
    ("a.csv", 8, f"2020-02-30,abc,{GOOD},1"),
    ("a.csv", 9, f"NA,n/a,{GOOD.replace('15.5', '-')},null"),
    ("a.csv", 10, f"2020-01-02,abc,{GOOD},2"),
    ("a.csv", 11, f"2020-01-02,abc,{GOOD.replace('0.3', '0,3')},1"),
    ("a.csv", 12, f"2020-01-02,abc,{GOOD},1"),
    ("b.csv", 1, "﻿ label , " + MEASURES.lower()),
    ("b.csv", 2, f"0,{GOOD}"),
    ("c.csv", 1, f"Date,Date,{MEASURES},LABEL"),
    ("c.csv", 2, f"2020-01-02,2020-01-02,{GOOD},1"),
    ("d.csv", 2, f"2020-01-02,abc,{GOOD},1"),
]


@pytest.fixture()
def parsed(spark):
    rows = [(i + 1, f, n, line) for i, (f, n, line) in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    return {r.line_id: r for r in drops.load_quote_drops(lines).collect()}


def test_statuses_and_reasons(parsed):
    status = {i: (r.status, r.reason) for i, r in parsed.items()}
    assert status[2] == ("accepted", None) and status[3] == ("accepted", None)
    assert status[4] == ("skipped", None) and status[5] == ("skipped", None)
    assert status[6] == ("rejected", "field_count") and status[11] == ("rejected", "field_count")
    assert status[7] == ("rejected", "bad_value") and status[8] == ("rejected", "bad_value")
    assert status[10] == ("rejected", "bad_value")
    assert status[9] == ("accepted", None) and status[12] == ("accepted", None)
    assert status[14] == ("accepted", None)
    assert status[16] == ("rejected", "bad_header") and status[17] == ("rejected", "bad_header")


def test_values_are_typed_trimmed_and_nulled(parsed):
    r = parsed[2]
    assert (r.ticker, r.Volume, r.LABEL, r.Close, str(r.trade_date)) == ("ABC", 100, 1, 1.75, "2020-01-02")
    assert parsed[3].ticker == "XY"
    n = parsed[9]
    assert n.trade_date is None and n.ticker is None and n.VIX is None and n.LABEL is None and n.Open == 1.5
    b = parsed[14]
    assert b.LABEL == 0 and b.ticker is None and b.EFFR == 0.2


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_result_tables_round_trip(spark, work_dir, fmt):
    df = spark.createDataFrame([(1, "a", 0.5), (2, None, None)], "k long, s string, x double")
    path = write_result_table(df, f"{work_dir}/{fmt}", fmt)
    back = read_result_table(spark, path, fmt)
    got = sorted((int(r.k), r.s, None if r.x is None else float(r.x)) for r in back.collect())
    assert got == [(1, "a", 0.5), (2, None, None)]
