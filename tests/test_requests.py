"""Request parsing, validation, time normalization and code-list expansion."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seiscut.functions.timeconv import iso_to_ns, selection_time_to_ns
from seiscut.operators.selections import selections
from seiscut.sources.requests import parse_bodies, parse_requests

TS = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
SCHEMA = "request_id bigint, endpoint string, submitted_at timestamp, client_host string, client_ip string, user_agent string, body string"


def requests_frame(spark, bodies):
    # Request bodies below are made up for the test.
    rows = [(i, "query", TS, None, "192.0.2.1", None, b) for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, SCHEMA)


def decisions(spark, bodies):
    out = parse_bodies(requests_frame(spark, bodies)).select("request_id", "error", "error_line").collect()
    return {r["request_id"]: (r["error"], r["error_line"]) for r in out}


def ns(*args):
    return int(dt.datetime(*args, tzinfo=dt.timezone.utc).timestamp()) * 10**9


def test_validation_errors_in_order(spark):
    good = "XX STA -- HHZ 2024-03-01 2024-03-02"
    bodies = [
        good,                                        # 1 valid
        "XX STA -- HHZ 2024-03-01",                  # 2 five fields
        "XX A_B -- HHZ 2024-03-01 2024-03-02",       # 3 bad code character
        "XX STA -- HHZ 2024-03-01T00:00:00Z *",      # 4 zone suffix
        "XX STA -- HHZ 2024-02-30 *",                # 5 impossible date
        f"{good}\nquality=D",                        # 6 option after a selection
        f"quality=d\n{good}",                        # 7 values are case-sensitive
        f"minimumlength=0\n{good}",                  # 8 must be exactly 0.0
        "quality=D\n# only a comment\n",             # 9 no selection
        f"QUALITY=R\r\n\r\n  {good}  \r\n",          # 10 keys case-insensitive, CRLF, blanks
        f"format=sac\nnodata=500\n{good}",           # 11 format checked before nodata
        "XX STA -- HHZ 2024-03-01 2024-03-02\nXX ＳTA -- HHZ * *",  # 12 full-width letter
        f"nodata=404\n{good}\nXX STA -- HHZ 2024-3-1T1:2:3.5 *",   # 13 unpadded fields are fine
    ]
    v = decisions(spark, bodies)
    assert v[1] == (None, None)
    assert v[2] == ("fields", 1)
    assert v[3] == ("code", 1)
    assert v[4] == ("time", 1)
    assert v[5] == ("time", 1)
    assert v[6] == ("fields", 2)
    assert v[7] == ("quality", None)
    assert v[8] == ("minimumlength", None)
    assert v[9] == ("empty", None)
    assert v[10] == (None, None)
    assert v[11] == ("format", None)
    assert v[12] == ("code", 2)
    assert v[13] == (None, None)


def test_parse_rows_and_options(spark):
    body = "# header\nQuality=Q\nnodata=404\n\nXX STA -- HHZ * *\n\tYY  S2 00 BH?\t2024-03-01 2024-03-02\n"
    rows = parse_requests(requests_frame(spark, [body, "quality=D"])).orderBy("request_id", "line_no").collect()
    assert [(r.request_id, r.line_no) for r in rows] == [(1, 5), (1, 6), (2, 0)]
    assert rows[1].fields == ["YY", "S2", "00", "BH?", "2024-03-01", "2024-03-02"]
    assert (rows[0].quality, rows[0].nodata, rows[0].format) == ("Q", "404", "miniseed")
    assert rows[2].fields is None and rows[2].quality == "D"


def test_selection_times_are_exact(spark):
    df = spark.createDataFrame(
        [("2024-03-01",), ("2024-03-01T00:00:00",), ("2024-03-01T00:00:00.000",),
         ("2024-3-1T0:0:0.000000",), ("2024-03-01T12:34:56.5",), ("*",), ("2024-02-30",)], "t string"
    )
    got = [r[0] for r in df.select(selection_time_to_ns(F.col("t"))).collect()]
    base = ns(2024, 3, 1)
    assert got[:4] == [base] * 4
    assert got[4] == base + (12 * 3600 + 34 * 60 + 56) * 10**9 + 500_000_000
    assert got[5] is None and got[6] is None


def test_index_times_with_any_precision(spark):
    df = spark.createDataFrame(
        [("2024-03-04T14:36:48",), ("2024-03-04T14:36:48.000000",), ("2024-03-04T14:36:48.000000000",),
         ("2024-03-04 14:36:48",), ("2024-03-04T14:36:48.123456789",), ("1969-12-31T23:59:59.5",)], "t string"
    )
    got = [r[0] for r in df.select(iso_to_ns(F.col("t"))).collect()]
    base = ns(2024, 3, 4, 14, 36, 48)
    assert got[:4] == [base] * 4
    assert got[4] == base + 123_456_789
    assert got[5] == -500_000_000


def test_code_lists_expand_in_order(spark):
    body = "XX,YY STA 00,,-- HHZ,HHN 2024-03-01 *"
    sel = selections(parse_bodies(requests_frame(spark, [body]))).orderBy("item_no").collect()
    combos = [(r.network, r.location, r.channel) for r in sel]
    assert [r.item_no for r in sel] == list(range(1, 13))
    assert combos[:6] == [("XX", "00", "HHZ"), ("XX", "00", "HHN"), ("XX", "", "HHZ"), ("XX", "", "HHN"),
                          ("XX", "", "HHZ"), ("XX", "", "HHN")]
    assert combos[6][0] == "YY"
    assert all(r.wild for r in sel) and sel[0].req_end_ns is None


@pytest.mark.parametrize("body,wild", [
    ("XX STA -- HHZ 2024-03-01 2024-03-02", False),
    ("XX ST? -- HHZ 2024-03-01 2024-03-02", True),
    ("XX STA -- HHZ * 2024-03-02", True),
])
def test_wildcard_flag(spark, body, wild):
    [row] = selections(parse_bodies(requests_frame(spark, [body]))).collect()
    assert row.wild is wild


def test_selection_files_folder(spark, tmp_path):
    # Selection files below are made up for the test.
    (tmp_path / "a.txt").write_text("quality=D\nXX STA -- HHZ 2024-03-01 2024-03-02\n")
    (tmp_path / "b.txt").write_text("# no data lines\n")
    from seiscut.sources.requests import read_selection_files

    req = read_selection_files(spark, str(tmp_path))
    parsed = {r.error: r.quality for r in parse_bodies(req).collect()}
    assert parsed == {None: "D", "empty": "B"}
