"""Hand-built planning and cutting cases: time-index fallbacks, bounds, non-round rates, the epoch."""

from __future__ import annotations


from seiscut.operators.ranges import plan_byte_ranges
from seiscut.operators.records import classify_records

S = 10**9
MATCH = ("request_id bigint, seq int, start_ns bigint, end_ns bigint, byteoffset bigint, bytes bigint, "
         "timeindex string, req_start_ns bigint, req_end_ns bigint")


def plan(spark, rows):
    df = spark.createDataFrame(rows, MATCH)
    return {r.seq: (r.cut_start, r.cut_end, r.range_start, r.range_end)
            for r in plan_byte_ranges(df).collect()}


def test_time_index_lookups_and_fallbacks(spark):
    ti = "100.000000=>1000,110.000000=>1512,120.000000=>2024,latest=>2536"
    rows = [
        (1, 1, 100 * S, 130 * S, 1000, 2048, ti, 112 * S, 115 * S),      # inside: from 110's offset to 120's
        (1, 2, 100 * S, 130 * S, 1000, 2048, None, 112 * S, 115 * S),    # no time index: whole section
        (1, 3, 100 * S, 130 * S, 1000, 2048, "120.0=>2024,100.0=>1000", 112 * S, 115 * S),  # unordered
        (1, 4, 100 * S, 130 * S, 1000, 2048, "100.0=>1000,110.0=>1512", 125 * S, None),     # no latest, open end
        (1, 5, 100 * S, 130 * S, 1000, 2048, ti, 90 * S, 140 * S),       # covers the section: no cut
        (1, 6, 100 * S, 130 * S, 1000, 2048, ti, 115 * S, 112 * S),      # reversed window plans nothing
        (1, 7, 100 * S, 130 * S, 1000, 2048, ti, None, 105 * S),         # open start
    ]
    p = plan(spark, rows)
    assert p[1] == (True, True, 1512, 2024)
    assert p[2] == (True, True, 1000, 3048)
    assert p[3] == (True, True, 1000, 3048)
    assert p[4] == (True, False, 1512, 3048)
    assert p[5] == (False, False, 1000, 3048)
    assert p[6][2] == p[6][3]
    assert p[7] == (False, True, 1000, 1512)


RECORDS = ("request_id bigint, seq int, offset bigint, start_ns bigint, end_ns bigint, samplerate double, "
           "nsamples int, decodable boolean, section_rate double, req_start_ns bigint, req_end_ns bigint")


def classify(spark, rows):
    df = spark.createDataFrame(rows, RECORDS)
    return {r.offset: (r.action, r.first, r["count"], r.new_start_ns) for r in classify_records(df).collect()}


def t(start, i, rate):
    return start + int(i / rate * 1e9 + 0.5)


def test_cutting_bounds_rates_and_epoch(spark):
    end3 = t(0, 49, 3.0)
    rows = [
        # 3 Hz record at 0, window starting at 666,666,667 ns: first kept position is 2
        (1, 1, 0, 0, end3, 3.0, 50, True, 3.0, 666_666_667, None),
        # window ending exactly on the first sample keeps that one sample
        (1, 1, 512, 10 * S, t(10 * S, 99, 100.0), 100.0, 100, True, 100.0, 0, 10 * S),
        # window starting exactly on the last sample keeps that one sample
        (1, 1, 1024, 10 * S, t(10 * S, 99, 100.0), 100.0, 100, True, 100.0, t(10 * S, 99, 100.0), 20 * S),
        # window between two samples: nothing kept, no row
        (1, 1, 1536, 10 * S, t(10 * S, 99, 1.0), 1.0, 100, True, 1.0, 10 * S + S // 4, 10 * S + S // 2),
        # record straddling the epoch, window starting there: cut at 0
        (1, 1, 2048, -5 * S, t(-5 * S, 9, 1.0), 1.0, 10, True, 1.0, 0, None),
        # undecodable record straddling a bound passes whole
        (1, 1, 2560, 0, t(0, 9, 1.0), 1.0, 10, False, 1.0, 3 * S, None),
        # rate-0 section passes whole
        (1, 1, 3072, 0, 0, 0.0, 40, True, 0.0, 0, 10 * S),
        # record outside the window is dropped
        (1, 1, 3584, 100 * S, t(100 * S, 9, 1.0), 1.0, 10, True, 1.0, 0, 50 * S),
    ]
    c = classify(spark, rows)
    assert c[0] == ("cut", 2, 48, t(0, 2, 3.0))
    assert c[512] == ("cut", 0, 1, 10 * S)
    assert c[1024] == ("cut", 99, 1, t(10 * S, 99, 100.0))
    assert c[1536][0] == "drop"
    assert c[2048] == ("cut", 5, 5, 0)
    assert c[2560] == ("whole", 0, 10, 0)
    assert c[3072][0] == "whole"
    assert c[3584][0] == "drop"


def test_cutting_twice_changes_nothing(spark):
    rows = [(1, 1, 0, 0, t(0, 49, 3.0), 3.0, 50, True, 3.0, 2 * S, 10 * S)]
    first = classify_records(spark.createDataFrame(rows, RECORDS)).collect()[0]
    new_end = t(first.new_start_ns, first["count"] - 1, 3.0)
    again = [(1, 1, 0, first.new_start_ns, new_end, 3.0, first["count"], True, 3.0, 2 * S, 10 * S)]
    second = classify_records(spark.createDataFrame(again, RECORDS)).collect()[0]
    assert second.action == "whole" and second["count"] == first["count"]
