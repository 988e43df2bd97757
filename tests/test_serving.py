"""Matching, planning and cutting over the smallest table folder, against brute force."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from seiscut.functions.timeconv import NS_PER_DAY
from seiscut.operators.matching import DELIVERY_ORDER
from seiscut.operators.ranges import enforce_byte_budget
from seiscut.plans import jobs
from seiscut.plans.serve import WaveformService
from seiscut.sources.catalog import index_from_frame, load_index
from tests.small_archive import FILES, SECOND, store


@pytest.fixture(scope="module")
def svc(spark, small):
    return jobs.service(spark, small)


def _rx(pattern: str) -> re.Pattern:
    return re.compile("^" + "".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in pattern) + "$",
                      re.S)


def brute_force_matches(sel_rows, index_rows, lookback_days=10):
    out = {}
    for s in sel_rows:
        pats = [_rx(s[c]) for c in ("network", "station", "location", "channel")]
        ws, we = s["req_start_ns"], s["req_end_ns"]
        floor = None if ws is None else (ws // NS_PER_DAY - lookback_days) * NS_PER_DAY
        for r in index_rows:
            if not all(p.match(r[c]) for p, c in zip(pats, ("network", "station", "location", "channel"))):
                continue
            if we is not None and r["start_ns"] > we:
                continue
            if ws is not None and r["end_ns"] < ws:
                continue
            if floor is not None and r["start_ns"] < floor:
                continue
            if s["quality"] in ("D", "R", "Q") and r["quality"] != s["quality"]:
                continue
            key = tuple(r[c] for c in DELIVERY_ORDER[:-2]) + (ws, we)
            out.setdefault(s["request_id"], set()).add(key)

    def sort_key(t):
        return tuple((v is not None, v) for v in t)

    numbered = set()
    for rid, keys in out.items():
        for i, k in enumerate(sorted(keys, key=sort_key), start=1):
            numbered.add((rid, i) + k)
    return numbered


def test_match_sections_equals_brute_force(svc):
    sel = [r.asDict() for r in svc.query_selections.collect()]
    idx = [r.asDict() for r in svc.index.collect()]
    want = brute_force_matches(sel, idx)
    got = {tuple(r) for r in svc.matches.select("request_id", "seq", *DELIVERY_ORDER).collect()}
    assert got == want
    assert len(got) > 0


def test_no_nested_loop_join_for_literal_matching(svc):
    plan = svc.matches._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan


def test_planned_read_equals_full_scan_then_filter(spark, small, svc):
    """Samples read through planned byte ranges equal those of a whole-archive decode, filtered."""
    got = svc.samples.select("request_id", "seq", "time_ns", "value")
    ok = svc.outcomes.where(F.col("status") == "ok").select("request_id")
    m = svc.matches.join(ok, "request_id", "left_semi").select(
        "request_id", "seq", "filename", "byteoffset", "bytes", F.col("samplerate").alias("section_rate"),
        "req_start_ns", "req_end_ns",
    )
    full = jobs.archive_samples(spark, small).withColumn("filename", F.regexp_replace("path", "^file:", ""))
    rec_end = full.groupBy("path", "offset").agg(F.max("time_ns").alias("rec_end"), F.min("time_ns").alias("rec_start"))
    full = full.join(rec_end, ["path", "offset"])
    j = m.join(full, "filename").where(
        (F.col("offset") >= F.col("byteoffset")) & (F.col("offset") < F.col("byteoffset") + F.col("bytes"))
        & (F.col("req_end_ns").isNull() | (F.col("rec_start") <= F.col("req_end_ns")))
        & (F.col("req_start_ns").isNull() | (F.col("rec_end") >= F.col("req_start_ns")))
    )
    inside = (F.col("section_rate") <= 0) | (
        (F.col("req_start_ns").isNull() | (F.col("time_ns") >= F.col("req_start_ns")))
        & (F.col("req_end_ns").isNull() | (F.col("time_ns") <= F.col("req_end_ns")))
    )
    want = j.where(inside).select("request_id", "seq", "time_ns", "value")
    a = sorted(tuple(r) for r in got.collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b
    assert len(a) > 0


def test_byte_budget_laws(spark, svc):
    totals = svc.ranges.groupBy("request_id").agg(F.sum("planned_bytes").alias("t")).where("t > 0").orderBy("request_id").first()
    rid, total = totals["request_id"], totals["t"]
    rows = svc.ranges.where(F.col("request_id") == rid).select("request_id", "seq", "planned_bytes")
    def over(limit):
        return enforce_byte_budget(rows, limit).select(F.max(F.col("request_over").cast("int"))).first()[0]

    assert over(total) == 0
    assert over(total - 1) == 1
    assert over(0) == 0


def test_outcomes_cover_every_query_request_once(svc, small, spark):
    n = spark.read.parquet(os.path.join(small, "requests.parquet")).where("endpoint = 'query'").select("request_id").distinct().count()
    out = svc.outcomes
    assert out.count() == n
    assert out.select("request_id").distinct().count() == n
    statuses = {r[0] for r in out.select("status").distinct().collect()}
    assert statuses <= {"invalid", "too_large", "missing_file", "no_data", "ok"}


def test_trimmed_records_keep_only_window_samples(svc):
    bad = svc.samples.join(svc.matches.select("request_id", "seq", "samplerate", "req_start_ns", "req_end_ns"),
                           ["request_id", "seq"]).where(
        (F.col("samplerate") > 0)
        & ((F.col("req_start_ns").isNotNull() & (F.col("time_ns") < F.col("req_start_ns")))
           | (F.col("req_end_ns").isNotNull() & (F.col("time_ns") > F.col("req_end_ns"))))
    )
    assert bad.count() == 0


def test_equal_requests_share_one_read(spark, small, svc):
    """A hundred requests for the same data read each block and scan each record once."""
    served = svc.outcomes.where("status = 'ok' and sections > 1").select("request_id")
    one = svc.requests.join(served, "request_id").orderBy("request_id").dropDuplicates(["request_id"]).limit(1)
    many = one.crossJoin(spark.range(100).select((F.col("id") + 1_000_000).alias("n"))).withColumn("request_id", F.col("n")).drop("n")
    alone, together = (WaveformService(svc.index, svc.files, requests) for requests in (one, many))
    assert together.blocks.count() == alone.blocks.count() > 0
    assert together.records.count() == alone.records.count() > 0
    assert together.repacked.select("request_id").distinct().count() in (0, 100)
    assert together.record_counts.count() == 100
    assert together.record_counts.drop("request_id").distinct().collect() == alone.record_counts.drop("request_id").collect()


def test_whole_section_is_sent_once_though_its_end_is_cut_short_in_the_index(spark, tmp_path):
    """The last record ends after the window, but the index has the section end before; it goes out as it is."""
    store(spark, str(tmp_path))
    index = load_index(spark, f"{tmp_path}/tsindex.parquet").where("station = 'ST1'").withColumn("end_ns", F.col("end_ns") - SECOND // 2)
    body = "XX ST1 -- HHZ 2024-03-04T00:00:00 2024-03-04T00:00:38.7"
    request = spark.read.parquet(f"{tmp_path}/requests.parquet").where("request_id = 1").withColumn("body", F.lit(body))
    svc = WaveformService(index, spark.read.parquet(f"{tmp_path}/waveform_files.parquet"), request)
    assert b"".join(bytes(r["data"]) for r in svc.pieces.orderBy("seq", "offset").collect()) == FILES["/arc/2024/one"]
    total = svc.shipments.where("source is null").first()
    assert total["scanned_bytes"] == total["delivered_bytes"] == len(FILES["/arc/2024/one"])
    # Samples up to 38 s lie in the window.
    assert svc.record_counts.select("records", "records_cut", "samples").collect() == [(4, 0, 39)]


def test_records_of_whole_sections_are_not_listed_for_each_request(spark, tmp_path):
    """Twenty requests for the same whole sections are counted by what each section holds."""
    store(spark, str(tmp_path))
    index, files, log = (spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in ("tsindex", "waveform_files", "requests"))
    many = log.where("request_id = 2").drop("request_id").crossJoin(spark.range(20).withColumnRenamed("id", "request_id"))
    svc = WaveformService(index_from_frame(index), files, many)
    counts = svc.record_counts.select("request_id", "records", "records_cut", "samples").orderBy("request_id").collect()
    assert counts == [(n, 5, 0, 50) for n in range(20)]
    assert svc.classified.count() == 0
    assert svc.whole_contents.count() == 2


def test_running_totals_do_not_pass_through_the_driver(svc):
    """There are as many totals as requests times steps, and small files can hold very many; none may be broadcast."""
    assert "Broadcast" not in svc.budget._jdf.queryExecution().executedPlan().toString()
