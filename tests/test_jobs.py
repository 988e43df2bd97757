"""Jobs over a small hand-built archive, with the expected rows written out."""

from __future__ import annotations

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from seiscut.operators.ranges import rewrite_paths
from seiscut.plans import jobs
from tests.small_archive import DAY, FILES, SECOND, SUMMARY, store

ONE, TWO, GONE = "/arc/2024/one", "/arc/2024/two", "/arc/2024/gone"
ST1, ST2 = "XX_ST1__HHZ", "XX_ST2__HHZ"
CODES1 = ("XX", "ST1", "", "HHZ")
BUILT = "2024-04-01T00:00:00"
APRIL = datetime.date(2024, 4, 1)


def at(*seconds):
    return tuple(DAY + round(s * 10) * SECOND // 10 for s in seconds)


def listed(*fields):
    return "".join(f.ljust(8) for f in fields[:4]) + "".join(f.ljust(32) for f in fields[4:])


def told(request, host, agent, *lines):
    """Rows of the shipment log of one request."""
    client, total = f"CLIENT {host} [10.0.0.{request}]", sum(n for _, n in lines)
    rows = [("START", None, None, f"START {client} @ 2024-04-01T00:00:00Z [{agent}]")]
    rows += [("SOURCE", source, n, f"{source} {n}") for source, n in lines]
    rows += [("END", None, total, f"END {client} total bytes: {total}")]
    return [(APRIL, request, i, *row) for i, row in enumerate(rows)]


def record(request, k):
    raw = FILES[ONE][512 * k:512 * k + 512]
    return (request, 1, 512 * k, *CODES1, "D", *at(10 * k, 10 * k + 9), 1.0, 10, 3, 512, raw)


SHIPPED = [*told(1, "10.0.0.1", "agent", (ST1, 2048)), *told(2, "host2", "?", (ST1, 2048), (ST2, 512)), *told(7, "host7", "agent", (ST1, 2048))]
EXPECTED = {
    "request_outcomes": [
        (1, "ok", None, 2048, 204), (2, "ok", None, 2560, 204), (3, "missing_file", GONE, 512, 204),
        (4, "invalid", "fields", 0, None), (5, "no_data", None, 0, 404), (7, "ok", None, 2048, 204),
    ],
    "find_missing_files": [(3, 1, GONE)],
    "plan_byte_ranges": [
        (1, 1, True, True, 0, 2048, 2048), (2, 1, False, False, 0, 2048, 2048), (2, 2, False, False, 0, 512, 512),
        (3, 1, False, False, 0, 512, 512), (7, 1, True, True, 0, 2048, 2048),
    ],
    # Request 7 asks for a time between two samples: everything is scanned and nothing delivered.
    "shipped_bytes": [
        (1, ST1, 2048, 1536), (1, None, 2048, 1536), (2, ST1, 2048, 2048), (2, ST2, 512, 512), (2, None, 2560, 2560),
        (7, ST1, 2048, 0), (7, None, 2048, 0),
    ],
    "shipment_log": SHIPPED,
    "scan_records": [record(request, k) for request in (1, 7) for k in range(4)],
    "trim_records": [
        (1, 1, 0, "cut", 5, 5, *at(5), [5.0, 6.0, 7.0, 8.0, 9.0]),
        (1, 1, 512, "whole", 0, 10, *at(10), [float(i) for i in range(10, 20)]),
        (1, 1, 1024, "cut", 0, 5, *at(20), [20.0, 21.0, 22.0, 23.0, 24.0]),
    ],
    "whole_section_copies": [(2, 1, ONE, 0, 2048, FILES[ONE]), (2, 2, TWO, 0, 512, FILES[TWO])],
    "resolve_wildcards": [
        (2, 1, 1, *CODES1, *at(0, 29)), (2, 2, 1, *CODES1, *at(0, 29)), (6, 1, 1, *CODES1, *at(0, 29)),
        (6, 1, 1, "XX", "SOLD", "20", "HHZ", 18262 * 86400 * SECOND, 18628 * 86400 * SECOND),
    ],
    "summary_matches": [(1, *SUMMARY[0]), (2, *SUMMARY[0]), (6, *SUMMARY[0]), (6, *SUMMARY[1]), (7, *SUMMARY[0])],
    "summary_listing": [
        (6, 0, listed("#Net", "Sta", "Loc", "Chan", "Earliest", "Latest", "Updated")),
        (6, 1, listed(*SUMMARY[1])),
        (6, 2, listed("XX", "ST1", "--", "HHZ", *SUMMARY[0][4:])),
    ],
    "parse_time_index": [(f, 0, n, BUILT, 1, False, *at(t), 0, True) for f, n, t in ((GONE, 512, 0), (ONE, 2048, 0), (TWO, 512, 60))],
    "relocate_archive_paths": [(GONE, GONE, 1, False, False), (ONE, ONE, 1, True, True), (TWO, TWO, 1, True, True)],
    "no_data_diagnosis": [(5, "no_channel", 0)],
    "selection_fill_ratio": [(1, 1, 1, *CODES1, 19 * SECOND, 19 * SECOND, 1.0), (7, 1, 1, *CODES1, SECOND // 2, SECOND // 2, 1.0)],
    "request_fanout": [(1, 1, 1, 0, 1, 1, 0), (2, 2, 2, 2, 2, 2, 1), (3, 1, 1, 1, 1, 1, 0), (5, 1, 1, 1, 0, 0, 0), (7, 1, 1, 0, 1, 1, 0)],
    "time_index_audit": [(GONE, 0, 512, BUILT, "bad_offset", 1, None), (ONE, 0, 2048, BUILT, "no_latest", 1, None), (TWO, 0, 512, BUILT, "no_latest", 1, None)],
    "index_record_consistency": [(ONE, 0, 2048, BUILT, 4, 0, *at(0, 39), 0, True), (TWO, 0, 512, BUILT, 1, 0, *at(60, 69), 0, True)],
    "stray_bytes_report": [],
    "duplicate_requests": [],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive"))
    store(spark, path)
    return path


@pytest.fixture(scope="module")
def svc(spark, folder):
    return jobs.service(spark, folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_gives_the_expected_rows(spark, folder, svc, monkeypatch, name):
    monkeypatch.setattr(jobs, "service", lambda *_: svc)  # its stages are computed once for all jobs
    got = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in getattr(jobs, f"{name}_job")(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED[name], key=str)


def test_byte_limit_comes_before_a_missing_file(spark, folder):
    statuses = {r["request_id"]: r["status"] for r in jobs.service(spark, folder, limit=500).outcomes.collect()}
    assert statuses == {1: "too_large", 2: "too_large", 3: "too_large", 4: "invalid", 5: "no_data", 7: "too_large"}


def test_summary_routing_misses_what_the_summary_does_not_know(spark, folder):
    rows = {tuple(r) for r in jobs.summary_routing_diff_job(spark, folder).withColumn("lost_channels", F.array_join("lost_channels", ",")).collect()}
    assert rows == {(2, "ok", "ok", 2, 1, 50, 30, ST2), (3, "missing_file", "no_data", 1, 0, 0, 0, "XX_GON__HHZ")}


@pytest.mark.parametrize("rule,result", [
    ((r"^/arc/(\d+)/(\w+)", r"/new/\2-\1"), "/new/one-2024"), ((r"^", "/mnt"), "/mnt/arc/2024/one"), ((r"[aeiou]", "$"), "/$rc/2024/$n$"), ((r"nowhere", "x"), ONE),
])
def test_path_rules(spark, rule, result):
    assert rewrite_paths(spark.createDataFrame([(ONE,)], "filename string"), rule).first()[0] == result
