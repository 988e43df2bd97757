"""Interval and sequence jobs against straightforward Python versions over the small tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from seiscut.functions.timeconv import NS_PER_DAY
from seiscut.plans import jobs


@pytest.fixture(scope="module")
def sections(spark, small):
    idx = jobs.load_index_job(spark, small).collect()
    seen = {}
    for r in idx:
        key = (r.network, r.station, r.location, r.channel, r.quality, r.start_ns, r.end_ns, r.filename,
               r.byteoffset, r.bytes)
        seen.setdefault(key, r.samplerate)
    return seen


def test_overlapping_sections(spark, small, sections):
    by_ch = defaultdict(list)
    for k in sections:
        by_ch[k[:4]].append(k)
    want = set()
    for ch, secs in by_ch.items():
        for a in secs:
            for b in secs:
                ka = (a[7], a[8], a[9], a[4], a[5], a[6])
                kb = (b[7], b[8], b[9], b[4], b[5], b[6])
                if ka < kb and a[5] <= b[6] and b[5] <= a[6]:
                    want.add((*ch, a[7], a[8], a[4], b[7], b[8], b[4], a[4] == b[4], min(a[6], b[6]) - max(a[5], b[5])))
    got = {tuple(r) for r in jobs.overlapping_sections_job(spark, small).collect()}
    assert got == want


def test_channel_gaps(spark, small, sections):
    by_ch = defaultdict(list)
    for k, rate in sections.items():
        if rate > 0:
            by_ch[k[:4]].append((k[5], k[6], k[4], k[7], k[8], k[9], rate))
    want = set()
    for ch, secs in by_ch.items():
        secs.sort()
        latest = None
        for s, e, *_rest, rate in secs:
            if latest is not None and (s - latest) > 1.5e9 / rate:
                want.add((*ch, latest, s, s - latest))
            latest = e if latest is None else max(latest, e)
    got = {tuple(r) for r in jobs.channel_gaps_job(spark, small).collect()}
    assert got == want


def test_channel_daily_coverage(spark, small, sections):
    spans = defaultdict(list)
    for k, rate in sections.items():
        if rate > 0:
            spans[k[:4]].append((k[5], k[6] + math.floor(1e9 / rate), k))
    want = {}
    for ch, items in spans.items():
        days = defaultdict(list)
        for s, e, k in items:
            for d in range(s // NS_PER_DAY, (e - 1) // NS_PER_DAY + 1):
                days[d].append((max(s, d * NS_PER_DAY), min(e, (d + 1) * NS_PER_DAY), k))
        for d, parts in days.items():
            parts.sort()
            total, cur_s, cur_e = 0, None, None
            for s, e, _k in parts:
                if cur_e is None or s > cur_e:
                    if cur_e is not None:
                        total += cur_e - cur_s
                    cur_s, cur_e = s, e
                else:
                    cur_e = max(cur_e, e)
            total += cur_e - cur_s
            want[(*ch, d)] = (total, len({p[2] for p in parts}))
    got = {}
    for r in jobs.channel_daily_coverage_job(spark, small).collect():
        d = (r.day - dt.date(1970, 1, 1)).days
        got[(r.network, r.station, r.location, r.channel, d)] = (r.covered_ns, r.sections)
    assert got == want


def test_client_sessions(spark, small):
    reqs = {r.request_id: r for r in spark.read.parquet(jobs.table_path(small, "requests")).collect()}
    by_client = defaultdict(list)
    for r in reqs.values():
        by_client[r.client_ip].append(r)
    want = set()
    for ip, rs in by_client.items():
        rs.sort(key=lambda r: (r.submitted_at, r.request_id))
        sessions = []
        for r in rs:
            if not sessions or (r.submitted_at - sessions[-1][-1].submitted_at).total_seconds() > 1800:
                sessions.append([])
            sessions[-1].append(r)
        for i, s in enumerate(sessions, start=1):
            want.add((ip, i, len(s), sum(r.endpoint == "query" for r in s), len({r.body for r in s})))
    got = {(r.client_ip, r.session_no, r.requests, r.query_requests, r.distinct_bodies)
           for r in jobs.client_sessions_job(spark, small).collect()}
    assert got == want


@pytest.mark.parametrize("limit", [512, 4096, jobs.SPLIT_CHUNK_BYTES])
def test_split_oversized_requests(spark, small, limit):
    ranges = jobs.plan_byte_ranges_job(spark, small).collect()
    per = defaultdict(list)
    for r in ranges:
        per[r.request_id].append((r.seq, r.planned_bytes))
    want = set()
    for rid, rows in per.items():
        rows.sort()
        chunks, total = [], None
        for seq, b in rows:
            if total is None or total + b > limit:
                chunks.append([])
                total = 0
            chunks[-1].append((seq, b))
            total += b
        for i, c in enumerate(chunks, start=1):
            for seq, _b in c:
                want.add((rid, seq, i, sum(x[1] for x in c)))
    got = {tuple(r) for r in jobs.split_oversized_requests_job(spark, small, chunk_bytes=limit).collect()}
    valid = {r.request_id for r in jobs.validate_requests_job(spark, small).collect() if r.valid}
    assert got == {w for w in want if w[0] in valid}


def test_summary_listing_format(spark, small):
    lines = jobs.summary_listing_job(spark, small).collect()
    headers = [r.line for r in lines if r.line_no == 0]
    assert headers and all(h.startswith("#Net    Sta     Loc     Chan    Earliest") for h in headers)
    assert all(len(h) == 1 + 7 + 8 * 3 + 32 * 3 for h in headers)
    body = [r.line for r in lines if r.line_no > 0]
    for line in body:
        assert line[16:24].rstrip() != ""
        assert len(line) >= 8 * 4 + 32 * 3
