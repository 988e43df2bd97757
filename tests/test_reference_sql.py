"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from seiscut.plans import jobs, reference_sql

JOBS = {
    "build_summary": jobs.build_summary_job,
    "channel_quality_inventory": jobs.channel_quality_inventory_job,
    "duplicate_index_rows": jobs.duplicate_index_rows_job,
    "index_file_audit": jobs.index_file_audit_job,
    "stale_summary_diff": jobs.stale_summary_diff_job,
    "load_summary": jobs.load_summary_job,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_equals_reference_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in ("tsindex", "tsindex_summary", "waveform_files", "requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    sql = reference_sql.all_sql()[name]
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=repr)
    got = JOBS[name](spark, base)
    have = sorted((tuple(_norm(r[c]) for c in cols) for r in got.collect()), key=repr)
    assert have == want
