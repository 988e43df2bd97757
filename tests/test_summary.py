"""Refreshing the channel summary: which sections are new, and what stays."""

from __future__ import annotations

import pytest

from seiscut.functions.patterns import CODES
from seiscut.functions.timeconv import NS_PER_SECOND
from seiscut.operators import summary
from seiscut.plans import jobs
from seiscut.sources.catalog import CatalogSchemaError, index_from_frame, summary_from_frame

STORED = "network string, station string, location string, channel string, earliest_ns long, latest_ns long, updated string"
INDEX = "network string, station string, location string, channel string, start_ns long, end_ns long, updated string"


def test_refresh_twice_changes_no_extent(spark, small):
    raw = spark.read.parquet(jobs.table_path(small, "tsindex_summary"))
    index = jobs.load_index_job(spark, small)
    once = summary.refresh_summary(jobs.load_summary_job(spark, small), index, "2024-04-11 00:00:00")
    twice = summary.refresh_summary(once, index, "2024-04-12 00:00:00")
    cols = [*CODES, "earliest_ns", "latest_ns"]
    a = sorted(tuple(r[c] for c in cols) for r in once.collect())
    b = sorted(tuple(r[c] for c in cols) for r in twice.collect())
    assert a == b
    stored = {tuple(r[c] for c in CODES) for r in raw.collect()}
    assert stored <= {row[:4] for row in a}


def test_refresh_compares_with_each_channels_own_build_time(spark):
    s = NS_PER_SECOND
    stored = spark.createDataFrame([
        ("XX", "OLD", "", "HHZ", 10 * s, 20 * s, "2024-03-01 00:00:00"),
        ("XX", "NEW", "", "HHZ", 10 * s, 20 * s, "2024-03-10 00:00:00"),
        ("XX", "GONE", "", "HHZ", 10 * s, 20 * s, "2024-03-10 00:00:00"),
    ], STORED)
    index = spark.createDataFrame([
        ("XX", "OLD", "", "HHZ", 5 * s, 15 * s, "2024-03-05T00:00:00"),
        ("XX", "NEW", "", "HHZ", 5 * s, 15 * s, "2024-03-05T00:00:00"),
        ("XX", "NEW", "", "HHZ", 1 * s, 99 * s, None),
        ("XX", "ADD", "", "HHZ", 7 * s, 8 * s, None),
    ], INDEX)
    got = {r.station: (r.earliest_ns // s, r.latest_ns // s, r.updated) for r in
           summary.refresh_summary(stored, index, "now").collect()}
    assert got == {
        "OLD": (5, 20, "now"), "NEW": (10, 20, "2024-03-10 00:00:00"),
        "GONE": (10, 20, "2024-03-10 00:00:00"), "ADD": (7, 8, "now"),
    }


def test_refresh_of_an_empty_summary_builds_it(spark, small):
    index = jobs.load_index_job(spark, small)
    empty = jobs.load_summary_job(spark, small).limit(0)
    got = summary.refresh_summary(empty, index, "now")
    built = summary.build_summary(index, "now").select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, built.collect()))


@pytest.mark.parametrize("change", [
    lambda t: t.drop("hash"), lambda t: t.withColumn("more", t["hash"]), lambda t: t.withColumn("bytes", t["bytes"].cast("int")),
    lambda t: t.withColumnRenamed("station", "sta"),
])
def test_tables_of_another_schema_are_rejected(spark, small, change):
    table = spark.read.parquet(f"{small}/tsindex.parquet")
    assert index_from_frame(table.drop("version").select(*reversed(table.drop("version").columns))).count() == table.count()
    with pytest.raises(CatalogSchemaError):
        index_from_frame(change(table))
    with pytest.raises(CatalogSchemaError):
        summary_from_frame(spark.read.parquet(f"{small}/tsindex_summary.parquet").drop("updt"))
