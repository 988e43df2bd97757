"""Delivered files and log texts, on small tables with the expected rows written out."""

from __future__ import annotations

import struct
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from seiscut.functions import mseed
from seiscut.functions.timeconv import utc_text
from seiscut.operators.matching import resolve_patterns
from seiscut.session import materialize
from tests.test_codec import make_record


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        blocks = disk.getAllBlocks()
        return {n for n in (blocks.apply(i).name() for i in range(blocks.size())) if n.startswith("shuffle")}

    before = shuffles()
    stored = materialize(spark.range(1000).repartition(4, "id"))
    deadline = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffles() - before and stored.count() == 1000


def test_log_times_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("select timestamp_seconds(1709510400) t union all select timestamp_seconds(-1)")
        assert {r[0] for r in times.select(utc_text(F.col("t"))).collect()} == {"2024-03-04T00:00:00Z", "1969-12-31T23:59:59Z"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wildcard_networks_reach_only_matching_channels(spark):
    codes = "network string, station string, location string, channel string"
    selections = spark.createDataFrame([(1, "X?", "S*", "", "HHZ"), (2, "*", "S1", "", "*"), (3, "Q*", "*", "*", "*")], f"line int, {codes}")
    channels = spark.createDataFrame([("XA", "S1", "", "HHZ"), ("XB", "T1", "", "HHZ"), ("YA", "S1", "", "BHZ")], codes)
    found = {(r["line"], r["network"], r["station"]) for r in resolve_patterns(selections, channels).collect()}
    assert found == {(1, "XA", "S1"), (2, "XA", "S1"), (2, "YA", "S1")}


@pytest.mark.parametrize("applied", [0, 2])
def test_cut_records_start_on_time_despite_a_correction(applied):
    raw = bytearray(make_record(values=[1, 2, 3]))
    raw[36] |= applied
    struct.pack_into(">i", raw, 40, 20_000)  # two seconds
    [header] = mseed.find_records(bytes(raw))
    [cut] = mseed.encode_records(bytes(raw), header, np.array([2.0, 3.0]), header.start_ns + 10_000_000)
    assert mseed.find_records(cut)[0].start_ns == header.start_ns + 10_000_000
