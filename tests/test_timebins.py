"""Bins cover every day of a span once, and are few."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from seiscut.functions.timebins import WIDEST, bin_of, covering_bins


def test_bins_cover_each_day_once(spark):
    pick = random.Random(3)
    spans = [(0, 0), (-5, 3), (3, 4), (15, 16), (0, 1023), (1, 1023), (-1024, 1024), (19722, 19722 + 10957)]
    spans += [(a, a + pick.randrange(4 ** pick.randrange(1, 7))) for a in (pick.randrange(-3000, 30000) for _ in range(200))]
    frame = spark.createDataFrame(spans, "first long, last long")
    for row in frame.withColumn("bins", covering_bins(F.col("first"), F.col("last"))).collect():
        days = [d for b in row["bins"] for d in range(b["bin"] * 4 ** b["level"], (b["bin"] + 1) * 4 ** b["level"])]
        assert sorted(days) == list(range(row["first"], row["last"] + 1))
        if row["last"] - row["first"] <= 10957:  # thirty years
            assert len(row["bins"]) < 50


def test_a_day_lies_in_its_bin(spark):
    days = spark.createDataFrame([(d, k) for d in (-1025, -1, 0, 5, 19786) for k in range(WIDEST + 1)], "day long, level int")
    for r in days.withColumn("bin", bin_of(F.col("day"), F.col("level"))).collect():
        assert r["bin"] == r["day"] // 4 ** r["level"]
