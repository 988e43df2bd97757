"""Range-partitioned numbering equals a per-group window, also for a hot group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from seiscut.operators.ordering import number_within


def test_matches_window_functions_on_a_skewed_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = 0 if i % 3 else rng.randint(1, 40)   # a third of the rows outside the hot group
        rows.append((g, rng.randint(0, 500), i, rng.randint(0, 1000)))
    df = spark.createDataFrame(rows, "g int, k int, tie int, v long")
    got = number_within(df, ["g"], ["k", "tie"], sum_of="v", running_col="run", prev_max_of="v", prev_max_col="pm",
                        partitions=16)
    w = Window.partitionBy("g").orderBy("k", "tie")
    want = df.select(
        "g", "k", "tie", F.row_number().over(w).alias("seq"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("pm"),
    )
    a = sorted(tuple(r) for r in got.select("g", "k", "tie", "seq", "run", "pm").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b
