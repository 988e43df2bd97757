"""Numbering and running sums within groups, without one task per group.

``row_number().over(Window.partitionBy(g))`` puts every row of a group in one
task, and one request may hold most of the matched sections. Here the rows
are range-partitioned on (group, order), so a large group spans many
partitions; each partition numbers its own slice and a small per-(group,
partition) table of counts and sums supplies the offsets. The range
partitioning is written out once (see :func:`seiscut.session.materialize`)
so both passes see the same assignment.

Where the order begins with a whole number, steps of that number can take the
place of the ranges. Then no bounds have to be sampled, and rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seiscut.session import materialize


def _asc(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first()


def number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    *,
    seq_col: str = "seq",
    sum_of: str | None = None,
    running_col: str = "running",
    prev_max_of: str | None = None,
    prev_max_col: str = "prev_max",
    partitions: int | None = None,
    step: Column | None = None,
) -> DataFrame:
    """Add ``seq_col`` (1-based position within ``group`` by ``order``, nulls first).

    With ``sum_of``, also add ``running_col``: the sum of that column over the
    group's rows up to and including this one. With ``prev_max_of``, add
    ``prev_max_col``: the largest value of that column over the group's
    earlier rows (NULL on the first). ``order`` must be a total order within a
    group for the result to be deterministic. ``step`` may name a number that never
    falls in that order; rows of a group with the same step are then numbered by one task.
    """
    if step is None:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keys = [_asc(g) for g in group] + [_asc(o) for o in order]
        ranged = materialize(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()))
    else:
        ranged = materialize(df).withColumn("_pid", step)
    w = Window.partitionBy(*group, "_pid").orderBy(*[_asc(o) for o in order])
    local = ranged.withColumn("_r", F.row_number().over(w))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if sum_of is not None:
        local = local.withColumn(
            "_s",
            F.sum(F.col(sum_of)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        aggs.append(F.sum(F.col(sum_of)).alias("_t"))
    if prev_max_of is not None:
        local = local.withColumn(
            "_m", F.max(F.col(prev_max_of)).over(w.rowsBetween(Window.unboundedPreceding, -1))
        )
        aggs.append(F.max(F.col(prev_max_of)).alias("_mx"))
    stats = ranged.groupBy(*group, "_pid").agg(*aggs)
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *group,
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *(
            [F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off_t")]
            if sum_of is not None
            else []
        ),
        *([F.max("_mx").over(before).alias("_off_m")] if prev_max_of is not None else []),
    )
    # Both sides are dealt by these keys already. The offsets can be many, so they are not broadcast.
    out = local.join(offsets.hint("merge"), [*group, "_pid"]).withColumn(
        seq_col, (F.col("_r") + F.col("_off_n")).cast("int")
    )
    drop = ["_pid", "_r", "_off_n"]
    if sum_of is not None:
        out = out.withColumn(running_col, (F.col("_s") + F.col("_off_t")).cast("long"))
        drop += ["_s", "_off_t"]
    if prev_max_of is not None:
        out = out.withColumn(prev_max_col, F.greatest(F.col("_m"), F.col("_off_m")))
        drop += ["_m", "_off_m"]
    return out.drop(*drop)
