"""Order-dependent columns over whole tables without a window that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seiscut.session import materialize


def _ranged(df: DataFrame, order: list[str]) -> DataFrame:
    """Deal rows out by range and remember each row's partition, so that later passes agree on it."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(c).asc_nulls_first() for c in order]
    return materialize(df.repartitionByRange(n, *by).withColumn("_part", F.spark_partition_id()))


def positions(df: DataFrame, group: str, order: list[str], name: str = "position") -> DataFrame:
    """Number the rows of each group from 0 by ``order``; a large group is spread over many tasks."""
    ranged = _ranged(df, [group, *order])
    here = Window.partitionBy(group, "_part")
    sizes = ranged.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        F.col(group).alias("_group"), F.col("_part").alias("_at"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    rank = F.row_number().over(here.orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    out = ranged.withColumn("_rank", rank).join(
        sizes, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at"))
    )
    return out.withColumn(name, F.col("_rank") - 1 + F.col("_before")).drop("_part", "_rank", "_group", "_at", "_before")


def successors(keys: DataFrame, key: str) -> DataFrame:
    """Add ``next_<key>``: the next larger value of a column of distinct values, the smallest after the largest."""
    ranged = _ranged(keys, [key])
    first = ranged.groupBy("_part").agg(F.min(F.struct(F.col(key).isNotNull(), F.col(key).alias("v"))).alias("_f"))
    parts = Window.orderBy("_part")
    around = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = first.select(
        F.col("_part").alias("_at"), F.coalesce(F.lead("_f").over(parts), F.first("_f").over(around)).alias("_after")
    )
    inside = Window.partitionBy("_part").orderBy(F.col(key).asc_nulls_first())
    out = ranged.withColumn("_lead", F.lead(F.struct(F.col(key).alias("v"))).over(inside)).join(
        F.broadcast(first), F.col("_part") == F.col("_at")
    )
    following = F.when(F.col("_lead").isNull(), F.col("_after.v")).otherwise(F.col("_lead.v"))
    return out.withColumn(f"next_{key}", following).drop("_part", "_lead", "_at", "_after")
