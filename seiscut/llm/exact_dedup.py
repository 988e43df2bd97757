"""Exact duplicates by an extendible-hash index kept as tables in the shared folder.

Every text has a 64-bit key. A directory maps key prefixes to buckets; a bucket
that holds more distinct keys than its capacity is split by one more bit, which
doubles the directory where needed. A bucket is a range of keys with one owner
task, which keeps how often each key occurs. Only the texts of keys that occur
more than once are then grouped by their bytes, so texts that share a key by
chance are chained under it as groups of their own.

White space ``[\\x20\\x09-\\x0D]`` does not count. Null and empty texts equal each
other. An empty table gives an empty result. Repeated rows are members of their
group like any other. Only the two named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscut.session import materialize

#: Bits of a key that the directory tells apart: at most 4,096 slots, which bounds what is broadcast.
MAX_DEPTH = 12


def squeezed(text: Column) -> Column:
    """The text without white space, as compared; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in " \n\t\r\x0b\f":
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def directory(keys: DataFrame, capacity: int) -> DataFrame:
    """The index directory: ``slot`` (first bits of a key), ``depth`` and first slot of its ``bucket``.

    ``keys`` has one row per distinct ``key``. A bucket of depth d covers
    2**(MAX_DEPTH - d) slots side by side, and is the widest such range that
    holds at most ``capacity`` keys.
    """
    slots = keys.groupBy(_slot("key").alias("slot")).agg(F.count("*").alias("n"))
    width = F.expr(f"shiftleft(1, {MAX_DEPTH} - depth)")
    ranges = slots.select(
        "slot", "n", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth")
    ).withColumn("bucket", F.col("slot") - F.col("slot") % width)
    fitting = (
        ranges.groupBy("depth", "bucket")
        .agg(F.sum("n").alias("held"), F.collect_list("slot").alias("slots"))
        .where((F.col("held") <= capacity) | (F.col("depth") == MAX_DEPTH))
    )
    return (
        fitting.select(F.explode("slots").alias("slot"), "depth", "bucket")
        .groupBy("slot")
        .agg(F.min_by("bucket", "depth").alias("bucket"), F.min("depth").alias("depth"))
    )


def _slot(key: str) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def build_index(entries: DataFrame, capacity: int) -> DataFrame:
    """Write the index: one row per distinct ``key`` with its number of rows, sorted within its bucket."""
    counts = materialize(entries.groupBy("key").agg(F.count("*").alias("n")))
    slots = F.broadcast(directory(counts, capacity))
    return materialize(
        counts.withColumn("slot", _slot("key"))
        .join(slots, "slot")
        .select("key", "n", "bucket")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1_000_000) -> DataFrame:
    """Find texts that are equal but for white space; one row per document.

    Returns ``doc_id``, ``keep_id`` (of equal texts the one with most code points,
    then the smallest id), ``group_size``, ``kept`` and ``text_sha256`` of the
    text without white space. Where a kept id itself is repeated, all its rows
    are marked as kept.
    """
    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    text = text.select("doc_id", F.char_length("text").alias("n_chars"), squeezed(F.col("text")).alias("body"))
    text = text.withColumn("key", F.xxhash64("body"))
    entries = materialize(text.select("doc_id", "n_chars", "key", F.sha2("body", 256).alias("text_sha256")))
    repeated = build_index(entries, capacity).where(F.col("n") > 1).select("key")
    chains = (
        text.join(repeated.hint("merge"), "key", "left_semi")
        .groupBy("key", "body")
        .agg(
            F.max(F.struct("n_chars", (-F.col("doc_id")).alias("id"))).alias("first"),
            F.count("*").alias("group_size"),
        )
        .select("key", F.sha2("body", 256).alias("text_sha256"), (-F.col("first.id")).alias("keep_id"), "group_size")
    )
    out = entries.join(chains, ["key", "text_sha256"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return out.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
