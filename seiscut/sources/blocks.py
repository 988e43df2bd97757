"""The waveform archive as a table of blocks, so that a request reads only the bytes it needs.

Every file is cut at multiples of ``BLOCK`` bytes. A block also holds the end of its last
record, where that runs on into the next block, so a record of any length is whole in
the block that it starts in. ``first`` says where the first record or stray byte of the
block's own begins.

The table is bucketed by file. Byte ranges are sent to the buckets of their files; the
contents stay where they are until the wanted blocks are picked. Only buckets that hold a
wanted file are opened. The table is written once for each state of the archive (paths, lengths and modification times) and
found again in the session's catalog.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seiscut.functions import mseed
from seiscut.session import materialize, output_root, ship_package
from seiscut.sources.archive import RecordRows, strip_scheme, with_record_times

#: Bytes of a file from one cut to the next.
BLOCK = 1 << 16
#: Groups of files told apart when buckets are chosen, for each bucket.
GROUPS = 16
#: Bytes of blocks handed to Spark at once.
_BATCH_BYTES = 1 << 24


@dataclass(frozen=True)
class BlockTable:
    """A stored archive: its blocks (``files``, ``filename``, ``block``, ``first``, ``data``) and number of buckets."""

    blocks: DataFrame
    buckets: int

    def group_of(self, filename: Column) -> Column:
        """The group of files that a file belongs to; a group lies in one bucket."""
        return F.pmod(F.xxhash64(filename), F.lit(self.buckets * GROUPS)).cast("int")


def _cut_files(files: DataFrame) -> DataFrame:
    """One row per block of each file: ``filename``, ``block``, ``first``, ``data``."""
    schema = "filename string, block long, first int, data binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.string(), pa.int64(), pa.int32(), pa.binary())
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            return pa.RecordBatch.from_arrays(arrays, ["filename", "block", "first", "data"])

        for batch in batches:
            for filename, content in zip(batch.column("filename"), batch.column("content")):
                buf = content.as_py() or b""
                headers = mseed.find_records(buf)
                starts = np.array([h.offset for h in headers], np.int64)
                ends = np.concatenate(([0], starts + [h.reclen for h in headers])).astype(np.int64)
                for block, at in enumerate(range(0, len(buf), BLOCK)):
                    limit = min(at + BLOCK, len(buf))
                    before, upto = np.searchsorted(starts, [at, limit])
                    data = buf[at:max(limit, int(ends[upto]))]
                    rows.append((filename.as_py(), block, max(0, int(ends[before]) - at), data))
                    size += len(data)
                    if size >= _BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rows:
            yield batch_of(rows)

    ship_package(files.sparkSession)
    return files.select(strip_scheme(F.col("path")).alias("filename"), "content").mapInArrow(cut, schema)


def store_archive(files: DataFrame, buckets: int | None = None) -> BlockTable:
    """The block table of ``files`` (``path``, ``content`` and what tells their state), written if there is none yet."""
    spark = files.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    state = F.xxhash64(*[c for c in files.columns if c != "content"])
    seen = files.agg(F.count("*").alias("n"), F.bit_xor(state).alias("x"), F.sum(F.pmod(state, F.lit(1 << 31))).alias("s")).first()
    name = f"seiscut_blocks_{n}_{seen['n']}_{(seen['x'] or 0) & (2**64 - 1):016x}_{seen['s'] or 0}"
    if not spark.catalog.tableExists(name):
        stored = BlockTable(files, n)
        blocks = _cut_files(files).withColumn("files", stored.group_of(F.col("filename")))
        path = os.path.join(output_root(spark), "archive-blocks", f"{name}-{uuid.uuid4().hex}")
        blocks.write.bucketBy(n, "files").option("path", path).saveAsTable(name)
    return BlockTable(spark.table(name), n)


def over_blocks(ranges: DataFrame) -> DataFrame:
    """Repeat each range (``range_start`` to ``range_end``) for every ``block`` that it touches."""
    last = F.greatest(F.col("range_end") - 1, F.col("range_start"))
    wanted = F.sequence(F.expr(f"range_start div {BLOCK}"), F.call_function("div", last, F.lit(BLOCK)))
    return ranges.where("range_end > range_start").withColumn("block", F.explode(wanted))


@contextmanager
def joined_in_buckets(spark: SparkSession) -> Iterator[None]:
    """Let joins planned meanwhile keep a bucketing by some of their keys, instead of shuffling by all of them."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def pick_blocks(archive: BlockTable, wanted: DataFrame) -> DataFrame:
    """The blocks that ``wanted`` (``filename``, ``block``) names, with ``wanted``'s other columns.

    ``wanted`` names no block twice. It is sent to the buckets and hashed there. To be planned
    under :func:`joined_in_buckets`.
    """
    wanted = wanted.withColumn("files", archive.group_of(F.col("filename")))
    groups = [r[0] for r in wanted.select("files").distinct().collect()]  # at most GROUPS for each bucket
    sent = wanted.repartition(archive.buckets, "files").hint("shuffle_hash")
    return archive.blocks.where(F.col("files").isin(groups)).join(sent, ["files", "filename", "block"]).drop("files")


def read_blocks(archive: BlockTable, wanted: DataFrame) -> DataFrame:
    """Copy the wanted blocks out of the archive, so that later steps touch nothing else."""
    wanted = materialize(wanted)
    with joined_in_buckets(wanted.sparkSession):
        return materialize(pick_blocks(archive, wanted))


def block_records(blocks: DataFrame, with_raw: str | None = None) -> DataFrame:
    """Every record that starts in the given blocks: ``filename``, the header fields, ``end_ns`` and ``raw``.

    ``raw`` holds the record's bytes where the column ``with_raw`` is true, or everywhere if none is named.
    """
    keys = [T.StructField("filename", T.StringType())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = RecordRows(keys)
        for batch in batches:
            for name, block, first, data, raw in zip(*batch.columns):
                buf = data.as_py()
                found = mseed.find_records(buf, first.as_py(), BLOCK)
                yield from rows.add([name.as_py()], buf, found, block.as_py() * BLOCK, raw.as_py())
        yield from rows.rest()

    ship_package(blocks.sparkSession)
    flag = F.col(with_raw) if with_raw else F.lit(True)
    source = blocks.select("filename", "block", "first", "data", flag.alias("with_raw"))
    return with_record_times(source.mapInArrow(scan, RecordRows(keys).schema))


def block_slices(blocks: DataFrame, ranges: DataFrame) -> DataFrame:
    """The bytes of each range, one row for each block that it touches: ``ranges``' columns, ``offset`` and ``data``."""
    joined = over_blocks(ranges).join(blocks.select("filename", "block", "data"), ["filename", "block"])
    at = F.greatest(F.col("range_start"), F.col("block") * BLOCK)
    # What lies beyond the block's own bytes belongs to the next one too.
    length = F.least(F.col("range_end"), (F.col("block") + 1) * BLOCK) - at
    data = F.substring(F.col("data"), (at - F.col("block") * BLOCK + 1).cast("int"), length.cast("int"))
    return joined.withColumns({"offset": at, "data": data}).select(*ranges.columns, "offset", "data")
