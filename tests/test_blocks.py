"""The block table of an archive: only wanted bytes are read, and records stay whole."""

from __future__ import annotations

import re

import pytest

from seiscut.functions import mseed
from seiscut.sources import blocks as b
from seiscut.sources.archive import archive_records
from tests.test_codec import make_record


@pytest.fixture(scope="module")
def files(spark):
    """Made-up files: one with long records and stray bytes between them, small ones, and an empty one."""
    long = b"".join(make_record(seq=i, values=[i], reclen_exp=12) + b"\x07" * (i % 3 * 50) for i in range(60))
    rows = [("file:/a/long", long), *[(f"file:/a/small{i}", make_record(seq=i, values=[i]) * 3) for i in range(40)], ("file:/a/empty", b"")]
    return spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in rows], "path string, length long, content binary").repartition(5)


@pytest.fixture(scope="module")
def archive(files):
    return b.store_archive(files, buckets=8)


def content(files, name):
    return bytes(files.where(f"path = 'file:{name}'").first()["content"])


def ranges(spark, *rows):
    return spark.createDataFrame(rows, "id int, filename string, range_start long, range_end long")


def wanted(some):
    return b.over_blocks(some).select("filename", "block").distinct()


def test_all_blocks_give_all_records(files, archive):
    columns = ["filename", "offset", "sequence", "reclen", "raw"]
    found = {tuple(r) for r in b.block_records(archive.blocks).select(columns).collect()}
    plain = archive_records(files, with_raw=True).selectExpr("substring(path, 6) filename", *columns[1:])
    assert found == {tuple(r) for r in plain.collect()} and len(found) == 180


def test_long_record_at_the_end_of_a_range_is_whole(spark, files, archive):
    data = content(files, "/a/long")
    last = max(h.offset for h in mseed.find_records(data) if h.offset < b.BLOCK)
    assert last + 4096 > b.BLOCK  # it runs on into the next block
    picked = b.read_blocks(archive, wanted(ranges(spark, (1, "/a/long", last, last + 1))))
    [raw] = [r["raw"] for r in b.block_records(picked).where(f"offset = {last}").collect()]
    assert bytes(raw) == data[last:last + 4096]


def test_slices_are_the_exact_bytes(spark, files, archive):
    data = content(files, "/a/long")
    asked = [(0, len(data)), (0, 1), (b.BLOCK - 1, b.BLOCK + 1), (5000, 2 * b.BLOCK + 7), (len(data) - 3, len(data) + 9), (9, 9)]
    some = ranges(spark, *[(i, "/a/long", x, y) for i, (x, y) in enumerate(asked)])
    got = {}
    for r in b.block_slices(b.read_blocks(archive, wanted(some)), some).orderBy("id", "offset").collect():
        got[r["id"]] = got.get(r["id"], b"") + bytes(r["data"])
    assert [got.get(i, b"") for i in range(len(asked))] == [data[x:y] for x, y in asked]


def test_contents_are_not_moved_and_one_file_opens_one_bucket(spark, archive):
    with b.joined_in_buckets(spark):
        plan = b.pick_blocks(archive, wanted(ranges(spark, (1, "/a/small7", 0, 512))))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SelectedBucketsCount: 1 out of 8", plan)
    # The scan of the contents stands directly below the join, which keeps its buckets.
    scan = plan.splitlines().index(next(line for line in plan.splitlines() if "data#" in line and "FileScan" in line))
    above = plan.splitlines()[:scan]
    assert not any("Exchange" in line for line in above) and any("ShuffledHashJoin" in line for line in above)


def test_an_unchanged_archive_is_stored_once(spark, files, archive):
    tables = {t.name for t in spark.catalog.listTables()}
    b.store_archive(files.repartition(2), buckets=8)
    assert {t.name for t in spark.catalog.listTables()} == tables
    b.store_archive(files.where("length > 0"), buckets=8)
    assert len({t.name for t in spark.catalog.listTables()} - tables) == 1
