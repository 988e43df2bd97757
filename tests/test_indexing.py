"""The section index built from files, and its upkeep, on hand-built files."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from seiscut.operators.indexing import find_sections, index_files
from seiscut.plans.jobs import refresh_section_index
from seiscut.sources.archive import archive_records
from seiscut.sources.catalog import index_from_frame
from tests.test_codec import make_record

# 2024-03-04T01:02:00Z, where the records of these made-up files begin.
START = (19786 * 86400 + 3720) * 10**9
SCHEMA = "path string, modification_time timestamp, length long, content binary"


def record(second, values=5, **more):
    return make_record(ss=second, ticks=0, usec=0, factor=1, values=list(range(values)), **more)


def files(spark, contents, minute=0):
    made = datetime.datetime(2024, 4, 1, 0, minute, 7, 5000, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame([(f"file:{p}", made, len(c), bytearray(c)) for p, c in contents.items()], SCHEMA)


def sections(frame):
    return [tuple(r) for r in frame.orderBy("filename", "byteoffset").collect()]


@pytest.fixture(scope="module")
def mixed():
    """Two records that follow each other with stray bytes between; a gap; another quality; text that goes back in time."""
    series = record(0) + b"\x00" * 100 + record(5) + record(11) + record(16, quality="M")
    text = make_record(ss=9, ticks=0, usec=0, factor=0, encoding=0, cha="LOG") + make_record(ss=3, ticks=0, usec=0, factor=0, encoding=0, cha="LOG")
    return {"/a": series + text, "/b": record(5), "/none": b"\x07" * 700}


def test_sections_of_a_file(spark, mixed):
    found = index_from_frame(index_files(files(spark, mixed)))
    got = sections(found.select("filename", "channel", "quality", (F.col("start_ns") - START) / 10**9, (F.col("end_ns") - START) / 10**9, "byteoffset", "bytes", "timeindex"))
    at = START // 10**9
    assert got == [
        ("/a", "HHZ", "D", 0, 9, 0, 1124, f"{at}.000000=>0"),
        ("/a", "HHZ", "D", 11, 15, 1124, 512, f"{at + 11}.000000=>1124"),
        ("/a", "HHZ", "M", 16, 20, 1636, 512, f"{at + 16}.000000=>1636"),
        ("/a", "LOG", "D", 3, 9, 2148, 1024, f"{at + 9}.000000=>2148"),
        ("/b", "HHZ", "D", 5, 9, 0, 512, f"{at + 5}.000000=>0"),
    ]
    assert {r["filemodtime"] for r in found.collect()} == {"2024-04-01T00:00:07"}


@pytest.mark.parametrize("gap,count", [(5, 1), (5.5, 1), (5.6, 2), (4.5, 1), (4.4, 2)])
def test_records_may_be_half_a_period_off(spark, gap, count):
    whole, part = divmod(round(gap * 10), 10)
    second = make_record(ss=whole, ticks=part * 1000, usec=0, factor=1, values=[1, 2])
    assert index_files(files(spark, {"/a": record(0) + second})).count() == count


def test_pieces_of_any_size_give_the_same_sections(spark, mixed):
    long = b"".join(record(5 * k) for k in range(11)) + record(58)
    records = archive_records(files(spark, {**mixed, "/long": long})).withColumn("filename", F.substring("path", 6, 99))
    whole = find_sections(records, 1 << 30).drop("timeindex")
    cut = find_sections(records.repartition(7), 1)  # every record lies in a piece of its own
    assert sections(cut.drop("timeindex")) == sections(whole)
    marks = {r["byteoffset"]: r["timeindex"] for r in cut.where("filename = '/long'").collect()}
    assert len(marks) == 2 and marks[0].split(",") == [f"{START // 10**9 + 5 * k}.000000=>{512 * k}" for k in range(11)]


def test_refresh_indexes_only_what_changed(spark, mixed, tmp_path):
    first = files(spark, mixed)
    none = index_files(first).limit(0)
    kept, new = refresh_section_index(spark, none, first, str(tmp_path))
    assert kept.count() == 0 and new.count() == 5
    [made] = tmp_path.iterdir()
    stored = spark.read.parquet(str(made))

    # One file changed, one vanished, one came; the row of /b that was updated last counts.
    now = files(spark, {"/a": mixed["/b"]}, minute=1).union(files(spark, {"/b": mixed["/b"], "/c": mixed["/b"]}))
    old = stored.where("filename = '/b'").withColumn("updated", F.lit(None).cast("string")).withColumn("samplerate", F.lit(9.0))
    kept, new = refresh_section_index(spark, stored.union(old), now, str(tmp_path))
    assert [(r["filename"], r["samplerate"]) for r in kept.collect()] == [("/b", 1.0)]
    assert sorted(r["filename"] for r in new.collect()) == ["/a", "/c"]
    assert len(list(tmp_path.iterdir())) == 2 and spark.read.parquet(str(made)).count() == 5


def test_nothing_is_read_when_nothing_changed(spark, mixed):
    """Contents that cannot be read would stop the job if they were needed."""
    from seiscut.operators.indexing import current_rows, unindexed

    sound = files(spark, {k: v for k, v in mixed.items() if k != "/none"})
    index = index_files(sound)
    trap = sound.withColumn("content", F.raise_error(F.lit("content was read")).cast("binary"))
    assert unindexed(trap, current_rows(index, sound)).collect() == []
