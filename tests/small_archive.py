"""A hand-built archive of a few records with its index, summary and request log, all made up for the tests.

Station ST1 has 40 samples of 1 Hz from 00:00:00 on (four records of ten, counting up from 0), ST2 ten
samples from 00:01:00 on (from 100 on), and GON a section whose file is lost. The day is 2024-03-04.
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from seiscut.operators.indexing import index_files
from tests.test_codec import make_record

DAY = 19786 * 86400 * 10**9
SECOND = 10**9
FILES = {
    "/arc/2024/one": b"".join(
        make_record(seq=k + 1, sta="ST1", hh=0, mi=0, ss=10 * k, ticks=0, usec=0, factor=1, values=list(range(10 * k, 10 * k + 10)))
        for k in range(4)
    ),
    "/arc/2024/two": make_record(seq=5, sta="ST2", hh=0, mi=1, ss=0, ticks=0, usec=0, factor=1, values=list(range(100, 110))),
    "/arc/2024/gone": make_record(seq=6, sta="GON", hh=0, mi=0, ss=0, ticks=0, usec=0, factor=1, values=[1, 2]),
}
REQUESTS = [
    # (id, endpoint, body): a cut, whole sections by wildcard, a lost file, a malformed line, no such channel
    (1, "query", "XX ST1 -- HHZ 2024-03-04T00:00:05 2024-03-04T00:00:24"),
    (2, "query", "XX ST? * HHZ * *\nXX ST1 -- HHZ * *"),
    (3, "query", "XX GON -- HHZ * *"),
    (4, "query", "XX ST1 -- HHZ 2024-03-04"),
    (5, "query", "nodata=404\nXX NONE -- HHZ * *"),
    (6, "summary", "XX S* * * * *"),
    (7, "query", "XX ST1 -- HHZ 2024-03-04T00:00:09.2 2024-03-04T00:00:09.7"),
]
SUMMARY = [
    ("XX", "ST1", "", "HHZ", "2024-03-04T00:00:00.000000", "2024-03-04T00:00:29.000000", "2024-03-20 00:00:00"),
    ("XX", "SOLD", "20", "HHZ", "2020-01-01T00:00:00.000000", "2021-01-01T00:00:00.000000", "2024-03-20 00:00:00"),
]


def store(spark: SparkSession, folder: str) -> None:
    """Write the tables as a job expects them."""
    made = datetime.datetime(2024, 4, 1, tzinfo=datetime.timezone.utc)
    rows = [(f"file:{path}", made, len(content), bytearray(content)) for path, content in FILES.items()]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    index_files(files, F.lit(made)).write.parquet(f"{folder}/tsindex.parquet")
    files.where("path not like '%gone'").write.parquet(f"{folder}/waveform_files.parquet")
    codes = "network string, station string, location string, channel string"
    spark.createDataFrame(SUMMARY, f"{codes}, earliest string, latest string, updt string").write.parquet(f"{folder}/tsindex_summary.parquet")
    log = [(i, kind, made, None if i == 1 else f"host{i}", f"10.0.0.{i}", None if i == 2 else "agent", body) for i, kind, body in REQUESTS]
    columns = "request_id long, endpoint string, submitted_at timestamp, client_host string, client_ip string, user_agent string, body string"
    spark.createDataFrame(log, columns).write.parquet(f"{folder}/requests.parquet")
