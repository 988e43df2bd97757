"""Schema-checked loaders for the section index and the channel summary.

Both tables have fixed schemas. A table is accepted only when its column
names (case ignored, order ignored) and types are exactly those of a known
version; the check runs on the schema before any row is read, and a
mismatch raises :class:`CatalogSchemaError` instead of producing rows.
Times stored as text are converted exactly to epoch nanoseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seiscut.functions.timeconv import iso_to_ns

# Columns of index version 1.0; version 1.1 adds ``version`` (bigint).
INDEX_V10_COLUMNS = {
    "network": T.StringType(),
    "station": T.StringType(),
    "location": T.StringType(),
    "channel": T.StringType(),
    "quality": T.StringType(),
    "starttime": T.StringType(),
    "endtime": T.StringType(),
    "samplerate": T.DoubleType(),
    "filename": T.StringType(),
    "byteoffset": T.LongType(),
    "bytes": T.LongType(),
    "hash": T.StringType(),
    "timeindex": T.StringType(),
    "timespans": T.StringType(),
    "timerates": T.StringType(),
    "format": T.StringType(),
    "filemodtime": T.StringType(),
    "updated": T.StringType(),
    "scanned": T.StringType(),
}
INDEX_V11_COLUMNS = {**INDEX_V10_COLUMNS, "version": T.LongType()}

SUMMARY_COLUMNS = {
    c: T.StringType()
    for c in ("network", "station", "location", "channel", "earliest", "latest", "updt")
}

# Column order of the loaded index.
INDEX_COLUMNS = [
    "network", "station", "location", "channel", "quality", "version",
    "start_ns", "end_ns", "samplerate", "filename", "byteoffset", "bytes",
    "hash", "timeindex", "timespans", "timerates", "format", "filemodtime",
    "updated", "scanned",
]
SUMMARY_OUT_COLUMNS = [
    "network", "station", "location", "channel", "earliest_ns", "latest_ns", "updated",
]


class CatalogSchemaError(ValueError):
    """Raised when a catalog table does not have one of the accepted schemas."""


def _schema_map(schema: T.StructType) -> dict[str, T.DataType]:
    out: dict[str, T.DataType] = {}
    for field in schema.fields:
        key = field.name.lower()
        if key in out:
            raise CatalogSchemaError(f"column {field.name!r} appears twice")
        out[key] = field.dataType
    return out


def index_schema_version(schema: T.StructType) -> str:
    """'1.0' or '1.1' for an accepted index schema; raises otherwise."""
    found = _schema_map(schema)
    if found == INDEX_V11_COLUMNS:
        return "1.1"
    if found == INDEX_V10_COLUMNS:
        return "1.0"
    raise CatalogSchemaError(f"not an index schema: {schema.simpleString()}")


def check_summary_schema(schema: T.StructType) -> None:
    """Raise unless the summary schema is exactly the seven text columns."""
    if _schema_map(schema) != SUMMARY_COLUMNS:
        raise CatalogSchemaError(f"not a summary schema: {schema.simpleString()}")


def _by_lower(df: DataFrame) -> dict[str, str]:
    return {f.name.lower(): f.name for f in df.schema.fields}


def index_from_frame(raw: DataFrame) -> DataFrame:
    """Check an index DataFrame's schema and convert its times to epoch ns."""
    version = index_schema_version(raw.schema)
    names = _by_lower(raw)

    def col(name: str):
        return F.col(f"`{names[name]}`")

    cols = []
    for out in INDEX_COLUMNS:
        if out == "version":
            c = col("version") if version == "1.1" else F.lit(None).cast("long")
        elif out == "start_ns":
            c = iso_to_ns(col("starttime"))
        elif out == "end_ns":
            c = iso_to_ns(col("endtime"))
        else:
            c = col(out)
        cols.append(c.alias(out))
    return raw.select(*cols)


def summary_from_frame(raw: DataFrame) -> DataFrame:
    """Check a summary DataFrame's schema and convert its extents to epoch ns."""
    check_summary_schema(raw.schema)
    names = _by_lower(raw)

    def col(name: str):
        return F.col(f"`{names[name]}`")

    return raw.select(
        col("network").alias("network"),
        col("station").alias("station"),
        col("location").alias("location"),
        col("channel").alias("channel"),
        iso_to_ns(col("earliest")).alias("earliest_ns"),
        iso_to_ns(col("latest")).alias("latest_ns"),
        col("updt").alias("updated"),
    )


def load_index(spark: SparkSession, path: str) -> DataFrame:
    """Load a Parquet section index (v1.0 or v1.1) with times as epoch ns."""
    return index_from_frame(spark.read.parquet(path))


def load_summary(spark: SparkSession, path: str) -> DataFrame:
    """Load a Parquet channel summary with extents as epoch ns."""
    return summary_from_frame(spark.read.parquet(path))
