"""DuckDB SQL stating what some jobs return, for comparison in tests.

Each constant is one query over the tables registered as views under their
own names (``tsindex``, ``tsindex_summary``, ``waveform_files``,
``requests``). Times are converted to epoch ns with string functions so that
no floating point is involved.
"""

from __future__ import annotations

# Text time (date 'T' or ' ' time, 0-9 fraction digits) to epoch ns, applied to {col}.
_NS = (
    "(CAST(epoch(CAST(substr({col}, 1, 10) || ' ' || substr({col}, 12, 8) AS TIMESTAMP)) AS BIGINT)"
    " * 1000000000 + CAST(rpad(coalesce(nullif(regexp_extract({col}, '\\.([0-9]+)$', 1), ''), ''), 9, '0') AS BIGINT))"
)


def ns(col: str) -> str:
    return _NS.format(col=col)


BUILD_SUMMARY_SQL = f"""
SELECT network, station, location, channel,
       min({ns('starttime')}) AS earliest_ns, max({ns('endtime')}) AS latest_ns,
       '2024-04-11 00:00:00' AS updated
FROM tsindex GROUP BY network, station, location, channel
"""

CHANNEL_QUALITY_INVENTORY_SQL = f"""
WITH s AS (
  SELECT DISTINCT network, station, location, channel, quality,
         {ns('starttime')} AS start_ns, {ns('endtime')} AS end_ns, filename, byteoffset, bytes
  FROM tsindex
)
SELECT network, station, location, channel, quality, count(*) AS sections,
       CAST(sum(bytes) AS BIGINT) AS bytes, min(start_ns) AS earliest_ns, max(end_ns) AS latest_ns,
       CAST(sum(end_ns - start_ns) AS BIGINT) AS span_ns
FROM s GROUP BY network, station, location, channel, quality
"""

DUPLICATE_INDEX_ROWS_SQL = """
WITH t AS (
  SELECT filename, byteoffset, bytes, count(*) AS rows,
         min(updated) AS first_updated, max(updated) AS last_updated
  FROM tsindex GROUP BY filename, byteoffset, bytes HAVING count(*) > 1
), d AS (
  SELECT filename, byteoffset, bytes, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM tsindex) GROUP BY filename, byteoffset, bytes
)
SELECT t.filename, t.byteoffset, t.bytes, rows, distinct_rows, rows - distinct_rows AS exact_repeats,
       distinct_rows > 1 AS reindexed, first_updated, last_updated
FROM t JOIN d USING (filename, byteoffset, bytes)
"""

INDEX_FILE_AUDIT_SQL = """
WITH f AS (SELECT regexp_replace(path, '^file:(//)?', '') AS path, length FROM waveform_files),
per AS (SELECT filename, count(*) AS n, CAST(sum(bytes) AS BIGINT) AS b FROM tsindex GROUP BY filename)
SELECT 'missing_file' AS kind, filename, n AS sections, b AS bytes
FROM per WHERE filename NOT IN (SELECT path FROM f)
UNION ALL
SELECT 'unindexed_file', path, 0, length FROM f WHERE path NOT IN (SELECT filename FROM per)
UNION ALL
SELECT 'out_of_bounds', i.filename, count(*), CAST(sum(i.bytes) AS BIGINT)
FROM tsindex i JOIN f ON i.filename = f.path
WHERE i.byteoffset + i.bytes > f.length GROUP BY i.filename
"""

STALE_SUMMARY_DIFF_SQL = f"""
WITH s AS (
  SELECT network, station, location, channel,
         {ns('earliest')} AS stored_earliest_ns, {ns('latest')} AS stored_latest_ns
  FROM tsindex_summary
), b AS (
  SELECT network, station, location, channel,
         min({ns('starttime')}) AS index_earliest_ns, max({ns('endtime')}) AS index_latest_ns
  FROM tsindex GROUP BY ALL
), j AS (
  SELECT coalesce(s.network, b.network) AS network, coalesce(s.station, b.station) AS station,
         coalesce(s.location, b.location) AS location, coalesce(s.channel, b.channel) AS channel,
         CASE WHEN s.network IS NULL THEN 'missing' WHEN b.network IS NULL THEN 'retired'
              WHEN stored_earliest_ns <> index_earliest_ns OR stored_latest_ns <> index_latest_ns
              THEN 'changed' END AS kind,
         stored_earliest_ns, stored_latest_ns, index_earliest_ns, index_latest_ns
  FROM s FULL OUTER JOIN b
    ON s.network = b.network AND s.station = b.station AND s.location = b.location AND s.channel = b.channel
)
SELECT * FROM j WHERE kind IS NOT NULL
"""

LOAD_SUMMARY_SQL = f"""
SELECT network, station, location, channel, {ns('earliest')} AS earliest_ns,
       {ns('latest')} AS latest_ns, updt AS updated
FROM tsindex_summary
"""


def all_sql() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "build_summary": BUILD_SUMMARY_SQL,
        "channel_quality_inventory": CHANNEL_QUALITY_INVENTORY_SQL,
        "duplicate_index_rows": DUPLICATE_INDEX_ROWS_SQL,
        "index_file_audit": INDEX_FILE_AUDIT_SQL,
        "stale_summary_diff": STALE_SUMMARY_DIFF_SQL,
        "load_summary": LOAD_SUMMARY_SQL,
    }
