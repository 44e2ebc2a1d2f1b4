"""Queries over raw click lines (table ``click_lines``: feed, seq, arrived, value)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.timebuckets import DAY, floor_time
from clickpulse.operators import cardinality, clicks, decode, lateness, leaders, traffic
from clickpulse.plans import requests as request_plans
from clickpulse.session import fresh_dir, materialize
from clickpulse.sources import archive, stream
from clickpulse.sources.results import read_day_partitioned, write_day_partitioned
from clickpulse.sources.tables import read_table

_LOG = logging.getLogger(__name__)


def click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_lines")


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests decoded from every raw line, keyed by (feed, seq); other lines are stored beside them."""
    path = fresh_dir(spark, "decoded_lines")
    decode.write_decoded(click_lines(spark, data_dir), path)
    return decode.read_decoded(spark, path)


def clean_click_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click of all feeds once, written as a day-partitioned table; a rerun replaces its days."""
    found = clicks.clean_clicks(click_lines(spark, data_dir))
    path = fresh_dir(spark, "clean_clicks")
    write_day_partitioned(found, path, "ts")
    return read_day_partitioned(spark, path, clicks.CLICK_COLUMNS)


def keep_json_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.keep_json_objects(click_lines(spark, data_dir)).select("feed", "seq", "value")


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.quarantined_lines(click_lines(spark, data_dir)).select("feed", "seq", "value")


def feed_decode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.feed_decode_counts(click_lines(spark, data_dir))


def late_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: requests, and those behind the 10 s event-time watermark on arrival."""
    reqs = decode.decode_lines(click_lines(spark, data_dir), extra=["arrived"])
    return lateness.late_request_counts(reqs)


def union_click_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of the typed archive and of the raw lines in one set, duplicates kept."""
    return decode.union_sources({
        "redirects": request_plans.requests(spark, data_dir),
        "click_lines": decode.decode_lines(click_lines(spark, data_dir)),
    })


def _arrival_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_lines(click_lines(spark, data_dir), ts_col="arrived")


def host_traffic_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.host_minute_counts(_arrival_requests(spark, data_dir))


def sliding_top_hosts_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.sliding_top_hosts(_arrival_requests(spark, data_dir))


def sliding_general_stats_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardinality.window_distinct_stats(_arrival_requests(spark, data_dir))


def archive_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.archive_year_counts(click_lines(spark, data_dir))


def compact_click_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_lines(click_lines(spark, data_dir), fresh_dir(spark, "compacted_archive"))


def compact_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the archive lines that are JSON values as text, one folder per year; log and return what was kept."""
    kept = materialize(archive.compact_archive(lines))
    archive.write_compacted_archive(kept, path)
    for row in kept.groupBy("year").agg(F.count("*").alias("n")).orderBy("year").collect():
        _LOG.info("archive year %s: %d lines kept", row.year, row.n)
    return kept


def backfill_tables(lines: DataFrame, root: str) -> DataFrame:
    """Write the three result tables of archived lines below ``root``, and report what each day now holds.

    A rerun replaces the days it covers.
    """
    spark = lines.sparkSession
    requests = materialize(decode.decode_lines(lines))
    write_day_partitioned(traffic.host_minute_counts(requests), f"{root}/host_counts")
    write_day_partitioned(leaders.sliding_top_hosts(requests), f"{root}/topk")
    write_day_partitioned(cardinality.window_distinct_stats(requests), f"{root}/gen_stats")
    days = requests.groupBy(floor_time("ts", DAY).alias("day")).agg(F.count("*").alias("requests"))
    hosts = read_day_partitioned(spark, f"{root}/host_counts").groupBy("day").agg(
        F.count("*").alias("host_minutes"), F.sum("total").alias("hits"))
    snapshots = read_day_partitioned(spark, f"{root}/topk").groupBy("day").agg(F.count("*").alias("snapshots"))
    return days.join(hosts, "day").join(snapshots, "day")


def _archive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_lines(archive.archive_lines(click_lines(spark, data_dir)))


def _backfill(spark: SparkSession, result: DataFrame, label: str, columns: list[str]) -> DataFrame:
    path = fresh_dir(spark, label)
    write_day_partitioned(result, path)
    return read_day_partitioned(spark, path, columns)


def host_traffic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute host counts of the archived lines, written as a day-partitioned table."""
    counts = traffic.host_minute_counts(_archive_requests(spark, data_dir))
    return _backfill(spark, counts, "host_traffic_backfill", ["day", "minute", "hostname", "total", "unique"])


def top_hosts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding top-host snapshots of the archived lines, written as a day-partitioned table."""
    top = leaders.sliding_top_hosts(_archive_requests(spark, data_dir))
    return _backfill(spark, top, "top_hosts_backfill", ["day", "ts", "window_end", "topkin", "topkout"])


def general_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding general-stats snapshots of the archived lines, written as a day-partitioned table."""
    stats = cardinality.window_distinct_stats(_archive_requests(spark, data_dir))
    return _backfill(spark, stats, "general_stats_backfill", ["day", "ts", "window_end", "govurls", "countries"])


def publish_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON-object lines of every feed to a message folder and read the messages back."""
    path = fresh_dir(spark, "published_clicks")
    report = stream.publish_clicks(click_lines(spark, data_dir), path=path)
    if report["failed"]:
        _LOG.warning("%d click messages were not published", report["failed"])
    return stream.read_published(spark, path)


def replay_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived lines into a message folder, twice, and report what became of every message."""
    lines = archive.archive_lines(click_lines(spark, data_dir))
    return stream.replay_lines(lines, path=fresh_dir(spark, "replayed_clicks"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# A line is a JSON object when it is valid JSON of type OBJECT; a member is
# read from its last occurrence (keys and values reversed), as the decoder's
# parser keeps the last of a repeated key.
_MEMBER = "vs[list_position(ks, '{key}')]"

_TAGGED_LINES_SQL = f"""
WITH l AS (
  SELECT feed, seq, arrived, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) <> 'NULL' END, false) AS is_value
  FROM click_lines),
m AS (
  SELECT l.*,
         CASE WHEN is_object THEN list_reverse(json_keys(value)) END AS ks,
         CASE WHEN is_object THEN list_reverse(json_extract(value, '$.*')) END AS vs
  FROM l),
f AS (
  SELECT feed, seq, arrived, value, is_object, is_value,
         {_MEMBER.format(key='t')} AS jt, {_MEMBER.format(key='r')} AS jr, {_MEMBER.format(key='u')} AS ju,
         {_MEMBER.format(key='nk')} AS jnk, {_MEMBER.format(key='c')} AS jc
  FROM m)
SELECT feed, seq, arrived, value, is_object, is_value,
       coalesce(is_object
                AND json_type(jt) IN ('UBIGINT', 'BIGINT')
                AND TRY_CAST(jt AS BIGINT) BETWEEN -9223372036854 AND 9223372036854
                AND json_type(jnk) IN ('UBIGINT', 'BIGINT')
                AND TRY_CAST(jnk AS BIGINT) BETWEEN -2147483648 AND 2147483647
                AND json_type(jr) = 'VARCHAR' AND json_type(ju) = 'VARCHAR' AND json_type(jc) = 'VARCHAR',
                false) AS is_request,
       TRY_CAST(jt AS BIGINT) AS t, jr ->> '$' AS r, ju ->> '$' AS u,
       TRY_CAST(jnk AS BIGINT) AS nk, jc ->> '$' AS c
FROM f
"""

KEEP_JSON_OBJECTS_SQL = f"SELECT feed, seq, value FROM ({_TAGGED_LINES_SQL}) WHERE is_object"

QUARANTINED_LINES_SQL = f"SELECT feed, seq, value FROM ({_TAGGED_LINES_SQL}) WHERE NOT is_request"

FEED_DECODE_COUNTS_SQL = f"""
SELECT feed, COUNT(*) AS lines, COUNT(*) FILTER (WHERE is_object) AS json_objects,
       COUNT(*) FILTER (WHERE is_request) AS requests
FROM ({_TAGGED_LINES_SQL}) GROUP BY feed
"""

REPLAY_ARCHIVE_SQL = f"""
WITH kept AS (
  SELECT feed, seq, strlen(value) <= 4096 AS sent, COUNT(*) OVER () AS n, ROW_NUMBER() OVER (ORDER BY feed, seq) - 1 AS place
  FROM ({KEEP_JSON_OBJECTS_SQL}) WHERE starts_with(feed, 'archive/'))
SELECT CAST(pass AS INTEGER) AS pass, feed, seq, ((pass - 1) * n + place) // 1000 AS due_second, sent
FROM kept, range(1, 3) passes(pass)
"""

ARCHIVE_YEAR_COUNTS_SQL = f"""
SELECT CAST(regexp_extract(feed, '^archive/([0-9]{{4}})', 1) AS INTEGER) AS year, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE is_value) AS kept
FROM ({_TAGGED_LINES_SQL}) WHERE starts_with(feed, 'archive/') GROUP BY 1
"""

# decoded request lines with event time t (seconds) and arrival time (microseconds)
_LINE_REQUESTS_SQL = f"""
SELECT feed, seq, t, epoch_us(arrived) AS arrived_us, {request_plans.host_sql('r')} AS source_host,
       {request_plans.host_sql('u')} AS dest_host, CAST(nk AS INTEGER) AS known_user, c AS country
FROM ({_TAGGED_LINES_SQL}) WHERE is_request
"""

DECODE_REQUESTS_SQL = f"""
SELECT feed, seq, to_timestamp(t) AS ts, source_host, dest_host, known_user, country FROM ({_LINE_REQUESTS_SQL})
"""

CLEAN_CLICKS_SQL = f"""
WITH k AS (
  SELECT feed, seq, arrived, value,
         CASE WHEN json_type(value, '$._id') = 'VARCHAR' THEN nullif(value ->> '$._id', '') END AS click_id
  FROM ({_TAGGED_LINES_SQL}) WHERE is_request),
n AS (
  SELECT feed, seq, click_id, COUNT(*) OVER same AS copies,
         row_number() OVER (same ORDER BY arrived, feed, seq) AS turn
  FROM k WINDOW same AS (PARTITION BY click_id, CASE WHEN click_id IS NULL THEN value END))
SELECT n.click_id, q.*, n.copies FROM n JOIN ({DECODE_REQUESTS_SQL}) AS q ON q.feed = n.feed AND q.seq = n.seq
WHERE n.turn = 1
"""

UNION_CLICK_SOURCES_SQL = f"""
SELECT 'redirects' AS origin, ts, source_host, dest_host, known_user, country FROM ({request_plans.DECODE_REDIRECTS_SQL})
UNION ALL
SELECT 'click_lines', ts, source_host, dest_host, known_user, country FROM ({DECODE_REQUESTS_SQL})
"""


def _ts_us(expr: str) -> str:
    """A TIMESTAMP WITH TIME ZONE from epoch microseconds, exactly."""
    return f"(to_timestamp(0) + to_microseconds({expr}))"


def _minute_counts_sql(requests_sql: str, us_expr: str) -> str:
    """Per-minute host counts of a request query whose time, in microseconds, is ``us_expr``."""
    minute = f"({us_expr} - (({us_expr} % 60000000) + 60000000) % 60000000)"
    return f"""
SELECT {_ts_us("m - ((m % 86400000000) + 86400000000) % 86400000000")} AS day, {_ts_us("m")} AS minute,
       hostname, COUNT(*) AS total, CAST(SUM(fv) AS BIGINT) AS "unique"
FROM (SELECT {minute} AS m, source_host AS hostname, CASE WHEN known_user = 1 THEN 0 ELSE 1 END AS fv FROM ({requests_sql})
      UNION ALL
      SELECT {minute}, dest_host, CASE WHEN known_user = 1 THEN 0 ELSE 1 END FROM ({requests_sql}))
GROUP BY m, hostname
"""


HOST_TRAFFIC_BY_ARRIVAL_SQL = _minute_counts_sql(_LINE_REQUESTS_SQL, "arrived_us")

HOST_TRAFFIC_BACKFILL_SQL = _minute_counts_sql(
    f"SELECT * FROM ({_LINE_REQUESTS_SQL}) WHERE starts_with(feed, 'archive/')", "(t * 1000000)")

LATE_REQUEST_COUNTS_SQL = f"""
WITH q AS (SELECT feed, arrived_us, t * 1000000 AS ts_us FROM ({_LINE_REQUESTS_SQL})),
i AS (SELECT arrived_us, MAX(ts_us) AS newest FROM q GROUP BY arrived_us),
w AS (SELECT arrived_us,
             MAX(newest) OVER (ORDER BY arrived_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM i)
SELECT feed, COUNT(*) AS requests, COUNT(*) FILTER (WHERE q.ts_us < w.wm - 10000000) AS late
FROM q JOIN w ON q.arrived_us = w.arrived_us
GROUP BY feed
"""


def _sliding_top_sql(requests_sql: str, us_expr: str) -> str:
    """Sliding five-minute top hosts (slide 4 s) of a request query timed by ``us_expr`` microseconds."""
    return f"""
WITH q AS (SELECT {us_expr} AS us, source_host, dest_host FROM ({requests_sql})),
w AS (SELECT us - ((us % 4000000) + 4000000) % 4000000 - 4000000 * i AS ws, us, source_host, dest_host
      FROM q CROSS JOIN range(75) AS steps(i)),
n AS (SELECT ws, COUNT(*) AS n, MAX(us) AS last_us FROM w GROUP BY ws),
h AS (SELECT ws, 'in' AS direction, source_host AS hostname, COUNT(*) AS hits FROM w GROUP BY 1, 2, 3
      UNION ALL SELECT ws, 'out', dest_host, COUNT(*) FROM w GROUP BY 1, 2, 3),
r AS (SELECT h.*, row_number() OVER (PARTITION BY h.ws, h.direction ORDER BY h.hits DESC, h.hostname) AS rank
      FROM h JOIN n ON h.ws = n.ws WHERE h.hits * 100 >= n.n),
m AS (SELECT ws, direction, map_from_entries(list({{'key': hostname, 'value': hits}})) AS leaders
      FROM r WHERE rank <= 10 GROUP BY ws, direction)
SELECT {_ts_us("n.ws")} AS window_start, {_ts_us("n.ws + 300000000")} AS window_end,
       {_ts_us("n.last_us - ((n.last_us % 86400000000) + 86400000000) % 86400000000")} AS day,
       {_ts_us("n.last_us")} AS ts,
       COALESCE(mi.leaders, MAP {{}}) AS topkin, COALESCE(mo.leaders, MAP {{}}) AS topkout
FROM n
LEFT JOIN m AS mi ON mi.ws = n.ws AND mi.direction = 'in'
LEFT JOIN m AS mo ON mo.ws = n.ws AND mo.direction = 'out'
"""


SLIDING_TOP_HOSTS_BY_ARRIVAL_SQL = _sliding_top_sql(_LINE_REQUESTS_SQL, "arrived_us")

TOP_HOSTS_BACKFILL_SQL = f"""
SELECT day, ts, window_end, topkin, topkout
FROM ({_sliding_top_sql(f"SELECT * FROM ({_LINE_REQUESTS_SQL}) WHERE starts_with(feed, 'archive/')", "(t * 1000000)")})
"""

# every window of all decoded lines by event time, what the top-hosts stream stores if no line is late
LINE_TOP_HOSTS_SQL = f"""
SELECT day, ts, window_end, topkin, topkout FROM ({_sliding_top_sql(_LINE_REQUESTS_SQL, "(t * 1000000)")})
"""

PUBLISH_CLICKS_SQL = f"SELECT value FROM ({_TAGGED_LINES_SQL}) WHERE is_object"

# per-minute host counts of every decoded line by event time, what the
# host-traffic stream stores once drained
LINE_HOST_MINUTE_COUNTS_SQL = _minute_counts_sql(_LINE_REQUESTS_SQL, "(t * 1000000)")
