"""Queries over the typed click archive (table ``redirects``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.hosts import normalize_host
from clickpulse.operators import cardinality, clicks, decode, leaders, traffic
from clickpulse.session import materialize
from clickpulse.sources.tables import read_table

_LOG = logging.getLogger(__name__)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of the typed archive: records with t, r, u, nk and c all present."""
    return decode.decode_redirects(read_table(spark, data_dir, "redirects"))


def decode_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests(spark, data_dir)


def normalize_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct referrer or destination URL with its normalised host."""
    records = read_table(spark, data_dir, "redirects")
    urls = records.select(F.col("r").alias("url")).unionByName(records.select(F.col("u").alias("url")))
    return urls.where(F.col("url").isNotNull()).distinct().select("url", normalize_host("url").alias("host"))


def bucket_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second, minute, hour and day floors of each distinct click time."""
    seconds = read_table(spark, data_dir, "redirects").select("t").where(F.col("t").isNotNull()).distinct()
    return traffic.bucket_times(seconds)


def explode_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.explode_hosts(requests(spark, data_dir))


def host_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.host_minute_counts(requests(spark, data_dir))


def daily_host_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_host_totals(requests(spark, data_dir))


def first_visit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.first_visit_share(traffic.daily_host_totals(requests(spark, data_dir)))


def host_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.host_flows(requests(spark, data_dir))


def country_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.country_daily_requests(requests(spark, data_dir))


def hourly_host_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_host_frequencies(requests(spark, data_dir))


def daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardinality.daily_distinct_counts(requests(spark, data_dir))


def daily_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardinality.daily_distinct_approx(requests(spark, data_dir))


def hourly_distinct_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardinality.hourly_distinct_stats(requests(spark, data_dir))


def window_distinct_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardinality.window_distinct_stats(requests(spark, data_dir))


def compared_distinct_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged and direct distinct estimates per window; logs how many windows they disagree on."""
    compared = materialize(cardinality.compared_distinct_stats(requests(spark, data_dir)))
    apart = cardinality.estimates_apart(compared).count()
    if apart:
        _LOG.warning("merged and direct distinct estimates differ by over 5%% in %d windows", apart)
    return compared


def link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every shortened link did."""
    return clicks.link_report(decode.decode_redirects(read_table(spark, data_dir, "redirects"), extra=["g"]))


def window_distinct_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardinality.window_distinct_stats_exact(requests(spark, data_dir))


def window_host_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.window_host_frequencies(requests(spark, data_dir))


def window_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.request_heavy_hitters(requests(spark, data_dir))


def sliding_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.sliding_top_hosts(requests(spark, data_dir))


def cms_host_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.cms_host_frequencies(requests(spark, data_dir))


def approx_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.approx_top_hosts(requests(spark, data_dir))


def daily_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.daily_top_hosts(requests(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names).
BUCKET_TIME_SQL = """
SELECT t,
       to_timestamp(t) AS second,
       to_timestamp(t - ((t % 60) + 60) % 60) AS minute,
       to_timestamp(t - ((t % 3600) + 3600) % 3600) AS hour,
       to_timestamp(t - ((t % 86400) + 86400) % 86400) AS day
FROM (SELECT DISTINCT t FROM redirects WHERE t IS NOT NULL)
"""

COUNTRY_DAILY_REQUESTS_SQL = """
SELECT to_timestamp(t - ((t % 86400) + 86400) % 86400) AS day, c AS country,
       COUNT(*) AS requests, COUNT(*) FILTER (WHERE nk <> 1) AS first_visits
FROM redirects
WHERE t IS NOT NULL AND r IS NOT NULL AND u IS NOT NULL AND nk IS NOT NULL AND c IS NOT NULL
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- reference SQL with hosts
#
# The host rules as a regular expression for DuckDB: an RFC 2396 URI
# reference with a server-based authority, with the characters java.net.URI
# accepts in each part; group 1 is the host. Built from its grammar parts.
_OTHER = r"[^\x00-\x7F\x{80}-\x{9F}\p{Z}]"  # non-ASCII, not a control or space character
_ESCAPED = r"%[0-9A-Fa-f]{2}"
_UNRESERVED = r"A-Za-z0-9\-_.!~*'()"
_USERINFO = rf"(?:[{_UNRESERVED};:&=+$,]|{_ESCAPED}|{_OTHER})*"
_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9\-]*[A-Za-z0-9])?"
_TOPLABEL = r"[A-Za-z](?:[A-Za-z0-9\-]*[A-Za-z0-9])?"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HOST = rf"(\[[0-9A-Fa-f:.]+\]|{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}|(?:{_LABEL}\.)*{_TOPLABEL}\.?)"
_PATH = rf"(?:[{_UNRESERVED}:@&=+$,;/]|{_ESCAPED}|{_OTHER})*"
_QUERY = rf"(?:[{_UNRESERVED};/?:@&=+$,\[\]]|{_ESCAPED}|{_OTHER})*"
URI_WITH_HOST_PATTERN = (
    rf"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:{_USERINFO}@)?{_HOST}(?::[0-9]*)?"
    rf"(?:/{_PATH})?(?:\?{_QUERY})?(?:#{_QUERY})?$"
)


def host_sql(col: str) -> str:
    """DuckDB expression mapping a URL column to its host, DIRECT or INVALID."""
    pattern = URI_WITH_HOST_PATTERN.replace("'", "''")
    head = f"split_part({col}, ' ', 1)"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = 'direct' THEN 'DIRECT' "
        f"WHEN regexp_matches({head}, '{pattern}') "
        f"THEN regexp_replace(regexp_extract({head}, '{pattern}', 1), '^www\\.', '') "
        f"ELSE 'INVALID' END"
    )


def _floor_sql(col: str, step: int) -> str:
    return f"({col} - (({col} % {step}) + {step}) % {step})"


# requests with their click second t kept alongside
_REQUESTS_T_SQL = f"""
SELECT g, t, {host_sql('r')} AS source_host, {host_sql('u')} AS dest_host, nk AS known_user, c AS country
FROM redirects
WHERE t IS NOT NULL AND r IS NOT NULL AND u IS NOT NULL AND nk IS NOT NULL AND c IS NOT NULL
"""

DECODE_REDIRECTS_SQL = f"""
SELECT to_timestamp(t) AS ts, source_host, dest_host, known_user, country FROM ({_REQUESTS_T_SQL})
"""

LINK_REPORT_SQL = f"""
WITH q AS (SELECT *, t - ((t % 60) + 60) % 60 AS m FROM ({_REQUESTS_T_SQL}) WHERE g IS NOT NULL),
s AS (SELECT g, source_host, row_number() OVER (PARTITION BY g ORDER BY COUNT(*) DESC, source_host) AS place
      FROM q GROUP BY g, source_host),
p AS (SELECT g, m, COUNT(*) AS n, row_number() OVER (PARTITION BY g ORDER BY COUNT(*) DESC, m) AS place
      FROM q GROUP BY g, m)
SELECT q.g, COUNT(*) AS clicks, COUNT(*) FILTER (WHERE known_user <> 1) AS first_visits,
       COUNT(DISTINCT country) AS countries, COUNT(DISTINCT q.source_host) AS source_hosts,
       any_value(s.source_host) AS top_source, to_timestamp(MIN(t)) AS first_click, to_timestamp(MAX(t)) AS last_click,
       to_timestamp(any_value(p.m)) AS peak_minute, any_value(p.n) AS peak_clicks
FROM q JOIN s ON s.g = q.g AND s.place = 1 JOIN p ON p.g = q.g AND p.place = 1
GROUP BY q.g
"""

NORMALIZE_HOSTS_SQL = f"""
SELECT url, {host_sql('url')} AS host
FROM (SELECT r AS url FROM redirects WHERE r IS NOT NULL UNION SELECT u FROM redirects WHERE u IS NOT NULL)
"""

_HITS_SQL = f"""
SELECT t, 'in' AS direction, source_host AS hostname, CASE WHEN known_user = 1 THEN 0 ELSE 1 END AS first_visit
FROM ({_REQUESTS_T_SQL})
UNION ALL
SELECT t, 'out', dest_host, CASE WHEN known_user = 1 THEN 0 ELSE 1 END FROM ({_REQUESTS_T_SQL})
"""

EXPLODE_HOSTS_SQL = f"""
SELECT to_timestamp(t) AS ts, direction, hostname, first_visit FROM ({_HITS_SQL})
"""

HOST_MINUTE_COUNTS_SQL = f"""
SELECT to_timestamp({_floor_sql('m', 86400)}) AS day, to_timestamp(m) AS minute, hostname,
       COUNT(*) AS total, CAST(SUM(first_visit) AS BIGINT) AS "unique"
FROM (SELECT {_floor_sql('t', 60)} AS m, hostname, first_visit FROM ({_HITS_SQL}))
GROUP BY m, hostname
"""

DAILY_HOST_TOTALS_SQL = f"""
SELECT to_timestamp(d) AS day, hostname, COUNT(*) AS total, CAST(SUM(first_visit) AS BIGINT) AS "unique"
FROM (SELECT {_floor_sql('t', 86400)} AS d, hostname, first_visit FROM ({_HITS_SQL}))
GROUP BY d, hostname
"""

FIRST_VISIT_SHARE_SQL = f"""
SELECT day, hostname, total, "unique", CAST("unique" AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM ({DAILY_HOST_TOTALS_SQL})
"""

HOST_FLOWS_SQL = f"""
SELECT to_timestamp({_floor_sql('t', 86400)}) AS day, source_host, dest_host, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE known_user <> 1) AS first_visits
FROM ({_REQUESTS_T_SQL})
GROUP BY 1, 2, 3
"""

DAILY_DISTINCT_COUNTS_SQL = f"""
SELECT to_timestamp({_floor_sql('t', 86400)}) AS day, COUNT(*) AS requests,
       COUNT(DISTINCT source_host) AS source_hosts, COUNT(DISTINCT dest_host) AS dest_hosts,
       COUNT(DISTINCT country) AS countries
FROM ({_REQUESTS_T_SQL})
GROUP BY 1
"""

HOURLY_HOST_FREQUENCIES_SQL = f"""
SELECT to_timestamp({_floor_sql('t', 3600)}) AS hour, direction, hostname, COUNT(*) AS hits
FROM ({_HITS_SQL})
GROUP BY 1, 2, 3
"""

DAILY_TOP_HOSTS_SQL = f"""
WITH h AS (SELECT {_floor_sql('t', 86400)} AS d, direction, hostname, COUNT(*) AS hits
           FROM ({_HITS_SQL}) GROUP BY 1, 2, 3),
n AS (SELECT {_floor_sql('t', 86400)} AS d, COUNT(*) AS n FROM ({_REQUESTS_T_SQL}) GROUP BY 1),
r AS (SELECT h.*, row_number() OVER (PARTITION BY h.d, h.direction ORDER BY h.hits DESC, h.hostname) AS rank
      FROM h JOIN n ON h.d = n.d WHERE h.hits * 100 >= n.n)
SELECT to_timestamp(d) AS day, direction, CAST(rank AS INTEGER) AS rank, hostname, hits FROM r WHERE rank <= 10
"""

# every request in the 75 windows of 300 s starting at multiples of 4 s that hold it
_WINDOWED_SQL = f"""
SELECT {_floor_sql('t', 4)} - 4 * i AS ws, t, source_host, dest_host, country
FROM ({_REQUESTS_T_SQL}) CROSS JOIN range(75) AS steps(i)
"""

WINDOW_HOST_FREQUENCIES_SQL = f"""
SELECT to_timestamp(ws) AS window_start, direction, hostname, COUNT(*) AS hits
FROM (SELECT ws, 'in' AS direction, source_host AS hostname FROM ({_WINDOWED_SQL})
      UNION ALL SELECT ws, 'out', dest_host FROM ({_WINDOWED_SQL}))
GROUP BY ws, direction, hostname
"""

WINDOW_HEAVY_HITTERS_SQL = f"""
WITH f AS ({WINDOW_HOST_FREQUENCIES_SQL}),
n AS (SELECT window_start, SUM(hits) AS n FROM f WHERE direction = 'in' GROUP BY window_start)
SELECT f.window_start, f.direction, f.hostname, f.hits, CAST(n.n AS BIGINT) AS requests
FROM f JOIN n ON f.window_start = n.window_start
WHERE f.hits * 100 >= n.n
"""

SLIDING_TOP_HOSTS_SQL = f"""
WITH w AS ({_WINDOWED_SQL}),
n AS (SELECT ws, COUNT(*) AS n, MAX(t) AS ts FROM w GROUP BY ws),
h AS (SELECT ws, 'in' AS direction, source_host AS hostname, COUNT(*) AS hits FROM w GROUP BY 1, 2, 3
      UNION ALL SELECT ws, 'out', dest_host, COUNT(*) FROM w GROUP BY 1, 2, 3),
r AS (SELECT h.*, row_number() OVER (PARTITION BY h.ws, h.direction ORDER BY h.hits DESC, h.hostname) AS rank
      FROM h JOIN n ON h.ws = n.ws WHERE h.hits * 100 >= n.n),
m AS (SELECT ws, direction, map_from_entries(list({{'key': hostname, 'value': hits}})) AS leaders
      FROM r WHERE rank <= 10 GROUP BY ws, direction)
SELECT to_timestamp(n.ws) AS window_start, to_timestamp(n.ws + 300) AS window_end,
       to_timestamp({_floor_sql('n.ts', 86400)}) AS day, to_timestamp(n.ts) AS ts,
       COALESCE(mi.leaders, MAP {{}}) AS topkin, COALESCE(mo.leaders, MAP {{}}) AS topkout
FROM n
LEFT JOIN m AS mi ON mi.ws = n.ws AND mi.direction = 'in'
LEFT JOIN m AS mo ON mo.ws = n.ws AND mo.direction = 'out'
"""

WINDOW_DISTINCT_STATS_EXACT_SQL = f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end,
       to_timestamp({_floor_sql('MAX(t)', 86400)}) AS day, to_timestamp(MAX(t)) AS ts,
       COUNT(DISTINCT dest_host) AS govurls, COUNT(DISTINCT country) AS countries
FROM ({_WINDOWED_SQL})
GROUP BY ws
"""
