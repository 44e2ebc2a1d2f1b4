"""Queries over the stored result tables written by the streaming jobs.

The read queries take an instant ``as_of`` and a host list; run from a data
folder they use the newest stored instant and the busiest hosts of the
lookback, the view a dashboard opens with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import export, series, stored
from clickpulse.session import fresh_dir
from clickpulse.sources.results import read_day_partitioned, write_day_partitioned
from clickpulse.sources.tables import read_table

DEFAULT_HOST_COUNT = 3


def _newest(df: DataFrame, col: str):
    """The greatest value of one column: a single scalar brought to the driver."""
    return df.agg(F.max(col).alias("v")).first()["v"]


def compacted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.compact_host_counts(read_table(spark, data_dir, "host_count_deltas"))


def compact_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted host counts, written as a day-partitioned table and read back."""
    path = fresh_dir(spark, "compacted_host_counts")
    write_compacted_counts(read_table(spark, data_dir, "host_count_deltas"), path)
    return read_day_partitioned(spark, path, ["day", "minute", "hostname", "total", "unique"])


def write_compacted_counts(deltas: DataFrame, path: str) -> None:
    """Fold deltas and replace each compacted day's partition as a whole; other days stay."""
    write_day_partitioned(stored.compact_host_counts(deltas), path)


def replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.replayed_batches(read_table(spark, data_dir, "host_count_deltas"))


def hourly_host_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.hourly_host_totals(compacted_counts(spark, data_dir))


def busiest_hosts(counts: DataFrame, as_of, minutes: int = series.DEFAULT_LOOKBACK_MINUTES,
                  n: int = DEFAULT_HOST_COUNT) -> list[str]:
    """The n hosts with the most hits in the lookback before as_of (ties by name)."""
    window = series.host_series(counts, None, as_of, minutes)
    top = (
        window.groupBy("hostname").agg(F.sum("total").alias("hits"))
        .orderBy(F.desc("hits"), F.asc("hostname")).limit(n)
    )
    return [r["hostname"] for r in top.collect()]


def _series_inputs(spark: SparkSession, data_dir: str):
    counts = compacted_counts(spark, data_dir)
    as_of = _newest(read_table(spark, data_dir, "host_count_deltas"), "minute")
    hosts = busiest_hosts(counts, as_of)
    return counts, hosts, as_of


def host_series(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, hosts, as_of = _series_inputs(spark, data_dir)
    return series.host_series(counts, hosts, as_of)


def host_series_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, hosts, as_of = _series_inputs(spark, data_dir)
    return series.host_series_matrix(series.host_series(counts, hosts, as_of), hosts)


def host_series_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, hosts, as_of = _series_inputs(spark, data_dir)
    return series.host_series_matrix_wide(series.host_series(counts, hosts, as_of), hosts)


def topk_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.topk_snapshot_history(read_table(spark, data_dir, "topk_snapshots"))


def general_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.general_stats_history(read_table(spark, data_dir, "stat_snapshots"))


def latest_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = read_table(spark, data_dir, "topk_snapshots")
    return stored.latest_top_hosts(stored.topk_snapshot_history(snapshots), _newest(snapshots, "ts"))


def latest_general_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = read_table(spark, data_dir, "stat_snapshots")
    return stored.latest_general_stats(stored.general_stats_history(snapshots), _newest(snapshots, "ts"))


def top_hosts_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.top_hosts_leaderboard(topk_snapshot_history(spark, data_dir))


def host_top10_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.host_top10_presence(top_hosts_leaderboard(spark, data_dir))


def _write_and_read(spark: SparkSession, docs: DataFrame, label: str, gzip: bool) -> DataFrame:
    path = fresh_dir(spark, label)
    export.write_json_documents(docs, path, gzip=gzip)
    return spark.read.text(path).withColumnRenamed("value", "json")


def export_host_series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host series documents, written gzipped and read back."""
    docs = export.host_series_json(host_series(spark, data_dir))
    return _write_and_read(spark, docs, "host_series_json", gzip=True)


def export_latest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest top-hosts and general-stats documents for the newest stored instant."""
    topk = read_table(spark, data_dir, "topk_snapshots")
    stats = read_table(spark, data_dir, "stat_snapshots")
    as_of = _newest(topk, "ts")
    docs = export.latest_json(
        stored.latest_top_hosts(stored.topk_snapshot_history(topk), as_of),
        stored.latest_general_stats(stored.general_stats_history(stats), as_of),
    )
    path = fresh_dir(spark, "latest_json")
    docs.write.mode("overwrite").partitionBy("kind").option("compression", "gzip").text(path)
    return spark.read.text(path).select("kind", F.col("value").alias("json"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the queries above return; the tests compare each query with it.

_DAY_OF = "to_timestamp(floor(epoch({0}) / 86400) * 86400)"
_HOUR_OF = "to_timestamp(floor(epoch({0}) / 3600) * 3600)"

COMPACTED_COUNTS_SQL = """
SELECT day, minute, hostname,
       CAST(SUM(total) AS BIGINT) AS total, CAST(SUM("unique") AS BIGINT) AS "unique"
FROM (SELECT DISTINCT run_id, batch_id, minute, hostname, day, total, "unique" FROM host_count_deltas)
GROUP BY day, minute, hostname
"""

REPLAYED_BATCHES_SQL = """
SELECT run_id, batch_id, CAST(SUM(n) AS BIGINT) AS "rows", CAST(COUNT(*) AS BIGINT) AS deltas,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS extra_rows
FROM (SELECT run_id, batch_id, minute, hostname, COUNT(*) AS n
      FROM host_count_deltas GROUP BY run_id, batch_id, minute, hostname)
GROUP BY run_id, batch_id
HAVING SUM(n) > COUNT(*)
"""

HOURLY_HOST_TOTALS_SQL = f"""
WITH c AS ({COMPACTED_COUNTS_SQL}),
h AS (SELECT {_HOUR_OF.format('minute')} AS hour, hostname,
             CAST(SUM(total) AS BIGINT) AS total, CAST(SUM("unique") AS BIGINT) AS "unique"
      FROM c GROUP BY 1, 2)
SELECT {_DAY_OF.format('hour')} AS day, hour, hostname, total, "unique" FROM h
"""

TOPK_SNAPSHOT_HISTORY_SQL = """
SELECT day, ts, window_end, topkin, topkout FROM topk_snapshots
QUALIFY row_number() OVER (PARTITION BY day, ts ORDER BY window_end DESC) = 1
"""

GENERAL_STATS_HISTORY_SQL = """
SELECT day, ts, window_end, CAST(govurls AS BIGINT) AS govurls, CAST(countries AS BIGINT) AS countries
FROM stat_snapshots
QUALIFY row_number() OVER (PARTITION BY day, ts ORDER BY window_end DESC) = 1
"""

LATEST_TOP_HOSTS_SQL = f"""
WITH h AS ({TOPK_SNAPSHOT_HISTORY_SQL}), a AS (SELECT max(ts) AS as_of FROM topk_snapshots)
SELECT h.ts, h.topkin AS inbound, h.topkout AS outbound
FROM h JOIN a ON h.day = {_DAY_OF.format('a.as_of')} AND h.ts < a.as_of
ORDER BY h.ts DESC LIMIT 1
"""

LATEST_GENERAL_STATS_SQL = f"""
WITH h AS ({GENERAL_STATS_HISTORY_SQL}), a AS (SELECT max(ts) AS as_of FROM stat_snapshots)
SELECT h.ts, h.govurls AS government_hosts, h.countries AS country_codes
FROM h JOIN a ON h.day = {_DAY_OF.format('a.as_of')} AND h.ts <= a.as_of
ORDER BY h.ts DESC LIMIT 1
"""

TOP_HOSTS_LEADERBOARD_SQL = f"""
WITH h AS ({TOPK_SNAPSHOT_HISTORY_SQL}),
e AS (
  SELECT day, ts, 'in' AS direction, unnest(map_keys(topkin)) AS hostname, unnest(map_values(topkin)) AS hits
  FROM h WHERE topkin IS NOT NULL
  UNION ALL
  SELECT day, ts, 'out' AS direction, unnest(map_keys(topkout)) AS hostname, unnest(map_values(topkout)) AS hits
  FROM h WHERE topkout IS NOT NULL)
SELECT day, ts, direction,
       CAST(row_number() OVER (PARTITION BY day, ts, direction ORDER BY hits DESC, hostname) AS INTEGER) AS rank,
       hostname, CAST(hits AS BIGINT) AS hits
FROM e
"""

HOST_TOP10_PRESENCE_SQL = f"""
WITH l AS ({TOP_HOSTS_LEADERBOARD_SQL})
SELECT day, direction, hostname, CAST(COUNT(DISTINCT ts) AS BIGINT) AS snapshots,
       CAST(MIN(rank) AS INTEGER) AS best_rank, CAST(MAX(hits) AS BIGINT) AS max_hits
FROM l GROUP BY day, direction, hostname
"""

HOST_SERIES_SQL = f"""
WITH c AS ({COMPACTED_COUNTS_SQL}),
a AS (SELECT max(minute) AS as_of FROM host_count_deltas),
w AS (SELECT c.* FROM c JOIN a ON c.minute > a.as_of - INTERVAL 30 MINUTE AND c.minute <= a.as_of),
top AS (SELECT hostname FROM w GROUP BY hostname ORDER BY SUM(total) DESC, hostname LIMIT 3)
SELECT minute AS ts, hostname, total, "unique" FROM w WHERE hostname IN (SELECT hostname FROM top)
"""

HOST_SERIES_MATRIX_SQL = f"""
WITH s AS ({HOST_SERIES_SQL}),
axis AS (SELECT DISTINCT ts FROM s),
hosts AS (SELECT DISTINCT hostname FROM s),
grid AS (SELECT axis.ts, hosts.hostname FROM axis CROSS JOIN hosts)
SELECT grid.ts, grid.hostname, CAST(COALESCE(s.total, 0) AS BIGINT) AS total
FROM grid LEFT JOIN s ON s.ts = grid.ts AND s.hostname = grid.hostname
"""
