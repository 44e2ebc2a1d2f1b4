"""Exact traffic counts: per-minute host visits and their roll-ups.

Every request hits two hosts, its referrer (direction ``in``) and its
destination (direction ``out``); a request whose hosts are equal hits that host
twice. ``unique`` counts hits from requests whose ``known_user`` is not 1: it is
a first-visit count, not a distinct count.

All aggregates here are sums and counts, so Spark combines them map-side before
the shuffle; a hot host costs one partial row per task, not one row per hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.timebuckets import DAY, HOUR, MINUTE, SECOND, floor_time

DIRECTIONS = ("in", "out")


def first_visit_flag(known_user="known_user"):
    """0 for a returning visitor (``known_user`` = 1), 1 for anything else."""
    col = F.col(known_user) if isinstance(known_user, str) else known_user
    return F.when(col == 1, F.lit(0)).otherwise(F.lit(1))


def explode_hosts(requests: DataFrame) -> DataFrame:
    """Two rows per request: direction ``in`` with the referrer, ``out`` with the destination."""
    pair = F.array(
        F.struct(F.lit("in").alias("direction"), F.col("source_host").alias("hostname")),
        F.struct(F.lit("out").alias("direction"), F.col("dest_host").alias("hostname")),
    )
    return requests.select(
        "ts", F.inline(pair), first_visit_flag().alias("first_visit")
    ).select("ts", "direction", "hostname", "first_visit")


def host_minute_counts(requests: DataFrame) -> DataFrame:
    """Total and first-visit hits per (day, minute, hostname), both directions pooled."""
    hits = explode_hosts(requests).withColumn("minute", floor_time("ts", MINUTE))
    counts = hits.groupBy("minute", "hostname").agg(
        F.count(F.lit(1)).alias("total"), F.sum("first_visit").cast("bigint").alias("unique")
    )
    return counts.select(
        floor_time("minute", DAY).alias("day"), "minute", "hostname", "total", "unique"
    )


def daily_host_totals(requests: DataFrame) -> DataFrame:
    """Total and first-visit hits per host and UTC day (the day's minutes summed)."""
    hits = explode_hosts(requests).withColumn("day", floor_time("ts", DAY))
    return hits.groupBy("day", "hostname").agg(
        F.count(F.lit(1)).alias("total"), F.sum("first_visit").cast("bigint").alias("unique")
    )


def first_visit_share(totals: DataFrame) -> DataFrame:
    """Share of first-visit hits among all hits, per row of a totals table."""
    return totals.select(
        "day", "hostname", "total", "unique",
        (F.col("unique").cast("double") / F.col("total").cast("double")).alias("share"),
    )


def host_flows(requests: DataFrame) -> DataFrame:
    """Requests and first visits per day and (referrer host, destination host) pair."""
    return (
        requests.withColumn("day", floor_time("ts", DAY))
        .groupBy("day", "source_host", "dest_host")
        .agg(F.count(F.lit(1)).alias("requests"),
             F.sum(first_visit_flag()).cast("bigint").alias("first_visits"))
    )


def country_daily_requests(requests: DataFrame) -> DataFrame:
    """Requests and first visits per UTC day and verbatim country code."""
    return (
        requests.withColumn("day", floor_time("ts", DAY))
        .groupBy("day", "country")
        .agg(F.count(F.lit(1)).alias("requests"),
             F.sum(first_visit_flag()).cast("bigint").alias("first_visits"))
    )


def hourly_host_frequencies(requests: DataFrame) -> DataFrame:
    """Hits per (hour, direction, hostname), merged from per-minute summaries.

    Minute counts are the mergeable summary a stream keeps; summing them per
    hour gives exactly the direct hourly count.
    """
    per_minute = (
        explode_hosts(requests)
        .withColumn("minute", floor_time("ts", MINUTE))
        .groupBy("minute", "direction", "hostname")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return (
        per_minute.withColumn("hour", floor_time("minute", HOUR))
        .groupBy("hour", "direction", "hostname")
        .agg(F.sum("hits").cast("bigint").alias("hits"))
    )


def bucket_times(seconds: DataFrame, t_col: str = "t") -> DataFrame:
    """Second, minute, hour and UTC-day floors of each epoch-seconds value."""
    ts = F.timestamp_micros(F.try_multiply(F.col(t_col), F.lit(SECOND)))
    return seconds.select(
        F.col(t_col).alias("t"),
        floor_time(ts, SECOND).alias("second"),
        floor_time(ts, MINUTE).alias("minute"),
        floor_time(ts, HOUR).alias("hour"),
        floor_time(ts, DAY).alias("day"),
    )
