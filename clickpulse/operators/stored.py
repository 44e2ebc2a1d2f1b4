"""Queries over the stored result tables.

``host_count_deltas`` holds per-batch increments written by the streaming
host-count job; a delta is identified by (run_id, batch_id, minute, hostname)
and a replayed batch writes its deltas again, identically. The snapshot tables
hold one row per closed sliding window; several windows can share the newest
request time ``ts`` when traffic pauses, and the one with the greatest
``window_end`` is the one a keyed store would have kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.timebuckets import DAY, HOUR, floor_time
from clickpulse.sources.folded import FoldedTable

DELTA_IDENTITY = ["run_id", "batch_id", "minute", "hostname"]


def compact_host_counts(deltas: DataFrame) -> DataFrame:
    """One row per (day, minute, hostname): totals over distinct deltas.

    Replayed copies of a delta collapse in a first aggregate keyed by the
    delta's identity; the sums then run as a second aggregate, combined
    map-side, so a host and minute with very many deltas costs one partial row
    per task.
    """
    # day follows from minute; grouping on it too lets day predicates reach the scan
    distinct = (
        deltas.groupBy(*DELTA_IDENTITY, "day")
        .agg(F.first("total").alias("total"), F.first("unique").alias("unique"))
    )
    return distinct.groupBy("day", "minute", "hostname").agg(
        F.sum("total").cast("bigint").alias("total"), F.sum("unique").cast("bigint").alias("unique")
    )


def host_totals_table(spark: SparkSession, root: str) -> FoldedTable:
    """A stored table of one total per host and minute, fed by the increments of the host-count job."""
    return FoldedTable(spark, root, ["day", "minute", "hostname"], {"total": F.sum, "unique": F.sum},
                       batch=["run_id", "batch_id"])


def replayed_batches(deltas: DataFrame) -> DataFrame:
    """Batches whose deltas were written more than once: rows, distinct deltas, extra rows."""
    # two aggregates, both combined map-side: a batch holding a large share of
    # all deltas still spreads over many tasks
    per_delta = deltas.groupBy(*DELTA_IDENTITY).agg(F.count(F.lit(1)).alias("writes"))
    return (
        per_delta.groupBy("run_id", "batch_id")
        .agg(F.sum("writes").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("deltas"))
        .where(F.col("rows") > F.col("deltas"))
        .select("run_id", "batch_id", "rows", "deltas", (F.col("rows") - F.col("deltas")).alias("extra_rows"))
    )


def hourly_host_totals(counts: DataFrame) -> DataFrame:
    """Per-minute host counts rolled up to (hour, hostname)."""
    return (
        counts.withColumn("hour", floor_time("minute", HOUR))
        .groupBy("hour", "hostname")
        .agg(F.sum("total").cast("bigint").alias("total"), F.sum("unique").cast("bigint").alias("unique"))
        .select(floor_time("hour", DAY).alias("day"), "hour", "hostname", "total", "unique")
    )


def snapshot_history(snapshots: DataFrame, payload: list[str]) -> DataFrame:
    """One row per (day, ts): the stored window with the greatest window_end.

    Rows equal in ts and window_end are copies, so whichever copy wins is the
    same row.
    """
    latest = F.max_by(F.struct("window_end", *payload), "window_end").alias("w")
    return snapshots.groupBy("day", "ts").agg(latest).select(
        "day", "ts", F.col("w.window_end").alias("window_end"), *[F.col(f"w.{c}").alias(c) for c in payload]
    )


def topk_snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Stored top-host snapshots under the overwrite rule; null and empty maps kept as stored."""
    return snapshot_history(snapshots, ["topkin", "topkout"])


def general_stats_history(snapshots: DataFrame) -> DataFrame:
    """Stored general-stats snapshots under the overwrite rule, counts as bigint."""
    history = snapshot_history(snapshots, ["govurls", "countries"])
    return history.select(
        "day", "ts", "window_end",
        F.col("govurls").cast("bigint").alias("govurls"), F.col("countries").cast("bigint").alias("countries"),
    )


def _instant(as_of) -> Column:
    """An instant given as a Column, a datetime or a timestamp string."""
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def _newest_of_day(history: DataFrame, as_of, strict: bool) -> DataFrame:
    instant = _instant(as_of)
    before = F.col("ts") < instant if strict else F.col("ts") <= instant
    return (
        history.where((F.col("day") == floor_time(instant, DAY)) & before)
        .orderBy(F.desc("ts"))
        .limit(1)
    )


def latest_top_hosts(history: DataFrame, as_of) -> DataFrame:
    """Newest top-hosts snapshot of as_of's UTC day with ts strictly before as_of (or no row)."""
    return _newest_of_day(history, as_of, strict=True).select(
        "ts", F.col("topkin").alias("inbound"), F.col("topkout").alias("outbound")
    )


def latest_general_stats(history: DataFrame, as_of) -> DataFrame:
    """Newest general-stats snapshot of as_of's UTC day with ts at or before as_of (or no row)."""
    return _newest_of_day(history, as_of, strict=False).select(
        "ts",
        F.col("govurls").cast("bigint").alias("government_hosts"),
        F.col("countries").cast("bigint").alias("country_codes"),
    )


def _ranked_entries(m: Column) -> Column:
    """Map entries sorted by (hits desc, host asc) as structs (neg_hits, hostname, hits)."""
    entries = F.transform(
        F.map_entries(m),
        lambda e: F.struct((-e["value"]).alias("neg_hits"), e["key"].alias("hostname"), e["value"].alias("hits")),
    )
    return F.sort_array(entries)


def top_hosts_leaderboard(history: DataFrame) -> DataFrame:
    """One ranked row per host of each stored snapshot map, per direction.

    Maps hold at most ten hosts, so ranking sorts each map in place: no shuffle.
    """
    sides = F.array(
        F.struct(F.lit("in").alias("direction"), _ranked_entries(F.col("topkin")).alias("entries")),
        F.struct(F.lit("out").alias("direction"), _ranked_entries(F.col("topkout")).alias("entries")),
    )
    per_side = history.select("day", "ts", F.inline(sides))
    return per_side.select("day", "ts", "direction", F.posexplode("entries").alias("pos", "e")).select(
        "day", "ts", "direction", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.hostname").alias("hostname"), F.col("e.hits").cast("bigint").alias("hits"),
    )


def host_top10_presence(leaderboard: DataFrame) -> DataFrame:
    """Per (day, direction, hostname): snapshots listing the host, best rank, most hits."""
    # a leaderboard lists a host at most once per snapshot and side
    return leaderboard.groupBy("day", "direction", "hostname").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("rank").cast("int").alias("best_rank"),
        F.max("hits").cast("bigint").alias("max_hits"),
    )
