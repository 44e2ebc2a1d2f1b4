"""Distinct destination hosts and countries: exact counts and HLL estimates.

The estimates use Spark's HyperLogLog sketches at 12 bits (about 1.6% standard
error). Sketches merge with ``hll_union_agg``, so minute or pane sketches roll up
into hours or sliding windows without revisiting requests. Values get a
constant prefix before hashing because the sketch skips the empty string, which
is a real country code here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.timebuckets import DAY, HOUR, MINUTE, floor_micros, floor_time
from clickpulse.operators.windows import DEFAULT_WINDOWS, SlidingWindows, merge_panes, window_bounds
from clickpulse.sources.folded import FoldedTable

HLL_LG_K = 12
STORED_LG_K = 14  # stored summaries are merged over days, where estimates must stay close


def _key(col: str | Column) -> Column:
    return F.concat(F.lit("#"), F.col(col) if isinstance(col, str) else col)


def hll_sketch(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    return F.hll_sketch_agg(_key(col), lg_k)


def hll_merge(col: str) -> Column:
    return F.hll_union_agg(F.col(col), True)


def _union(sketch: Column) -> Column:
    return F.hll_union_agg(sketch, True)


def hll_count(sketch) -> Column:
    return F.hll_sketch_estimate(sketch).cast("bigint")


def window_distinct_stats(requests: DataFrame, spec: SlidingWindows = DEFAULT_WINDOWS,
                          lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct destination hosts (govurls) and countries per sliding window.

    One pair of sketches per pane; window sketches are merged from them by
    block prefixes and suffixes, two unions per window instead of 75.
    """
    panes = requests.withColumn("pane", spec.pane("ts")).groupBy("pane").agg(
        hll_sketch("dest_host", lg_k).alias("hosts"),
        hll_sketch("country", lg_k).alias("countries"),
        F.max("ts").alias("ts"),
    )
    windows = merge_panes(panes, spec, [], {"hosts": _union, "countries": _union, "ts": F.max})
    return windows.select(
        *window_bounds(spec), floor_time("ts", DAY).alias("day"), "ts",
        hll_count("hosts").alias("govurls"), hll_count("countries").alias("countries"),
    )


def compared_distinct_stats(requests: DataFrame, spec: SlidingWindows = DEFAULT_WINDOWS,
                            lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimates per sliding window from merged pane sketches, beside those from the window's own values.

    The direct ones (``direct_govurls``, ``direct_countries``) put every value
    of a pane into all windows that hold the pane: a check, not a way to work.
    Windows are taken in blocks as long as one of them, so a pane's values go
    to two blocks only, and each block fills the sketches of all its windows in
    one pass. No sketch is shuffled.
    """
    merged = window_distinct_stats(requests, spec, lg_k).select("window_start", "govurls", "countries")
    count = -(-spec.length_us // spec.slide_us)
    block_us = count * spec.slide_us
    own = floor_micros(F.col("pane"), block_us)
    values = requests.select(spec.pane("ts").alias("pane"), "dest_host", "country").distinct().select(
        "pane", "dest_host", "country", F.explode(F.array(own - block_us, own)).alias("block")).repartition("block")

    def held(name: str, start: int) -> Column:
        after = F.col("pane") - F.col("block") - start
        return F.when((after >= 0) & (after < spec.length_us), F.col(name)).alias(name)

    windows = values.groupBy("block").agg(F.array(*[F.struct(
        (F.col("block") + start).alias("window_us"),
        hll_count(hll_sketch(held("dest_host", start), lg_k)).alias("direct_govurls"),
        hll_count(hll_sketch(held("country", start), lg_k)).alias("direct_countries"),
    ) for start in range(0, block_us, spec.slide_us)]).alias("windows"))
    direct = windows.select(F.inline("windows"))
    return merged.join(direct.withColumn("window_start", F.timestamp_micros("window_us")), "window_start").select(
        "window_start", "govurls", "countries", "direct_govurls", "direct_countries")


def estimates_apart(compared: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Windows whose merged and direct estimates differ by more than a share of the direct one."""
    apart = [F.abs(F.col(name) - F.col(f"direct_{name}")) > tolerance * F.col(f"direct_{name}")
             for name in ("govurls", "countries")]
    return compared.where(apart[0] | apart[1])


def window_distinct_stats_exact(requests: DataFrame, spec: SlidingWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Exact distinct destination hosts and countries per sliding window (batch only).

    Each value's presence is a set of runs of window starts (where its pane
    count in the window is above zero), found with the same event sweep as the
    host hits; exploding the runs yields one row per (window, value) present,
    which are counted per window. Window bounds and the newest request time
    come from the per-window totals.
    """
    from clickpulse.operators.leaders import _run_starts, host_window_runs, window_totals

    values = F.array(
        F.struct(F.lit("host").alias("direction"), F.col("dest_host").alias("hostname")),
        F.struct(F.lit("country").alias("direction"), F.col("country").alias("hostname")),
    )
    panes = (
        requests.select(spec.pane("ts").alias("pane"), F.inline(values))
        .groupBy("pane", "direction", "hostname")
        .agg(F.lit(1).alias("hits"))
    )
    presence = host_window_runs(panes, spec)
    counts = _run_starts(presence, spec, ["direction", "hostname"]).groupBy("window_us").agg(
        F.count_if(F.col("direction") == "host").alias("govurls"),
        F.count_if(F.col("direction") == "country").alias("countries"),
    )
    windows = window_totals(requests, spec).join(counts, "window_us")
    return windows.select(
        *window_bounds(spec), floor_time("ts", DAY).alias("day"), "ts",
        F.col("govurls").cast("bigint").alias("govurls"),
        F.col("countries").cast("bigint").alias("countries"),
    )


def daily_distinct_counts(requests: DataFrame) -> DataFrame:
    """Requests and exact distinct referrer hosts, destination hosts and countries per UTC day."""
    return requests.withColumn("day", floor_time("ts", DAY)).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("source_host").alias("source_hosts"),
        F.count_distinct("dest_host").alias("dest_hosts"),
        F.count_distinct("country").alias("countries"),
    )


def daily_distinct_approx(requests: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct destination hosts and countries per UTC day."""
    return requests.withColumn("day", floor_time("ts", DAY)).groupBy("day").agg(
        hll_count(hll_sketch("dest_host", lg_k)).alias("govurls"),
        hll_count(hll_sketch("country", lg_k)).alias("countries"),
    )


def hourly_distinct_stats(requests: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct destination hosts and countries per hour, merged from minute sketches."""
    minutes = requests.withColumn("minute", floor_time("ts", MINUTE)).groupBy("minute").agg(
        hll_sketch("dest_host", lg_k).alias("hosts"),
        hll_sketch("country", lg_k).alias("countries"),
    )
    return minutes.withColumn("hour", floor_time("minute", HOUR)).groupBy("hour").agg(
        hll_count(hll_merge("hosts")).alias("govurls"),
        hll_count(hll_merge("countries")).alias("countries"),
    )


# The counts that each summary gives.
_SUMMARIES = {"source_host": "source_hosts", "dest_host": "dest_hosts", "country": "countries"}


def distinct_summaries_table(spark: SparkSession, root: str) -> FoldedTable:
    """A stored table of one row per minute, with a mergeable summary of its distinct hosts and countries."""
    return FoldedTable(spark, root, ["day", "minute"], dict.fromkeys(_SUMMARIES, hll_merge))


def minute_summaries(requests: DataFrame) -> DataFrame:
    """Summaries of each minute's distinct hosts and countries. Adding the same requests again changes nothing."""
    return requests.groupBy(floor_time("ts", DAY).alias("day"), floor_time("ts", MINUTE).alias("minute")).agg(
        *[hll_sketch(name, STORED_LG_K).alias(name) for name in _SUMMARIES])


def period_distinct_stats(summaries: DataFrame) -> DataFrame:
    """Estimated distinct hosts and countries per hour and per UTC day, from stored minutes alone."""
    starts = F.array(*[F.struct(F.lit(grain).alias("grain"), floor_time("minute", step).alias("start"))
                       for grain, step in (("hour", HOUR), ("day", DAY))])
    return summaries.select(F.inline(starts), *_SUMMARIES).groupBy("grain", "start").agg(
        *[hll_count(hll_merge(name)).alias(count) for name, count in _SUMMARIES.items()])
