"""Host frequencies and leading hosts per sliding window or per day.

For each window and direction (``in``: referrer host, ``out``: destination
host) a host's hits count the window's requests with that host on that side;
N is the window's request count. A host is a heavy hitter when
``hits * 100 >= N`` (at least one percent); the leaders are the ten heavy
hitters with the most hits, ties broken by host in code-point order.

At most 100 hosts can hold one percent each, so the per-window lists collected
here are bounded by construction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.timebuckets import DAY, floor_time
from clickpulse.operators.traffic import explode_hosts
from clickpulse.operators.windows import DEFAULT_WINDOWS, SlidingWindows, merge_panes, window_bounds
from clickpulse.session import materialize

TOP_K = 10
SHARE_DENOMINATOR = 100  # a heavy hitter holds at least 1/100 of a direction's hits

# Count-min sketch error settings of the streaming job: estimates exceed the
# true count by more than EPS * N with probability at most DELTA.
CMS_EPS = 0.0001
CMS_DELTA = 0.01
CMS_SEED = 369928005


def _run_starts(runs: DataFrame, spec: SlidingWindows, keys: list[str]) -> DataFrame:
    """Explode runs (keys..., run_from, run_to, hits) into one row per window start they cover."""
    slide = spec.slide_us
    first = F.col("run_from") + F.pmod(-F.col("run_from"), F.lit(slide))
    last = (F.col("run_to") - F.lit(1)) - F.pmod(F.col("run_to") - F.lit(1), F.lit(slide))
    return runs.select(*keys, "hits", first.alias("first"), last.alias("last")).where(
        F.col("first") <= F.col("last")
    ).select(*keys, "hits", F.explode(F.sequence("first", "last", F.lit(slide))).alias("window_us"))


def window_host_frequencies(requests: DataFrame, spec: SlidingWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Exact hits per (window_start, direction, hostname) over sliding windows.

    Each host's runs of constant hits are exploded into the window starts they
    cover: one output row per (window, host), with no re-aggregation.
    """
    runs = host_window_runs(_pane_host_hits(requests, spec), spec)
    return _run_starts(runs, spec, ["direction", "hostname"]).select(
        F.timestamp_micros("window_us").alias("window_start"), "direction", "hostname", "hits"
    )


def window_heavy_hitters(frequencies: DataFrame, denominator: int = SHARE_DENOMINATOR) -> DataFrame:
    """Rows of a frequency table whose hits are at least 1/denominator of the window's requests.

    N, the window's request count, is the sum of hits over the window's
    ``in`` rows (every request has exactly one referrer host).
    """
    per_window = Window.partitionBy("window_start")
    requests = F.sum(F.when(F.col("direction") == "in", F.col("hits"))).over(per_window)
    return (
        frequencies.withColumn("requests", requests.cast("bigint"))
        .where(F.col("hits") * denominator >= F.col("requests"))
        .select("window_start", "direction", "hostname", "hits", "requests")
    )


def request_heavy_hitters(requests: DataFrame, spec: SlidingWindows = DEFAULT_WINDOWS,
                          denominator: int = SHARE_DENOMINATOR) -> DataFrame:
    """Heavy hitters per sliding window straight from requests, expanding only candidate hosts."""
    _, heavy = heavy_window_hits(requests, spec, denominator)
    return heavy.select(
        F.timestamp_micros("window_us").alias("window_start"), "direction", "hostname", "hits",
        F.col("n").alias("requests"),
    )


def _leader_map(entries: Column, k: int) -> Column:
    """Map of the first k entries ordered by (hits desc, host asc); entries are
    structs (neg_hits, hostname, hits)."""
    ordered = F.slice(F.sort_array(entries), 1, k)
    return F.map_from_entries(F.transform(ordered, lambda e: F.struct(e["hostname"], e["hits"])))


def _leader_entry(direction: str, qualifies: Column) -> Column:
    return F.when(
        (F.col("direction") == direction) & qualifies,
        F.struct((-F.col("hits")).alias("neg_hits"), F.col("hostname"), F.col("hits")),
    )


def _leader_lists(qualified: DataFrame) -> DataFrame:
    """(window_us, cand_in, cand_out) from qualifying (window_us, direction, hostname, hits) rows."""
    everything = F.lit(True)
    return qualified.groupBy("window_us").agg(
        F.collect_list(_leader_entry("in", everything)).alias("cand_in"),
        F.collect_list(_leader_entry("out", everything)).alias("cand_out"),
    )


def _leader_rows(windows: DataFrame, lists: DataFrame, spec: SlidingWindows, k: int) -> DataFrame:
    """One row per window of ``windows`` (window_us, ts), with its leader maps (empty when none)."""
    none = F.array().cast("array<struct<neg_hits:bigint,hostname:string,hits:bigint>>")
    joined = windows.join(lists, "window_us", "left")
    return joined.select(
        *window_bounds(spec),
        floor_time("ts", DAY).alias("day"),
        "ts",
        _leader_map(F.coalesce(F.col("cand_in"), none), k).alias("topkin"),
        _leader_map(F.coalesce(F.col("cand_out"), none), k).alias("topkout"),
    )


def leaders_from_window_hits(hits: DataFrame, spec: SlidingWindows = DEFAULT_WINDOWS,
                             k: int = TOP_K, denominator: int = SHARE_DENOMINATOR,
                             counts: dict[str, Column] | None = None) -> DataFrame:
    """Leader maps from complete per-window host hits (window_us, direction, hostname, hits, last_ts).

    Used where the windows arrive already aggregated (a stream's closed
    windows). Shuffles once, by window; N, the heavy-hitter cut and the bounded
    lists of qualifying hosts are all computed within that partitioning.
    ``counts`` are further aggregates over the hits of a window, by name.
    """
    per_window = Window.partitionBy("window_us")
    scored = hits.withColumn(
        "n", F.sum(F.when(F.col("direction") == "in", F.col("hits"))).over(per_window)
    )
    qualifies = F.col("hits") * denominator >= F.col("n")
    leaders = scored.groupBy("window_us").agg(
        F.max("last_ts").alias("ts"),
        F.collect_list(_leader_entry("in", qualifies)).alias("cand_in"),
        F.collect_list(_leader_entry("out", qualifies)).alias("cand_out"),
        *[count.alias(name) for name, count in (counts or {}).items()],
    )
    return leaders.select(
        *window_bounds(spec),
        floor_time("ts", DAY).alias("day"),
        "ts",
        _leader_map(F.col("cand_in"), k).alias("topkin"),
        _leader_map(F.col("cand_out"), k).alias("topkout"),
        *(counts or {}),
    )


def _pane_host_hits(requests: DataFrame, spec: SlidingWindows) -> DataFrame:
    return (
        explode_hosts(requests)
        .withColumn("pane", spec.pane("ts"))
        .groupBy("pane", "direction", "hostname")
        .agg(F.count(F.lit(1)).alias("hits"), F.max("ts").alias("last_ts"))
    )


def window_totals(requests: DataFrame, spec: SlidingWindows) -> DataFrame:
    """(window_us, n, ts) for every window holding a request.

    Reads only the request times, so the plan prunes host decoding from this
    branch; per-pane totals are merged into windows by block prefixes and
    suffixes.
    """
    panes = requests.groupBy(spec.pane("ts").alias("pane")).agg(
        F.count(F.lit(1)).alias("n"), F.max("ts").alias("ts")
    )
    merged = merge_panes(panes, spec, [], {"n": F.sum, "ts": F.max})
    return merged.select("window_us", F.col("n").cast("bigint").alias("n"), "ts")


def host_window_runs(pane_hits: DataFrame, spec: SlidingWindows, key: str = "hostname") -> DataFrame:
    """Sliding-window hits per host as runs of constant value, without a per-window expansion.

    A pane holding h hits of a host enters the windows starting at
    ``pane + pane_len - length`` and leaves them after ``pane``: +h and -h
    events. The running sum of a host's events, in start order, is its hits in
    every window start up to the host's next event. Rows are
    (direction, hostname, block, run_from, run_to, hits) with hits > 0 for
    window starts in [run_from, run_to).

    The sweep runs per (host, block of one window length), so no partition
    holds more than a few events per pane of one block, however busy the host
    and however long the time span. Each block opens with the host's hits in the
    window just before it (its panes that straddle the block start), carried
    in as a first event; runs end at the block end and the next block picks
    them up. ``key`` names the counted column, if not hosts.
    """
    g, length = spec.pane_us, spec.length_us

    def block_of(col):
        return F.floor(col / F.lit(length)).cast("bigint")

    # per pane: +h where it enters windows, -h where it leaves them, and +h at
    # the one block start in (enter, leave], where it is already open; the
    # block before sees only the +h, the block after the opening and the -h
    enter = F.col("pane") + F.lit(g - length)
    leave = F.col("pane") + F.lit(g)
    events = pane_hits.select(
        "direction", key,
        F.explode(F.array(
            F.struct(enter.alias("at"), F.col("hits").alias("delta")),
            F.struct(leave.alias("at"), (-F.col("hits")).alias("delta")),
            F.struct((block_of(leave) * F.lit(length)).alias("at"), F.col("hits").alias("delta")),
        )).alias("e"),
    ).select("direction", key, F.col("e.at").alias("at"), F.col("e.delta").alias("delta"))
    # events rarely share a position, so they are hash-partitioned once by
    # (host, block) and both the combining and the sweep run in place
    combined = (
        events.withColumn("block", block_of(F.col("at")))
        .repartition("direction", key, "block")
        .groupBy("direction", key, "block", "at")
        .agg(F.sum("delta").alias("delta"))
    )
    order = Window.partitionBy("direction", key, "block").orderBy("at")
    block_end = (F.col("block") + 1) * F.lit(length)
    running = combined.select(
        "direction", key, "block", F.col("at").alias("run_from"),
        F.coalesce(F.lead("at").over(order), block_end).alias("run_to"),
        F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("hits"),
    )
    return running.where(F.col("hits") > 0)


def heavy_window_hits(requests: DataFrame, spec: SlidingWindows = DEFAULT_WINDOWS,
                      denominator: int = SHARE_DENOMINATOR):
    """Heavy hitters per sliding window, exact, without expanding every host into every window.

    Host hits come as runs (``host_window_runs``). A run lasts at most one
    window length, so it overlaps at most two blocks of that length; a run
    whose hits cannot reach 1/denominator of the smallest window of those
    blocks is dropped before it is expanded into window starts. What is left
    are the busy hosts, each expanded once per window start it leads in.

    Returns (windows, heavy): windows are (window_us, n, ts) for every window
    holding a request; heavy rows are (window_us, direction, hostname, hits, n).
    """
    pane_hits = _pane_host_hits(requests, spec)
    # one row per window, read three times below
    windows = materialize(window_totals(requests, spec))
    slide, length = spec.slide_us, spec.length_us

    def block_of(col):
        return F.floor(col / F.lit(length)).cast("bigint")

    smallest = windows.groupBy(block_of(F.col("window_us")).alias("block")).agg(F.min("n").alias("n_min"))
    runs = host_window_runs(pane_hits, spec)
    first = runs["run_from"] + F.pmod(-runs["run_from"], F.lit(slide))
    last = (runs["run_to"] - F.lit(1)) - F.pmod(runs["run_to"] - F.lit(1), F.lit(slide))
    runs = runs.select("direction", "hostname", "hits", first.alias("first"), last.alias("last")).where(
        F.col("first") <= F.col("last")
    )
    head = smallest.select(F.col("block").alias("head_block"), F.col("n_min").alias("head_min"))
    tail = smallest.select(F.col("block").alias("tail_block"), F.col("n_min").alias("tail_min"))
    bounded = (
        runs.withColumn("head_block", block_of(F.col("first")))
        .withColumn("tail_block", block_of(F.col("last")))
        .join(head, "head_block", "left")
        .join(tail, "tail_block", "left")
        .where(F.col("hits") * denominator >= F.least("head_min", "tail_min"))
    )
    starts = bounded.select(
        "direction", "hostname", "hits",
        F.explode(F.sequence("first", "last", F.lit(slide))).alias("window_us"),
    )
    heavy = starts.join(windows.select("window_us", "n"), "window_us").where(
        F.col("hits") * denominator >= F.col("n")
    )
    return windows, heavy


def sliding_top_hosts(requests: DataFrame, spec: SlidingWindows = DEFAULT_WINDOWS,
                      k: int = TOP_K, denominator: int = SHARE_DENOMINATOR) -> DataFrame:
    """One row per sliding window: its newest request time and the leading hosts per side.

    Columns: window_start, window_end, day (UTC day of ts), ts (newest request
    in the window), topkin and topkout (host -> hits, at most k entries, empty
    when no host reaches the share).
    """
    windows, heavy = heavy_window_hits(requests, spec, denominator)
    return _leader_rows(windows.select("window_us", "ts"), _leader_lists(heavy), spec, k)


def daily_top_hosts(requests: DataFrame, k: int = TOP_K, denominator: int = SHARE_DENOMINATOR) -> DataFrame:
    """Ranked leading hosts per UTC day and direction, with the same share floor.

    The day's request count comes from its own aggregate (one row per day),
    joined to the host counts; only qualifying hosts (at most 100 per day and
    side) reach the ranking, which Spark limits per task before its shuffle.
    """
    days = requests.withColumn("day", floor_time("ts", DAY))
    totals = days.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    hits = (
        explode_hosts(requests)
        .withColumn("day", floor_time("ts", DAY))
        .groupBy("day", "direction", "hostname")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    rank = F.row_number().over(
        Window.partitionBy("day", "direction").orderBy(F.desc("hits"), F.asc("hostname"))
    )
    return (
        hits.join(totals, "day")
        .where(F.col("hits") * denominator >= F.col("n"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("day", "direction", F.col("rank").cast("int").alias("rank"), "hostname", "hits")
    )


def _host_presence(pane_hits: DataFrame, spec: SlidingWindows) -> DataFrame:
    """Unbroken spans of window starts, from ``since`` until ``until``, whose windows hold the host."""
    runs = host_window_runs(pane_hits.withColumn("hits", F.lit(1)), spec)
    order = Window.partitionBy("direction", "hostname", "block").orderBy("run_from")
    opened = runs.withColumn("opens", F.coalesce(F.lag("run_to").over(order) < F.col("run_from"), F.lit(True)))
    spans = opened.withColumn("span", F.sum(F.col("opens").cast("int")).over(order))
    return spans.groupBy("direction", "hostname", "block", "span").agg(
        F.min("run_from").alias("since"), F.max("run_to").alias("until"))


def cms_dimensions(eps: float = CMS_EPS, delta: float = CMS_DELTA) -> tuple[int, int]:
    """(depth, width) of a count-min sketch: ceil(ln 1/delta) rows of ceil(e/eps) cells."""
    return math.ceil(math.log(1.0 / delta)), math.ceil(math.e / eps)


def cms_host_frequencies(requests: DataFrame, spec: SlidingWindows = DEFAULT_WINDOWS,
                         eps: float = CMS_EPS, delta: float = CMS_DELTA,
                         seed: int = CMS_SEED) -> DataFrame:
    """Count-min estimates of hits per (window_start, direction, hostname).

    A sketch has ``depth`` rows of ``width`` cells, and each host adds its hits
    to one cell of every row. Cells are summed per pane and then over the panes
    of each window, so they stay bounded however many hosts there are. A host's
    estimate is the smallest of its cells: never below its exact hits. Hosts
    are looked up in the windows that hold a request of theirs. Sums and hosts
    meet as runs of windows; equal runs of several rows are one before they are
    expanded into windows.
    """
    depth, width = cms_dimensions(eps, delta)
    panes = _pane_host_hits(requests, spec)
    cells = F.array(*[F.pmod(F.xxhash64(F.lit(seed), F.lit(row), F.col("hostname")), F.lit(width)) * depth + row
                      for row in range(depth)])
    sketch = panes.select("pane", "direction", F.explode(cells).alias("cell"), "hits").groupBy(
        "pane", "direction", "cell").agg(F.sum("hits").alias("hits"))
    sums = host_window_runs(sketch, spec, "cell")
    hosts = _host_presence(panes, spec).withColumn("cell", F.explode(cells))
    found = hosts.join(sums, ["direction", "cell", "block"]).where("run_from < until AND run_to > since").select(
        "direction", "hostname", "block", F.greatest("run_from", "since").alias("run_from"),
        F.least("run_to", "until").alias("run_to"), "hits")
    runs = found.repartition("direction", "hostname", "block").distinct()
    return (
        _run_starts(runs, spec, ["direction", "hostname", "block"])
        .groupBy("direction", "hostname", "block", "window_us").agg(F.min("hits").cast("bigint").alias("estimate"))
        .select(F.timestamp_micros("window_us").alias("window_start"), "direction", "hostname", "estimate")
    )


def approx_top_hosts(requests: DataFrame, spec: SlidingWindows = DEFAULT_WINDOWS, k: int = TOP_K,
                     denominator: int = SHARE_DENOMINATOR, max_items: int = 5000) -> DataFrame:
    """Sliding top hosts from bounded-memory frequent-items sketches.

    Each (pane, direction) keeps an ``approx_top_k`` sketch tracking at most
    ``max_items`` hosts (a hash map of 8,192 slots at the default, so counts are
    within 3.5 / 8,192 of N). Window sketches are merged from pane sketches by
    block prefixes and suffixes, two merges per window. Counts are estimates;
    window bounds, ts and day are exact.
    """
    def combine(col):
        return F.call_function("approx_top_k_combine", col, F.lit(int(max_items)))

    hosts = explode_hosts(requests).withColumn("pane", spec.pane("ts"))
    panes = hosts.groupBy("pane", "direction").agg(
        F.call_function("approx_top_k_accumulate", F.col("hostname"), F.lit(int(max_items))).alias("sketch")
    )
    sketches = merge_panes(panes, spec, ["direction"], {"sketch": combine})
    totals = window_totals(requests, spec)
    # a qualifying host holds at least 1/denominator of N, so at most
    # `denominator` hosts can qualify and the estimate list needs no more
    candidates = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(int(denominator)))
    scored = sketches.join(totals.select("window_us", "n"), "window_us").select(
        "window_us", "direction",
        F.transform(
            F.filter(candidates, lambda e: e["count"] * denominator >= F.col("n")),
            lambda e: F.struct((-e["count"]).cast("bigint").alias("neg_hits"), e["item"].alias("hostname"),
                               e["count"].cast("bigint").alias("hits")),
        ).alias("cands"),
    )
    lists = scored.groupBy("window_us").agg(
        F.first(F.when(F.col("direction") == "in", F.col("cands")), ignorenulls=True).alias("cand_in"),
        F.first(F.when(F.col("direction") == "out", F.col("cands")), ignorenulls=True).alias("cand_out"),
    )
    return _leader_rows(totals.select("window_us", "ts"), lists, spec, k)


def ranked_leaders(top_hosts: DataFrame, side: str = "topkout") -> DataFrame:
    """One row per entry of a window's leader map: (window_start, ts, rank, hostname, hits).

    Maps hold at most k entries, so each is sorted in place by (hits desc,
    host asc); no shuffle.
    """
    entries = F.sort_array(F.transform(
        F.map_entries(F.col(side)),
        lambda e: F.struct((-e["value"]).alias("neg_hits"), e["key"].alias("hostname"), e["value"].alias("hits")),
    ))
    return top_hosts.select("window_start", "ts", F.posexplode(entries).alias("pos", "e")).select(
        "window_start", "ts", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.hostname").alias("hostname"), F.col("e.hits").cast("bigint").alias("hits"),
    )
