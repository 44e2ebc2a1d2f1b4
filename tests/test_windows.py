"""Sliding-window operators against a brute-force expansion of every request."""

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import cardinality, leaders
from clickpulse.operators.windows import SlidingWindows
from clickpulse.plans import requests as request_plans

SLIDE = 4_000_000
WINDOWS = 75
UTC = datetime.timezone.utc


def _requests(spark, folder):
    return request_plans.requests(spark, folder)


def _brute_windows(rows):
    """window start (us) -> list of requests (us, source_host, dest_host, country)."""
    windows = defaultdict(list)
    for r in rows:
        base = r[0] - r[0] % SLIDE
        for i in range(WINDOWS):
            windows[base - SLIDE * i].append(r)
    return windows


def _collect(reqs):
    return [tuple(r) for r in reqs.select(F.unix_micros("ts"), "source_host", "dest_host", "country").collect()]


def _expected_top(reqs_rows, k=10):
    out = {}
    for start, rows in _brute_windows(reqs_rows).items():
        n = len(rows)
        maps = []
        for side in (1, 2):
            hits = Counter(r[side] for r in rows)
            ranked = sorted(((-h, host) for host, h in hits.items() if h * 100 >= n))[:k]
            maps.append(tuple(sorted((host, -neg) for neg, host in ranked)))
        out[start] = (max(r[0] for r in rows), maps[0], maps[1])
    return out


def _us(v):
    return round((v if v.tzinfo else v.replace(tzinfo=UTC)).timestamp() * 1_000_000)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_sliding_top_hosts_brute_force(spark, request, folder):
    reqs = _requests(spark, request.getfixturevalue(folder))
    expected = _expected_top(_collect(reqs))
    got = {}
    for r in leaders.sliding_top_hosts(reqs).collect():
        assert _us(r.window_end) - _us(r.window_start) == 300_000_000
        assert _us(r.day) == _us(r.ts) - _us(r.ts) % 86_400_000_000
        got[_us(r.window_start)] = (_us(r.ts), tuple(sorted(r.topkin.items())), tuple(sorted(r.topkout.items())))
    assert got == expected


def test_window_frequencies_and_heavy_hitters(spark, odd_dir):
    reqs = _requests(spark, odd_dir)
    windows = _brute_windows(_collect(reqs))
    expected = Counter()
    for start, rows in windows.items():
        for r in rows:
            expected[(start, "in", r[1])] += 1
            expected[(start, "out", r[2])] += 1
    freqs = leaders.window_host_frequencies(reqs)
    got = {(r[0], r[1], r[2]): r[3] for r in freqs.select(
        F.unix_micros("window_start"), "direction", "hostname", "hits").collect()}
    assert got == dict(expected)
    heavy = leaders.window_heavy_hitters(freqs).select(
        F.unix_micros("window_start"), "direction", "hostname", "hits", "requests").collect()
    want = {(s, d, h, c, len(windows[s])) for (s, d, h), c in expected.items() if c * 100 >= len(windows[s])}
    assert {tuple(r) for r in heavy} == want


def test_exact_distinct_stats_brute_force(spark, odd_dir):
    reqs = _requests(spark, odd_dir)
    windows = _brute_windows(_collect(reqs))
    expected = {s: (max(r[0] for r in rows), len({r[2] for r in rows}), len({r[3] for r in rows}))
                for s, rows in windows.items()}
    got = {_us(r.window_start): (_us(r.ts), r.govurls, r.countries)
           for r in cardinality.window_distinct_stats_exact(reqs).collect()}
    assert got == expected
    approx = {_us(r.window_start): (_us(r.ts), r.govurls, r.countries)
              for r in cardinality.window_distinct_stats(reqs).collect()}
    assert approx.keys() == expected.keys()
    for s, (ts, hosts, countries) in expected.items():
        assert approx[s][0] == ts
        assert abs(approx[s][1] - hosts) <= 0.05 * hosts
        assert abs(approx[s][2] - countries) <= 0.05 * countries


def _made_up_requests(spark, rows):
    return spark.createDataFrame(rows, "us long, source_host string, dest_host string, known_user int, country string") \
        .select(F.timestamp_micros("us").alias("ts"), "source_host", "dest_host", "known_user", "country")


def test_share_floor_is_inclusive(spark):
    # 200 requests in one pane: one referrer with 2 hits (1%) is kept, one with 1 hit is dropped
    rows = [(0, "two.example", "d.example", 1, "US")] * 2 + [(0, "one.example", "d.example", 1, "US")]
    rows += [(0, f"filler{i:03d}.example", "d.example", 1, "US") for i in range(197)]
    top = leaders.sliding_top_hosts(_made_up_requests(spark, rows)).first()
    assert "two.example" in top.topkin and "one.example" not in top.topkin


def test_window_without_heavy_hitter_keeps_empty_map(spark):
    rows = [(0, f"h{i:03d}.example", "d.example", 1, "US") for i in range(101)]
    out = leaders.sliding_top_hosts(_made_up_requests(spark, rows)).collect()
    assert len(out) == WINDOWS
    assert all(r.topkin == {} and r.topkout == {"d.example": 101} for r in out)


def test_ties_break_by_host_name(spark):
    hosts = [f"h{i:02d}.example" for i in range(12)]
    rows = [(0, h, "d.example", 1, "US") for h in reversed(hosts)]
    top = leaders.sliding_top_hosts(_made_up_requests(spark, rows)).first()
    assert sorted(top.topkin) == hosts[:10]


def test_daily_top_hosts_brute_force(spark, sf0001):
    reqs = _requests(spark, sf0001)
    rows = _collect(reqs)
    by_day = defaultdict(list)
    for r in rows:
        by_day[r[0] - r[0] % 86_400_000_000].append(r)
    expected = set()
    for day, day_rows in by_day.items():
        for direction, side in (("in", 1), ("out", 2)):
            hits = Counter(r[side] for r in day_rows)
            ranked = sorted((-h, host) for host, h in hits.items() if h * 100 >= len(day_rows))[:10]
            expected |= {(day, direction, i + 1, host, -neg) for i, (neg, host) in enumerate(ranked)}
    got = leaders.daily_top_hosts(reqs).select(F.unix_micros("day"), "direction", "rank", "hostname", "hits")
    assert {tuple(r) for r in got.collect()} == expected


def test_count_min_estimates_bound(spark, sf001):
    reqs = _requests(spark, sf001)
    exact = leaders.window_host_frequencies(reqs)
    est = leaders.cms_host_frequencies(reqs)
    joined = exact.join(est, ["window_start", "direction", "hostname"], "full_outer")
    n = exact.where("direction = 'in'").groupBy("window_start").agg(F.sum("hits").alias("requests"))
    checked = joined.join(n, "window_start").select(
        (F.col("estimate") >= F.col("hits")).alias("ge"),
        (F.col("estimate") - F.col("hits") > F.col("requests") * leaders.CMS_EPS).alias("over"),
        F.col("estimate").isNull().alias("missing"),
    ).agg(F.count_if("missing"), F.count_if(~F.col("ge")), F.count_if("over"), F.count(F.lit(1))).first()
    assert checked[0] == 0 and checked[1] == 0
    assert checked[2] <= leaders.CMS_DELTA * checked[3]


def test_count_min_sketch_collisions_only_add(spark):
    # with a single cell every host's estimate is the window's total hits
    rows = [(0, "a.example", "x.example", 1, "US")] * 3 + [(0, "b.example", "x.example", 1, "US")]
    est = leaders.cms_host_frequencies(_made_up_requests(spark, rows), eps=3.0, delta=0.5)
    got = {(r.direction, r.hostname): r.estimate for r in est.collect()}
    assert got == {("in", "a.example"): 4, ("in", "b.example"): 4, ("out", "x.example"): 4}


def test_approx_top_hosts_within_bounds(spark, sf001):
    reqs = _requests(spark, sf001)
    exact = {_us(r.window_start): r for r in leaders.sliding_top_hosts(reqs, k=100).collect()}
    freqs = defaultdict(dict)
    for r in leaders.window_host_frequencies(reqs).collect():
        freqs[(_us(r.window_start), r.direction)][r.hostname] = r.hits
    approx = leaders.approx_top_hosts(reqs).collect()
    assert len(approx) == len(exact)
    for r in approx:
        start = _us(r.window_start)
        assert _us(r.ts) == _us(exact[start].ts)
        for direction, got in (("in", r.topkin), ("out", r.topkout)):
            hits = freqs[(start, direction)]
            n = sum(hits.values())
            tenth = sorted(hits.values(), reverse=True)[9] if len(hits) >= 10 else 0
            for host, count in got.items():
                assert abs(count - hits.get(host, 0)) <= 0.001 * n
                assert hits.get(host, 0) >= 0.01 * n - 0.002 * n
            for host, h in hits.items():
                if h >= 0.012 * n and h - tenth > 0.002 * n:
                    assert host in got


def test_hll_within_five_percent_at_scale(spark):
    keys = spark.range(100_000).select(
        F.timestamp_micros(F.lit(0)).alias("ts"), F.lit("direct").alias("source_host"),
        F.concat(F.lit("host"), F.col("id").cast("string")).alias("dest_host"),
        F.lit(1).alias("known_user"), (F.col("id") % 250).cast("string").alias("country"))
    row = cardinality.daily_distinct_approx(keys).first()
    assert abs(row.govurls - 100_000) <= 5_000
    assert abs(row.countries - 250) <= 12


def test_merged_and_direct_estimates_are_near_exact_counts(spark, sf001):
    reqs = _requests(spark, sf001)
    compared = cardinality.compared_distinct_stats(reqs)
    exact = {r.window_start: r for r in cardinality.window_distinct_stats_exact(reqs).collect()}
    rows = compared.collect()
    assert {r.window_start for r in rows} == set(exact)
    for row in rows:
        for name in ("govurls", "countries"):
            true = exact[row.window_start][name]
            assert abs(row[name] - true) <= 0.05 * true and abs(row[f"direct_{name}"] - true) <= 0.05 * true
    assert cardinality.estimates_apart(compared).isEmpty()


def test_direct_estimates_shuffle_values_rather_than_sketches(spark):
    """Made-up requests; the slide doesn't divide the window."""
    spec = SlidingWindows(10_000_000, 4_000_000)
    reqs = spark.range(40).select(F.timestamp_seconds(F.col("id") - 15).alias("ts"), F.col("id").cast("string").alias("dest_host"),
                                  F.lit("").alias("country"))
    compared = cardinality.compared_distinct_stats(reqs, spec)
    held = {start: sum(start <= at - 15 < start + 10 for at in range(40)) for start in range(-24, 28, 4)}
    found = {int(row[0].timestamp()): row[1:] for row in compared.collect()}
    assert found == {start: (n, 1, n, 1) for start, n in held.items() if n}
    plan = str(compared._jdf.queryExecution().executedPlan()).split("Initial Plan")[-1]
    assert plan.count("hashpartitioning(window_us") == 1  # of the merged panes


def test_hourly_sketch_merge_matches_direct_bound(spark, sf001):
    reqs = _requests(spark, sf001)
    exact = reqs.withColumn("hour", F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(3_600_000_000)))) \
        .groupBy("hour").agg(F.count_distinct("dest_host").alias("h"), F.count_distinct("country").alias("c"))
    merged = cardinality.hourly_distinct_stats(reqs)
    rows = exact.join(merged, "hour").collect()
    assert len(rows) == exact.count() == merged.count()
    assert all(abs(r.govurls - r.h) <= 0.05 * r.h and abs(r.countries - r.c) <= 0.05 * r.c for r in rows)


def test_daily_distinct_counts_exact(spark, odd_dir):
    reqs = _requests(spark, odd_dir)
    rows = _collect(reqs)
    by_day = defaultdict(list)
    for r in rows:
        by_day[r[0] - r[0] % 86_400_000_000].append(r)
    expected = {(d, len(v), len({r[1] for r in v}), len({r[2] for r in v}), len({r[3] for r in v}))
                for d, v in by_day.items()}
    got = cardinality.daily_distinct_counts(reqs).select(
        F.unix_micros("day"), "requests", "source_hosts", "dest_hosts", "countries")
    assert {tuple(r) for r in got.collect()} == expected


def test_count_min_with_collisions_equals_direct_cell_sums(spark, sf0001):
    """A narrow sketch forces shared cells; estimates equal the direct per-cell sums."""
    from pyspark.sql import Window

    reqs = _requests(spark, sf0001)
    eps, delta = 0.3, 0.2  # 10 cells in 2 rows
    depth, width = leaders.cms_dimensions(eps, delta)
    exact = leaders.window_host_frequencies(reqs)
    rows = exact.select("window_start", "direction", "hostname", "hits",
                        F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    cells = rows.withColumn("cell", F.pmod(F.xxhash64(F.lit(leaders.CMS_SEED), F.col("row"), F.col("hostname")),
                                           F.lit(width)))
    summed = cells.withColumn("cell_hits", F.sum("hits").over(
        Window.partitionBy("window_start", "direction", "row", "cell")))
    direct = summed.groupBy("window_start", "direction", "hostname").agg(F.min("cell_hits").alias("estimate"))
    got = leaders.cms_host_frequencies(reqs, eps=eps, delta=delta)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, direct.collect()))
    assert got.join(exact, ["window_start", "direction", "hostname"]).where("estimate > hits").count() > 0


@pytest.mark.parametrize("length_s,slide_s", [(300, 4), (12, 8), (20, 20), (30, 6)])
def test_block_merge_equals_window_sums(spark, length_s, slide_s):
    """Prefix/suffix merges give every window's sum and max, with gaps and times before 1970."""
    import random

    from clickpulse.operators.windows import SlidingWindows, merge_panes

    spec = SlidingWindows(length_s * 1_000_000, slide_s * 1_000_000)
    rng = random.Random(7)
    panes = sorted({rng.randrange(-400, 900) * spec.pane_us for _ in range(250)})
    rows = [("a" if i % 3 else "b", p, rng.randrange(1, 50)) for i, p in enumerate(panes)]
    df = spark.createDataFrame(rows, "key string, pane long, n long")
    got = {(r.key, r.window_us): (r.n, r.top) for r in merge_panes(
        df.withColumn("top", F.col("n")), spec, ["key"], {"n": F.sum, "top": F.max}).collect()}
    expected = {}
    for key, pane, n in rows:
        start = pane - pane % spec.slide_us
        while start > pane - spec.length_us:
            if pane + spec.pane_us <= start + spec.length_us:
                total, top = expected.get((key, start), (0, 0))
                expected[(key, start)] = (total + n, max(top, n))
            start -= spec.slide_us
    assert got == expected


def test_hot_host_over_long_span_brute_force(spark):
    """One host hit in every pane for two hours (with a gap), plus sparse hosts."""
    rows = []
    for second in range(0, 7200, 2):
        if 3000 <= second < 3400:
            continue  # a pause longer than a window
        rows.append((second * 1_000_000 + 17, "hot.example", "dest.example", 1, "US"))
        if second % 97 == 0:
            rows.append((second * 1_000_000, f"rare{second}.example", "dest.example", 0, "DE"))
    reqs = _made_up_requests(spark, rows)
    windows = _brute_windows([(r[0], r[1], r[2], r[4]) for r in rows])
    expected = Counter()
    for start, members in windows.items():
        for r in members:
            expected[(start, "in", r[1])] += 1
            expected[(start, "out", r[2])] += 1
    got = leaders.window_host_frequencies(reqs).select(
        F.unix_micros("window_start"), "direction", "hostname", "hits").collect()
    assert {(r[0], r[1], r[2]): r[3] for r in got} == dict(expected)
    top = {_us(r.window_start): (r.topkin, r.topkout) for r in leaders.sliding_top_hosts(reqs).collect()}
    assert top.keys() == windows.keys()
    assert all(top[s][1] == {"dest.example": len(m)} for s, m in windows.items())


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, sf0001, partitions):
    from clickpulse.operators import traffic

    reqs = _requests(spark, sf0001)
    expected = (rows_of_(traffic.host_minute_counts(reqs)), rows_of_(leaders.sliding_top_hosts(reqs)),
                rows_of_(cardinality.window_distinct_stats_exact(reqs)))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = (rows_of_(traffic.host_minute_counts(reqs.repartition(partitions))),
               rows_of_(leaders.sliding_top_hosts(reqs.repartition(partitions))),
               rows_of_(cardinality.window_distinct_stats_exact(reqs.repartition(partitions))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got == expected


def rows_of_(df):
    from tests.conftest import rows_of

    return rows_of(df)


def test_approx_top_hosts_with_more_hosts_than_tracked(spark):
    """20,000 rare referrers and three heavy ones in one pane, beyond the sketch's 5,000 items."""
    rare = spark.range(20_000).select(F.concat(F.lit("rare"), F.col("id").cast("string"), F.lit(".example")).alias("h"))
    rare = rare.unionByName(rare.limit(3_000))  # some rare hosts twice
    heavy = [("big.example", 2_000), ("mid.example", 1_000), ("small.example", 600)]
    heavy_rows = spark.createDataFrame(
        [(h,) for h, n in heavy for _ in range(n)], "h string")
    hosts = rare.unionByName(heavy_rows)
    reqs = hosts.select(F.timestamp_micros(F.lit(0)).alias("ts"), F.col("h").alias("source_host"),
                        F.lit("d.example").alias("dest_host"), F.lit(1).alias("known_user"), F.lit("US").alias("country"))
    n = reqs.count()
    out = leaders.approx_top_hosts(reqs).collect()
    assert len(out) == WINDOWS
    for row in out:
        got = row.topkin
        for host, exact in heavy:
            if exact >= 0.012 * n:
                assert host in got and abs(got[host] - exact) <= 0.001 * n
        assert not any(h.startswith("rare") for h in got)
        assert row.topkout == {"d.example": n}
