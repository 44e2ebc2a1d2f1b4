"""Queries over stored result tables: reference SQL and edge cases."""

import datetime
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import export, series, stored
from clickpulse.plans import requests as request_plans
from clickpulse.plans import stored as stored_plans

from tests.conftest import duck_rows, micros, rows_of

UTC = datetime.timezone.utc

SQL_CASES = [
    ("compact_host_counts", stored_plans.COMPACTED_COUNTS_SQL),
    ("replayed_batches", stored_plans.REPLAYED_BATCHES_SQL),
    ("hourly_host_totals", stored_plans.HOURLY_HOST_TOTALS_SQL),
    ("topk_snapshot_history", stored_plans.TOPK_SNAPSHOT_HISTORY_SQL),
    ("general_stats_history", stored_plans.GENERAL_STATS_HISTORY_SQL),
    ("latest_top_hosts", stored_plans.LATEST_TOP_HOSTS_SQL),
    ("latest_general_stats", stored_plans.LATEST_GENERAL_STATS_SQL),
    ("top_hosts_leaderboard", stored_plans.TOP_HOSTS_LEADERBOARD_SQL),
    ("host_top10_presence", stored_plans.HOST_TOP10_PRESENCE_SQL),
    ("host_series", stored_plans.HOST_SERIES_SQL),
    ("host_series_matrix", stored_plans.HOST_SERIES_MATRIX_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert rows_of(getattr(stored_plans, name)(spark, data_dir)) == duck_rows(data_dir, sql)


def test_bucket_time_matches_reference_sql(spark, odd_dir):
    assert rows_of(request_plans.bucket_time(spark, odd_dir)) == duck_rows(odd_dir, request_plans.BUCKET_TIME_SQL)


def test_country_requests_match_reference_sql(spark, odd_dir):
    assert rows_of(request_plans.country_daily_requests(spark, odd_dir)) == duck_rows(
        odd_dir, request_plans.COUNTRY_DAILY_REQUESTS_SQL)


def _deltas(spark, rows):
    schema = "day timestamp, minute timestamp, hostname string, total long, unique long, run_id string, batch_id long"
    return spark.createDataFrame(rows, schema)


def _t(minutes):
    return datetime.datetime(2012, 7, 4, 23, 0, tzinfo=UTC) + datetime.timedelta(minutes=minutes)


def test_replayed_delta_counts_once(spark):
    day = datetime.datetime(2012, 7, 4, tzinfo=UTC)
    base = [(day, _t(1), "a.example", 3, 1, "r1", 0), (day, _t(1), "a.example", 3, 1, "r1", 1),
            (day, _t(1), "a.example", 3, 1, "r2", 0)]
    once = stored.compact_host_counts(_deltas(spark, base)).collect()
    twice = stored.compact_host_counts(_deltas(spark, base + base[:1] * 3)).collect()
    assert [(r.total, r.unique) for r in once] == [(9, 3)] == [(r.total, r.unique) for r in twice]
    replays = stored.replayed_batches(_deltas(spark, base + base[:1] * 3)).collect()
    assert [(r.run_id, r.batch_id, r.rows, r.deltas, r.extra_rows) for r in replays] == [("r1", 0, 4, 1, 3)]


def _snapshots(spark, rows):
    schema = "day timestamp, ts timestamp, window_end timestamp, topkin map<string,long>, topkout map<string,long>"
    return spark.createDataFrame(rows, schema)


def test_latest_window_wins_per_ts(spark):
    day = datetime.datetime(2012, 7, 4, tzinfo=UTC)
    ts = _t(0)
    rows = [(day, ts, _t(1), {"a": 5}, {"b": 5}), (day, ts, _t(2), {"a": 3}, None),
            (day, ts, _t(2), {"a": 3}, None), (day, _t(-5), _t(-4), {}, {})]
    history = stored.topk_snapshot_history(_snapshots(spark, rows)).orderBy("ts").collect()
    assert [(micros(r.window_end), r.topkin, r.topkout) for r in history] == [
        (micros(_t(-4)), {}, {}), (micros(_t(2)), {"a": 3}, None)]


def test_latest_snapshot_bounds(spark):
    day = datetime.datetime(2012, 7, 4, tzinfo=UTC)
    rows = [(day, _t(0), _t(1), {"a": 1}, {"b": 1}), (day, _t(10), _t(11), {"a": 2}, None)]
    history = stored.topk_snapshot_history(_snapshots(spark, rows))
    # strictly before: a snapshot exactly at as_of is skipped
    assert [micros(r.ts) for r in stored.latest_top_hosts(history, _t(10)).collect()] == [micros(_t(0))]
    assert [r.outbound for r in stored.latest_top_hosts(history, _t(11)).collect()] == [None]
    # the next UTC day never looks back at yesterday
    assert stored.latest_top_hosts(history, datetime.datetime(2012, 7, 5, 0, 0, 1, tzinfo=UTC)).count() == 0
    stats = spark.createDataFrame([(day, _t(10), _t(11), 7, 3)],
                                  "day timestamp, ts timestamp, window_end timestamp, govurls int, countries int")
    general = stored.general_stats_history(stats)
    assert [(r.government_hosts, r.country_codes) for r in stored.latest_general_stats(general, _t(10)).collect()] == [(7, 3)]
    assert stored.latest_general_stats(general, _t(9)).count() == 0


def _counts(spark, rows):
    day = datetime.datetime(2012, 7, 4, tzinfo=UTC)
    return spark.createDataFrame([(day if m.day == 4 else day + datetime.timedelta(days=1), m, h, t, u)
                                  for m, h, t, u in rows],
                                 "day timestamp, minute timestamp, hostname string, total long, unique long")


def test_host_series_bounds_and_days(spark):
    as_of = _t(60)  # 00:00 on the next day
    counts = _counts(spark, [(_t(30), "a", 1, 0), (_t(31), "a", 2, 1), (_t(60), "a", 3, 1),
                             (_t(45), "b", 4, 2), (_t(61), "a", 9, 9), (_t(40), "A", 5, 5)])
    got = series.host_series(counts, ["a", "b", "a", "missing"], as_of, minutes=30).collect()
    assert sorted((micros(r.ts), r.hostname, r.total) for r in got) == [
        (micros(_t(31)), "a", 2), (micros(_t(45)), "b", 4), (micros(_t(60)), "a", 3)]
    # a lookback over several days reads the middle days too
    three_days = series.host_series(counts, ["a"], as_of + datetime.timedelta(days=2), minutes=3 * 1440)
    assert three_days.count() == 4
    assert series.host_series(counts, ["nobody"], as_of).count() == 0


def test_series_matrix_fills_zero_only_on_axis(spark):
    counts = _counts(spark, [(_t(31), "a", 2, 1), (_t(45), "b", 4, 2)])
    s = series.host_series(counts, ["a", "b", "c"], _t(60), minutes=30)
    matrix = series.host_series_matrix(s, ["a", "b", "c"]).collect()
    assert sorted((micros(r.ts), r.hostname, r.total) for r in matrix) == [
        (micros(_t(31)), "a", 2), (micros(_t(31)), "b", 0), (micros(_t(45)), "a", 0), (micros(_t(45)), "b", 4)]
    wide = series.host_series_matrix_wide(s, ["a", "b", "c"])
    assert wide.columns == ["ts", "a", "b"]
    assert sorted((micros(r.ts), r.a, r.b) for r in wide.collect()) == [(micros(_t(31)), 2, 0), (micros(_t(45)), 0, 4)]


def test_leaderboard_ranks_ties_by_name(spark):
    day = datetime.datetime(2012, 7, 4, tzinfo=UTC)
    rows = [(day, _t(0), _t(1), {"b": 2, "a": 2, "c": 5}, None)]
    board = stored.top_hosts_leaderboard(stored.topk_snapshot_history(_snapshots(spark, rows))).collect()
    assert sorted((r.direction, r.rank, r.hostname, r.hits) for r in board) == [
        ("in", 1, "c", 5), ("in", 2, "a", 2), ("in", 3, "b", 2)]


def test_json_exports_round_trip(spark, scratch):
    counts = _counts(spark, [(_t(31), "bücher.example", 2, 1), (_t(45), "b", 4, 2)])
    docs = export.host_series_json(series.host_series(counts, ["bücher.example", "b"], _t(60)))
    path = os.path.join(scratch, "series")
    export.write_json_documents(docs, path, gzip=True)
    files = [f for f in os.listdir(path) if f.endswith(".gz")]
    assert files
    parsed = []
    for f in files:
        with gzip.open(os.path.join(path, f), "rt", encoding="utf-8") as fh:
            parsed += [json.loads(line) for line in fh if line.strip()]
    assert sorted(parsed, key=lambda d: d["ts"]) == [
        {"ts": int(_t(31).timestamp() * 1000), "hostname": "bücher.example", "total": 2, "unique": 1},
        {"ts": int(_t(45).timestamp() * 1000), "hostname": "b", "total": 4, "unique": 2},
    ]


def test_latest_json_documents(spark):
    top = spark.createDataFrame([(_t(0), {"a": 1}, None)], "ts timestamp, inbound map<string,long>, outbound map<string,long>")
    gen = spark.createDataFrame([(_t(0), 5, 2)], "ts timestamp, government_hosts long, country_codes long")
    docs = {r.kind: json.loads(r.json) for r in export.latest_json(top, gen).collect()}
    ms = int(_t(0).timestamp() * 1000)
    assert docs == {"topk": {"ts": ms, "inbound": {"a": 1}, "outbound": None},
                    "general": {"ts": ms, "governmentHosts": 5, "countryCodes": 2}}
    assert export.latest_json(top.limit(0), gen.limit(0)).count() == 0


def test_hourly_totals_keep_sums(spark, sf001):
    compact = stored_plans.compact_host_counts(spark, sf001)
    hourly = stored.hourly_host_totals(compact)
    a = compact.agg(F.sum("total"), F.sum("unique")).first()
    b = hourly.agg(F.sum("total"), F.sum("unique")).first()
    assert tuple(a) == tuple(b)


def test_compaction_replaces_whole_days(spark, sf001, scratch):
    from clickpulse.sources.results import read_day_partitioned

    deltas = spark.read.parquet(f"{sf001}/host_count_deltas.parquet")
    path = os.path.join(scratch, "compacted")
    stored_plans.write_compacted_counts(deltas, path)
    full = rows_of(read_day_partitioned(spark, path))
    days = sorted({r.day for r in deltas.select("day").distinct().collect()})
    # recompacting one day from its deltas alone replaces only that day
    stored_plans.write_compacted_counts(deltas.where(F.col("day") == days[0]), path)
    assert rows_of(read_day_partitioned(spark, path)) == full
    # a day rewritten from fewer deltas loses the missing rows, the other days stay
    partial = deltas.where((F.col("day") == days[0]) & (F.col("hostname") == "DIRECT"))
    stored_plans.write_compacted_counts(partial, path)
    after = read_day_partitioned(spark, path)
    assert after.where(F.col("day") == days[0]).select("hostname").distinct().collect() == [("DIRECT",)]
    assert rows_of(after.where(F.col("day") != days[0])) == rows_of(
        stored.compact_host_counts(deltas.where(F.col("day") != days[0])))


def test_backfill_rerun_replaces_days(spark, sf001, scratch):
    from clickpulse.operators import decode as decoding
    from clickpulse.operators import traffic
    from clickpulse.sources.results import read_day_partitioned, write_day_partitioned

    reqs = decoding.decode_lines(spark.read.parquet(f"{sf001}/click_lines.parquet"))
    counts = traffic.host_minute_counts(reqs)
    path = os.path.join(scratch, "backfill")
    write_day_partitioned(counts, path)
    once = rows_of(read_day_partitioned(spark, path))
    write_day_partitioned(counts, path)
    assert rows_of(read_day_partitioned(spark, path)) == once == rows_of(counts)


def test_command_line_runs_a_query(spark, sf0001, scratch):
    from clickpulse.__main__ import find_plan, main

    out = os.path.join(scratch, "out")
    main(["host_minute_counts", sf0001, out])
    assert spark.read.parquet(out).count() == find_plan("host_minute_counts")(spark, sf0001).count()
    with pytest.raises(SystemExit):
        find_plan("no_such_query")


def test_series_matrix_tells_host_names_apart(spark):
    # made-up names that differ in case only, or hold characters with a meaning in SQL
    names = ["A.example", "a.example", "", "b`.example"]
    s = spark.createDataFrame([(1, name, at + 1) for at, name in enumerate(names)] + [(2, "", 7)],
                              "ts int, hostname string, total long")
    matrix = {(r.ts, r.hostname): r.total for r in series.host_series_matrix(s, names).collect()}
    assert matrix == {(1, "A.example"): 1, (1, "a.example"): 2, (1, ""): 3, (1, "b`.example"): 4,
                      (2, "A.example"): 0, (2, "a.example"): 0, (2, ""): 7, (2, "b`.example"): 0}
    wide = series.host_series_matrix_wide(s, names)
    assert wide.columns == ["ts", *names]
    assert sorted(map(tuple, wide.collect())) == [(1, 1, 2, 3, 4), (2, 0, 0, 7, 0)]
