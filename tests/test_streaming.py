"""Streaming jobs: stream equals batch, restarts and retried batches change nothing."""

import os
import time

import pytest

from pyspark.sql import functions as F

from clickpulse.operators import cardinality, decode, leaders, stored, traffic
from clickpulse.sources import stream
from clickpulse.sources.results import read_day_partitioned
from clickpulse.streaming import jobs

from tests.conftest import rows_of

FAR_FUTURE_T = 4102444800  # 2100-01-01, closes every earlier window


class Feed:
    """Click lines appended to a folder one file per chunk, replayed one file per trigger."""

    def __init__(self, spark, root):
        self.spark, self.path = spark, os.path.join(root, "feed")

    def append(self, df):
        df.select("feed", "seq", "arrived", "value").coalesce(1).write.mode("append").parquet(self.path)
        time.sleep(0.05)

    def stream(self):
        return self.spark.readStream.schema(stream.LINE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(self.path)


def _ordered_chunks(spark, folder, chunks=4):
    """The stored click lines in event-time order, split into chunks, plus one far-future line."""
    lines = spark.read.parquet(f"{folder}/click_lines.parquet")
    tagged = decode.with_request(lines).select("feed", "seq", "arrived", "value", F.col("request.ts").alias("ts"))
    lo, hi = tagged.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    part = F.least(F.floor((F.unix_micros("ts") - F.lit(lo)) * chunks / F.lit(hi - lo + 1)), F.lit(chunks - 1))
    tagged = tagged.withColumn("chunk", F.coalesce(part, F.lit(0)).cast("int"))
    out = [tagged.where(F.col("chunk") == i).drop("chunk", "ts") for i in range(chunks)]
    # made-up closing line, far in the future
    closer = spark.createDataFrame(
        [("stream/rawdata/9", 1, '{"t":%d,"r":"direct","u":"http://z.example/","nk":1,"c":"ZZ"}' % FAR_FUTURE_T)],
        "feed string, seq long, value string").withColumn("arrived", F.current_timestamp())
    return out + [closer], lines


def _before_closer(df, col="ts"):
    return df.where(F.unix_micros(col) < F.lit((FAR_FUTURE_T - 600) * 1_000_000))


def test_host_traffic_job_restart_equals_batch(spark, sf0001, scratch):
    chunks, lines = _ordered_chunks(spark, sf0001)
    feed = Feed(spark, scratch)
    table, checkpoint = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    quarantine = os.path.join(scratch, "quarantine")
    for i, chunk in enumerate(chunks):
        feed.append(chunk)
        if i in (1, len(chunks) - 1):  # stop after the second chunk, then resume from the checkpoint
            jobs.start_host_traffic_job(feed.stream(), table, checkpoint, quarantine,
                                        available_now=True).awaitTermination()
    streamed = stored.compact_host_counts(read_day_partitioned(spark, table))
    all_lines = chunks[0]
    for c in chunks[1:]:
        all_lines = all_lines.unionByName(c.select(*all_lines.columns))
    batch = traffic.host_minute_counts(decode.decode_lines(all_lines))
    assert rows_of(streamed) == rows_of(batch)
    quarantined = spark.read.parquet(quarantine).count()
    assert quarantined == decode.quarantined_lines(lines).count()


def test_retried_batch_replaces_its_counts(spark, sf0001, scratch):
    reqs = decode.decode_lines(spark.read.parquet(f"{sf0001}/click_lines.parquet"))
    table = os.path.join(scratch, "counts")
    jobs.write_host_count_deltas(reqs, table, "run0000000000000", 7)
    once = rows_of(stored.compact_host_counts(read_day_partitioned(spark, table)))
    jobs.write_host_count_deltas(reqs, table, "run0000000000000", 7)
    assert rows_of(stored.compact_host_counts(read_day_partitioned(spark, table))) == once
    jobs.write_host_count_deltas(reqs.limit(0), table, "run0000000000000", 8)
    assert rows_of(stored.compact_host_counts(read_day_partitioned(spark, table))) == once


def _service(spark, sf0001, scratch, rocksdb=False):
    chunks, _ = _ordered_chunks(spark, sf0001)
    feed = Feed(spark, scratch)
    paths = jobs.ServicePaths(os.path.join(scratch, "service"))
    if rocksdb:
        jobs.use_rocksdb_state(spark)
    for i, chunk in enumerate(chunks):
        feed.append(chunk)
        if i in (1, len(chunks) - 1):  # stop after the second chunk, then resume from the checkpoints
            jobs.run_service_until_drained(spark, feed.stream(), paths, files_per_trigger=1)
    all_lines = chunks[0]
    for c in chunks[1:]:
        all_lines = all_lines.unionByName(c.select(*all_lines.columns))
    return paths, decode.decode_lines(all_lines)


@pytest.mark.parametrize("rocksdb", [False, True])
def test_service_outputs_equal_batch(spark, sf0001, scratch, rocksdb):
    previous = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    try:
        paths, batch_requests = _service(spark, sf0001, scratch, rocksdb)
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", previous)
    staged = spark.read.schema(jobs.STAGED_SCHEMA).parquet(paths.staging).where("kind = 'request'")
    assert rows_of(staged.select("feed", "seq", "ts", "source_host", "dest_host", "known_user", "country")) == \
        rows_of(batch_requests)

    counts = stored.compact_host_counts(read_day_partitioned(spark, paths.host_counts))
    assert rows_of(counts) == rows_of(traffic.host_minute_counts(batch_requests))

    top = stored.topk_snapshot_history(read_day_partitioned(spark, paths.topk).drop("batch"))
    batch_top = stored.topk_snapshot_history(
        leaders.sliding_top_hosts(batch_requests).select("day", "ts", "window_end", "topkin", "topkout"))
    assert rows_of(_before_closer(top)) == rows_of(_before_closer(batch_top))

    gen = stored.general_stats_history(read_day_partitioned(spark, paths.gen_stats))
    batch_gen = stored.general_stats_history(
        cardinality.window_distinct_stats_exact(batch_requests).select("day", "ts", "window_end", "govurls", "countries"))
    got = {r[:3]: r[3:] for r in rows_of(_before_closer(gen))}
    want = {r[:3]: r[3:] for r in rows_of(_before_closer(batch_gen))}
    assert got.keys() == want.keys()
    assert all(abs(got[k][0] - want[k][0]) <= 0.05 * want[k][0] and abs(got[k][1] - want[k][1]) <= 0.05 * want[k][1]
               for k in want)


def _made_up_lines(spark, rows):
    """Click lines made up for the test: (seq, click second, referrer, destination)."""
    values = [("stream/rawdata/0", seq, f'{{"t":{t},"r":"{r}","u":"{u}","nk":0,"c":"US"}}')
              for seq, t, r, u in rows]
    return spark.createDataFrame(values, "feed string, seq long, value string").withColumn(
        "arrived", F.current_timestamp())


def test_row_behind_closed_windows(spark, scratch):
    """A row whose windows have all closed: host traffic counts it, the window jobs drop it."""
    base = 1_700_000_000
    feed = Feed(spark, scratch)
    paths = jobs.ServicePaths(os.path.join(scratch, "service"))
    # chained stateful steps drop input older than the previous batch's
    # watermark, so the first windows are emitted a batch before the late row
    batches = [
        [(1, base, "direct", "http://a.example/")],
        [(2, base + 1000, "direct", "http://b.example/")],  # moves the watermark far past the first windows
        [(3, base + 1001, "direct", "http://b.example/")],  # the first windows are emitted here
        [(4, base + 5, "http://late.example/", "http://late.example/")],  # behind every emitted window
        [(5, base + 5000, "direct", "http://z.example/")],  # closes the windows of the second row
    ]
    for rows in batches:
        feed.append(_made_up_lines(spark, rows))
    jobs.run_service_until_drained(spark, feed.stream(), paths, files_per_trigger=1)
    counts = stored.compact_host_counts(read_day_partitioned(spark, paths.host_counts))
    assert counts.where("hostname = 'late.example'").first().total == 2
    top = read_day_partitioned(spark, paths.topk).drop("batch")
    hosts = {h for r in top.collect() for m in (r.topkin, r.topkout) for h in (m or {})}
    assert "late.example" not in hosts and {"a.example", "b.example"} <= hosts
    gen = read_day_partitioned(spark, paths.gen_stats)
    late_windows = gen.where(F.col("ts") == F.timestamp_seconds(F.lit(base + 5)))
    assert late_windows.count() == 0
    assert gen.where(F.col("ts") == F.timestamp_seconds(F.lit(base))).count() > 0


def _two_batches(spark, scratch):
    """Two files of made-up lines, each with a request and a line that is none."""
    feed = Feed(spark, scratch)
    for seq in (1, 2):
        feed.append(spark.createDataFrame(
            [("f", seq, '{"t":1341432000,"r":"direct","u":"http://a.example/","nk":1,"c":"US"}'), ("f", -seq, "no click")],
            "feed string, seq long, value string").withColumn("arrived", F.current_timestamp()))
    return feed


def test_host_traffic_plans_the_decoding_once(spark, scratch, monkeypatch):
    feed, calls = _two_batches(spark, scratch), []
    monkeypatch.setattr(jobs, "with_request", lambda lines: calls.append(1) or decode.with_request(lines))
    table = os.path.join(scratch, "counts")
    jobs.start_host_traffic_job(feed.stream(), table, os.path.join(scratch, "ckpt"), available_now=True).awaitTermination()
    assert len(calls) == 1 and spark.read.parquet(table).agg(F.sum("total")).first()[0] == 4


def test_staging_writes_one_file_of_each_kind_though_many_tasks_decode(spark, scratch):
    feed = _two_batches(spark, scratch)
    paths = jobs.ServicePaths(os.path.join(scratch, "service"))
    jobs.start_staging(feed.stream().repartition(3), paths, available_now=True, files=1).awaitTermination()
    files = spark.read.schema(jobs.STAGED_SCHEMA).parquet(paths.staging).groupBy("kind", "_metadata.file_path").count()
    assert sorted(row["kind"] for row in files.collect()) == ["quarantine", "quarantine", "request", "request"]


def test_readers_of_the_staging_take_one_micro_batch_for_each_staged_one(spark, scratch):
    feed, batches = _two_batches(spark, scratch), []
    paths = jobs.ServicePaths(os.path.join(scratch, "service"))
    jobs.start_staging(feed.stream(), paths, available_now=True, files=1).awaitTermination()
    requests = jobs.staged_requests(spark, paths, files_per_trigger=1)
    requests.writeStream.option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).foreachBatch(
        lambda batch, _: batches.append(batch.count())).start().awaitTermination()
    assert batches == [1, 1]
