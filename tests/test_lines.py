"""Raw-line jobs: late arrivals, archive compaction, publishing."""

import gzip
import json
import os

from pyspark.sql import functions as F

from clickpulse.operators import decode, lateness
from clickpulse.plans import lines as line_plans
from clickpulse.sources import archive, stream


def test_late_counts_brute_force(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        lines = spark.read.parquet(f"{folder}/click_lines.parquet")
        reqs = decode.decode_lines(lines, extra=["arrived"])
        pdf = reqs.select("feed", F.unix_micros("arrived").alias("a"), F.unix_micros("ts").alias("t")).toPandas()
        per_instant = pdf.groupby("a")["t"].max().sort_index()
        before = per_instant.cummax().shift(1)
        pdf["wm"] = pdf["a"].map(before)
        pdf["late"] = (pdf["t"] < pdf["wm"] - 10_000_000).fillna(False)
        expected = {(f, len(g), int(g["late"].sum())) for f, g in pdf.groupby("feed")}
        got = {tuple(r) for r in lateness.late_request_counts(reqs).collect()}
        assert got == expected


def test_equal_arrivals_do_not_see_each_other(spark):
    rows = [("f", 0, 100_000_000, 500_000_000), ("f", 1, 100_000_000, 0), ("f", 2, 200_000_000, 0)]
    df = spark.createDataFrame(rows, "feed string, seq long, a long, t long").select(
        "feed", "seq", F.timestamp_micros("a").alias("arrived"), F.timestamp_micros("t").alias("ts"))
    assert [tuple(r) for r in lateness.late_request_counts(df).collect()] == [("f", 3, 1)]


def _write_archive(root):
    """Made-up archive files: a plain file, a gzipped file and a corrupt gzip file."""
    os.makedirs(os.path.join(root, "archive", "2011"), exist_ok=True)
    os.makedirs(os.path.join(root, "archive", "2012"), exist_ok=True)
    with open(os.path.join(root, "archive", "2011", "feed-0001.json"), "w", encoding="utf-8") as fh:
        fh.write('{"t": 1, "c": "US"}\n{"t":1}{"t":2}\nnull\n[1, 2]\n{"t":1}\n')
    with gzip.open(os.path.join(root, "archive", "2012", "feed-0002.json.gz"), "wt", encoding="utf-8") as fh:
        fh.write('{"b": 1, "a": {"x": [1, 2]}}\n{"c":1,"c":2}\n\'single\'\n')
    with open(os.path.join(root, "archive", "2012", "feed-0003.json.gz"), "wb") as fh:
        fh.write(b"\x1f\x8b\x08\x00" + b"this is not deflate data" * 4)


def test_archive_round_trip(spark, scratch):
    _write_archive(scratch)
    raw = archive.read_archive(spark, os.path.join(scratch, "archive"), root=scratch)
    lines = raw.withColumn("seq", F.monotonically_increasing_id())
    compacted = archive.compact_archive(lines)
    got = sorted(((r.year, json.loads(r.doc)) for r in compacted.collect()), key=repr)
    assert got == sorted([(2011, {"t": 1, "c": "US"}), (2011, [1, 2]), (2011, {"t": 1}),
                          (2012, {"b": 1, "a": {"x": [1, 2]}}), (2012, {"c": 2})], key=repr)
    counts = {r.year: (r.lines, r.kept) for r in archive.archive_year_counts(lines).collect()}
    assert counts[2011] == (5, 3) and counts[2012][1] == 2
    out = os.path.join(scratch, "compacted")
    archive.write_compacted_archive(compacted, out)
    back = spark.read.text(out)
    assert sorted(r.year for r in back.select("year").collect()) == [2011, 2011, 2011, 2012, 2012]
    assert all(json.loads(r.value) is not None for r in back.collect())


def test_compaction_counts_match(spark, odd_dir):
    years = {r.year: r.kept for r in line_plans.archive_year_counts(spark, odd_dir).collect()}
    kept = line_plans.compact_click_archive(spark, odd_dir).groupBy("year").count().collect()
    assert {r.year: r["count"] for r in kept} == years


def test_publish_round_trip(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/click_lines.parquet")
    path = os.path.join(scratch, "published")
    report = stream.publish_clicks(lines, path=path)
    published = stream.read_published(spark, path)
    kept = decode.keep_json_objects(lines).select("value")
    assert report == {"published": kept.count(), "failed": 0}
    assert published.exceptAll(kept).count() == 0 and kept.exceptAll(published).count() == 0


def test_publishing_goes_on_after_a_failed_share(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/click_lines.parquet")
    path = os.path.join(scratch, "published")
    whole = stream.publish_clicks(lines, path=os.path.join(scratch, "whole"))["published"]
    os.makedirs(os.path.join(path, "share=3"))  # in the way of this share
    report = stream.publish_clicks(lines, path=path)
    assert report["failed"] > 0 and report["published"] == stream.read_published(spark, path).count()
    assert report["failed"] + report["published"] == whole


def test_oversized_messages_fail_alone(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/click_lines.parquet")
    kept = decode.keep_json_objects(lines).select("feed", "seq", "value", F.octet_length("value").alias("n"))
    report = stream.publish_clicks(lines, path=f"{scratch}/published", max_bytes=1000)
    refused = kept.where("n > 1000")
    assert report["failed"] == refused.count() > 0 and report["published"] == kept.where("n <= 1000").count()
    assert report["refused"].exceptAll(refused.select("feed", "seq", "n")).isEmpty()


def test_replay_sends_every_pass_alike_and_in_time(spark, scratch):
    # Made-up lines: feeds out of order, a repeated line, one that is too long and one that is no JSON object.
    rows = [("b", 1, '{"n":1}'), ("a", 2, '{"n":2}'), ("a", 10, '{"n":2}'), ("a", 3, '{"n":"é"}'), ("c", 1, "[1]"),
            ("c", 2, '{"n":"' + "é" * 20 + '"}')]
    lines = spark.createDataFrame(rows, "feed string, seq bigint, value string").repartition(3)
    report = stream.replay_lines(lines, path=f"{scratch}/topic", passes=3, rate=4, max_bytes=30, wait=True)
    order = [("a", 2, True), ("a", 3, True), ("a", 10, True), ("b", 1, True), ("c", 2, False)]
    expected = [(at // 5 + 1, *order[at % 5][:2], at // 4, order[at % 5][2]) for at in range(15)]
    assert sorted(map(tuple, report.collect())) == sorted(expected)
    sent = spark.read.schema("value string").option("recursiveFileLookup", "true").json(f"{scratch}/topic")
    assert sorted(row.value for row in sent.collect()) == sorted([value for _, _, value in rows[:4]] * 3)


def test_rejected_lines_are_stored_beside_requests(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/click_lines.parquet")
    path = os.path.join(scratch, "decoded")
    decode.write_decoded(lines, path)
    expected = decode.quarantined_lines(lines).select("feed", "seq", "value")
    rejected = decode.read_rejected(spark, path)
    assert rejected.exceptAll(expected).isEmpty() and expected.exceptAll(rejected).isEmpty()
    assert decode.read_decoded(spark, path).count() + rejected.count() == lines.count()


def test_topic_subscription(spark):
    rows = [("stream/rawdata/0", 1, None, "a"), ("stream/rawdata2/0", 2, None, "b"),
            ("stream/RawData/1", 3, None, "c"), ("archive/2012/x.json.gz", 4, None, "d"),
            ("stream/other/3", 5, None, "e")]
    df = spark.createDataFrame(rows, stream.LINE_SCHEMA)
    assert sorted(r.seq for r in stream.subscribed(df, "rawdata").collect()) == [1]
    assert sorted(r.seq for r in stream.subscribed(df, "rawdata, other,").collect()) == [1, 5]
