"""Decoding raw lines and typed records, and the exact traffic counts."""

import pandas as pd
from pyspark.sql import functions as F

from clickpulse.operators import decode, traffic
from clickpulse.plans import lines as line_plans
from clickpulse.plans import requests as request_plans

# A hand-checked stream straddling UTC midnight at 1704153600 (made up for the test).
HAND_LINES = [
    '{"t":1704153590,"r":"direct","u":"http://www.a.gov/1","nk":0,"c":"US"}',
    '{"t":1704153595,"r":"http://a.gov/","u":"http://a.gov/2","nk":1,"c":"US"}',
    '{"t":1704153600,"r":"no-scheme","u":"https://b.gov/ x","nk":2,"c":""}',
    '{"t":1704153601,"r":"direct","u":"http://b.gov/","nk":0}',
    '{"t":1704153602,"r":"direct","u":"http://b.gov/","nk":0,"c":null}',
    '{"ping":1}',
    '{"t":1704153603,',
]


def _hand_lines(spark):
    rows = [("stream/rawdata/0", i, v) for i, v in enumerate(HAND_LINES)]
    return spark.createDataFrame(rows, "feed string, seq long, value string")


def test_hand_stream_decodes(spark):
    lines = _hand_lines(spark)
    assert decode.keep_json_objects(lines).count() == 6
    reqs = decode.decode_lines(lines)
    assert sorted(r.seq for r in reqs.collect()) == [0, 1, 2]
    assert sorted(r.seq for r in decode.quarantined_lines(lines).collect()) == [3, 4, 5, 6]


def test_hand_stream_minute_counts(spark):
    counts = traffic.host_minute_counts(decode.decode_lines(_hand_lines(spark)))
    got = sorted((r.day.timestamp() if r.day.tzinfo else r.day.replace(tzinfo=__import__("datetime").timezone.utc).timestamp(),
                  r.hostname, r.total, r.unique) for r in counts.select("day", "hostname", "total", "unique").collect())
    assert [(int(d), h, t, u) for d, h, t, u in got] == [
        (1704067200, "DIRECT", 1, 1), (1704067200, "a.gov", 3, 1),
        (1704153600, "INVALID", 1, 1), (1704153600, "b.gov", 1, 1),
    ]


def test_decode_field_types(spark):
    # made-up lines, each breaking one typing rule
    bad = [
        '{"t":"1704153590","r":"direct","u":"http://a.gov/","nk":0,"c":"US"}',
        '{"t":1704153590,"r":"direct","u":"http://a.gov/","nk":"0","c":"US"}',
        '{"t":1704153590,"r":"direct","u":"http://a.gov/","nk":0,"c":5}',
        '{"t":1704153590.5,"r":"direct","u":"http://a.gov/","nk":0,"c":"US"}',
        '{"t":1704153590,"r":"direct","u":"http://a.gov/","nk":3000000000,"c":"US"}',
        '{"t":1704153590,"r":null,"u":"http://a.gov/","nk":0,"c":"US"}',
        '[{"t":1704153590,"r":"direct","u":"http://a.gov/","nk":0,"c":"US"}]',
        '{"t":1704153590,"r":"direct","u":"http://a.gov/","nk":0,"c":"US"} trailing',
        None,
    ]
    good = ['{"t":0,"r":"direct","u":"http://a.gov/","nk":-1,"c":" us","extra":[1,2]}']
    rows = [("f", i, v) for i, v in enumerate(bad + good)]
    reqs = decode.decode_lines(spark.createDataFrame(rows, "feed string, seq long, value string")).collect()
    assert [r.seq for r in reqs] == [len(bad)]
    assert (reqs[0].known_user, reqs[0].country, reqs[0].source_host) == (-1, " us", "DIRECT")


def test_decode_and_quarantine_partition_every_line(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        decoded = line_plans.decode_requests(spark, folder).select("feed", "seq")
        quarantined = line_plans.quarantined_lines(spark, folder).select("feed", "seq")
        lines = spark.read.parquet(f"{folder}/click_lines.parquet")
        assert decoded.count() + quarantined.count() == lines.count()
        assert decoded.unionByName(quarantined).distinct().count() == lines.select("feed", "seq").distinct().count()


def test_feed_counts_laws(spark, odd_dir):
    counts = line_plans.feed_decode_counts(spark, odd_dir).collect()
    assert all(r.requests <= r.json_objects <= r.lines for r in counts)
    lines = spark.read.parquet(f"{odd_dir}/click_lines.parquet").count()
    assert sum(r.lines for r in counts) == lines


def _requests_pdf(spark, folder):
    reqs = request_plans.requests(spark, folder)
    pdf = reqs.select(F.unix_micros("ts").alias("us"), "source_host", "dest_host", "known_user", "country").toPandas()
    return reqs, pdf


def test_decode_redirects_keeps_repeats(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/redirects.parquet")
    complete = raw.where("t is not null and r is not null and u is not null and nk is not null and c is not null")
    assert request_plans.requests(spark, odd_dir).count() == complete.count()


def test_host_minute_counts_brute_force(spark, odd_dir):
    reqs, pdf = _requests_pdf(spark, odd_dir)
    fv = (pdf["known_user"] != 1).astype(int)
    minute = pdf["us"] - pdf["us"] % 60_000_000
    hits = pd.concat([
        pd.DataFrame({"minute": minute, "hostname": pdf["source_host"], "fv": fv}),
        pd.DataFrame({"minute": minute, "hostname": pdf["dest_host"], "fv": fv}),
    ])
    expected = sorted(
        (int(m), h, int(g["fv"].count()), int(g["fv"].sum())) for (m, h), g in hits.groupby(["minute", "hostname"])
    )
    got = traffic.host_minute_counts(reqs).select(F.unix_micros("minute"), "hostname", "total", "unique").collect()
    assert sorted(tuple(r) for r in got) == expected
    assert sum(e[2] for e in expected) == 2 * len(pdf)
    assert all(e[3] <= e[2] for e in expected)


def test_flows_and_countries_brute_force(spark, odd_dir):
    reqs, pdf = _requests_pdf(spark, odd_dir)
    pdf["day"] = pdf["us"] - pdf["us"] % 86_400_000_000
    pdf["fv"] = (pdf["known_user"] != 1).astype(int)
    flows = sorted((int(d), s, t, len(g), int(g["fv"].sum()))
                   for (d, s, t), g in pdf.groupby(["day", "source_host", "dest_host"]))
    got = traffic.host_flows(reqs).select(F.unix_micros("day"), "source_host", "dest_host", "requests", "first_visits")
    assert sorted(tuple(r) for r in got.collect()) == flows
    countries = sorted((int(d), c, len(g), int(g["fv"].sum())) for (d, c), g in pdf.groupby(["day", "country"]))
    got = traffic.country_daily_requests(reqs).select(F.unix_micros("day"), "country", "requests", "first_visits")
    assert sorted(tuple(r) for r in got.collect()) == countries


def test_daily_totals_equal_summed_minutes(spark, sf001):
    reqs = request_plans.requests(spark, sf001)
    minutes = traffic.host_minute_counts(reqs).groupBy("day", "hostname").agg(
        F.sum("total").alias("total"), F.sum("unique").alias("unique"))
    daily = traffic.daily_host_totals(reqs)
    assert minutes.exceptAll(daily.select("day", "hostname", "total", "unique")).count() == 0
    assert daily.count() == minutes.count()
    shares = traffic.first_visit_share(daily).collect()
    assert all(abs(r.share - r.unique / r.total) < 1e-12 for r in shares)


def test_hourly_frequencies_equal_direct_count(spark, sf001):
    reqs = request_plans.requests(spark, sf001)
    direct = (traffic.explode_hosts(reqs).withColumn("hour", F.timestamp_micros(
        F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(3_600_000_000))))
        .groupBy("hour", "direction", "hostname").count())
    merged = traffic.hourly_host_frequencies(reqs)
    assert merged.exceptAll(direct.withColumnRenamed("count", "hits")).count() == 0
    assert merged.count() == direct.count()


def test_union_keeps_duplicates(spark, sf0001):
    union = line_plans.union_click_sources(spark, sf0001)
    a = request_plans.requests(spark, sf0001).count()
    b = line_plans.decode_requests(spark, sf0001).count()
    assert union.count() == a + b
    assert union.where("origin = 'redirects'").count() == a


def test_request_stamps(spark):
    rows = [("f", 0, HAND_LINES[0])]
    lines = spark.createDataFrame(rows, "feed string, seq long, value string").withColumn(
        "arrived", F.timestamp_micros(F.lit(5_000_000)))

    def stamped(**kw):
        return decode.decode_lines(lines, **kw).select(F.unix_micros("ts")).first()[0]

    assert stamped() == 1704153590 * 1_000_000
    assert stamped(stamp="arrival") == 5_000_000
    assert stamped(stamp="ingest") > 1704153590 * 1_000_000
