"""Host normalisation, time buckets and JSON line checks, row by row."""


import pytest
from pyspark.sql import functions as F

from clickpulse.functions import floor_time, is_json_object, is_single_json_value, normalize_host
from clickpulse.functions.timebuckets import DAY, HOUR, MINUTE, SECOND

# URLs made up for the test, covering each host rule and malformed forms
HOST_CASES = [
    ("direct", "DIRECT"),
    ("someHost.com///?", "INVALID"),
    ("https://google.com/chrome", "google.com"),
    ("http://www.google.com/chrome", "google.com"),
    ("http://ww.google.com/chrome", "ww.google.com"),
    ("Direct", "INVALID"),
    ("DIRECT", "INVALID"),
    ("", "INVALID"),
    (" http://a.gov", "INVALID"),
    ("www.a.gov/x", "INVALID"),
    ("mailto:a@b.gov", "INVALID"),
    ("http://a.gov/%zz", "INVALID"),
    ("http://a.gov/?q={x}", "INVALID"),
    ("http://a.gov/#a#b", "INVALID"),
    ("http://a_b.gov/", "INVALID"),
    ("http://bücher.gov/", "INVALID"),
    ("http://a.gov/x|", "INVALID"),
    ("http://u:p@www.a.gov:8080/x", "a.gov"),
    ("//www.a.gov/x", "a.gov"),
    ("http://a.gov/é", "a.gov"),
    ("http://WWW.NASA.gov/", "WWW.NASA.gov"),
    ("http://www.www.a.gov", "www.a.gov"),
    ("http://[::1]/", "[::1]"),
    ("android-app://com.google.android.gm", "com.google.android.gm"),
    ("http://www./", ""),
    ("http://a.gov/ trailing text {with} junk", "a.gov"),
    ("https://b.gov/ x", "b.gov"),
]


def test_normalize_host_cases(spark):
    df = spark.createDataFrame(HOST_CASES + [(None, None)], "url string, expected string")
    got = df.select("url", "expected", normalize_host("url").alias("host")).collect()
    mismatches = [(r.url, r.expected, r.host) for r in got if r.host != r.expected]
    assert mismatches == []


def test_normalize_host_long_query_string(spark):
    url = "http://a.example/search?q=" + "x" * 5000
    assert spark.createDataFrame([(url,)], "url string").select(normalize_host("url")).first()[0] == "a.example"


def _floor_row(spark, micros):
    df = spark.createDataFrame([(micros,)], "us long").select(F.timestamp_micros("us").alias("ts"))
    out = df.select(*[F.unix_millis(floor_time("ts", step)).alias(str(step)) for step in (SECOND, MINUTE, HOUR, DAY)])
    return list(out.first())


def test_time_buckets_known_instant(spark):
    assert _floor_row(spark, 1454210082106 * 1000) == [1454210082000, 1454210040000, 1454209200000, 1454198400000]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_time_buckets_ignore_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert _floor_row(spark, 1454210082106 * 1000) == [
            1454210082000, 1454210040000, 1454209200000, 1454198400000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_time_buckets_floor_before_epoch(spark):
    # one and a half seconds before the epoch floors to two seconds before it
    assert _floor_row(spark, -1_500_000) == [-2000, -60000, -3600000, -86400000]


# raw lines made up for the test, including deliberately broken JSON
JSON_CASES = [
    ('{"t":1}', True, True),
    (' \t{"t":1}\r\n ', True, True),
    ('{"t":1,"t":2}', True, True),
    ('{"t":1} junk', False, False),
    ('{"t":1}{"t":2}', False, False),
    ('{"t":1}]', False, False),
    ('{"t":1}}', False, False),
    ('{"t":1},{"a":2}', False, False),
    ('{"t":1}]}', False, False),
    ('﻿{"t":1}', False, False),
    ("{'t':1}", False, False),
    ('{"t":1', False, False),
    ('[1,2]', False, True),
    ('"text"', False, True),
    ('42', False, True),
    ('true', False, True),
    ('null', False, False),
    ('', False, False),
    ('   ', False, False),
    ('{"a":NaN}', False, False),
    ('{"a":"line\nbreak"}', False, False),
    ('{"a":\n1}', True, True),
    (None, False, False),
]


def test_json_line_checks(spark):
    df = spark.createDataFrame(JSON_CASES, "value string, is_object boolean, is_value boolean")
    got = df.select("value", "is_object", "is_value",
                    is_json_object("value").alias("obj"), is_single_json_value("value").alias("val")).collect()
    wrong = [(r.value, r.obj, r.val) for r in got if (r.obj, r.val) != (r.is_object, r.is_value)]
    assert wrong == []


def test_json_checks_against_python_parser(spark, sf001, odd_dir):
    """Every raw line of the stored feeds: the Spark check agrees with Python's strict parser."""
    import json

    def python_is_object(text):
        if text is None:
            return False
        try:
            value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except (ValueError, RecursionError):
            return False
        return isinstance(value, dict)

    for folder in (sf001, odd_dir):
        lines = spark.read.parquet(f"{folder}/click_lines.parquet")
        got = lines.select("value", is_json_object("value").alias("obj")).collect()
        wrong = [r.value for r in got if r.obj != python_is_object(r.value)]
        assert wrong == []
