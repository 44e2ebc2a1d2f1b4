"""Snapshots that close by the clock: none is missing, repeated or late, whatever the batches and stops."""

import datetime

from pyspark.sql import functions as F

from clickpulse.streaming.live import start_live_snapshots
from tests.conftest import rows_of

START = 1_700_000_000 - 1_700_000_000 % 4
REQUEST = "ts timestamp, source_host string, dest_host string, known_user int, country string"


def _at(second):
    return datetime.datetime.fromtimestamp(START + second, datetime.timezone.utc)


def _expected(requests, last_end):
    """(window end, newest request, requests, in, out, hosts, countries) per due window that holds a request."""
    found = []
    for end in range(4, last_end + 1, 4):
        held = [r for r in requests if end - 300 <= r[0] < end]
        if held:
            sides = []
            for side in (1, 2):
                hits = {host: sum(r[side] == host for r in held) for host in {r[side] for r in held}}
                top = sorted(hits, key=lambda host: (-hits[host], host))[:10]
                sides.append(tuple(sorted((host, hits[host]) for host in top if hits[host] * 100 >= len(held))))
            found.append(((START + end) * 1_000_000, (START + max(r[0] for r in held)) * 1_000_000, len(held), *sides,
                          len({r[2] for r in held}), len({r[3] for r in held})))
    return found


def test_snapshots_keep_coming_in_pauses_and_after_the_last_request(spark, scratch):
    # Made-up requests: a burst, a pause longer than a window, one straggler, then silence.
    requests = [(at % 40, f"r{at % 13}", f"d{at % 12}", "" if at % 5 else "US") for at in range(200)]
    requests += [(900, "r1", "d1", "US")]
    batches = [([r for r in requests if r[0] < 20], 20), ([r for r in requests if 20 <= r[0] < 40], 130),
               ([], 131), ([], 600), ([r for r in requests if r[0] == 900], 901), ([], 1400)]
    ticked, seen = 0, []
    for part, (rows, until) in enumerate(batches):
        spark.createDataFrame([(_at(t), a, b, 1, c) for t, a, b, c in rows], REQUEST).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/requests")
        spark.range(START + ticked, START + until + 1, 1, 1).select(F.timestamp_seconds("id").alias("ts")).write.mode(
            "append").parquet(f"{scratch}/ticks")
        ticked = until
        streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/{name}")
                   for schema, name in ((REQUEST, "requests"), ("ts timestamp", "ticks"))]
        start_live_snapshots(*streams, f"{scratch}/live", available_now=True).awaitTermination()
        got = rows_of(spark.read.parquet(f"{scratch}/live/snapshots").select(
            "window_end", "ts", "requests", "topkin", "topkout", "govurls", "countries"))
        seen.append(len(got))
        # A pane, the delay of four seconds and the slide pass before a snapshot is certain.
        assert got[:len(_expected(requests, until - 12))] == _expected(requests, until - 12)
    assert got == _expected(requests, 1400 - 8)
    assert seen[2] <= seen[3] and seen[1] < seen[3]
