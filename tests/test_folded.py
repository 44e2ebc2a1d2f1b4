"""Stored tables that are fed in increments: folds, copies, stops, and distinct-count summaries."""

import datetime

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import cardinality, decode, stored
from clickpulse.sources.tables import read_table
from clickpulse.streaming import jobs
from tests.conftest import rows_of

SCHEMA = "run_id string, batch_id bigint, day timestamp, minute timestamp, hostname string, total bigint, unique bigint"


def _increments(spark, rows):
    """Made-up increments from (run, batch, hour from midnight, host, total, unique)."""
    start = datetime.datetime(2012, 7, 4, tzinfo=datetime.timezone.utc)
    made = []
    for run, batch, hour, host, total, unique in rows:
        minute = start + datetime.timedelta(hours=hour)
        made.append((run, batch, minute.replace(hour=0), minute, host, total, unique))
    return spark.createDataFrame(made, SCHEMA)


FIRST = [("a", 1, 1, "x", 5, 1), ("a", 1, 30, "x", 2, 0), ("a", 1, 1, "", 1, 1), ("a", 1, 1, "x", 5, 1)]
SECOND = [("a", 2, 1, "x", 5, 1), ("b", 1, 1, "X", 3, 0), ("a", 1, 30, "x", 2, 0)]
TOTALS = ["day", "minute", "hostname", "total", "unique"]


def _expected(spark, rows):
    return rows_of(stored.compact_host_counts(_increments(spark, rows)).select(*TOTALS))


def test_copies_count_once_even_after_a_fold(spark, scratch):
    table = stored.host_totals_table(spark, scratch)
    table.add(_increments(spark, FIRST))
    assert rows_of(table.read()) == _expected(spark, FIRST)
    table.fold()
    assert table.waiting() == [] and rows_of(table.read()) == _expected(spark, FIRST)
    table.add(_increments(spark, SECOND))
    assert rows_of(table.read()) == _expected(spark, FIRST + SECOND)
    table.fold()
    table.add(_increments(spark, FIRST + SECOND))
    table.fold()
    again = stored.host_totals_table(spark, scratch)
    again.fold()
    assert again.waiting() == [] and rows_of(again.read()) == _expected(spark, FIRST + SECOND)


@pytest.mark.parametrize("stop", range(5))
def test_a_stopped_fold_changes_nothing_and_runs_again(spark, scratch, monkeypatch, stop):
    table = stored.host_totals_table(spark, scratch)
    table.add(_increments(spark, FIRST))
    table.fold()
    table.add(_increments(spark, SECOND))
    steps = 0

    def stopping(step, after):
        def run(*args, **options):
            nonlocal steps
            steps += 1
            if steps > stop:
                if after:
                    step(*args, **options)
                raise InterruptedError
            return step(*args, **options)
        return run

    # Stops before the rows, the batches, the version and the removal, and right after the removal.
    monkeypatch.setattr(table, "_write", stopping(table._write, False))
    monkeypatch.setattr(table, "_remove", stopping(table._remove, stop == 4))
    if stop == 4:
        steps = 1
    with pytest.raises(InterruptedError):
        table.fold()
    after = stored.host_totals_table(spark, scratch)
    assert rows_of(after.read()) == _expected(spark, FIRST + SECOND)
    after.fold()
    assert after.waiting() == [] and rows_of(after.read()) == _expected(spark, FIRST + SECOND)


def test_untouched_days_keep_their_files(spark, scratch):
    table = stored.host_totals_table(spark, scratch)
    table.add(_increments(spark, FIRST))
    table.fold()
    before = set(table.read().inputFiles())
    table.add(_increments(spark, [("c", 1, 2, "y", 1, 1)]))
    table.fold()
    after = set(table.read().inputFiles())
    assert {name for name in before if "2012-07-05" in name} <= after
    assert not {name for name in before if "2012-07-04" in name} & after


def test_stored_summaries_answer_hours_and_days(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "click_lines")
    table = cardinality.distinct_summaries_table(spark, scratch)
    for part in (0, 1, 1, 2):
        some = lines.where(F.pmod(F.xxhash64("value", "seq"), F.lit(3)) == part)
        table.add(cardinality.minute_summaries(decode.decode_lines(some)))
        table.fold()
    assert table.read().count() == table.read().select("minute").distinct().count()
    got = {(row.grain, row.start): row[2:] for row in cardinality.period_distinct_stats(table.read()).collect()}
    requests = decode.decode_lines(lines)
    for grain in ("hour", "day"):
        exact = requests.groupBy(F.date_trunc(grain, "ts").alias("start")).agg(
            *[F.count_distinct(name) for name in ("source_host", "dest_host", "country")]).collect()
        assert {start for kind, start in got if kind == grain} == {row.start for row in exact}
        for row in exact:
            assert all(abs(a - b) <= 0.05 * b for a, b in zip(got[grain, row.start], row[1:]))


def test_streamed_totals_are_folded(spark, sf0001, scratch):
    requests = decode.decode_lines(read_table(spark, sf0001, "click_lines")).drop("feed", "seq")
    for part in range(3):
        requests.where(F.pmod(F.xxhash64("ts", "dest_host"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(
            f"{scratch}/requests")
    table = stored.host_totals_table(spark, f"{scratch}/totals")
    stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/requests")
    jobs.start_host_totals_job(stream, table, f"{scratch}/checkpoint", fold_every=2, available_now=True).awaitTermination()
    assert len(table.waiting()) == 1
    from clickpulse.operators.traffic import host_minute_counts
    assert rows_of(table.read()) == rows_of(host_minute_counts(requests).select(*TOTALS))
