"""Dashboard snapshots that close by the clock, so that figures keep coming, and fall, while traffic pauses.

A stream of clock ticks runs beside the requests. It moves the watermark on
when no request does, so windows close although nothing arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.leaders import leaders_from_window_hits
from clickpulse.operators.windows import DEFAULT_WINDOWS, SlidingWindows
from clickpulse.sources.results import write_day_partitioned
from clickpulse.streaming.panes import start_window_job


def clock(spark: SparkSession) -> DataFrame:
    """A tick (column ``ts``) every second. After a stop it makes up for the ticks that were missed."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("ts"))


def snapshots_from_window_hits(hits: DataFrame, spec: SlidingWindows = DEFAULT_WINDOWS) -> DataFrame:
    """One row per window that holds a request: its leaders, and exact counts of requests, hosts and countries."""
    out = F.col("direction") == "out"
    counts = {"requests": F.sum(F.when(out, F.col("hits"))), "govurls": F.count_if(out),
              "countries": F.count_if(F.col("direction") == "country")}
    return leaders_from_window_hits(hits, spec, counts=counts).select(
        "day", "window_end", "ts", "requests", "topkin", "topkout", "govurls", "countries")


def start_live_snapshots(requests: DataFrame, ticks: DataFrame, root: str, spec: SlidingWindows = DEFAULT_WINDOWS,
                         watermark: str = "4 seconds", trigger: str | None = None,
                         available_now: bool = False) -> StreamingQuery:
    """Write a snapshot to ``root``/snapshots for every window that holds a request, once the clock has passed its end.

    ``requests`` carry their arrival as ``ts``, and ``ticks`` the instants of a
    clock (``clock`` for live streams). What comes later than ``watermark``
    behind the newest of both is left out. A restart resumes from the
    checkpoint below ``root``; a repeated batch replaces its own snapshots.
    """
    sides = F.array(*[F.struct(F.lit(side).alias("direction"), F.col(name).alias("hostname"))
                      for side, name in (("in", "source_host"), ("out", "dest_host"), ("country", "country"))])
    events = requests.select("ts", F.inline(sides)).unionByName(
        ticks.select("ts", F.lit("clock").alias("direction"), F.lit(None).cast("string").alias("hostname")))

    def write(hits: DataFrame, batch: str) -> None:
        found = snapshots_from_window_hits(hits.where(F.col("direction") != "clock"), spec)
        write_day_partitioned(found.withColumn("batch", F.lit(batch)), f"{root}/snapshots", extra_partitions=("batch",))

    return start_window_job(events, f"{root}/panes", f"{root}/checkpoint", write, spec, watermark, trigger, available_now)
