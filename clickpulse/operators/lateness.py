"""How many requests arrive behind the event-time watermark.

A stream's watermark at a line's arrival is the greatest event time among the
requests that arrived strictly earlier, from any feed; a request is late when
its event time lies more than ``delay`` before that watermark.

The running maximum over arrival order is computed as a parallel prefix scan
in three levels instead of one global sorted window (which would put every row
in a single task):

1. newest event time per distinct arrival instant (a map-side combined
   aggregate, so a burst of rows at one instant costs one row);
2. newest event time per arrival second, and the running maximum of the
   seconds within each arrival hour;
3. newest event time per arrival hour, and the running maximum over hours,
   which is the only window without a partition key and holds one row per hour.

Each instant's watermark combines the hours before its hour, the seconds before
its second within the hour and the instants before it within the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.timebuckets import HOUR, SECOND, floor_micros
from clickpulse.session import materialize

DEFAULT_DELAY_SECONDS = 10


def _exclusive_running_max(partition: list[str], order: str, value: str) -> F.Column:
    frame = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.max(value).over(frame)


def arrival_watermarks(instants: DataFrame) -> DataFrame:
    """(arrived_us, watermark_us) from (arrived_us, newest): the newest event time arrived strictly earlier."""
    instants = instants.withColumn("second", floor_micros("arrived_us", SECOND)).withColumn(
        "hour", floor_micros("arrived_us", HOUR)
    )
    seconds = instants.groupBy("hour", "second").agg(F.max("newest").alias("newest"))
    seconds = seconds.withColumn("before_second", _exclusive_running_max(["hour"], "second", "newest"))
    hours = seconds.groupBy("hour").agg(F.max("newest").alias("newest"))
    hours = hours.withColumn("before_hour", _exclusive_running_max([], "hour", "newest"))
    instants = instants.withColumn("before_instant", _exclusive_running_max(["second"], "arrived_us", "newest"))
    return (
        instants.join(seconds.select("second", "before_second"), "second")
        .join(hours.select("hour", "before_hour"), "hour")
        .select("arrived_us", F.greatest("before_hour", "before_second", "before_instant").alias("watermark_us"))
    )


def late_request_counts(requests: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                        feed_col: str = "feed", arrived_col: str = "arrived") -> DataFrame:
    """Per feed: requests, and requests whose event time is behind the watermark by more than the delay.

    Requests are first counted per (feed, arrival instant, event time), a
    map-side combined aggregate written once to the shared checkpoint folder
    and read by every later step, so the lines are decoded once rather than
    once per step.
    """
    counted = materialize(
        requests.select(
            F.col(feed_col).alias("feed"),
            F.unix_micros(arrived_col).alias("arrived_us"),
            F.unix_micros("ts").alias("ts_us"),
        )
        .groupBy("feed", "arrived_us", "ts_us")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    instants = counted.groupBy("arrived_us").agg(F.max("ts_us").alias("newest"))
    marks = arrival_watermarks(instants)
    late = F.col("ts_us") < F.col("watermark_us") - F.lit(delay_seconds * SECOND)
    return (
        counted.join(marks, "arrived_us", "left")
        .groupBy("feed")
        .agg(F.sum("n").cast("bigint").alias("requests"),
             F.sum(F.when(F.coalesce(late, F.lit(False)), F.col("n")).otherwise(0)).cast("bigint").alias("late"))
        .withColumnRenamed("feed", feed_col)
    )
