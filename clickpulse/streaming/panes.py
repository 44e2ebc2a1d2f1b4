"""Sliding windows over streams, from stored panes.

Hits are counted in panes as long as the slide. Spark keeps only the open panes
as state. A pane that the watermark has passed is stored, and the windows that
ended with it are summed from the stored panes they hold. A host thus costs one
row per pane in which it had hits, however many windows hold that pane.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.timebuckets import floor_micros
from clickpulse.operators.windows import SlidingWindows

DEFAULT_TRIGGER = "2 seconds"
_PANES = "pane bigint, direction string, hostname string, hits bigint, last_ts timestamp, slot bigint, batch bigint"


def run_id_for(checkpoint: str) -> str:
    """A stable 16-hex-digit run id per checkpoint: restarts keep it, a new checkpoint gets a new one."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def start_query(writer, checkpoint: str, trigger: str | None, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


def _stored_slots(events: DataFrame, path: str, slot: int, count: int = 3) -> list[int]:
    """The last slots up to ``slot`` that hold panes. Slots are twice a window long, so these reach back far enough."""
    spark = events.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [status.getPath().getName() for status in
             folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    slots = [int(name.removeprefix("slot=")) for name in names if name.startswith("slot=")]
    return sorted(at for at in slots if at <= slot)[-count:]


def window_hits(panes: DataFrame, first_end: int, last_end: int, spec: SlidingWindows) -> DataFrame:
    """Hits per (window_us, direction, hostname) of all windows that end from ``first_end`` to ``last_end``, in microseconds."""
    ends = F.sequence(F.greatest(F.col("pane") + F.lit(spec.slide_us), F.lit(first_end)),
                      F.least(F.col("pane") + F.lit(spec.length_us), F.lit(last_end)), F.lit(spec.slide_us))
    held = panes.where((F.col("pane") >= first_end - spec.length_us) & (F.col("pane") < last_end))
    return held.withColumn("end", F.explode(ends)).withColumn("window_us", F.col("end") - spec.length_us).groupBy(
        "window_us", "direction", "hostname").agg(F.sum("hits").alias("hits"), F.max("last_ts").alias("last_ts"))


def start_window_job(events: DataFrame, path: str, checkpoint: str, write: Callable[[DataFrame, str], None],
                     spec: SlidingWindows, watermark: str, trigger: str | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Count events (``ts``, ``direction``, ``hostname``) and hand each window's hits to ``write`` once, when it has closed.

    A window has closed when any pane from its end on has. Events of a direction
    of their own, such as the ticks of a clock, therefore close windows in which
    nothing else happens any more.

    Stored panes lie in ``path``. ``write`` also gets a name for the batch: a
    repeated batch has the same name and hits, and replaces its own panes.
    """
    if spec.length_us % spec.slide_us:
        raise ValueError("the window length must be a multiple of the slide")
    spark, run_id, slot_us = events.sparkSession, run_id_for(checkpoint), 2 * spec.length_us
    panes = events.withWatermark("ts", watermark).groupBy(
        F.window("ts", f"{spec.slide_us} microseconds").alias("pane"), "direction", "hostname").agg(
        F.count("*").alias("hits"), F.max("ts").alias("last_ts")).withColumn("pane", F.unix_micros("pane.start"))

    newest = None  # pane of the earlier batches; after a restart it is read from the stored ones

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal newest
        closed = batch.persist()
        try:
            low, high = closed.agg(F.min("pane"), F.max("pane")).first()
            if low is None:
                return
            closed.withColumns({"slot": floor_micros(F.col("pane"), slot_us), "batch": F.lit(batch_id).cast("bigint")}
                               ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "slot", "batch").parquet(path)
            slots = [f"{path}/slot={at}" for at in _stored_slots(events, path, low - low % slot_us)]
            before = spark.read.schema(_PANES).option("basePath", path).parquet(*slots).where(F.col("batch") < batch_id)
            if newest is None:
                newest = before.agg(F.max("pane")).first()[0]
            # Windows that ended after the newest pane of earlier batches are due, even if nothing came since.
            first_end = (low if newest is None else newest + spec.slide_us) + spec.slide_us
            known = before.select(closed.columns).unionByName(closed)
            write(window_hits(known, first_end, high + spec.slide_us, spec), f"{run_id}-{batch_id}")
            newest = high
        finally:
            closed.unpersist()

    return start_query(panes.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint, trigger, available_now)
