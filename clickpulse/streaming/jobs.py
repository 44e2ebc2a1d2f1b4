"""The streaming jobs and the service that runs them from one decoding.

* host traffic: per micro-batch host counts, written as deltas into
  (date, run, batch) partitions. A retried batch overwrites its own partitions,
  so it never adds twice, and no request is dropped for being late. Totals are
  the sums of the deltas (see ``operators.stored.compact_host_counts``).
* top hosts and general stats: event-time sliding windows with a watermark.
  Requests are counted (or sketched) per four-second pane, panes are merged
  into five-minute windows, and a window is written once, when the watermark
  passes its end. Rows later than the
  watermark may miss windows that have already closed.
* the service stages decoded requests once (and sets aside non-request lines)
  in an exactly-once Parquet table; the three jobs stream from that staging, so
  they see the same requests.

Every query has its own checkpoint on shared storage and resumes from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.timebuckets import DAY, SECOND, floor_time
from clickpulse.operators.cardinality import hll_count, hll_merge, hll_sketch
from clickpulse.operators.decode import REQUEST_COLUMNS, with_request
from clickpulse.operators.leaders import leaders_from_window_hits
from clickpulse.operators.traffic import host_minute_counts
from clickpulse.operators.windows import DEFAULT_WINDOWS, SlidingWindows
from clickpulse.sources.folded import FoldedTable
from clickpulse.sources.results import PARTITION, utc_date, write_day_partitioned
from clickpulse.streaming.panes import run_id_for, start_query, start_window_job

DEFAULT_WATERMARK = "10 seconds"

STAGED_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("source_host", T.StringType()),
    T.StructField("dest_host", T.StringType()),
    T.StructField("known_user", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("kind", T.StringType()),
])


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to shared storage).

    The window jobs keep one state row per (window, side, host); RocksDB holds
    large state off the JVM heap. Call before starting queries on new
    checkpoints: a checkpoint keeps the provider it was created with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _duration(micros: int) -> str:
    return f"{micros // SECOND} seconds" if micros % SECOND == 0 else f"{micros} microseconds"


# ---------------------------------------------------------------- host traffic

def write_host_count_deltas(requests: DataFrame, table_path: str, run_id: str, batch_id: int) -> None:
    """One batch's per-minute host counts, replacing that batch's own partitions."""
    deltas = host_minute_counts(requests).withColumn("run_id", F.lit(run_id)).withColumn(
        "batch_id", F.lit(batch_id).cast("bigint")
    )
    write_day_partitioned(deltas, table_path, extra_partitions=("run_id", "batch_id"))


def write_quarantine(lines: DataFrame, path: str, run_id: str, batch_id: int) -> None:
    """Non-request lines of one batch, replacing that batch's own partition."""
    (lines.select("feed", "seq", "arrived", "value")
     .withColumn("run_id", F.lit(run_id)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id", "batch_id").parquet(path))


def start_host_traffic_job(lines: DataFrame, table_path: str, checkpoint: str,
                           quarantine_path: str | None = None, trigger: str | None = None,
                           available_now: bool = False) -> StreamingQuery:
    """Decode a click-line stream and write per-batch host count deltas.

    The decoding is part of the stream's plan, which is built once; building it anew takes longer than a small batch.
    """
    run_id = run_id_for(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.persist()
        try:
            requests = tagged.where(F.col("request").isNotNull()).select("request.*")
            write_host_count_deltas(requests, table_path, run_id, batch_id)
            if quarantine_path:
                write_quarantine(tagged.where(F.col("request").isNull()), quarantine_path, run_id, batch_id)
        finally:
            tagged.unpersist()

    return start_query(with_request(lines).writeStream.foreachBatch(write_batch), checkpoint, trigger, available_now)


def start_staged_host_traffic(requests: DataFrame, table_path: str, checkpoint: str,
                              trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Host count deltas from an already decoded request stream."""
    run_id = run_id_for(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_host_count_deltas(batch, table_path, run_id, batch_id)

    return start_query(requests.writeStream.foreachBatch(write_batch), checkpoint, trigger, available_now)


def start_host_totals_job(requests: DataFrame, table: FoldedTable, checkpoint: str, fold_every: int = 100,
                          trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Per-minute host counts of a request stream, kept as one stored row per host and minute.

    Each micro-batch adds its counts to ``table`` (see ``operators.stored.host_totals_table``),
    and every ``fold_every`` batches they are folded into its rows. A repeated batch adds nothing.
    """
    run_id = run_id_for(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = host_minute_counts(batch).withColumns(
            {"run_id": F.lit(run_id), "batch_id": F.lit(batch_id).cast("bigint")})
        table.add(counts, f"{run_id}-{batch_id}")
        if batch_id % fold_every == fold_every - 1:
            table.fold()

    return start_query(requests.writeStream.foreachBatch(write_batch), checkpoint, trigger, available_now)


# ---------------------------------------------------------------- sliding windows

def _pane_window(spec: SlidingWindows):
    return F.window("ts", _duration(spec.pane_us))


def _sliding_window(spec: SlidingWindows, pane_col: str = "pane"):
    return F.window(F.window_time(pane_col), _duration(spec.length_us), _duration(spec.slide_us))


def start_top_hosts_job(requests: DataFrame, table_path: str, checkpoint: str,
                        spec: SlidingWindows = DEFAULT_WINDOWS, watermark: str = DEFAULT_WATERMARK,
                        trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append one top-hosts snapshot per closed window to a day-partitioned table.

    Windows are summed from stored panes, which lie beside the table. A retried
    batch replaces its own partition.
    """
    def write(hits: DataFrame, batch: str) -> None:
        hosts = hits.where(F.col("direction") != "clock")
        top = leaders_from_window_hits(hosts, spec).select("day", "ts", "window_end", "topkin", "topkout")
        write_day_partitioned(top.withColumn("batch", F.lit(batch)), table_path, extra_partitions=("batch",))

    # Every request also tells how far the watermark will have come, so windows close in a pause of the event time.
    passed = F.col("ts") - F.expr(f"interval {watermark}") - F.expr(f"interval {_duration(spec.slide_us)}")
    events = [(F.col("ts"), "in", F.col("source_host")), (F.col("ts"), "out", F.col("dest_host")),
              (passed, "clock", F.lit(None).cast("string"))]
    hosts = requests.select(F.inline(F.array(*[
        F.struct(ts.alias("ts"), F.lit(side).alias("direction"), host.alias("hostname")) for ts, side, host in events])))
    return start_window_job(hosts, f"{table_path.rstrip('/')}_panes", checkpoint, write, spec, watermark, trigger,
                            available_now)


def general_stats_stream(requests: DataFrame, spec: SlidingWindows = DEFAULT_WINDOWS,
                         watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Streaming general-stats snapshots: HLL sketches per pane, merged per closed window."""
    panes = requests.withWatermark("ts", watermark).groupBy(_pane_window(spec).alias("pane")).agg(
        hll_sketch("dest_host").alias("hosts"), hll_sketch("country").alias("countries"),
        F.max("ts").alias("last_ts"),
    )
    windows = panes.groupBy(_sliding_window(spec).alias("window")).agg(
        hll_merge("hosts").alias("hosts"), hll_merge("countries").alias("countries"),
        F.max("last_ts").alias("ts"),
    )
    return windows.select(
        floor_time("ts", DAY).alias("day"), "ts", F.col("window.end").alias("window_end"),
        hll_count("hosts").alias("govurls"), hll_count("countries").alias("countries"),
    )


def start_general_stats_job(requests: DataFrame, table_path: str, checkpoint: str,
                            spec: SlidingWindows = DEFAULT_WINDOWS, watermark: str = DEFAULT_WATERMARK,
                            trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append one general-stats snapshot per closed window to a day-partitioned table (exactly once)."""
    stats = general_stats_stream(requests, spec, watermark).withColumn(PARTITION, utc_date("day"))
    writer = stats.writeStream.outputMode("append").format("parquet").partitionBy(PARTITION).option(
        "path", table_path
    )
    return start_query(writer, checkpoint, trigger, available_now)


# ---------------------------------------------------------------- the service

def decoded_stream(lines: DataFrame) -> DataFrame:
    """Click lines tagged once: request fields for requests, the raw value for the rest."""
    tagged = with_request(lines)
    is_request = F.col("request").isNotNull()
    return tagged.select(
        "feed", "seq", "arrived",
        F.when(~is_request, F.col("value")).alias("value"),
        *[F.col(f"request.{c}").alias(c) for c in REQUEST_COLUMNS],
        F.when(is_request, F.lit("request")).otherwise(F.lit("quarantine")).alias("kind"),
    )


@dataclass(frozen=True)
class ServicePaths:
    """Where the service keeps its staging, result tables and checkpoints."""

    root: str

    @property
    def staging(self) -> str:
        return f"{self.root}/staged_lines"

    @property
    def host_counts(self) -> str:
        return f"{self.root}/host_counts"

    @property
    def topk(self) -> str:
        return f"{self.root}/topk"

    @property
    def gen_stats(self) -> str:
        return f"{self.root}/gen_stats"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def start_staging(lines: DataFrame, paths: ServicePaths, trigger: str | None = None,
                  available_now: bool = False, files: int | None = None) -> StreamingQuery:
    """Decode the click-line stream once into the exactly-once staging table.

    A micro-batch becomes ``files`` files, or else as many as there are tasks that decode it. They hold both kinds
    of lines: a file of rejected ones alone would cost each reader that takes file by file an empty micro-batch.
    """
    decoded = decoded_stream(lines)
    writer = ((decoded.repartition(files) if files else decoded).writeStream.outputMode("append").format("parquet")
              .option("path", paths.staging))
    return start_query(writer, paths.checkpoint("staging"), trigger, available_now)


def staged_requests(spark: SparkSession, paths: ServicePaths, files_per_trigger: int | None = None) -> DataFrame:
    """The staged requests as a stream."""
    reader = spark.readStream.schema(STAGED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    staged = reader.parquet(paths.staging)
    return staged.where(F.col("kind") == "request").select("feed", "seq", "arrived", *REQUEST_COLUMNS)


def start_consumers(spark: SparkSession, paths: ServicePaths, spec: SlidingWindows = DEFAULT_WINDOWS,
                    watermark: str = DEFAULT_WATERMARK, trigger: str | None = None,
                    available_now: bool = False, files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the host-traffic, top-hosts and general-stats queries over the staging."""
    def source() -> DataFrame:
        return staged_requests(spark, paths, files_per_trigger).select(*REQUEST_COLUMNS)

    return [
        start_staged_host_traffic(source(), paths.host_counts, paths.checkpoint("host_counts"),
                                  trigger, available_now),
        start_top_hosts_job(source(), paths.topk, paths.checkpoint("topk"), spec, watermark,
                            trigger, available_now),
        start_general_stats_job(source(), paths.gen_stats, paths.checkpoint("gen_stats"), spec,
                                watermark, trigger, available_now),
    ]


def run_service_until_drained(spark: SparkSession, lines: DataFrame, paths: ServicePaths,
                              spec: SlidingWindows = DEFAULT_WINDOWS, watermark: str = DEFAULT_WATERMARK,
                              files_per_trigger: int | None = None) -> None:
    """Process everything available now: staging first, then the three consumers."""
    start_staging(lines, paths, available_now=True).awaitTermination()
    for query in start_consumers(spark, paths, spec, watermark, available_now=True,
                                 files_per_trigger=files_per_trigger):
        query.awaitTermination()
