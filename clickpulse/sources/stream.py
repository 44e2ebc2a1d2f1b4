"""Click streams in and out: subscribing to click topics and publishing click lines.

A click line is (feed, seq, arrived, value). From Kafka, feed is
``stream/TOPIC/PARTITION``, seq the offset and arrived the broker timestamp;
message keys play no part. The same shape can be streamed from a folder of
Parquet files, which is how replays and tests feed the jobs.
"""

from __future__ import annotations

import logging
import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.operators.decode import keep_json_objects
from clickpulse.operators.ordering import numbered
from clickpulse.session import configure, materialize

_LOG = logging.getLogger(__name__)

DEFAULT_TOPICS = "rawdata"

LINE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def topic_list(topics: str) -> list[str]:
    """Topics of a comma-separated list, in order, without repeats or blanks."""
    return list(dict.fromkeys(t for t in (p.strip() for p in topics.split(",")) if t))


def feed_topic(feed) -> Column:
    """The TOPIC of a ``stream/TOPIC/PARTITION`` feed; empty for other feeds."""
    feed = F.col(feed) if isinstance(feed, str) else feed
    return F.regexp_extract(feed, r"^stream/(.+)/[^/]+$", 1)


def subscribed(lines: DataFrame, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Lines of stream feeds whose topic is one of ``topics`` (exact, case-sensitive)."""
    return lines.where(F.col("feed").startswith("stream/") & feed_topic("feed").isin(topic_list(topics)))


def read_click_stream(spark: SparkSession, topics: str = DEFAULT_TOPICS, *,
                      bootstrap_servers: str | None = None, max_per_trigger: int | None = None,
                      path: str | None = None, files_per_trigger: int | None = None,
                      kafka_options: dict | None = None) -> DataFrame:
    """A streaming DataFrame of click lines from the subscribed topics.

    With ``bootstrap_servers`` it reads Kafka, capped at ``max_per_trigger``
    offsets per trigger; otherwise it reads Parquet click-line files under
    ``path``, capped at ``files_per_trigger`` files per trigger. Either way the
    query's checkpoint records the offsets, so a restart resumes without loss
    or repeats.
    """
    configure(spark)
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topic_list(topics)))
            .option("startingOffsets", "earliest")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        for key, value in (kafka_options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select(
            F.concat(F.lit("stream/"), F.col("topic"), F.lit("/"), F.col("partition").cast("string")).alias("feed"),
            F.col("offset").alias("seq"),
            F.col("timestamp").alias("arrived"),
            F.col("value").cast("string").alias("value"),
        )
    if path is None:
        raise ValueError("give bootstrap_servers or a path")
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return subscribed(reader.parquet(path), topics)


def publish_clicks(lines: DataFrame, *, path: str | None = None, bootstrap_servers: str | None = None,
                   topic: str = DEFAULT_TOPICS, bulk: bool = True, shares: int = 8,
                   max_bytes: int | None = None) -> dict:
    """Publish the lines that are JSON objects as unkeyed messages; return a report.

    Messages over ``max_bytes``, the topic's limit, fail alone: they aren't
    sent, and ``refused`` in the report, a DataFrame, lists their feed, number
    and size. Feeds are dealt into ``shares`` that are sent one after the other. Where a
    share still fails after Spark's retries, its messages are reported as
    failed (some may have been sent) and the next share follows.

    Kafka: bulk mode waits for the leader only and compresses with Snappy; live
    mode waits for all replicas and retries ten times. Folder: one JSON record
    ``{"value": ...}`` per message, so values with embedded newlines survive
    byte for byte.
    """
    if not (bootstrap_servers or path):
        raise ValueError("give bootstrap_servers or a path")
    share = F.pmod(F.xxhash64("feed"), F.lit(shares)).cast("int")
    size = F.octet_length("value").alias("n_bytes")
    kept = materialize(keep_json_objects(lines).select(share.alias("share"), "feed", "seq", "value", size))
    messages, report = kept, {"published": 0, "failed": 0}
    if max_bytes is not None:
        report["refused"] = kept.where(F.col("n_bytes") > max_bytes).select("feed", "seq", "n_bytes")
        report["failed"] = report["refused"].count()
        messages = kept.where(F.col("n_bytes") <= max_bytes)
    sizes = {row.share: row.n for row in messages.groupBy("share").agg(F.count("*").alias("n")).collect()}
    for at in range(shares):
        part = messages.where(F.col("share") == at).select("value")
        try:
            if bootstrap_servers:
                _send(part, bootstrap_servers, topic, bulk)
            else:
                part.write.mode("errorifexists").json(f"{path}/share={at}")
        except (PySparkException, Py4JJavaError):
            _LOG.exception("share %d of the click messages was not published", at)
            report["failed"] += sizes.get(at, 0)
        else:
            report["published"] += sizes.get(at, 0)
    return report


def replay_lines(lines: DataFrame, *, path: str | None = None, bootstrap_servers: str | None = None,
                 topic: str = DEFAULT_TOPICS, passes: int = 2, rate: int = 1000, max_bytes: int = 4096,
                 wait: bool = False) -> DataFrame:
    """Send the lines that are JSON objects ``passes`` times, in the order of feed and number; report every message.

    The report has ``pass`` (from 1), ``feed``, ``seq``, ``due_second`` (when the
    message is due at ``rate`` messages a second, failed ones included) and
    ``sent``: false for messages over ``max_bytes``, which the topic refuses.
    With ``wait`` each second's messages are held back until they are due;
    else all go as fast as they can, to put the topic under load.
    """
    if not (bootstrap_servers or path):
        raise ValueError("give bootstrap_servers or a path")
    kept = numbered(keep_json_objects(lines).select("feed", "seq", "value"), ["feed", "seq"])
    messages = kept.withColumn("sent", F.octet_length("value") <= max_bytes)
    total = messages.count()
    start = time.monotonic()
    for at in range(passes):
        due = F.floor((F.col("number") + at * total) / rate)
        ready = messages.where("sent")
        seconds = range(at * total // rate, ((at + 1) * total - 1) // rate + 1) if wait else [None]
        for second in seconds:
            time.sleep(max(0.0, start + (second or 0) - time.monotonic()) if wait else 0)
            part = ready if second is None else ready.where(due == second)
            if bootstrap_servers:
                _send(part.select("value"), bootstrap_servers, topic, bulk=True)
            else:
                part.select("value").write.mode("errorifexists").json(f"{path}/pass={at + 1}/from={second or 0}")
    due = F.floor((F.col("number") + (F.col("pass") - 1) * total) / rate)
    return messages.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(passes)))).select(
        "pass", "feed", "seq", due.alias("due_second"), "sent")


def _send(messages: DataFrame, bootstrap_servers: str, topic: str, bulk: bool) -> None:
    acks, retries = ("1", "0") if bulk else ("all", "10")
    (messages.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
     .option("kafka.acks", acks).option("kafka.retries", retries)
     .option("kafka.compression.type", "snappy" if bulk else "none")
     .save())


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a published folder, value only."""
    return spark.read.schema("value string").json(path).select("value")
