"""Reports on single clicks and on shortened links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.timebuckets import MINUTE, floor_time
from clickpulse.operators.decode import LINE_KEYS, REQUEST_COLUMNS, with_request
from clickpulse.operators.traffic import first_visit_flag

CLICK_COLUMNS = ["click_id", *LINE_KEYS, *REQUEST_COLUMNS, "copies"]


def clean_clicks(lines: DataFrame) -> DataFrame:
    """Every click once, however often and by whatever feed its line was delivered.

    Lines are copies of one click when they hold the same ``_id``. Those without
    one are copies when their whole values are equal. The copy that arrived
    first is kept, ties going to the first feed and line number, and ``copies``
    counts the lines. Only the earliest copy of a task is shuffled.
    """
    tagged = with_request(lines, keep_doc=True, members=["_id"])
    named = F.schema_of_variant("_doc._id") == "STRING"
    found = F.when(named, F.nullif(F.try_variant_get("_doc._id", "$", "string"), F.lit("")))
    # explode of a one-element array keeps the filter above the parse, as in decode_lines
    clicks = tagged.select("arrived", *LINE_KEYS, "value", F.explode(F.array(F.struct(
        found.alias("click_id"), "request"))).alias("c")).where("c.request IS NOT NULL")
    copies = clicks.select(
        F.col("c.click_id").alias("click_id"), F.when(F.col("c.click_id").isNull(), F.col("value")).alias("unnamed"),
        F.struct("arrived", *LINE_KEYS, "c.request").alias("line"))
    return copies.groupBy("click_id", "unnamed").agg(
        F.min("line").alias("line"), F.count("*").alias("copies")
    ).select("click_id", "line.feed", "line.seq", "line.request.*", "copies")


def link_report(clicks: DataFrame, link: str = "g") -> DataFrame:
    """Per link: clicks, first visits, reach, leading referrer and busiest minute.

    ``clicks`` are requests with the link's hash; those without one are left
    out. One pass counts clicks per link and referrer, country or minute; a
    viral link is thereby small before its counts meet.
    """
    timed = clicks.where(F.col(link).isNotNull()).withColumn("minute", floor_time("ts", MINUTE))
    counts = timed.groupingSets(
        [[link, "source_host"], [link, "country"], [link, "minute"]], link, "source_host", "country", "minute"
    ).agg(F.count("*").alias("n"), F.sum(first_visit_flag("known_user")).alias("first_visits"),
          F.min("ts").alias("first_click"), F.max("ts").alias("last_click"))
    # requests have no nulls, so a column is set in its own counts only
    by_source = F.col("source_host").isNotNull()
    most = F.min(F.when(by_source, F.struct(-F.col("n"), "source_host")))
    peak = F.min(F.when(F.col("minute").isNotNull(), F.struct((-F.col("n")).alias("less"), "minute")))
    return counts.groupBy(link).agg(
        F.sum(F.when(by_source, F.col("n"))).alias("clicks"),
        F.sum(F.when(by_source, F.col("first_visits"))).cast("bigint").alias("first_visits"),
        F.count("country").alias("countries"),
        F.count("source_host").alias("source_hosts"),
        most["source_host"].alias("top_source"),
        F.min("first_click").alias("first_click"), F.max("last_click").alias("last_click"),
        peak["minute"].alias("peak_minute"), (-peak["less"]).alias("peak_clicks"),
    )
