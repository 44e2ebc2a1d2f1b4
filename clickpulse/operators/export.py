"""JSON documents under the public field names of the stats endpoints.

Times are epoch milliseconds; maps become JSON objects from host to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.timebuckets import to_millis


def host_series_json(series: DataFrame) -> DataFrame:
    """One document per series row: {ts, hostname, total, unique}."""
    doc = F.struct(to_millis("ts").alias("ts"), "hostname", "total", "unique")
    return series.select(F.to_json(doc).alias("json"))


def latest_json(top_hosts: DataFrame, general: DataFrame) -> DataFrame:
    """(kind, json) documents: 'topk' {ts, inbound, outbound} and 'general' {ts, governmentHosts, countryCodes}.

    Null maps stay null in the document.
    """
    options = {"ignoreNullFields": "false"}
    topk = top_hosts.select(
        F.lit("topk").alias("kind"),
        F.to_json(F.struct(to_millis("ts").alias("ts"), "inbound", "outbound"), options).alias("json"),
    )
    stats = general.select(
        F.lit("general").alias("kind"),
        F.to_json(F.struct(
            to_millis("ts").alias("ts"),
            F.col("government_hosts").alias("governmentHosts"),
            F.col("country_codes").alias("countryCodes"),
        ), options).alias("json"),
    )
    return topk.unionByName(stats)


def write_json_documents(docs: DataFrame, path: str, gzip: bool = False, json_col: str = "json") -> None:
    """Write one document per line as text files, gzip-compressed when asked."""
    writer = docs.select(json_col).write.mode("overwrite")
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.text(path)
