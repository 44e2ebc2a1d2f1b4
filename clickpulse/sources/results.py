"""Day-partitioned result tables on shared storage.

Tables are Parquet folders partitioned by ``utc_date``, the UTC calendar day of
the row's ``day`` column, so the folder layout does not depend on the session
time zone. Writes use dynamic partition overwrite: a rerun, or a retried
micro-batch, replaces exactly the partitions it covers and leaves the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.timebuckets import DAY

PARTITION = "utc_date"


def utc_date(day) -> Column:
    """The UTC calendar date of a timestamp, as a DATE."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_from_unix_date(F.floor(F.unix_micros(day) / F.lit(DAY)).cast("int"))


def write_day_partitioned(df: DataFrame, path: str, day_col: str = "day", extra_partitions=()) -> None:
    """Write rows below ``path``, replacing only the (date, extra) partitions present in ``df``.

    Rows are grouped by day first, so a day gets few files; a large day is split.
    """
    (
        df.withColumn(PARTITION, utc_date(day_col)).hint("rebalance", PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION, *extra_partitions)
        .parquet(path)
    )


def read_day_partitioned(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a result table back; the partition column is dropped unless asked for."""
    df = spark.read.parquet(path)
    if columns:
        return df.select(*columns)
    return df.drop(PARTITION)
