"""Running numbers over a global order, without a pass through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import materialize


def numbered(rows: DataFrame, keys: list[str], name: str = "number") -> DataFrame:
    """Add each row's place in the order of ``keys``, from 0.

    Rows are sorted in ranges. The sizes of the ranges, one small row per
    partition, then tell where each of them starts.
    """
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(rows.repartitionByRange(count, *keys).sortWithinPartitions(*keys)
                         .withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)))
    sizes = ranged.groupBy("_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    starts = sizes.select("_part", (before - F.col("_first")).alias("_shift"))
    return ranged.join(F.broadcast(starts), "_part").withColumn(name, F.col("_at") + F.col("_shift")).drop(
        "_at", "_part", "_shift")
