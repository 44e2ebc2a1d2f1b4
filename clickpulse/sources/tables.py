"""Parquet tables in a data folder, one ``NAME.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.session import configure


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))
