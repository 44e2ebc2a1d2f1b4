"""Per-minute host series for charts, from compacted host counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.timebuckets import DAY, floor_time
from clickpulse.operators.stored import _instant

DEFAULT_LOOKBACK_MINUTES = 30


def host_series(counts: DataFrame, hosts, as_of, minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Rows for the chosen hosts with ``as_of - minutes < minute <= as_of``.

    ``hosts`` is a list of names compared exactly, a DataFrame with a
    ``hostname`` column, or None for every host. Every day between the bounds
    is read; the day bounds are stated so a day-partitioned table prunes to
    them.
    """
    instant = _instant(as_of)
    lower = instant - F.make_dt_interval(mins=F.lit(minutes))
    in_range = (
        (F.col("minute") > lower) & (F.col("minute") <= instant)
        & (F.col("day") >= floor_time(lower, DAY)) & (F.col("day") <= floor_time(instant, DAY))
    )
    rows = counts.where(in_range)
    if isinstance(hosts, DataFrame):
        rows = rows.join(hosts.select("hostname").distinct(), "hostname", "left_semi")
    elif hosts is not None:
        rows = rows.where(F.col("hostname").isin(list(dict.fromkeys(hosts))))
    return rows.select(F.col("minute").alias("ts"), "hostname", "total", "unique")


def _totals_by_minute(series: DataFrame, names: list[str]) -> DataFrame:
    """Per minute, a map from each chosen host with rows there to its total."""
    totals = series.where(F.col("hostname").isin(names)).groupBy("ts", "hostname").agg(
        F.sum("total").cast("bigint").alias("total"))
    return totals.groupBy("ts").agg(
        F.map_from_entries(F.collect_list(F.struct("hostname", "total"))).alias("totals"))


def host_series_matrix(series: DataFrame, hosts: list[str]) -> DataFrame:
    """Each chosen host's total at every minute on the shared axis, 0 where it has no row.

    The axis holds the minutes where some chosen host has a row; a host with no
    rows gets no series. Names are compared as values, so case and any
    character in them count.
    """
    names = list(dict.fromkeys(hosts))
    if not names:
        return series.select("ts", "hostname", F.col("total").cast("bigint").alias("total")).limit(0)
    long = _totals_by_minute(series, names).select(
        "ts", F.explode(F.array(*[F.lit(name) for name in names])).alias("hostname"), "totals")
    present = series.select("hostname").distinct()
    return long.join(present, "hostname", "left_semi").select(
        "ts", "hostname", F.coalesce(F.try_element_at("totals", F.col("hostname")), F.lit(0)).alias("total"))


def host_series_matrix_wide(series: DataFrame, hosts: list[str]) -> DataFrame:
    """One row per minute on the axis, one zero-filled total column per chosen host with rows."""
    names = list(dict.fromkeys(hosts))
    chosen = series.where(F.col("hostname").isin(names)).select("hostname").distinct()
    present = {row["hostname"] for row in chosen.collect()}
    columns = [name for name in names if name in present]
    if not columns:
        return series.select("ts").limit(0)
    return _totals_by_minute(series, columns).select(
        "ts", *[F.coalesce(F.try_element_at("totals", F.lit(name)), F.lit(0)).alias(name) for name in columns])
