"""Sliding windows through tumbling panes.

A window of length W starting at every multiple of the slide S holds a request
when ``start <= ts < start + W``. Expanding every request into its W/S windows
(75 at five minutes and four seconds) multiplies the input before any
aggregation. Instead requests are first aggregated into panes of
``gcd(W, S)``, a pane lies wholly inside or outside each window, and only the
small pane summaries are expanded into windows and merged there.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.timebuckets import SECOND, floor_micros


@dataclass(frozen=True)
class SlidingWindows:
    """Window length and slide in microseconds; windows align to the epoch."""

    length_us: int = 300 * SECOND
    slide_us: int = 4 * SECOND

    @property
    def pane_us(self) -> int:
        return gcd(self.length_us, self.slide_us)

    @property
    def windows_per_pane(self) -> int:
        return self.length_us // self.slide_us

    def pane(self, ts) -> Column:
        """Start of the pane holding ``ts``, in epoch microseconds."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        return floor_micros(F.unix_micros(ts), self.pane_us)

    def window_starts(self, pane_us_col) -> Column:
        """Starts (epoch microseconds) of every window that contains the pane."""
        pane = F.col(pane_us_col) if isinstance(pane_us_col, str) else pane_us_col
        lowest = pane + F.lit(self.pane_us - self.length_us)
        first = lowest + F.pmod(-lowest, F.lit(self.slide_us))
        last = pane - F.pmod(pane, F.lit(self.slide_us))
        return F.sequence(first, last, F.lit(self.slide_us))

    def expand(self, panes: DataFrame, pane_col: str = "pane") -> DataFrame:
        """One row per (pane row, window holding the pane), with ``window_start`` in microseconds."""
        return panes.withColumn("window_us", F.explode(self.window_starts(pane_col))).drop(pane_col)

    def end_of(self, window_start) -> Column:
        start = F.col(window_start) if isinstance(window_start, str) else window_start
        return F.timestamp_micros(F.unix_micros(start) + F.lit(self.length_us))


DEFAULT_WINDOWS = SlidingWindows()


def window_bounds(spec: SlidingWindows, start_us_col: str = "window_us") -> list[Column]:
    """``window_start`` and ``window_end`` timestamps from a window start in microseconds."""
    start = F.col(start_us_col)
    return [
        F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + F.lit(spec.length_us)).alias("window_end"),
    ]


def merge_panes(panes: DataFrame, spec: SlidingWindows, keys: list[str], merges: dict) -> DataFrame:
    """Merge per-pane summaries into every sliding window with at most two merges per window.

    ``merges`` maps each summary column to a function building its merge
    aggregate (a sum, max, sketch union...). The timeline is cut into blocks of
    one window length; a window starting at offset o of block b is the suffix
    of block b from o on, plus the prefix of block b+1 before o (or block b
    alone when o is 0). Running merges forward and backward inside each block
    give every prefix and suffix; a window then merges one of each. Each
    running merge sees one (key, block) partition of at most length/pane
    panes, however skewed the data, and suffix and prefix never overlap, so
    sums are not counted twice.

    Input columns: keys, ``pane`` (epoch microseconds) and the summary
    columns; output: keys, ``window_us`` and the merged summaries, for every
    window holding at least one pane.
    """
    length, slide, g = spec.length_us, spec.slide_us, spec.pane_us
    block = F.floor(F.col("pane") / F.lit(length)).cast("bigint")
    by_block = Window.partitionBy(*keys, "block")
    forward = by_block.orderBy("pane").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = by_block.orderBy(F.desc("pane")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = by_block.orderBy("pane")
    staged = panes.withColumn("block", block)
    for name, merge in merges.items():
        staged = staged.withColumn(f"pre_{name}", merge(F.col(name)).over(forward))
        staged = staged.withColumn(f"suf_{name}", merge(F.col(name)).over(backward))
    staged = staged.withColumn("prev", F.lag("pane").over(ordered)).withColumn(
        "next", F.lead("pane").over(ordered)
    )
    block_start = F.col("block") * F.lit(length)

    def starts(lo, hi_exclusive):
        first = lo + F.pmod(-lo, F.lit(slide))
        last = (hi_exclusive - F.lit(1)) - F.pmod(hi_exclusive - F.lit(1), F.lit(slide))
        return F.when(first <= last, F.sequence(first, last, F.lit(slide))).otherwise(F.array().cast("array<bigint>"))

    # windows whose first pane (at or after the start, within the block) is this pane
    suffix_lo = F.greatest(F.coalesce(F.col("prev") + F.lit(g), block_start), block_start)
    suffix = staged.select(
        *keys, F.explode(starts(suffix_lo, F.col("pane") + F.lit(g))).alias("window_us"),
        *[F.col(f"suf_{n}").alias(n) for n in merges],
    )
    # windows starting in the previous block whose last pane in this block is this pane
    block_end = block_start + F.lit(length)
    until = F.least(F.coalesce(F.col("next"), block_end), block_end) - F.lit(length - g)
    prefix = staged.select(
        *keys, F.explode(starts(F.col("pane") - F.lit(length - g), F.least(until, block_start))).alias("window_us"),
        *[F.col(f"pre_{n}").alias(n) for n in merges],
    )
    return suffix.unionByName(prefix).groupBy(*keys, "window_us").agg(
        *[merge(F.col(n)).alias(n) for n, merge in merges.items()]
    )
