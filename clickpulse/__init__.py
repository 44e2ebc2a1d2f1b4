"""clickpulse: click-stream analytics for URL-shortener redirect logs on Apache Spark.

From raw JSON click lines (archives or streams) or typed click records the
library computes per-minute host traffic, the leading referrer and destination
hosts of sliding five-minute windows, and approximate distinct hosts and
countries. It stores those results in day-partitioned tables and answers
time-range and latest-snapshot queries over them.

Every operator is a function from DataFrames to DataFrames built from Spark SQL
expressions, so the same code serves batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
