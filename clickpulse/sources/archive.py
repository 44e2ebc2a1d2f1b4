"""Archived click files: newline-delimited JSON, plain or gzipped, grouped by year.

Reading is a distributed text scan; a corrupt or truncated gzip file is skipped
rather than failing the run. Each gzip file is one task, so archives should be
split into many files (the hourly archive layout already is).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.jsonlines import is_single_json_value, parse_single_json
from clickpulse.session import configure

ARCHIVE_PREFIX = "archive/"


def read_archive(spark: SparkSession, paths, root: str | None = None) -> DataFrame:
    """Lines of archive files as (feed, value); ``feed`` is the file path below ``root``.

    Corrupt files are skipped (``ignoreCorruptFiles``), so one bad download
    does not stop the run.
    """
    configure(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("ignoreCorruptFiles", "true").option("recursiveFileLookup", "true").text(paths)
    path = F.col("_metadata.file_path")
    if root:
        prefix = root.rstrip("/") + "/"
        path = F.regexp_replace(path, "^(file:)?" + _quote(prefix), "")
    return raw.select(path.alias("feed"), "value")


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)


def archive_year(feed) -> F.Column:
    """The four digits after 'archive/' in a feed name, as an int."""
    feed = F.col(feed) if isinstance(feed, str) else feed
    return F.regexp_extract(feed, r"(?:^|/)archive/(\d{4})", 1).cast("int")


def archive_lines(lines: DataFrame) -> DataFrame:
    """Rows of archive feeds only (feed starting with 'archive/')."""
    return lines.where(F.col("feed").startswith(ARCHIVE_PREFIX))


def compact_archive(lines: DataFrame) -> DataFrame:
    """Kept archive lines, minified: (year, feed, seq, doc).

    A line is kept when it is exactly one JSON value other than ``null``; for a
    repeated key the last occurrence wins. Repeated lines stay repeated.
    """
    parsed = archive_lines(lines).withColumn("_doc", parse_single_json("value"))
    kept = parsed.where(F.col("_doc").isNotNull() & ~F.is_variant_null("_doc"))
    return kept.select(archive_year("feed").alias("year"), "feed", "seq", F.to_json("_doc").alias("doc"))


def write_compacted_archive(compacted: DataFrame, path: str) -> None:
    """Write kept lines as JSON text, one folder per year (``year=YYYY``)."""
    # no repartition by year: a year can hold a third of the archive, and every
    # task writes its own file into each year folder it touches
    compacted.select("year", "doc").write.mode("overwrite").partitionBy("year").text(path)


def archive_year_counts(lines: DataFrame) -> DataFrame:
    """Per archive year: lines read (null values included) and lines kept by compaction."""
    archive = archive_lines(lines)
    return archive.groupBy(archive_year("feed").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_single_json_value("value")).alias("kept"),
    )
