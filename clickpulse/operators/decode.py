"""From raw click lines or typed click records to requests.

A request has five fields: ``ts`` (event time), ``source_host`` (referrer host),
``dest_host`` (destination host), ``known_user`` (1 for a returning visitor) and
``country`` (verbatim). Anything that cannot supply all five is not a request:
the typed path drops it, the raw-line path sets it aside for inspection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.hosts import normalize_host
from clickpulse.functions.jsonlines import CLICK_FIELDS, is_json_object, object_fields

REQUEST_COLUMNS = ["ts", "source_host", "dest_host", "known_user", "country"]
LINE_KEYS = ["feed", "seq"]

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_MICROS = 1_000_000


def seconds_to_ts(t) -> Column:
    """Epoch seconds to a timestamp; NULL where the instant cannot be represented."""
    t = F.col(t) if isinstance(t, str) else t
    return F.timestamp_micros(F.try_multiply(t.cast("bigint"), F.lit(_MICROS)))


def keep_json_objects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines whose value is exactly one JSON object, passed on unchanged."""
    return lines.where(is_json_object(value_col))


def _typed(field: Column, type_name: str) -> Column:
    return F.schema_of_variant(field) == F.lit(type_name)


def _request_from_fields(fields: Column, value: Column, ts: Column | None) -> Column:
    """A request struct from a parsed click line, or NULL when the line is no click request.

    The line must be exactly one JSON object; ``t`` and ``nk`` must be JSON
    integers (``nk`` within 32 bits) and ``r``, ``u`` and ``c`` JSON strings. A
    quoted number or an explicit null does not count.
    """
    t = F.try_variant_get(fields["t"], "$", "bigint")
    nk = F.try_variant_get(fields["nk"], "$", "bigint")
    event_ts = seconds_to_ts(t)
    ok = (
        _typed(fields["t"], "BIGINT")
        & _typed(fields["nk"], "BIGINT")
        & nk.between(_INT_MIN, _INT_MAX)
        & _typed(fields["r"], "STRING")
        & _typed(fields["u"], "STRING")
        & _typed(fields["c"], "STRING")
        & (event_ts.isNotNull() if ts is None else ts.isNotNull())
        & is_json_object(value, fields)
    )
    return F.when(
        F.coalesce(ok, F.lit(False)),
        F.struct(
            (event_ts if ts is None else ts).alias("ts"),
            normalize_host(F.try_variant_get(fields["r"], "$", "string")).alias("source_host"),
            normalize_host(F.try_variant_get(fields["u"], "$", "string")).alias("dest_host"),
            nk.cast("int").alias("known_user"),
            F.try_variant_get(fields["c"], "$", "string").alias("country"),
        ),
    )


def with_request(lines: DataFrame, value_col: str = "value", ts_col: str | None = None,
                 out_col: str = "request", keep_doc: bool = False, members=()) -> DataFrame:
    """Add a request struct column: NULL for lines that are not click requests.

    The line's click members are parsed once into a column, then every check
    reads that column. ``ts_col`` stamps requests with another time column
    (arrival time) instead of the click's ``t``. ``keep_doc`` keeps the parsed
    members as ``_doc``, those named in ``members`` too.
    """
    parsed = lines.withColumn("_doc", object_fields(value_col, (*CLICK_FIELDS, *members)))
    ts = F.col(ts_col) if ts_col else None
    tagged = parsed.withColumn(out_col, _request_from_fields(F.col("_doc"), F.col(value_col), ts))
    return tagged if keep_doc else tagged.drop("_doc")


INGEST_TIME = "_ingest_ts"


def decode_lines(lines: DataFrame, keys=LINE_KEYS, value_col: str = "value",
                 ts_col: str | None = None, extra=(), stamp: str = "event") -> DataFrame:
    """Requests decoded from raw click lines, one row per request line.

    Repeated lines stay repeated. ``keys`` (by default ``feed`` and ``seq``) and
    ``extra`` columns are carried along in front of the request fields.

    ``stamp`` picks the request time: ``event`` (the click's ``t``, the
    default), ``arrival`` (the ``arrived`` column, or ``ts_col``) or ``ingest``
    (the time the query processes the line; in a stream, one instant per
    micro-batch, so it cannot be reproduced by a rerun).
    """
    carried = list(keys) + list(extra)
    if stamp == "arrival":
        ts_col = ts_col or "arrived"
    elif stamp == "ingest":
        lines = lines.withColumn(INGEST_TIME, F.current_timestamp())
        ts_col = INGEST_TIME
    elif stamp != "event":
        raise ValueError(f"unknown stamp {stamp!r}: use event, arrival or ingest")
    tagged = with_request(lines, value_col=value_col, ts_col=ts_col)
    # explode of a one-element array keeps the filter on the request above the
    # parse, so the line is parsed once rather than once per consumer
    return (
        tagged.select(*carried, F.explode(F.array("request")).alias("r"))
        .where(F.col("r").isNotNull())
        .select(*carried, *[F.col(f"r.{c}").alias(c) for c in REQUEST_COLUMNS])
    )


def write_decoded(lines: DataFrame, path: str) -> None:
    """Decode lines once, into requests (``kind=request``) and the lines set aside (``kind=rejected``)."""
    rejected = F.col("request").isNull()
    with_request(lines).select(
        *LINE_KEYS, F.when(rejected, F.col("value")).alias("value"), "request",
        F.when(rejected, "rejected").otherwise("request").alias("kind"),
    ).write.partitionBy("kind").parquet(path)


def read_decoded(spark: SparkSession, path: str) -> DataFrame:
    """The requests that ``write_decoded`` stored."""
    request = "ts timestamp, source_host string, dest_host string, known_user int, country string"
    stored = spark.read.schema(f"feed string, seq bigint, request struct<{request}>, kind string").parquet(path)
    return stored.where("kind = 'request'").select(*LINE_KEYS, "request.*")


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The lines that ``write_decoded`` set aside, for inspection and replay."""
    stored = spark.read.schema("feed string, seq bigint, value string, kind string").parquet(path)
    return stored.where("kind = 'rejected'").drop("kind")


def quarantined_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The lines that do not decode to a request, unchanged, for inspection and replay."""
    return with_request(lines, value_col=value_col).where(F.col("request").isNull()).drop("request")


def decode_redirects(records: DataFrame, extra=()) -> DataFrame:
    """Requests from typed click records (columns t, r, u, nk, c).

    A record is a request when all five are present; repeated records stay
    repeated. Other columns are ignored, but for those in ``extra``, which come first.
    """
    ts = seconds_to_ts("t")
    return records.where(
        F.col("t").isNotNull() & F.col("r").isNotNull() & F.col("u").isNotNull()
        & F.col("nk").isNotNull() & F.col("c").isNotNull() & ts.isNotNull()
    ).select(
        *extra,
        ts.alias("ts"),
        normalize_host("r").alias("source_host"),
        normalize_host("u").alias("dest_host"),
        F.col("nk").cast("int").alias("known_user"),
        F.col("c").alias("country"),
    )


def union_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Concatenate request sets, labelled by origin, keeping every duplicate."""
    parts = [df.select(F.lit(name).alias("origin"), *REQUEST_COLUMNS) for name, df in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def feed_decode_counts(lines: DataFrame) -> DataFrame:
    """Per feed: lines read, lines that are JSON objects, lines that decode to requests."""
    tagged = with_request(lines, keep_doc=True)
    return tagged.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_json_object("value", F.col("_doc"))).alias("json_objects"),
        F.count_if(F.col("request").isNotNull()).alias("requests"),
    )
