"""Referrer and destination URLs to host names.

Rules, in order:

1. exactly ``direct`` (case-sensitive) becomes ``DIRECT``;
2. otherwise the text before the first space is parsed as an RFC 2396 URI
   reference; a parse failure, or a URI without a server-based host, becomes
   ``INVALID``;
3. otherwise the host (no user info, no port, case and IPv6 brackets kept)
   loses one leading lowercase ``www.``.

``try_parse_url(..., 'HOST')`` parses with ``java.net.URI`` and yields NULL
where the URI is malformed or has no host, which is exactly rule 2, and it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIRECT = "DIRECT"
INVALID = "INVALID"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_host(url) -> Column:
    """Host of a URL column, or the ``DIRECT`` / ``INVALID`` sentinel; NULL stays NULL."""
    url = _col(url)
    head = F.substring_index(url, " ", 1)
    host = F.try_parse_url(head, F.lit("HOST"))
    stripped = F.regexp_replace(host, r"^www\.", "")
    return (
        F.when(url.isNull(), F.lit(None).cast("string"))
        .when(url == F.lit("direct"), F.lit(DIRECT))
        .otherwise(F.coalesce(stripped, F.lit(INVALID)))
    )
