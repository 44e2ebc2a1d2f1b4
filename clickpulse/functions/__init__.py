"""Column expressions: host normalisation, time buckets and JSON line checks."""

from clickpulse.functions.hosts import normalize_host
from clickpulse.functions.jsonlines import (
    is_json_object,
    is_single_json_value,
    parse_single_json,
)
from clickpulse.functions.timebuckets import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_micros,
    floor_time,
    to_millis,
)

__all__ = [
    "normalize_host", "is_json_object", "is_single_json_value", "parse_single_json",
    "SECOND", "MINUTE", "HOUR", "DAY", "floor_time", "floor_micros", "to_millis",
]
