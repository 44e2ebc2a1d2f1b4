"""Checks and parsing for raw JSON click lines.

Two ways in: ``object_fields`` reads only the click's members with a strict
streaming parser (the fast path for decoding), ``parse_single_json`` builds a
VARIANT of the whole value (for minifying archives).


``try_parse_json`` stops after the first complete JSON value and ignores what
follows, so on its own it accepts ``{"t":1} junk``. Parsing the line twice, once
wrapped as the only element of an array and once as the value of an object
member, closes that gap: text after the value can only continue the array
(``]`` or ``,`` plus elements) or the object (``}`` or ``,`` plus members), never
both. A line is exactly one JSON value, apart from surrounding JSON white
space, when both wrapped parses succeed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_array(value: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))


def _in_object(value: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit('{"k":'), value, F.lit("}")))


def parse_single_json(value) -> Column:
    """The line's JSON value as a VARIANT, or NULL unless the line is exactly one JSON value.

    A JSON ``null`` line gives a VARIANT null, not a SQL NULL.
    """
    value = _col(value)
    wrapped = _in_array(value)
    return F.when(
        wrapped.isNotNull() & _in_object(value).isNotNull(),
        F.try_variant_get(wrapped, "$[0]", "variant"),
    )


def is_single_json_value(value) -> Column:
    """True when the line is exactly one JSON value other than the literal ``null``."""
    parsed = parse_single_json(value)
    return F.coalesce(parsed.isNotNull() & ~F.is_variant_null(parsed), F.lit(False))


# Fields read from a click object without building a value for the whole line;
# the parser is strict (no single quotes, NaN, comments or leading zeros) and
# flags malformed text in the corrupt-record column.
CLICK_FIELDS = ("t", "r", "u", "nk", "c")
CORRUPT = "_corrupt_record"
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "columnNameOfCorruptRecord": CORRUPT,
    "mode": "PERMISSIVE",
}


def object_fields(value, fields=CLICK_FIELDS) -> Column:
    """A struct of the named top-level members as VARIANTs plus the corrupt-record text.

    Members that are absent come back NULL, JSON nulls as VARIANT nulls. The
    corrupt-record field is set when the text up to the end of the first JSON
    value is not valid strict JSON; text after it is not examined (see
    ``nothing_after_value``).
    """
    schema = "struct<" + ",".join(f"`{f}`:variant" for f in fields) + f",{CORRUPT}:string>"
    return F.from_json(_col(value), schema, _STRICT)


def nothing_after_value(value) -> Column:
    """True when nothing but JSON white space follows the line's first JSON value.

    The same wrapping argument as above, with Jackson's streaming readers,
    which skip over the value's content without building it.
    """
    value = _col(value)
    as_element = F.json_array_length(F.concat(F.lit("["), value, F.lit("]")))
    as_member = F.json_object_keys(F.concat(F.lit('{"k":'), value, F.lit("}")))
    return as_element.isNotNull() & as_member.isNotNull()


def opens_object(value) -> Column:
    return _col(value).rlike(r"^[ \t\r\n]*\{")


def is_json_object(value, fields: Column | None = None) -> Column:
    """True when the line is exactly one JSON object (no BOM, no trailing text).

    ``fields`` may pass an already parsed ``object_fields`` struct of the line.
    """
    value = _col(value)
    parsed = object_fields(value) if fields is None else fields
    valid = opens_object(value) & parsed.isNotNull() & parsed[CORRUPT].isNull() & nothing_after_value(value)
    return F.coalesce(valid, F.lit(False))
