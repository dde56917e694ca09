"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect it, these
functions parse the text as the first element of an array that must end with a sentinel.
Long texts that Spark rejects fall back to :mod:`tableferry.functions.large_json`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions import large_json
from tableferry.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A JSON string, with its content in group 1. An unterminated string matches to the end of the text;
# otherwise the search would restart at each escaped quote in it, which takes quadratic time.
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)'
# A JSON number in value position. It is group 2 when combined with the string pattern.
_NUMBER_PATTERN = (
    r"(?<=[\[:,\s])(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)
# A tagged string (groups 1 and 2, either side of the tag) or a tagged number (digits in group 3).
_TAGGED_TOKEN_PATTERN = r'(")\|((?:[^"\\]++|\\.)*+")|"([^"|]++)\|"'


def _end_sentinel(text: Column) -> Column:
    """Derive the sentinel from a hash of the text, so that the text cannot spoof it."""
    return F.xxhash64(text).cast("string")


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(","), _end_sentinel(text), F.lit("]"))


def _unwrap_single_value(
    parsed: Column, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Return the first element of ``parsed`` if the sentinel follows it, otherwise null."""
    return evaluate_once(
        parsed, lambda items: F.when(is_sentinel(F.get(items, 1)), F.get(items, 0))
    )


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON value. Duplicate keys are allowed."""
    items = F.from_json(
        _wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    is_long = F.octet_length(text) > large_json.SAFE_BYTES
    is_valid_large = F.when(is_long, large_json.is_well_formed(text)).otherwise(False)
    return F.get(items, 1).eqNullSafe(_end_sentinel(text)) | is_valid_large


def has_large_json(df: DataFrame, text: Column) -> bool:
    """Return whether any row has long, valid JSON that Spark cannot parse as a variant."""
    needs_fallback = parse_variant(text, large=False).isNull() & is_json(text)
    return not df.where(
        F.when(F.octet_length(text) > large_json.SAFE_BYTES, needs_fallback)
    ).isEmpty()


def parse_variant(text: Column, large: bool = True) -> Column:
    """Parse text as a variant. Return null unless it is one JSON value with no duplicate keys.

    If :func:`has_large_json` is false, pass ``large=False`` to keep the Python UDF out of the plan.
    """
    items = F.try_parse_json(_wrap_with_sentinel(text)).try_cast("array<variant>")
    value = _unwrap_single_value(
        items, lambda item: item.cast("string") == _end_sentinel(text)
    )
    if not large:
        return value
    return large_json.with_fallback_parser(
        value, text, large_json.to_variant, "variant"
    )


def tag_json_tokens(text: Column) -> Column:
    """Rewrite JSON strings and keys as ``"|content"`` and numbers as ``"digits|"``.

    This lets numbers pass through Spark's parser without losing precision.
    """
    return F.regexp_replace(text, f"{_STRING_PATTERN}|{_NUMBER_PATTERN}", '"$2|$1"')


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, number, boolean or null.

    A SQL null input returns SQL null.
    """
    kinds_by_prefix = {"ST": "string", "BO": "boolean", "VO": "null"}
    kind_map = F.create_map(
        *[F.lit(part) for pair in kinds_by_prefix.items() for part in pair]
    )
    scalar_kind = F.try_element_at(
        kind_map, F.substring(F.schema_of_variant(value), 1, 2)
    )
    # Detect objects and arrays by casting, because inferring their schema visits every leaf.
    return (
        F.when(value.try_cast("map<string,variant>").isNotNull(), "object")
        .when(json_elements(value).isNotNull(), "array")
        .when(value.isNotNull(), F.coalesce(scalar_kind, F.lit("number")))
    )


def json_at(value: Column, path: str) -> Column:
    """Extract the variant at a path such as ``$.venue.code``, or null if the path is missing."""
    return F.try_variant_get(value, path, "variant")


def json_scalar(
    value: Column, path: str, kind: str, sql_type: str = "string"
) -> Column:
    """Extract the value at ``path`` if its JSON type is ``kind``. Other types return null."""
    extracted = json_at(value, path)
    return F.when(json_kind(extracted) == kind, extracted.try_cast(sql_type))


def json_elements(value: Column) -> Column:
    """Return an array's elements as variants, or null for any other JSON type."""
    return value.try_cast("array<variant>")


def json_entries(value: Column) -> Column:
    """Return an object's ``(key, value)`` entries with variant values, or null for other types."""
    return F.map_entries(value.try_cast("map<string,variant>"))


def json_members(text: Column) -> Column:
    """Parse the top-level members of a JSON object as ``(key, kind, text)`` structs.

    Returns null unless the text is exactly one object. Unlike a variant, the result preserves
    duplicate keys and full numeric precision.
    """
    tagged = tag_json_tokens(text)
    wrapped = F.concat(
        F.lit("["), tagged, F.lit(',{"end":"'), _end_sentinel(text), F.lit('"}]')
    )
    objects = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    tagged_members = _unwrap_single_value(
        objects,
        lambda item: F.try_element_at(item, F.lit("end")) == _end_sentinel(text),
    )
    members = F.transform(F.map_entries(tagged_members), _untag_member)
    result_type = "array<struct<key: string, kind: string, text: string>>"
    return large_json.with_fallback_parser(
        members, text, large_json.to_members, result_type
    )


def _untag_member(member: Column) -> Column:
    value = member["value"]
    is_string = value.startswith("|")
    is_number = value.endswith("|")
    kind = (
        F.when(value.isNull(), "null")
        .when(is_string, "string")
        .when(is_number, "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )
    text = (
        F.when(is_string, F.substr(value, F.lit(2)))
        .when(is_number, F.substring_index(value, "|", 1))
        .otherwise(F.regexp_replace(value, _TAGGED_TOKEN_PATTERN, "$1$2$3"))
    )
    key = F.substr(member["key"], F.lit(2))
    return F.struct(key.alias("key"), kind.alias("kind"), text.alias("text"))
