"""Fallback parsing for valid JSON that exceeds the limits of Spark's parser.

Spark allows up to 1,000 nesting levels, 1,000-digit numbers, 50,000-character keys and strings of
20 million characters. These functions handle only the long texts that it rejects. Validation runs
in the JVM with no such limits, and values are parsed in Python. Input that also exceeds the
fallback's limits (a variant over 128 MB or several thousand nesting levels) fails the job rather
than being treated as invalid.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.variant_utils import VariantBuilder

from tableferry.functions.columns import evaluate_once

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text up to this size cannot exceed any of Spark's parser limits.
SAFE_BYTES = 1_000
_MAX_VARIANT_BYTES = 128 << 20
_MAX_NESTING_DEPTH = 20_000

_STRING_OR_LONG_INTEGER = re.compile(
    r'("(?:[^"\\]++|\\.)*+")|(?<![\d.eE+-])(-?\d{39,}+)(?![.eE])'
)
_PUNCTUATION = re.compile(r"\s*[{:,]\s*")
_KINDS_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# A valid string, with its opening quote in group 1, or else everything from the quote onward.
_STRICT_STRING_PATTERN = (
    r'(?s)(")(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"|".*+'
)
_NON_STRING_SCALAR_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
)
# Invalid sequences in normalized JSON, where 0 is a scalar and k is a key with its colon.
_INVALID_SEQUENCE_PATTERN = (
    r'[":]|^$|^[,k\]}]|[\[{,k]$|[0\]}][0k\[{]|[\[,k][,}]|[,k]\]|[\[k]k|\{[^k}]'
)


def is_well_formed(text: Column) -> Column:
    """Check that the text is one JSON value, using adjacent tokens and bracket matching."""
    tokens = F.regexp_replace(
        F.regexp_replace(text, _STRICT_STRING_PATTERN, '"$1'),
        _NON_STRING_SCALAR_PATTERN,
        "0",
    )
    tokens = F.regexp_replace(
        F.translate(tokens, " \t\r\n", ""), r'[^"0\[\]{},:]+', "::"
    )
    normalized = F.replace(
        F.replace(tokens, F.lit('"":'), F.lit("k")), F.lit('""'), F.lit("0")
    )

    def update_stack(stack: Column, bracket: Column) -> Column:
        pushed = F.concat(F.translate(bracket, "[{", "]}"), stack)
        popped = F.when(
            stack.startswith(bracket), F.substr(stack, F.length(bracket) + 1)
        )
        return F.when(bracket.isin("[", "{"), pushed).otherwise(popped)

    def is_valid(normalized: Column) -> Column:
        # Rewrite each comma as a close/open pair so bracket matching checks its container type.
        expanded = F.replace(
            F.replace(normalized, F.lit(",k"), F.lit("}{")), F.lit(","), F.lit("][")
        )
        brackets = F.split(F.regexp_replace(expanded, r"\[0?\]|\{k?0?\}|[0k]", ""), "")
        return ~normalized.rlike(_INVALID_SEQUENCE_PATTERN) & F.aggregate(
            brackets, F.lit(""), update_stack
        ).eqNullSafe("")

    return evaluate_once(normalized, is_valid)


def with_fallback_parser(
    parsed: Column, text: Column, parser: Callable, result_type: str
) -> Column:
    """Return ``parsed``, or ``parser(text)`` if it is null and the text may be too large."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def parse_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        return pa.array(
            [text and parser(text) for text in texts.to_pylist()], arrow_type
        )

    fallback_text = F.when(
        F.octet_length(text) > SAFE_BYTES, F.when(parsed.isNull(), text)
    )
    return F.coalesce(parsed, F.arrow_udf(parse_batch, spark_type)(fallback_text))


def _is_valid_json(text: str, unique_keys: bool = False) -> bool:
    try:
        _build_decoder(unique_keys).decode(text)
    except ValueError:
        return False
    return True


def to_variant(text: str) -> dict | None:
    if not _is_valid_json(text, unique_keys=True):
        return None
    sys.setrecursionlimit(max(sys.getrecursionlimit(), _MAX_NESTING_DEPTH))
    # Variants store integers over 38 digits as doubles, and Python parses them faster as floats.
    text = _STRING_OR_LONG_INTEGER.sub(lambda match: match[1] or f"{match[2]}e0", text)
    value, metadata = _WideVariantBuilder(_MAX_VARIANT_BYTES).build(text)
    return {"value": value, "metadata": metadata}


def to_members(text: str) -> list[tuple[str, str, str | None]] | None:
    if not text.lstrip().startswith("{") or not _is_valid_json(text):
        return None
    decoder, members, end = _build_decoder(), [], 0
    while (delimiter := _PUNCTUATION.match(text, end)) and text[delimiter.end()] == '"':
        key, end = decoder.raw_decode(text, delimiter.end())
        start = _PUNCTUATION.match(text, end).end()
        value, end = decoder.raw_decode(text, start)
        kind = _KINDS_BY_FIRST_CHAR.get(text[start], "number")
        members.append(
            (key, kind, value if kind in ("string", "null") else text[start:end])
        )
    return members


def _build_decoder(unique_keys: bool = False) -> json.JSONDecoder:
    """Build a strict decoder that keeps numbers as strings and does not materialize objects."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def check_keys(pairs: list[tuple[str, object]]) -> None:
        if unique_keys and len(dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")

    return json.JSONDecoder(
        parse_int=str,
        parse_float=str,
        parse_constant=reject_constant,
        object_pairs_hook=check_keys,
    )


class _WideVariantBuilder(VariantBuilder):
    """Variant builder that supports the four-byte offsets required for values over 16 MB."""

    def _get_integer_size(self, value: int) -> int:
        return max(1, (value.bit_length() + 7) // 8)
