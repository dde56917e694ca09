"""Convert JSON columns into variants or typed rows that the warehouse can query."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from tableferry.functions.columns import column, columns
from tableferry.functions.convert import format_as_text, parse_text
from tableferry.functions.json import (
    json_at,
    json_elements,
    json_scalar,
    parse_variant,
    tag_json_tokens,
)

_NUMBER_PARTS_PATTERN = r"(\d+)\.?(\d*)[eE]?(.*)"


def json_to_variant(
    df: DataFrame, json_columns: Iterable[str], allow_large: bool = True
) -> DataFrame:
    """Parse JSON string columns into variants, keeping JSON null distinct from SQL null.

    Invalid JSON, or JSON with duplicate keys, yields a null variant and is preserved in a new
    ``<name>_invalid`` column, so neither the row nor the text is lost.

    If ``has_large_json`` found nothing beyond the limits of Spark's parser in the stored rows,
    disable ``allow_large`` to keep Python UDFs out of the query plan.
    """
    for name in json_columns:
        invalid_col = f"{name}_invalid"
        df = df.withColumns(
            {name: parse_variant(column(name), allow_large), invalid_col: column(name)}
        )
        df = df.withColumn(
            invalid_col, F.when(column(name).isNull(), column(invalid_col))
        )
    return df


def explode_json_array(
    df: DataFrame,
    parent_key: Sequence[str],
    json_column: str,
    path: str,
    schema: StructType,
    position: str = "position",
) -> DataFrame:
    """Explode the array at ``path`` into rows of parent key, 1-based position and element fields.

    Fields match element members by case-sensitive name, and are null unless the member has the
    expected JSON kind and converts to the field's type. A non-object element still produces a row.
    """
    json_text = format_as_text(column(json_column), df.schema[json_column].dataType)
    tagged_path = re.sub(r"\.([^.\[]+)|\['([^']*)'\]", r"['|\1\2']", path)
    documents_df = df.select(
        *columns(parent_key),
        parse_variant(tag_json_tokens(json_text)).alias("_document"),
    )
    elements_df = documents_df.select(
        *columns(parent_key),
        F.posexplode(json_elements(json_at(F.col("_document"), tagged_path))).alias(
            "_place", "_element"
        ),
    )
    raw_fields_df = elements_df.withColumns(
        {f"_text_{i}": _extract_field_text(f) for i, f in enumerate(schema)}
    )
    return raw_fields_df.select(
        *columns(parent_key),
        (F.col("_place") + 1).alias(position),
        *[
            _cast_json_text(F.col(f"_text_{i}"), f.dataType).alias(f.name)
            for i, f in enumerate(schema)
        ],
    )


def _extract_field_text(field: StructField) -> Column:
    """Extract a member's original text from a tagged element, or null if its JSON kind is wrong."""
    element = F.col("_element")
    path = f"$['|{field.name}']"
    if isinstance(field.dataType, BooleanType):
        return json_scalar(element, path, "boolean")
    tagged_text = json_scalar(element, path, "string")
    if isinstance(field.dataType, NumericType):
        return F.when(
            ~tagged_text.startswith("|"), F.substring_index(tagged_text, "|", 1)
        )
    return F.when(tagged_text.startswith("|"), F.substr(tagged_text, F.lit(2)))


def _cast_json_text(text: Column, target_type: DataType) -> Column:
    if not isinstance(target_type, IntegralType):
        return parse_text(text, target_type)
    # A number is an integer if no non-zero fractional digits remain after applying its exponent.
    integer_part, fraction_part, exponent_text = (
        F.regexp_extract(text, _NUMBER_PARTS_PATTERN, i) for i in (1, 2, 3)
    )
    significant_digits = F.length(
        F.rtrim(F.concat(integer_part, fraction_part), F.lit("0"))
    )
    exponent = F.when(exponent_text == "", 0).otherwise(
        exponent_text.try_cast("double")
    )
    is_integer = (significant_digits == 0) | (
        significant_digits <= F.length(integer_part) + exponent
    )
    exact_value = F.when(
        is_integer, parse_text(text, DecimalType(38, 0)).try_cast(target_type)
    )
    return F.coalesce(parse_text(text, target_type), exact_value)
