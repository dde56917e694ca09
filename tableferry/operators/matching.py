"""Detect renamed columns by comparing value profiles.

Loading by name drops a renamed column and fills its target with nulls. A column's profile consists
of three histograms over its values as strings: character patterns, lengths and bigrams.
Histograms have a fixed number of buckets, so a profile stays small regardless of table size.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.frames import create_local_df
from tableferry.functions.columns import explode_records, column, columns, evaluate_once
from tableferry.functions.convert import format_as_text

_ALPHANUMERIC_CHARS = ascii_uppercase + ascii_lowercase + digits
_CHAR_CLASSES = (
    "A" * len(ascii_uppercase) + "a" * len(ascii_lowercase) + "9" * len(digits)
)

_NUM_BUCKETS = 1_024
_NUM_HISTOGRAMS = 3
_PROPOSAL_SCHEMA = (
    "source_column string, target_column string, similarity double, margin double"
)


def build_column_profiles(df: DataFrame) -> DataFrame:
    """Return each column's profile as rows of ``column_name``, ``cell`` (bucket) and ``share``.

    Values are weighted by the log of their count so that one very frequent value cannot dominate.
    """
    values_df = df.select(
        explode_records(
            {
                "column_name": field.name,
                "text": format_as_text(column(field.name), field.dataType),
            }
            for field in df.schema
        )
    )
    weights_df = (
        values_df.dropna()
        .groupBy("column_name", "text")
        .agg(F.log1p(F.count("*")).alias("weight"))
        .select(
            "column_name",
            "weight",
            F.explode(_histogram_buckets(F.col("text"))).alias("cell"),
        )
        .groupBy("column_name", "cell")
        .agg(F.sum("weight").alias("weight"))
    )
    histogram_window = Window.partitionBy(
        "column_name", F.floor(F.col("cell") / _NUM_BUCKETS)
    )
    share = F.col("weight") / F.sum("weight").over(histogram_window)
    return weights_df.select("column_name", "cell", share.alias("share"))


def _histogram_buckets(text: Column) -> Column:
    """Return the array of histogram buckets that a value contributes to."""

    def hash_to_bucket(histogram_index: int, feature: Column) -> Column:
        return (
            F.pmod(F.hash(feature), F.lit(_NUM_BUCKETS))
            + histogram_index * _NUM_BUCKETS
        )

    char_classes = F.translate(text, _ALPHANUMERIC_CHARS, _CHAR_CLASSES)
    pattern = F.regexp_replace(char_classes, r"([Aa9])\1++", "$1")
    padded = F.concat(F.lit(" "), text, F.lit(" ")).cast("binary")

    def hash_bigrams(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(data) - 1)
        return F.transform(
            starts, lambda start: hash_to_bucket(2, F.substr(data, start, F.lit(2)))
        )

    length_bin = F.floor(F.log2(F.length(text) + 1) * 4)
    return F.concat(
        F.array(hash_to_bucket(0, pattern), hash_to_bucket(1, length_bin)),
        evaluate_once(padded, hash_bigrams),
    )


def propose_renames(
    extract_df: DataFrame,
    profiles_df: DataFrame,
    target_columns: Iterable[str],
    min_similarity: float = 0.75,
) -> DataFrame:
    """Suggest a target column for each column of ``extract_df`` that has no match by name.

    Only target columns missing from the extract are candidates. ``similarity``, from 0 to 1, is the
    overlap of the two profiles, and ``margin`` is its lead over the next candidate.
    ``target_column`` is null unless the pair is a mutual best match and reaches ``min_similarity``.
    """
    spark = extract_df.sparkSession
    target_names = {name.lower(): name for name in target_columns}
    source_names = {name.lower() for name in extract_df.columns}
    unmatched_cols = [
        name for name in extract_df.columns if name.lower() not in target_names
    ]
    if not unmatched_cols:
        return create_local_df(spark, [], _PROPOSAL_SCHEMA)
    missing_cols = [
        name
        for lower_name, name in target_names.items()
        if lower_name not in source_names
    ]

    source_profiles_df = build_column_profiles(
        extract_df.select(*columns(unmatched_cols))
    ).toDF("source_column", "cell", "offered")
    target_profiles_df = profiles_df.where(F.col("column_name").isin(missing_cols))
    scores_df = (
        source_profiles_df.join(target_profiles_df, "cell")
        .groupBy("source_column", "column_name")
        .agg(
            F.round(F.sum(F.least("offered", "share")) / _NUM_HISTOGRAMS, 6).alias(
                "similarity"
            )
        )
    )
    similarity = F.col("similarity")
    source_window = Window.partitionBy("source_column").orderBy(
        similarity.desc(), "column_name"
    )
    target_window = Window.partitionBy("column_name").orderBy(
        similarity.desc(), "source_column"
    )
    is_match = (F.row_number().over(target_window) == 1) & (
        similarity >= min_similarity
    )
    ranked_df = scores_df.select(
        "source_column",
        F.when(is_match, F.col("column_name")).alias("target_column"),
        similarity,
        F.round(similarity - F.lead(similarity, 1, 0.0).over(source_window), 6).alias(
            "margin"
        ),
        F.row_number().over(source_window).alias("place"),
    )
    best_matches_df = ranked_df.where(F.col("place") == 1).drop("place")
    unmatched_df = create_local_df(
        spark, [(name,) for name in unmatched_cols], "source_column string"
    )
    return unmatched_df.join(best_matches_df, "source_column", "left").fillna(
        0.0, ["similarity", "margin"]
    )
