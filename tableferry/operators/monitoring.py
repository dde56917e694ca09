"""Learn volume baselines and data quality rules from a table to detect anomalous loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tableferry.frames import create_local_df, union_all
from tableferry.functions.columns import explode_records, column
from tableferry.functions.convert import format_as_text

NOT_NULL = "not_null"
IN_RANGE = "in_range"
KNOWN_VALUE = "known_value"

# The volume model has one intercept per weekday and one shared slope.
_NUM_MODEL_PARAMS = 8
_MIN_TRAINING_DAYS = 14


def detect_volume_anomalies(
    df: DataFrame, time_column: str, scored_days: int = 28, tolerance: float = 3.0
) -> DataFrame:
    """Score the last ``scored_days`` daily row counts against a model fitted to all earlier days.

    The model is a least-squares fit with one intercept per weekday and a shared slope. A day is an
    anomaly if it deviates by more than ``tolerance`` residual standard deviations. Days without
    rows count as 0. With fewer than 14 training days the result is empty.

    The table is aggregated to daily counts first, so the windows process one row per calendar day.
    """
    counts_df = (
        df.groupBy(column(time_column).cast("date").alias("day")).count().dropna()
    )
    gap_end = F.coalesce(
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), F.col("day")
    )
    daily_df = counts_df.withColumn("until", gap_end).withColumn(
        "ds", F.explode(F.sequence("day", "until"))
    )

    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.dayofweek("ds"))
    daily_df = daily_df.select(
        "ds",
        F.when(F.col("ds") == F.col("day"), F.col("count"))
        .otherwise(0)
        .alias("row_count"),
        F.datediff("ds", F.max("ds").over(global_window)).alias("x"),
    )
    x, y = F.col("x"), F.col("row_count")
    is_training = x <= -scored_days

    def training_sum(value: Column) -> Column:
        return F.sum(F.when(is_training, value)).over(global_window)

    # Centring both variables within each weekday removes the intercepts and isolates the slope.
    daily_df = daily_df.withColumns(
        {
            "dx": x - F.avg(F.when(is_training, x)).over(weekday_window),
            "level": F.avg(F.when(is_training, y)).over(weekday_window),
        }
    )
    dx, weekday_mean = F.col("dx"), F.col("level")
    slope = F.try_divide(training_sum(dx * (y - weekday_mean)), training_sum(dx * dx))
    daily_df = daily_df.withColumns(
        {
            "expected_rows": weekday_mean + slope * dx,
            "training_days": training_sum(F.lit(1)),
        }
    )

    residual = y - F.col("expected_rows")
    variance = F.try_divide(
        training_sum(residual * residual), F.col("training_days") - _NUM_MODEL_PARAMS
    )
    daily_df = daily_df.withColumn(
        "is_anomaly", F.abs(residual) > tolerance * F.sqrt(variance)
    )
    scored_df = daily_df.where(
        ~is_training & (F.col("training_days") >= _MIN_TRAINING_DAYS)
    )
    return scored_df.select("ds", "row_count", "expected_rows", "is_anomaly")


def learn_rules(
    df: DataFrame, ranges: Sequence[str] = (), categories: Sequence[str] = ()
) -> DataFrame:
    """Infer data quality rules that every row of ``df`` satisfies, as rows to store in a table.

    ``not_null`` is inferred for each column without nulls, ``in_range`` (``low`` to ``high``) for
    each column in ``ranges``, and ``known_value`` (one row per ``value``) for each column in
    ``categories``. The last two require at least one non-null value.
    """
    null_string = F.lit(None).cast("string")

    def build_rule(
        name: str, rule_name: str, is_satisfied: Column, low: Column, high: Column
    ) -> dict:
        return {
            "column_name": name,
            "rule_name": rule_name,
            "low": low,
            "high": high,
            "holds": is_satisfied,
        }

    def to_text(name: str, value: Column) -> Column:
        return format_as_text(value, df.schema[name].dataType)

    records = [
        build_rule(
            name,
            NOT_NULL,
            F.count_if(column(name).isNull()) == 0,
            null_string,
            null_string,
        )
        for name in df.columns
    ]
    for name in ranges:
        low, high = (
            to_text(name, agg_func(column(name))) for agg_func in (F.min, F.max)
        )
        records.append(build_rule(name, IN_RANGE, low.isNotNull(), low, high))
    rules_df = (
        df.agg(explode_records(records))
        .where("holds")
        .drop("holds")
        .withColumn("value", null_string)
    )
    for name in categories:
        known_values_df = (
            df.select(to_text(name, column(name)).alias("value")).dropna().distinct()
        )
        known_values_df = known_values_df.withColumns(
            {"column_name": F.lit(name), "rule_name": F.lit(KNOWN_VALUE)}
        )
        rules_df = rules_df.unionByName(known_values_df, allowMissingColumns=True)
    return rules_df


def apply_rules(df: DataFrame, rules_df: DataFrame, batch_column: str) -> DataFrame:
    """Return ``row_count`` and ``violations`` for each rule and each value of ``batch_column``.

    Known values are joined rather than collected, so high-cardinality columns are supported.
    """
    rules = (
        rules_df.select("column_name", "rule_name", "low", "high").distinct().collect()
    )
    report_schema = (
        "column_name string, rule_name string, row_count bigint, violations bigint"
    )
    empty_df = create_local_df(df.sparkSession, [], report_schema).select(
        F.lit(None).cast(df.schema[batch_column].dataType).alias(batch_column), "*"
    )
    report_dfs = [
        _count_unknown_values(df, rules_df, rule, batch_column)
        for rule in rules
        if rule.rule_name == KNOWN_VALUE
    ]
    if row_level_rules := [rule for rule in rules if rule.rule_name != KNOWN_VALUE]:
        records = [
            _record(r, F.count("*"), F.count_if(_violates_rule(df, r)))
            for r in row_level_rules
        ]
        report_dfs.append(
            df.groupBy(column(batch_column)).agg(explode_records(records))
        )
    return union_all([empty_df, *report_dfs])


def _record(rule: Row, row_count: Column, violations: Column) -> dict:
    rule_fields = {"column_name": rule.column_name, "rule_name": rule.rule_name}
    return {**rule_fields, "row_count": row_count, "violations": violations}


def _violates_rule(df: DataFrame, rule: Row) -> Column:
    value = column(rule.column_name)
    if rule.rule_name == NOT_NULL:
        return value.isNull()
    data_type = df.schema[rule.column_name].dataType
    return ~value.between(
        F.lit(rule.low).cast(data_type), F.lit(rule.high).cast(data_type)
    )


def _count_unknown_values(
    df: DataFrame, rules_df: DataFrame, rule: Row, batch_column: str
) -> DataFrame:
    name = rule.column_name
    known_values_df = rules_df.where(
        (F.col("column_name") == name) & (F.col("rule_name") == KNOWN_VALUE)
    )
    value = format_as_text(column(name), df.schema[name].dataType)
    value_counts_df = df.groupBy(column(batch_column), value.alias("_value")).agg(
        F.count("*").alias("_rows")
    )
    joined_df = value_counts_df.join(
        known_values_df.select(F.col("value").alias("_known")),
        F.col("_value") == F.col("_known"),
        "left",
    )
    unknown_count = F.when(
        F.isnotnull("_value") & F.isnull("_known"), F.col("_rows")
    ).otherwise(0)
    return joined_df.groupBy(column(batch_column)).agg(
        explode_records([_record(rule, F.sum("_rows"), F.sum(unknown_count))])
    )
