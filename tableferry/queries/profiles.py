"""Sample profiling jobs: type inference, key discovery, statistics and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.frames import union_all
from tableferry.operators import (
    hierarchy,
    inference,
    monitoring,
    profiling,
    reconcile,
    references,
    sketches,
)
from tableferry.operators.json_lines import LINE_KEY
from tableferry.queries.fragments import (
    BOOLEAN_PATTERN,
    CELLS_AS_TEXT_SQL,
    DATA_COLUMNS_SQL,
    DATE_PATTERN,
    TIMESTAMP_TZ_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    TIMESTAMP_NTZ_PATTERN,
    TRADE_DOCUMENTS_SQL,
    json_kind_sql,
    strict_cast_sql,
)
from tableferry.queries.sample import (
    DATA_TABLES,
    TRADE_COLUMNS,
    AccountRuns,
    Workspace,
    report_per_table,
    read_table,
    read_tables,
)

# Foreign keys of the sample database, as (child table, child column, parent table).
FOREIGN_KEYS = (
    ("salary", "employee_id", "employee"),
    ("department_employee", "employee_id", "employee"),
    ("employee", "manager_id", "employee"),
    ("department_employee", "department_id", "department"),
    ("trade", "instrument_id", "instrument"),
    ("trade", "account_id", "account"),
)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type for each string column of ``instrument`` and count nonconforming values.

    This provides an initial schema for an extract delivered without one.
    """
    instrument_df = read_table(spark, data_dir, "instrument")
    return inference.infer_column_types(instrument_df, instrument_df.drop("id").columns)


_PLAIN_NUMBER_SQL = r"if(regexp_matches(cell, '^ *[+-]?0\d'), NULL, cell)"

INSTRUMENT_COLUMN_TYPES_SQL = f"""
WITH fitting AS (
    SELECT column_name, count(cell) AS value_count, [
        count({strict_cast_sql("cell", BOOLEAN_PATTERN, "BOOLEAN")}),
        count({strict_cast_sql(_PLAIN_NUMBER_SQL, INTEGER_PATTERN, "BIGINT")}),
        count({strict_cast_sql(_PLAIN_NUMBER_SQL, NUMBER_PATTERN, "DOUBLE")}),
        count({strict_cast_sql("cell", DATE_PATTERN, "DATE")}),
        count({strict_cast_sql("cell", TIMESTAMP_NTZ_PATTERN, "TIMESTAMP")}),
        count({strict_cast_sql("cell", TIMESTAMP_TZ_PATTERN, "TIMESTAMPTZ")}),
        count(*) FILTER (cell[1] IN ('[', '{{') AND json_valid(cell)),
        count(cell)] AS fits
    FROM (SELECT column_name, nullif(trim(cell, ' '), '') AS cell
          FROM ({DATA_COLUMNS_SQL}) LEFT JOIN ({CELLS_AS_TEXT_SQL}) USING (table_name, column_name)
          WHERE table_name = 'instrument' AND column_name <> 'id')
    GROUP BY column_name
), chosen AS (
    SELECT *, if(value_count = 0, 8,
                 list_position([n * 100 >= value_count * 95 FOR n IN fits], true)) AS place
    FROM fitting
)
SELECT column_name,
       ['boolean', 'bigint', 'double', 'date', 'timestamp_ntz', 'timestamp', 'variant', 'string']
           [place] AS inferred_type,
       value_count, value_count - fits[place] AS misfit_count
FROM chosen
"""


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the quote feeds' JSON columns, with their case variants and first and last seen times.

    Feeds add keys and change their case without notice; this shows the schema a target needs.
    """
    lines_df = read_table(spark, data_dir, "quote_lines").select(
        *LINE_KEY, "written_at", "raw_line"
    )
    return inference.infer_json_columns(lines_df.distinct(), "raw_line", "written_at")


QUOTE_COLUMNS_SQL = f"""
SELECT lower(key) AS column_name, {json_kind_sql("type")} AS json_kind,
       count(DISTINCT (file_path, line_no)) AS line_count,
       list_sort(list(DISTINCT key)) AS spellings,
       min(written_at) AS first_seen, max(written_at) AS last_seen
FROM quote_lines, json_each(if(json_valid(raw_line) AND ltrim(raw_line)[1] = '{{', raw_line, NULL))
WHERE list_unique(json_keys(json)) = len(json_keys(json))
GROUP BY ALL
"""


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each JSON kind at every path in ``trade.details``.

    This shows which paths are consistent enough to be promoted to columns.
    """
    paths_df = inference.profile_json_paths(
        read_table(spark, data_dir, "trade"), "details"
    )
    return paths_df.withColumnRenamed("document_count", "trade_count")


TRADE_DETAIL_PATHS_SQL = rf"""
SELECT regexp_replace(fullkey, '\[\d+\]', '[]', 'g') AS json_path,
       {json_kind_sql("type")} AS json_kind,
       count(*) AS value_count, count(DISTINCT trades.id) AS trade_count
FROM ({TRADE_DOCUMENTS_SQL}) trades, json_tree(doc) GROUP BY ALL
"""


def decimal_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the integer and fractional digits required by the monetary and ratio columns.

    A warehouse's default numeric type may round these values or overflow.
    """
    columns_by_table = {
        "salary": ["amount"],
        "trade": ["price"],
        "instrument": ["par_value", "split_ratio"],
    }
    tables = read_tables(spark, data_dir, *columns_by_table)
    return report_per_table(
        {
            name: tables[name].select(*columns)
            for name, columns in columns_by_table.items()
        },
        lambda df: profiling.audit_decimals(df, df.columns),
    )


REQUIRED_PRECISION_SQL = rf"""
SELECT table_name, column_name, count(whole) AS value_count,
       max(whole)::INT AS integer_digits, max(fraction)::INT AS fraction_digits,
       count(*) FILTER (fraction > 0) AS fractional_values,
       count(*) FILTER (whole > 20 OR fraction > 18) AS unfit_values
FROM (
    SELECT table_name, column_name,
           if(regexp_full_match(cell, ' *[+-]?\d+(\.\d+)? *'), trim(cell), NULL) AS number,
           length(regexp_extract(number, '^[+-]?0*(\d*)', 1)) AS whole,
           length(regexp_extract(number, '\.(\d*?)0*$', 1)) AS fraction
    FROM ({DATA_COLUMNS_SQL}) LEFT JOIN ({CELLS_AS_TEXT_SQL}) USING (table_name, column_name)
    WHERE column_name IN ('amount', 'price', 'par_value', 'split_ratio')
) GROUP BY ALL
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts, distinct counts and lengths for every column of three tables.

    Profiles help size target columns, and can be compared between source and target.
    """
    tables = read_tables(spark, data_dir, "employee", "salary", "trade")
    return report_per_table(tables, profiling.profile_columns)


_PROFILED_COLUMNS = {
    "employee": (
        "id birth_date first_name last_name work_mode hire_date manager_id skills badge notes"
    ),
    "salary": "employee_id amount from_date to_date",
    "trade": " ".join(TRADE_COLUMNS),
}
_LENGTH_EXPRS = {
    **{
        name: f"length({name})"
        for name in ("first_name", "last_name", "work_mode", "notes")
    },
    **{name: f"length({name})" for name in ("skills", "side", "details")},
    "badge": "octet_length(badge)",
}

COLUMN_STATISTICS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
           min({_LENGTH_EXPRS.get(name, "NULL")})::INT AS min_length,
           max({_LENGTH_EXPRS.get(name, "NULL")})::INT AS max_length
    FROM {table}
    """ for table, columns in _PROFILED_COLUMNS.items() for name in columns.split())


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the candidate keys of up to three columns in four tables.

    Replication does not preserve primary keys, but a merge requires one.
    """
    tables = read_tables(
        spark, data_dir, "department_employee", "salary", "account_runs", "trade"
    )
    return report_per_table(tables, profiling.discover_keys)


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate foreign keys: columns whose values nearly all occur in a unique column.

    Replication does not preserve foreign keys, and reporting tools need them for joins.
    """
    return references.discover_references(read_tables(spark, data_dir, *DATA_TABLES))


_COLUMN_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS t, c, v, column_type = 'VARCHAR' AS is_text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    JOIN (DESCRIBE {table}) ON c = column_name
    WHERE column_type IN ('VARCHAR', 'TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')"""
    for table in DATA_TABLES
)

INCLUSION_DEPENDENCIES_SQL = f"""
WITH cells AS ({_COLUMN_VALUES_SQL}), sizes AS (
    SELECT t, c, count(v) AS n, count(DISTINCT v) = count(*) AS is_key FROM cells GROUP BY ALL
), sized AS (SELECT * FROM cells JOIN sizes USING (t, c))
SELECT a.t AS child_table, a.c AS child_column, b.t AS parent_table, b.c AS parent_column,
       a.n AS child_values, count(*) AS matched_values, count(DISTINCT v) AS matched_keys,
       b.n AS parent_rows
FROM sized a JOIN (FROM sized WHERE is_key) b USING (v, is_text)
WHERE (a.t, a.c) != (b.t, b.c) GROUP BY ALL HAVING 100 * count(*) >= 95 * a.n
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows for each foreign key of the sample database.

    Tables are copied at different times, and the warehouse does not enforce referential integrity.
    """
    runs = AccountRuns(spark, data_dir)
    tables = {
        **read_tables(spark, data_dir, *DATA_TABLES),
        "account": runs.at(runs.latest),
    }
    return union_all(
        reconcile.count_orphans(tables[child], fk_column, tables[parent], "id").select(
            F.lit(child).alias("child_table"),
            F.lit(fk_column).alias("child_column"),
            "*",
        )
        for child, fk_column, parent in FOREIGN_KEYS
    )


ORPHAN_COUNTS_SQL = (
    "WITH account AS (SELECT id FROM account_runs QUALIFY run_at = max(run_at) OVER ())"
) + " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{fk_column}' AS child_column, count(*) AS child_rows,
           count(*) - count(c.{fk_column}) AS null_rows,
           count(c.{fk_column}) FILTER (p.id IS NULL) AS orphan_rows,
           count(DISTINCT c.{fk_column}) FILTER (p.id IS NULL) AS orphan_keys
    FROM {child} c LEFT JOIN (SELECT DISTINCT id FROM {parent}) p ON p.id = c.{fk_column}
    """ for child, fk_column, parent in FOREIGN_KEYS
)


def stage_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged quote files with their storage event notifications.

    This finds files that auto-ingest would miss, and notifications whose file is missing.
    """
    tables = read_tables(spark, data_dir, "quote_lines", "stage_notices")
    return reconcile.audit_stage_files(tables["quote_lines"], tables["stage_notices"])


STAGE_FILE_AUDIT_SQL = """
SELECT file_path,
       CASE WHEN lines IS NULL THEN 'missing' WHEN notices IS NULL THEN 'unannounced' ELSE 'ok' END
           AS file_state,
       coalesce(lines, 0) AS line_count, coalesce(copies - lines, 0) AS repeated_lines,
       coalesce(notices, 0) AS notice_count, first_received_at
FROM (SELECT file_path, count(DISTINCT line_no) AS lines, count(*) AS copies
      FROM quote_lines GROUP BY ALL)
FULL JOIN (SELECT file_path, count(DISTINCT notice_id) AS notices,
                  min(received_at) AS first_received_at
           FROM stage_notices WHERE event_name = 'created' AND file_path IS NOT NULL GROUP BY ALL)
USING (file_path)
"""


def parent_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a topological load order that inserts managers before their reports.

    A target that enforces foreign keys requires parent rows to be inserted first.
    """
    return hierarchy.compute_load_order(
        read_table(spark, data_dir, "employee"), "id", "manager_id"
    )


MANAGER_CHAINS_SQL = """
WITH RECURSIVE chains AS (
    SELECT id, manager_id IS NULL AS is_ok, 0 AS wave, id AS top FROM employee
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT id FROM employee)
    UNION ALL
    SELECT e.id, is_ok, wave + 1, top FROM chains JOIN employee e ON e.manager_id = chains.id
)
SELECT id, CASE is_ok WHEN true THEN 'ok' WHEN false THEN 'missing_parent' ELSE 'cycle' END
               AS chain_state,
       if(is_ok, wave, NULL) AS load_wave, if(is_ok, top, NULL) AS root_id
FROM employee LEFT JOIN chains USING (id)
"""


def estimate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for every column of three tables.

    The estimates are cheap enough to compute after every load.
    """
    tables = read_tables(spark, data_dir, "trade", "account_runs", "instrument")
    return report_per_table(tables, sketches.estimate_distinct_counts)


def estimate_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and instruments that appear in roughly 1% or more of the trades.

    Hot keys cause data skew in any job that partitions the table by these columns.
    """
    trade_df = read_table(spark, data_dir, "trade")
    return sketches.estimate_hot_keys(trade_df, ["account_id", "instrument_id"])


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trade count for each of the last 28 days with a historical baseline.

    An outage or a duplicate load shows up as a large deviation from that weekday's baseline.
    """
    return monitoring.detect_volume_anomalies(
        read_table(spark, data_dir, "trade"), "executed_at"
    )


def learned_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn data quality rules from the loaded trades, store them, and validate each update batch.

    The rules catch values that satisfy the declared constraints but are new to the table.
    """
    trade_df, updates_df = read_tables(
        spark, data_dir, "trade", "trade_updates"
    ).values()
    rules_table = Workspace(spark).table("trade_rules")
    rules_table.replace(
        monitoring.learn_rules(
            trade_df, ranges=["quantity", "price"], categories=["side"]
        )
    )
    return monitoring.apply_rules(updates_df, rules_table.read(), "batch_no")


# Candidate rules, as (column, rule name, condition for learning the rule, violation condition).
_RULE_SPECS = [
    *((c, "not_null", f"count({c}) = count(*)", f"{c} IS NULL") for c in TRADE_COLUMNS),
    *(
        (
            c,
            "in_range",
            f"count({c}) > 0",
            f"{c} NOT BETWEEN (SELECT min({c}) FROM trade) AND (SELECT max({c}) FROM trade)",
        )
        for c in ("quantity", "price")
    ),
    (
        "side",
        "known_value",
        "count(side) > 0",
        "side NOT IN (FROM trade SELECT side WHERE side NOTNULL)",
    ),
]

RULE_VIOLATIONS_SQL = " UNION ALL ".join(f"""
    SELECT batch_no, '{name}' AS column_name, '{rule}' AS rule_name, count(*) AS row_count,
           count(*) FILTER ({is_violated}) AS violations
    FROM trade_updates WHERE (SELECT {is_learned} FROM trade) GROUP BY batch_no
    """ for name, rule, is_learned, is_violated in _RULE_SPECS)
