"""Shared SQL fragments used to build the expected results of the sample jobs."""

from __future__ import annotations

from collections.abc import Iterable

from tableferry.queries.sample import DATA_TABLES

INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIMESTAMP_NTZ_PATTERN = DATE_PATTERN + r" ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
TIMESTAMP_TZ_PATTERN = TIMESTAMP_NTZ_PATTERN + r"[+-]\d\d(:\d\d)?"
BOOLEAN_PATTERN = "(?i)t|f|true|false"


def strict_cast_sql(expr: str, pattern: str, sql_type: str) -> str:
    """Return SQL that casts a trimmed string if it matches ``pattern``, or else yields null."""
    trimmed = f"trim({expr}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), TRY_CAST({trimmed} AS {sql_type}), NULL)"


def json_kind_sql(json_type: str) -> str:
    """Return SQL that maps a DuckDB type name to its JSON kind."""
    return f"""CASE WHEN {json_type} = 'VARCHAR' THEN 'string'
                    WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower({json_type}) END"""


def table_stats_sql(tables: Iterable[str]) -> str:
    """Return SQL that computes each table's ``column_names``, ``row_count`` and ``null_cells``."""
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name,
               (SELECT list(column_name) FROM (DESCRIBE {table})) AS column_names,
               (SELECT count(*) FROM {table}) AS row_count,
               list_sum(list_value(*COLUMNS(*)))::BIGINT AS null_cells
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM {table})
        """ for table in tables)


BASE_TABLES_SQL = f"""
SELECT table_schema, table_name, declared IS NOT NULL AS has_columns,
       coalesce(column_names, declared) AS column_names,
       coalesce(row_count, 0) AS row_count, coalesce(null_cells, 0) AS null_cells
FROM catalog_tables
LEFT JOIN (SELECT table_schema, table_name, list(column_name ORDER BY ordinal_position) AS declared
           FROM catalog_columns GROUP BY ALL) USING (table_schema, table_name)
LEFT JOIN ({table_stats_sql(DATA_TABLES)}) USING (table_name)
WHERE table_type = 'BASE TABLE' AND table_schema NOT IN ('information_schema', 'pg_catalog')
"""

CELLS_AS_TEXT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    """ for table in DATA_TABLES)

DATA_COLUMNS_SQL = f"""
SELECT table_name, unnest(column_names) AS column_name, row_count
FROM ({table_stats_sql(DATA_TABLES)})
"""

RUN_CALENDAR_SQL = """
SELECT run_at, row_number() OVER in_order AS run_no, lag(run_at) OVER in_order AS previous_run,
       lead(run_at) OVER in_order AS next_run
FROM (SELECT DISTINCT run_at FROM account_runs)
WINDOW in_order AS (ORDER BY run_at)
"""

RUN_FOLDER_SQL = "strftime(run_at, 'run_%Y%m%d_%H%M%S') AS run_folder"

TRADE_DOCUMENTS_SQL = (
    "SELECT id, details, if(json_valid(details), details, NULL) AS doc FROM trade"
)

PARSED_QUOTES_SQL = r"""
WITH lines AS (
    SELECT DISTINCT file_path, line_no,
           if(json_valid(raw_line) AND ltrim(raw_line) LIKE '{%', raw_line, NULL) AS document
    FROM quote_lines
), members AS (
    SELECT file_path, line_no, lower(key) AS name, value ->> '$' AS text,
           type = 'NULL' OR CASE name
               WHEN 'quote_id' THEN type LIKE '%BIGINT' AND TRY_CAST(text AS BIGINT) IS NOT NULL
               WHEN 'symbol' THEN type = 'VARCHAR'
               WHEN 'quoted_at' THEN TRY_CAST(text AS TIMESTAMP) IS NOT NULL
                   AND regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
               ELSE TRY_CAST(text AS DECIMAL(12, 4)) IS NOT NULL END AS fits
    FROM lines, json_each(document)
    WHERE lower(key) IN ('quote_id', 'symbol', 'bid', 'ask', 'quoted_at')
)
SELECT file_path, line_no,
       CASE WHEN any_value(document) IS NULL THEN 'malformed'
            WHEN count(name) > count(DISTINCT name) THEN 'ambiguous'
            WHEN NOT bool_and(fits) THEN 'bad_value' END AS reason,
       TRY_CAST(max(text) FILTER (name = 'quote_id') AS BIGINT) AS quote_id,
       max(text) FILTER (name = 'symbol') AS symbol,
       TRY_CAST(max(text) FILTER (name = 'bid') AS DECIMAL(12, 4)) AS bid,
       TRY_CAST(max(text) FILTER (name = 'ask') AS DECIMAL(12, 4)) AS ask,
       TRY_CAST(max(text) FILTER (name = 'quoted_at') AS TIMESTAMP) AS quoted_at
FROM lines LEFT JOIN members USING (file_path, line_no) GROUP BY file_path, line_no
"""
