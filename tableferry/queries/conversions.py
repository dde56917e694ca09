"""Sample jobs for type conversion, constraint validation and JSON columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.frames import ensure_parallelism, union_all
from tableferry.functions.json import (
    has_large_json,
    json_at,
    json_elements,
    json_kind,
    json_scalar,
)
from tableferry.model import ColumnSpec, Selection
from tableferry.operators import conform, projection, semistructured
from tableferry.operators.profiling import name_columns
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
    FIRST_RUN_ID,
    Workspace,
    read_table,
    read_tables,
)
from tableferry.sources.base import get_declared_columns

INSTRUMENT_COLUMNS = (
    ColumnSpec("id", "bigint", required=True),
    ColumnSpec("symbol", "character varying", 8, required=True),
    ColumnSpec("display_name", "varchar", 30),
    ColumnSpec("currency", "character", 3, required=True),
    ColumnSpec("class_code", "char"),
    ColumnSpec("lot_size", "integer", required=True),
    ColumnSpec("rank_no", "int"),
    ColumnSpec("shares_issued", "bigint"),
    ColumnSpec("price_digits", "smallint"),
    ColumnSpec("par_value", "numeric", precision=12, scale=4),
    ColumnSpec("split_ratio", "decimal"),
    ColumnSpec("beta", "real"),
    ColumnSpec("yield_rate", "double precision"),
    ColumnSpec("listed_on", "date"),
    ColumnSpec("delisted_on", "date"),
    ColumnSpec("reviewed_at", "timestamp without time zone"),
    ColumnSpec("changed_at", "timestamp with time zone"),
    ColumnSpec("is_active", "boolean"),
    ColumnSpec("terms", "json"),
    ColumnSpec("ext_uuid", "uuid"),
    ColumnSpec("settle_period", "interval"),
    ColumnSpec("legacy_code", required=True),
    ColumnSpec("Desk", "text"),
    ColumnSpec("summary", "text"),
)


def project_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the declared columns from the instrument extract, in declared order.

    The catalog, not the extract, defines the target schema.
    """
    instrument = read_table(spark, data_dir, "instrument")
    return projection.project_declared(instrument, INSTRUMENT_COLUMNS)


DECLARED_INSTRUMENT_COLUMNS_SQL = """
SELECT id, symbol, display_name, currency, class_code, lot_size, rank_no, shares_issued,
       price_digits, par_value, split_ratio, beta, yield_rate, listed_on, reviewed_at, changed_at,
       is_active, terms, ext_uuid, settle_period, legacy_code, summary
FROM instrument
"""


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the instrument extract to its declared types, and count invalid values per row.

    Strict casting prevents malformed input from being coerced to a plausible but incorrect value.
    """
    instrument = read_table(spark, data_dir, "instrument")
    return conform.conform_types(instrument, INSTRUMENT_COLUMNS, json_as_text=True)


_CAST_SPECS = {
    "lot_size": (INTEGER_PATTERN, "INT"),
    "rank_no": (INTEGER_PATTERN, "INT"),
    "shares_issued": (INTEGER_PATTERN, "BIGINT"),
    "price_digits": (INTEGER_PATTERN, "SMALLINT"),
    "par_value": (NUMBER_PATTERN, "DECIMAL(12, 4)"),
    "split_ratio": (NUMBER_PATTERN, "DECIMAL(38, 18)"),
    "beta": (NUMBER_PATTERN + "|NaN|-?Infinity", "DOUBLE"),
    "yield_rate": (NUMBER_PATTERN + "|NaN|-?Infinity", "DOUBLE"),
    "listed_on": (DATE_PATTERN, "DATE"),
    "reviewed_at": (TIMESTAMP_NTZ_PATTERN, "TIMESTAMP"),
    "changed_at": (TIMESTAMP_TZ_PATTERN, "TIMESTAMPTZ"),
    "is_active": (BOOLEAN_PATTERN, "BOOLEAN"),
}
_CAST_EXPRS = {
    name: strict_cast_sql(f"i.{name}", *spec) for name, spec in _CAST_SPECS.items()
}
_CAST_EXPRS["terms"] = "if(json_valid(i.terms) AND i.terms <> 'NaN', i.terms, NULL)"
_CAST_FAILED_EXPRS = {
    name: f"(i.{name} IS NOT NULL AND {expr} IS NULL)"
    for name, expr in _CAST_EXPRS.items()
}

TYPED_INSTRUMENTS_SQL = f"""
SELECT id, symbol, display_name, currency, class_code,
       {", ".join(f"{expr} AS {name}" for name, expr in _CAST_EXPRS.items())},
       ext_uuid, settle_period, legacy_code, summary,
       {" + ".join(f"{cast_failed}::INT" for cast_failed in _CAST_FAILED_EXPRS.values())} AS bad_values
FROM instrument i
"""


def conform_fallback_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losslessly encode the employee table's enum, array and binary columns as strings.

    These types have no warehouse type mapping, and the strings can be decoded later.
    """
    column_specs = [
        ColumnSpec("id", "bigint"),
        ColumnSpec("work_mode", "USER-DEFINED"),
        ColumnSpec("skills", "ARRAY"),
        ColumnSpec("badge", "bytea"),
    ]
    employee = read_table(spark, data_dir, "employee")
    return conform.conform_types(employee, column_specs).drop("bad_values")


EMPLOYEE_VALUES_AS_TEXT_SQL = """
SELECT id, work_mode, to_json(skills)::VARCHAR AS skills, hex(badge) AS badge FROM employee
"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations for each declared column of the data tables.

    Run this before a direct copy to see which tables would be rejected, and why.
    """
    tables = read_tables(spark, data_dir, "catalog_columns", *DATA_TABLES)
    specs_by_table = get_declared_columns(
        tables.pop("catalog_columns"), Selection(["employees", "market"])
    )
    return union_all(
        conform.check_constraints(tables[name.name], specs).select(
            *name_columns(name), "*"
        )
        for name, specs in specs_by_table.items()
        if name.name in tables
    )


CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT *, sum(null_violations + length_violations) OVER (PARTITION BY table_schema, table_name) = 0
              AS table_passes
FROM (
    SELECT table_schema, table_name, column_name, is_required,
           if(is_required, row_count - count(cell), 0) AS null_violations,
           count(*) FILTER (length(cell) > character_maximum_length) AS length_violations,
           row_count
    FROM (SELECT *, upper(is_nullable) IS DISTINCT FROM 'YES' AS is_required FROM catalog_columns)
    JOIN ({DATA_COLUMNS_SQL}) USING (table_name, column_name)
    LEFT JOIN ({CELLS_AS_TEXT_SQL}) USING (table_name, column_name)
    WHERE table_schema IN ('employees', 'market')
    GROUP BY table_schema, table_name, column_name, is_required, row_count
)
"""


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid instruments, quarantine the rest, and report each row's destination and errors.

    This avoids rejecting an entire table because of a few invalid rows.
    """
    workspace = Workspace(spark)
    selected_columns = {
        "id",
        "symbol",
        "display_name",
        "currency",
        "lot_size",
        "par_value",
        "terms",
    }
    column_specs = [
        spec for spec in INSTRUMENT_COLUMNS if spec.name in selected_columns
    ]
    target = workspace.table("instrument")
    quarantine = workspace.table("instrument_quarantine")
    instrument = read_table(spark, data_dir, "instrument")
    conform.load_with_quarantine(
        instrument, column_specs, target, quarantine, FIRST_RUN_ID
    )
    quarantined_df = quarantine.read().select(
        "id", F.lit("quarantine").alias("destination"), "reasons"
    )
    return quarantined_df.union(target.read().select("id", F.lit("target"), F.array()))


INSTRUMENT_FAILURES_SQL = f"""
SELECT id, if(reasons = [], 'target', 'quarantine') AS destination, reasons
FROM (
    SELECT id, list_sort(list_distinct([
        if(symbol IS NULL, 'symbol:missing', NULL),
        if(length(symbol) > 8, 'symbol:too_long', NULL),
        if(length(display_name) > 30, 'display_name:too_long', NULL),
        if(currency IS NULL, 'currency:missing', NULL),
        if(length(currency) > 3, 'currency:too_long', NULL),
        if(lot_size IS NULL, 'lot_size:missing', NULL),
        if({_CAST_FAILED_EXPRS["lot_size"]}, 'lot_size:bad_value', NULL),
        if({_CAST_FAILED_EXPRS["par_value"]}, 'par_value:bad_value', NULL),
        if({_CAST_FAILED_EXPRS["terms"]}, 'terms:bad_value', NULL)])) AS reasons
    FROM instrument i
)
"""


def json_to_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trades with ``details`` as a VARIANT column, and query it by JSON path.

    The JSON is parsed once at load time instead of on every query.
    """
    target = Workspace(spark).table("trade")
    trade = read_table(spark, data_dir, "trade")
    details = F.col("details")
    has_large_documents = has_large_json(trade, details)
    target.replace(
        semistructured.json_to_variant(
            ensure_parallelism(trade), ["details"], has_large_documents
        )
    )
    kind = F.when(F.isnotnull("details_invalid"), "invalid").otherwise(
        json_kind(details)
    )
    return target.read().select(
        "id",
        kind.alias("json_kind"),
        json_scalar(details, "$.channel", "string").alias("channel"),
        json_scalar(details, "$.venue.code", "string").alias("venue_code"),
        json_scalar(details, "$.venue.lit", "boolean", "boolean").alias("is_lit"),
        F.array_size(json_elements(json_at(details, "$.fills"))).alias("fill_count"),
    )


TRADE_DETAILS_BY_PATH_SQL = f"""
SELECT id, if(details IS NOT NULL AND doc IS NULL, 'invalid', {json_kind_sql("json_type(doc)")})
               AS json_kind,
       if(json_type(doc, '$.channel') = 'VARCHAR', doc ->> '$.channel', NULL) AS channel,
       if(json_type(doc, '$.venue.code') = 'VARCHAR', doc ->> '$.venue.code', NULL) AS venue_code,
       if(json_type(doc, '$.venue.lit') = 'BOOLEAN', (doc ->> '$.venue.lit') = 'true', NULL)
           AS is_lit,
       if(json_type(doc, '$.fills') = 'ARRAY', json_array_length(doc, '$.fills')::INT, NULL)
           AS fill_count
FROM ({TRADE_DOCUMENTS_SQL})
"""


def json_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the fills nested in each trade's details into a child table.

    Reporting tools can join tables, but rarely support nested arrays.
    """
    trade = read_table(spark, data_dir, "trade").select(
        F.col("id").alias("trade_id"), "details"
    )
    fill_schema = StructType.fromDDL("qty bigint, px decimal(12,4)")
    fills = semistructured.explode_json_array(
        ensure_parallelism(trade.dropna()),
        ["trade_id"],
        "details",
        "$.fills",
        fill_schema,
        position="fill_no",
    )
    target = Workspace(spark).table("trade_fill")
    target.replace(fills)
    return target.read()


TRADE_FILLS_SQL = f"""
SELECT trade_id, fill_no::INT AS fill_no,
       if(json_type(fill, '$.qty') <> 'VARCHAR' AND TRY_CAST(fill ->> '$.qty' AS DOUBLE) % 1 = 0,
          TRY_CAST(fill ->> '$.qty' AS BIGINT), NULL) AS qty,
       if(json_type(fill, '$.px') <> 'VARCHAR', TRY_CAST(fill ->> '$.px' AS DECIMAL(12, 4)), NULL)
           AS px
FROM (SELECT id AS trade_id, unnest(fills) AS fill, generate_subscripts(fills, 1) AS fill_no
      FROM (SELECT id, json_extract(doc, '$.fills[*]') AS fills FROM ({TRADE_DOCUMENTS_SQL})))
"""
