"""SQL dialects: database-specific catalog queries, column types and transaction isolation."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.errors import SchemaMismatchError
from tableferry.model import ColumnSpec, TableName

# Field metadata key that marks a string column as containing JSON.
IS_JSON_KEY = "is_json"


def quote(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def quote_table_name(table: TableName) -> str:
    return f"{quote(table.schema)}.{quote(table.name)}"


class Dialect:
    """Standard SQL, with ``information_schema`` and double-quoted identifiers."""

    tables_query = (
        "SELECT table_schema, table_name, table_type FROM information_schema.tables"
    )
    columns_query = (
        "SELECT table_schema, table_name, column_name, ordinal_position, data_type, is_nullable,"
        " character_maximum_length, numeric_precision, numeric_scale"
        " FROM information_schema.columns"
    )
    repeatable_read = "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ"

    # SQL to export and import a snapshot, if the database can share one between transactions.
    export_snapshot: str | None = None
    import_snapshot: str | None = None

    # Statement that locks a table against writes, if repeatable reads are lock-based.
    lock_table: str | None = None

    jdbc_class: str | None = None
    # Statement that deletes all rows of a table and can be rolled back.
    clear_table = "DELETE FROM {}"

    # The native JSON type, if any, and the write options it needs to accept strings.
    json_type: str | None = None
    write_options: dict[str, str] = {}

    date_part = "EXTRACT({} FROM {})"

    column_types = {
        BooleanType: "BOOLEAN",
        ByteType: "SMALLINT",
        ShortType: "SMALLINT",
        IntegerType: "INTEGER",
        LongType: "BIGINT",
        FloatType: "REAL",
        DoubleType: "DOUBLE PRECISION",
        DateType: "DATE",
        TimestampNTZType: "TIMESTAMP",
        TimestampType: "TIMESTAMP WITH TIME ZONE",
        StringType: "TEXT",
    }
    max_precision = 38

    def standard_columns(self, columns_df: DataFrame) -> DataFrame:
        """Normalize the result of ``columns_query`` to match ``information_schema.columns``."""
        return columns_df

    def spread_number(self, spec: ColumnSpec) -> str | None:
        """Return an integer SQL expression derived from a column, or None for unsupported types."""
        quoted_name = quote(spec.name)
        sql_type = (spec.data_type or "").lower()
        if sql_type in ("smallint", "integer", "bigint"):
            return quoted_name
        if sql_type != "date" and not sql_type.startswith("timestamp"):
            return None
        weights = {"YEAR": 373, "MONTH": 31, "DAY": 1}
        weights |= {} if sql_type == "date" else {"HOUR": 61, "MINUTE": 1}
        terms = (
            f"{n} * {self.date_part.format(part, quoted_name)}"
            for part, n in weights.items()
        )
        return f"CAST({' + '.join(terms)} AS BIGINT)"

    def can_store(self, data_type: DataType) -> bool:
        if isinstance(data_type, DecimalType):
            return data_type.precision <= self.max_precision
        return type(data_type) in self.column_types

    def create_table(
        self, table: TableName, schema: StructType, primary_key: tuple[str, ...] = ()
    ) -> str:
        """Build CREATE TABLE DDL from a schema, its metadata constraints and a primary key."""
        definitions = []
        for field in schema:
            required = (
                field.metadata.get("required", False) or field.name in primary_key
            )
            sql_type = self.column_type(field, required, field.name in primary_key)
            definitions.append(
                f"{quote(field.name)} {sql_type}{' NOT NULL' if required else ''}"
            )
        if primary_key:
            definitions.append(f"PRIMARY KEY ({', '.join(map(quote, primary_key))})")
        return f"CREATE TABLE {quote_table_name(table)} ({', '.join(definitions)})"

    def column_type(self, field: StructField, required: bool, is_key: bool) -> str:
        data_type = field.dataType
        if not self.can_store(data_type):
            raise SchemaMismatchError(
                f"column {field.name}: no SQL type for {data_type.simpleString()}"
            )
        if isinstance(data_type, DecimalType):
            return f"DECIMAL({data_type.precision},{data_type.scale})"
        if self.json_type and field.metadata.get(IS_JSON_KEY):
            return self.json_type
        if isinstance(data_type, StringType) and "max_length" in field.metadata:
            return f"VARCHAR({field.metadata['max_length']})"
        return self.column_types[type(data_type)]

    def rename_table(self, table: TableName, new_name: str) -> str:
        return f"ALTER TABLE {quote_table_name(table)} RENAME TO {quote(new_name)}"


class Postgres(Dialect):
    """PostgreSQL, which lets multiple connections read from one exported snapshot."""

    export_snapshot = "SELECT pg_export_snapshot()"
    import_snapshot = Dialect.repeatable_read + "; SET TRANSACTION SNAPSHOT '{}'"

    jdbc_class = "org.postgresql.Driver"
    clear_table = "TRUNCATE TABLE {}"
    json_type = "JSONB"
    write_options = {"stringtype": "unspecified"}


class Derby(Dialect):
    """Apache Derby, which ships with Spark and keeps its catalog in the ``SYS`` schema."""

    tables_query = (
        "SELECT s.schemaname AS table_schema, t.tablename AS table_name,"
        " CAST(CASE WHEN t.tabletype = 'T' THEN 'BASE TABLE' ELSE 'OTHER' END AS VARCHAR(10))"
        " AS table_type"
        " FROM sys.systables t JOIN sys.sysschemas s ON s.schemaid = t.schemaid"
    )
    columns_query = (
        "SELECT s.schemaname AS table_schema, t.tablename AS table_name,"
        " c.columnname AS column_name, c.columnnumber AS ordinal_position,"
        " CAST(c.columndatatype AS VARCHAR(128)) AS declaration"
        " FROM sys.syscolumns c JOIN sys.systables t ON t.tableid = c.referenceid"
        " JOIN sys.sysschemas s ON s.schemaid = t.schemaid WHERE t.tabletype = 'T'"
    )
    repeatable_read = "SET ISOLATION REPEATABLE READ"
    lock_table = "LOCK TABLE {} IN SHARE MODE"

    jdbc_class = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    date_part = "{}({})"

    max_precision = 31
    max_varchar = 32_672

    # Maps Derby type names to their standard equivalents.
    _standard_names = {
        "double": "double precision",
        "timestamp": "timestamp without time zone",
        "clob": "text",
        "long varchar": "text",
    }

    def standard_columns(self, columns_df: DataFrame) -> DataFrame:
        """Parse type declarations such as ``DECIMAL(12,2) NOT NULL`` into the standard columns."""
        declaration = F.translate("declaration", ascii_uppercase, ascii_lowercase)
        type_name = F.regexp_replace(declaration, r" ?\(.*\)| not null", "")
        size, scale = (
            F.regexp_extract(declaration, r"\((\d+),?(\d*)\)", group).try_cast("int")
            for group in (1, 2)
        )
        is_decimal = type_name.isin("decimal", "numeric")
        parsed_df = columns_df.withColumns(
            {
                "data_type": type_name,
                "is_nullable": F.when(declaration.endswith("not null"), "NO").otherwise(
                    "YES"
                ),
                "character_maximum_length": F.when(
                    type_name.isin("char", "varchar"), size
                ),
                "numeric_precision": F.when(is_decimal, size),
                "numeric_scale": F.when(is_decimal, scale),
            }
        )
        return parsed_df.replace(self._standard_names, subset="data_type").drop(
            "declaration"
        )

    def can_store(self, data_type: DataType) -> bool:
        """Check whether a type is supported. Derby has no time-zone-aware timestamp type."""
        return not isinstance(data_type, TimestampType) and super().can_store(data_type)

    def column_type(self, field: StructField, required: bool, is_key: bool) -> str:
        """Return the SQL type. Nullable strings use CLOB, as Spark binds their nulls as CLOBs."""
        if not isinstance(field.dataType, StringType):
            return super().column_type(field, required, is_key)
        # Derby measures length in UTF-16 code units, and a code point can take two.
        code_units = 2 * field.metadata.get("max_length", self.max_varchar)
        if is_key or (required and code_units <= self.max_varchar):
            return f"VARCHAR({min(code_units, self.max_varchar)})"
        return "CLOB"

    def rename_table(self, table: TableName, new_name: str) -> str:
        return f"RENAME TABLE {quote_table_name(table)} TO {quote(new_name)}"


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL, falling back to standard SQL for unknown databases."""
    dialects = {"postgresql": Postgres, "derby": Derby}
    return dialects.get(url.removeprefix("jdbc:").partition(":")[0], Dialect)()
