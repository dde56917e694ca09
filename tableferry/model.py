"""Table names, column definitions and table selection filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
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
    VariantType,
)

from tableferry.errors import SchemaMismatchError

SYSTEM_SCHEMAS = ("information_schema", "pg_catalog")

# Maps lowercase source type names to their warehouse types.
# Unlisted types are loaded as strings.
WAREHOUSE_TYPES = {
    "smallint": ShortType(),
    "integer": IntegerType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "numeric": DecimalType(38, 18),
    "decimal": DecimalType(38, 18),
    "real": DoubleType(),
    "double precision": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp without time zone": TimestampNTZType(),
    "timestamp with time zone": TimestampType(),
    "json": VariantType(),
    "jsonb": VariantType(),
    "text": StringType(),
    "character varying": StringType(),
    "varchar": StringType(),
    "character": StringType(),
    "char": StringType(),
}

# Maps stored Spark types to source type names, for use when there is no catalog.
_WAREHOUSE_TYPE_NAMES = {
    ByteType: "smallint",
    ShortType: "smallint",
    IntegerType: "integer",
    LongType: "bigint",
    DecimalType: "numeric",
    FloatType: "real",
    DoubleType: "double precision",
    BooleanType: "boolean",
    DateType: "date",
    TimestampNTZType: "timestamp without time zone",
    TimestampType: "timestamp with time zone",
    VariantType: "json",
}

# Source types that can serve as the split key for range-partitioned reads.
SPLIT_KEY_TYPES = ("smallint", "integer", "bigint")

_MAX_PRECISION = 38


class TableName(NamedTuple):
    """A table's schema and name. Sorts by schema, then name."""

    schema: str
    name: str

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition from the source schema."""

    name: str
    data_type: str | None = None
    max_length: int | None = None
    required: bool = False
    precision: int | None = None
    scale: int | None = None

    @classmethod
    def of_field(cls, field: StructField) -> ColumnSpec:
        """Build a spec from a Spark field, including any constraints stored in its metadata."""
        return cls(
            name=field.name,
            data_type=_WAREHOUSE_TYPE_NAMES.get(type(field.dataType), "text"),
            max_length=field.metadata.get("max_length"),
            required=field.metadata.get("required", False),
            precision=getattr(field.dataType, "precision", None),
            scale=getattr(field.dataType, "scale", None),
        )

    @property
    def warehouse_type(self) -> DataType:
        """The column's warehouse type. Raises if a decimal exceeds Spark's maximum precision."""
        spark_type = WAREHOUSE_TYPES.get((self.data_type or "").lower(), StringType())
        if isinstance(spark_type, DecimalType) and self.precision:
            scale = self.scale or 0
            precision = max(self.precision - scale, 0) + max(scale, 0)
            if not 0 < precision <= _MAX_PRECISION:
                source_type = f"{self.data_type}({self.precision},{scale})"
                raise SchemaMismatchError(
                    f"column {self.name}: {source_type} would lose digits"
                )
            return DecimalType(precision, max(scale, 0))
        return spark_type

    @property
    def is_json(self) -> bool:
        return (self.data_type or "").lower() in ("json", "jsonb")

    @property
    def is_time_of_day(self) -> bool:
        return (self.data_type or "").lower() in ("time", "time without time zone")

    @property
    def length_limit(self) -> int | None:
        """The maximum length in code points, or None if no positive length is declared."""
        return self.max_length if (self.max_length or 0) > 0 else None

    @property
    def field(self) -> StructField:
        """The warehouse field. Parquet enforces no constraints, so they are stored as metadata."""
        constraints = {"required": self.required, "max_length": self.length_limit}
        metadata = {name: value for name, value in constraints.items() if value}
        return StructField(self.name, self.warehouse_type, metadata=metadata)


@dataclass(frozen=True)
class SourceTable:
    """A base table with its declared columns in ordinal order."""

    name: TableName
    columns: tuple[ColumnSpec, ...]

    @property
    def warehouse_schema(self) -> StructType:
        return StructType([spec.field for spec in self.columns])

    @property
    def integer_columns(self) -> list[str]:
        return [spec.name for spec in self.columns if spec.data_type in SPLIT_KEY_TYPES]

    @property
    def split_key(self) -> str | None:
        """The first integer column named ``id`` or ``*_id``, else the first integer column."""
        id_columns = [
            name for name in self.integer_columns if name.split("_")[-1] == "id"
        ]
        return next(iter(id_columns or self.integer_columns), None)


@dataclass(frozen=True)
class Selection:
    """Include and exclude filters that select the tables a job processes.

    List items are ``table`` or ``schema.table``, trimmed of spaces and matched exactly. Blank
    items are ignored, an empty ``include`` or ``schemas`` matches everything, and ``exclude`` takes
    precedence. System schemas are never selected.
    """

    schemas: Sequence[str] = ()
    include: Sequence[str] = ()
    exclude: Sequence[str] = ()

    def __post_init__(self) -> None:
        if any(
            isinstance(items, str)
            for items in (self.schemas, self.include, self.exclude)
        ):
            raise TypeError(
                "schemas, include and exclude take lists of names, not one string"
            )

    def condition(self) -> Column:
        """Build a filter predicate for catalog rows with ``table_schema`` and ``table_name``."""
        schema = F.col("table_schema")
        name = F.col("table_name")

        def matches_any(table_names: list[str]) -> Column:
            return name.isin(table_names) | F.concat_ws(".", schema, name).isin(
                table_names
            )

        predicate = ~schema.isin(*SYSTEM_SCHEMAS)
        if schemas := _names(self.schemas):
            predicate &= schema.isin(schemas)
        if include := _names(self.include):
            predicate &= matches_any(include)
        if exclude := _names(self.exclude):
            predicate &= ~matches_any(exclude)
        return predicate


ALL_TABLES = Selection()


def _names(items: Iterable[str]) -> list[str]:
    return [name for item in items if (name := item.strip(" "))]
