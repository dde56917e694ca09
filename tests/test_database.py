"""Tests for SQL database reads and writes, using Derby embedded in the test JVM."""

import threading
import time
from datetime import date

import pytest

from tableferry import ColumnSpec, SourceTable, TableName
from tableferry.sinks.snapshots import read_in_stored_order
from tableferry.sources.dialects import Derby, Postgres, get_dialect
from tests.support import values

PEOPLE_TABLE = TableName("hr", 'odd "people"')


@pytest.mark.parametrize(
    ("declared", "key"),
    [
        ({"amount": "integer", "employee_id": "bigint"}, "employee_id"),
        ({"dept_id": "integer", "id": "bigint"}, "dept_id"),
        ({"id": "character", "headcount": "smallint"}, "headcount"),
        ({"paid": "integer", "ID": "integer", "x_id": "INT"}, "paid"),
        ({"code": "text", "price": "numeric"}, None),
    ],
)
def test_split_key_prefers_id_columns(declared, key):
    assert (
        SourceTable(
            PEOPLE_TABLE, tuple(ColumnSpec(*item) for item in declared.items())
        ).split_key
        == key
    )


def test_postgres_create_table_includes_constraints(frame):
    column_specs = [
        ColumnSpec("id", "bigint"),
        ColumnSpec("code", "char", 3, True),
        ColumnSpec("note"),
    ]
    dialect = get_dialect("jdbc:postgresql://host/db")
    assert isinstance(dialect, Postgres)
    schema = SourceTable(PEOPLE_TABLE, column_specs).warehouse_schema
    assert dialect.create_table(PEOPLE_TABLE, schema, ("id",)) == (
        'CREATE TABLE "hr"."odd ""people""" ("id" BIGINT NOT NULL, "code" VARCHAR(3) NOT NULL,'
        ' "note" TEXT, PRIMARY KEY ("id"))'
    )
