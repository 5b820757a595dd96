"""Helpers for building small inputs and comparing tables."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.sources.tables import INPUT_TABLES, table_path


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def month(offset: int) -> datetime.date:
    """Return the first day of the month ``offset`` months after January 2020."""
    years, months = divmod(offset, 12)
    return datetime.date(2020 + years, months + 1, 1)


def timestamp_at_hour(offset: int) -> datetime.datetime:
    return datetime.datetime(2025, 1, 1) + datetime.timedelta(hours=offset)


def make_detail_row(
    customer: str, month_offset: int, revenue: int | str | Decimal
) -> tuple:
    date = month(month_offset)
    return date, date.year, date.month, customer, Decimal(revenue)


def create_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path; unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_input_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(table_path(data_dir, name), columns=INPUT_TABLES[name].names)
    )


def run_duckdb_sql(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``, replacing any named in ``overrides``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES.keys() - overrides.keys():
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in overrides.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted by value for a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows) -> list[tuple]:
    def to_sort_key(value):
        if isinstance(value, list):
            return True, [to_sort_key(item) for item in value]
        return (False, 0) if value is None else (True, value)

    return sorted(rows, key=lambda row: [to_sort_key(value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other
