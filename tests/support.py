"""Helpers for building small test tables and comparing results."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from loadcast.sources.tables import ALL_TABLES

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BINARY": pa.binary(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def create_arrow_table(rows, schema):
    fields = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(list(rows), schema), schema)


def write_tables(data_dir, rows_by_table):
    for table in ALL_TABLES:
        if rows_by_table[table.name] is not None:
            pq.write_table(
                create_arrow_table(rows_by_table[table.name], table.schema),
                table.path(data_dir),
            )
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and type(got) is type(wanted)


def _row_sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]
