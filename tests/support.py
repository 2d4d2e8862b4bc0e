"""Helpers for building test inputs and comparing results."""

import math
from collections import Counter
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from termatlas import schemas
from termatlas.sources.inputs import SCHEMAS

_DEFAULT_OBSERVATION = {
    "country_name": "Arland",
    "country_code": "AR",
    "region_name": "Upland",
    "region_code": "AR-01",
    "term": "weer",
    "translate": "weather",
    "week": "2025-03-16",
    "refresh_date": "2025-03-25",
    "score": 50.0,
    "rank": 1,
}


def make_observation(**overrides):
    """Return the valid default observation with `overrides` applied."""
    return _DEFAULT_OBSERVATION | overrides


def create_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema=schemas.OBSERVATIONS):
    """Create a DataFrame from dicts or tuples."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(folder, tables):
    """Write all input tables to `folder` as Parquet, leaving those not in `tables` empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


@cache
def sql_table(folder, statement):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.sql(statement).to_arrow_table()


def sql(folder, statement):
    """Run a DuckDB query over the tables in `folder` and return the rows as dicts."""
    return sql_table(folder, statement).to_pylist()


def records(df):
    """Collect the rows of a DataFrame as dicts."""
    return df.toArrow().to_pylist()


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of comparable tuples."""
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    return Counter(_to_comparable(row) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert actual == expected, (
        f"unexpected: {list((actual - expected).items())[:3]}\n"
        f"missing: {list((expected - actual).items())[:3]}"
    )


def get_executed_plan(df):
    """Execute `df` and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _to_comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, dict):
        return _to_comparable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_comparable, value))
    return value
