"""Helpers for building small input tables and for comparing results."""

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from leafline.operators.timeline import build_timeline
from leafline.sources.inputs import SCHEMAS

NAN = math.nan

# Force multiple partitions and shuffle joins so that tiny DataFrames execute like large ones.
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_dir(scale: str) -> str:
    """Return the directory of the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_timestamp(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_reading(
    time,
    vhi,
    region=1,
    availability=100.0,
    collection="forest",
    file="a",
    published=None,
):
    """Build an ``observations`` row, published one hour after the observation by default."""
    obs_time = parse_timestamp(str(time)) if time else None
    published_at = parse_timestamp(published) or (
        obs_time or parse_timestamp("2024-01-01")
    ) + dt.timedelta(hours=1)
    measurements = (
        None if value is None else float(value) for value in (vhi, availability)
    )
    return (file, collection, region, obs_time, *measurements, published_at)


def make_input_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        (column, _ARROW_TYPES[type_name]) for column, type_name in fields
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_input_df(spark, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, rows), SCHEMAS[name])


def make_timeline(spark, readings: list[tuple]) -> DataFrame:
    return build_timeline(make_input_df(spark, "observations", readings))


def write_inputs(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), with floats rounded and NaN as 'NaN'."""

    def normalise_value(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else round(value, 6)
        return value

    rows = (df.select(*columns) if columns else df).collect()
    sorted_rows = sorted(
        rows, key=lambda row: [(v is not None, v != v, normalise_value(v)) for v in row]
    )
    return [tuple(map(normalise_value, row)) for row in sorted_rows]


def assert_same_frame(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal, ignoring column and row order."""
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_table(actual.select(*expected.columns).toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order; float tolerance is about 1e-6."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1.1e-6, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_cols = {
        name: pc.round(table[name], 4)
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table({**exact_cols, **rounded_cols})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
