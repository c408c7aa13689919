"""Helpers for building small input tables and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from climbout import schemas
from climbout.definitions import load_definition

INPUT_TABLES = (
    *schemas.STAGING.values(),
    schemas.AIRPORT_LIST,
    schemas.AIRPORT_EDITS,
    schemas.MONTHLY_RELEASES,
    schemas.SOURCE_FILES,
    schemas.REPORT_VIEWS,
)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def figure(ref_date, geo, metric, raw_value, status=None, unit_id=1):
    return (ref_date, geo, unit_id, metric, raw_value, status, "units")


def make_monthly_total(ref_date, geo, raw_value, **kwargs):
    return figure(ref_date, geo, "Total passengers", raw_value, **kwargs)


def make_annual_total(year, geo, raw_value, **kwargs):
    return figure(str(year), geo, "Total, passenger sector", raw_value, **kwargs)


def airport(airport_id, name, monthly_name=None, city="Avon", province="North"):
    monthly_name = name if monthly_name is None else monthly_name
    return (airport_id, f"A{airport_id}", city, province, name, name, monthly_name)


def make_release_notice(
    notice_id, released_at_iso, staging_row, withdrawn=False, delay=timedelta(minutes=5)
):
    released_at = datetime.fromisoformat(released_at_iso)
    return (notice_id, released_at, released_at + delay, withdrawn, *staging_row)


def write_table(path, table, rows):
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **rows):
    assert set(rows) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        write_table(
            Path(data_dir, f"{table.name}.parquet"), table, rows.get(table.name, [])
        )
    return str(data_dir)


def read_table(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_sql(statement, data_dir):
    """Run a DuckDB statement and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(statement)
        dtypes = (str(dtype).lower() for dtype in result.types)
        schema = zip(
            result.columns, (SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in dtypes)
        )
        return list(schema), result.fetchall()


def query_reference(columns, name, data_dir):
    return run_sql(f"SELECT {columns} FROM ({load_definition(name)})", data_dir)[1]


def get_reference_rows(name, data_dir):
    return query_reference("*", name, data_dir)


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final executed plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        column_order = sorted(range(len(row)), key=lambda index: index in float_indices)
        return [
            (0,) if row[index] is None else (1, row[index]) for index in column_order
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_reference_sql(df, name, data_dir):
    expected_schema, expected_rows = run_sql(load_definition(name), data_dir)
    assert df.dtypes == expected_schema, f"{df.dtypes} != {expected_schema}"
    assert_same_rows(df.collect(), expected_rows)
