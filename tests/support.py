"""Shared test helpers for building input tables and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from epimart.equivalent_sql import prepend_shared_ctes
from epimart.feeds import FLU, HOSPITAL
from epimart.schemas import TABLE_SCHEMAS, to_ddl

INPUT_COLUMNS = {
    **{
        name: columns
        for name, columns in TABLE_SCHEMAS.items()
        if not name.startswith("stg_")
    },
    **{
        feed.raw_table: {
            "row_id": "bigint",
            "snapshot_id": "bigint",
            **dict.fromkeys([*feed.raw_columns, "remark"], "string"),
        }
        for feed in (FLU, HOSPITAL)
    },
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULTS = {
    "received_at": datetime(2025, 6, 1, 8),
    "fetched_at": datetime(2025, 6, 1, 6),
    "http_status": 200,
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table in Arrow. The first column defaults to the 1-based row number."""
    columns = INPUT_COLUMNS[name]
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    records = [
        {schema.names[0]: n, **_DEFAULTS, **row} for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build an input table as a Spark DataFrame, using `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(INPUT_COLUMNS[name])
    )


def make_flu_body(*entries: tuple) -> str:
    """Build a successful flu feed response body from (region, epiweek, wili) tuples."""
    epidata = [dict(zip(("region", "epiweek", "wili"), entry)) for entry in entries]
    return json.dumps({"result": 1, "message": "ok", "epidata": epidata})


def make_hospital_body(*records: str) -> str:
    """Build a hospital feed CSV body from lines of state, date, beds and beds used."""
    return "\n".join(["state,date,inpatient_beds,inpatient_beds_used", *records])


def to_local_path(path: str) -> Path:
    """Convert a `file:` URI to a local filesystem path."""
    return Path(path.removeprefix("file:"))


def read_csv_lines(folder: str) -> list[list[str]]:
    """Return the lines of each CSV file in a directory, ordered by file name."""
    return [
        file.read_text().splitlines()
        for file in sorted(to_local_path(folder).glob("*.csv"))
    ]


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each input table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for name in INPUT_COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def query_duckdb(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query with the shared CTEs prepended and return its rows."""
    return connect_duckdb(data_dir).sql(prepend_shared_ctes(statement)).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating only floating-point summation error."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a DataFrame has the same column names and rows as a DuckDB query."""
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
