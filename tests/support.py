"""Shared test helpers for building small tables, running SQL on them and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetledger.model import SNAPSHOT_AT
from fleetledger.sources.schemas import SCHEMAS

PAYLOAD_TYPE = pa.struct(
    {
        "uuid": pa.string(),
        "reason": pa.string(),
        "grace_sec": pa.int32(),
        "targets": pa.list_(pa.string()),
    }
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    SCHEMAS["message_sends"]["payload"]: PAYLOAD_TYPE,
}

Tables = Mapping[str, Sequence[dict]]


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after the snapshot."""
    return SNAPSHOT_AT + timedelta(seconds=seconds)


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Missing fields are null, except cluster_id (default 1)."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist([{"cluster_id": 1, **row} for row in rows], schema)


def frame(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), ", ".join(map(" ".join, SCHEMAS[table].items()))
    )


def write_store(folder: Path, tables: Tables) -> str:
    """Write each declared table as a single Parquet file; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def append_file(folder: Path, table: str, rows: Iterable[dict]) -> Path:
    """Add a Parquet file to a table directory and return its path."""
    (table_dir := folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        file := table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return file


def read_rows(folder: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with a store's tables registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(connection.sql(sql))


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def drop_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def select_sorted(rows: Iterable[dict], *columns: str) -> list[tuple]:
    """Select the given columns and return the rows as a sorted list of tuples."""
    return sorted(
        (tuple(row[column] for column in columns) for row in rows), key=_sort_key
    )


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that rows match on the expected columns, ignoring row order and with floating-point tolerance."""
    columns = list(expected[0] if expected else actual[0] if actual else ())
    actual_rows = select_sorted(actual, *columns)
    expected_rows = select_sorted(expected, *columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    actual_schema, expected_schema = (
        [f"{field.name} {field.type}" for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"\n     got {actual_schema}\nexpected {expected_schema}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares non-float columns before float columns, with nulls first."""
    exact_keys = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_keys + [value for value in row if isinstance(value, float)]


def _values_match(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return mine == theirs
