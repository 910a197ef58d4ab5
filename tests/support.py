"""Helpers for building small test datasets and comparing results."""

import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.model import SCHEMAS
from tillhouse.operators.sizes import MIN_INPUT_BYTES
from tillhouse.operators.skew import MIN_SLICE_ROWS

BASE_TIME = datetime(2025, 3, 1)


def fixture_data_dir(scale: str) -> str:
    """Return the fixture data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the export {scale}."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_skew_test_session(
    spark: SparkSession, broadcast_bytes: int = -1
) -> SparkSession:
    """Create a non-UTC session that exercises large-input code paths on tiny inputs.

    Broadcast joins are disabled by default, and a key with a dozen rows counts as a hot key.
    """
    session = spark.newSession()
    session.conf.set(MIN_INPUT_BYTES, "0")
    session.conf.set(MIN_SLICE_ROWS, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


def run_concurrently[T, R](
    func: Callable[[T], R], cases: Iterable[T]
) -> dict[T, Future[R]]:
    """Run cases in a thread pool, since jobs on tiny tables mostly wait for the scheduler."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def get_selected_cases(request, test_func: Callable) -> list[tuple]:
    """Return the parameters of each case of a parametrized test selected for this run."""
    items = request.session.items
    return [
        tuple(item.callspec.params.values())
        for item in items
        if item.function is test_func
    ]


class FileScan(NamedTuple):
    """The root paths, projected columns and pushed-down filters of a Parquet scan."""

    folders: str
    columns: list[str]
    filters: str


def capture_scans(spark: SparkSession, monkeypatch) -> list[FileScan]:
    """Patch Spark actions and return a list that accumulates the file scans in their plans."""
    scans = []

    def record_scans(df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in (leaves.apply(index) for index in range(leaves.size())):
            if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                root_paths = leaf.relation().location().rootPaths().mkString(" ")
                columns = list(leaf.requiredSchema().fieldNames())
                scans.append(
                    FileScan(
                        root_paths, columns, leaf.metadata().apply("PushedFilters")
                    )
                )

    def patch_action(cls: type, name: str, get_df: Callable) -> None:
        action = getattr(cls, name)

        def wrapper(self, *args, **kwargs):
            record_scans(get_df(self))
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, wrapper)

    for name in ("collect", "count", "isEmpty", "toArrow"):
        patch_action(type(spark.range(0)), name, lambda df: df)
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    return scans


def local_path(uri: str) -> Path:
    """Convert a ``file:`` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def timestamp_at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` plus an offset, e.g. ``timestamp_at(minutes=30)``."""
    return BASE_TIME + timedelta(**offset)


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)


def write_export(folder: Path, **tables: list[tuple]) -> str:
    """Write a Parquet export and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted by the ``repr`` of their non-float values."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def assert_rows_equal(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    expected = sorted(expected, key=_sort_key)

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def run_duckdb_query(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an export."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def query_rows(folder: str, sql: str) -> list[tuple]:
    """Return the result of :func:`run_duckdb_query` as sorted tuples."""
    return _to_sorted_tuples(run_duckdb_query(folder, sql))


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that a DataFrame matches a DuckDB query over an export, and return the row count."""
    expected = run_duckdb_query(folder, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, _to_sorted_tuples(expected))
    return expected.num_rows
