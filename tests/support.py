"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tablesync.schemas import RUN_LOG
from tablesync.spec import TableSpec

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def at(time_of_day: str | None, day: str = "2024-01-01") -> datetime | None:
    return (
        None if time_of_day is None else datetime.fromisoformat(f"{day} {time_of_day}")
    )


def run(
    key: int | None, status: str | None = "A", stamp: str | None = None, **others
) -> dict:
    """Build a run log row, using ``stamp`` as the time of day of its last update."""
    return {
        **dict.fromkeys(("pipeline_id", "domain_id", "provider_source_id"), 1),
        "pipeline_run_id": key,
        "pipeline_run_status": status,
        "last_update_date": at(stamp),
        **others,
    }


def write(change_id: int, commit_time: str, row: dict) -> dict:
    """Build a change feed record for a run log row."""
    return {"change_id": change_id, "committed_at": at(commit_time), **row}


def attempt(
    run_id: int, status: str | None, start: str | None = None, **others
) -> dict:
    """Build a control table row for a sync run."""
    row = {"sync_run_id": run_id, "table_name": "run_log", "sync_status": status}
    return {**row, "sync_start_timestamp": at(start), **others}


def request(request_id: int, payload: str, submitter: str = "me") -> dict:
    """Build an insert request received at 10:00."""
    envelope = {
        "request_id": request_id,
        "received_at": at("10:00"),
        "submitted_by": submitter,
    }
    return {**envelope, "payload": payload}


def create_arrow_table(rows: Iterable[dict], spec: TableSpec) -> pa.Table:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(
    spark: SparkSession, rows: Iterable[dict], spec: TableSpec = RUN_LOG
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, spec), spec.ddl)


def write_parquet(rows: Iterable[dict], path: Path, spec: TableSpec = RUN_LOG) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, spec), path)
    return str(path)


def collect_row_counts(rows: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def count_by_key_and_status(rows: DataFrame) -> Counter:
    """Count run log rows by key and status."""
    return collect_row_counts(rows, "pipeline_run_id", "pipeline_run_status")


def _connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    with _connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


class Result:
    """The column types and collected rows of a DataFrame."""

    def __init__(self, rows: DataFrame):
        self.types = rows.dtypes
        self.rows = rows.collect()


def assert_matches_sql(result: Result, sql: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows, including duplicates, match the DuckDB query result."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    with _connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert result.types == list(zip(relation.columns, types))
        expected = [
            tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
            )
            for row in sorted(relation.fetchall(), key=sort_key)
        ]
    assert sorted(map(tuple, result.rows), key=sort_key) == expected


def run_plans_concurrently(
    plans: Mapping[str, Callable[..., DataFrame]],
    spark: SparkSession,
    data_dir: str | Path,
) -> dict[str, Future]:
    """Return a completed future for each plan's ``Result``.

    Plans run concurrently because a single plan leaves most cores idle on small tables.
    """
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda plan=plan: Result(plan(spark, str(data_dir))))
            for name, plan in plans.items()
        }
