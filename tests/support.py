"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.definitions import get_definition
from lapsewatch.session import overridden
from lapsewatch.sources.schemas import SCHEMAS, TIME

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def sample_folder(scale: str) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows in schema order. Timestamps may be ISO 8601 strings."""
    records = [
        {
            field.name: (
                parse_ts(value)
                if field.dataType == TIME and isinstance(value, str)
                else value
            )
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), path)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> Path:
    """Write every billing table to ``folder``. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return folder


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return conn


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Count rows for order-insensitive comparison, rounding floats to nine decimal places."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in output order, using Arrow to avoid system time zone conversion."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.collect()
        return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@contextmanager
def rows_read_and_written(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows that Spark tasks read from and write to files within a ``with`` block."""
    jvm_context = spark.sparkContext._jsc.sc()
    row_counts = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
        row_counts.update(read=attempt.inputRecords(), written=attempt.outputRecords())


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    actual_counts = to_multiset(collect_tuples(df))
    expected_counts = to_multiset(expected)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not extra and not missing, f"surplus: {extra[:3]}\nlacking: {missing[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, folder: Path) -> int:
    """Assert that column names, types and rows match the DuckDB query; return the row count."""
    with connect_duckdb(folder) as conn:
        cursor = conn.execute(sql)
        expected_dtypes = [
            (column[0], DUCKDB_TO_SPARK_TYPES[str(column[1])])
            for column in cursor.description
        ]
        expected_rows = cursor.fetchall()
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(df, expected_rows)
    return len(expected_rows)


def assert_matches_definition(df: DataFrame, name: str, folder: Path) -> int:
    return assert_matches_sql(df, get_definition(name), folder)
