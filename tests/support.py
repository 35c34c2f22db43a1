"""Helpers shared by the tests."""

import importlib
import inspect
import json
import pkgutil
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

import millrace.queries
from millrace.queries.expected import prepend_parsed_tables
from millrace.streaming.runner import Schedule

BASE_TIME = datetime(2023, 10, 25, 12, tzinfo=UTC)


def discover_queries() -> list[Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions in the queries package with signature ``(spark, data_dir)``."""
    modules = pkgutil.walk_packages(millrace.queries.__path__, "millrace.queries.")
    return [
        function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    ]


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return normalized rows from a DuckDB query that may reference the parsed tables."""
    return collect_normalized_rows(run_duckdb(prepend_parsed_tables(sql), data_dir))


def collect_normalized_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as hashable tuples, with UTC timestamps and floats to 12 significant digits."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, float):
        return "NaN" if value != value else float(f"{value:.12g}")
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = Counter(collect_normalized_rows(actual_df))
    expected_counts = Counter(expected)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (extra[:5], missing[:5]) == ([], [])


def assert_column_mapping(
    spark: SparkSession,
    transform: Callable[[Column], Column],
    input_type: str,
    cases: Mapping,
) -> None:
    """Assert that ``transform`` maps each key of ``cases``, of ``input_type``, to its value."""
    input_df = make_dataframe(spark, f"given {input_type}", zip(cases))
    assert (
        dict(
            collect_normalized_rows(input_df.select("given", transform(F.col("given"))))
        )
        == cases
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_duckdb(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, collect_normalized_rows(expected))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from literal rows."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def _make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_timestamp(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def payload(
    name: str | None = "n", event_id: str | None = "e", ingestion_ts: str | None = "t"
) -> bytes:
    message = {"name": name, "eventId": event_id, "ingestionTs": ingestion_ts}
    return json.dumps(message, separators=(",", ":")).encode()


def make_topic_record(
    offset: int,
    seconds: float = 0,
    key: bytes | None = b"k",
    value: bytes | None = payload(),
    topic: str = "t",
    partition: int = 0,
) -> tuple:
    """Build a topic record sent ``seconds`` after ``BASE_TIME``."""
    return topic, partition, offset, key, value, make_timestamp(seconds)


def envelope(
    message_id: str,
    data: bytes | None = payload(),
    seconds: float = 0,
    offset: int | None = None,
) -> tuple:
    """Build an envelope published ``seconds`` after ``BASE_TIME``.

    If ``offset`` is given, the envelope references the source topic record at that offset.
    """
    source_position = (None, None, None) if offset is None else ("t", 0, offset)
    return message_id, data, f"{make_timestamp(seconds):%FT%T.%f}Z", *source_position


class FileStreamInput:
    """A Parquet directory that tests append rows to and jobs read as a streaming source."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def add(self, *rows: tuple) -> None:
        pq.write_table(
            _make_arrow_table(self.schema, rows), self.folder / f"{uuid4().hex}.parquet"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(str(self.folder))

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))


class InjectedFailure(Exception):
    """Raised to simulate a crash or an outage."""


@contextmanager
def failing(owner: object, method: str, on_call: int = 1) -> Iterator[None]:
    """Patch a method on an object or class so call number ``on_call`` raises without running."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_once(*args, **kwargs):
        if next(call_counter) == on_call:
            raise InjectedFailure
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_once):
        yield


def delete_last_commit(schedule: Schedule) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    commits_dir = Path(schedule.checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame, *, compressed: bool = True) -> int:
    """Execute the DataFrame's plan and return the total shuffle bytes written."""
    metric_name = "shuffleBytesWritten" if compressed else "dataSize"

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_metric = node.metrics().get(metric_name)
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (
            node_metric.get().value() if node_metric.isDefined() else 0
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def measure_max_task_share(df: DataFrame) -> float:
    """Measure skew as the largest fraction of rows produced by one task in the final stage."""
    # Hash every column so the optimizer cannot prune the operators that compute them.
    task_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    return max(task[1] for task in task_stats) / sum(task[1] for task in task_stats)
