"""Helpers to compare results with reference SQL, inspect query plans and simulate job crashes."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import MAX_BROADCAST_SETTING
from tallyhouse.operators.skew import ROWS_PER_SLICE_SETTING
from tallyhouse.sources.folders import Folder
from tallyhouse.sql_text import expand_subqueries

NO_BROADCASTS = {
    MAX_BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Also lower the hot key threshold to ten rows so small tables exercise the large-scale code paths.
LARGE_SCALE_CONF = {**NO_BROADCASTS, ROWS_PER_SLICE_SETTING: "5"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return its rows, expanding ``{name}`` to the named subquery."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_subqueries(sql)).fetchall()


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the same columns and rows as ``sql`` returns in DuckDB.

    Row order is ignored. Only floating-point values are compared with a tolerance.
    """
    actual = result_df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    exact_columns = [name for name in schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    if not float_columns and actual.equals(expected):
        return
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        exact_match = all(
            actual_row[name] == expected_row[name] for name in exact_columns
        )
        floats_close = all(
            _close(actual_row[name], expected_row[name]) for name in float_columns
        )
        assert (
            exact_match and floats_close
        ), f"got {actual_row}, expected {expected_row}"


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``df.explain(mode)`` output without capturing stdout, which isn't thread-safe."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode)


def collect_as_strings(df: DataFrame) -> list[str]:
    """Collect rows as space-separated strings, preserving row order."""
    return [" ".join(map(str, row)) for row in df.collect()]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows Spark tasks read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics for each Spark stage executed during the call."""
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        context.listenerBus().waitUntilEmpty()
        return spark.sparkContext.parallelize([0], 1).map(get_stage_id).first()

    def get_stage_id(_: int) -> int:
        return TaskContext.get().stageId()

    start_stage_id = run_marker_stage()
    action()
    stages = []
    for stage_id in range(start_stage_id + 1, run_marker_stage()):
        # Long sessions evict skipped stages from the status store. They read no rows, so ignore them.
        with suppress(Py4JJavaError):
            stages.append(context.statusStore().lastStageAttempt(stage_id))
    return stages


@contextmanager
def crashing(
    when: Callable[[dict], object], after_commit: bool = False
) -> Iterator[None]:
    """Inject a crash at the first commit whose state satisfies ``when``; the block must raise it.

    The crash occurs after the data files are written but before the commit takes effect.
    If ``after_commit`` is set, the commit takes effect first.
    """
    original_create_text = Folder.create_text

    def create_or_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = when(json.loads(text)["state"])
        if after_commit or not should_crash:
            original_create_text(folder, name, text)
        if should_crash:
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Folder, "create_text", create_or_crash)
        yield


def _close(a: float | None, b: float | None) -> bool:
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
