"""Spark session helpers for configuration, caching, materialization and concurrent actions."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import create_scratch_folder, short_lived_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Config key for the maximum compressed bytes that a task reads within ``bounded_tasks``.
MAX_TASK_BYTES_SETTING = "spark.tallyhouse.maxTaskBytes"
DEFAULT_MAX_TASK_BYTES = 8 * 2**20

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Zstd compresses id columns much better than Snappy, Spark's default.
COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

SESSION_SETTINGS = {
    # Arithmetic overflow must fail instead of returning null.
    "spark.sql.ansi.enabled": "true",
    # A build repeats the same stages in many queries, so tune the codegen cache for reuse.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Scheduled runs don't need the Spark UI.
    "spark.ui.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SESSION_SETTINGS``. Jobs can also run in any other session."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def bounded_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily cap partition size and scale the shuffle partition count with ``input_bytes``.

    Spark sizes tasks by compressed bytes. A row of ids and amounts takes under 10 bytes compressed
    but over 100 in a hash table or sort, so default-sized tasks need gigabytes of memory and spill.
    Existing settings for smaller tasks or more partitions take precedence.
    """
    conf = spark.conf
    max_task_bytes = _parse_byte_size(
        conf.get(MAX_TASK_BYTES_SETTING, str(DEFAULT_MAX_TASK_BYTES))
    )
    num_partitions = conf.get(_PARTITIONS_SETTING, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    overrides = {
        key: min(max_task_bytes, _parse_byte_size(conf.get(key)))
        for key in _TASK_SIZE_SETTINGS
    }
    overrides[_PARTITIONS_SETTING] = max(
        int(num_partitions), input_bytes // max_task_bytes
    )
    previous_settings = {key: conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                conf.unset(key)
            elif value != str(overrides[key]):
                conf.set(key, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the block. Lineage is kept, so lost partitions are recomputed."""
    # Let AQE coalesce the cached result; otherwise each shuffle partition becomes a small file.
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with default_settings(df.sparkSession, aqe_settings):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to the shared scratch folder and read it back.

    The result is computed only once, survives executor loss, and has size statistics that the
    optimizer can use to choose a broadcast join.
    """
    return _write_and_read_back(create_scratch_folder(df.sparkSession), df)


@contextmanager
def spooled(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on block exit, as long-running streams require."""
    with short_lived_folder(df.sparkSession) as folder:
        yield _write_and_read_back(folder, df)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently to keep executors busy."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(min(len(items), MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as 64MB, into bytes."""
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _write_and_read_back(folder: str, df: DataFrame) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
