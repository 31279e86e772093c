"""Read input tables as streaming sources."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.sources.store import TableStore

BACKFILL_BATCHES = 3
# Caps the micro-batch size, so a very large table may take more than BACKFILL_BATCHES batches.
MAX_FILES_PER_BATCH = 10_000


class InputChanged(RuntimeError):
    """Raised when a table changed after being copied for a stream, which would then miss rows."""


def read_file_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def read_backfill_stream(
    inputs: Inputs, table: str, store: TableStore, batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Stream a full input table in about ``batches`` micro-batches, so a restart reruns only one.

    A folder of Parquet files is read in place, including files that land in it later. A single
    file or CSV can't be streamed, so it is first copied to a Parquet folder under the store.
    """
    if inputs.is_parquet_folder(table):
        folder = inputs.location(table)
    else:
        folder = _get_or_create_streamable_copy(inputs, table, store, batches)
    num_files = len(
        inputs.spark.read.schema(INPUT_SCHEMAS[table]).parquet(folder).inputFiles()
    )
    files_per_batch = min(max(math.ceil(num_files / batches), 1), MAX_FILES_PER_BATCH)
    return read_file_stream(inputs.spark, table, folder, files_per_batch)


def _get_or_create_streamable_copy(
    inputs: Inputs, table: str, store: TableStore, batches: int
) -> str:
    """Return the path of the table's copy, created only once so a restart reads the same files."""
    state_key = f"feed/{table}"
    signature = inputs.signature([table])
    if store.state(state_key) is None:
        folder = f"{store.root}/feeds/{table}-{uuid.uuid4().hex}"
        num_files = batches * inputs.spark.sparkContext.defaultParallelism
        inputs.read(table).repartition(num_files).write.parquet(folder)
        store.commit(state={state_key: {"folder": folder, "copy_of": signature}})
    copy_metadata = store.state(state_key)
    if copy_metadata["copy_of"] != signature:
        raise InputChanged(
            f"{table} has changed since this stream copied it. Use a new target, and give a "
            "growing table as a folder of Parquet files."
        )
    return copy_metadata["folder"]
