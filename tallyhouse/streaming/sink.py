"""Write a stream to a table store with exactly-once semantics."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import default_settings, spooled
from tallyhouse.sources.store import TableStore, Write

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def write_stream_to_store(
    store: TableStore,
    query_name: str,
    stream_df: DataFrame,
    build_writes: Callable[[DataFrame], Sequence[Write]],
    output_mode: str = "append",
    every: str | None = None,
    spool_batches: bool = False,
) -> StreamingQuery:
    """Start a query that commits ``build_writes(batch_df)`` for each micro-batch of ``stream_df``.

    The query processes all available data and stops, or keeps running if ``every`` is a trigger
    interval such as "1 minute". Spark replays the last batch after a crash. The batch id is
    committed with its writes, which makes replays idempotent. Set ``spool_batches`` if
    ``stream_df`` is stateful and the writes read a batch more than once.
    """
    last_batch_key = f"stream/{query_name}/last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.state(last_batch_key, -1):
            # Stateful operators save their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with spooled(batch_df) if spool_batches else nullcontext(batch_df) as input_df:
            store.commit(*build_writes(input_df), state={last_batch_key: batch_id})

    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(
            store.spark.sparkContext.defaultParallelism
        ),
    }
    with default_settings(store.spark, settings):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store.root}/checkpoints/{query_name}")
            .foreachBatch(commit_batch)
            .trigger(**trigger)
            .start()
        )
