"""Deduplicate replayed rows in a stream, regardless of their lateness or volume."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Session config: set to "true" if a source may send a very large number of duplicates of one row.
PRE_DEDUPLICATE_SETTING = "spark.tallyhouse.streaming.thinCopies"


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears."""
    if df.sparkSession.conf.get(PRE_DEDUPLICATE_SETTING, "false") == "true":
        df = pre_deduplicate(df)
    return df.distinct()


def pre_deduplicate(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow record batch, keeping every distinct row.

    Streaming ``distinct`` does no partial aggregation before its shuffle. If a source keeps
    resending one row, all of those duplicates would be shuffled to a single task.
    """

    def deduplicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
