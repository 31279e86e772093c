"""Document key and checkpointing helpers shared by the corpus operators.

IDs may be null or non-unique, so a document is identified by a composite key of ID and text. Rows
that match on both are duplicate rows of the same document. Reports include a row for each of them.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.session import default_settings, spooled

CheckpointFn = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Build the composite document key. It is never null and sorts by ID, with null IDs last."""
    return F.struct(
        F.isnull("doc_id").alias("has_no_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("document")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only ``document`` and ``text`` to avoid name collisions with other input columns."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def select_distinct_documents(docs: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``document`` in ``included_keys``.

    Rows are shuffled once. Spark partially deduplicates them before the shuffle.
    """
    # A stored key has nullable fields. Cast up front, as casting in the join adds a second shuffle.
    join_key = (
        document_key().cast(included_keys.schema["document"].dataType).alias("document")
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return (
        docs.select(join_key, F.struct("*").alias("row"))
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(included_keys.select("document"), "document", "left_semi")
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys`` on ``document``, keeping all input columns."""
    return (
        docs.select(document_key(), F.struct("*").alias("row"))
        .join(excluded_keys.select("document"), "document", "left_anti")
        .select("row.*")
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return default_settings(spark, {config_key: "true"})


@contextmanager
def workspace(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function that writes a DataFrame to shared storage and reads it back.

    A checkpoint survives executor loss, and its shuffle files are deleted immediately. Adaptive
    query execution can optimize a skewed join between checkpoints, which it cannot do when one
    side comes directly from an aggregation. Checkpoints are deleted when the context exits.
    """
    with eager_shuffle_cleanup(spark), ExitStack() as stack:
        yield lambda df: stack.enter_context(spooled(df))
