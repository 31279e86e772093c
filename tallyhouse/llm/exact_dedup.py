"""Exact deduplication with an extendible hash index, using only DataFrame functions."""

from contextlib import nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    select_keyed_text,
    select_distinct_documents,
    workspace,
)
from tallyhouse.llm.hash_index import KEY_BITS, HashIndex, digest, hash_key
from tallyhouse.session import materialize
from tallyhouse.sources.folders import short_lived_folder

WHITESPACE = " \t\n\v\f\r"


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    bucket_capacity: int = 1024,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group exact duplicates and mark one row to keep in each group.

    Returns ``document``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for
    each input row.

    Texts are duplicates if they are byte-identical after removing ASCII whitespace. The row with
    the most code points is kept, with ties broken by smallest ID, nulls last. Exactly one row per
    group is ``kept``, even among identical rows, which all count towards ``group_size``. Null, empty
    and whitespace-only texts are treated as equal. Long texts are not truncated. Other columns are
    ignored, and empty input produces no rows.

    If ``index_path`` is set, the index is saved to that new directory for ``look_up_duplicates``.
    """
    spark = docs.sparkSession
    contents = _build_content_keys(docs, key_bits)
    index_dir = nullcontext(index_path) if index_path else short_lived_folder(spark)
    with workspace(spark) as checkpoint, index_dir as path:
        fingerprints = checkpoint(
            _compute_fingerprints(contents).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        index = HashIndex(spark, path)
        index.build(
            contents.select("key", "content", "rank"), fingerprints, bucket_capacity
        )

        duplicate_keys = fingerprints.groupBy("document").agg(
            F.min("row").alias("first_row"), F.count("*")
        )
        duplicate_keys = checkpoint(
            duplicate_keys.filter("count(*) > 1").select("document", "first_row")
        )
        canonical_doc = F.col("entry.first.document")
        is_kept = (canonical_doc == F.col("document")) & (
            F.coalesce("first_row", "row") == F.col("row")
        )
        return materialize(
            index.probe(fingerprints.join(duplicate_keys, "document", "left")).select(
                "document",
                "document.doc_id",
                canonical_doc.doc_id.alias("keep_id"),
                F.col("entry.copies").alias("group_size"),
                is_kept.alias("kept"),
                F.col("digest").alias("text_sha256"),
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all input columns."""
    return select_distinct_documents(docs, find_exact_duplicates(docs).filter("kept"))


def look_up_duplicates(
    docs: DataFrame, index_path: str, key_bits: int = KEY_BITS
) -> DataFrame:
    """Look up new ``docs`` in a saved corpus index, without reading the corpus itself.

    Returns ``doc_id``, ``keep_id`` and ``copies`` for each row. ``copies`` is 0 for unmatched texts.
    """
    fingerprints = _compute_fingerprints(_build_content_keys(docs, key_bits))
    return (
        HashIndex(docs.sparkSession, index_path)
        .probe(fingerprints)
        .select(
            "document.doc_id",
            F.col("entry.first.document.doc_id").alias("keep_id"),
            F.coalesce("entry.copies", F.lit(0)).alias("copies"),
        )
    )


def _build_content_keys(docs: DataFrame, key_bits: int) -> DataFrame:
    rank = F.struct((-F.length("text")).alias("shortness"), "document")
    return (
        select_keyed_text(docs)
        .select(
            "document",
            rank.alias("rank"),
            _remove_whitespace(F.col("text")).alias("content"),
        )
        .withColumn("key", hash_key(F.col("content"), key_bits))
    )


def _compute_fingerprints(contents: DataFrame) -> DataFrame:
    content = F.col("content")
    return contents.select(
        "document",
        "key",
        digest(content).alias("digest"),
        F.octet_length(content).alias("n_bytes"),
    )


def _remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)
