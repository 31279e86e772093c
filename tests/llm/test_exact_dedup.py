from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    look_up_duplicates,
)
from tallyhouse.llm.hash_index import KEY_BITS, HashIndex
from tallyhouse.llm.queries import exact_copies
from tallyhouse.sql_text import load_sql
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_matches_sql, collect_row_counts, get_query_plan

WHITESPACE_VARIANT_ROWS = [
    (501, "a b"),
    (502, "a \t b"),
    (503, " a\nb "),
    (504, "a\xa0b"),
    (505, "A b"),
]
HOT_KEY_ROWS = [(2000 + i, "the same" + " " * (i % 3)) for i in range(400)]


def test_report_matches_sql(spark, tmp_path, sample_dir):
    data_dir = write_corpus(
        tmp_path,
        read_rows(sample_dir)
        + make_edge_case_rows()
        + WHITESPACE_VARIANT_ROWS
        + HOT_KEY_ROWS,
    )
    assert_matches_sql(
        exact_copies(spark, data_dir), data_dir, load_sql("exact_copies")
    )


def test_resolves_hash_collisions_by_chaining(spark, tmp_path, target, no_broadcasts):
    rows = (
        [(i, generate_text(3, i % 150)) for i in range(300)]
        + make_edge_case_rows()
        + HOT_KEY_ROWS
    )
    data_dir = write_corpus(tmp_path, rows)
    duplicates_df = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), target, 2, key_bits=3
    )
    assert_matches_sql(
        duplicates_df.drop("document"), data_dir, load_sql("exact_copies")
    )
    chains = HashIndex(spark, target).buckets().collect()
    assert len(chains) == 8 and all(len(row.chain) > 5 for row in chains)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "copies")
    docs_df = make_documents_df(spark, [(i, f"text {i % 500}") for i in range(600)])
    find_exact_duplicates(docs_df, path, bucket_capacity=32)
    return HashIndex(spark, path)


def test_splits_only_buckets_over_capacity(index):
    directory = index.directory().orderBy("slot").collect()
    entries = index.buckets().collect()
    global_depth = len(directory).bit_length() - 1
    assert [row.slot for row in directory] == list(range(2**global_depth))
    assert min(row.local_depth for row in directory) < global_depth
    assert all(
        directory[row.key >> KEY_BITS - global_depth].bucket == row.bucket
        for row in entries
    )

    def count_entries(slot, prefix_bits):
        return sum(
            row.key >> KEY_BITS - prefix_bits == slot >> global_depth - prefix_bits
            for row in entries
        )

    for row in directory:
        assert (
            count_entries(row.slot, row.local_depth)
            <= 32
            < count_entries(row.slot, row.local_depth - 1)
        )


def test_index_files_are_range_partitioned_by_key(index):
    key_ranges_df = (
        index.buckets().groupBy("_metadata.file_name").agg(F.min("key"), F.max("key"))
    )
    bounds = [
        bound
        for _, *key_range in sorted(key_ranges_df.collect())
        for bound in key_range
    ]
    assert len(bounds) > 2 and bounds == sorted(bounds)


def test_looks_up_new_documents_in_persisted_index(spark, index):
    new_docs_df = make_documents_df(
        spark, [(1, "text\n7"), (2, "text 499"), (3, "text 500"), (None, None)]
    )
    expected = [(1, 7, 2), (2, 499, 1), (3, None, 0), (None, None, 0)]
    assert collect_row_counts(look_up_duplicates(new_docs_df, index.path)) == Counter(
        expected
    )


def test_dedup_keeps_one_complete_row_per_group(spark):
    docs_df = make_documents_df(
        spark,
        WHITESPACE_VARIANT_ROWS
        + WHITESPACE_VARIANT_ROWS
        + [(None, "c"), (None, "c"), (None, "a  b!")],
    )
    expected_rows = [
        (502, "a \t b"),
        (504, "a\xa0b"),
        (505, "A b"),
        (None, "c"),
        (None, "a  b!"),
    ]
    assert collect_row_counts(drop_exact_duplicates(docs_df)) == collect_row_counts(
        make_documents_df(spark, expected_rows)
    )


def test_dedup_shuffles_each_join_side_once(spark, sample_dir, no_broadcasts):
    deduplicated_df = drop_exact_duplicates(read_table(spark, sample_dir, "documents"))
    assert get_query_plan(deduplicated_df, "simple").count("Exchange") == 2


def test_empty_table(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
