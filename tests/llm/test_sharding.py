import re
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.queries import shuffled_shards
from tallyhouse.llm.scatter import assign_buckets
from tallyhouse.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_index,
    write_shards,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    write_corpus,
)
from tests.support import collect_row_counts, get_query_plan

NUMBERED_ROWS = [(i, f"text {i}") for i in range(300)]


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_permutation_matches_in_place_fisher_yates(spark):
    n, seed = F.col("id") * F.col("id"), F.col("id")
    swap_indices = F.transform(
        F.sequence(F.lit(0), n - 1), lambda step: swap_index(step, seed)
    )
    for swaps, positions in (
        spark.range(1, 60).select(swap_indices, fisher_yates(n, seed)).collect()
    ):
        items = list(range(len(swaps)))
        for i, j in enumerate(swaps):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in positions] == list(range(len(swaps)))


def test_all_permutations_are_equally_likely(spark):
    permutation_counts = (
        spark.range(12_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")))
        .count()
        .collect()
    )
    assert len(permutation_counts) == 24 and all(
        400 < count < 600 for _, count in permutation_counts
    )


def test_shard_files_contain_all_rows_in_slot_order(
    spark, tmp_path, target, sample_dir
):
    rows = read_rows(sample_dir) + make_edge_case_rows()
    report = shuffled_shards(spark, write_corpus(tmp_path, rows), target).collect()
    assert_shards_balanced_and_contiguous(report, 24)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(data) + 8, crc32(data), "rows") for doc_id, data in encoded
    )
    assert Counter(row[:4] for row in report) == expected
    for shard_dir in Path(target).glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(docs_df, seed):
        shuffled_df = shuffle_into_shards(docs_df, 3, seed, bucket_bytes=10_000)
        return [row.doc_id for row in shuffled_df.orderBy("shard", "slot").collect()]

    docs_df = make_documents_df(spark, NUMBERED_ROWS)
    baseline = get_shuffled_ids(docs_df, 1)
    assert (
        baseline
        == get_shuffled_ids(docs_df.repartition(7, "text"), 1)
        != get_shuffled_ids(docs_df, 2)
    )
    assert 120 < sum(a < b for a, b in zip(baseline, baseline[1:])) < 180


def test_records_are_shuffled_once_without_udfs_or_broadcasts(spark, sample_dir):
    plan = get_query_plan(
        shuffle_into_shards(read_table(spark, sample_dir, "documents"))
    )
    assert len(re.findall(r"Exchange\nInput.*record", plan)) == 1
    assert not re.search("Python|Arrow|Pandas|Broadcast", plan)


def test_duplicate_rows_do_not_skew_buckets(spark):
    docs_df = make_documents_df(spark, NUMBERED_ROWS + [(None, None)] * 2700).select(
        "doc_id", "text"
    )
    bucketed_df, n_buckets = assign_buckets(
        docs_df, ["text"], F.lit(1), bucket_size=200
    )
    assert n_buckets == 15 and collect_row_counts(
        bucketed_df.drop("bucket")
    ) == collect_row_counts(docs_df)
    assert max(collect_row_counts(bucketed_df.select("bucket")).values()) < 260


def test_handles_duplicate_rows_and_arbitrary_column_names_and_types(spark):
    extra_columns = {
        "shard": F.lit("old"),
        "slot": F.lit("old"),
        "tags": F.create_map(F.lit("k"), "text"),
    }
    docs_df = make_documents_df(spark, [(1, "a")] * 50 + [(2, "b")]).withColumns(
        extra_columns
    )
    rows = shuffle_into_shards(docs_df, 4, bucket_bytes=2000).collect()
    assert_shards_balanced_and_contiguous(rows, 4)
    assert Counter((row.tags["k"], row.record) for row in rows) == {
        ("a", "record"): 50,
        ("b", "record"): 1,
    }


def test_fewer_rows_than_shards(spark):
    assert_shards_balanced_and_contiguous(
        shuffle_into_shards(make_documents_df(spark, NUMBERED_ROWS[:5]), 8).collect(), 8
    )


def test_write_shards_accepts_empty_table_and_rejects_existing_path(spark, target):
    assert write_shards(make_documents_df(spark, []), target).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(make_documents_df(spark, NUMBERED_ROWS), target)
