import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import workspace
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.queries import near_copies
from tallyhouse.llm.shingles import SetBatch, BatchPairJoin
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    apply_word_edits,
    write_corpus,
)
from tests.support import collect_row_counts


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def similarity(a, b):
    return Fraction(len(a & b), len(a) + len(b) - len(a & b)) if a and b else 0


def groups_by_brute_force(rows, threshold=Fraction(3, 4), size=5):
    shingle_sets = [shingles(text, size) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (
            labels[i] != labels[j]
            and similarity(shingle_sets[i], shingle_sets[j]) >= threshold
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = Counter()
    for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0] for row, other_label in zip(rows, labels) if other_label == label
        ]
        component_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        expected[doc_id, len(shingle_set), component_id, len(member_ids)] += 1
    return expected


def make_near_duplicate_clusters():
    """Return rows with dense and sparse clusters, a chain of edits, and texts sharing a passage."""
    texts = [apply_word_edits(generate_text(120, 1), 1, seed) for seed in range(40)]
    texts += [
        apply_word_edits(generate_text(70, 2), 1 + seed % 4, seed)
        for seed in range(120)
    ]
    texts += [generate_text(60, 3)]
    for seed in range(40):
        texts.append(apply_word_edits(texts[-1], 2, seed))
    texts += [
        f"{generate_text(40, 4)} {generate_text(seed % 15, 100 + seed)}"
        for seed in range(45)
    ]
    texts += [generate_text(30, 5)] * 60 + [
        generate_text(30, 5).upper(),
        "A b",
        "a\tB ",
        "a b c",
        "É b",
        "é b",
    ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts, 1000))


@pytest.fixture
def n_tiles(monkeypatch):
    """Count verified tiles, keyed by whether verification stops at a spanning set of edges."""
    original_verify = JaccardJoin._verified
    counts = Counter()

    def count_and_verify(join, tiles, spanning):
        counts[spanning] += tiles.count()
        return original_verify(join, tiles, spanning)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    return counts


def test_report_matches_brute_force(spark, tmp_path, sample_dir):
    rows = (
        read_rows(sample_dir) + make_edge_case_rows() + make_near_duplicate_clusters()
    )
    assert collect_row_counts(
        near_copies(spark, write_corpus(tmp_path, rows))
    ) == groups_by_brute_force(rows)


def test_small_blocks_and_batches_do_not_affect_results(spark, no_broadcasts):
    join = JaccardJoin(n_orders=5, batch_shingles=1500, block_bytes=8000)
    groups_df = join.groups(
        make_documents_df(spark, make_near_duplicate_clusters())
    ).drop("document", "is_first")
    assert collect_row_counts(groups_df) == groups_by_brute_force(
        make_near_duplicate_clusters()
    )


def test_pairs_match_brute_force(spark):
    rng, words = random.Random(2), "abcdefghijklmnop"
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 9)))) for i in range(200)]
    set_ids = {shingles(text, 1): doc_id for doc_id, text in reversed(rows) if text}
    expected = Counter(
        (*sorted([set_ids[a], set_ids[b]]), float(similarity(a, b)))
        for a, b in combinations(set_ids, 2)
        if similarity(a, b) >= Fraction(3, 5)
    )
    edges_df, members_df = JaccardJoin(0.6, shingle_words=1, batch_shingles=700).pairs(
        make_documents_df(spark, rows)
    )
    assert collect_row_counts(edges_df) == expected and any(
        edge[2] == 0.6 for edge in expected
    )
    assert collect_row_counts(members_df) == Counter(
        (i, set_ids[shingles(text, 1)]) for i, text in rows if text
    )


def test_groups_sparse_cluster_without_comparing_all_pairs(spark, n_tiles):
    def make_variant(bits):
        words = [f"word{pos}" for pos in range(110)]
        words[10:100:10] = [f"slot{slot}is{bits >> slot & 1}" for slot in range(9)]
        return " ".join(words)

    docs_df = make_documents_df(
        spark, [(bits, make_variant(bits)) for bits in range(512)]
    )
    join = JaccardJoin(batch_shingles=4000)
    # Texts match if they differ in at most 3 of the 9 slots, so each matches a quarter of the rest.
    edges_df, _ = join.pairs(docs_df)
    assert edges_df.count() == 512 * (9 + 36 + 84) // 2
    assert collect_row_counts(join.groups(docs_df).select("component_id")) == {
        (0,): 512
    }
    assert n_tiles[True] < n_tiles[False] / 2


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}x{pos}" for pos in range(count))


def test_prunes_pairs_that_only_share_a_passage(spark, n_tiles):
    passage = make_numbered_words("common", 84)
    # Any two texts share 80 of their 120 distinct shingles. The excerpts are too short to match them.
    texts = [f"{passage} {make_numbered_words(doc_id, 20)}" for doc_id in range(600)]
    rows = list(
        enumerate(
            [
                *texts,
                make_numbered_words("common", 70),
                make_numbered_words("common", 50),
            ]
        )
    )
    groups_df = JaccardJoin(batch_shingles=1500).groups(make_documents_df(spark, rows))
    assert collect_row_counts(
        groups_df.drop("document", "is_first")
    ) == groups_by_brute_force(rows)
    # The texts fill 58 batches, which would give 1,711 batch pairs without pruning.
    assert n_tiles.total() < 400


def test_pruning_keeps_pairs_exactly_at_threshold(spark):
    # Two texts sharing 60 words reach 0.75 similarity if they have at most 20 unique words combined.
    passage = make_numbered_words("common", 60)
    rows = [
        (n_unique, f"{passage} {make_numbered_words(n_unique, n_unique)}")
        for n_unique in range(23)
    ]
    edges_df, _ = JaccardJoin(shingle_words=1, batch_shingles=100).pairs(
        make_documents_df(spark, rows)
    )
    expected = [pair for pair in combinations(range(23), 2) if sum(pair) <= 20]
    assert collect_row_counts(edges_df.drop("similarity")) == Counter(expected)


def test_additional_orderings_prune_candidates_without_losing_matches():
    rng = np.random.default_rng(1)
    hash_pool = rng.integers(2**63, size=60).astype(np.uint64)
    shingle_sets = [
        np.sort(rng.choice(hash_pool, 12, replace=False)) for _ in range(80)
    ]
    shingle_sets += [
        np.sort([*hashes[1:], np.uint64(index + 1)])
        for index, hashes in enumerate(shingle_sets[:20])
    ]
    batch = SetBatch(
        np.arange(100), np.full(100, 12), np.full(100, 12), np.concatenate(shingle_sets)
    )
    batch_join = BatchPairJoin(batch, batch, Fraction(3, 4))
    counts = [batch_join.candidates(n_orders).sum() for n_orders in (1, 2, 3, 4)]
    assert counts[0] > counts[1] > counts[2] > counts[3]
    assert [edge[:2] for edge in batch_join.links(4, spanning=False)] == [
        (i, 80 + i) for i in range(20)
    ]


def test_dedup_keeps_one_complete_row_per_group(spark):
    words = generate_text(8, 1).split()
    # These have 4, 3 and 2 shingles, so only the first two reach the 0.75 similarity threshold.
    full_text, shorter_text, shortest_text = (
        " ".join(words[:size]) for size in (8, 7, 6)
    )
    expected_rows = [
        (2, shorter_text),
        (4, shortest_text),
        (5, ""),
        (6, None),
        (None, "alone"),
    ]
    docs_df = make_documents_df(
        spark, [*expected_rows, (2, shorter_text), (3, full_text), (None, full_text)]
    )
    assert collect_row_counts(
        JaccardJoin().drop_near_copies(docs_df)
    ) == collect_row_counts(make_documents_df(spark, expected_rows))


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 150)), (7, 7)]
    edges_df = spark.createDataFrame(edges, "left long, right long")
    with workspace(spark) as materialize:
        actual = collect_row_counts(connected_components(edges_df, materialize))
    expected_star = [(node, 100) for node in [*range(101, 150), 200]]
    assert actual == Counter([(node, 0) for node in range(1, 60)] + expected_star)


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)


def test_empty_table(spark):
    assert JaccardJoin().groups(make_documents_df(spark, [])).count() == 0
