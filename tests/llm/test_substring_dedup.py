import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.queries import repeated_passages
from tallyhouse.llm.substring_dedup import remove_duplicate_substrings
from tallyhouse.llm.suffix_arrays import longest_previous_factors
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import collect_row_counts, get_query_plan


def deduplicate_by_brute_force(rows, size):
    """Yield the document ID, byte length, removed spans and remaining bytes for each row."""
    ranked_docs = [
        (np.inf if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, data in sorted(ranked_docs, key=lambda doc: -doc[0]):
        min_rank_by_window |= {
            data[start : start + size]: rank for start in range(len(data) - size + 1)
        }
    for rank, doc_id, data in ranked_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if min_rank_by_window[data[start : start + size]] < rank:
                removal_mask[start : start + size] = b"x" * size
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def assert_matches_brute_force(spark, rows, size, block_bytes):
    actual = remove_duplicate_substrings(
        make_documents_df(spark, rows), size, block_bytes
    ).collect()
    actual = Counter(
        (i, n, tuple(map(tuple, spans)), bytes(remaining))
        for i, n, spans, remaining in actual
    )
    assert actual == Counter(deduplicate_by_brute_force(rows, size))


RANKED_BYTES = st.tuples(st.sampled_from([0, 1, 255]), st.integers(0, 5))


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(RANKED_BYTES, min_size=7, max_size=50))
def test_longest_previous_factors_match_brute_force(entries):
    data, ranks = map(list, zip(*entries))
    windows = [data[start : start + 6] for start in range(len(data) - 5)]
    ranked = list(zip(windows, ranks))
    expected = [
        max(
            (
                len(commonprefix([a, b]))
                for b, other_rank in ranked
                if other_rank < rank
            ),
            default=0,
        )
        for a, rank in ranked
    ]
    starts = np.arange(len(windows))
    actual = longest_previous_factors(
        np.array(data, np.uint8), starts, np.array(ranks)[starts], 6
    )
    assert actual.tolist() == expected


def test_report_matches_brute_force(spark, tmp_path, sample_dir):
    passage = generate_text(40, 1)
    rows = read_rows(sample_dir) + make_edge_case_rows()
    rows += [(500, passage), (501, f"<{passage[:49]}>"), (502, f"<{passage[:50]}>")]
    rows += [
        (503, passage[100:150] + passage[:50]),
        (504, "é" * 40),
        (505, "ĩ" + "é" * 25 + "è"),
    ]
    expected = Counter(
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in deduplicate_by_brute_force(rows, 50)
    )
    report_df = repeated_passages(spark, write_corpus(tmp_path, rows))
    assert collect_row_counts(report_df) == expected
    assert get_query_plan(report_df, "simple").count("ReusedExchange") == 2


def test_handles_frequent_passages_periodic_texts_and_many_duplicates(spark):
    rng = random.Random(1)
    passage = generate_text(20, 1)
    texts = [
        f"{generate_text(i % 7, i)} {passage} {generate_text(i % 5, -i)}"
        for i in range(150)
    ]
    texts += [unit * rng.randint(20, 300) for unit in ["a", "ab", "abc ", "\0"] * 6]
    texts += [generate_text(30, 2)] * 80 + [
        f"{generate_text(15, 300 + i % 10)}|" * 4 + str(i) for i in range(20)
    ]
    assert_matches_brute_force(
        spark, [(rng.randrange(200), text) for text in texts], 50, 6000
    )


@pytest.mark.parametrize("size, block_bytes", [(8, 500), (13, 3000), (33, 10**6)])
def test_varying_match_lengths_on_low_entropy_texts(spark, size, block_bytes):
    rng = random.Random(size)
    units = ["a" * (size // 8), "b" * (size // 8)]
    rows = [
        (i // 2, "".join(rng.choices(units, k=rng.randrange(60)))) for i in range(80)
    ]
    assert_matches_brute_force(spark, rows, size, block_bytes)


def test_handles_empty_texts_and_empty_table(spark):
    assert_matches_brute_force(spark, [(1, ""), (2, None)], 50, 10**6)
    assert remove_duplicate_substrings(make_documents_df(spark, [])).count() == 0
