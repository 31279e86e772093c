from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from tallyhouse.llm.crf import ChainCrf, SparseFeatures, Sequences
from tallyhouse.llm.language import fit_language_model, filter_by_language
from tallyhouse.llm.queries import document_languages
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import collect_row_counts

LABELLED_ROWS = [
    (i, generate_text(60, i, lang), lang) for i, lang in enumerate([*SYLLABLES] * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, LABELLED_ROWS + make_edge_case_rows()), steps=60
    )


def identify(spark, model, rows):
    predictions_df = make_documents_df(spark, rows).select(
        "doc_id", model.identify("text").alias("found")
    )
    return dict(predictions_df.collect())


def make_random_crf():
    """Return a random 3-label CRF and sequences with one unique feature per position."""
    rng = np.random.default_rng(1)
    crf = ChainCrf(n_features=7, n_labels=3)
    crf.weights += rng.normal(size=(3, 7))
    crf.transitions += rng.normal(size=(3, 3))
    positions = np.arange(7)
    return crf, Sequences(
        SparseFeatures(positions, positions, 7), positions, np.array([2, 0, 4, 1])
    )


def probabilities_by_enumeration(crf):
    def compute_score(labels):
        chains = [labels[:2], labels[2:6], labels[6:]]
        transition_score = sum(
            crf.transitions[transition]
            for chain in chains
            for transition in pairwise(chain)
        )
        return np.exp(float(transition_score + crf.weights[labels, range(7)].sum()))

    scores = {labels: compute_score(labels) for labels in product(range(3), repeat=7)}
    total = sum(scores.values())
    return {labels: value / total for labels, value in scores.items()}


def test_forward_backward_and_gradients_match_enumeration():
    crf, sequences = make_random_crf()

    def count_features(labels):
        transition_counts = np.zeros((3, 3))
        for pos in (1, 3, 4, 5):
            transition_counts[labels[pos - 1], labels[pos]] += 1
        return np.eye(3)[list(labels)], transition_counts

    expected_labels = np.zeros((7, 3))
    expected_transitions = np.zeros((3, 3))
    for labels, probability in probabilities_by_enumeration(crf).items():
        for total, count in zip(
            (expected_labels, expected_transitions), count_features(labels)
        ):
            total += probability * count
    np.testing.assert_allclose(crf.posteriors(sequences), expected_labels, atol=1e-5)

    true_labels = np.array([0, 1, 2, 2, 0, 1, 1])
    weight_grads, transition_grads = crf.gradients(sequences, true_labels)
    np.testing.assert_allclose(
        weight_grads.T, count_features(true_labels)[0] - expected_labels, atol=1e-5
    )
    np.testing.assert_allclose(
        transition_grads,
        count_features(true_labels)[1] - expected_transitions,
        atol=1e-5,
    )


def test_held_out_accuracy(spark, medium_dir):
    true_labels = dict(read_rows(medium_dir, columns=("doc_id", "lang")))
    report = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(true_labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in report
    )
    assert all(0 <= row.score <= 1 for row in report)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in report if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def assign_label(doc_id, lang):
        return "secret" if crc32(str(doc_id).encode()) % 5 == 0 else lang

    rows = [
        (doc_id, text, assign_label(doc_id, lang))
        for doc_id, text, lang in LABELLED_ROWS
    ]
    report_df = document_languages(spark, write_corpus(tmp_path, rows))
    assert set(collect_row_counts(report_df.select("doc_id", "lang_pred"))) == {
        (i, lang) for i, _, lang in LABELLED_ROWS
    }


def test_segments_code_switched_text_at_language_boundaries(spark, model):
    text = " ".join(
        [
            generate_text(30, 101, "aa"),
            "123",
            generate_text(8, 102, "bb"),
            generate_text(5, 103, "cc"),
        ]
    )
    prediction = identify(spark, model, [(1, text)])[1]
    assert list(map(tuple, prediction.segments)) == [
        ("aa", 0, 30),
        ("bb", 30, 8),
        ("cc", 38, 5),
    ]
    assert prediction.lang == "aa" and 0.5 < prediction.score < 0.8


def test_labels_unknown_word_from_context(spark, model):
    rows = [
        (i, f"{generate_text(3, i, lang)} q {generate_text(3, 9, lang)}")
        for i, lang in enumerate(SYLLABLES)
    ]
    predictions = identify(spark, model, rows)
    assert [
        [segment.lang for segment in predictions[i].segments] for i in range(3)
    ] == [["aa"], ["bb"], ["cc"]]


def test_edge_case_rows(spark, model):
    late_majority_text = (
        generate_text(5000, 1, "bb") + " " + generate_text(20_000, 2, "cc")
    )
    predictions = identify(
        spark, model, make_edge_case_rows() + [(1, late_majority_text)]
    )
    assert [tuple(predictions[doc_id]) for doc_id in range(9001, 9005)] == [
        ("und", 0, [])
    ] * 4
    assert [predictions[doc_id].lang for doc_id in (9006, 9007, -5, 1)] == [
        "aa",
        "aa",
        "aa",
        "cc",
    ]


def test_filter_drops_non_alphabetic_mixed_and_excluded_language_texts(spark, model):
    mixed_text = " ".join(generate_text(30, 5, lang) for lang in SYLLABLES)
    docs_df = make_documents_df(
        spark,
        list(
            enumerate(
                [
                    generate_text(9, 1),
                    generate_text(9, 2, "bb"),
                    mixed_text,
                    "42",
                    None,
                ],
                1,
            )
        ),
    )
    assert collect_row_counts(filter_by_language(docs_df, model)) == collect_row_counts(
        docs_df.filter("doc_id <= 2")
    )
    assert collect_row_counts(
        filter_by_language(docs_df, model, languages=["bb"])
    ) == collect_row_counts(docs_df.filter("doc_id = 2"))


def test_learns_rare_language_from_small_sample(spark):
    rows = [(i, generate_text(20, i), "aa") for i in range(2000)] + [
        (-1, generate_text(60, 1, "bb"), "bb")
    ]
    model = fit_language_model(make_documents_df(spark, rows), max_docs=20, steps=30)
    assert identify(spark, model, [(1, generate_text(20, 77, "bb"))])[1].lang == "bb"


@pytest.mark.parametrize("label, expected", [(None, ("und", 0.0)), ("aa", ("aa", 1.0))])
def test_training_with_zero_or_one_language(spark, label, expected):
    docs_df = make_documents_df(spark, [(1, "ka ki", label), (2, "7", label)])
    model = fit_language_model(docs_df)
    assert identify(spark, model, [(1, "other words")])[1][:2] == expected
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [1]


def test_empty_table(spark, tmp_path):
    assert document_languages(spark, write_corpus(tmp_path, [])).collect() == []
