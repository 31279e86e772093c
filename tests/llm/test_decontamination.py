# These benchmark items are synthetic, and some are intentionally misspelled.
import random
from collections import Counter

import pytest

from tallyhouse.llm import qgrams
from tallyhouse.llm.arrays import to_code_points
from tallyhouse.llm.decontamination import contamination_report, drop_contaminated
from tallyhouse.llm.qgrams import MatchRule, QGramIndex
from tallyhouse.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import collect_row_counts

QUESTION = (
    "A train leaves the station at noon and travels eighty miles an hour towards the coast. "
    "When does it meet the night train that left Zürich two hours earlier?"
)


def apply_char_edits(text, n_edits, rng, alphabet):
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return "".join(chars)


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring, using the full DP table."""
    costs = [0] * (len(text) + 1)
    for row, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [row]
        for column, text_char in enumerate(text):
            substitution_cost = prev_costs[column] + (pattern_char != text_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return min(costs)


def matches_by_brute_force(items, text, rule):
    edits_by_item = {}
    for index, item in enumerate(items):
        width = min(len(item), rule.window)
        starts = range(len(item) - width + 1)
        edits = min(
            substring_edit_distance(item[start : start + width], text)
            for start in starts
        )
        if edits <= rule.edit_budget(width):
            edits_by_item[index] = edits
    return edits_by_item


@pytest.mark.parametrize("alphabet", ["ab", "abcd", "abcdefghé漢"])
@pytest.mark.parametrize("step", [7, 2**19])
def test_qgram_filter_has_no_false_negatives(monkeypatch, alphabet, step):
    for limit_name in ("_STRETCH_CHARS", "_HITS_PER_STEP", "_ALIGNMENTS_PER_STEP"):
        monkeypatch.setattr(qgrams, limit_name, step * 9)
    rng, outcomes = random.Random(step), Counter()
    rule = MatchRule(window=24, error_rate=0.17, q=4, min_chars=10)
    for _ in range(15):
        items = [
            "".join(rng.choices(alphabet, k=rng.randint(10, 45))) for _ in range(5)
        ]
        text = "".join(
            apply_char_edits(item, rng.randint(0, 16), rng, alphabet) for item in items
        )
        index = QGramIndex([to_code_points(item) for item in items], rule)
        matches_by_edits_desc = sorted(
            index.search(to_code_points(f"\0{text}\0")), key=lambda match: -match[3]
        )
        expected = matches_by_brute_force(items, text, rule)
        assert {item: edits for item, _, _, edits in matches_by_edits_desc} == expected
        outcomes.update(item in expected for item in range(5))
    assert outcomes[True] and outcomes[False]


def test_detects_edited_and_partial_passages(spark, tmp_path):
    prefix = "Über  😀 ... " + generate_text(40, 1) + "! "
    suffix = " -- " + generate_text(40, 2)
    rows = [
        (1, prefix + QUESTION + suffix),
        (2, QUESTION.upper().replace(" ", "!!\n")),
        (3, prefix + apply_char_edits(QUESTION, 12, random.Random(3), "xyz") + suffix),
        (4, prefix + QUESTION[35:130] + suffix),
        (5, prefix + QUESTION[35:90] + suffix),
        (6, " ".join(reversed(QUESTION.split()))),
        (7, prefix + QUESTION[:55]),
        (8, QUESTION[55:110] + suffix),
    ]
    report = benchmark_leaks(spark, write_corpus(tmp_path, rows, [QUESTION])).collect()
    assert sorted(row.doc_id for row in report if row.contaminated) == [1, 2, 3, 4]
    (leak,) = next(row.leaks for row in report if row.doc_id == 1)
    assert (rows[0][1][leak.start : leak.end], leak.edits) == (QUESTION[:-1], 0)


@pytest.mark.parametrize("n_edits", [4, 8, 9])
def test_excerpt_gets_full_edit_budget_at_any_offset(spark, tmp_path, n_edits):
    item = "".join(filter(str.isalpha, QUESTION))
    rows = []
    for start in range(len(item) - 79):
        # Intentionally corrupt the excerpt with a character absent from the synthetic item.
        excerpt = list(item[start : start + 80])
        excerpt[4 : 4 + 8 * n_edits : 8] = "7" * n_edits
        rows.append((start, "".join(excerpt)))
    report = benchmark_leaks(spark, write_corpus(tmp_path, rows, [item])).collect()
    expected = [n_edits] if n_edits <= 8 else []
    assert [[leak.edits for leak in row.leaks] for row in report] == [expected] * len(
        rows
    )


def test_detects_sample_items_at_any_position(spark, medium_dir):
    items = [
        text for _, text in read_rows(medium_dir, "benchmark", ("item_id", "text"))
    ]
    docs = read_rows(medium_dir)
    verbatim_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    report = benchmark_leaks(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


@pytest.mark.parametrize("block_chars", [150, 10**6])
def test_edge_case_rows_and_items_across_block_sizes(spark, block_chars):
    short_item = "What is the capital of Atlantis?"
    items = [(1, QUESTION), (1, QUESTION), (2, QUESTION), (None, short_item)]
    items += [(3, None), (4, ""), (5, "ka")]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    contaminated_rows = [
        (None, QUESTION),
        (9007, short_item),
        (9007, short_item),
        (1, generate_text(120_000, 1) + QUESTION),
    ]
    docs_df = make_documents_df(spark, make_edge_case_rows() + contaminated_rows)
    report_df = contamination_report(docs_df, benchmark_df, block_chars=block_chars)
    expected = [(doc_id, False, 0) for doc_id, _ in make_edge_case_rows()]
    expected += [(None, True, 2), (9007, True, 1), (9007, True, 1), (1, True, 2)]
    assert collect_row_counts(report_df.drop("leaks")) == Counter(expected)
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_row_counts(make_documents_df(spark, make_edge_case_rows()))


def test_rejects_rule_that_violates_qgram_lemma():
    with pytest.raises(ValueError, match="q is too large"):
        MatchRule(error_rate=0.2)


@pytest.mark.parametrize("rows, items", [([], [QUESTION]), ([(1, QUESTION)], [])])
def test_empty_tables(spark, tmp_path, rows, items):
    report_df = benchmark_leaks(spark, write_corpus(tmp_path, rows, items))
    assert [row.contaminated for row in report_df.collect()] == [False] * len(rows)
