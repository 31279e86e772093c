import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.license_templates import NOTICES, Template
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.queries import license_mentions
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import collect_row_counts, get_query_plan

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES_BY_LABEL = {template.label: template for template in NOTICES}


def phrases_by_brute_force(doc_id, text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in phrase_matches]
    labels = sorted({label for _, label in phrase_matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(phrase_matches), *start_bounds, ",".join(labels)


def matches(spark, *texts, **options):
    result_df = scan_licenses(
        make_documents_df(spark, list(enumerate(texts))), **options
    ).orderBy("doc_id")
    return [
        [
            (match.label, match.first_word, match.end_word, round(match.similarity, 3))
            for match in row.matches
        ]
        for row in result_df.collect()
    ]


def test_base_phrases_match_brute_force(spark, tmp_path, sample_dir):
    rng = random.Random(1)
    fragments = ["under the", "MIT license", "cc", "BY-nc"]
    fragments += ["Apache License,", "version 2", "version 20"]
    rows = read_rows(sample_dir) + make_edge_case_rows()
    rows += [(1000 + i, " ".join(rng.choices(fragments, k=40))) for i in range(30)]
    rows += [
        (2000, "cc by nc " * 500),
        (2001, generate_text(50_000, 1) + " under the MIT License"),
        (2002, "écc by nc, cc by ncé, cc\xa0by nc"),
        *[(2003, "CC_BY_NC")] * 2,
        (2003, "under the mit"),
        (None, "cc by nc"),
    ]
    report_df = license_mentions(spark, write_corpus(tmp_path, rows))
    assert collect_row_counts(report_df.drop("labels", "score")) == Counter(
        phrases_by_brute_force(*row) for row in rows
    )
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_query_plan(report_df))


def test_merges_additional_labels_with_base_labels(spark, tmp_path):
    rows = [
        (1, "All rights reserved. Released under the MIT license."),
        (2, "No terms here."),
    ]
    report_df = license_mentions(spark, write_corpus(tmp_path, rows))
    assert collect_row_counts(
        report_df.select("base_labels", "labels", "score")
    ) == Counter([("mit", "all-rights-reserved,mit", 1.0), ("", "", 0.0)])


def test_detects_edited_notices_across_alignment_diagonals(spark):
    words = NOTICES_BY_LABEL["mit"].words
    n = len(words)
    edited = words[:10] + ["acme", "holdings", "inc"] + words[10:25] + words[26:]
    over_edit_budget = [
        word if index % 4 else "other" for index, word in enumerate(words)
    ]
    texts = [
        "one two " + " ".join(edited) + " three",
        " ".join(over_edit_budget),
        " ".join(words * 2),
    ]
    assert matches(spark, *texts, " ".join(words[2:-3]), " ".join(words[: n // 2])) == [
        [("mit", 2, n + 4, round(1 - 4 / n, 3))],
        [],
        [("mit", 0, n, 1.0), ("mit", n, 2 * n, 1.0)],
        [("mit", 0, n - 5, round(1 - 5 / n, 3))],
        [],
    ]


def substring_edit_distance(pattern, words):
    """Return the minimum edit distance from the pattern to any word span, using the full DP table."""
    costs = [0] * (len(words) + 1)
    for row, pattern_word in enumerate(pattern, 1):
        prev_costs, costs = costs, [row]
        for column, word in enumerate(words):
            costs.append(
                min(
                    prev_costs[column] + (pattern_word != word),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def test_clustered_edits_are_counted_exactly(spark):
    # These notices are synthetic and intentionally corrupted.
    rng = random.Random(1)
    templates = [NOTICES_BY_LABEL["bsd"], NOTICES_BY_LABEL["mit"]]
    variants = []
    for template in templates:
        words = template.words
        for n_edits in range(template.max_edits + 2):
            for start in (2, 5, len(words) - 3 * n_edits):
                edit_positions = range(start, start + 3 * n_edits, 3)
                variants.append(
                    [
                        "x" if pos in edit_positions else word
                        for pos, word in enumerate(words)
                    ]
                )
            variants.append(words[:2] + ["x"] * n_edits + words[2:])
            variants.append(words[:-2] + ["x"] * n_edits + words[-2:])
            for _ in range(15):
                variant = list(words)
                for _ in range(n_edits):
                    pos = rng.randrange(len(variant))
                    variant[pos : pos + 1] = rng.choice(
                        [[], ["x"], [rng.choice(words), variant[pos]]]
                    )
                variants.append(variant)
    variants = [
        ["filler"] * rng.randint(0, 12) + variant + ["filler"] * 3
        for variant in variants
    ]
    actual = matches(spark, *map(" ".join, variants), templates=templates)
    assert [
        [(label, score) for label, _, _, score in doc_matches] for doc_matches in actual
    ] == [
        [
            (template.label, round(1 - edits / len(template.words), 3))
            for template in templates
            if (edits := substring_edit_distance(template.words, variant))
            <= template.max_edits
        ]
        for variant in variants
    ]


def test_keeps_only_best_matches_among_overlapping_notices(spark):
    lgpl_text = NOTICES_BY_LABEL["lgpl"].text
    actual = matches(
        spark, lgpl_text, lgpl_text.replace("Lesser", "Library"), templates=NOTICES
    )
    # One edit lowers the GPL score more, as its notice is a word shorter than the tied AGPL and LGPL.
    assert [sorted(label for label, *_ in doc_matches) for doc_matches in actual] == [
        ["lgpl"],
        ["agpl", "lgpl"],
    ]


def test_rejects_templates_shorter_than_one_ngram(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(make_documents_df(spark, []), [Template("mit", "MIT license")])


def test_empty_table(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
