# All addresses and numbers in this file are synthetic test data.
import re
import time
from collections import Counter
from hashlib import sha256

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, DeobfuscatedText
from tallyhouse.llm.pii import redact_pii, spans_in
from tallyhouse.llm.queries import personal_data
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    write_corpus,
)
from tests.support import collect_row_counts


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    doubled = [n * 2 if index % 2 else n for index, n in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
VALIDATORS = {
    "email": lambda match: True,
    "ip": lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    "card": lambda match: 14 <= len(extract_digits(match)) <= 19
    and passes_luhn(extract_digits(match)),
    "phone": lambda match: 10 <= len(extract_digits(match)) <= 15,
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if VALIDATORS[kind](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_matches_reference_patterns(spark, tmp_path, medium_dir):
    rows = (
        read_rows(medium_dir)
        + make_edge_case_rows()
        + [(1, "😀é 1.2.3.4@x.org +4111111111111111")]
    )
    expected = Counter()
    for doc_id, text in rows:
        spans = find_reference_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected[
            doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized
        ] += 1
    assert (
        collect_row_counts(personal_data(spark, write_corpus(tmp_path, rows)))
        == expected
    )


FUZZ_FRAGMENTS = [*"@.+- (a01é", "x.y", "a@b.c", "256", "1.2.", "0000000", "4111 1111"]
FUZZ_FRAGMENTS += [" dot ", "[at]", "one"]


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in spans_in(text) if not span.disguised
    ] == find_reference_spans(text)


@settings(deadline=None, max_examples=1000, database=None)
@given(
    st.lists(st.sampled_from([*"x .-_()＠\xad", " at ", "AT", "dot", "o", "ne"])).map(
        "".join
    )
)
def test_hint_pattern_matches_any_obfuscated_digit_or_at_sign(text):
    if re.search("[0-9@]", DeobfuscatedText(text).text):
        assert pc.match_substring_regex(text, OBFUSCATION_HINT_PATTERN).as_py()


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(AT)example{.}org"),
        ("email", "jo dot doe at mail dot example dot com"),
        ("email", "jo_at_example_dot_com"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "j\N{CYRILLIC SMALL LETTER O}@ex\N{ZERO WIDTH SPACE}ample.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot Seven"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "٤١١١ 1111\N{NO-BREAK SPACE}𝟏𝟏𝟏𝟏–1111"),
        ("phone", "plus one (202) five five five 01\N{SOFT HYPHEN}4 two"),
    ],
)
def test_obfuscated_spans_map_to_source_offsets(kind, disguise):
    text = f"😀 two\N{ZERO WIDTH SPACE} cats [dot] dogs: {disguise}, three more."
    actual = [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in spans_in(text)
    ]
    assert actual == [(kind, disguise, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com for one or two of them.",
        "We met at the dot com fair at five.",
        "four one one one 1111 1111 1112",
        "3 [at] 4 [dot] 50 each",
    ],
)
def test_non_pii_text_has_no_false_positives(text):
    assert spans_in(text) == []


def test_long_repetitive_inputs_take_linear_time():
    start_time = time.process_time()
    for unit in ("a", "1", "1 ", "1.", " ", "+1 ", "@a", "a@", " at a", "[ ", "0"):
        spans_in(unit * 100_000 + ".0.0.0")
    assert time.process_time() - start_time < 20


def test_redaction_covers_overlapping_spans(spark):
    docs_df = make_documents_df(
        spark, [(1, "Ask jo dot doe@example.com or +1 202 555 0142."), (2, None)]
    )
    assert collect_row_counts(docs_df.select(redact_pii("text"))) == Counter(
        [("Ask [EMAIL] or [PHONE].",), ("",)]
    )


def test_large_texts_are_fully_scanned_across_batches(spark):
    padding = "é" * 2**19
    docs_df = make_documents_df(
        spark, [(n, f"{padding} jo{n}@example.com") for n in range(6)]
    ).coalesce(1)
    suffixes_df = docs_df.select(redact_pii("text").substr(len(padding), 100))
    assert collect_row_counts(suffixes_df) == Counter({("é [EMAIL]",): 6})


def test_empty_table(spark, tmp_path):
    assert personal_data(spark, write_corpus(tmp_path, [])).collect() == []
