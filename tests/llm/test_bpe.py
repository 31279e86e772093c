import json
import os
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import BpeTokenizer
from tallyhouse.llm.pair_index import BOUNDARY, Merges, PairIndex
from tallyhouse.llm.queries import token_round_trip
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    write_corpus,
)
from tests.support import collect_row_counts, get_query_plan

WORD_ENDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x85",
    "'s",
    "'",
    "a",
    "aa",
    "Σ",
    "İ",
    "1",
    "!",
]
EDGE_CASE_STRINGS += ["\N{COMBINING ACUTE ACCENT}", "\N{IDEOGRAPHIC SPACE}"]
EDGE_CASE_STRINGS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


@cache
def both(file_name):
    path = Path(os.environ["TOKENIZER_DIR"], file_name)
    return BpeTokenizer.load(file_name), Tokenizer.from_file(str(path))


def test_report_matches_reference_tokenizer(spark, tmp_path, sample_dir):
    rows = (
        read_rows(sample_dir)
        + make_edge_case_rows()
        + [(1, "a" * 100_001), (2, "ha" * 5000 + "!" * 999)]
    )
    _, reference = both(WORD_ENDS)
    expected = Counter()
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected[
            doc_id,
            len(ids),
            *(sha256(output.encode()).hexdigest() for output in outputs),
        ] += 1
    report_df = token_round_trip(spark, write_corpus(tmp_path, rows))
    assert get_query_plan(report_df, "simple").count("ArrowEvalPython") == 1
    assert collect_row_counts(report_df) == expected


@pytest.mark.parametrize("file_name", [WORD_ENDS, BYTES])
@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=5)).map("".join),
        min_size=1,
    )
)
def test_arbitrary_unicode_matches_reference_tokenizer(file_name, texts):
    tokenizer, reference = both(file_name)
    ids = pa.concat_arrays(list(tokenizer.encode_batch(pa.array(texts))))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    decoded = reference.decode_batch(expected, skip_special_tokens=False)
    assert tokenizer.decode_batch(ids).to_pylist() == decoded


@pytest.mark.parametrize("file_name", [WORD_ENDS, BYTES])
def test_all_latin_character_pairs_match_reference_tokenizer(file_name):
    tokenizer, reference = both(file_name)
    latin_chars = list(map(chr, range(0x21, 0x100)))
    texts = ["".join(f" {a}{b} {b}{a}. {a}," for b in latin_chars) for a in latin_chars]
    ids = pa.concat_arrays(list(tokenizer.encode_batch(pa.array(texts))))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer, _ = both(BYTES)
    encoded_df = make_documents_df(spark, make_edge_case_rows()).select(
        "doc_id", tokenizer.encode("text", 100).alias("ids")
    )
    decoded_df = encoded_df.repartition(2).select("doc_id", tokenizer.decode("ids"))
    assert collect_row_counts(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    tokenizer, reference = both(BYTES)
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 10**9, 65],)], "ids array<long>"
    )
    assert collect_row_counts(ids_df.select(tokenizer.decode("ids"))) == {
        ("",): 2,
        (reference.decode([64, 65]),): 1,
    }


def test_overlapping_pairs_merge_left_to_right():
    symbols = np.array([BOUNDARY, 0, 0, 0, 0, 0, BOUNDARY, 0, 0, 0, BOUNDARY], np.int32)
    PairIndex(symbols, Merges([(0, 0, 1), (1, 1, 2)])).merge_all()
    assert symbols[symbols >= 0].tolist() == [2, 0, 1, 0]


def test_rejects_unsupported_tokenizer_definitions():
    definition = json.loads(both(BYTES)[1].to_str())
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BpeTokenizer(definition)
    with pytest.raises(ValueError, match="later merge"):
        Merges([(1, 0, 2), (0, 0, 1)])


def test_empty_table(spark, tmp_path):
    assert token_round_trip(spark, write_corpus(tmp_path, [])).collect() == []
