import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import udf
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tallyhouse.llm import queries
from tallyhouse.sources import folders
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    apply_word_edits,
    write_corpus,
)
from tests.support import collect_row_counts

# Synthetic benchmark item.
BENCHMARK_ITEM = generate_text(40, seed=999)
CLEAN_ROWS = [
    (i, generate_text(150, i, lang), lang)
    for i, lang in enumerate([*SYLLABLES] * 8, 10)
]


def test_pipeline_applies_all_stages_and_removes_intermediate_files(
    spark, tmp_path, monkeypatch
):
    rows_to_drop = [
        (1, "12345 !!!", "aa"),
        (2, CLEAN_ROWS[0][1].replace(" ", "", 3), "aa"),
        (103, apply_word_edits(CLEAN_ROWS[1][1], 2, seed=3) + " ende", "bb"),
        (4, f"{generate_text(100, 500)} {BENCHMARK_ITEM.upper()}", "aa"),
    ]
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(folders, "_shared_folder", lambda spark: str(shared_dir))
    result_df = run(
        spark, write_corpus(tmp_path, CLEAN_ROWS + rows_to_drop, [BENCHMARK_ITEM])
    )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    expected = [
        (i, tokenizer.encode(text, add_special_tokens=False).ids)
        for i, text, _ in CLEAN_ROWS
    ]
    assert sorted(map(tuple, result_df.collect())) == [
        (i, ids, len(ids)) for i, ids in expected
    ]
    assert len(list(shared_dir.rglob("_SUCCESS"))) == 1


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("language_id", 8),
        ("exact_dedup", 8),
        ("near_dedup", 11),
        ("decontamination", 13),
        ("tokenization", 13),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, tmp_path, name, n_rows):
    stage = dict(STAGES)[name]
    data_dir = write_corpus(tmp_path, [], [BENCHMARK_ITEM, None])
    docs_df = make_documents_df(
        spark,
        [
            (*row, "aa" if n % 2 else None)
            for n, row in enumerate(make_edge_case_rows())
        ],
    )
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.count() == n_rows
    if name != "tokenization":
        assert result_df.dtypes == docs_df.dtypes and collect_row_counts(
            result_df
        ) <= collect_row_counts(docs_df)
    assert stage(spark, make_documents_df(spark, []), data_dir).count() == 0


def test_udfs_deserialize_without_package_installed(
    spark, sample_dir, tmp_path, monkeypatch
):
    functions, original_wrap = [], udf._wrap_function

    def record_and_wrap(context, function, *args):
        functions.append(function)
        return original_wrap(context, function, *args)

    monkeypatch.setattr(udf, "_wrap_function", record_and_wrap)
    for query in (
        queries.token_round_trip,
        queries.document_languages,
        queries.personal_data,
        queries.benchmark_leaks,
        queries.page_texts,
        queries.near_copies,
        queries.repeated_passages,
    ):
        query(spark, sample_dir)
    load_script = "import pickle, sys; sys.modules['tallyhouse'] = None; pickle.load(sys.stdin.buffer)"
    serialized = cloudpickle.dumps(functions)
    subprocess.run(
        [sys.executable, "-c", load_script], input=serialized, cwd=tmp_path, check=True
    )
    assert len(functions) > 10
