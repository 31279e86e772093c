"""Clean and tokenize a corpus in five stages, each consuming the previous stage's full output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT OUTPUT

``INPUT`` contains ``documents.parquet`` and ``benchmark.parquet``, and ``TOKENIZER_DIR`` points to
the tokenizer directory. The first four stages only filter rows and preserve every column,
regardless of its name. No stage truncates long texts, and empty input produces empty output.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import BpeTokenizer
from tallyhouse.llm.corpus import eager_shuffle_cleanup, read_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.language import fit_language_model, filter_by_language
from tallyhouse.llm.queries import TOKENIZER_FILE
from tallyhouse.session import materialize, spooled, start_session
from tallyhouse.sources.folders import scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have no detected language for half the letters.

    The model is trained on rows with a ``lang`` label. The filter applies equally to unlabeled
    and duplicate rows.
    """
    return filter_by_language(docs, fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null and blank texts never match, null ids sort last, and identical rows are reduced to one.
    """
    return JaccardJoin().drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    token_ids = BpeTokenizer.load(TOKENIZER_FILE).encode("text")
    encoded = docs.select("doc_id", token_ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result to the shared directory.

    Losing an executor only affects the current stage. A stage's files are deleted as soon as the
    next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filters, last_stage = (stage for _, stage in STAGES)
    with eager_shuffle_cleanup(spark), ExitStack() as checkpoint_stack:
        for stage in filters:
            with checkpoint_stack.pop_all(), scratch_scope():
                docs = checkpoint_stack.enter_context(
                    spooled(stage(spark, docs, sf_dir))
                )
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(start_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
