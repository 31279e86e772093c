"""One report per operator, run on the tables in a data directory with production parameters.

Reports return counts and digests instead of full texts, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import BpeTokenizer
from tallyhouse.llm.corpus import read_table, text_or_empty
from tallyhouse.llm.decontamination import contamination_report
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.language import fit_language_model
from tallyhouse.llm.license_templates import BASE_PHRASES, TEMPLATES
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.pii import PII_TYPES, find_pii
from tallyhouse.llm.sharding import write_shards
from tallyhouse.llm.substring_dedup import remove_duplicate_substrings
from tallyhouse.sources.folders import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"

_ID_BYTES = 8
_FOLDS = 5


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and the count and positions of base phrase matches."""
    base_templates = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn(
            "base",
            F.filter("matches", lambda match: match.template.isin(base_templates)),
        )
        .select(
            "doc_id",
            "n_words",
            _array_size("base").alias("n_base"),
            F.array_min("base.first_word").cast("long").alias("first_word"),
            F.array_max("base.first_word").cast("long").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
        )
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    tokens = BpeTokenizer.load(TOKENIZER_FILE).round_trip("text")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", tokens.alias("tokens"))
        .select(
            "doc_id",
            _array_size("tokens.ids").alias("n_tokens"),
            _sha256(
                F.concat_ws(" ", F.col("tokens.ids").cast("array<string>")),
                "ids_sha256",
            ),
            _sha256(F.col("tokens.decoded"), "decoded_sha256"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth are ``held_out`` of training for evaluation.

    A document with a null id is in no fold: it is excluded from training and ``held_out`` is false.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0
    model = fit_language_model(docs.filter(~is_held_out))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        _array_size("found.segments").alias("n_segments"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace, and which one is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "document"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the unobfuscated ones."""

    def format_spans(spans_col: str) -> Column:
        entries = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return _array_size(F.filter("base", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", find_pii("text").alias("found"))
        .withColumn("base", F.filter("found", lambda span: ~span.disguised))
        .select(
            "doc_id",
            *map(count_spans, PII_TYPES),
            _sha256(format_spans("base"), "base_sha256"),
            format_spans("found").alias("spans"),
        )
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the documents as 24 shuffled shards of equal row count and report the written rows."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(
        docs, output_path or f"{create_scratch_folder(spark)}/shards"
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, including which passages match and where."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_blocks")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (Jaccard >= 0.75 on 5-word shingles)."""
    groups = JaccardJoin().groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much 50-byte substring dedup removes per document, with a digest of the rest."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        _sha256(F.col("kept"), "kept_sha256"),
    )


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("long")


def _sha256(column: Column, alias: str) -> Column:
    return F.sha2(column, 256).alias(alias)
