"""License detection by k-gram diagonal voting, using only DataFrame functions.

Every word k-gram of a document is hashed and joined to the template k-grams. Each hit votes for its
diagonal: its position in the document minus its position in the template. An exact copy puts all
its votes on one diagonal, and each inserted or deleted word shifts later hits to an adjacent one.
The diagonal with the most votes is therefore merged with its neighbours, and the span they cover is
verified by word-level edit distance. Hits include their context words to avoid shuffling full texts.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import select_keyed_text
from tallyhouse.llm.license_templates import TEMPLATES, WORD_PATTERN, Template

# Limits the size of the template broadcast and of the alphabet used to encode template words.
MAX_TEMPLATE_WORDS = 50_000

_FIRST_SYMBOL = 0x100
# Matches the same tokens as ``WORD_PATTERN`` in text that has not been lowercased.
_MIXED_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, kgram_size: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (sorted by start) for each row of ``docs``.

    A match has ``first_word`` and ``end_word`` (zero-based, end exclusive), ``template`` (its index
    in ``templates``), ``label`` and ``similarity`` (1 - edit distance / template word count).
    Among overlapping notices, only the most similar are kept, including ties.

    Null or empty text has no words and no matches, and long text is never truncated. Rows with a
    null or duplicate id are each scanned using their own text. Other columns are ignored, and
    empty input returns no rows.
    """
    lengths = [len(template.words) for template in templates]
    if not lengths or min(lengths) < kgram_size:
        raise ValueError(f"a scan needs templates of at least {kgram_size} words each")
    if sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_WORDS} template words at a time"
        )

    texts = select_keyed_text(docs)
    catalog = _build_template_catalog(docs.sparkSession, templates)
    diagonals = _count_diagonal_hits(texts, catalog, kgram_size).join(
        F.broadcast(catalog), "template"
    )
    bands = _merge_diagonals(
        diagonals, kgram_size, max(template.max_edits for template in templates)
    )
    doc_matches = (
        _verified(bands)
        .groupBy("document")
        .agg(F.collect_list("match").alias("matches"))
    )
    return (
        texts.select(
            "document",
            F.regexp_count("text", F.lit(_MIXED_CASE_WORD_PATTERN)).alias("n_words"),
        )
        .join(doc_matches, "document", "left")
        .select(
            "document.doc_id",
            F.col("n_words").cast("long"),
            _select_best_matches(F.coalesce("matches", F.array())).alias("matches"),
        )
    )


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = [
        F.struct(
            F.lit(index).alias("template"),
            F.lit(template.label).alias("label"),
            F.lit(template.max_edits).alias("max_edits"),
            F.split(F.lit(" ".join(template.words)), " ").alias("wording"),
        )
        for index, template in enumerate(templates)
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def _explode_kgrams(
    df: DataFrame, words_col: str, pos_col: str, kgram_size: int
) -> DataFrame:
    """Return one row per k-gram of ``words_col``, with its hash and its position in ``pos_col``."""
    # posexplode_outer stops Catalyst from tokenizing each text again just to check for emptiness.
    tokens = df.select("*", F.posexplode_outer(words_col).alias(pos_col, "word"))
    kgram_hash = F.xxhash64(
        "word",
        *(F.get(words_col, F.col(pos_col) + offset) for offset in range(1, kgram_size)),
    )
    return tokens.filter(F.col(pos_col) + kgram_size <= F.size(words_col)).withColumn(
        "gram", kgram_hash
    )


def _count_diagonal_hits(
    texts: DataFrame, catalog: DataFrame, kgram_size: int
) -> DataFrame:
    """Collect k-gram ``hits`` by document, template and diagonal.

    An edit invalidates at most k k-grams, so every word of a copy is within k words per edit of a
    hit. Hits at either end of a consecutive run include that many context words beyond the run;
    interior hits include only their own words.
    """

    def context_padding(offset: int, expected_col: str) -> Column:
        run_continues = F.get("words", F.col("at") + offset) == F.col(expected_col)
        return F.when(run_continues, 0).otherwise(F.col("reach"))

    template_kgrams = _explode_kgrams(
        catalog, "wording", "template_at", kgram_size
    ).select(
        "gram",
        "template",
        "template_at",
        F.get("wording", F.col("template_at") - 1).alias("before"),
        F.get("wording", F.col("template_at") + kgram_size).alias("after"),
        (kgram_size * F.col("max_edits")).alias("reach"),
    )
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = texts.select(
        "document",
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    context_start = F.greatest(F.col("at") - context_padding(-1, "before"), F.lit(0))
    context_size = (
        F.col("at") + kgram_size + context_padding(kgram_size, "after") - context_start
    )
    context = F.array_join(
        F.slice("words", context_start + 1, context_size), " "
    ).alias("context")
    diagonal = (F.col("at") - F.col("template_at")).alias("diagonal")
    hit = F.struct("template_at", diagonal, context_start.alias("context_at"), context)
    return (
        _explode_kgrams(tokenized, "words", "at", kgram_size)
        .join(F.broadcast(template_kgrams), "gram")
        .select("document", "template", diagonal, hit.alias("hit"))
        .distinct()
        .groupBy("document", "template", "diagonal")
        .agg(F.collect_list("hit").alias("hits"))
    )


def _merge_diagonals(
    diagonals: DataFrame, kgram_size: int, max_drift: int
) -> DataFrame:
    """Keep each diagonal with the most hits within ``max_edits`` and merge in its neighbours' hits.

    An edit invalidates at most k k-grams, which gives a lower bound on the hit count of a match.
    Bands below that bound are dropped.
    """
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    entry = F.struct((-F.size("hits")).alias("weakness"), "diagonal", "hits")
    band = F.filter(
        "nearby",
        lambda other: F.abs(other.diagonal - F.col("diagonal")) <= F.col("max_edits"),
    )
    min_hits = F.size("wording") + 1 - kgram_size * (F.col("max_edits") + 1)
    return (
        diagonals.withColumn(
            "nearby",
            F.collect_list(entry).over(window.rangeBetween(-max_drift, max_drift)),
        )
        .withColumn("band", band)
        .filter(F.array_min("band").diagonal == F.col("diagonal"))
        .withColumn("hits", F.flatten("band.hits"))
        .filter(F.size("hits") >= min_hits)
    )


def _verified(bands: DataFrame) -> DataFrame:
    """Return a ``match`` for each band whose span is within ``max_edits`` of the template.

    Each word is encoded as one character so that ``levenshtein`` computes word-level edit distance.
    The outermost hits give an initial span, but words may be inserted or deleted beyond them, so
    both boundaries are then refined.
    """
    template_length = F.size("wording")

    def outermost_diagonal(direction: int) -> Column:
        def sort_key(hit: Column) -> Column:
            drift = F.abs(hit.diagonal - F.col("diagonal"))
            return F.struct(
                hit.template_at * direction, drift, hit.diagonal.alias("diagonal")
            )

        return F.array_min(F.transform("hits", sort_key)).diagonal

    def index_context_words(hit: Column) -> Column:
        return F.transform(
            F.split(hit.context, " "),
            lambda word, index: F.struct(hit.context_at + index, word),
        )

    def encode_words(words: Column) -> Column:
        def encode_word(word: Column) -> Column:
            code_point = (
                F.coalesce(F.array_position("wording", word), F.lit(0)) + _FIRST_SYMBOL
            )
            return F.lpad(F.hex(code_point), 4, "0")

        return F.decode(
            F.unhex(F.array_join(F.transform(words, encode_word), "")), "UTF-16BE"
        )

    words_by_pos = F.map_from_entries(
        F.array_distinct(F.flatten(F.transform("hits", index_context_words)))
    )
    positions = F.sequence(
        "region_at", F.col("diagonal") + template_length + F.col("max_edits") - 1
    )
    region = F.transform(
        F.array(words_by_pos),
        lambda words: F.transform(positions, lambda pos: words[pos]),
    )[0]
    spans = (
        bands.withColumn("first_word", F.greatest(outermost_diagonal(1), F.lit(0)))
        .withColumn("end_word", outermost_diagonal(-1) + template_length)
        .withColumn(
            "region_at", F.greatest(F.col("diagonal") - F.col("max_edits"), F.lit(0))
        )
        .withColumns(
            {"region": encode_words(region), "pattern": encode_words(F.col("wording"))}
        )
        .transform(_refine_span_boundary, "first_word", F.col("diagonal"))
        .transform(
            _refine_span_boundary, "end_word", F.col("diagonal") + template_length
        )
    )
    similarity = (1 - F.col("edits") / template_length).alias("similarity")
    is_notice = (F.col("max_edits") > 0).alias("is_notice")
    match = F.struct(
        "first_word", "end_word", "template", "label", similarity, is_notice
    )
    is_match = (F.col("edits") <= F.col("max_edits")) & (
        F.col("first_word") < F.col("end_word")
    )
    return spans.filter(is_match).select("document", match.alias("match"))


def _refine_span_boundary(spans: DataFrame, edge: str, unedited: Column) -> DataFrame:
    """Move the ``edge`` boundary to minimize edit distance, and store that distance in ``edits``.

    Ties go to the smallest move. In a valid match the boundary is at most ``max_edits`` words from
    its ``unedited`` position, so only that range is searched.
    """

    def score_candidate(offset: Column) -> Column:
        pos = F.greatest(unedited + offset, F.lit(0))
        start, end = (
            pos if name == edge else F.col(name) for name in ("first_word", "end_word")
        )
        encoded_span = F.col("region").substr(
            start - F.col("region_at") + 1, end - start
        )
        edits = F.levenshtein(encoded_span, "pattern").alias("edits")
        return F.struct(edits, F.abs(pos - F.col(edge)).alias("move"), pos.alias("at"))

    best = F.array_min(
        F.transform(F.sequence(-F.col("max_edits"), "max_edits"), score_candidate)
    )
    # Exploding stops Catalyst from re-evaluating the candidates wherever the result is referenced.
    return (
        spans.withColumn("best", F.explode(F.array(best)))
        .withColumns({edge: F.col("best.at"), "edits": F.col("best.edits")})
        .drop("best")
    )


def _select_best_matches(matches: Column) -> Column:
    """Drop notices that overlap a more similar one, then clip matches to ``n_words`` and sort."""

    def should_keep(match: Column) -> Column:
        def supersedes_match(other: Column) -> Column:
            overlaps = (other.first_word < match.end_word) & (
                match.first_word < other.end_word
            )
            is_different_notice = other.is_notice & (other.template != match.template)
            return (
                is_different_notice & overlaps & (other.similarity > match.similarity)
            )

        return (match.similarity == 1) | ~F.exists(matches, supersedes_match)

    def finalize_match(match: Column) -> Column:
        clipped = match.withField("end_word", F.least(match.end_word, F.col("n_words")))
        return clipped.dropFields("is_notice")

    return F.sort_array(F.transform(F.filter(matches, should_keep), finalize_match))
