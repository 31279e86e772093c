"""Extract the main text of web pages by removing each site's template.

Every page is parsed once into text blocks, each with the hash of its element's subtree. Spark
counts how many pages of a host contain each subtree, and recurring subtrees are removed. A subtree
occurs at least as often as any of its ancestors, so counting only the elements that directly
contain text removes the larger subtrees too. Boilerplate that varies between pages, such as ads
and comments, never recurs and is detected from its markup instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import map_text_batches
from tallyhouse.llm.corpus import CheckpointFn, workspace
from tallyhouse.llm.html_blocks import extract_content_blocks
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

_BATCH_BYTES = 4 * 2**20
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_BLOCK_TYPE = pa.struct({"text": pa.string(), "subtree": pa.int64()})
_PARSED_PAGE_TYPE = pa.struct(
    {"has_article": pa.bool_(), "blocks": pa.list_(_BLOCK_TYPE)}
)


@dataclass(frozen=True)
class TemplateThreshold:
    """Thresholds for classifying a subtree as part of a site's template.

    The subtree must occur on at least ``min_pages``, and at least ``min_share``, of its host's
    distinct pages. The share requirement is waived once it occurs on ``enough_pages``, since a
    large host may have a separate template for each section or language.
    """

    min_pages: int
    min_share: float
    enough_pages: int | None = None

    def is_met(self) -> Column:
        n_pages = F.col("pages")
        is_common = n_pages >= self.min_share * F.col("host_pages")
        if self.enough_pages is not None:
            is_common |= n_pages >= self.enough_pages
        return (n_pages >= self.min_pages) & is_common


def extract_main_text(
    pages: DataFrame,
    default_rule: TemplateThreshold = TemplateThreshold(3, 0.5, enough_pages=100),
    article_rule: TemplateThreshold = TemplateThreshold(5, 0.8),
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and ``n_template_blocks`` removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Text marked up as an article is more likely to be content, so it is removed
    only if it meets the stricter ``article_rule``.

    Null or empty HTML yields empty text, malformed markup is tolerated, and long pages are not
    truncated. A page without a host has no template. Duplicate rows and pages count once towards
    template detection, but each produces an output row. Other columns are ignored, and empty input
    returns no rows.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    page = map_text_batches("html", _parse_pages, _PARSED_PAGE_TYPE, _BATCH_BYTES)
    parsed = pages.select("page_id", "url", host.alias("host"), page.alias("page"))
    parsed = materialize(parsed.select("page_id", "url", "host", "page.*"))
    parsed = parsed.withColumn("layout", F.xxhash64("has_article", "blocks.subtree"))

    def is_content(block: Column) -> Column:
        return ~F.array_contains("template", _block_key(block.subtree)).eqNullSafe(True)

    with workspace(pages.sparkSession) as checkpoint:
        templates = _find_templates(parsed, default_rule, article_rule, checkpoint)
        template_blocks = materialize(_find_template_blocks(parsed, templates))
    return (
        lookup_join(parsed, template_blocks, ["host", "layout"])
        .withColumn("kept", F.filter("blocks", is_content))
        .select(
            "page_id",
            "url",
            F.array_join("kept.text", "\n\n").alias("text"),
            (F.size("blocks") - F.size("kept")).alias("n_template_blocks"),
        )
    )


def _parse_pages(pages: pa.StringArray) -> Iterator[pa.Array]:
    yield pa.array(
        [extract_content_blocks(page) for page in pages.to_pylist()], _PARSED_PAGE_TYPE
    )


def _find_templates(
    parsed: DataFrame,
    default_rule: TemplateThreshold,
    article_rule: TemplateThreshold,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return each ``host`` and ``subtree`` that meets either rule, with one flag per rule."""
    # Append a null sentinel to each page so that the same aggregation also counts pages per host.
    subtrees = F.array_append(F.array_distinct("subtrees"), F.lit(None).cast("long"))
    counts = (
        parsed.filter(F.isnotnull("host") & (F.size("blocks.subtree") > 0))
        .select("host", F.col("blocks.subtree").alias("subtrees"))
        .distinct()
        .select("host", F.explode(subtrees).alias("subtree"))
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min(default_rule.min_pages, article_rule.min_pages))
    )
    counts = checkpoint(counts)
    host_counts = counts.filter("subtree IS NULL").select(
        "host", F.col("pages").alias("host_pages")
    )
    rule_flags = default_rule.is_met().alias("anywhere"), article_rule.is_met().alias(
        "in_articles"
    )
    recurring = counts.filter("subtree IS NOT NULL").join(host_counts, "host")
    return checkpoint(
        recurring.select("host", "subtree", *rule_flags).filter(
            "anywhere OR in_articles"
        )
    )


def _find_template_blocks(parsed: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect the ``template`` block keys for each ``host`` and ``layout`` that has any.

    Each array is bounded by its page's block count, however many templates the host has.
    """
    blocks = (
        parsed.filter(F.isnotnull("host"))
        .select(
            "host", "layout", "has_article", F.col("blocks.subtree").alias("subtrees")
        )
        .distinct()
        .withColumn("subtree", F.explode(F.array_distinct("subtrees")))
        .drop("subtrees")
    )
    return (
        lookup_join(blocks, templates, ["host", "subtree"], "inner")
        .filter(
            F.when(F.col("has_article"), F.col("in_articles")).otherwise(
                F.col("anywhere")
            )
        )
        .groupBy("host", "layout")
        .agg(F.collect_list(_block_key(F.col("subtree"))).alias("template"))
    )


def _block_key(subtree: Column) -> Column:
    """Return the subtree hash salted with the page layout.

    Without the salt, identical key arrays would compress so well that the table could appear small
    enough to broadcast.
    """
    return F.xxhash64("layout", subtree)
