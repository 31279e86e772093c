"""Benchmark decontamination: find exact or approximate matches of test passages in documents.

Documents and benchmark items are lowercased, and each run of non-alphanumeric characters is
collapsed to one space. The benchmark is processed in size-limited blocks. Each block's q-gram index
is sent to every task and matched against every text, so the search never shuffles the corpus.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions.columns import total
from tallyhouse.llm.arrays import to_code_points, map_text_batches, lengths_to_offsets
from tallyhouse.llm.corpus import select_keyed_text, text_or_empty, exclude_documents
from tallyhouse.llm.qgrams import GAP, MatchRule, QGramIndex
from tallyhouse.session import materialize

# A block's index uses about 25 bytes per character.
BLOCK_CHARS = 2_000_000

_BATCH_BYTES = 2**19
_SPACE = ord(" ")
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "edits": pa.int64(),
        }
    )
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each ``document`` containing ``benchmark`` (item_id, text) passages, with its ``leaks``.

    A leak is a merged span of overlapping window matches for one item. Its fields are ``item_id``,
    ``start`` and ``end`` (code point offsets in the text, accurate to within the edit distance),
    and ``edits`` (the edit distance of the best-matching window).
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = max(
        1, math.ceil(items.agg(total(F.length("text"))).first()[0] / block_chars)
    )
    texts, block_results = select_keyed_text(docs), []
    for block_id in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        ).collect()
        leak = F.explode(_find_block_leaks(block, rule)).alias("leak")
        block_results.append(materialize(texts.select("document", leak)))
    leaks = F.sort_array(F.collect_set("leak")).alias("leaks")
    return materialize(
        reduce(DataFrame.union, block_results).groupBy("document").agg(leaks)
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``leaks`` for each input row.

    Null and empty texts are never flagged, and null, empty or very short items never match. Long
    texts and items are not truncated. Tied items are all reported, and duplicate items are
    reported once. Rows with a null or duplicate ID are evaluated on their own text. Other columns
    are ignored. An empty benchmark flags no documents, and empty ``docs`` produces no rows.
    """
    leaks = F.coalesce("leaks", F.array())
    return (
        select_keyed_text(docs)
        .join(find_leaks(docs, benchmark, rule, block_chars), "document", "left")
        .select(
            "document.doc_id",
            F.isnotnull("leaks").alias("contaminated"),
            F.size(F.array_distinct(leaks.item_id)).cast("long").alias("n_items"),
            leaks.alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that ``contamination_report`` would flag, keeping all input columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, rule))


def normalize_texts(
    texts: list[str], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize and concatenate texts, with ``gap`` copies of ``GAP`` before, between and after.

    Returns the normalized code points, each character's position and each text's start offset.
    Positions and offsets refer to the concatenated text before normalization.
    """
    code_points = to_code_points((" " * gap).join(["", *texts, ""]))
    alphabet = np.flatnonzero(np.bincount(code_points))
    table = np.zeros(alphabet[-1] + 1, np.uint32)
    table[alphabet] = [
        ord(char.lower()[0]) if char.isalnum() else _SPACE
        for char in map(chr, alphabet)
    ]
    characters = table.take(code_points)

    starts = lengths_to_offsets([len(text) + gap for text in texts]) + gap
    characters[starts[:, None] - 1 - np.arange(gap)] = GAP
    # Keep a space only if it directly follows a letter or digit.
    positions = np.flatnonzero(
        (characters != _SPACE) | (np.roll(characters, 1) > _SPACE)
    )
    return characters[positions], positions, starts


def _find_block_leaks(items: list[Row], rule: MatchRule) -> Column:
    """Build an expression that finds leaks of one block of items in the ``text`` column."""
    characters, positions, starts = normalize_texts(
        [item.text for item in items], gap=1
    )
    ends = np.searchsorted(positions, starts[1:] - 1)
    ends -= characters[ends - 1] == _SPACE
    eligible_items = [
        (item.item_id, characters[start:end])
        for item, start, end in zip(items, np.searchsorted(positions, starts), ends)
        if end - start >= rule.min_chars
    ]
    if not eligible_items:
        return F.array().cast(from_arrow_type(_LEAKS_TYPE))
    item_ids, contents = zip(*eligible_items)
    index = QGramIndex(contents, rule)

    def search_batch(batch: pa.StringArray) -> Iterator[pa.Array]:
        leaks_by_text = _search_texts(batch.to_pylist(), index)
        yield pa.array(
            [[(item_ids[i], *rest) for i, *rest in leaks] for leaks in leaks_by_text],
            _LEAKS_TYPE,
        )

    return map_text_batches("text", search_batch, _LEAKS_TYPE, _BATCH_BYTES)


def _search_texts(
    texts: list[str], index: QGramIndex
) -> list[list[tuple[int, int, int, int]]]:
    """Return the leaks in each text.

    The padding between texts is wide enough that matches from adjacent texts are never merged.
    """
    characters, positions, starts = normalize_texts(texts, gap=2 * index.max_edits + 1)
    merged_spans = []
    for item, start, end, edits in sorted(set(index.search(characters))):
        if (
            merged_spans
            and merged_spans[-1][0] == item
            and start <= merged_spans[-1][2]
        ):
            _, start, prev_end, prev_edits = merged_spans.pop()
            end = max(end, prev_end)
            edits = min(edits, prev_edits)
        merged_spans.append((item, start, end, edits))

    leaks = [[] for _ in texts]
    for item, start, end, edits in merged_spans:
        first, middle, last = positions.take(
            [start, (start + end) // 2, end - 1], mode="clip"
        )
        text_index = np.searchsorted(starts, middle, "right") - 1
        span = np.clip(
            np.array([first, last + 1]) - starts[text_index], 0, len(texts[text_index])
        )
        leaks[text_index].append((item, *span.tolist(), edits))
    return leaks
