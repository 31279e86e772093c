"""An exact n-gram Jaccard self-join using prefix filtering under multiple global orderings.

Under any global ordering of the shingles, two similar sets share a shingle in their prefixes. The
first ordering is by corpus frequency, and its prefixes generate the candidates. A candidate must
also share a prefix shingle under each additional ordering before its overlap is computed.

A set's *position ratio* (``lead``) at a shingle is the number of shingles before it divided by the
number from it onward. Shingles that precede the first one two sets share belong to only one of the
sets, so for similar sets the two ratios there sum to at most ``1 / threshold - 1``. This positional
filter prunes texts that merely have a passage in common.

Candidate pairs are never materialized, since a cluster of near-duplicates has too many:

1. Identical sets are deduplicated into one *node*. Sets with too many unique shingles to match any
   other are dropped.
2. Each node's *representative* (``home``) is the lowest-rarity node that shares a prefix shingle
   with it. Nodes with the same representative form a *candidate group*. Here and below, a shingle
   counts only if it passes the positional filter.
3. Each node is compared with its representative. Matching nodes are *attached* and need not be
   compared with each other. A cluster of very similar documents needs no further work.
4. The attached and unattached nodes of a group form two *subgroups* (``team``). Subgroups are
   compared in *batch pairs* (tiles): one bounded batch from each, filtered and verified in a task.
5. In a large group, unattached nodes are compared with one batch of attached nodes, then four, and
   so on. A node is attached on its first match, so its cost depends on how rare its matches are
   rather than on the group size.
6. Subgroups that share a prefix shingle are then compared in full, which makes the result exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
)
from tallyhouse.llm.blocks import BLOCK_BYTES, Block, Blocks, BlockFrequencies
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import CheckpointFn, select_distinct_documents, workspace
from tallyhouse.llm.shingles import (
    SetBatch,
    BatchPairJoin,
    prefix_lengths,
    shingle_sets,
)
from tallyhouse.session import materialize

# Fixed overhead, in shingles, added to each set's weight to bound the number of sets in a batch.
_SET_OVERHEAD = 64
# A node id's high bits hold its rarity (0 to 127), so the smallest id has the most common shingles.
_MAX_RARITY = 127
_RARITY_SHIFT = 56
# Each first-match search widens by this factor and covers at most 1 / _SEARCH_GROWTH of its group,
# so all searches combined cost less than the full comparison they try to avoid.
_SEARCH_GROWTH = 4
# Number of batches per chunk (``strip``) of a subgroup. Each pair of chunks is joined in one task.
_STRIP_BATCHES = 16
# Fixed-point scale for position ratios. They are rounded down, so no true match is pruned.
_LEAD_PARTS = 1000
_SIDES = ("left", "right")

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "rarity": pa.int64(),
        "n_prefix": pa.int64(),
        "shared": pa.list_(pa.int64()),
    }
)
_EDGE_TYPE = pa.struct(
    {"left": pa.int64(), "right": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's set holds its
    distinct shingles, compared by 64-bit hash. A text with fewer than ``shingle_words`` words is
    treated as a single shingle. A null or blank text has an empty set and matches nothing. Long
    texts are not truncated. Rows with a null or duplicate id are matched on their own text. Other
    columns are ignored, and empty input returns no rows.

    ``n_orders``, ``batch_shingles`` and ``block_bytes`` affect only performance, not the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    n_orders: int = 3
    batch_shingles: int = 2**16
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.n_orders < 1:
            raise ValueError(
                "threshold must be in (0, 1], shingle_words and n_orders at least 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``document``, ``doc_id``, ``n_shingles`` and connected component.

        ``component_id`` is the component's smallest id, null only if all its ids are null.
        ``component_size`` is its row count, and ``is_first`` marks the document with that id.
        """
        with workspace(docs.sparkSession) as checkpoint:
            profiles = checkpoint(self._profiles(docs))
            nodes = checkpoint(_build_nodes(profiles))
            assignments = checkpoint(
                _assign_candidate_groups(nodes, self._max_leads, checkpoint)
            )
            subgroups, initial_edges = self._attach(nodes, assignments, checkpoint)
            batch_pairs = subgroups.tiles(
                subgroups.meetings(assignments, checkpoint), nodes, checkpoint
            )
            remaining_edges = checkpoint(self._verified(batch_pairs, spanning=True))
            roots = connected_components(
                initial_edges.unionByName(remaining_edges), checkpoint
            )
            return materialize(_label_components(profiles, nodes, roots, checkpoint))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similarity edges between distinct sets, and the document-to-set mapping.

        The edges are (``left_id``, ``right_id``, ``similarity``), and the mapping is (``doc_id``,
        ``set_id``). A set's id is the smallest id of its documents. Unlike ``groups``, the cost
        and output size are quadratic in the size of a near-duplicate cluster.
        """
        with workspace(docs.sparkSession) as checkpoint:
            profiles = checkpoint(self._profiles(docs)).where("n_shingles > 0")
            nodes = checkpoint(_build_nodes(profiles))
            assignments = checkpoint(
                _assign_candidate_groups(nodes, self._max_leads, checkpoint)
            )
            subgroups = self._teams(_init_unattached_members(assignments), checkpoint)
            batch_pairs = subgroups.tiles(
                subgroups.meetings(assignments, checkpoint), nodes, checkpoint
            )
            edges = checkpoint(self._verified(batch_pairs, spanning=False))
            set_ids = checkpoint(
                profiles.groupBy("set_digest").agg(F.min("doc_id").alias("set_id"))
            )
            node_set_ids = nodes.join(set_ids, "set_digest").select("node", "set_id")
            for side in _SIDES:
                edges = edges.join(node_set_ids.toDF(side, f"{side}_set"), side)
            ids = F.array_sort(F.array("left_set", "right_set"))
            edges = edges.select(
                ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
            )
            members = profiles.join(set_ids, "set_digest").select("doc_id", "set_id")
            return materialize(edges), materialize(members)

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Remove near-duplicates, keeping one full row for the first document of each component."""
        return select_distinct_documents(docs, self.groups(docs).where("is_first"))

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def _max_leads(self) -> int:
        return int(_LEAD_PARTS * (1 / self._exact_threshold - 1))

    def _profiles(self, docs: DataFrame) -> DataFrame:
        blocks = Blocks.of(docs, self.block_bytes)
        n_blocks = blocks.count
        shingle_words = self.shingle_words
        threshold = self._exact_threshold

        def build_profiles(block: Block, counts: pa.Table) -> pa.Table:
            return _profile_block(
                block, BlockFrequencies(counts, n_blocks), shingle_words, threshold
            )

        counts = blocks.count_keys(lambda texts: shingle_sets(texts, shingle_words)[0])
        return blocks.receive(counts, build_profiles, _PROFILE_SCHEMA)

    def _links_to_homes(
        self, nodes: DataFrame, assignments: DataFrame, checkpoint: CheckpointFn
    ) -> DataFrame:
        members = assignments.where("node != home").withColumnRenamed("home", "team")
        batches = _build_batches(nodes, members, checkpoint(self._team_sizes(members)))
        representatives = nodes.select(
            F.col("node").alias("team"), F.array(_shingle_set_struct()).alias("left")
        )
        batch_pairs = batches.join(representatives, "team").select(
            "left", F.col("sets").alias("right")
        )
        return self._verified(batch_pairs, spanning=False)

    def _attach(
        self, nodes: DataFrame, assignments: DataFrame, checkpoint: CheckpointFn
    ) -> tuple["_Teams", DataFrame]:
        """Run the first-match searches; return the subgroups and the edges that attached nodes."""
        edges = checkpoint(self._links_to_homes(nodes, assignments, checkpoint))
        subgroups = self._teams(
            _attach_members(_init_unattached_members(assignments), edges), checkpoint
        )
        width = 1
        while not (
            subgroup_pairs := subgroups.split_families(width * _SEARCH_GROWTH)
        ).isEmpty():
            batch_filter = (F.col("team") < 0) | (F.col("batch") < width)
            batch_pairs = subgroups.tiles(
                subgroup_pairs, nodes, checkpoint, batch_filter
            )
            new_edges = checkpoint(self._verified(batch_pairs, spanning=True))
            subgroups = self._teams(
                _attach_members(subgroups.members, new_edges), checkpoint
            )
            edges = edges.unionByName(new_edges)
            width = width * _SEARCH_GROWTH
        return subgroups, edges

    def _teams(self, members: DataFrame, checkpoint: CheckpointFn) -> "_Teams":
        members = checkpoint(members)
        return _Teams(members, checkpoint(self._team_sizes(members)), self._max_leads)

    def _team_sizes(self, members: DataFrame) -> DataFrame:
        n_batches = F.ceil(F.sum("weight") / self.batch_shingles).alias("n_batches")
        return members.groupBy("team").agg(n_batches, F.count("*").alias("n_nodes"))

    def _verified(self, batch_pairs: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._exact_threshold
        n_orders = self.n_orders

        def join_batch_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges = [pa.array([], _EDGE_TYPE)]
                for left, right in zip(*batch.columns):
                    pair_join = BatchPairJoin(
                        SetBatch.of(left.values), SetBatch.of(right.values), threshold
                    )
                    edges.append(
                        pa.array(list(pair_join.links(n_orders, spanning)), _EDGE_TYPE)
                    )
                yield pa.RecordBatch.from_struct_array(pa.concat_arrays(edges))

        return batch_pairs.mapInArrow(join_batch_pairs, from_arrow_type(_EDGE_TYPE))


@dataclass(frozen=True)
class _Teams:
    """Each node's subgroup (``team``) and minimum ``lead``, along with the subgroup sizes.

    An attached subgroup's id is its representative's node id. An unattached subgroup's id is the
    bitwise complement of that id.
    """

    members: DataFrame
    sizes: DataFrame
    max_leads: int

    def split_families(self, min_batches: int) -> DataFrame:
        """Pair the attached and unattached subgroups of each candidate group that has both.

        Only groups with more than ``min_batches`` batches in total are included.
        """
        return (
            self.sizes.groupBy(
                F.greatest("team", F.bitwise_not("team")).alias("left_team")
            )
            .agg(F.count("*").alias("n_teams"), F.sum("n_batches").alias("n_batches"))
            .where((F.col("n_teams") == 2) & (F.col("n_batches") > min_batches))
            .select("left_team", F.bitwise_not("left_team").alias("right_team"))
        )

    def meetings(self, assignments: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
        """Pair subgroups that share a prefix shingle, and each unattached subgroup with itself."""
        prefixes = assignments.select("node", "prefix").join(self.members, "node")
        entries = prefixes.select("team", F.inline("prefix"))
        entries = checkpoint(entries.groupBy("team", "shingle").agg(_min_lead()))
        # If two position ratios sum to at most the limit, one of them is at most half the limit.
        probe_entries = entries.where(2 * F.col("lead") <= self.max_leads)
        pair_cols = [f"{side}_team" for side in _SIDES]
        overlapping_pairs = (
            probe_entries.toDF("left_team", "shingle", "left_lead")
            .join(entries.toDF("right_team", "shingle", "right_lead"), "shingle")
            .where(self._leads_fit() & F.expr("left_team != right_team"))
            .select(F.least(*pair_cols), F.greatest(*pair_cols))
            .distinct()
        )
        self_pairs = self.sizes.where("team < 0 AND n_nodes > 1").select("team", "team")
        return checkpoint(overlapping_pairs.union(self_pairs).toDF(*pair_cols))

    def tiles(
        self,
        subgroup_pairs: DataFrame,
        nodes: DataFrame,
        checkpoint: CheckpointFn,
        batch_filter: Column | str = "true",
    ) -> DataFrame:
        """Return the ``left`` and ``right`` sets of each pair of batches matching ``batch_filter``.

        Each subgroup pair is split into chunk pairs. However large the subgroups, a join key then
        produces at most one chunk pair's worth of batch pairs, and a batch is shuffled once per
        chunk pair. Chunk pairs and batch pairs are pruned if even their minimum position ratios
        fail the positional filter.
        """
        subgroup_ids = subgroup_pairs.select(
            F.explode(F.array("left_team", "right_team")).alias("team")
        )
        sizes = checkpoint(self.sizes.join(subgroup_ids.distinct(), "team"))
        chunk_id = F.expr(f"batch div {_STRIP_BATCHES} AS strip")
        batches = _build_batches(nodes, self.members, sizes).where(batch_filter)
        batches = checkpoint(batches.select("team", chunk_id, "batch", "lead", "sets"))

        chunk_pairs, chunks = subgroup_pairs, batches.groupBy("team", "strip").agg(
            _min_lead()
        )
        for side in _SIDES:
            side_chunks = chunks.toDF(*(f"{side}_{name}" for name in chunks.columns))
            chunk_pairs = chunk_pairs.join(side_chunks, f"{side}_team")
        chunk_pairs = chunk_pairs.where(self._leads_fit()).drop(
            "left_lead", "right_lead"
        )
        chunk_pairs = checkpoint(
            chunk_pairs.where("left_team != right_team OR left_strip <= right_strip")
        )

        def join_batches(side: str) -> DataFrame:
            join_keys = [f"{side}_team", f"{side}_strip"]
            return chunk_pairs.join(
                batches.toDF(*join_keys, f"{side}_batch", f"{side}_lead", side),
                join_keys,
            )

        batch_pairs = (
            join_batches("left")
            .join(join_batches("right"), chunk_pairs.columns)
            .where(self._leads_fit())
        )
        return batch_pairs.where(
            "left_team != right_team OR left_batch <= right_batch"
        ).select(*_SIDES)

    def _leads_fit(self) -> Column:
        return F.col("left_lead") + F.col("right_lead") <= self.max_leads


def _profile_block(
    block: Block, frequencies: BlockFrequencies, shingle_words: int, threshold: Fraction
) -> pa.Table:
    """Compute each row's shingle set size, digest, rarity and prefix length.

    Shared shingles are included only for the first row of each text that could have a match.
    """
    shingles, offsets = shingle_sets(block.texts, shingle_words)
    sizes = np.diff(offsets)
    text_indices = lengths_to_parent_indices(sizes)
    levels = frequencies.levels(shingles)
    sets = pack_binary(shingles, offsets).to_pylist()
    digests = pa.array(
        [xxhash.xxh3_128_digest(s) if s else None for s in sets], pa.binary()
    )
    mean_levels = np.bincount(text_indices, levels, len(sizes)) / np.maximum(sizes, 1)
    rarity = np.maximum(_MAX_RARITY - 4 * mean_levels, 0).astype(np.int64)

    n_shared = np.bincount(text_indices[levels > 0], minlength=len(sizes))
    n_prefix = prefix_lengths(sizes, n_shared, threshold)
    is_candidate = (n_prefix > 0) & (sizes > 0)
    selected = np.flatnonzero((levels > 0) & is_candidate[text_indices])
    rarest_first = selected[np.lexsort((levels[selected], text_indices[selected]))]
    row_lengths = np.zeros(len(block.rows), np.int64)
    row_lengths[block.first_rows] = n_shared * is_candidate
    shared = to_list_array(
        shingles[rarest_first].view(np.int64), lengths_to_offsets(row_lengths)
    )

    row_stats = [
        values.take(block.text_of_row) for values in (sizes, digests, rarity, n_prefix)
    ]
    columns = [block.rows["doc_id"], block.rows["text_hash"], *row_stats, shared]
    return pa.table(columns, schema=_PROFILE_SCHEMA)


def _build_nodes(profiles: DataFrame) -> DataFrame:
    node_id = F.shiftleft("rarity", _RARITY_SHIFT) + F.monotonically_increasing_id()
    return (
        profiles.where(F.size("shared") > 0)
        .dropDuplicates(["set_digest"])
        .select(node_id.alias("node"), "set_digest", "n_shingles", "n_prefix", "shared")
    )


def _assign_candidate_groups(
    nodes: DataFrame, max_leads: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return ``home``, ``weight``, minimum ``lead`` and ``prefix`` for each node with candidates.

    The prefix lists each ``shingle``, with its ``lead``, that could be the first shared shingle of
    a matching pair.
    """
    prefix = F.slice("shared", 1, F.col("n_prefix").cast("int"))
    entries = nodes.select(
        "node",
        "n_shingles",
        F.size("shared").alias("n_shared"),
        F.posexplode(prefix).alias("place", "shingle"),
    ).selectExpr(
        "node",
        "shingle",
        f"n_shared + {_SET_OVERHEAD} AS weight",
        f"{_LEAD_PARTS} * n_shingles div (n_shared - place) - {_LEAD_PARTS} AS lead",
    )
    shingle_stats = (
        entries.groupBy("shingle")
        .agg(
            F.min("node").alias("home"),
            F.min("lead").alias("least"),
            F.count("*").alias("n"),
        )
        .where((F.col("n") > 1) & (2 * F.col("least") <= max_leads))
    )
    return (
        entries.join(checkpoint(shingle_stats.drop("n")), "shingle")
        .where(F.col("lead") + F.col("least") <= max_leads)
        .groupBy("node", "weight")
        .agg(
            F.min("home").alias("home"),
            _min_lead(),
            F.collect_list(F.struct("shingle", "lead")).alias("prefix"),
        )
    )


def _min_lead() -> Column:
    return F.min("lead").alias("lead")


def _init_unattached_members(assignments: DataFrame) -> DataFrame:
    return assignments.select(
        "node", "weight", "lead", F.bitwise_not("home").alias("team")
    )


def _attach_members(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Attach each unattached node that is its own representative or an edge's right endpoint."""
    linked = edges.select(
        F.col("right").alias("node"), F.lit(True).alias("linked")
    ).distinct()
    representative = F.bitwise_not("team")
    subgroup = F.when(
        F.col("linked") | (F.col("node") == representative), representative
    ).otherwise(F.col("team"))
    return members.join(linked, "node", "left").select(
        "node", "weight", "lead", subgroup.alias("team")
    )


def _build_batches(nodes: DataFrame, members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Hash-partition the ``sets`` of each subgroup in ``sizes`` into ``n_batches`` batches."""
    return (
        members.join(sizes, "team")
        .select(
            "node",
            "team",
            "lead",
            F.pmod(F.xxhash64("node"), "n_batches").alias("batch"),
        )
        .join(nodes, "node")
        .groupBy("team", "batch")
        .agg(_min_lead(), F.collect_list(_shingle_set_struct()).alias("sets"))
    )


def _shingle_set_struct() -> Column:
    return F.struct("node", "n_shingles", "shared")


def _label_components(
    profiles: DataFrame, nodes: DataFrame, roots: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Label each row with its connected component.

    Rows are grouped by root node, or by set digest if their set has no node.
    """
    set_roots = nodes.join(roots, "node", "left").select(
        "set_digest", F.coalesce("root", "node").alias("root")
    )
    document = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    component = F.struct(
        "root", F.when(F.isnull("root"), F.col("set_digest")).alias("set_digest")
    )
    labeled = checkpoint(
        profiles.join(set_roots, "set_digest", "left").select(
            document.alias("document"), "n_shingles", component.alias("component")
        )
    )
    components = (
        labeled.where("n_shingles > 0")
        .groupBy("component")
        .agg(F.min("document").alias("first"), F.count("*").alias("size"))
    )
    first_doc = F.coalesce("first", "document")
    return labeled.join(
        checkpoint(components.where("size > 1")), "component", "left"
    ).select(
        "document",
        "document.doc_id",
        "n_shingles",
        first_doc.doc_id.alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (first_doc == F.col("document")).alias("is_first"),
    )
