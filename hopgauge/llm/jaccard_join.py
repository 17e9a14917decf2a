"""Link and cluster documents by the Jaccard similarity of their word n-gram sets.

Exact duplicates are collapsed first. Texts that share an LSH forest node are partitioned into
size-bounded blocks, with similar texts colocated. Each task compares two blocks exactly and
returns only link counts and each text's component root, so pairs are never shuffled and no task
has to hold an entire cluster.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopgauge.functions import named_columns
from hopgauge.llm.arrays import (
    lengths_to_bounds,
    factorize,
    get_parent_indices,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from hopgauge.llm.documents import (
    as_fraction,
    broadcast_if_small,
    select_keyed_text,
    pack_documents,
    checkpoint_to_parquet,
)
from hopgauge.llm.lsh_forest import LshForest, hash_word_shingles
from hopgauge.llm.texts import TextBlock, map_blocks
from hopgauge.operators.graph import find_nearest_seeds, to_arcs
from hopgauge.operators.lookups import look_up, prefilter_by_keys

# Fixed per-text overhead used when sizing blocks. It bounds the texts, and so pairs, per block.
_TEXT_OVERHEAD_BYTES = 2048
_SKETCH_TYPE = "struct<digest binary, nodes array<bigint>, n_bytes bigint>"
_LINKS_TYPE = "text_id bigint, n_links bigint, root bigint"


@dataclass(frozen=True)
class JoinOptions:
    """Similarity criteria and candidate generation settings for the join.

    Attributes:
        shingle_words: The number of words per shingle. Shingles are compared by 64-bit hash.
        threshold: The minimum Jaccard similarity for two texts to be linked.
        forest: The LSH index that generates candidate pairs.
        block_bytes: The target block size. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    forest: LshForest = LshForest()
    block_bytes: int = 1 << 20


def cluster_similar_documents(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Return each row's ``doc_key``, number of similar rows (``n_links``) and ``class_key``.

    A cluster is a connected component of linked rows, and ``class_key`` is its smallest key. Text
    is split with ``texts.Words``. Duplicate rows and texts with the same words are always linked,
    regardless of length. Texts with no words are linked only if equal, and null text is treated
    as empty.
    """
    join = _SimilarityJoin(docs, options)
    links = join.compare(join.members)
    link_counts = links.groupBy("text_id").agg(*named_columns(n_others="sum(n_links)"))
    summary = (
        join.classes(links)
        .join(link_counts, "text_id", "left")
        .selectExpr(
            "digest", "class_key", "n_copies - 1 + coalesce(n_others, 0) AS n_links"
        )
    )
    return look_up(join.rows.select("doc_key", "digest"), summary, ["digest"]).drop(
        "digest"
    )


def deduplicate_documents(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep one unchanged copy of the first document in each ``cluster_similar_documents`` cluster.

    Link counts are not needed, so the cost is linear in the size of a large group of
    near-duplicates. Each node's texts are first compared only against its first block. Of the
    texts in its other blocks, only those outside their largest cluster are then compared against
    all of the node's blocks.
    """
    join = _SimilarityJoin(docs, options)
    first_blocks = join.members.groupBy("node").agg(
        *named_columns(first_block="min(block)")
    )
    members = checkpoint_to_parquet(look_up(join.members, first_blocks, ["node"]))
    links = join.compare(members.filter("block = first_block"))
    clusters = join.classes(links)
    remaining = members.filter("block <> first_block")
    unresolved = checkpoint_to_parquet(
        _exclude_largest_cluster(remaining.join(clusters, "text_id"))
    )
    if (
        not unresolved.isEmpty()
        and not (extra_links := join.compare(unresolved)).isEmpty()
    ):
        clusters = join.classes(links.union(extra_links))
    row_counts = join.rows.groupBy("doc_key", "digest").agg(
        *named_columns(n_rows="count(*)")
    )
    duplicate_keys = checkpoint_to_parquet(
        look_up(row_counts, clusters.select("digest", "class_key"), ["digest"])
        .filter("doc_key <> class_key OR n_rows > 1")
        .selectExpr("doc_key", "doc_key = class_key AS stays_once")
    )
    return _drop_duplicate_rows(pack_documents(docs), duplicate_keys).select("doc.*")


def _drop_duplicate_rows(docs: DataFrame, surplus: DataFrame) -> DataFrame:
    """Drop rows whose key is in ``surplus``, keeping one row per key flagged ``stays_once``."""
    n_keys = surplus.count()
    keep_one_keys = surplus.filter("stays_once")
    unique_docs = docs.join(broadcast_if_small(surplus, n_keys), "doc_key", "left_anti")
    if keep_one_keys.isEmpty():
        return unique_docs
    duplicated_docs = docs.join(
        broadcast_if_small(keep_one_keys, n_keys), "doc_key", "left_semi"
    )
    return unique_docs.union(duplicated_docs.dropDuplicates(["doc_key"]))


def _exclude_largest_cluster(members: DataFrame) -> DataFrame:
    cluster_sizes = members.groupBy("node", "class_key").count()
    largest = cluster_sizes.groupBy("node").agg(
        *named_columns(largest="max(struct(count, class_key)).class_key")
    )
    remaining = look_up(members, largest, ["node"]).filter("class_key <> largest")
    return remaining.select("node", "block", "text_id")


class _SimilarityJoin:
    """The checkpointed intermediate results of a similarity join.

    Attributes:
        rows: Each input row's ``doc_key`` and the ``digest`` of its words.
        members: The ``node``, ``text_id`` and ``block`` of each text in each LSH forest node that
            contains more than one text.
    """

    def __init__(self, docs: DataFrame, options: JoinOptions) -> None:
        self._options = options
        sketch = map_blocks(
            "text", partial(_compute_sketches, options=options), _SKETCH_TYPE
        )
        self.rows = checkpoint_to_parquet(
            select_keyed_text(docs).withColumn("own", sketch).select("doc_key", "own.*")
        )
        text_aggs = named_columns(
            doc_key="min(doc_key)", n_copies="count(*)", n_bytes="max(n_bytes)"
        )
        texts = self.rows.groupBy("digest").agg(
            *text_aggs, *named_columns(nodes="first(nodes)")
        )
        texts = checkpoint_to_parquet(
            texts.selectExpr("*", "monotonically_increasing_id() AS text_id")
        )
        self._texts = texts.select("text_id", "digest", "doc_key", "n_copies")

        members = texts.selectExpr("text_id", "n_bytes", "explode(nodes) AS node")
        nodes = members.groupBy("node").agg(
            *named_columns(anchor="min(text_id)", n="count(*)")
        )
        members = checkpoint_to_parquet(
            look_up(members, nodes.filter("n > 1").drop("n"), ["node"])
        )
        blocks = checkpoint_to_parquet(
            _deal_into_blocks(members, options.block_bytes).join(self._texts, "text_id")
        )
        self.members = members.join(blocks, "text_id").select(
            "node", "block", "text_id"
        )
        self._contents = checkpoint_to_parquet(
            prefilter_by_keys(
                select_keyed_text(docs), blocks, blocks.count(), ["doc_key"]
            )
            .join(blocks.drop("digest"), "doc_key")
            .dropDuplicates(["text_id"])
        )

    def compare(self, probes: DataFrame) -> DataFrame:
        """Compare ``probes``, a subset of ``members``, against all members of the same nodes.

        Returns one row per linked text and block pair, with its ``text_id``, its ``n_links`` within
        that pair, and a ``root`` text in its cluster. A text is replicated only to the blocks that
        contain a candidate for it.
        """
        candidates, probes = (
            df.groupBy("node", "block").agg(*named_columns(ids="collect_list(text_id)"))
            for df in (self.members, probes)
        )
        target_blocks = (
            look_up(candidates, probes.toDF("node", "host", "host_ids"), ["node"])
            .filter("block <> host OR size(ids) > 1")
            .selectExpr(
                "stack(2, block, host, ids, host, block, host_ids) AS (home, other, ids)"
            )
            .groupBy("home", "other")
            .agg(*named_columns(ids="array_distinct(flatten(collect_set(ids)))"))
            .selectExpr("explode(ids) AS text_id", "other")
        )
        tiles = self._contents.join(target_blocks, "text_id").selectExpr(
            "least(block, other) AS left",
            "greatest(block, other) AS right",
            "int(block < other) - int(block > other) AS side",
            "text_id",
            "n_copies",
            "binary(text) AS text",
        )
        options = self._options
        tiles = tiles.groupBy("left", "right")
        return checkpoint_to_parquet(
            tiles.applyInArrow(lambda tile: _compare_tile(tile, options), _LINKS_TYPE)
        )

    def classes(self, links: DataFrame) -> DataFrame:
        """Label each distinct text with the ``class_key`` of its connected component."""
        if links.isEmpty():
            return self._texts.selectExpr("*", "doc_key AS class_key")
        endpoints = ("least(text_id, root) AS a", "greatest(text_id, root) AS b")
        arcs = to_arcs(links.filter("text_id <> root").selectExpr(*endpoints))
        doc_keys = self._contents.select("text_id", "doc_key")
        seeds = doc_keys.join(links, "text_id", "left_semi").toDF("node", "rank")
        components = look_up(
            find_nearest_seeds(arcs, seeds),
            doc_keys.toDF("seed", "first_key"),
            ["seed"],
        )
        cluster_keys = components.selectExpr("node AS text_id", "first_key")
        return self._texts.join(cluster_keys, "text_id", "left").selectExpr(
            "* EXCEPT (first_key)", "coalesce(first_key, doc_key) AS class_key"
        )


def _compute_sketches(block: TextBlock, options: JoinOptions) -> pa.Array:
    shingles, bounds = hash_word_shingles(block, options.shingle_words)
    nodes = options.forest.top_nodes(
        options.forest.paths(shingles, bounds), options.threshold
    )
    digests = [
        hashlib.sha256(text_shingles).digest()[:16]
        for text_shingles in np.split(shingles, bounds[1:-1])
    ]
    return to_struct_array(
        digest=pa.array(digests, pa.binary()),
        nodes=to_list_array(np.arange(len(bounds)) * nodes.shape[1], nodes.ravel()),
        n_bytes=np.diff(block.bounds),
    )


def _deal_into_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each text a ``block``, grouping by the lowest ``text_id`` it shares a node with."""
    text_anchors = members.groupBy("text_id", "n_bytes").agg(
        *named_columns(anchor="min(anchor)")
    )
    n_blocks = f"ceil(sum(n_bytes + {_TEXT_OVERHEAD_BYTES}) / {block_bytes})"
    block_counts = text_anchors.groupBy("anchor").agg(*named_columns(n_blocks=n_blocks))
    return look_up(text_anchors, block_counts, ["anchor"]).selectExpr(
        "text_id", "xxhash64(anchor, pmod(xxhash64(text_id), n_blocks)) AS block"
    )


def _compare_tile(tile: pa.Table, options: JoinOptions) -> pa.Table:
    """Compare texts across the two sides of a block pair, or within one block if ``side`` is 0."""
    numerator, denominator = as_fraction(options.threshold)
    ids, sides, n_copies = (
        tile[name].to_numpy() for name in ("text_id", "side", "n_copies")
    )
    block = TextBlock.of(tile["text"].combine_chunks())
    shingles, bounds = hash_word_shingles(block, options.shingle_words)
    sets = _ShingleSets(shingles, bounds)
    is_eligible = sets.sizes[:, None] * denominator >= sets.sizes * numerator
    is_eligible &= is_eligible.T & (sides[:, None] == -sides) & (ids[:, None] != ids)
    paths = options.forest.paths(shingles, bounds)
    a, b = np.nonzero(
        np.triu(options.forest.candidates(paths, is_eligible, options.threshold))
    )
    is_link = (
        sets.overlaps(a, b) * (numerator + denominator)
        >= (sets.sizes[a] + sets.sizes[b]) * numerator
    )
    a, b = np.concatenate([a[is_link], b[is_link]]), np.concatenate(
        [b[is_link], a[is_link]]
    )
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, a, n_copies[b])
    roots = ids[_find_component_roots(a, b, len(ids))]
    linked = np.flatnonzero(n_links)
    return pa.table(
        {"text_id": ids[linked], "n_links": n_links[linked], "root": roots[linked]}
    )


class _ShingleSets:
    """The distinct shingles of each text, encoded as dense integer codes."""

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray) -> None:
        codes, uniques = factorize(shingles)
        entries = np.sort(get_parent_indices(bounds) * len(uniques) + codes)
        text_idx, self._codes = np.divmod(
            entries[np.diff(entries, prepend=-1) != 0], len(uniques)
        )
        self._bounds = np.searchsorted(text_idx, np.arange(len(bounds)))
        self._n_codes = len(uniques)
        self.sizes = np.diff(self._bounds)

    def overlaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets. ``a`` must be sorted."""
        overlaps = np.empty(len(a), np.int64)
        in_a = np.zeros(self._n_codes, bool)
        run_bounds = np.flatnonzero(np.diff(a, prepend=-1, append=-1))
        for start, stop in zip(run_bounds[:-1], run_bounds[1:]):
            a_codes = self._codes[self._bounds[a[start]] : self._bounds[a[start] + 1]]
            candidates = b[start:stop]
            in_a[a_codes] = True
            is_shared = in_a[
                self._codes[
                    concat_ranges(self._bounds[candidates], self.sizes[candidates])
                ]
            ]
            offsets = lengths_to_bounds(self.sizes[candidates])[:-1]
            overlaps[start:stop] = np.add.reduceat(is_shared, offsets, dtype=np.int64)
            in_a[a_codes] = False
        return overlaps


def _find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component. Edges must be symmetric."""
    roots = np.arange(n_nodes)
    while not np.array_equal(roots[a], roots[b]):
        np.minimum.at(roots, roots[a], roots[b])
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
