"""LSH Forest (Bawa et al., 2005): index MinHash signatures as paths in a set of prefix tries."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from hopgauge.llm.arrays import (
    lengths_to_bounds,
    mix64,
    get_parent_indices,
    iter_weighted_slices,
    concat_ranges,
)
from hopgauge.llm.texts import TextBlock, Words, hash_word_ngrams

_MAX_PRODUCTS_PER_BATCH = 1 << 17
_MAX_PAIRS_PER_BATCH = 1 << 18


def hash_word_shingles(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles of ``size`` words, and their bounds per text.

    A shorter text is padded to a single shingle. A text with no words is hashed from its raw bytes.
    """
    words = Words.of(block)
    n_words = np.diff(words.bounds)
    bounds = lengths_to_bounds(np.maximum(n_words, size))
    padded = np.zeros(bounds[-1], np.uint64)
    padded[concat_ranges(bounds[:-1], n_words)] = words.hashes()
    for text_idx in np.flatnonzero(n_words == 0):
        text = block.data[block.bounds[text_idx] : block.bounds[text_idx + 1]]
        padded[bounds[text_idx]] = int.from_bytes(
            hashlib.sha256(text).digest()[:8], "big"
        )
    n_shingles = np.diff(bounds) - size + 1
    return hash_word_ngrams(padded, size)[
        concat_ranges(bounds[:-1], n_shingles)
    ], lengths_to_bounds(n_shingles)


@dataclass(frozen=True)
class LshForest:
    """An LSH Forest, configured by its dimensions and target recall.

    Attributes:
        n_trees: Number of independent tries.
        depth: Number of 16-bit MinHash values on each root-to-leaf path.
        target_recall: Probability of finding a pair whose similarity equals the threshold.
            Recall is higher for more similar pairs.
    """

    n_trees: int = 32
    depth: int = 8
    target_recall: float = 0.99999

    def recall(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that a pair shares a prefix of this length in at least one tree."""
        return 1 - (1 - similarity**prefix_length) ** self.n_trees

    def prefix_lengths(self, threshold: float) -> range:
        """Return prefix lengths from ``depth`` down to the longest that meets the target recall."""
        for prefix_length in range(self.depth, 0, -1):
            if self.recall(threshold, prefix_length) >= self.target_recall:
                return range(self.depth, prefix_length - 1, -1)
        raise ValueError(
            f"{self.n_trees} trees cannot reach that recall at {threshold}"
        )

    def paths(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the MinHash signatures as an array of shape (texts, trees, depth)."""
        n_hashes = self.n_trees * self.depth
        multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        values = shingles.astype(np.uint32)
        batch_size = max(1, _MAX_PRODUCTS_PER_BATCH // len(values))
        minhashes = [
            np.minimum.reduceat(
                multipliers[start : start + batch_size, None] * values,
                bounds[:-1],
                axis=1,
            )
            for start in range(0, n_hashes, batch_size)
        ]
        return (
            np.concatenate(minhashes)
            .T.astype(np.uint16)
            .reshape(-1, self.n_trees, self.depth)
        )

    def top_nodes(self, signatures: np.ndarray, threshold: float) -> np.ndarray:
        """Hash the shortest prefix (highest trie node) the search may reach, per text and tree."""
        node_hashes = np.arange(1, self.n_trees + 1, dtype=np.uint64)
        for level in range(self.prefix_lengths(threshold)[-1]):
            node_hashes = mix64(node_hashes) + signatures[:, :, level]
        return node_hashes.view(np.int64)

    def candidates(
        self, signatures: np.ndarray, eligible_pairs: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a mask of the ``eligible_pairs`` (a symmetric matrix) that collide in any trie.

        Each trie is stored as sorted paths, so a node is a contiguous range with a common prefix.
        The search for each text starts at its leaves and shortens the prefix until the target
        recall is met: either all its eligible pairs have been found, or a pair at the threshold
        would have been found with that probability.
        """
        tree_ids = np.tile(np.arange(self.n_trees, dtype=np.uint16), len(signatures))
        leaves = np.column_stack([tree_ids, signatures.reshape(-1, self.depth)])
        order = np.lexsort(leaves.T[::-1])
        leaves = leaves[order]
        text_indices = order // self.n_trees
        common_prefix_lengths = (
            np.logical_and.accumulate(leaves[1:] == leaves[:-1], axis=1).sum(1) - 1
        )
        collisions = np.zeros_like(eligible_pairs)
        for prefix_length in self.prefix_lengths(threshold):
            active_leaves = np.flatnonzero(
                (eligible_pairs & ~collisions).any(axis=1)[text_indices]
            )
            if not len(active_leaves):
                break
            node_bounds = np.flatnonzero(
                np.concatenate([[True], common_prefix_lengths < prefix_length, [True]])
            )
            node_indices = get_parent_indices(node_bounds)[active_leaves]
            starts = node_bounds[node_indices]
            sizes = np.diff(node_bounds)[node_indices]
            for batch in iter_weighted_slices(sizes, _MAX_PAIRS_PER_BATCH):
                query_indices = np.repeat(
                    text_indices[active_leaves[batch]], sizes[batch]
                )
                collisions[
                    query_indices,
                    text_indices[concat_ranges(starts[batch], sizes[batch])],
                ] = True
        return collisions & eligible_pairs
