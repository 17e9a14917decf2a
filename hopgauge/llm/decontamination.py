"""Detect benchmark contamination in training documents, using one suffix array per shard.

Every suffix of every benchmark item is binary-searched in every shard (following Lee et al.,
2022). Shards are built in the tasks that read the documents, so no text is shuffled. Words must
match exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from hopgauge.functions import named_columns
from hopgauge.llm.arrays import (
    get_parent_indices,
    lookup_indices,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from hopgauge.llm.documents import (
    broadcast_if_small,
    select_keyed_text,
    pack_documents,
    checkpoint_to_parquet,
)
from hopgauge.llm.suffix_arrays import SEPARATOR, SuffixArray
from hopgauge.llm.texts import TextBlock, Words, map_blocks

_SHARD_BYTES = 2 << 20
_HIT_TYPE = "struct<first bigint, stop bigint>"
_MATCH_TYPE = (
    "struct<item_id string, n_words bigint, item_word bigint, start bigint, end bigint>"
)
_CONTAMINATION_TYPE = (
    f"struct<n_words bigint, hits array<{_HIT_TYPE}>, matches array<{_MATCH_TYPE}>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_pass_bytes: int = 4 << 20,
) -> DataFrame:
    """Compute each document's verbatim overlap with the benchmark items (``item_id``, ``text``).

    A word is a hit if it is part of a sequence of ``window`` words that also occurs in an item, or
    part of a full match of a shorter item. Text is split with ``texts.Words``; null and empty texts
    have no words and never match. Duplicate rows produce one result, and an empty benchmark
    produces no hits.

    Args:
        docs: The training documents.
        benchmark: The benchmark items.
        window: The minimum match length, in words.
        max_pass_bytes: The maximum bytes of item text sent to tasks per pass over the documents.

    Returns:
        A DataFrame of ``doc_key``, ``n_words``, ``n_hit`` and ``matches``. ``matches`` holds the
        longest match per item and pass, with ties going to the earliest. Each match has its
        ``item_id`` as a string, its length ``n_words``, its zero-based word offset in the item
        (``item_word``), and its span in the document in code points, from ``start`` (inclusive)
        to ``end`` (exclusive).
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    pass_results = (
        checkpoint_to_parquet(
            select_keyed_text(docs)
            .withColumn(
                "found",
                map_blocks(
                    "text", benchmark_block.search, _CONTAMINATION_TYPE, _SHARD_BYTES
                ),
            )
            .select("doc_key", "found.*")
        )
        for benchmark_block in _iter_benchmark_blocks(benchmark, window, max_pass_bytes)
    )
    n_new_hits = "greatest(hit.stop - greatest(hit.first, so_far.reach), 0)"
    n_hit = f"""aggregate(
        sort_array(flatten(collect_list(hits))), struct(0L AS n, 0L AS reach),
        (so_far, hit) -> struct(so_far.n + {n_new_hits}, greatest(so_far.reach, hit.stop)),
        so_far -> so_far.n)"""
    matches = "sort_array(flatten(collect_list(matches)))"
    return (
        reduce(DataFrame.union, pass_results)
        .distinct()
        .groupBy("doc_key", "n_words")
        .agg(*named_columns(n_hit=n_hit, matches=matches))
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have no hits in ``find_contamination``."""
    contamination = find_contamination(docs, benchmark, window)
    contaminated_keys = broadcast_if_small(
        contamination.filter("n_hit > 0").select("doc_key")
    )
    return (
        pack_documents(docs)
        .join(contaminated_keys, "doc_key", "left_anti")
        .select("doc.*")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, max_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield the benchmark items in size-bounded blocks. Always yields at least one block."""
    items = benchmark.selectExpr("string(item_id) AS item_id", "binary(text) AS text")
    block, n_bytes = [], 0
    for item in items.filter("length(text) > 0").toLocalIterator():
        if block and n_bytes + len(item.text) > max_bytes:
            yield _BenchmarkBlock(block, window)
            block, n_bytes = [], 0
        block.append(item)
        n_bytes += len(item.text)
    yield _BenchmarkBlock(block, window)


def _insert_separators(
    ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a separator after each text, and return the updated ids and bounds."""
    return np.insert(ids, bounds[1:], SEPARATOR), bounds + np.arange(len(bounds))


class _BenchmarkBlock:
    """Benchmark items, dictionary-encoded as word ids. Out-of-vocabulary words never match."""

    def __init__(self, items: list[Row], window: int) -> None:
        distinct_items = list(
            dict.fromkeys((item.item_id, bytes(item.text)) for item in items)
        )
        words = Words.of(TextBlock.of([text for _, text in distinct_items]))
        encoded = words.strings().dictionary_encode()
        self._item_ids = pa.array(
            [item_id for item_id, _ in distinct_items], pa.string()
        )
        self._vocabulary = encoded.dictionary
        self._ids, self._bounds = _insert_separators(
            encoded.indices.to_numpy(), words.bounds
        )
        n_words = np.diff(words.bounds)
        windows = np.clip(n_words, 1, window)
        self._starts = concat_ranges(self._bounds[:-1], n_words - windows + 1)
        self._windows = np.repeat(windows, n_words - windows + 1)

    def search(self, shard: TextBlock) -> pa.Array:
        words = Words.of(shard)
        ids, bounds = _insert_separators(
            lookup_indices(words.strings(), self._vocabulary), words.bounds
        )
        item_idx_by_pos = get_parent_indices(self._bounds)
        match_ends = np.zeros(len(words), np.int64)
        longest_matches = np.empty((5, 0), np.int64)
        match_batches = SuffixArray(ids).maximal_matches(
            self._ids, self._starts, self._windows
        )
        for item_pos, shard_pos, length in match_batches:
            text_idx = np.searchsorted(bounds, shard_pos, "right") - 1
            item_idx = item_idx_by_pos[item_pos]
            first_word = shard_pos - text_idx
            item_word = item_pos - self._bounds[item_idx]
            match_ends[first_word] = first_word + length
            new_matches = np.stack(
                [
                    text_idx,
                    item_idx,
                    np.full_like(first_word, -length),
                    first_word,
                    item_word,
                ]
            )
            longest_matches = _deduplicate_by_pair(
                np.hstack([longest_matches, new_matches])
            )
        text_idx, item_idx, neg_length, first_word, item_word = longest_matches
        start, end = words.character_spans(shard, first_word, -neg_length)
        matches = to_struct_array(
            item_id=self._item_ids.take(item_idx),
            n_words=-neg_length,
            item_word=item_word,
            start=start,
            end=end,
        )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            hits=_compute_hit_ranges(match_ends, words.bounds),
            matches=to_list_array(
                np.searchsorted(text_idx, np.arange(len(bounds))), matches
            ),
        )


def _deduplicate_by_pair(columns: np.ndarray) -> np.ndarray:
    """Sort records by all fields and deduplicate on the first two, keeping the first record."""
    columns = columns[:, np.lexsort(columns[::-1])]
    return columns[:, np.diff(columns[:2], prepend=-1).any(axis=0)]


def _compute_hit_ranges(match_ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return each text's matched word ranges, given the end of the longest match at each word."""
    starts = np.flatnonzero(match_ends)
    hit_bounds = np.searchsorted(starts, bounds)
    text_offsets = np.repeat(bounds[:-1], np.diff(hit_bounds))
    return to_list_array(
        hit_bounds,
        to_struct_array(
            first=starts - text_offsets, stop=match_ends[starts] - text_offsets
        ),
    )
