"""Executor-side text processing: size-bounded blocks, word tokenization and Arrow UDF helpers."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hopgauge.llm.arrays import (
    lengths_to_bounds,
    mix64,
    iter_weighted_slices,
    concat_ranges,
    to_binary_array,
)

BLOCK_BYTES = 1 << 20

# Per-row overhead counted towards the block size, so blocks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64
_LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_CASE_FOLD_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(256)
).lower()


@dataclass(frozen=True)
class TextBlock:
    """A batch of complete texts stored as concatenated UTF-8 bytes. Nulls are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str | bytes | None]) -> TextBlock:
        """Build a single block from the given texts."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.large_binary())
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def characters_before(
        self, text_no: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the block to code point offsets within the given texts."""
        continuation_positions = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.bounds[text_no]
        n_continuation_bytes = np.searchsorted(
            continuation_positions, positions
        ) - np.searchsorted(continuation_positions, starts)
        return positions - starts - n_continuation_bytes


@dataclass(frozen=True)
class Words:
    """A tokenized block. A word is a run of ASCII letters, digits and non-ASCII characters.

    Attributes:
        folded: The block's bytes with ASCII letters lowercased and non-word bytes set to 0.
        starts: Byte offset of each word.
        lengths: Length of each word in bytes.
        bounds: Word index offsets that delimit each text.
    """

    folded: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> Words:
        """Tokenize all texts in the block at once."""
        folded = np.frombuffer(
            block.data.tobytes().translate(_CASE_FOLD_TABLE) + bytes(_LANE_BYTES),
            np.uint8,
        )
        is_word_byte = folded != 0
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[block.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(folded, starts, lengths, np.searchsorted(starts, block.bounds))

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        """Return the case-folded words as an Arrow binary array."""
        return to_binary_array(
            lengths_to_bounds(self.lengths), self.folded[self.folded != 0]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lanes = _view_as_lanes(self.folded)
        hashes = mix64(
            lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, _LANE_BYTES)]
        )
        long_words = np.flatnonzero(self.lengths > _LANE_BYTES)
        n_extra_lanes = (self.lengths[long_words] - 1) // _LANE_BYTES
        word_indices = np.repeat(long_words, n_extra_lanes)
        byte_offsets = (
            concat_ranges(np.ones_like(long_words), n_extra_lanes) * _LANE_BYTES
        )
        extra_lanes = lanes[self.starts[word_indices] + byte_offsets]
        extra_lanes &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_indices] - byte_offsets, _LANE_BYTES)
        ]
        extra_lanes += byte_offsets.astype(np.uint64) * _ODD_MULTIPLIER
        np.add.at(hashes, word_indices, mix64(extra_lanes))
        return hashes

    def character_grams(
        self, word_indices: np.ndarray, sizes: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams of the selected words and their per-word bounds.

        Words are padded with a space on each side. An n-gram is n bytes (at most eight) packed
        into an integer.
        """
        lengths = self.lengths[word_indices] + 2
        bounds = lengths_to_bounds(lengths)
        padded = np.zeros(bounds[-1] + _LANE_BYTES, np.uint8)
        padded[:-_LANE_BYTES] = self.folded[
            concat_ranges(self.starts[word_indices] - 1, lengths)
        ]
        padded[bounds[:-1]] = padded[bounds[1:] - 1] = ord(" ")
        remaining_bytes = np.repeat(bounds[1:], lengths) - np.arange(bounds[-1])
        grams = _view_as_lanes(padded)[:, None] & _LOW_BYTE_MASKS[list(sizes)]
        gram_counts = sum(np.maximum(lengths - size + 1, 0) for size in sizes)
        return grams[remaining_bytes[:, None] >= np.array(sizes)], lengths_to_bounds(
            gram_counts
        )

    def character_spans(
        self, block: TextBlock, first_word: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each word span within its text."""
        text_no = np.searchsorted(self.bounds, first_word, "right") - 1
        last_word = first_word + n_words - 1
        byte_spans = np.stack(
            [self.starts[first_word], self.starts[last_word] + self.lengths[last_word]]
        )
        start, end = block.characters_before(text_no, byte_spans)
        return start, end


def _view_as_lanes(padded: np.ndarray) -> np.ndarray:
    """Return an overlapping uint64 view starting at every byte offset except the last eight."""
    return np.ndarray(len(padded) - _LANE_BYTES, "<u8", padded, strides=1)


def hash_word_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash of each n-gram of ``size`` consecutive words."""
    n_ngrams = max(len(word_hashes) - size + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(size):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + n_ngrams]
    return mix64(hashes)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``block_bytes``. An oversized text is kept whole in its own slice."""
    return iter_weighted_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        block_bytes,
    )


def map_batches(
    column: Column, func: Callable[[pa.Array], Iterable[pa.Array]], result_type: str
) -> Column:
    """Apply ``func`` to a column's Arrow batches. It may yield several arrays per batch."""

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)

    # The UDF is deterministic, but marking it nondeterministic stops Spark evaluating it twice.
    return process_batches.asNondeterministic()(column)


def map_blocks(
    text_col: str,
    func: Callable[[TextBlock], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to the column named ``text_col``, one size-bounded block at a time."""

    def process_batch(texts: pa.Array) -> Iterator[pa.Array]:
        return (
            func(TextBlock.of(texts[block_slice]))
            for block_slice in iter_block_slices(texts, block_bytes)
        )

    return map_batches(F.col(text_col).cast("binary"), process_batch, result_type)
