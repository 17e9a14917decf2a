"""Byte-level BPE encoding and decoding over Arrow batches, using the tokenizers library.

The library operates on characters, so each byte is mapped to one printable character. Decoding
inverts that mapping. A token may contain only part of a character, so token bytes are
concatenated before they are decoded as UTF-8.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from hopgauge.llm.arrays import (
    lengths_to_bounds,
    iter_weighted_slices,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from hopgauge.llm.documents import BATCH_BYTES
from hopgauge.llm.texts import BLOCK_BYTES, TextBlock, map_batches, map_blocks

_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))

# Printable bytes map to themselves; all other bytes map to code points starting at 256.
BYTE_TO_CHARACTER = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + i) for i, byte in enumerate(_UNPRINTABLE)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = np.array(
    [
        int.from_bytes(c.encode()[-2:], "big")
        for c in map(chr, range(0x80, 0x3001))
        if c.isspace()
    ]
)
_ENCODE_BATCH_PIECES = 2048
_DECODE_BATCH_IDS = 1 << 18
_TOKEN_FIELDS = "ids array<int>, starts array<int>, ends array<int>"


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary, stored as a tokenizer's JSON ``definition``.

    Text is pre-tokenized with the standard byte-level BPE pattern (contractions, letters, numbers,
    other characters, whitespace). There are no special tokens: their strings are treated as
    ordinary text.
    """

    definition: str
    token_bytes: pa.Array

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> ByteBpe:
        """Build a tokenizer that always merges the pair whose concatenation has the lowest rank."""
        if any(bytes([byte]) not in ranks for byte in range(0x100)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        token_to_id = {
            token.decode("latin-1").translate(BYTE_TO_CHARACTER): ranks[token]
            for token in sorted(ranks, key=ranks.get)
        }
        merges = [
            (token[:i], token[i:])
            for token in token_to_id
            for i in range(1, len(token))
            if token[:i] in token_to_id and token[i:] in token_to_id
        ]
        tokenizer = Tokenizer(BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str(), _build_token_bytes_table(token_to_id))

    @classmethod
    def from_rank_file(cls, path: str | Path) -> ByteBpe:
        """Load a vocabulary from a local file with one base64 token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )


def _build_token_bytes_table(token_to_id: Mapping[str, int]) -> pa.Array:
    """Return the token bytes indexed by token id, with null for unassigned ids."""
    id_to_bytes = {
        token_id: bytes(map(CHARACTER_TO_BYTE.get, token))
        for token, token_id in token_to_id.items()
    }
    return pa.array(
        map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
    )


def encode(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Tokenize each full ``text`` into a ``tokens`` struct of ``ids``, ``starts`` and ``ends``.

    Offsets are in code points. When a character is split across tokens, each of them spans it, so
    their offsets overlap. Null or empty text yields no tokens, and invalid UTF-8 is replaced with
    U+FFFD. All rows are preserved, including duplicates, and an existing ``tokens`` column is
    overwritten. Does not shuffle.
    """
    return _with_tokens(docs, _Encoder(vocabulary).encode, f"struct<{_TOKEN_FIELDS}>")


def decode(
    df: DataFrame, vocabulary: ByteBpe, ids_col: str = "tokens.ids"
) -> DataFrame:
    """Decode ``ids_col`` into ``decoded_bytes`` and ``decoded_text``, overwriting them if present.

    Characters split across tokens are reassembled. If the ids start or end mid-character, the
    bytes are exact and the text contains U+FFFD. Both columns are null if the list is null or
    contains a null or unknown id.
    """
    decode_lists = partial(_decode_lists, token_bytes=vocabulary.token_bytes)
    decoded = df.withColumn(
        "decoded_bytes", map_batches(F.col(ids_col), decode_lists, "binary")
    )
    return decoded.withColumn(
        "decoded_text", F.expr("make_valid_utf8(string(decoded_bytes))")
    )


def encode_and_decode(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Tokenize like ``encode``, and add the decoded ids to ``tokens`` as ``decoded_bytes``.

    This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
    """
    encoder = _Encoder(vocabulary)
    token_bytes = vocabulary.token_bytes

    def round_trip(block: TextBlock) -> pa.Array:
        ids, starts, ends = encoder.encode(block).flatten()
        decoded = pa.concat_arrays(list(_decode_lists(ids, token_bytes)))
        return to_struct_array(ids=ids, starts=starts, ends=ends, decoded_bytes=decoded)

    return _with_tokens(
        docs, round_trip, f"struct<{_TOKEN_FIELDS}, decoded_bytes binary>"
    )


def _with_tokens(
    docs: DataFrame, tokenize: Callable[[TextBlock], pa.Array], result_type: str
) -> DataFrame:
    tokens = map_blocks("tokens", tokenize, result_type, BATCH_BYTES + BLOCK_BYTES)
    return docs.withColumn("tokens", F.make_valid_utf8("text")).withColumn(
        "tokens", tokens
    )


def _decode_lists(lists: pa.Array, token_bytes: pa.Array) -> Iterator[pa.Array]:
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    separator = pa.scalar(b"", token_bytes.type)
    for batch in iter_weighted_slices(lengths + 1, _DECODE_BATCH_IDS):
        ids = lists[batch].flatten()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
        tokens = token_bytes.take(pc.if_else(is_in_range, ids, None))
        joined = pc.binary_join(
            to_list_array(lengths_to_bounds(lengths[batch]), tokens), separator
        )
        yield pc.if_else(lists[batch].is_valid(), joined, None).cast(pa.binary())


class _Encoder:
    """Tokenizes text blocks. Most words in a block repeat, so each distinct one is encoded once."""

    def __init__(self, vocabulary: ByteBpe) -> None:
        self._definition = vocabulary.definition
        self._tokenizer: Tokenizer | None = None
        tokens = TextBlock.of(vocabulary.token_bytes)
        is_lead_byte = np.append((tokens.data & 0xC0) != 0x80, True)
        self._n_bytes = np.diff(tokens.bounds)
        self._n_characters = np.diff(
            lengths_to_bounds(is_lead_byte)[tokens.bounds]
        ).astype(np.int32)
        self._n_spanned = self._n_characters + ~is_lead_byte[tokens.bounds[:-1]]

    def encode(self, block: TextBlock) -> pa.Array:
        split_points = _find_safe_split_points(block)
        pieces = to_binary_array(split_points, block.data).dictionary_encode()
        ids_per_piece = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        ids = ids_per_piece.flatten().to_numpy()
        bounds = ids_per_piece.offsets.to_numpy()[
            np.searchsorted(split_points, block.bounds)
        ]
        ends = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(self._n_characters[ids], out=ends[1:])
        ends = ends[1:] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
        starts = ends - self._n_spanned[ids]
        return to_struct_array(
            ids=to_list_array(bounds, ids),
            starts=to_list_array(bounds, starts),
            ends=to_list_array(bounds, ends),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        if self._tokenizer is None:
            # A task has one core, but by default the library starts a thread per core on the host.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
        strings = pieces.cast(pa.large_string())
        encodings = (
            self._tokenizer.encode_batch_fast(
                [
                    strings[start : start + _ENCODE_BATCH_PIECES]
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                ],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0]
            for start in range(0, len(strings), _ENCODE_BATCH_PIECES)
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings),
            np.int32,
        )
        piece_bounds = lengths_to_bounds(pc.binary_length(pieces).to_numpy())
        return to_list_array(
            np.searchsorted(lengths_to_bounds(self._n_bytes[ids]), piece_bounds), ids
        )


def _find_safe_split_points(block: TextBlock) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines that follow non-whitespace.

    Splitting there is safe because the pre-tokenizer pattern never matches or looks across them.
    """
    data = block.data
    is_split = np.zeros(len(data) + 1, bool)
    is_split[2:-1] = ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (
        data[1:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_split[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int64) << 8 | data[after_multibyte - 1]
    )
    is_split[after_multibyte] = ~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)
    is_split[block.bounds] = True
    return np.flatnonzero(is_split)
