"""Detect license notices by matching winnowed fingerprints and verifying with banded alignment.

Winnowing (Schleimer et al., 2003) keeps the minimum hash in each sliding window of a template's
word n-gram hashes. Any text that shares ``_NGRAM_SIZE + _WINNOW_WINDOW - 1`` consecutive words
with the template therefore contains one of its fingerprints.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hopgauge.llm.arrays import lookup_indices, to_list_array, to_struct_array
from hopgauge.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from hopgauge.llm.texts import TextBlock, Words, map_blocks, hash_word_ngrams

# Every task holds a copy of the index, so the templates must be small.
MAX_TEMPLATE_BYTES = 16 << 20

_NGRAM_SIZE = 3
_WINNOW_WINDOW = 4
_MATCH_REWARD = 2
_EDIT_COST = 1
_MATCH_TYPE = "array<struct<license string, coverage double, identity double, start int, end int>>"


class Alignment(NamedTuple):
    """An alignment's score, number of matching words, and number of text words spanned."""

    score: int
    n_equal: int
    n_words: int


class _LicenseMatch(NamedTuple):
    first: int
    alignment: Alignment
    template_no: int

    @property
    def end(self) -> int:
        return self.first + self.alignment.n_words


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_coverage: float = 0.8,
    band: int = 16,
) -> DataFrame:
    """Add ``license_matches``, the notices found in each full ``text``, ordered by position.

    Each match has the ``license``, the fraction of template words matched (``coverage``), the
    fraction of its own words that match the template (``identity``), and its span in code points
    from ``start`` to ``end`` (exclusive). When matches overlap, the highest-scoring one is kept,
    with ties broken by template order. Null and empty texts have no matches. All rows are
    preserved, including duplicates, and an existing ``license_matches`` column is overwritten.
    Does not shuffle.

    Args:
        docs: DataFrame with a ``text`` column.
        templates: Notices to search for, each at least three words long.
        min_coverage: Minimum coverage for a match to be reported.
        band: Alignment band width, the maximum offset in words between text and template.
    """
    index = _TemplateIndex(templates, min_coverage, band)
    return docs.withColumn(
        "license_matches", map_blocks("text", index.scan, _MATCH_TYPE)
    )


def winnow(hashes: np.ndarray, window: int = _WINNOW_WINDOW) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window."""
    window = min(window, len(hashes))
    offsets_from_right = sliding_window_view(hashes, window)[:, ::-1].argmin(axis=1)
    return np.unique(
        np.arange(len(offsets_from_right)) + window - 1 - offsets_from_right
    )


def align_prefixes(
    template: Sequence[int], text: Sequence[int], band: int
) -> Alignment:
    """Return the best alignment of a prefix of each sequence, within ``band`` of the diagonal."""
    best = Alignment(0, 0, 0)
    row = {j: (-j * _EDIT_COST, 0) for j in range(min(band, len(text)) + 1)}
    for i, word in enumerate(template, 1):
        prev_row, row = row, {}
        for j in range(max(0, i - band), min(len(text), i + band) + 1):
            diagonal = prev_row.get(j - 1)
            if diagonal and text[j - 1] == word:
                row[j] = (diagonal[0] + _MATCH_REWARD, diagonal[1] + 1)
                if row[j][0] > best.score:
                    best = Alignment(*row[j], j)
            else:
                score, n_equal = max(
                    filter(None, (diagonal, prev_row.get(j), row.get(j - 1)))
                )
                row[j] = (score - _EDIT_COST, n_equal)
    return best


class _TemplateIndex:
    """An inverted index from fingerprints to the templates and positions where they occur."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band: int
    ) -> None:
        if (
            sum(len(template.text.encode()) for template in templates)
            > MAX_TEMPLATE_BYTES
        ):
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
            )
        self._min_coverage = min_coverage
        self._band = band
        self._licenses = [template.license for template in templates]
        self._required = [
            _hash_words(template.required).tolist() for template in templates
        ]
        self._words = []
        self._postings = defaultdict(list)
        for template_idx, template in enumerate(templates):
            words = _hash_words(template.text)
            if len(words) < _NGRAM_SIZE:
                raise ValueError(
                    f"a template needs {_NGRAM_SIZE} words or more: {template.text!r}"
                )
            self._words.append(words.tolist())
            ngrams = hash_word_ngrams(words, _NGRAM_SIZE)
            for position in winnow(ngrams).tolist():
                self._postings[int(ngrams[position])].append((template_idx, position))
        self._fingerprints = np.array(list(self._postings), np.uint64)

    def scan(self, block: TextBlock) -> pa.Array:
        words = Words.of(block)
        hashes = words.hashes()
        ngrams = hash_word_ngrams(hashes, _NGRAM_SIZE)
        hits = np.flatnonzero(lookup_indices(ngrams, self._fingerprints) >= 0)
        text_indices = np.searchsorted(words.bounds, hits, "right") - 1
        matches, last_match_by_template = [], {}
        for hit, text_idx in zip(hits.tolist(), text_indices.tolist()):
            text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
            if hit + _NGRAM_SIZE > text_end:
                continue
            for template_idx, position in self._postings[int(ngrams[hit])]:
                if (
                    template_idx in last_match_by_template
                    and hit < last_match_by_template[template_idx].end
                ):
                    continue
                if match := self._extend(
                    template_idx, position, hashes, hit, text_start, text_end
                ):
                    last_match_by_template[template_idx] = match
                    matches.append(match)
        return self._report(
            _drop_overlapping_matches(matches, len(words)), block, words
        )

    def _extend(
        self,
        template_idx: int,
        position: int,
        hashes: np.ndarray,
        hit: int,
        text_start: int,
        text_end: int,
    ) -> _LicenseMatch | None:
        """Extend a fingerprint hit in both directions, within ``hashes[text_start:text_end]``."""
        template = self._words[template_idx]
        required = self._required[template_idx]
        start = max(text_start, hit - position - self._band)
        region = hashes[
            start : min(text_end, hit - position + len(template) + self._band)
        ].tolist()
        n_present = sum(map(set(region).__contains__, template))
        if n_present / len(template) < self._min_coverage or not _contains_phrase(
            region, required
        ):
            return None
        seed = hit - start
        left = align_prefixes(
            template[:position][::-1], region[:seed][::-1], self._band
        )
        right = align_prefixes(template[position:], region[seed:], self._band)
        combined = Alignment(*map(sum, zip(left, right)))
        span = region[seed - left.n_words : seed + right.n_words]
        if combined.n_equal / len(
            template
        ) < self._min_coverage or not _contains_phrase(span, required):
            return None
        return _LicenseMatch(hit - left.n_words, combined, template_idx)

    def _report(
        self, matches: list[_LicenseMatch], block: TextBlock, words: Words
    ) -> pa.Array:
        rows = [
            (match.first, *match.alignment, len(self._words[match.template_no]))
            for match in matches
        ]
        first_word_indices, _, n_equal, n_words, n_template_words = (
            np.array(rows, np.int64).reshape(-1, 5).T
        )
        start, end = words.character_spans(block, first_word_indices, n_words)
        records = to_struct_array(
            license=pa.array(
                [self._licenses[match.template_no] for match in matches], pa.string()
            ),
            coverage=n_equal / n_template_words,
            identity=n_equal / n_words,
            start=start.astype(np.int32),
            end=end.astype(np.int32),
        )
        return to_list_array(np.searchsorted(first_word_indices, words.bounds), records)


def _hash_words(text: str) -> np.ndarray:
    return Words.of(TextBlock.of([text])).hashes()


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[i : i + len(phrase)] == phrase
        for i in range(len(words) - len(phrase) + 1)
    )


def _drop_overlapping_matches(
    matches: Iterable[_LicenseMatch], n_words: int
) -> list[_LicenseMatch]:
    is_covered, selected = np.zeros(n_words, bool), []
    ranked_matches = sorted(
        matches, key=lambda m: (-m.alignment.score, m.template_no, m.first)
    )
    for match in ranked_matches:
        if not is_covered[match.first : match.end].any():
            is_covered[match.first : match.end] = True
            selected.append(match)
    return sorted(selected)
