"""Identify a text's languages and their proportions with a mixture model (after Lui et al., 2014).

A word's likelihood in a language is the product of its character n-gram probabilities.
Expectation-maximisation (EM) estimates the maximum-likelihood mixture weights. A language is added
to a text's mixture only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgauge.functions import format_sql_literals, named_columns
from hopgauge.llm.arrays import (
    lengths_to_bounds,
    factorize,
    mix64,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from hopgauge.llm.texts import (
    BLOCK_BYTES,
    TextBlock,
    Words,
    iter_block_slices,
    map_blocks,
)

UNDETERMINED = "und"
# Every task holds a copy of the model, which takes 64 MB at this limit.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_NGRAM_SIZES = (1, 2, 3, 4)
# Weights of the uniform distribution mixed into the n-gram probabilities and word likelihoods.
_SMOOTHING = 1e-3
_OUTLIER_WORD_RATE = 1e-3
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-4
_MIXTURE_TYPE = "array<struct<lang string, share double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, with one row per entry in ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams in each full ``text``, grouped by ``lang``.

    Rows with a null ``lang`` and languages with no words are excluded. Duplicate rows are all
    counted. Each task pre-aggregates its counts, so a dominant language causes no skew.
    """
    training_df = labelled_df.selectExpr("string(lang) AS lang", "text").filter(
        "lang IS NOT NULL"
    )
    labels = sorted(
        row.lang
        for row in training_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"a model can have at most {MAX_LANGUAGES} languages")
    counts = np.zeros((len(labels), 1 << _BUCKET_BITS))
    if labels:
        totals = (
            training_df.selectExpr(
                f"array_position(array({format_sql_literals(labels)}), lang) - 1",
                "binary(text)",
            )
            .mapInArrow(_count_ngrams, "cell bigint, n double")
            .groupBy("cell")
            .agg(*named_columns(n="sum(n)"))
            .toArrow()
        )
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    has_words = counts.any(axis=1)
    frequencies = counts[has_words] / counts[has_words].sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / counts.shape[1]
    languages = tuple(
        label for label, is_nonempty in zip(labels, has_words) if is_nonempty
    )
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add the ``languages`` of each full text, and the top one as ``lang_pred`` and ``lang_score``.

    ``languages`` lists each selected ``lang`` with its ``share`` of the words, sorted by descending
    share and then by name. Each additional language must improve the log-likelihood by more than
    ``penalty * ln(1 + words)``. If the text is null or has no letters, or the model has no
    languages, the list is empty and the prediction is ``und`` with score 0. All rows are preserved,
    including duplicates, and existing columns with these names are overwritten. Does not shuffle.
    """
    empty_mixture = F.array().cast(_MIXTURE_TYPE)
    mixtures = empty_mixture
    if model.languages:
        infer = partial(_infer_languages, model=model, penalty=penalty)
        block_bytes = BLOCK_BYTES * 8 // max(len(model.languages), 8)
        mixtures = map_blocks("text", infer, _MIXTURE_TYPE, block_bytes)
    has_letter = F.col("text").rlike(r"\p{L}")
    return docs.withColumn(
        "languages", F.when(has_letter, mixtures).otherwise(empty_mixture)
    ).withColumns(
        {
            "lang_pred": F.expr(f"coalesce(get(languages, 0).lang, '{UNDETERMINED}')"),
            "lang_score": F.expr("coalesce(get(languages, 0).share, 0D)"),
        }
    )


def _hash_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's vocabulary ID, the n-gram hash buckets, and their bounds per ID."""
    vocab_ids, unique_indices = factorize(words.hashes())
    ngrams, bounds = words.character_grams(unique_indices, _NGRAM_SIZES)
    return vocab_ids, (mix64(ngrams) >> (64 - _BUCKET_BITS)).view(np.int64), bounds


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(float)
    for batch in batches:
        language_ids, all_texts = batch.columns
        for language_id in pc.unique(language_ids).to_pylist():
            texts = all_texts.filter(pc.equal(language_ids, language_id))
            for block_slice in iter_block_slices(texts):
                vocab_ids, buckets, bounds = _hash_ngrams(
                    Words.of(TextBlock.of(texts[block_slice]))
                )
                weights = np.repeat(np.bincount(vocab_ids), np.diff(bounds))
                counts[language_id] += np.bincount(buckets, weights, 1 << _BUCKET_BITS)
    for language_id, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "cell": nonzero + (language_id << _BUCKET_BITS),
                "n": bucket_counts[nonzero],
            }
        )


def _infer_languages(
    block: TextBlock, model: LanguageModel, penalty: float
) -> pa.Array:
    words = Words.of(block)
    weights = select_mixtures(
        _compute_word_likelihoods(words, model), words.bounds, penalty
    ).T
    text_indices, language_ids = np.nonzero(weights)
    order = np.lexsort(
        (language_ids, -weights[text_indices, language_ids], text_indices)
    )
    entries = to_struct_array(
        lang=pa.array(model.languages).take(language_ids[order]),
        share=weights[text_indices, language_ids][order],
    )
    return to_list_array(lengths_to_bounds(np.count_nonzero(weights, axis=1)), entries)


def _compute_word_likelihoods(words: Words, model: LanguageModel) -> np.ndarray:
    """Return each word's likelihood per language, normalised to sum to 1 across languages."""
    vocab_ids, buckets, bounds = _hash_ngrams(words)
    log_probs = np.array(
        [np.add.reduceat(row[buckets], bounds[:-1]) for row in model.log_probabilities]
    )
    # All n-gram sizes cover the same characters, so average their log-probabilities.
    likelihoods = np.exp((log_probs - log_probs.max(axis=0)) / len(_NGRAM_SIZES))
    likelihoods *= (1 - _OUTLIER_WORD_RATE) / likelihoods.sum(axis=0)
    return (likelihoods + _OUTLIER_WORD_RATE / len(model.languages)).take(
        vocab_ids, axis=1
    )


def select_mixtures(
    likelihoods: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Select languages by penalised likelihood and return weights of shape (languages, texts).

    Greedy forward selection starts from the most likely single language and tries the others in
    descending order of their weight in the full mixture. It stops for a text once even the full
    mixture would not improve the log-likelihood by more than the penalty.
    """
    n_words = np.diff(bounds)
    text_indices = np.flatnonzero(n_words)
    starts = bounds[text_indices]
    lengths = n_words[text_indices]
    penalties = penalty * np.log1p(lengths)
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), starts, axis=1, dtype=float
    )
    best_loglik = monolingual_loglik.max(axis=0)
    weights = np.eye(len(monolingual_loglik))[:, monolingual_loglik.argmax(axis=0)]
    full_weights, full_loglik = fit_mixtures(
        likelihoods, starts, lengths, np.ones_like(weights)
    )
    for candidate in np.argsort(-full_weights, axis=0, kind="stable"):
        is_new = weights[candidate, np.arange(len(text_indices))] == 0
        active = np.flatnonzero(is_new & (full_loglik - best_loglik > penalties))
        language_mask = weights[:, active] > 0
        language_mask[candidate[active], np.arange(len(active))] = True
        trial_weights, trial_loglik = fit_mixtures(
            likelihoods, starts[active], lengths[active], language_mask
        )
        accepted = trial_loglik - best_loglik[active] > penalties[active]
        weights[:, active[accepted]], best_loglik[active[accepted]] = (
            trial_weights[:, accepted],
            trial_loglik[accepted],
        )
    result = np.zeros((len(likelihoods), len(n_words)))
    result[:, text_indices] = weights
    return result


def fit_mixtures(
    likelihoods: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    language_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM per word range over its allowed languages; return weights and log-likelihoods."""

    def compute_joint_likelihoods(
        text_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        weighted = likelihoods.take(
            concat_ranges(starts[text_indices], lengths[text_indices]), axis=1
        )
        weighted *= np.repeat(
            weights[:, text_indices].astype(weighted.dtype),
            lengths[text_indices],
            axis=1,
        )
        return weighted, lengths_to_bounds(lengths[text_indices])[:-1]

    weights = language_mask / language_mask.sum(axis=0)
    unconverged = np.arange(len(starts))
    for _ in range(_MAX_ITERATIONS):
        if not len(unconverged):
            break
        responsibilities, offsets = compute_joint_likelihoods(unconverged)
        responsibilities /= responsibilities.sum(axis=0)
        new_weights = np.add.reduceat(responsibilities, offsets, axis=1).astype(float)
        new_weights /= new_weights.sum(axis=0)
        max_delta = np.abs(new_weights - weights[:, unconverged]).max(axis=0)
        weights[:, unconverged] = new_weights
        unconverged = unconverged[max_delta > _TOLERANCE]
    joint, offsets = compute_joint_likelihoods(np.arange(len(starts)))
    return weights, np.add.reduceat(np.log(joint.sum(axis=0)), offsets, dtype=float)
