"""Score toxicity with a bidirectional GRU over all overlapping windows of a text.

A word's input vector is the sum of its word embedding and its character n-gram embeddings. Each
window contributes a non-negative score, and a text's score sums those of its top-k windows, so
harmless text around an insult does not dilute it. Labels apply to whole texts, and training
backpropagates through the currently highest-scoring windows (multiple-instance learning).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgauge.functions import named_columns
from hopgauge.llm.arrays import (
    lengths_to_bounds,
    factorize,
    get_parent_indices,
    lookup_indices,
    concat_ranges,
    to_list_array,
)
from hopgauge.llm.documents import checkpoint_to_parquet
from hopgauge.llm.recurrent import (
    Adam,
    Weights,
    gradients,
    init_weights,
    sigmoid,
    compute_window_logits,
)
from hopgauge.llm.texts import TextBlock, Words, iter_block_slices, map_blocks

TOXICITY_THRESHOLD = 0.7

_NGRAM_SIZES = (3, 4, 5)
_MAX_WINDOWS_PER_BATCH = 1024
_TRAINING_BLOCK_BYTES = 1 << 18
_STEPS_PER_BLOCK = 3
_TOP_K_WINDOWS = 4
_PRIOR_LOGIT = -5
# Toxic texts are rare, so they are upweighted by this factor in the loss.
_TOXIC_CLASS_WEIGHT = 4
# A feature gets an embedding if its association with the label passes a G-test at p = 0.001.
# With more embeddings than that, the model would overfit a small sample.
_G_TEST_CRITICAL_VALUE = 10.83


@dataclass(frozen=True)
class ToxicityOptions:
    """Hyperparameters for the network, the sliding windows and training.

    Attributes:
        window: Window size in words.
        stride: Number of words between the starts of consecutive windows.
        n_inputs: Embedding dimension.
        n_hidden: Hidden state size per direction.
        max_features: Maximum number of words and character n-grams with an embedding.
        sample_rows: Maximum number of labelled training texts, split evenly between the classes.
        sample_bytes: Maximum total size of those texts, split evenly between the classes.
        n_visits: Number of training iterations. Each rescores the windows of one sample block.
        learning_rate: Initial learning rate, which decays linearly to zero.
        seed: Random seed for reproducible training.
    """

    window: int = 32
    stride: int = 24
    n_inputs: int = 16
    n_hidden: int = 12
    max_features: int = 8192
    sample_rows: int = 6000
    sample_bytes: int = 16 << 20
    n_visits: int = 120
    learning_rate: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be from 1 to the window, so that no word is skipped"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the vocabulary (``features``) and the ``weights``, including embeddings."""

    features: np.ndarray
    weights: Weights
    options: ToxicityOptions

    def score(self, block: TextBlock) -> pa.Array:
        """Return the probability that each text is toxic."""
        windows = _TokenWindows(block, self.features, self.options)
        logits = windows.logits(self.weights)
        top_k = windows.worst(logits)
        return pa.array(
            _compute_probabilities(logits[top_k], windows.text_no[top_k], len(block))
        )


def _compute_probabilities(
    logits: np.ndarray, text_no: np.ndarray, n_texts: int
) -> np.ndarray:
    softplus_sums = np.bincount(text_no, np.logaddexp(0, logits), n_texts)
    has_words = np.bincount(text_no, minlength=n_texts) > 0
    return sigmoid(softplus_sums + _PRIOR_LOGIT) * has_words


def _compute_loss_gradient(
    logits: np.ndarray, text_no: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of the weighted cross-entropy loss with respect to each window logit."""
    errors = _compute_probabilities(logits, text_no, len(labels)) - labels
    errors *= np.where(labels, _TOXIC_CLASS_WEIGHT, 1)
    return errors[text_no] * sigmoid(logits) / len(labels)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each full ``text``, without a shuffle.

    A text that is null or has no words scores 0. All rows are kept, including duplicates, and an
    existing ``toxicity`` column is replaced.
    """
    return docs.withColumn("toxicity", map_blocks("text", model.score, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(map_blocks("text", model.score, "double") < threshold)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, options: ToxicityOptions = ToxicityOptions()
) -> ToxicityModel:
    """Fit a model to a bounded sample of the full texts whose ``doc_id`` has a ``toxic`` label.

    Null labels are ignored, as are texts that are null, empty or larger than an eighth of
    ``sample_bytes``. Texts are deduplicated and labelled toxic if any duplicate is. With no toxic
    examples, or with empty input, the model classifies no text as toxic.
    """
    sample = checkpoint_to_parquet(_sample_texts(docs, labels, options))
    examples = sample.toArrow().sort_by("lot")
    toxic = examples["toxic"].to_numpy()
    features = _select_features(sample, len(toxic), int(toxic.sum()), options)
    rng = np.random.default_rng(options.seed)
    weights = init_weights(options.n_inputs, options.n_hidden, rng)
    weights["embeddings"] = np.zeros((len(features), options.n_inputs), np.float32)
    model = ToxicityModel(features, weights, options)
    if toxic.any():
        _fit(model, examples["text"].combine_chunks(), toxic.astype(np.float32), rng)
    return model


def _sample_texts(
    docs: DataFrame, labels: DataFrame, options: ToxicityOptions
) -> DataFrame:
    """Sample texts by hash, stratified by label. Unsampled text content is never shuffled."""
    texts = docs.selectExpr("doc_id", "xxhash64(text) AS lot", "text")
    candidates = checkpoint_to_parquet(
        texts.selectExpr("doc_id", "lot", "octet_length(text) AS n_bytes")
        .filter(f"n_bytes BETWEEN 1 AND {options.sample_bytes // 8}")
        .join(labels.select("doc_id", "toxic").filter("toxic IS NOT NULL"), "doc_id")
        .groupBy("lot")
        .agg(*named_columns(toxic="int(any(boolean(toxic)))", n_bytes="max(n_bytes)"))
    )
    non_toxic, toxic = (
        candidates.filter(f"toxic = {label}")
        .orderBy("lot")
        .limit(options.sample_rows // 2)
        for label in (0, 1)
    )
    cumulative_bytes = "sum(n_bytes) OVER (PARTITION BY toxic ORDER BY lot)"
    sampled_hashes = (
        non_toxic.union(toxic)
        .selectExpr(
            "lot", "toxic", f"{cumulative_bytes} <= {options.sample_bytes // 2} AS fits"
        )
        .filter("fits")
    )
    # The minority class spans a wider hash range, so rehash to interleave the two classes.
    return (
        texts.join(F.broadcast(sampled_hashes), "lot")
        .groupBy("lot", "toxic")
        .agg(*named_columns(text="min(text)"))
        .selectExpr("xxhash64(lot) AS lot", "toxic", "text")
    )


def _select_features(
    sample: DataFrame, n_texts: int, n_toxic: int, options: ToxicityOptions
) -> np.ndarray:
    """Select the words and character n-grams most associated with the label, by G-test."""

    def entropy_term(count: str) -> str:
        return f"({count}) * ln(greatest({count}, 1))"

    cells = [
        "n_toxic",
        "n - n_toxic",
        f"{n_toxic} - n_toxic",
        f"{n_texts - n_toxic} - n + n_toxic",
    ]
    marginals = ["n", f"{n_texts} - n", f"{n_toxic}", f"{n_texts - n_toxic}"]
    positive_terms = " + ".join(map(entropy_term, [*cells, f"{n_texts}"]))
    g_statistic = f"2 * ({positive_terms} - {' - '.join(map(entropy_term, marginals))})"
    top_features = (
        sample.select(
            "toxic",
            map_blocks("text", _extract_text_features, "array<bigint>").alias("all"),
        )
        .selectExpr("toxic", "explode(all) AS feature")
        .groupBy("feature")
        .agg(*named_columns(n="count(*)", n_toxic="sum(toxic)"))
        .selectExpr("*", f"{g_statistic} AS g")
        .filter(f"g >= {_G_TEST_CRITICAL_VALUE}")
        .orderBy(F.desc("g"), "feature")
        .limit(options.max_features)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _extract_word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's token ID, each distinct token's hash and n-grams, and their bounds."""
    hashes = words.hashes()
    token_ids, unique_indices = factorize(hashes)
    ngrams, bounds = words.character_grams(unique_indices, _NGRAM_SIZES)
    features = np.insert(ngrams, bounds[:-1], hashes[unique_indices]).view(np.int64)
    return token_ids, features, bounds + np.arange(len(bounds))


def _extract_text_features(block: TextBlock) -> pa.Array:
    words = Words.of(block)
    token_ids, features, bounds = _extract_word_features(words)
    lengths = np.diff(bounds)
    per_text = [
        np.unique(features[concat_ranges(bounds[ids], lengths[ids])])
        for ids in map(np.unique, np.split(token_ids, words.bounds[1:-1]))
    ]
    return to_list_array(
        lengths_to_bounds([len(hashes) for hashes in per_text]),
        np.concatenate(per_text),
    )


class _TokenWindows:
    """Sliding windows over the texts of a block.

    The last window is aligned with the end of its text, so only short texts are padded.
    """

    def __init__(
        self, block: TextBlock, vocabulary: np.ndarray, options: ToxicityOptions
    ) -> None:
        words = Words.of(block)
        self._spellings, features, bounds = _extract_word_features(words)
        rows = lookup_indices(features, vocabulary)
        known_indices = np.flatnonzero(rows >= 0)
        self._rows = rows[known_indices]
        # Append a padding token that has no features.
        self._row_bounds = np.searchsorted(known_indices, np.append(bounds, bounds[-1]))
        n_words = np.diff(words.bounds)
        last_start = np.maximum(n_words - options.window, 0)
        counts = np.where(n_words > 0, -(-last_start // options.stride) + 1, 0)
        self.text_no = get_parent_indices(lengths_to_bounds(counts))
        self._number = concat_ranges(np.zeros_like(counts), counts)
        offsets = self._number * options.stride
        self._starts = words.bounds[self.text_no] + np.minimum(
            offsets, last_start[self.text_no]
        )
        self._lengths = np.minimum(n_words, options.window)[self.text_no]
        self._steps = np.arange(options.window)[:, None]

    def _words_in(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of the given windows, with -1 for padding, and a validity mask."""
        mask = self._steps < self._lengths[window_indices]
        token_ids = self._spellings.take(
            self._starts[window_indices] + self._steps, mode="clip"
        )
        return np.where(mask, token_ids, -1), mask

    def _embedding_rows(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding rows of the given tokens, and each row's index in ``token_ids``."""
        counts = np.diff(self._row_bounds)[token_ids]
        return self._rows[
            concat_ranges(self._row_bounds[token_ids], counts)
        ], get_parent_indices(lengths_to_bounds(counts))

    def logits(self, weights: Weights) -> np.ndarray:
        """Run the forward pass and return one logit per window."""
        row_tokens = get_parent_indices(self._row_bounds)
        vectors = _sum_rows_by_group(
            weights["embeddings"], self._rows, row_tokens, len(self._row_bounds) - 1
        )
        logits = np.empty(len(self.text_no), np.float32)
        for start in range(0, len(logits), _MAX_WINDOWS_PER_BATCH):
            batch = slice(start, start + _MAX_WINDOWS_PER_BATCH)
            token_ids, mask = self._words_in(batch)
            logits[batch] = compute_window_logits(
                weights, vectors.take(token_ids, axis=0), mask
            )
        return logits

    def worst(self, logits: np.ndarray) -> np.ndarray:
        """Return the indices of each text's top-k windows by logit."""
        return np.lexsort((-logits, self.text_no))[self._number < _TOP_K_WINDOWS]

    def gradients(
        self, weights: Weights, window_indices: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Backpropagate the loss through the given windows to all weights, including embeddings."""
        token_ids, mask = self._words_in(window_indices)
        unique_ids, inverse = np.unique(token_ids.ravel(), return_inverse=True)
        rows, row_tokens = self._embedding_rows(unique_ids)
        vectors = _sum_rows_by_group(
            weights["embeddings"], rows, row_tokens, len(unique_ids)
        )
        loss_grad_fn = partial(
            _compute_loss_gradient, text_no=self.text_no[window_indices], labels=labels
        )
        inputs = vectors[inverse.reshape(mask.shape)]
        grads, d_inputs = gradients(weights, inputs, mask, loss_grad_fn)
        d_vectors = _sum_rows_by_group(
            d_inputs.reshape(len(inverse), -1), slice(None), inverse, len(unique_ids)
        )
        d_embeddings = _sum_rows_by_group(
            d_vectors, row_tokens, rows, len(weights["embeddings"])
        )
        return grads | {"embeddings": d_embeddings}


def _sum_rows_by_group(
    matrix: np.ndarray,
    row_indices: np.ndarray | slice,
    group_ids: np.ndarray,
    n_groups: int,
) -> np.ndarray:
    """Sum the matrix rows at ``row_indices``, grouped by ``group_ids``."""
    sums = [
        np.bincount(group_ids, column[row_indices], n_groups)
        for column in matrix.T.astype(float)
    ]
    return np.stack(sums, axis=1, dtype=np.float32)


def _fit(
    model: ToxicityModel, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> None:
    options = model.options
    batches = [
        (
            _TokenWindows(TextBlock.of(texts[block_slice]), model.features, options),
            labels[block_slice],
        )
        for block_slice in iter_block_slices(texts, _TRAINING_BLOCK_BYTES)
    ]
    optimiser = Adam(model.weights, damping=1e-3)
    for iteration in range(options.n_visits):
        windows, batch_labels = batches[iteration % len(batches)]
        if not len(windows.text_no):
            continue
        logits = windows.logits(model.weights)
        for _ in range(_STEPS_PER_BLOCK):
            # Gumbel noise samples from the softmax: near-uniform at first, later the top windows.
            window_indices = windows.worst(logits + rng.gumbel(size=len(logits)))
            grads = windows.gradients(model.weights, window_indices, batch_labels)
            optimiser.step(
                grads, options.learning_rate * (1 - iteration / options.n_visits)
            )
