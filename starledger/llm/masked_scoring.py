"""Document scoring by masked pseudo-log-likelihood (Salazar et al., 2020).

A small neural network predicts a masked word from its left and right context. The softmax is
factored by word class (Goodman, 2001): the network predicts the class, and corpus counts give the
word's probability within it. The most frequent words each get their own class; the rest are
grouped by suffix.

Every word of the corpus is counted and trained on once. Each task trains a model replica on its
partition, and the replicas are averaged after each stage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from starledger.llm.common.arrays import (
    sizes_to_offsets,
    mix,
    offsets_to_row_indices,
    row_sums,
)
from starledger.llm.common.frames import (
    Columns,
    with_computed_columns,
    split_batches,
    sum_over_partitions,
)
from starledger.llm.common.words import PUNCTUATION_TRANSLATION, Words

_ENDING_BITS, _WORD_BITS = 6, 15
_ENDINGS = 1 << _ENDING_BITS
_TOKENS = 1 << (_ENDING_BITS + _WORD_BITS)
_SMOOTHING_COUNT = 0.01
_BATCH_TOKENS = 1024
_SHUFFLE_BUFFER_BYTES = 1 << 21


@dataclass(frozen=True)
class ModelConfig:
    """Network dimensions. The top `own_inputs` words get dedicated embeddings, the top `own_classes` dedicated classes."""

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    own_inputs: int = 2048
    own_classes: int = 64

    @property
    def edge(self) -> int:
        """The padding input ID for positions before and after a text."""
        return _ENDINGS + self.own_inputs

    @property
    def layers(self) -> list[tuple[int, int]]:
        """The shapes of the embeddings, the hidden weights and bias, and the output weights and bias."""
        num_classes = _ENDINGS + self.own_classes
        input_dim = 2 * self.reach * self.embedding
        hidden_dim = self.hidden
        return [
            (self.edge + 1, self.embedding),
            (hidden_dim, input_dim),
            (hidden_dim, 1),
            (num_classes, hidden_dim),
            (num_classes, 1),
        ]

    def split(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector into per-layer views."""
        offsets = sizes_to_offsets([rows * columns for rows, columns in self.layers])
        return [
            weights[start:end].reshape(shape)
            for start, end, shape in zip(offsets, offsets[1:], self.layers)
        ]


class Vocabulary(NamedTuple):
    """Lookup tables from each token to its input ID, class and within-class log-probability."""

    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray


class MaskedModel(NamedTuple):
    """A trained masked language model. Its size does not depend on the corpus."""

    shape: ModelConfig
    vocabulary: Vocabulary
    weights: np.ndarray


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token IDs and per-text offsets. A token ID packs a word's suffix hash above its full-word hash."""
    words = Words.of(texts, PUNCTUATION_TRANSLATION)
    suffixes = (
        words.folded[words.ends - 2].astype(np.uint64) << 8
        | words.folded[words.ends - 1]
    )
    suffix_hashes = (mix(suffixes) >> (64 - _ENDING_BITS)).view(np.int64)
    return suffix_hashes << _WORD_BITS | words.slots(_WORD_BITS), words.bounds


def _build_context_windows(
    input_ids: np.ndarray, offsets: np.ndarray, config: ModelConfig
) -> np.ndarray:
    """Return the input IDs to the left and right of each word, excluding the word itself."""
    padded = np.insert(input_ids, np.repeat(offsets, config.reach), config.edge)
    positions = np.arange(len(input_ids)) + config.reach * (
        offsets_to_row_indices(offsets) + 1
    )
    return np.column_stack(
        [
            padded[positions + shift]
            for shift in range(-config.reach, config.reach + 1)
            if shift
        ]
    )


def _forward(
    layers: list[np.ndarray], windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return embedded windows (one row each), then hidden activations and unnormalised class probabilities (one column each)."""
    embeddings, hidden_weights, hidden_bias, class_weights, class_bias = layers
    embedded = embeddings.take(windows, axis=0).reshape(len(windows), -1)
    hidden = np.maximum(hidden_weights @ embedded.T + hidden_bias, 0)
    logits = class_weights @ hidden
    logits += class_bias
    logits -= logits.max(axis=0)
    return embedded, hidden, np.exp(logits, out=logits)


def loss_gradient(
    config: ModelConfig, weights: np.ndarray, windows: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean negative log-likelihood of the masked words' classes."""
    embeddings, hidden_weights, _, class_weights, _ = layers = config.split(weights)
    embedded, hidden, grad_logits = _forward(layers, windows)
    grad_logits *= 1 / (len(classes) * grad_logits.sum(axis=0))
    grad_logits[classes, np.arange(len(classes))] -= 1 / len(classes)
    grad_hidden = (class_weights.T @ grad_logits) * (hidden > 0)
    grad_embeddings = np.zeros(embeddings.size, weights.dtype)
    flat_indices = (
        np.arange(embeddings.size).reshape(embeddings.shape).take(windows, axis=0)
    )
    np.add.at(
        grad_embeddings,
        flat_indices.reshape(-1),
        (grad_hidden.T @ hidden_weights).reshape(-1),
    )
    gradients = (
        grad_embeddings,
        grad_hidden @ embedded,
        grad_hidden.sum(axis=1),
        grad_logits @ hidden.T,
        grad_logits.sum(axis=1),
    )
    return np.concatenate(gradients, axis=None)


def _train_replica(
    model: MaskedModel, batches: Iterator[pa.RecordBatch], learning_rate: float
) -> tuple[np.ndarray, int]:
    """Run one Adagrad pass over the batches and return the updated weights and token count."""
    weights = model.weights.copy()
    squared_grad_sum = np.full_like(model.weights, 1e-5)
    rng, num_tokens = np.random.default_rng(0), 0
    for batch in split_batches(batches, _SHUFFLE_BUFFER_BYTES):
        tokens, offsets = tokenize_texts(batch["text"])
        order = rng.permutation(len(tokens))
        windows = _build_context_windows(
            model.vocabulary.inputs[tokens], offsets, model.shape
        ).take(order, axis=0)
        classes = model.vocabulary.classes[tokens][order]
        for start in range(0, len(tokens), _BATCH_TOKENS):
            minibatch = slice(start, start + _BATCH_TOKENS)
            gradient = loss_gradient(
                model.shape, weights, windows[minibatch], classes[minibatch]
            )
            squared_grad_sum += gradient * gradient
            weights -= learning_rate * gradient / np.sqrt(squared_grad_sum)
        num_tokens += len(tokens)
    return weights, num_tokens


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(_TOKENS, np.int64)
    for batch in split_batches(batches):
        np.add.at(counts, tokenize_texts(batch["text"])[0], 1)
    return counts


def _initialise_model(counts: np.ndarray, config: ModelConfig) -> MaskedModel:
    """Build an initial model that predicts the smoothed unigram distribution."""
    tokens_by_frequency = np.argsort(-counts, kind="stable")
    input_ids = (np.arange(_TOKENS) >> _WORD_BITS).astype(np.int32)
    classes = input_ids.astype(np.int16)
    input_ids[tokens_by_frequency[: config.own_inputs]] = _ENDINGS + np.arange(
        config.own_inputs
    )
    classes[tokens_by_frequency[: config.own_classes]] = _ENDINGS + np.arange(
        config.own_classes
    )
    class_counts = np.bincount(classes, counts + _SMOOTHING_COUNT)
    within_class_log_probs = np.log(
        (counts + _SMOOTHING_COUNT) / class_counts[classes]
    ).astype(np.float32)

    weights = np.zeros(sum(np.prod(config.layers, axis=1)), np.float32)
    rng = np.random.default_rng(0)
    embeddings, hidden_weights, _, _, class_bias = config.split(weights)
    embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
    hidden_weights[:] = rng.normal(
        0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
    )
    class_bias[:, 0] = np.log(class_counts / class_counts.sum())
    return MaskedModel(
        config, Vocabulary(input_ids, classes, within_class_log_probs), weights
    )


def train_masked_model(
    docs: DataFrame,
    config: ModelConfig = ModelConfig(),
    *,
    stages: int = 3,
    learning_rate: float = 0.1
) -> MaskedModel:
    """Train on every `text`, hash-splitting the documents across `stages` with a decaying `learning_rate`.

    Null texts and texts with no words are ignored, duplicate rows count each time, and empty input gives
    a uniform model. Training is deterministic for a given partitioning; repartitioning gives a similar model.
    """
    texts = docs.select("text")
    _, vocabulary, weights = _initialise_model(
        sum_over_partitions(texts, _count_tokens, _TOKENS), config
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def train_stage(stage: int, initial_weights: np.ndarray) -> np.ndarray:
        def compute_weighted_update(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            model = MaskedModel(
                config, Vocabulary(*broadcast_vocab.value), initial_weights
            )
            trained_weights, num_tokens = _train_replica(
                model, batches, learning_rate / (stage + 1)
            )
            return num_tokens * np.append(trained_weights - initial_weights, 1.0)

        stage_texts = texts.filter(pmod(xxhash64("text"), lit(stages)) == stage)
        sums = sum_over_partitions(
            stage_texts, compute_weighted_update, len(initial_weights) + 1
        )
        return (initial_weights + sums[:-1] / max(sums[-1], 1)).astype(np.float32)

    for stage_index in range(stages):
        weights = train_stage(stage_index, weights)
    broadcast_vocab.unpersist()
    return MaskedModel(config, vocabulary, weights)


def word_log_probabilities(
    model: MaskedModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the natural log of each word's probability given its context, and per-text offsets."""
    tokens, offsets = tokenize_texts(texts)
    windows = _build_context_windows(
        model.vocabulary.inputs[tokens], offsets, model.shape
    )
    classes = model.vocabulary.classes[tokens]
    layers = model.shape.split(model.weights)
    class_probs = np.empty(len(tokens))
    for start in range(0, len(tokens), _BATCH_TOKENS):
        minibatch = slice(start, start + _BATCH_TOKENS)
        exp_logits = _forward(layers, windows[minibatch])[2]
        class_probs[minibatch] = exp_logits[
            classes[minibatch], np.arange(exp_logits.shape[1])
        ] / exp_logits.sum(axis=0)
    return (
        np.log(np.maximum(class_probs, np.finfo(np.float32).tiny))
        + model.vocabulary.log_shares[tokens],
        offsets,
    )


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Append `n_tokens`, `pseudo_log_likelihood` (summed over all words) and `pseudo_perplexity`.

    Existing columns with those names are replaced. Scores depend only on the row's full `text`, so
    identical texts score the same regardless of other columns. A text that is null or has no words gets
    zero tokens, a log-likelihood of 0 and a null perplexity. Empty input returns an empty DataFrame.
    """
    config, vocabulary, weights = model
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def score_batch(texts: pa.Array) -> Columns:
        log_probs, offsets = word_log_probabilities(
            MaskedModel(config, Vocabulary(*broadcast_vocab.value), weights), texts
        )
        return np.diff(offsets), row_sums(log_probs, offsets)

    scored = with_computed_columns(
        docs, col("text"), score_batch, "n_tokens long, pseudo_log_likelihood double"
    )
    return scored.withColumn(
        "pseudo_perplexity", expr("exp(-try_divide(pseudo_log_likelihood, n_tokens))")
    )
