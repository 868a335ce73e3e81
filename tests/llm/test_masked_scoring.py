"""Tests for the masked language model's gradients, probabilities and training."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from starledger.llm import masked_scoring
from starledger.llm.masked_scoring import (
    ModelConfig,
    score_documents,
    train_masked_model,
    word_log_probabilities,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# A synthetic language of three-word phrases.
PHRASES = [generate_text(seed, 3) for seed in range(16)]


def sentence(seed: int) -> str:
    return " ".join(random.Random(seed).choices(PHRASES, k=60))


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        documents(
            spark, [*[(n, sentence(n)) for n in range(2_000)], (None, None), (0, "")]
        )
    )


def reference_class_log_probabilities(
    config: ModelConfig, weights: np.ndarray, window: np.ndarray
) -> np.ndarray:
    embeddings, hidden_weights, hidden_bias, class_weights, class_bias = config.split(
        weights.astype(float)
    )
    logits = (
        class_weights
        @ np.maximum(
            hidden_weights @ embeddings[window].reshape(-1, 1) + hidden_bias, 0
        )
        + class_bias
    )
    return (logits - np.log(np.exp(logits).sum()))[:, 0]


def test_gradient_matches_finite_differences():
    config = ModelConfig(reach=1, embedding=2, hidden=3, own_inputs=2, own_classes=1)
    rng = np.random.default_rng(1)
    weights = rng.normal(size=sum(map(math.prod, config.layers)))
    windows = rng.integers(5, size=(9, 2))
    classes = rng.integers(65, size=9)

    def loss(params: np.ndarray) -> float:
        return -np.mean(
            [
                reference_class_log_probabilities(config, params, window)[target]
                for window, target in zip(windows, classes)
            ]
        )

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert masked_scoring.loss_gradient(
        config, weights, windows, classes
    ) == pytest.approx(numerical_gradient, abs=1e-6)


def test_score_equals_sum_of_masked_word_log_probabilities(spark, model):
    config, vocabulary, weights = model
    assert np.bincount(
        vocabulary.classes, np.exp(vocabulary.log_shares)
    ) == pytest.approx(1, abs=1e-4)
    texts = [*EDGE_CASE_TEXTS, sentence(-1), " ".join(map(sentence, range(12)))]
    expected = {}
    for doc_id, text in enumerate(texts):
        tokens, _ = masked_scoring.tokenize_texts(pa.array([text], pa.string()))
        inputs = np.pad(vocabulary.inputs[tokens], 2, constant_values=config.edge)
        expected[doc_id] = sum(
            reference_class_log_probabilities(
                config, weights, np.delete(inputs[i : i + 5], 2)
            )[vocabulary.classes[token]]
            + vocabulary.log_shares[token]
            for i, token in enumerate(tokens)
        )
    scores = collect_by_id(
        score_documents(documents(spark, enumerate(texts)), model),
        "pseudo_log_likelihood",
    )
    assert scores == pytest.approx(expected, rel=1e-3, abs=1e-3)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    words = sentence(9_999).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    perplexities = collect_by_id(
        score_documents(documents(spark, rows), model), "pseudo_perplexity"
    )
    assert perplexities[1] < 1.5 and perplexities[2] > 48


def test_predictions_use_bidirectional_context(model):
    scores, _ = word_log_probabilities(model, pa.array([sentence(9_998)]))
    # A phrase's first word is predictable only from right context, and its last word only from left context.
    assert min(scores[0::3].mean(), scores[2::3].mean()) > math.log(0.7)


def test_handles_edge_case_rows_column_conflicts_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(None, None), (1, "?!"), *[(2, PHRASES[0])] * 2]), "N_TOKENS"
    )
    null_row, _, phrase_row, duplicate_row = (
        score_documents(docs, model).orderBy("doc_id").collect()
    )
    assert (
        null_row.n_tokens,
        null_row.pseudo_log_likelihood,
        null_row.pseudo_perplexity,
    ) == (0, 0, None)
    assert phrase_row == duplicate_row and (
        phrase_row.n_tokens,
        phrase_row.version,
    ) == (3, "mine")
    untrained_model = train_masked_model(documents(spark, []))
    assert score_documents(documents(spark, []), untrained_model).collect() == []
    assert collect_by_id(score_documents(docs, untrained_model), "pseudo_perplexity")[
        2
    ] == pytest.approx(2**21, rel=1e-3)
