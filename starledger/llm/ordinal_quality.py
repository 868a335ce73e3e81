"""An ordinal quality classifier: cumulative-link regression (McCullagh, 1980) on hashed text features.

All grades share one weight per feature, and ordered thresholds divide the score into grades:
`P(grade >= grades[k + 1]) = sigmoid(score - thresholds[k])`.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from starledger.llm.common.arrays import (
    from_binary,
    concat_row_values,
    mix,
    offsets_to_row_indices,
    row_value_counts,
    iter_row_slices,
    row_sums,
    to_binary,
)
from starledger.llm.common.frames import (
    Columns,
    with_computed_columns,
    compute_in_single_task,
)
from starledger.llm.common.words import (
    PUNCTUATION_TRANSLATION,
    SPACE,
    Words,
    hash_spans,
)
from starledger.operators.joins import balanced_join

FEATURE_BITS = 22
MAX_TRAINING_SAMPLES = 20_000

# A stem is a fixed-length byte prefix of a word, which lets the model generalise to the word's other forms.
STEM_BYTES = (5, 7)
# Long texts contain nearly every stem and punctuation mark by chance, so require one occurrence per this many words.
WORDS_PER_STEM, WORDS_PER_MARK = 128, 4

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 10_000
# Training processes the examples in blocks of this many features to limit memory overhead.
_BLOCK_FEATURES = 1 << 16


class OrdinalModel(NamedTuple):
    """The sorted `grades`, the `thresholds` between them, and the `weights` of the selected `features`."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def _hash_to_feature_indices(values: np.ndarray) -> np.ndarray:
    return (mix(values) >> (64 - FEATURE_BITS)).view(np.int64)


def _is_punctuation(words: Words) -> np.ndarray:
    return (words.folded == SPACE) & (words.original > SPACE)


def _select_frequent_values(
    words: Words, positions: np.ndarray, values: np.ndarray, words_per_occurrence: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the values at these buffer positions, keeping those seen at least once per `words_per_occurrence` words of a text."""
    features, counts, offsets = row_value_counts(
        _hash_to_feature_indices(values), np.searchsorted(positions, words.text_starts)
    )
    frequent_indices = np.flatnonzero(
        counts * words_per_occurrence
        >= np.diff(words.bounds)[offsets_to_row_indices(offsets)]
    )
    return features[frequent_indices], np.searchsorted(frequent_indices, offsets)


def _extract_stem_features(
    words: Words, stem_length: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = words.starts[words.ends - words.starts >= stem_length]
    return _select_frequent_values(
        words,
        starts,
        hash_spans(words.folded, starts, starts + stem_length),
        WORDS_PER_STEM,
    )


def _extract_punctuation_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    positions = np.flatnonzero(_is_punctuation(words))
    return _select_frequent_values(
        words,
        positions,
        hash_spans(words.original, positions, positions + 1),
        WORDS_PER_MARK,
    )


def _extract_style_features(
    words: Words, term_freqs: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bin each text's style statistics into hashed features, given the `term_freqs` of its distinct words."""
    word_counts = np.maximum(np.diff(words.bounds), 1)
    byte_counts = np.diff(words.text_starts)

    def compute_byte_fraction(mask: np.ndarray) -> np.ndarray:
        return (
            np.diff(np.searchsorted(np.flatnonzero(mask), words.text_starts))
            / byte_counts
        )

    stats = [
        np.log2(word_counts),
        row_sums(words.ends - words.starts, words.bounds) / word_counts,
        5 * np.diff(offsets) / word_counts,
        5 * row_sums((term_freqs == 1).astype(int), offsets) / word_counts,
        5
        * np.sqrt(
            compute_byte_fraction(
                (words.folded != SPACE) & (words.folded != words.original)
            )
        ),
        5 * np.sqrt(compute_byte_fraction(_is_punctuation(words))),
        5
        * np.sqrt(
            compute_byte_fraction(
                (words.folded >= ord("0")) & (words.folded <= ord("9"))
            )
        ),
        10 * np.sqrt(compute_byte_fraction(words.original == ord("\n"))),
    ]
    # Use two staggered sets of bins so that nearby values share at least one bin.
    bins = np.column_stack(
        [stat + shift for stat in stats for shift in (0, 0.5)]
    ).astype(np.uint64)
    num_features = bins.shape[1]
    features = _hash_to_feature_indices(
        (bins + 1) * num_features + np.arange(num_features, dtype=np.uint64)
    )
    return features.reshape(-1), num_features * np.arange(len(offsets))


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed features (distinct words, frequent stems and punctuation, style statistics) and per-text offsets."""
    words = Words.of(texts, PUNCTUATION_TRANSLATION)
    word_features, term_freqs, offsets = row_value_counts(
        words.slots(FEATURE_BITS), words.bounds
    )
    stem_features = [
        _extract_stem_features(words, stem_length) for stem_length in STEM_BYTES
    ]
    features, offsets = concat_row_values(
        [
            (word_features, offsets),
            *stem_features,
            _extract_punctuation_features(words),
            _extract_style_features(words, term_freqs, offsets),
        ]
    )
    return features.astype(np.int32), offsets


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the objective stops decreasing."""
    (loss, gradient), history = objective(params), deque(maxlen=20)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = gradient.copy(), []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        param_delta, grad_delta = (
            history[-1]
            if history
            else (gradient, gradient * (1 + np.linalg.norm(gradient)))
        )
        direction *= (
            param_delta
            @ grad_delta
            / max(grad_delta @ grad_delta, np.finfo(float).tiny)
        )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        while not (trial := objective(params - direction))[0] <= loss - 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if loss - trial[0] <= _TOLERANCE * max(loss, 1):
            return params - direction
        if direction @ (gradient - trial[1]) > 0:
            history.append((-direction, trial[1] - gradient))
        params, (loss, gradient) = params - direction, trial
    raise ArithmeticError(
        f"The ordinal regression did not converge in {_MAX_ITERATIONS} steps"
    )


def _iter_feature_blocks(
    features: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each block's row slice, features and block-relative offsets."""
    for rows in iter_row_slices(offsets, _BLOCK_FEATURES):
        block_offsets = offsets[rows.start : rows.stop + 1]
        yield rows, features[
            block_offsets[0] : block_offsets[-1]
        ], block_offsets - block_offsets[0]


def _to_column_indices(
    features: np.ndarray, offsets: np.ndarray, selected_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map features to indices into the sorted `selected_features`, dropping the rest, and return them with new offsets."""
    positions = np.flatnonzero(np.isin(features, selected_features, kind="table"))
    columns = np.searchsorted(selected_features, features[positions]).astype(
        np.min_scalar_type(len(selected_features))
    )
    return columns, np.searchsorted(positions, offsets)


def _select_informative_features(
    features: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, min_g_statistic: float
) -> np.ndarray:
    """Select features whose documents fall below some threshold unusually often or rarely, by a likelihood-ratio test (G-test)."""

    def count_doc_freqs(row_mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(1 << FEATURE_BITS, np.min_scalar_type(2 * len(ranks)))
        for rows, block_features, block_offsets in _iter_feature_blocks(
            features, offsets
        ):
            np.add.at(
                counts,
                block_features[np.repeat(row_mask[rows], np.diff(block_offsets))],
                counts.dtype.type(1),
            )
        return counts

    def log_likelihood(num_below: np.ndarray, total: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(total, 1))
            for count in (num_below, total - num_below)
        )

    doc_freqs = count_doc_freqs(ranks >= 0)
    selected_features = []
    for is_below in (ranks <= rank for rank in range(ranks.max())):
        doc_freqs_below = count_doc_freqs(is_below)
        for block_start in range(0, len(doc_freqs), _BLOCK_FEATURES):
            observed_features = block_start + np.flatnonzero(
                doc_freqs[block_start : block_start + _BLOCK_FEATURES]
            )
            num_below, total = doc_freqs_below[observed_features].astype(
                int
            ), doc_freqs[observed_features].astype(int)
            gain = (
                log_likelihood(num_below, total)
                + log_likelihood(is_below.sum() - num_below, len(ranks) - total)
                - log_likelihood(is_below.sum(), len(ranks))
            )
            selected_features.append(observed_features[2 * gain >= min_g_statistic])
    return np.unique(np.concatenate(selected_features))


def fit_ordinal(
    features: np.ndarray,
    offsets: np.ndarray,
    ratings: np.ndarray,
    l2_penalty: float,
    min_g_statistic: float,
) -> OrdinalModel:
    """Fit a model by maximising the ratings' log-likelihood minus `l2_penalty` times half the sum of squared weights."""
    grades, ranks = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(0, int), np.zeros(0))
    selected_features = _select_informative_features(
        features, offsets, ranks, min_g_statistic
    )
    num_thresholds = len(grades) - 1
    blocks = [
        (rows, *_to_column_indices(block_features, block_offsets, selected_features))
        for rows, block_features, block_offsets in _iter_feature_blocks(
            features, offsets
        )
    ]

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.logaddexp(0, params[1:num_thresholds])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        cutpoints = np.array([-np.inf, *compute_thresholds(params), np.inf])
        scores = np.concatenate(
            [
                row_sums(weights.take(columns), block_offsets)
                for _, columns, block_offsets in blocks
            ]
        )
        upper = cutpoints[ranks + 1] - scores
        lower = cutpoints[ranks] - scores
        gaps = np.maximum(np.diff(cutpoints), 1e-12)[ranks]
        losses = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-gaps))
        )
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        grad_upper = -_sigmoid(-upper) - gap_term
        grad_lower = _sigmoid(lower) + gap_term
        grad_thresholds = (
            np.bincount(ranks, grad_upper)[:-1] + np.bincount(ranks, grad_lower)[1:]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.array(
            [1, *_sigmoid(params[1:num_thresholds])]
        )
        grad_weights = l2_penalty * weights
        for rows, columns, block_offsets in blocks:
            grad_weights -= np.bincount(
                columns,
                np.repeat(grad_upper[rows] + grad_lower[rows], np.diff(block_offsets)),
                len(weights),
            )
        return losses.sum() + l2_penalty * (weights @ weights) / 2, np.concatenate(
            [grad_threshold_params, grad_weights]
        )

    best_params = _minimise(
        objective, np.zeros(num_thresholds + len(selected_features))
    )
    return OrdinalModel(
        grades,
        compute_thresholds(best_params),
        selected_features,
        best_params[num_thresholds:],
    )


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_labelled: int = MAX_TRAINING_SAMPLES,
    l2_penalty: float = 0.3,
    min_g_statistic: float = 15.0,
) -> OrdinalModel:
    """Fit a model to `ratings`, which has a `doc_id` and a numeric `grade` (higher is better).

    At most `max_labelled` ratings are used, sampled by hash. A feature is selected only if its
    likelihood-ratio statistic reaches `min_g_statistic`, so the many rare words of a long text add no noise.
    Ratings with nulls or no matching document are ignored. Duplicate rows count once, while different
    grades or texts for the same ID count as separate examples.
    """
    valid_ratings = (
        ratings.selectExpr("doc_id", "double(grade) AS grade").dropna().distinct()
    )
    matched_ratings = balanced_join(
        valid_ratings, docs.select("doc_id"), ["doc_id"], "left_semi"
    )
    sample = matched_ratings.orderBy(xxhash64("doc_id"), "doc_id", "grade").limit(
        max_labelled
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    with_features = with_computed_columns(
        labelled,
        col("text"),
        lambda texts: [to_binary(*extract_hashed_features(texts))],
        "features binary",
    )
    # Reapply the row limit after the join, and sort so that floating-point rounding in the fit is reproducible.
    examples = (
        with_features.drop("text")
        .distinct()
        .orderBy("doc_id", "grade", "features")
        .limit(max_labelled)
    )

    def fit(table: pa.Table) -> OrdinalModel:
        return fit_ordinal(
            *from_binary(table["features"], np.int32),
            table["grade"].to_numpy(),
            l2_penalty,
            min_g_statistic,
        )

    return OrdinalModel(*compute_in_single_task(examples, fit))


def predict_tail_probabilities(
    model: OrdinalModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's score and `P(grade >= g)` for each grade `g` in the model."""
    columns, offsets = _to_column_indices(
        *extract_hashed_features(texts), model.features
    )
    scores = row_sums(model.weights[columns], offsets)
    return scores, _sigmoid(scores[:, None] - np.array([-np.inf, *model.thresholds]))


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    *,
    min_probability: float = 0.5,
) -> DataFrame:
    """Append `quality_score`, `expected_grade`, `tail_probability` (`P(grade >= min_grade)`) and `kept`.

    Existing columns with those names are replaced. A document is kept if its tail probability is at least
    `min_probability`. Scores depend only on the row's full `text`, so identical texts score the same
    regardless of other columns. A null text is treated as empty. A model trained on a single grade
    predicts it for every document; one trained on no ratings returns null predictions and keeps
    everything. Empty input returns an empty DataFrame.
    """

    def grade_batch(texts: pa.Array) -> Columns:
        if not len(model.grades):
            return [pa.nulls(len(texts))] * 3
        scores, tail_probs = predict_tail_probabilities(model, texts)
        expected_grades = (tail_probs * np.diff(model.grades, prepend=0)).sum(axis=1)
        return (
            scores,
            expected_grades,
            tail_probs[:, model.grades >= min_grade].max(axis=1, initial=0),
        )

    schema = "quality_score double, expected_grade double, tail_probability double"
    graded = with_computed_columns(docs, col("text"), grade_batch, schema)
    return graded.withColumn(
        "kept", coalesce(col("tail_probability") >= min_probability, lit(True))
    )
