"""Latent Dirichlet allocation (LDA) with inference vectorised over Arrow batches of documents.

MLlib's online optimiser processes one document at a time, so on short texts its runtime is dominated
by allocating tiny matrices. This estimator implements the same algorithm (Hoffman, Blei and Bach, 2010)
with the same random draws, so both produce the same model for a given seed.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml import clustering
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, unwrap_udt

# Pickle this module by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A document has converged once the mean absolute change in its topic weights is at most this.
TOLERANCE = 1e-3
# Topic weights are initialised from a gamma distribution with this shape and mean 1.
INIT_GAMMA_SHAPE = 100.0
# A fitted MLlib model initialises inference for every document with this seed, regardless of the training seed.
MIX_SEED = 1_421_925_485
# Added to a word's total probability across topics, which may underflow to zero.
_MIN_PROBABILITY = 1e-100
_EVEN_BERNOULLI = np.array(
    [1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6]
)
_DIGAMMA_SERIES = (_EVEN_BERNOULLI / np.arange(2, 16, 2))[::-1]


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma as the asymptotic series at x + 6 minus six recurrence terms, combined in one fraction."""
    inverse = 1 / (x + 6)
    endpoint_product = x * (x + 5)
    inverse_squared = inverse * inverse
    series = _DIGAMMA_SERIES[0] * inverse_squared
    for coefficient in _DIGAMMA_SERIES[1:]:
        series += coefficient
        series *= inverse_squared
    correction = (
        ((3 * endpoint_product + 20) * endpoint_product + 24)
        * (2 * x + 5)
        / (((endpoint_product + 10) * endpoint_product + 24) * endpoint_product)
    )
    return -(np.log(inverse) + 0.5 * inverse + series + correction)


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 6
    series = (
        np.polyval([*_EVEN_BERNOULLI[::-1], 1], shifted**-2) / shifted
        + 0.5 / shifted**2
    )
    return series + sum((x + offset) ** -2 for offset in range(6))


def _dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Compute E[log theta] for theta ~ Dirichlet(column), for each column of `weights`."""
    return _digamma(weights) - _digamma(weights.sum(axis=0, keepdims=True))


def _compute_word_probabilities(topics: np.ndarray) -> np.ndarray:
    """Compute exp(E[log beta]), the geometric mean word probabilities, with shape (topics, features)."""
    return np.ascontiguousarray(np.exp(_dirichlet_expectation(topics)).T)


class _BagOfWordsBatch(NamedTuple):
    """Flattened feature indices and counts for a batch of documents, with the number of entries per document."""

    sizes: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> Self:
        indices = vectors.field("indices")
        values = vectors.field("values")
        return cls(
            indices.value_lengths().to_numpy(),
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def padded(self, doc_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the features and zero-padded counts of the selected documents, with shape (words, documents)."""
        sizes = self.sizes[doc_indices]
        word_offsets = np.arange(sizes.max())[:, None]
        flat_indices = (
            self.sizes.cumsum()[doc_indices]
            - sizes
            + np.minimum(word_offsets, sizes - 1)
        )
        return self.features[flat_indices], self.counts[flat_indices] * (
            word_offsets < sizes
        )


class _DocumentGroup(NamedTuple):
    """Documents of similar length: `counts` (words, documents) and per-topic word probabilities in `chances`."""

    counts: np.ndarray
    chances: np.ndarray

    def words_per_topic(self, topic_probs: np.ndarray) -> np.ndarray:
        normaliser = (
            np.einsum("twd,td->wd", self.chances, topic_probs) + _MIN_PROBABILITY
        )
        return topic_probs * np.einsum(
            "twd,wd->td", self.chances, self.counts / normaliser
        )

    def only(self, mask: np.ndarray) -> Self:
        return (
            self
            if mask.all()
            else self._make(values.compress(mask, axis=-1) for values in self)
        )


def _split_by_group(
    groups: list[_DocumentGroup], doc_values: np.ndarray
) -> Iterator[tuple[_DocumentGroup, np.ndarray]]:
    end = 0
    for group in groups:
        start, end = end, end + group.counts.shape[1]
        yield group, doc_values[..., start:end]


def _infer_topic_weights(
    bow: _BagOfWordsBatch,
    word_probs: np.ndarray,
    prior: np.ndarray,
    init_weights: np.ndarray,
) -> np.ndarray:
    """Iterate topic weights to convergence, with shape (topics, documents). Empty documents get zero weights."""
    result = np.zeros((len(prior), len(bow.sizes)))
    non_empty_indices = np.flatnonzero(bow.sizes)
    doc_indices = non_empty_indices[np.argsort(bow.sizes[non_empty_indices])]
    size_buckets = np.ceil(np.log2(bow.sizes[doc_indices]))
    padded = [
        bow.padded(doc_indices[size_buckets == bucket])
        for bucket in np.unique(size_buckets)
    ]
    groups = [
        _DocumentGroup(counts, word_probs.take(features, axis=1))
        for features, counts in padded
    ]
    weights, active = init_weights[:, None].repeat(len(doc_indices), axis=1), np.ones(
        len(doc_indices), bool
    )
    while groups:
        group_probs = _split_by_group(groups, np.exp(_dirichlet_expectation(weights)))
        previous = weights
        weights = (
            np.hstack([group.words_per_topic(probs) for group, probs in group_probs])
            + prior[:, None]
        )
        converged = np.flatnonzero(
            active & ~(np.abs(weights - previous).mean(axis=0) > TOLERANCE)
        )
        result[:, doc_indices[converged]], active[converged] = (
            weights[:, converged],
            False,
        )
        # Compact lazily: keeping a few converged documents is cheaper than copying the rest on every iteration.
        if np.count_nonzero(active) < 0.75 * len(active):
            groups = [
                group.only(mask)
                for group, mask in _split_by_group(groups, active)
                if mask.any()
            ]
            doc_indices, weights, active = (
                doc_indices[active],
                weights.compress(active, axis=1),
                active[active],
            )
    return result


def _initialise_topic_weights(
    spark: SparkSession, seeds: Iterable[int], num_topics: int
) -> np.ndarray:
    """Draw one row of initial topic weights per seed, using the same random generator as MLlib."""
    distributions = spark._jvm.breeze.stats.distributions
    generator = spark._jvm.org.apache.commons.math3.random.MersenneTwister()
    gamma = distributions.Gamma(
        INIT_GAMMA_SHAPE, 1 / INIT_GAMMA_SHAPE, distributions.RandBasis(generator)
    )
    # Pass each seed as two 32-bit halves: Py4J would send a small seed as an int, which gives different draws.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    rows = []
    for seed in seeds:
        seed_halves[0], seed_halves[1] = np.array([seed], ">i8").view(">i4").tolist()
        generator.setSeed(seed_halves)
        rows.append([gamma.draw() for _ in range(num_topics)])
    return np.array(rows)


@dataclass(frozen=True)
class TopicModel:
    """An LDA model: the `topics` weight matrix with shape (features, topics) and the document-topic `prior`."""

    topics: np.ndarray
    prior: np.ndarray

    def leading_features(self, n: int) -> list[list[int]]:
        """Return the top `n` feature indices of each topic, by descending weight."""
        return np.argsort(-self.topics, axis=0, kind="stable")[:n].T.tolist()

    def with_mix(self, documents: DataFrame) -> DataFrame:
        """Replace the sparse `features` with the topic distribution `mix`, which sums to 1 (all zeros if no words)."""
        spark = documents.sparkSession
        prior = self.prior
        passthrough_df = documents.drop("features")
        word_probs_bc = spark.sparkContext.broadcast(
            _compute_word_probabilities(self.topics)
        )
        (init_weights,) = _initialise_topic_weights(spark, [MIX_SEED], len(prior))

        def infer_distributions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = _infer_topic_weights(
                    _BagOfWordsBatch.of(batch["features"]),
                    word_probs_bc.value,
                    prior,
                    init_weights,
                )
                probs = np.divide(
                    weights, weights.sum(axis=0), out=weights, where=weights > 0
                ).T.ravel()
                distributions = pa.ListArray.from_arrays(
                    np.arange(0, len(probs) + 1, len(prior), dtype=np.int32), probs
                )
                yield batch.drop_columns("features").append_column("mix", distributions)

        schema = passthrough_df.withColumn(
            "mix", lit(None).cast("array<double>")
        ).schema
        return documents.withColumn("features", unwrap_udt("features")).mapInArrow(
            infer_distributions, schema
        )


def _compute_sufficient_statistics(
    minibatch: DataFrame, model: TopicModel, init_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return expected feature-topic counts, summed log topic proportions and the number of non-empty documents."""
    (vocab_size, num_topics), prior = model.topics.shape, model.prior
    word_probs_bc = minibatch.sparkSession.sparkContext.broadcast(
        _compute_word_probabilities(model.topics)
    )
    topic_columns = [f"topic{topic}" for topic in range(num_topics)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The two slots after the features hold the log topic proportions and the document count.
        sums = np.zeros((num_topics, vocab_size + 2))
        for batch in batches:
            _, first_indices, sample_counts = np.unique(
                batch["document"].to_numpy(), return_index=True, return_counts=True
            )
            bow = _BagOfWordsBatch.of(batch["features"].take(first_indices))
            non_empty = bow.sizes > 0
            weights = _infer_topic_weights(
                bow,
                word_probs_bc.value,
                prior,
                init_weights[TaskContext.get().partitionId()],
            )
            log_probs = _dirichlet_expectation(weights[:, non_empty])
            sizes = bow.sizes[non_empty]
            sample_counts = sample_counts[non_empty]
            expected_counts = np.exp(log_probs).repeat(
                sizes, axis=1
            ) * word_probs_bc.value.take(bow.features, axis=1)
            expected_counts *= (
                bow.counts
                * sample_counts.repeat(sizes)
                / (expected_counts.sum(axis=0) + _MIN_PROBABILITY)
            )
            for topic in range(num_topics):
                sums[topic, :vocab_size] += np.bincount(
                    bow.features, expected_counts[topic], vocab_size
                )
            sums[:, vocab_size] += (log_probs * sample_counts).sum(axis=1)
            sums[:, vocab_size + 1] += sample_counts.sum()
        slots = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [slots, *sums.take(slots, axis=1)], ["slot", *topic_columns]
        )

    partial_sums = minibatch.mapInArrow(
        aggregate_partition,
        ", ".join(["slot long", *[f"{name} double" for name in topic_columns]]),
    )
    slot_totals = (
        partial_sums.groupBy("slot")
        .agg(*[F.sum(name).alias(name) for name in topic_columns])
        .toArrow()
    )
    word_probs_bc.destroy()
    totals = np.zeros((vocab_size + 2, num_topics))
    totals[slot_totals["slot"].to_numpy()] = np.column_stack(
        [slot_totals[name].to_numpy() for name in topic_columns]
    )
    return totals[:vocab_size], totals[vocab_size], totals[vocab_size + 1, 0]


def _update_prior(
    prior: np.ndarray, mean_log_probs: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior, only if every component stays positive."""
    gradient = mean_log_probs - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated_prior = prior - learning_rate * (gradient - correction) / hessian_diag
    return updated_prior if (updated_prior > 0).all() else prior


class LDA(clustering.LDA):
    """Online LDA over the sparse count vectors in `features`, with a learned document-topic prior.

    Supports the MLlib parameters `k`, `seed`, `maxIter`, `subsamplingRate`, `learningOffset`,
    `learningDecay` and `topicConcentration`. Each iteration is one Spark aggregation with a row per feature.
    """

    def _fit(self, dataset: DataFrame) -> TopicModel:
        spark = dataset.sparkSession
        num_topics = self.getK()
        sample_fraction = self.getSubsamplingRate()
        topic_word_prior = (
            self.getTopicConcentration()
            if self.isSet("topicConcentration")
            else 1 / num_topics
        )
        documents = dataset.select(
            monotonically_increasing_id().alias("document"),
            unwrap_udt("features").alias("features"),
        )
        corpus_size = documents.count()
        num_partitions = documents.rdd.getNumPartitions()
        # Random initialisation depends on the data only through the vocabulary size. It consumes one seed.
        untrained = clustering.LDA(k=num_topics, seed=self.getSeed(), maxIter=0).fit(
            dataset.limit(1)
        )
        model = TopicModel(
            untrained.topicsMatrix().toArray(),
            untrained.estimatedDocConcentration().toArray(),
        )
        seed_generator = spark._jvm.java.util.Random(self.getSeed())
        seed_generator.nextLong()
        for iteration in range(1, self.getMaxIter() + 1):
            minibatch = documents.sample(
                True, sample_fraction, seed_generator.nextLong()
            )
            seed = seed_generator.nextLong()
            init_weights = _initialise_topic_weights(
                spark, range(seed, seed + num_partitions), num_topics
            )
            counts, log_prob_sums, num_non_empty = _compute_sufficient_statistics(
                minibatch, model, init_weights
            )
            if num_non_empty:
                learning_rate = (
                    self.getLearningOffset() + iteration
                ) ** -self.getLearningDecay()
                batch_estimate = (
                    counts * (corpus_size / math.ceil(sample_fraction * corpus_size))
                    + topic_word_prior
                )
                prior = _update_prior(
                    model.prior, log_prob_sums / num_non_empty, learning_rate
                )
                model = TopicModel(
                    (1 - learning_rate) * model.topics + learning_rate * batch_estimate,
                    prior,
                )
        return model
