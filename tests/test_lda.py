"""Tests for batched latent Dirichlet allocation against MLlib's per-document implementation."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import clustering
from pyspark.ml.linalg import Vectors

from starledger.operators.lda import LDA
from starledger.workspace import materialize


@pytest.mark.parametrize("share", [1.0, 0.5])
def test_topics_and_distributions_match_mllib_for_same_seed(spark, share):
    rng = random.Random(4)
    term_counts = [
        Counter(doc_id % 3 * 10 + rng.randrange(14) for _ in range(doc_id % 8))
        for doc_id in range(300)
    ]
    rows = [
        (doc_id, Vectors.sparse(40, dict(counts)))
        for doc_id, counts in enumerate(term_counts)
    ]
    docs_df = materialize(spark.createDataFrame(rows, ["id", "features"]).coalesce(3))
    params = dict(
        k=3,
        seed=7,
        maxIter=4,
        subsamplingRate=share,
        learningOffset=1e-9,
        topicConcentration=0.001,
    )
    actual = LDA(**params).fit(docs_df)
    expected = clustering.LDA(**params).fit(docs_df)

    np.testing.assert_allclose(
        actual.topics, expected.topicsMatrix().toArray(), rtol=1e-7
    )
    np.testing.assert_allclose(
        actual.prior, expected.estimatedDocConcentration().toArray(), rtol=1e-7
    )
    assert actual.leading_features(5) == [
        row.termIndices for row in expected.describeTopics(5).collect()
    ]
    np.testing.assert_allclose(
        [row.mix for row in sorted(actual.with_mix(docs_df).collect())],
        [
            row.topicDistribution.toArray()
            for row in sorted(expected.transform(docs_df).collect())
        ],
        rtol=1e-7,
    )
