"""Segment users by review activity and engagement received."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, greatest, lit

from starledger.operators.filters import filter_not_null
from starledger.plans.models.training import SEED, feature_vector, log_count
from starledger.workspace import materialize

NUM_SEGMENTS = 5
COUNTER_COLUMNS = ("review_count", "useful", "funny", "cool", "fans")


def cluster_users(users: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each user's counters and `segment`, using k-means on log-scaled counters.

    Segments are numbered from 0 in order of increasing activity. Many users have identical counters,
    so the model is trained on the distinct combinations, each weighted by its user count.
    """
    profiles = materialize(
        filter_not_null(users, "user_id")
        .groupBy("user_id")
        .agg(*[greatest(F.max(name), lit(0)).alias(name) for name in COUNTER_COLUMNS])
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features = feature_vector(*map(log_count, COUNTER_COLUMNS))
    estimator = KMeans(
        k=num_segments, weightCol="count", seed=SEED, maxIter=100, tol=1e-3
    )
    model = estimator.fit(
        profiles.groupBy(*COUNTER_COLUMNS).count().select(features, "count")
    )
    sort_keys = [
        (centroid.sum(), cluster_id)
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    cluster_to_segment = lit([sorted(sort_keys).index(key) for key in sort_keys])
    clustered = model.transform(profiles.select("*", features))
    return clustered.select(
        *profiles.columns, get(cluster_to_segment, "prediction").alias("segment")
    )
