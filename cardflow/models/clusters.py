"""K-means clustering of users by payment behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop, struct

from cardflow.concurrency import map_concurrently
from cardflow.functions.labels import is_successful, all_not_null
from cardflow.functions.times import hour_of_day
from cardflow.workspace import materialize

# Each feature is the mean of its expression over a user's purchases.
FEATURES = {
    "mean_log_amount": "log1p(amount)",
    "online_share": "int(use_chip <=> 'Online')",
    "morning_share": "int(hour < 12)",
    "evening_share": "int(hour >= 18)",
}

# A standard deviation this small is just floating-point error on a constant feature.
_NO_SPREAD = 1e-12


def user_features(transactions: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each user with a successful purchase at a valid time."""
    return (
        transactions.withColumn("hour", hour_of_day())
        .filter(is_successful() & all_not_null("user", "hour") & (col("amount") > 0))
        .groupBy("user")
        .agg(
            *(
                avg(expr(expression)).alias(name)
                for name, expression in FEATURES.items()
            )
        )
    )


def cluster_users(
    transactions: DataFrame, num_clusters: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Return each user's features and `cluster`, using k-means on the standardised features.

    K-means can converge to a poor local optimum, so the restart with the lowest cost is kept.
    """
    users = materialize(user_features(transactions), "user-features")
    # Cap the number of clusters at the number of distinct feature vectors.
    num_clusters = users.select(*FEATURES).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return users.withColumn("cluster", lit(0))

    feature_stats = users.agg(
        *(struct(avg(f), stddev_pop(f)).alias(f) for f in FEATURES)
    ).first()
    scaled_cols = []
    for name in FEATURES:
        mean, stddev = feature_stats[name]
        scaled_cols.append(
            (col(name) - mean) / stddev if stddev > _NO_SPREAD else lit(0.0)
        )
    user_vectors = users.withColumn("features", array_to_vector(array(*scaled_cols)))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01).fit(
            user_vectors
        )

    models = map_concurrently(
        transactions.sparkSession, range(num_restarts), fit_kmeans
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(user_vectors).select(
        *users.columns, col("prediction").alias("cluster")
    )
