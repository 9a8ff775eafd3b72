"""Cluster accounts by their hour-of-day login distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
    zip_with,
)

from gatehouse.functions.times import hour_of_day
from gatehouse.operators.log_rows import successful_logins
from gatehouse.scratch import materialize, create_scratch_folder
from gatehouse.sources.tables import read_log

HOURS = range(24)


def build_hourly_profiles(log: DataFrame, min_logins: int) -> DataFrame:
    """Build a 24-hour login distribution (``profile``) per account with at least ``min_logins``."""
    logins = successful_logins(log).withColumn("hour", hour_of_day(col("login_time")))
    n_logins = count("*")
    shares = array(*(count_if(col("hour") == hour) / n_logins for hour in HOURS))
    profiles = logins.groupBy("user_id").agg(
        n_logins.alias("n_logins"), shares.alias("profile")
    )
    return profiles.where(col("n_logins") >= min_logins)


def _squared_distance(left: str, right: str) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _has_distinct_profiles() -> Column:
    return F.min("profile") != F.max("profile")


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    profile = col("profile")
    return assignments.groupBy("cluster_no").agg(
        count("*").alias("n_users"),
        array(*(avg(profile[hour]) for hour in HOURS)).alias("mean_profile"),
        _has_distinct_profiles().alias("is_mixed"),
    )


def cluster_habits(
    log: DataFrame,
    centroids_path: str,
    n_clusters: int = 4,
    min_logins: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Cluster account profiles with k-means, and save the centroids."""
    profiles = materialize(build_hourly_profiles(log, min_logins))
    assignments = profiles.withColumn("cluster_no", lit(0))
    # MLlib's k-means requires at least two distinct points.
    if profiles.agg(_has_distinct_profiles()).first()[0]:
        points = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            k=n_clusters, predictionCol="cluster_no", maxIter=100, seed=seed
        )
        assignments = kmeans.fit(points).transform(points)

    while True:
        # There is one centroid per cluster, so the table is always small enough to broadcast.
        centroids = materialize(_compute_centroids(assignments))
        scored = assignments.join(broadcast(centroids), "cluster_no")
        scored = scored.withColumn(
            "distance", _squared_distance("profile", "mean_profile")
        )
        empty_clusters = set(range(n_clusters)) - {
            row.cluster_no for row in centroids.collect()
        }
        outlier = (
            scored.where("is_mixed").orderBy(desc("distance")).first()
            if empty_clusters
            else None
        )
        if outlier is None:
            break
        # K-means can leave a cluster empty. Reseed it with the profile farthest from its centroid.
        reassigned = when(col("profile") == lit(outlier.profile), min(empty_clusters))
        assignments = assignments.withColumn(
            "cluster_no", reassigned.otherwise(col("cluster_no"))
        )

    centroids.drop("is_mixed").write.parquet(centroids_path)
    return scored.select("user_id", "n_logins", "cluster_no", "distance")


def user_habit_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each regularly active account's cluster and squared distance to its centroid.

    A centroid provides the expected login hours for accounts with too little history of their own.
    """
    centroids_path = f"{output_dir or create_scratch_folder(spark)}/mean_profiles"
    return cluster_habits(read_log(spark, data_dir), centroids_path)
