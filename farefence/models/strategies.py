"""Detect pricing strategies by clustering operators with similar pricing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    sqrt,
    stddev_pop,
    transform,
    zip_with,
)

from farefence.functions.numeric import round_for_comparison
from farefence.sources.workspace import materialize

STRATEGY_FEATURES = (
    "price_level",
    "discount_share",
    "weekend_lift",
    "late_lift",
    "change_share",
)

_POINTS_PER_TASK = 100_000
_MIN_TASKS = 4


def cluster_operators(
    profiles: DataFrame, num_clusters: int = 4, num_starts: int = 3
) -> DataFrame:
    """Return each operator's k-means cluster, the cluster size and the distance to its centroid.

    Uses the lowest-cost model from ``num_starts`` seeded runs. The result is deterministic.
    """
    points, num_operators = _standardise(materialize(profiles))
    k = points.select("point").distinct().limit(num_clusters).count()
    if k < 2:
        return points.selectExpr(
            "operator_name",
            "0 AS cluster_id",
            f"{num_operators}L AS cluster_size",
            "0d AS centre_distance",
        )

    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    num_partitions = max(num_operators // _POINTS_PER_TASK, _MIN_TASKS)
    partitioned = points.repartition(
        num_partitions, "operator_name"
    ).sortWithinPartitions("operator_name")
    kmeans = KMeans(featuresCol="point", k=k, maxIter=300, tol=1e-9)
    models = (kmeans.setSeed(seed).fit(partitioned) for seed in range(num_starts))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    centroids, sizes = refine_clusters(
        points, [c.tolist() for c in best_model.clusterCenters()], k
    )

    cluster_id = col("cluster_id")
    size = lit(sizes)[cluster_id].cast("bigint").alias("cluster_size")
    return _assign_clusters(points, centroids).select(
        "operator_name", cluster_id, size, "centre_distance"
    )


def refine_clusters(
    points: DataFrame, centroids: list[list[float]], wanted: int
) -> tuple[list[list[float]], list[int]]:
    """Run k-means until it converges with ``wanted`` clusters; return their centroids and sizes.

    An empty or missing cluster is reseeded with the point furthest from its assigned centroid.
    """
    mean = array(
        *(
            round_for_comparison(avg(col("point")[axis]))
            for axis in range(len(centroids[0]))
        )
    )
    while True:
        clusters = (
            _assign_clusters(points, centroids)
            .groupBy("cluster_id")
            .agg(mean, count("*"))
        )
        _, new_centroids, sizes = map(
            list, zip(*sorted(clusters.collect()), strict=True)
        )
        if len(new_centroids) < wanted:
            furthest = (
                _assign_clusters(points, new_centroids)
                .orderBy(desc("centre_distance"), "point")
                .first()
            )
            new_centroids.append(furthest.point)
        elif new_centroids == centroids:
            return centroids, sizes
        centroids = new_centroids


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda x, y: (x - y) ** 2)
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return points.withColumn(
        "distances", transform(lit(centroids), euclidean_distance)
    ).selectExpr(
        "*",
        "array_min(distances) AS centre_distance",
        "int(array_position(distances, centre_distance) - 1) AS cluster_id",
    )


def _standardise(profiles: DataFrame) -> tuple[DataFrame, int]:
    """Return each operator's z-scored features as ``point``, and the number of operators."""
    moments = profiles.agg(
        count("*").alias("operators"),
        *(
            array(avg(feature), stddev_pop(feature)).alias(feature)
            for feature in STRATEGY_FEATURES
        ),
    ).first()
    coordinates = []
    for feature in STRATEGY_FEATURES:
        mean, stddev = moments[feature]
        z_score = (
            round_for_comparison((col(feature) - mean) / stddev)
            if stddev
            else lit(None)
        )
        coordinates.append(coalesce(z_score, lit(0.0)))
    return (
        profiles.select("operator_name", array(*coordinates).alias("point")),
        moments.operators,
    )
