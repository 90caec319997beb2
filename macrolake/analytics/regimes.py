"""K-means clustering of monthly labour and rate conditions into regimes, across all economies.

Spark's built-in k-means initialises from a sample that depends on the partitioning. To stay
deterministic, this implementation initialises from a histogram and updates centroids with exact sums.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from macrolake.measures import SCORE_TYPE, STRESS_SIGNS
from macrolake.operators.scoring import with_z_scores
from macrolake.sources.scratch import materialize

FEATURE_MEASURES = {
    "z_unemployment": "unemployment_rate",
    "z_dff": "dff_avg",
    "z_spread": "t10y2y_avg",
}

_STRESS_DIRECTION = np.array(
    [STRESS_SIGNS[measure] for measure in FEATURE_MEASURES.values()]
)

# The histogram has at most 33 cells per axis (35,937 in total), regardless of the number of months.
_CELLS_PER_DEVIATION = 4
_MAX_CELL_INDEX = 16
_MAX_ITERATIONS = 100


def stress_regimes(
    fact: DataFrame, num_regimes: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Return each month's z-scores and regime, numbered from least to most stressed.

    Iteration stops once the fraction of months that would be reassigned is at most `tolerance`.
    """
    scores = [
        F.col(f"z_{measure}").cast(SCORE_TYPE).alias(feature)
        for feature, measure in FEATURE_MEASURES.items()
    ]
    points = materialize(
        with_z_scores(fact, FEATURE_MEASURES.values())
        .select("economy_id", "month_key", *scores)
        .dropna()
    )
    initial_centroids = _init_centroids(points, num_regimes)
    if not len(initial_centroids):
        return points.withColumn("regime", F.lit(1))
    centroids, cluster_means = _refine_centroids(
        points, initial_centroids, num_regimes, tolerance
    )
    regime_ids = (
        np.argsort(np.argsort(cluster_means @ _STRESS_DIRECTION, kind="stable")) + 1
    )
    return points.withColumn(
        "regime",
        F.get(F.lit(regime_ids.tolist()), _nearest_centroid(centroids)["index"]),
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct with the nearest centroid's squared `distance` and `index`."""

    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({feature} - ({coord!r}D), 2)"
            for feature, coord in zip(FEATURE_MEASURES, centroid)
        )

    candidates = (
        f"named_struct('distance', {build_distance_sql(centroid)}, 'index', {index})"
        for index, centroid in enumerate(centroids.tolist())
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _init_centroids(points: DataFrame, num_regimes: int) -> np.ndarray:
    """Initialise centroids by clustering a coarse histogram, so fewer full passes are needed."""
    cell_cols = [
        F.expr(
            f"least({_MAX_CELL_INDEX}, greatest(-{_MAX_CELL_INDEX},"
            f" floor({feature} * {_CELLS_PER_DEVIATION}))) AS cell_{feature}"
        )
        for feature in FEATURE_MEASURES
    ]
    histogram = points.groupBy(*cell_cols).agg(
        *(F.avg(feature).alias(feature) for feature in FEATURE_MEASURES), F.count("*")
    )
    cells = np.array(
        sorted(row[len(FEATURE_MEASURES) :] for row in histogram.collect()), dtype=float
    )
    if not len(cells):
        return cells
    cells = cells[np.argsort(cells[:, :-1] @ _STRESS_DIRECTION, kind="stable")]
    cell_means, weights = cells[:, :-1], cells[:, -1]
    labels = ((np.cumsum(weights) - weights / 2) / weights.sum() * num_regimes).astype(
        int
    )
    for _ in range(_MAX_ITERATIONS):
        centroids = np.array(
            [
                np.average(cell_means, axis=0, weights=weights * (labels == i))
                for i in np.unique(labels)
            ]
        )
        prev_labels, labels = labels, ((cell_means[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
    return centroids


def _refine_centroids(
    points: DataFrame, initial_centroids: np.ndarray, num_regimes: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm over all points and return the centroids and their cluster means.

    Each pass reassigns points to the previous pass's means, which tests the previous assignment
    for convergence. An empty cluster is reinitialised at the point farthest from its centroid.
    """
    centroids = initial_centroids
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        clusters = _summarise_clusters(points, centroids, prev_centroids)
        if sum(cluster.moved for cluster in clusters) <= tolerance * sum(
            cluster.size for cluster in clusters
        ):
            return prev_centroids, centroids
        prev_centroids = centroids[[cluster.centre for cluster in clusters]]
        centroids = np.array([cluster.mean for cluster in clusters], dtype=float)
        distance, *farthest_point = max(cluster.farthest for cluster in clusters)
        if len(clusters) < num_regimes and distance > 0:
            prev_centroids = None
            centroids = np.vstack([centroids, farthest_point])
    raise RuntimeError(f"The regimes did not settle within {_MAX_ITERATIONS} passes")


def _summarise_clusters(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> list[Row]:
    """Assign points to their nearest centroid and collect one summary row per non-empty cluster."""
    index = F.col("nearest.index")
    is_reassigned = (
        F.lit(True)
        if prev_centroids is None
        else _nearest_centroid(prev_centroids)["index"] != index
    )
    return sorted(
        points.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy(index.alias("centre"))
        .agg(
            F.count("*").alias("size"),
            F.count_if(is_reassigned).alias("moved"),
            F.array(*(F.avg(feature) for feature in FEATURE_MEASURES)).alias("mean"),
            F.max(F.array("nearest.distance", *FEATURE_MEASURES)).alias("farthest"),
        )
        .collect()
    )
