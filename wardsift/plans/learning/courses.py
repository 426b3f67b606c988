"""Cluster patients by the course of their Glasgow Coma Scale (GCS) scores using k-means."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.model.entities import GCS_SCORE
from wardsift.plans.course.scores import summarise_patient_scores
from wardsift.runtime.scratch import materialize
from wardsift.sources.mart import Mart

log = logging.getLogger(__name__)

_FEATURE_COLUMNS = ["gcs_first", "gcs_last", "gcs_lowest", "gcs_mean"]
_MIN_SCORES = 3

# Distances below this threshold are treated as floating-point summation error.
_CONVERGENCE_TOLERANCE = 1e-9

Point = Sequence[float]


class Centroid(NamedTuple):
    """The centre of a cluster and the number of patients in it."""

    gcs_first: float
    gcs_last: float
    gcs_lowest: float
    gcs_mean: float
    patients: int


@dataclass(frozen=True)
class CourseClusters:
    """Each patient's features and assigned `cluster_no`, which is an index into `courses`."""

    rows: DataFrame
    courses: Sequence[Centroid]


def cluster_courses(mart: Mart, num_clusters: int = 4, seed: int = 1) -> CourseClusters:
    """Cluster patients with at least three scores by their first, last, lowest and mean score.

    Clusters are never empty, and fewer than `num_clusters` are returned only if there are too few
    distinct feature vectors. Clusters are numbered by ascending mean score (worst to best).
    """
    summaries = summarise_patient_scores(mart.read(GCS_SCORE)).filter(
        F.col("scores") >= _MIN_SCORES
    )
    # Round the mean so that identical scores give the same point regardless of summation order.
    summaries = summaries.withColumn("gcs_mean", F.round("gcs_mean", 12))
    points = materialize(summaries.select("patient_id", *_FEATURE_COLUMNS), "points")
    if not points.count:
        return CourseClusters(points.rows.withColumn("cluster_no", F.lit(0)), [])

    vectors = points.rows.select(
        array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features")
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3).fit(vectors)
    centres = [tuple(centre.tolist()) for centre in model.clusterCenters()]
    centroids = _fill_empty_clusters(points.rows, centres, num_clusters)

    centres = sorted(centroids, key=lambda centre: centroids[centre].gcs_mean)
    courses = [centroids[centre] for centre in centres]
    log.info("typical courses: %s", courses)
    return CourseClusters(
        points.rows.withColumn("cluster_no", _nearest_centre_index(centres)), courses
    )


def _fill_empty_clusters(
    points: DataFrame, centres: Sequence[Point], num_clusters: int
) -> dict[Point, Centroid]:
    """Reseed clusters that k-means left uninitialized or empty, as can happen on small datasets.

    Each new cluster is seeded at the point farthest from its nearest centre. The centres are then
    recomputed until they converge.
    """
    centroids = _compute_centroids(points, centres)
    while len(centroids) < num_clusters:
        min_squared_distance = F.array_min(_squared_distances(list(centroids)))
        candidates = points.select(_FEATURE_COLUMNS).filter(
            min_squared_distance > _CONVERGENCE_TOLERANCE**2
        )
        farthest = candidates.orderBy(
            min_squared_distance.desc(), *_FEATURE_COLUMNS
        ).first()
        if farthest is None:
            break
        centroids = _iterate_until_converged(points, [*centroids, tuple(farthest)])
    return centroids


def _iterate_until_converged(
    points: DataFrame, centres: Sequence[Point]
) -> dict[Point, Centroid]:
    while True:
        centroids = _compute_centroids(points, centres)
        centres = [centroid[: len(_FEATURE_COLUMNS)] for centroid in centroids.values()]
        if all(
            math.dist(old, new) < _CONVERGENCE_TOLERANCE
            for old, new in zip(centroids, centres)
        ):
            return centroids


def _compute_centroids(
    points: DataFrame, centres: Sequence[Point]
) -> dict[Point, Centroid]:
    """Map each centre to the mean and size of its cluster, omitting empty clusters."""
    by_cluster = points.withColumn(
        "cluster_no", _nearest_centre_index(centres)
    ).groupBy("cluster_no")
    cluster_stats = by_cluster.agg(
        *map(F.avg, _FEATURE_COLUMNS), F.count("*")
    ).collect()
    return {
        centres[cluster_no]: Centroid(*stats)
        for cluster_no, *stats in sorted(cluster_stats)
    }


def _nearest_centre_index(centres: Sequence[Point]) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(centres: Sequence[Point]) -> Column:
    distances = (
        sum(
            (F.col(feature) - value) ** 2
            for feature, value in zip(_FEATURE_COLUMNS, centre)
        )
        for centre in centres
    )
    return F.array(*distances)
