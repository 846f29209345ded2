"""K-means segmentation of doctors by their certificate practice.

A single k-means run often converges to a poor local optimum. Multiple restarts are therefore run on a fixed-size
histogram, and only the best result is refined on the full data, which takes one or two passes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    hypot,
    struct,
    try_divide,
)

from caretally.functions.predicates import all_not_null
from caretally.plans.certificates.records import is_issued, is_required
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table

DOCTOR_SEGMENTS = Table("doctor_practice_segments/doctors")
SEGMENT_SUMMARY = Table("doctor_practice_segments/segments")

SHARE_COLUMNS = ("required_share", "missing_share")
MIN_REQUIRED_VISITS = 5

_HISTOGRAM_BINS = 100
_STARTS, _STEPS_PER_START = 20, 100

# Refinement stops when at most this fraction of doctors would be reassigned to another segment.
_CONVERGENCE_TOLERANCE = 0.001

Point = tuple[float, float]


def compute_practice_shares(certificates: DataFrame) -> DataFrame:
    """Compute each doctor's share of visits that require a certificate, and the share of those that lack one."""
    counts = (
        certificates.where(all_not_null(["org_id", "doctor"]))
        .groupBy("org_id", "doctor")
        .agg(
            count("*").alias("visits"),
            count_if(is_required()).alias("required"),
            count_if(is_required() & ~is_issued()).alias("missing"),
        )
    )
    return counts.where(col("required") >= MIN_REQUIRED_VISITS).select(
        "org_id",
        "doctor",
        try_divide("required", "visits").alias("required_share"),
        try_divide("missing", "required").alias("missing_share"),
    )


def fit_segment_centroids(doctors: DataFrame, num_segments: int) -> list[Point]:
    """Fit centroids that split the doctors into non-empty segments, ordered by each segment's mean missing share."""
    bin_keys = [floor(col(share) * _HISTOGRAM_BINS) for share in SHARE_COLUMNS]
    histogram = (
        doctors.groupBy(*bin_keys)
        .agg(count("*").alias("doctors"), *_mean_share_aggs())
        .select("doctors", *SHARE_COLUMNS)
    )
    bins = np.array(sorted(histogram.collect()))
    if not len(bins):
        return []

    centroids = _select_initial_centroids(bins[:, 1:], bins[:, 0], num_segments)
    while True:
        clusters = _summarize_clusters(doctors, centroids)
        means = [
            (cluster.required_share, cluster.missing_share) for cluster in clusters
        ]
        cluster_to_split = next(
            (cluster for cluster in clusters if cluster.lowest != cluster.highest), None
        )
        if len(clusters) < num_segments and cluster_to_split:
            means.pop(clusters.index(cluster_to_split))
            means += [tuple(cluster_to_split.lowest), tuple(cluster_to_split.highest)]
        elif (
            len(clusters) == len(centroids)
            and _reassigned_fraction(doctors, centroids, means)
            <= _CONVERGENCE_TOLERANCE
        ):
            sorted_clusters = sorted(
                clusters,
                key=lambda cluster: (cluster.missing_share, cluster.required_share),
            )
            return [centroids[cluster.segment - 1] for cluster in sorted_clusters]
        centroids = means


def nearest(centroids: list[Point]) -> Column:
    """Return the 1-based index of the centroid nearest to a doctor's shares."""
    required, missing = map(col, SHARE_COLUMNS)
    distances = array(*(hypot(required - x, missing - y) for x, y in centroids)).cast(
        "array<double>"
    )
    return array_position(distances, array_min(distances)).cast("int")


def doctor_practice_segments(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    segments: int = 3,
) -> DataFrame:
    """Cluster doctors by how often their visits require a certificate and how often they omit it, to target training.

    A higher ``segment`` means a higher omission rate. Each segment's means and size are written to a summary table.
    """
    run = Run(spark, input_dir, settings)
    doctors = materialize(compute_practice_shares(run.table("certificates")))
    segmented = doctors.withColumn(
        "segment", nearest(fit_segment_centroids(doctors, segments))
    )
    summary = segmented.groupBy("segment").agg(
        count("*").alias("doctors"), *_mean_share_aggs()
    )
    return run.publish_all({DOCTOR_SEGMENTS: segmented, SEGMENT_SUMMARY: summary})[
        DOCTOR_SEGMENTS
    ]


def _mean_share_aggs() -> list[Column]:
    """Return aggregates for the mean shares, using decimals so that the result does not depend on row order."""
    return [
        avg(col(share).cast("decimal(24, 20)")).cast("double").alias(share)
        for share in SHARE_COLUMNS
    ]


def _summarize_clusters(doctors: DataFrame, centroids: list[Point]) -> list[Row]:
    """Collect each non-empty cluster's mean shares and its lexicographically smallest and largest points."""
    bound_aggs = F.min(struct(*SHARE_COLUMNS)).alias("lowest"), F.max(
        struct(*SHARE_COLUMNS)
    ).alias("highest")
    return sorted(
        doctors.groupBy(nearest(centroids).alias("segment"))
        .agg(*_mean_share_aggs(), *bound_aggs)
        .collect()
    )


def _reassigned_fraction(
    doctors: DataFrame, old_centroids: list[Point], new_centroids: list[Point]
) -> float:
    return doctors.agg(
        avg((nearest(old_centroids) != nearest(new_centroids)).cast("int"))
    ).first()[0]


def _select_initial_centroids(
    points: np.ndarray, weights: np.ndarray, num_segments: int
) -> list[Point]:
    """Run weighted k-means on the histogram with random restarts and return the centroids with the lowest inertia."""
    rng, results = np.random.default_rng(0), []
    for _ in range(_STARTS):
        centroids = rng.choice(points, min(num_segments, len(points)), replace=False)
        for _ in range(_STEPS_PER_START):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            means = np.array(
                [
                    np.average(points, 0, weights * (labels == label))
                    for label in np.unique(labels)
                ]
            )
            if np.array_equal(means, centroids):
                break
            centroids = means
        results.append((weights @ squared_distances.min(axis=1), centroids.tolist()))
    return [tuple(centroid) for centroid in min(results)[1]]
