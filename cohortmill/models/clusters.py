"""K-means clustering of finished sittings by their score profiles."""

import logging
import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.names import quoted
from cohortmill.models.store import load_fields
from cohortmill.operators.bounded import collect_bounded
from cohortmill.operators.scaling import Scale, fit_scales
from cohortmill.scores.catalogue import Catalogue, sitting_scores
from cohortmill.sources.workspace import materialize

log = logging.getLogger(__name__)

CLUSTERS = 4
# Convergence threshold for the movement of a centre, in standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100
MICROCLUSTERS_PER_CLUSTER = 10
NUM_STARTS = 50


@dataclass(frozen=True)
class ProfileModel:
    """Scaling parameters for the non-constant core scores, and centres by descending cluster size."""

    scales: list[Scale]
    centres: list[list[float]]

    def assign(self, sitting_scores: DataFrame) -> DataFrame:
        """Assign each finished sitting to its nearest cluster."""
        finished = sitting_scores.dropna(subset=[scale.column for scale in self.scales])
        assigned = finished.withColumn("to", _nearest_centre(self.scales, self.centres))
        return assigned.select("sitting_id", "to.cluster_no", "to.sq_distance")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the most recently saved model from a directory."""
        fields = load_fields(spark, model_dir)
        return cls([Scale(**scale) for scale in fields["scales"]], fields["centres"])


def cluster_profiles(
    results: DataFrame, catalogue: Catalogue, n_clusters: int = CLUSTERS, seed: int = 0
) -> tuple[DataFrame, ProfileModel]:
    """Run k-means on the standardised scores of sittings that have all core subtests.

    Returns each sitting's ``cluster_no`` and ``sq_distance`` to its cluster mean, along with the
    model. Near-identical sittings may produce fewer than ``n_clusters`` clusters.
    """
    columns = [subtest.column for subtest in catalogue.core]
    finished = materialize(
        sitting_scores(results, catalogue.core).dropna(subset=columns)
    )
    scales = list(fit_scales(finished, columns).values())
    if not scales:
        model = ProfileModel([], [[]])
        return model.assign(finished), model

    centres = _choose_initial_centres(finished, scales, n_clusters, seed)
    for _ in range(MAX_ITERATIONS):
        assigned = finished.withColumn(
            "group", _nearest_centre(scales, centres)["cluster_no"]
        )
        clusters = _summarise_clusters(assigned, scales, n_clusters)
        if all(
            math.dist(cluster.centre, centres[cluster.group]) <= TOLERANCE
            for cluster in clusters
        ):
            break
        centres = [cluster.centre for cluster in clusters]
    else:
        log.warning("The profiles had not settled after %d iterations", MAX_ITERATIONS)

    assignment = F.coalesce(
        *(
            F.when(
                F.col("group") == cluster.group,
                _distance(scales, cluster.centre, cluster_no),
            )
            for cluster_no, cluster in enumerate(clusters)
        )
    )
    members = assigned.select("sitting_id", assignment.alias("to"))
    model = ProfileModel(scales, [cluster.centre for cluster in clusters])
    return members.select("sitting_id", "to.cluster_no", "to.sq_distance"), model


def _choose_initial_centres(
    sittings: DataFrame, scales: list[Scale], n_clusters: int, seed: int
) -> list[list[float]]:
    """Pick the best of many random restarts, as one run often converges to a poor local optimum.

    The sittings are first reduced to a few dozen microclusters, and the restarts run on those.
    """
    features = sittings.select(
        array_to_vector(F.array(*(s.z() for s in scales))).alias("features")
    )
    micro_model = KMeans(
        k=n_clusters * MICROCLUSTERS_PER_CLUSTER, seed=seed, maxIter=2
    ).fit(features)
    sizes = np.array(micro_model.summary.clusterSizes)
    non_empty = np.flatnonzero(sizes)
    points = np.array(micro_model.clusterCenters())[non_empty]
    weights = sizes[non_empty]
    rng = np.random.default_rng(seed)
    runs = (
        _run_weighted_kmeans(points, weights, rng.permutation(points)[:n_clusters])
        for _ in range(NUM_STARTS)
    )
    _, centres = min(runs)
    return centres


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, list[list[float]]]:
    """Run k-means on a small set of weighted points and return the final cost and centres."""
    for _ in range(MAX_ITERATIONS):
        sq_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        labels = sq_distances.argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        new_centres = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return weights @ sq_distances.min(axis=1), centres.tolist()


def _summarise_clusters(
    assigned: DataFrame, scales: list[Scale], n_clusters: int
) -> list[Row]:
    """Collect the ``size`` and mean (``centre``) of each ``group``, by descending size."""
    stats = assigned.groupBy("group").agg(
        F.count("*").alias("size"),
        F.array(*(F.avg(s.z()) for s in scales)).alias("centre"),
    )
    return sorted(
        collect_bounded(stats, n_clusters, "clusters"),
        key=lambda row: (-row.size, row.centre),
    )


def _distance(scales: list[Scale], centre: list[float], cluster_no: int) -> Column:
    # The sum is rebuilt every iteration, so use a SQL string to send it to the JVM in one call.
    sq_diffs = [
        f"pow(({quoted(scale.column)} - {scale.mean}D) / {scale.deviation}D - {coordinate}D, 2)"
        for scale, coordinate in zip(scales, centre)
    ]
    sq_distance = F.expr(" + ".join(["0D", *sq_diffs])).alias("sq_distance")
    return F.struct(sq_distance, F.lit(cluster_no).alias("cluster_no"))


def _nearest_centre(scales: list[Scale], centres: list[list[float]]) -> Column:
    return F.array_min(
        F.array(*(_distance(scales, centre, i) for i, centre in enumerate(centres)))
    )
