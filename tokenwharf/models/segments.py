"""Segment addresses by behaviour using k-means on four log-transformed activity counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.analytics.activity import address_profiles
from tokenwharf.functions.addresses import is_account
from tokenwharf.sources.storage import ScratchSpace, materialize

COUNT_COLUMNS = ["sent", "received", "token_count", "active_days"]

# Target fraction of unexplained variance. A fit at or below it needs no further restarts.
_UNEXPLAINED = 0.25
# Fits above this fraction of unexplained variance are rejected.
_USELESS = 1 / 3
# Spark requires an iteration limit, but k-means always converges without one.
_UNTIL_CONVERGED = 2**31 - 1


def address_segments(
    transfers: DataFrame, segments: int = 8, patience: int = 5, seed: int = 0
) -> DataFrame:
    """Return each account with its `COUNT_COLUMNS` and zero-based `segment`.

    Most addresses share their counts with many others, so k-means runs on the distinct combinations, weighted
    by address count. This solves the same problem on far fewer rows. Each fit runs to convergence. Poor fits are
    restarted with new seeds until `patience` consecutive attempts show no improvement. Raises RuntimeError if
    the best fit has an empty cluster or leaves more than a third of the variance unexplained.
    """
    profiles = materialize(
        address_profiles(transfers)
        .filter(is_account("address"))
        .select("address", *COUNT_COLUMNS)
    )
    with ScratchSpace(transfers.sparkSession, "segments") as scratch:
        points = scratch.keep(
            profiles.groupBy(COUNT_COLUMNS)
            .agg(F.count("*").alias("addresses"))
            .orderBy(COUNT_COLUMNS)
        )
        first_points = points.select(COUNT_COLUMNS).take(segments + 1)
        if len(first_points) <= segments:
            centers = F.lit(sorted(map(list, first_points))).cast(
                "array<array<bigint>>"
            )
            return profiles.withColumn(
                "segment",
                (F.array_position(centers, F.array(COUNT_COLUMNS)) - 1).cast("int"),
            )
        model = _fit_best_model(points, segments, seed, patience)
    return model.transform(_with_features(profiles)).drop("features")


def _fit_best_model(
    points: DataFrame, segments: int, first_seed: int, patience: int
) -> KMeansModel:
    weight = points.addresses
    features = [F.log1p(name) for name in COUNT_COLUMNS]
    sums_of_squares = [
        F.sum(weight * x**2) - F.sum(weight * x) ** 2 / F.sum(weight) for x in features
    ]
    total_sum_of_squares = sum(points.agg(*sums_of_squares).first())
    k_means = KMeans(
        k=segments,
        weightCol="addresses",
        predictionCol="segment",
        maxIter=_UNTIL_CONVERGED,
    )
    models, losses, best_index = [], [], 0
    while not losses or (
        losses[best_index] > (0, _UNEXPLAINED) and len(losses) <= best_index + patience
    ):
        models.append(
            k_means.setSeed(first_seed + len(models)).fit(_with_features(points))
        )
        summary = models[-1].summary
        losses.append(
            (
                segments - sum(map(bool, summary.clusterSizes)),
                summary.trainingCost / total_sum_of_squares,
            )
        )
        best_index = losses.index(min(losses))
    if losses[best_index] > (0, _USELESS):
        raise RuntimeError(
            f"the addresses form no {segments} segments: {losses[best_index][1]:.0%} of their variance is left"
        )
    return models[best_index]


def _with_features(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "features", array_to_vector(F.array([F.log1p(name) for name in COUNT_COLUMNS]))
    )
