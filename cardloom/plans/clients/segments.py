"""Client segmentation by transaction frequency, amount and cash share."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.plans.star import transactions, with_cardholder
from cardloom.schema import Table
from cardloom.session import run_concurrently
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import Warehouse, open_tables

FEATURES = ("log_count", "log_amount", "cash_share")
SEGMENTS = 4

# One row per segment: the feature scale factors and the centroid in scaled feature space.
SEGMENT_CENTROIDS = Table(
    "segment_centres",
    {"segment": "int", "scales": "array<double>", "centre": "array<double>"},
)

# k-means only finds a local optimum, so try several initializations and keep the best model.
_INIT_MODES = ("k-means||", "k-means||", "random", "random")


def client_features(tables: Tables) -> DataFrame:
    """Compute features for each client who has transactions with a non-null amount."""
    client_transactions = with_cardholder(
        transactions(tables).filter("amt is not null"), tables
    )
    return client_transactions.groupBy("client_id").agg(
        F.expr("ln(count(1)) as log_count"),
        F.expr("avg(log1p(abs(amt))) as log_amount"),
        F.expr(
            "count_if(oper_type in ('WITHDRAWAL', 'DEPOSIT')) / count(1) as cash_share"
        ),
    )


def fit_segments(
    features: DataFrame, warehouse: Warehouse, segments: int = SEGMENTS
) -> None:
    """Fit the scale factors and segment centroids on ``features`` and store them."""
    stddevs = features.select(*(F.stddev_pop(name) for name in FEATURES)).first()
    scales = [1 / stddev if stddev and stddev > 1e-12 else 0.0 for stddev in stddevs]
    centroids = F.lit(_fit_centroids(features, scales, segments)).cast(
        "array<array<double>>"
    )
    centroids_df = warehouse.spark.range(1).select(
        F.posexplode(centroids).alias("segment", "centre"),
        F.lit(scales).alias("scales"),
    )
    with warehouse.transaction("fit-segments") as txn:
        txn.replace(SEGMENT_CENTROIDS, centroids_df)


def assign_segments(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the ``segment`` of the nearest stored centroid; also works for unseen clients."""

    def squared_distance(scales: list[float], centroid: list[float]) -> Column:
        diffs = (
            value - coord
            for value, coord in zip(_scale_features(scales), centroid, strict=True)
        )
        return sum((diff * diff for diff in diffs), F.lit(0.0))

    candidates = [
        F.struct(squared_distance(row.scales, row.centre), F.lit(row.segment))
        for row in warehouse.read(SEGMENT_CENTROIDS).collect()
    ]
    distances = F.array(*candidates).cast(
        "array<struct<distance: double, segment: int>>"
    )
    return features.withColumn("segment", F.array_min(distances)["segment"])


def client_segments(
    spark: SparkSession, location: str, segments: int = SEGMENTS
) -> DataFrame:
    """Return each active client's features and segment, numbered from least to most active.

    The features are the log transaction count, the mean log amount and the share of cash
    transactions. They are scaled to unit variance and clustered with k-means.
    """
    features = materialize(
        client_features(open_tables(spark, location)), "client-features"
    )
    warehouse = Warehouse.scratch(spark)
    fit_segments(features, warehouse, segments)
    return assign_segments(features, warehouse)


def _scale_features(scales: list[float]) -> list[Column]:
    return [F.col(name) * scale for name, scale in zip(FEATURES, scales, strict=True)]


def _fit_centroids(
    features: DataFrame, scales: list[float], segments: int
) -> list[list[float]]:
    """Cluster all clients, collapsing identical feature vectors into one count-weighted point."""
    grouped = features.groupBy(F.array(*_scale_features(scales)).alias("point"))
    points = materialize(grouped.agg(F.expr("count(1) as weight")), "points")
    # With no more points than segments, skip fitting and use each point as a centroid.
    sample_points = [row.point for row in points.take(segments + 1)]
    return sorted(
        _fit_k_means(points, segments)
        if len(sample_points) > segments
        else sample_points
    )


def _fit_k_means(points: DataFrame, segments: int) -> list[list[float]]:
    vectors = points.withColumn("features", array_to_vector("point"))

    def fit(seed_and_mode: tuple[int, str]) -> KMeansModel:
        seed, init_mode = seed_and_mode
        kmeans = KMeans(k=segments, initMode=init_mode, seed=seed, weightCol="weight")
        return kmeans.setMaxIter(40).setTol(0.01).fit(vectors)

    models = run_concurrently(points.sparkSession, fit, enumerate(_INIT_MODES))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
