"""K-means clustering of cities and visits."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.errors import NotConvergedError
from fieldops.ml.preparation import (
    build_sql_transformer,
    build_preparation,
    fit_standardization,
)
from fieldops.ml.training import build_clustering_points, save_model
from fieldops.operators.sampling import SEED
from fieldops.plans.features import read_features
from fieldops.reports.kpis import PROFILE_MEASURES, city_profiles
from fieldops.schemas import VISIT_KEY
from fieldops.scratch import collect_bounded, materialize
from fieldops.sources.outputs import OutputFolder

REGION_CLUSTERS = 4
REGIONS_MODEL = "region_clusters"
VISIT_CLUSTERS = 6
VISIT_MEASURES = ("response_min", "travel_min", "work_min")
# Once no centroid moves more than this many standard deviations, well under 1% of visits would change cluster.
VISIT_TOLERANCE = 0.005

_MAX_ITERATIONS = 1000
_MAX_STARTS = 8


def _fit_k_means(points: DataFrame, num_clusters: int, tolerance: float) -> KMeansModel:
    """Fit K-means, retrying with a new seed and more init steps on non-convergence or avoidable empty clusters."""
    # Spark's block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters, solver="row", tol=tolerance, maxIter=_MAX_ITERATIONS
    )
    for attempt in range(_MAX_STARTS):
        model = (
            k_means.setSeed(SEED + attempt).setInitSteps(2 + 2 * attempt).fit(points)
        )
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        has_enough_clusters = (
            num_non_empty == num_clusters
            or num_non_empty == points.distinct().limit(num_clusters).count()
        )
        if has_enough_clusters and model.summary.numIter < _MAX_ITERATIONS:
            return model
    raise NotConvergedError(
        f"K-means did not settle on {num_clusters} clusters in any of {_MAX_STARTS} starts"
    )


def cluster(
    df: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    num_clusters: int,
    tolerance: float,
    order_by: Column,
) -> tuple[DataFrame, PipelineModel | None]:
    """Cluster a materialised DataFrame, uniquely keyed by ``key_cols``, on its standardised ``feature_cols``.

    Adds a ``z_`` column per feature, ``cluster_id`` (numbered from 0 by the aggregate ``order_by``) and
    ``centre_distance`` (the distance to the mean of the cluster's members). The returned model assigns
    ``cluster_id`` to new rows; it is ``None`` if the input is empty.
    """
    scaling_exprs = fit_standardization(df, feature_cols)
    scaled = df.withColumns(
        {f"z_{name}": F.expr(sql) for name, sql in scaling_exprs.items()}
    )
    if df.isEmpty():
        return (
            scaled.selectExpr(
                "*", "int(NULL) AS cluster_id", "double(NULL) AS centre_distance"
            ),
            None,
        )

    preparation = build_preparation(scaling_exprs)
    k_means = preparation.followed_by(
        _fit_k_means(
            build_clustering_points(df, preparation, key_cols), num_clusters, tolerance
        )
    )
    centroid = F.array(*(F.avg(f"z_{name}") for name in feature_cols)).alias("centre")
    centroids = (
        k_means.transform(scaled)
        .groupBy("prediction")
        .agg(order_by.alias("order"), centroid)
    )
    sorted_centroids = sorted(
        collect_bounded(
            centroids.select("order", "prediction", "centre"), num_clusters, "clusters"
        )
    )

    ordered_ids_sql = ", ".join(str(row.prediction) for row in sorted_centroids)
    relabel_stage = build_sql_transformer(
        {"cluster_id": f"int(array_position(array({ordered_ids_sql}), prediction)) - 1"}
    )
    model = PipelineModel([*k_means.stages, relabel_stage])
    assigned_centroid = F.lit([row.centre for row in sorted_centroids])[
        F.col("cluster_id")
    ]
    distance = F.sqrt(
        sum(
            (F.col(f"z_{name}") - assigned_centroid[axis]) ** 2
            for axis, name in enumerate(feature_cols)
        )
    )
    return (
        model.transform(scaled).select(
            *scaled.columns, "cluster_id", distance.alias("centre_distance")
        ),
        model,
    )


def cluster_regions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group cities into four regional clusters by volume, failure rate and mean times.

    Cities are weighted equally, and K-means runs until no centroid moves. The centroids are saved with
    their scaling parameters. Clusters are numbered in order of their alphabetically first city.
    """
    profiles = materialize(city_profiles(spark, input_dir))
    regions, model = cluster(
        profiles, ["city"], PROFILE_MEASURES, REGION_CLUSTERS, 0.0, F.min("city")
    )
    if model is not None:
        save_model(model, OutputFolder(spark, output_dir).model_path(REGIONS_MODEL))
    return regions.drop(*PROFILE_MEASURES)


def cluster_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Segment all visits into six clusters by response, travel and work time, numbered by descending size."""
    visits = read_features(spark, input_dir, ["city", *VISIT_MEASURES])
    segments, _ = cluster(
        visits,
        VISIT_KEY,
        VISIT_MEASURES,
        VISIT_CLUSTERS,
        VISIT_TOLERANCE,
        -F.count("*"),
    )
    return segments.drop(*VISIT_MEASURES)


def city_pattern_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each city's distribution over the six visit clusters.

    ``city_share`` is a cluster's share of the city's visits. ``lift`` divides that by its share of all
    visits, so a value above 1 means the cluster is over-represented in that city.
    """
    visit_counts = materialize(
        cluster_visits(spark, input_dir)
        .groupBy("city", "cluster_id")
        .agg(F.count("*").alias("visits"))
    )
    city_visits, cluster_size = (
        F.sum("visits").over(Window.partitionBy(key)) for key in ("city", "cluster_id")
    )
    city_share = F.col("visits") / city_visits
    overall_share = cluster_size / visit_counts.agg(F.sum("visits")).scalar()
    return visit_counts.withColumns(
        {"city_share": city_share, "lift": city_share / overall_share}
    )
