"""City map reports: per-city metrics and hotspots of failed visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.channels import STATE_SUFFIX
from fieldops.functions.text import normalize_place_name
from fieldops.operators.components import connected_components
from fieldops.reports.kpis import PROFILE_MEASURES, city_profiles
from fieldops.scratch import materialize
from fieldops.sources.geojson import polygon_vertices, write_features
from fieldops.sources.outputs import OutputFolder
from fieldops.sources.tables import read_city_boundaries

MAP_LAYER = "city_map_layer"


def attach_profiles(boundaries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join map features to city profiles by name, ignoring case, accents and the state suffix."""
    by_name = profiles.withColumn(
        "name", normalize_place_name(F.col("city"), STATE_SUFFIX)
    ).groupBy("name")
    deduplicated_profiles = by_name.agg(
        F.min(F.struct("city", *PROFILE_MEASURES)).alias("profile")
    )
    return (
        boundaries.withColumn(
            "name", normalize_place_name(F.col("city_name"), STATE_SUFFIX)
        )
        .join(deduplicated_profiles, "name", "left")
        .select(*boundaries.columns, "profile.*")
        .fillna({"order_count": 0})
    )


def city_map_layer(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join city boundaries to their profiles, write the table and export it as GeoJSON features."""
    output = OutputFolder(spark, output_dir)
    layer = attach_profiles(
        read_city_boundaries(spark, input_dir), city_profiles(spark, input_dir)
    )
    stored_layer = output.write_table(MAP_LAYER, layer)
    properties = ["city_name", "city", *PROFILE_MEASURES]
    write_features(
        stored_layer, output.export_path(MAP_LAYER), "feature_id", "geojson", properties
    )
    return stored_layer


def failure_hotspots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of adjacent cities with above-median failure rates.

    Features are adjacent if they share a vertex. Linking each feature only to the lowest feature ID at
    that vertex produces the same components as linking all pairs.
    """
    profiles = materialize(city_profiles(spark, input_dir))
    # There is only one profile per city in the lookup sheet, so the median needs no distributed search.
    median_rate = profiles.agg(F.median("failure_rate")).scalar()
    layer = attach_profiles(read_city_boundaries(spark, input_dir), profiles)
    hotspot_features = materialize(layer.where(F.col("failure_rate") > median_rate))

    vertices = hotspot_features.select(
        "feature_id", F.inline(polygon_vertices(F.col("geojson")))
    )
    min_feature_ids = vertices.groupBy("x", "y").agg(
        F.min("feature_id").alias("neighbour")
    )
    components = connected_components(
        vertices.join(min_feature_ids, ["x", "y"]), "feature_id", "neighbour"
    )
    members = hotspot_features.join(
        components, F.col("feature_id") == F.col("node"), "left"
    ).select(
        "feature_id",
        "city",
        "failure_rate",
        F.coalesce("component", "feature_id").alias("hotspot_id"),
    )
    hotspot_sizes = members.groupBy("hotspot_id").agg(
        F.count("*").alias("hotspot_size")
    )
    return members.join(hotspot_sizes, "hotspot_id").select(
        *members.columns, "hotspot_size"
    )
