"""Parse GeoJSON geometries and write GeoJSON features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RINGS_SCHEMA = "array<array<array<double>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def polygon_vertices(geometry: Column) -> Column:
    """Return the distinct (x, y) vertices of all rings of a Polygon or MultiPolygon, or null for any other input."""
    geom_type = F.try_variant_get(F.try_parse_json(geometry), "$.type", "string")
    polygon = F.from_json(
        geometry, f"coordinates {_RINGS_SCHEMA}", _STRICT_JSON_OPTIONS
    )["coordinates"]
    polygons = F.from_json(
        geometry, f"coordinates array<{_RINGS_SCHEMA}>", _STRICT_JSON_OPTIONS
    )["coordinates"]
    points = F.flatten(
        F.when(geom_type == "Polygon", polygon).when(
            geom_type == "MultiPolygon", F.flatten(polygons)
        )
    )

    def to_vertex(point: Column) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        return F.struct((point[0] + 0.0).alias("x"), (point[1] + 0.0).alias("y"))

    all_points_valid = F.forall(
        points, lambda point: F.get(point, 0).isNotNull() & F.get(point, 1).isNotNull()
    )
    return F.when(all_points_valid, F.array_distinct(F.transform(points, to_vertex)))


def write_features(
    df: DataFrame,
    path: str,
    id_col: str,
    geometry_col: str,
    property_cols: Sequence[str],
) -> None:
    """Overwrite ``path`` with newline-delimited GeoJSON, one feature per line.

    A geometry that is not a JSON object is written as null to avoid corrupting the output.
    """
    is_object = F.try_parse_json(geometry_col).isNotNull() & F.col(geometry_col).rlike(
        r"(?s)\A\s*\{.*\}\s*\z"
    )
    feature = F.format_string(
        '{"type":"Feature","id":%d,"geometry":%s,"properties":%s}',
        id_col,
        F.when(is_object, F.translate(geometry_col, "\r\n", "  ")).otherwise("null"),
        F.to_json(F.struct(*property_cols), {"ignoreNullFields": "false"}),
    )
    df.select(feature).write.mode("overwrite").text(path)
