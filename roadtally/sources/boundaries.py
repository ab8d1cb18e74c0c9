"""Commune boundaries: GeoJSON files or a table of features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from roadtally.functions.codes import zero_pad
from roadtally.functions.geometry import area_moments, centroid_of_moments, parse_polygons
from roadtally.schemas import GEOMETRY_TYPE

_FEATURE = StructType([
    StructField("properties", StructType([
        StructField("code", StringType(), True),
        StructField("nom", StringType(), True),
    ]), True),
    StructField("geometry", GEOMETRY_TYPE, True),
])
_COLLECTION = StructType([StructField("features", ArrayType(_FEATURE), True)])


def read_geojson(spark: SparkSession, path: str, one_feature_per_line: bool = False) -> DataFrame:
    """Boundary features as ``code``, ``nom``, ``geometry`` rows.

    A FeatureCollection file is one JSON document and so one task; for
    large inputs prefer many files or one feature per line
    (``one_feature_per_line``), which Spark splits freely. Coordinates are
    kept as JSON text because their nesting depth depends on the type.
    """
    if one_feature_per_line:
        feats = spark.read.schema(_FEATURE).json(path)
    else:
        docs = spark.read.schema(_COLLECTION).option("multiLine", True).json(path)
        feats = docs.select(F.inline("features"))
    return feats.select(F.col("properties.code").alias("code"),
                        F.col("properties.nom").alias("nom"), "geometry")


def commune_boundaries(communes: DataFrame) -> DataFrame:
    """One row per feature: padded code, name, geometry type and polygons."""
    return communes.select(
        zero_pad(F.col("code")).alias("com_insee"),
        F.col("nom").alias("nom_commune"),
        F.col("geometry.type").alias("geom_type"),
        parse_polygons(F.col("geometry")).alias("polygons"))


def boundary_rows(communes: DataFrame) -> DataFrame:
    """Boundaries with padded code and name, keeping the raw code, name and geometry."""
    return communes.select(zero_pad(F.col("code")).alias("com_insee"),
                           F.col("nom").alias("nom_commune"), "code", "nom", "geometry")


def boundary_features(communes: DataFrame) -> DataFrame:
    """Boundary rows plus ``area`` and ``centroid``, computed once per row.

    Use it only where area or centroid is needed: the shoelace sums are the
    expensive part of every boundary. They are produced by a one-row
    generator so that filters on area or centroid apply to its output
    instead of being pushed below it, which would evaluate the sums again.
    """
    rows = boundary_rows(communes).withColumn("polygons", parse_polygons(F.col("geometry")))
    with_moments = rows.select(
        "*", F.inline(F.array(F.struct(area_moments(F.col("polygons")).alias("moments")))))
    return (with_moments
            .withColumn("area", F.col("moments.area"))
            .withColumn("centroid", centroid_of_moments(F.col("moments")))
            .drop("moments"))


def commune_centroids(communes: DataFrame) -> DataFrame:
    """Planar centroid of each boundary with non-zero area."""
    b = boundary_features(communes)
    return (b.where(F.col("centroid").isNotNull())
            .select("com_insee", F.col("centroid.lon").alias("lon"),
                    F.col("centroid.lat").alias("lat")))
