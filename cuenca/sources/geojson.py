"""GeoJSON boundaries in and out.

A file holds one Feature per line, or one FeatureCollection. Once its Features are
rows, parsing is a per-row ``from_json`` and splits across tasks like any other column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        # kept as raw JSON text: its shape depends on the geometry type
        T.StructField("geometry", T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])),
    ]
)
_RING = T.ArrayType(T.ArrayType(T.DoubleType()))
_POLYGON = T.ArrayType(_RING)
_MULTI = T.ArrayType(_POLYGON)


def _to_points(polys: Column) -> Column:
    return F.transform(polys, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))))


def parse_features(df: DataFrame, text_col: str = "feature") -> DataFrame:
    """Adds ``geom``, ``polygon_count`` and ``reason`` from GeoJSON Feature text.

    Polygon becomes a list of one polygon; MultiPolygon keeps its polygons; vertices
    become {x, y} structs in the order given. ``reason`` is NULL for a good row, else
    'unparseable' (not a JSON Feature, or malformed coordinates), 'no_geometry' or
    'unsupported_type' (Point, LineString and the rest).
    """
    f = F.from_json(F.col(text_col), FEATURE_SCHEMA)
    parsed = df.withColumn("_f", f)
    gtype = F.col("_f.geometry.type")
    coords = F.col("_f.geometry.coordinates")
    geom = (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, _POLYGON)))
        .when(gtype == "MultiPolygon", F.from_json(coords, _MULTI))
    )
    with_geom = parsed.withColumn("_g", geom)
    bad_coords = F.col("_g").isNull() | F.exists(F.flatten(F.flatten("_g")), lambda v: (F.size(v) < 2) | v[0].isNull() | v[1].isNull())
    reason = (
        F.when(F.col("_f").isNull() | (F.col("_f.type").isNull()) | (F.col("_f.type") != "Feature"), F.lit("unparseable"))
        .when(F.col("_f.geometry").isNull() | gtype.isNull(), F.lit("no_geometry"))
        .when(~gtype.isin("Polygon", "MultiPolygon"), F.lit("unsupported_type"))
        .when(bad_coords, F.lit("unparseable"))
    )
    return (
        with_geom.withColumn("reason", reason)
        .withColumn("geom", F.when(F.col("reason").isNull(), _to_points(F.col("_g"))))
        .withColumn("polygon_count", F.size("geom").cast("int"))
        .withColumn("polygon_count", F.when(F.col("geom").isNotNull(), F.col("polygon_count")))
        .drop("_f", "_g")
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """(feature): the text of every Feature in a GeoJSON file, whether lines or a collection hold them.

    Lines are read in parallel. A document that spans lines can only be read as a whole, by one
    task; its Features are then dealt to all.
    """
    collection = F.from_json("value", "type string, features array<string>")
    lines = spark.read.text(path).filter("trim(value) <> ''")
    first = lines.select(collection["type"].alias("type")).first()
    texts = lines if first is None or first["type"] else spark.read.text(path, wholetext=True)
    held = F.when(collection["type"] == "FeatureCollection", collection["features"]).otherwise(F.array("value"))
    features = texts.select(F.explode(held).alias("feature"))
    return features if first is None or first["type"] == "Feature" else features.repartition(spark.sparkContext.defaultParallelism)


def read_boundaries(spark: SparkSession, path: str, properties: str = "") -> DataFrame:
    """Every Feature of a GeoJSON file with ``geom``, ``polygon_count`` and ``reason`` (NULL for a good one).

    ``properties`` names and types columns to take from the Features' properties, as in
    ``"neighborhood_id long, name string"``.
    """
    rows = parse_features(read_features(spark, path))
    typed = F.from_json("feature", f"properties struct<{properties}>")["properties"] if properties else None
    return rows if typed is None else rows.withColumn("_p", typed).select("_p.*", *rows.columns)


def feature_text(geom: Column, properties: Column) -> Column:
    """GeoJSON Feature text: a MultiPolygon of the geom's coordinates, with NULL properties kept as JSON null."""
    coords = F.transform(geom, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.array(v["x"], v["y"]))))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")).alias("geometry"),
        properties.alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})
