"""Boundary, overlay and map-layer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.functions.geometry import bounding_box, measures, project_geom, project_to_metres
from cuenca.operators.feasibility import overlay_neighborhood_zones as _overlay
from cuenca.operators.outlines import merge_polygons
from cuenca.operators.quality import polygon_issues
from cuenca.operators.quantiles import quantile_classes
from cuenca.operators.spatial import in_viewport, overlay_areas, shared_borders
from cuenca.operators.supply import storage_gap
from cuenca.operators.tiles import cut_tiles
from cuenca.plans import inputs as I
from cuenca.plans.inputs import CITY_ORIGIN_LONLAT, CITY_ORIGIN_XY
from cuenca.session import work_dir
from cuenca.sources.geojson import feature_text, read_boundaries
from cuenca.sources.sinks import export_layer, publish_table


def measure_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Area, centroid and bounding box of every neighborhood."""
    nb = I.neighborhoods(spark, root)
    return nb.select("neighborhood_id", *[c.alias(n) for n, c in measures("geom").items()])


def load_zone_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Zones parsed into polygon geometry; rejects are written with their reason."""
    z = I.zones(spark, root)
    base = work_dir(spark, "load_zone_boundaries")
    publish_table(z.filter(F.col("reason").isNotNull()).select("zone_id", "reason"), f"{base}/rejected")
    publish_table(z.filter(F.col("reason").isNull()).select("zone_id", "feasibility", "geom", "polygon_count"), f"{base}/zones")
    return spark.read.parquet(f"{base}/zones")


def import_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Neighborhood boundaries from a GeoJSON file in degrees, as a table in city metres; Features without a polygon are written apart."""
    found = read_boundaries(spark, path, "neighborhood_id long, name string, municipality_id long").checkpoint()
    base = work_dir(spark, "import_boundaries")
    publish_table(found.filter("reason is not null").select("feature", "reason"), f"{base}/rejected")
    geom = project_geom("geom", project_to_metres, *CITY_ORIGIN_XY, *CITY_ORIGIN_LONLAT)
    publish_table(found.filter("reason is null").select("neighborhood_id", "name", "municipality_id", geom.alias("geom")), f"{base}/neighborhoods")
    return spark.read.parquet(f"{base}/neighborhoods")


def overlay_neighborhood_zones(spark: SparkSession, root: str) -> DataFrame:
    """Intersection area of every overlapping neighborhood and zone pair."""
    return _overlay(I.neighborhoods(spark, root), I.zones(spark, root))


def feasibility_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Dominant feasibility class and covered share per neighborhood."""
    return I.feasibility(spark, root)


def zone_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of zones sharing positive area; empty for a proper partition."""
    z = I.zones(spark, root).filter(F.col("reason").isNull()).select(F.col("zone_id").alias("id"), "geom")
    return overlay_areas(z, z).filter(F.col("l_id") < F.col("r_id")).select(
        F.col("l_id").alias("zone_a"), F.col("r_id").alias("zone_b"), "area_m2"
    )


def neighborhood_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of neighborhoods sharing a border of positive length."""
    nb = I.neighborhoods(spark, root).select(F.col("neighborhood_id").alias("id"), "geom")
    return shared_borders(nb).select(F.col("a_id").alias("neighborhood_a"), F.col("b_id").alias("neighborhood_b"), "shared_m")


def polygon_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Geometry defects of the neighborhood boundaries."""
    return polygon_issues(I.neighborhoods(spark, root))


def features_in_viewport(spark: SparkSession, root: str, box: tuple[float, float, float, float] = (490000.0, 2135000.0, 496000.0, 2141000.0)) -> DataFrame:
    """Neighborhoods whose bounding box overlaps the map view with positive area."""
    nb = I.neighborhoods(spark, root).filter(F.col("geom").isNotNull())
    boxed = nb.select("neighborhood_id", "name", *[c.alias(n) for n, c in bounding_box("geom").items()])
    return in_viewport(boxed, *box)


def write_map(layer: DataFrame, path: str) -> DataFrame:
    """Stores a layer as a table and as one GeoJSON Feature per line under ``path``; returns the stored table."""
    publish_table(layer, f"{path}/table")
    stored = layer.sparkSession.read.parquet(f"{path}/table")
    props = F.struct(*[c for c in stored.columns if c != "geom"])
    export_layer(stored.select(feature_text(F.col("geom"), props).alias("feature")), f"{path}/layer.geojsonl")
    return stored


def availability_layer(spark: SparkSession, root: str) -> DataFrame:
    nb = I.neighborhoods(spark, root).filter(F.col("geom").isNotNull()).select("neighborhood_id", "geom")
    layer = nb.join(I.supply(spark, root).select("neighborhood_id", "availability"), "neighborhood_id", "left")
    return quantile_classes(layer, "availability", 5).select("neighborhood_id", "geom", "availability", "class")


def availability_map(spark: SparkSession, root: str) -> DataFrame:
    """Availability layer: geometry, availability and its citywide quantile class."""
    return write_map(availability_layer(spark, root), work_dir(spark, "availability_map"))


def consumption_map(spark: SparkSession, root: str) -> DataFrame:
    """Residential consumption layer: geometry, average bimonthly m3 and its quantile class."""
    nb = I.neighborhoods(spark, root).filter(F.col("geom").isNotNull()).select("neighborhood_id", "geom")
    layer = nb.join(I.avg_residential(spark, root).select("neighborhood_id", F.col("avg_m3").alias("value")), "neighborhood_id", "left")
    return write_map(quantile_classes(layer, "value", 5).select("neighborhood_id", "geom", "value", "class"), work_dir(spark, "consumption_map"))


def feasibility_map(spark: SparkSession, root: str) -> DataFrame:
    """Feasibility layer: geometry, dominant class and coverage."""
    nb = I.neighborhoods(spark, root).filter(F.col("geom").isNotNull()).select("neighborhood_id", "name", "municipality_id", "geom")
    return write_map(nb.join(I.feasibility(spark, root), "neighborhood_id", "left"), work_dir(spark, "feasibility_map"))


def storage_gap_map(spark: SparkSession, root: str) -> DataFrame:
    """Storage-gap layer: rationed dwellings without storage per km2 and their quantile class."""
    layer = storage_gap(I.clean_housing(spark, root), I.neighborhoods(spark, root))
    return write_map(quantile_classes(layer, "per_km2", 5), work_dir(spark, "storage_gap_map"))


def availability_features(spark: SparkSession, root: str) -> DataFrame:
    """The availability layer as GeoJSON Feature text per neighborhood."""
    nb = I.neighborhoods(spark, root).filter(F.col("geom").isNotNull())
    layer = availability_layer(spark, root).select("neighborhood_id", "availability", "class")
    joined = nb.join(layer, "neighborhood_id", "left")
    props = F.struct("neighborhood_id", "name", "municipality_id", "availability", "class")
    return joined.select("neighborhood_id", feature_text(F.col("geom"), props).alias("feature"))


def export_geojson_layer(spark: SparkSession, root: str) -> DataFrame:
    """Writes the availability layer as one GeoJSON Feature per line and returns the features written."""
    feats = availability_features(spark, root)
    base = work_dir(spark, "export_geojson_layer")
    publish_table(feats, f"{base}/features")
    export_layer(spark.read.parquet(f"{base}/features"), f"{base}/layer.geojsonl")
    return spark.read.parquet(f"{base}/features")


def municipality_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """One outline per municipality, merged from its neighborhoods, for the city-wide view; also written as GeoJSON."""
    merged = merge_polygons(I.neighborhoods(spark, root).select(F.col("municipality_id").alias("region"), "geom"))
    outlines = merged.select(F.col("region").alias("municipality_id"), "geom", measures("geom")["area_m2"].alias("area_m2"), "boundary_m")
    layer = I.municipalities(spark, root).select("municipality_id", "name").join(outlines, "municipality_id", "left")
    return write_map(layer, work_dir(spark, "municipality_boundaries"))


#: Lower left corner of the city's tiles, side of the largest ones in metres, and number of zoom levels.
TILE_ORIGIN, TILE_SIDE, TILE_ZOOMS = (480000.0, 2125000.0), 40000.0, 6


def write_tiles(tiles: DataFrame, path: str) -> None:
    """One folder per tile, so that a map client reads the tiles in view and no others."""
    tile = ["zoom", "tile_x", "tile_y"]
    # many small files: all cores write, each its own tiles
    tiles.repartition(tiles.sparkSession.sparkContext.defaultParallelism, *tile).write.partitionBy(*tile).parquet(path)


def read_tile(spark: SparkSession, path: str, zoom: int, x: int, y: int) -> DataFrame:
    """The polygons of one tile; only its folder is read."""
    return spark.read.parquet(f"{path}/zoom={zoom}/tile_x={x}/tile_y={y}")


def map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Neighborhood polygons cut into square tiles at six zoom levels, each tile stored by itself."""
    path = f"{work_dir(spark, 'map_tiles')}/tiles"
    polys = I.neighborhoods(spark, root).select(F.col("neighborhood_id").alias("id"), "geom")
    # boundary tables come as one file; polygons are cut one by one on all cores
    spread = polys.repartition(spark.sparkContext.defaultParallelism)
    write_tiles(cut_tiles(spread, TILE_ORIGIN, TILE_SIDE, TILE_ZOOMS).withColumnRenamed("id", "neighborhood_id"), path)
    return spark.read.parquet(path).select("zoom", "tile_x", "tile_y", "neighborhood_id", "area_m2", "geom")
