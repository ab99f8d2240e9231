"""Supply, storage and housing jobs over clean census blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.functions.geometry import measures
from cuenca.operators.graph import connected_components
from cuenca.operators.profile import fill_from_neighbors as _fill
from cuenca.operators.spatial import shared_borders
from cuenca.operators.supply import better_nearby_places as _better
from cuenca.plans import inputs as I


def availability_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Availability and storage shares per neighborhood."""
    return I.supply(spark, root)


def housing_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Dwellings per km2, flagged above the city's 0.8 quantile."""
    return I.density(spark, root)


def _availability_at_centroids(spark: SparkSession, root: str) -> DataFrame:
    nb = I.neighborhoods(spark, root).filter(F.col("geom").isNotNull())
    m = measures("geom")
    return nb.select("neighborhood_id", m["centroid_x"].alias("centroid_x"), m["centroid_y"].alias("centroid_y")).join(
        I.supply(spark, root).select("neighborhood_id", "availability"), "neighborhood_id", "left"
    )


def fill_from_neighbors(spark: SparkSession, root: str, radius: float = 2000.0) -> DataFrame:
    """Availability with gaps filled from known neighborhoods within 2 km, flagged as estimated."""
    return _fill(_availability_at_centroids(spark, root), "availability", radius)


def better_nearby_places(spark: SparkSession, root: str) -> DataFrame:
    """Up to three neighborhoods within 3 km of each one whose water availability is better."""
    return _better(_availability_at_centroids(spark, root), 3000.0, 3)


def scarcity_clusters(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Connected areas of adjacent neighborhoods with availability below the threshold."""
    nb = I.neighborhoods(spark, root).filter(F.col("geom").isNotNull())
    sup = I.supply(spark, root)
    members = nb.join(sup, "neighborhood_id").filter(F.col("availability") < threshold).select(
        F.col("neighborhood_id").alias("id"), "geom", "dwellings"
    )
    links = shared_borders(members.select("id", "geom")).select(F.col("a_id").alias("src"), F.col("b_id").alias("dst"))
    comp = connected_components(members.select("id"), links)
    sized = comp.join(members.select("id", "dwellings"), "id").groupBy("component").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.sum("dwellings").alias("cluster_dwellings")
    )
    return comp.join(sized, "component").select(
        F.col("id").alias("neighborhood_id"), F.col("component").alias("cluster_id"), "cluster_size", "cluster_dwellings"
    )
