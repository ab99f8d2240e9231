"""The water profile and the searches and comparisons built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.operators import profile as P
from cuenca.operators import search as S
from cuenca.operators.drought import latest_level
from cuenca.plans import inputs as I
from cuenca.session import published_dir
from cuenca.sources.releases import finish_release, read_released, start_release
from cuenca.sources.sinks import publish_table

SEARCH_TEXT = "  LOMAS de "
CORRELATED_PAIRS = [
    ("density", "avg_m3"),
    ("availability", "per_1000_dwellings"),
    ("rationed_no_storage_share", "per_1000_dwellings"),
    ("availability", "avg_m3"),
]
SHORTLIST_WEIGHTS = {"availability": 2.0, "rationed_no_storage_share": -1.0, "per_1000_dwellings": -1.0}


def profile(spark: SparkSession, root: str) -> DataFrame:
    """The water profile, one row per neighborhood, computed from the raw tables."""
    return P.water_profile(
        I.neighborhoods(spark, root),
        I.avg_residential(spark, root),
        I.supply(spark, root),
        I.density(spark, root),
        I.feasibility(spark, root),
        I.rates(spark, root),
        I.current_drought(spark, root),
    )


def water_profile(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publishes the profile under ``target``, where it takes the place of the former one whole, and returns it.

    Without ``target`` it goes to the session's shared folder, to one place per ``root``.
    """
    target = target or published_dir(spark, "profile", root)
    folder = start_release(target)
    publish_table(profile(spark, root), f"{folder}/profile")
    finish_release(spark, target, folder)
    return read_released(spark, target, "profile")


def compare_to_peers(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each neighborhood's average residential m3 among its municipality's."""
    return P.compare_to_peers(I.peer_values(spark, root))


def top_neighborhoods(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five highest average residential consumers per municipality."""
    top = P.top_per_group(I.peer_values(spark, root), "value", k, per="municipality_id")
    return top.select("municipality_id", "position", "neighborhood_id", "value")


def shortlist_places(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Places to live ranked by availability, storage risk and report rate, among feasibility classes 1 and 2."""
    return P.shortlist(profile(spark, root), SHORTLIST_WEIGHTS, F.col("feasibility").isin(1, 2), k)


def correlate_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation between pairs of profile metrics."""
    return P.correlate_metrics(profile(spark, root), CORRELATED_PAIRS)


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Neighborhood names with their match keys."""
    return S.with_name_key(I.neighborhoods(spark, root)).select("neighborhood_id", "name", "name_key")


def homonym_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    """Name keys that several neighborhoods share."""
    return S.homonyms(I.neighborhoods(spark, root))


def find_neighborhood(spark: SparkSession, root: str, text: str = SEARCH_TEXT, max_edits: int = 2, k: int = 10) -> DataFrame:
    """The best matches of a typed name."""
    return S.find_neighborhood(I.neighborhoods(spark, root), I.municipalities(spark, root), text, max_edits, k)


def neighborhood_search(spark: SparkSession, root: str, text: str = SEARCH_TEXT, max_edits: int = 2, k: int = 10) -> DataFrame:
    """'Find my neighborhood': matches with their water profile and rank among municipal peers.

    Ranks are computed over every neighborhood before matching, so a match is
    compared with its peers, not with the other matches.
    """
    matches = find_neighborhood(spark, root, text, max_edits, k)
    prof = profile(spark, root).select("neighborhood_id", "avg_m3", "availability", "feasibility", "reports", "drought_level")
    peers = compare_to_peers(spark, root).select("neighborhood_id", "rank", "pct_rank")
    return (
        matches.join(prof, "neighborhood_id", "left")
        .join(peers, "neighborhood_id", "left")
        .select(
            "position", "neighborhood_id", "name", "municipality_name", "avg_m3", "availability", "feasibility",
            F.coalesce("reports", F.lit(0)).cast("long").alias("reports"), "drought_level", "rank", "pct_rank",
        )
    )


def match_colonia_text(spark: SparkSession, root: str) -> DataFrame:
    """Typed neighborhood names of unplaced readings resolved to a unique neighborhood."""
    return S.match_colonia_text(I.raw(spark, root, "readings"), I.neighborhoods(spark, root), I.municipalities(spark, root))


def municipality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's neighborhoods, dwellings, availability, consumption, reports and latest drought."""
    nb = I.neighborhoods(spark, root).select("neighborhood_id", "municipality_id")
    n_count = nb.groupBy("municipality_id").agg(F.count(F.lit(1)).alias("neighborhoods"))
    blocks = I.clean_housing(spark, root).join(nb, "neighborhood_id")
    both = F.col("rationed").isNotNull() & F.col("dwellings").isNotNull()
    supply = blocks.groupBy("municipality_id").agg(
        F.sum("dwellings").alias("dwellings"),
        F.sum(F.when(both, F.col("rationed"))).alias("_r"),
        F.sum(F.when(both, F.col("dwellings"))).alias("_d"),
    ).select("municipality_id", "dwellings", F.when(F.col("_d") != 0, 1 - F.col("_r").cast("double") / F.col("_d")).alias("availability"))
    from cuenca.operators.consumption import residential_litres_by_bimester

    res = residential_litres_by_bimester(I.clean_readings(spark, root)).join(nb, "neighborhood_id").groupBy("municipality_id").agg(
        (F.sum("litres").cast("double") / (F.count(F.lit(1)) * 1000)).alias("avg_m3")
    )
    reps = I.placed_reports(spark, root).filter(F.col("neighborhood_id").isNotNull()).join(nb, "neighborhood_id").groupBy(
        "municipality_id"
    ).agg(F.count(F.lit(1)).alias("reports"))
    drought = latest_level(I.clean_drought(spark, root))
    return (
        I.municipalities(spark, root)
        .join(n_count, "municipality_id", "left")
        .join(supply, "municipality_id", "left")
        .join(res, "municipality_id", "left")
        .join(reps, "municipality_id", "left")
        .join(drought, "municipality_id", "left")
        .select(
            "municipality_id", "name", F.coalesce("neighborhoods", F.lit(0)).alias("neighborhoods"), "dwellings", "availability",
            "avg_m3", F.coalesce("reports", F.lit(0)).alias("reports"), "drought_level", "drought_observed_on",
        )
    )


def consumption_by_feasibility_class(spark: SparkSession, root: str) -> DataFrame:
    """Average residential consumption of neighborhoods grouped by dominant feasibility class."""
    feas = I.feasibility(spark, root).join(I.avg_residential(spark, root), "neighborhood_id", "left")
    return feas.groupBy("feasibility").agg(
        F.count(F.lit(1)).alias("neighborhoods"), F.count("avg_m3").alias("with_value"), F.avg("avg_m3").alias("mean_avg_m3")
    )

