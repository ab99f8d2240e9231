"""Finding neighborhoods by typed names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuenca.functions.names import name_key, normalize_python, strip_leading_token


def with_name_key(df: DataFrame, col: str = "name", out: str = "name_key") -> DataFrame:
    return df.withColumn(out, name_key(col))


def homonyms(neighborhoods: DataFrame) -> DataFrame:
    """Name keys shared by two or more neighborhoods, with how many, in how many municipalities, and their ids."""
    return (
        with_name_key(neighborhoods)
        .filter(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("neighborhoods"),
            F.count_distinct("municipality_id").alias("municipalities"),
            F.array_sort(F.collect_list("neighborhood_id")).alias("neighborhood_ids"),
        )
        .filter(F.col("neighborhoods") >= 2)
    )


def find_neighborhood(neighborhoods: DataFrame, municipalities: DataFrame, text: str | None, max_edits: int = 2, k: int = 10) -> DataFrame:
    """The k best matches of typed text: exact key, prefix, substring, then edit distance <= max_edits.

    Each homonym is its own row, with its municipality. Ties go by edit distance
    and then by id. A blank text matches nothing.
    """
    key = normalize_python(text)
    cand = with_name_key(neighborhoods)
    if key is None:
        cand = cand.filter(F.lit(False))
        key = ""
    t = F.lit(key)
    edits = F.levenshtein(F.col("name_key"), t)
    tier = (
        F.when(F.col("name_key") == t, 1)
        .when(F.col("name_key").startswith(t), 2)
        .when(F.col("name_key").contains(t), 3)
        .when(edits <= max_edits, 4)
    )
    matches = cand.filter(F.col("name_key").isNotNull()).withColumns({"tier": tier, "edits": edits}).filter(F.col("tier").isNotNull())
    top = matches.orderBy("tier", "edits", "neighborhood_id").limit(k)
    # at most k rows remain, so the numbering window is tiny
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy("tier", "edits", "neighborhood_id")))
    return numbered.join(municipalities.select("municipality_id", F.col("name").alias("municipality_name")), "municipality_id", "left").select(
        F.col("position").cast("int"), "neighborhood_id", "name", "municipality_id", "municipality_name",
        F.col("tier").cast("int"), F.col("edits").cast("int"),
    )


def match_colonia_text(readings: DataFrame, neighborhoods: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Resolve typed (colonia, alcaldia) pairs of readings without a valid neighborhood id.

    Raw rows are first reduced to distinct text pairs with their row counts, so the
    key matching works on a small table. A pair resolves when exactly one
    neighborhood of the named municipality has the same name key.
    """
    unplaced = readings.join(neighborhoods.select("neighborhood_id"), "neighborhood_id", "left_anti")
    pairs = unplaced.groupBy("colonia", "alcaldia").agg(F.count(F.lit(1)).alias("readings"))
    keyed = pairs.withColumns(
        {"_ck": strip_leading_token(name_key("colonia"), "col"), "_ak": name_key("alcaldia")}
    )
    places = with_name_key(neighborhoods, out="_ck").join(
        municipalities.select("municipality_id", name_key("name").alias("_ak")), "municipality_id"
    ).select("_ck", "_ak", "neighborhood_id")
    cands = places.groupBy("_ck", "_ak").agg(F.count(F.lit(1)).alias("candidates"), F.min("neighborhood_id").alias("_nid"))
    return keyed.join(cands, ["_ck", "_ak"], "left").select(
        "colonia", "alcaldia",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_nid")).alias("neighborhood_id"),
        "readings",
    )
