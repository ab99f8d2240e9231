"""Consumption measures from clean meter readings.

Every job aggregates readings down to one row per (neighborhood, bimester) or per
neighborhood before it meets any dimension table, so the large table is shuffled
once, by its grouping key, after a map-side partial aggregation. Volumes are summed
as integer litres and divided once, which makes the sums exact in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuenca.functions.dates import bimester, utc_midnight
from cuenca.operators.quantiles import discrete_quantiles


def _m3(litres) -> F.Column:
    return litres.cast("double") / 1000


def consumption_by_bimester(clean: DataFrame) -> DataFrame:
    """Total m3 and m3 per use type per (neighborhood, year, bimester), with the count of measured readings."""
    v = F.col("volume_l")
    by_type = {
        f"{t}_m3": _m3(F.sum(F.when(F.col("use_type") == t, v))) for t in ("residential", "non_residential", "mixed")
    }
    return (
        clean.filter(F.col("neighborhood_id").isNotNull())
        .groupBy("neighborhood_id", "year", "bimester", "period")
        .agg(_m3(F.sum(v)).alias("total_m3"), *[c.alias(n) for n, c in by_type.items()], F.count(v).alias("readings"))
        .select("neighborhood_id", "year", "bimester", "period", "total_m3", *by_type, "readings")
    )


def residential_litres_by_bimester(clean: DataFrame) -> DataFrame:
    """Residential litres per (neighborhood, year, bimester, period) over measured readings."""
    return (
        clean.filter((F.col("use_type") == "residential") & F.col("volume_l").isNotNull() & F.col("neighborhood_id").isNotNull())
        .groupBy("neighborhood_id", "year", "bimester", "period")
        .agg(F.sum("volume_l").alias("litres"))
    )


def avg_bimonthly_residential(clean: DataFrame) -> DataFrame:
    """Residential m3 per bimester that has a measured residential reading, per neighborhood."""
    return (
        residential_litres_by_bimester(clean)
        .groupBy("neighborhood_id")
        .agg(F.sum("litres").alias("_l"), F.count(F.lit(1)).alias("bimesters"))
        .select("neighborhood_id", (F.col("_l").cast("double") / (F.col("bimesters") * 1000)).alias("avg_m3"), "bimesters")
    )


def consumption_rollup(clean: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Yearly m3 at neighborhood, municipality and city level.

    Readings are reduced to (year, neighborhood) first; only that small result meets
    the neighborhoods table and the rollup, so the rollup's row expansion never
    touches the raw rows.
    """
    per_nbhd = clean.groupBy("year", "neighborhood_id").agg(F.sum("volume_l").alias("litres"))
    located = per_nbhd.join(neighborhoods.select("neighborhood_id", "municipality_id"), "neighborhood_id")
    level = F.grouping("municipality_id") * 2 + F.grouping("neighborhood_id")
    rolled = (
        located.rollup("year", "municipality_id", "neighborhood_id")
        .agg(F.sum("litres").alias("litres"), F.grouping("year").alias("_g"), level.alias("_lvl"))
        .filter(F.col("_g") == 0)
    )
    return rolled.select(
        "year",
        F.when(F.col("_lvl") == 0, "neighborhood").when(F.col("_lvl") == 1, "municipality").otherwise("city").alias("level"),
        "municipality_id",
        "neighborhood_id",
        _m3(F.col("litres")).alias("total_m3"),
    )


def consumption_change(series: DataFrame) -> DataFrame:
    """Change from the previous bimester and from a year before, and a six-bimester moving mean.

    Frames are ranges over the period index, not row offsets, so a missing bimester
    is never bridged to an older one.
    """
    w = Window.partitionBy("neighborhood_id").orderBy("period")
    prev = F.first("total_m3").over(w.rangeBetween(-1, -1))
    year_ago = F.first("total_m3").over(w.rangeBetween(-6, -6))
    return series.select(
        "neighborhood_id",
        "period",
        "total_m3",
        (F.col("total_m3") - prev).alias("prev_change"),
        (F.col("total_m3") - year_ago).alias("yoy_change"),
        F.avg("total_m3").over(w.rangeBetween(-5, 0)).alias("moving_avg_6"),
    )


def consumption_outlook(series: DataFrame, horizon: int = 6, min_points: int = 3) -> DataFrame:
    """Least-squares line of total m3 on the period index, read ``horizon`` bimesters after the last point."""
    pts = series.filter(F.col("total_m3").isNotNull())
    fit = pts.groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("period").alias("last_period"),
        F.regr_slope("total_m3", "period").alias("_slope"),
        F.regr_intercept("total_m3", "period").alias("_icpt"),
    )
    ok = F.col("n") >= min_points
    slope = F.when(ok, F.col("_slope"))
    icpt = F.when(ok, F.col("_icpt"))
    return fit.select(
        "neighborhood_id",
        "n",
        F.col("last_period").cast("int").alias("last_period"),
        slope.alias("slope"),
        icpt.alias("intercept"),
        # greatest() skips NULL, so too few points must be ruled out here
        F.when(ok, F.greatest(F.lit(0.0), icpt + slope * (F.col("last_period") + horizon))).alias("outlook_m3"),
    )


def seasonal_profile(clean: DataFrame) -> DataFrame:
    """Mean yearly residential m3 per (neighborhood, bimester of the year), over the years holding any."""
    return (
        residential_litres_by_bimester(clean)
        .groupBy("neighborhood_id", "bimester")
        .agg(F.count(F.lit(1)).alias("years"), F.sum("litres").alias("_l"))
        .select("neighborhood_id", "bimester", "years", (F.col("_l").cast("double") / (F.col("years") * 1000)).alias("avg_m3"))
    )


def consumption_anomalies(clean: DataFrame, factor: int = 2) -> DataFrame:
    """Bimesters whose residential total is over ``factor`` times the neighborhood's seasonal profile, or under its ``factor``-th part.

    The profile is the mean total of that bimester of the year over the years that have
    one. Whole litres are compared, so a total of exactly ``factor`` times it is no anomaly.
    """
    season = Window.partitionBy("neighborhood_id", "bimester")
    years, litres = F.count(F.lit(1)).over(season), F.sum("litres").over(season)
    return (
        residential_litres_by_bimester(clean).withColumns({"_years": years, "_all": litres, "_scaled": F.col("litres") * years})
        .filter((F.col("_scaled") > factor * F.col("_all")) | (factor * F.col("_scaled") < F.col("_all")))
        .select(
            "neighborhood_id", "year", "bimester", _m3(F.col("litres")).alias("total_m3"),
            (F.col("_all").cast("double") / (F.col("_years") * 1000)).alias("profile_m3"),
            (F.col("_scaled").cast("double") / F.col("_all")).alias("ratio"),
        )
    )


def outlook_backtest(series: DataFrame, horizon: int = 6, min_points: int = 3) -> DataFrame:
    """Mean absolute error of past outlooks per neighborhood, and of simply repeating the value ``horizon`` bimesters earlier.

    Every bimester with ``min_points`` points so far and a point ``horizon`` later is an
    origin; its line is fitted to the points up to it alone.
    """
    order = Window.partitionBy("neighborhood_id").orderBy("period")
    past = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fitted = F.regr_intercept("total_m3", "period").over(past) + F.regr_slope("total_m3", "period").over(past) * (F.col("period") + horizon)
    origins = series.filter(F.col("total_m3").isNotNull()).select(
        "neighborhood_id", "total_m3", F.count(F.lit(1)).over(past).alias("_n"),
        F.greatest(F.lit(0.0), fitted).alias("_forecast"),
        F.first("total_m3").over(order.rangeBetween(horizon, horizon)).alias("_actual"),
    ).filter((F.col("_n") >= min_points) & F.col("_actual").isNotNull())
    return origins.groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(F.col("_actual") - F.col("_forecast"))).alias("mae_m3"),
        F.avg(F.abs(F.col("_actual") - F.col("total_m3"))).alias("naive_mae_m3"),
    )


def yearly_municipality_trend(clean: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Yearly m3 per municipality and its relative change from the previous calendar year."""
    per_nbhd = (
        clean.filter(F.col("volume_l").isNotNull())
        .groupBy("neighborhood_id", "year")
        .agg(F.sum("volume_l").alias("litres"))
    )
    per_mun = (
        per_nbhd.join(neighborhoods.select("neighborhood_id", "municipality_id"), "neighborhood_id")
        .groupBy("municipality_id", "year")
        .agg(F.sum("litres").alias("litres"))
    )
    w = Window.partitionBy("municipality_id").orderBy("year").rangeBetween(-1, -1)
    prev = F.first("litres").over(w)
    return per_mun.select(
        "municipality_id",
        "year",
        _m3(F.col("litres")).alias("total_m3"),
        F.when(prev != 0, (F.col("litres") - prev).cast("double") / prev).alias("change"),
    )


def slice_records(df: DataFrame, date_col: str, start: str, end: str, **values: list[str]) -> DataFrame:
    """Rows with ``start <= date_col < end`` and each named column in its listed values."""
    cond = (F.col(date_col) >= F.lit(start).cast("date")) & (F.col(date_col) < F.lit(end).cast("date"))
    for col, allowed in values.items():
        cond = cond & F.col(col).isin(*allowed)
    return df.filter(cond)


def active_accounts_by_bimester(clean: DataFrame) -> DataFrame:
    """Exact distinct accounts per (neighborhood, period): deduplicated on the key, then counted."""
    return (
        clean.filter(F.col("neighborhood_id").isNotNull())
        .select("neighborhood_id", "period", "account_id")
        .distinct()
        .groupBy("neighborhood_id", "period")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def account_totals(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Summed litres per key over measured readings; keys with none are left out."""
    return (
        clean.filter(F.col("volume_l").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("volume_l").alias("total_l"))
    )


def top_consuming_accounts(clean: DataFrame, k: int = 3) -> DataFrame:
    """The k accounts with the largest total litres per neighborhood, ties to the lower account id."""
    totals = account_totals(clean.filter(F.col("neighborhood_id").isNotNull()), ["neighborhood_id", "account_id"])
    w = Window.partitionBy("neighborhood_id").orderBy(F.col("total_l").desc(), F.col("account_id"))
    return (
        totals.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select("neighborhood_id", F.col("position").cast("int"), "account_id", "total_l")
    )


def account_outliers(clean: DataFrame, factor: int = 10) -> DataFrame:
    """Readings above ``factor`` times the exact median volume of their account."""
    medians = discrete_quantiles(clean, ["account_id"], "volume_l", {"median_l": 0.5})
    return (
        clean.join(medians, "account_id")
        .filter((F.col("median_l") > 0) & (F.col("volume_l") > F.col("median_l") * factor))
        .select(
            "reading_id", "account_id", "neighborhood_id", "reading_date", "volume_l", "median_l",
            (F.col("volume_l").cast("double") / F.col("median_l")).alias("ratio"),
        )
    )


def reading_gaps_by_account(clean: DataFrame) -> DataFrame:
    """Bimesters between an account's first and last reading that hold no reading."""
    return (
        clean.select("account_id", "period")
        .distinct()
        .groupBy("account_id")
        .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"), F.count(F.lit(1)).alias("periods_read"))
        .withColumn("missing", (F.col("last_period") - F.col("first_period") + 1 - F.col("periods_read")).cast("long"))
    )


def reading_corrections(readings: DataFrame) -> DataFrame:
    """Readings loaded in two or more versions, with the first and last volume and load time."""
    versions = readings.select("reading_id", "loaded_at", "volume_l").dropDuplicates(["reading_id", "loaded_at"])
    return (
        versions.groupBy("reading_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min_by("volume_l", "loaded_at").alias("first_volume_l"),
            F.max_by("volume_l", "loaded_at").alias("last_volume_l"),
        )
        .filter(F.col("versions") >= 2)
    )


def late_readings_by_bimester(readings: DataFrame, late_days: int = 60) -> DataFrame:
    """Distinct raw rows per bimester of reading_date, and how many were loaded over ``late_days`` after that date."""
    rows = readings.select("reading_id", "loaded_at", "reading_date").dropDuplicates(["reading_id", "loaded_at"])
    limit = utc_midnight(F.col("reading_date")) + F.expr(f"INTERVAL {late_days} DAYS")
    return (
        rows.groupBy(F.year("reading_date").cast("int").alias("year"), bimester(F.col("reading_date")).alias("bimester"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("loaded_at") > limit).alias("late"))
        .withColumn("late_share", F.col("late") / F.col("rows"))
    )
