"""Consumption jobs over clean meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.functions.dates import add_bimester as _add_bimester
from cuenca.operators import consumption as C
from cuenca.operators.cleaning import readings_quarantine as _quarantine
from cuenca.operators.drought import drought_as_of
from cuenca.plans import inputs as I


def consumption_by_bimester(spark: SparkSession, root: str) -> DataFrame:
    """Total, per-use-type m3 and measured readings per neighborhood and bimester."""
    return I.series(spark, root)


def avg_bimonthly_residential(spark: SparkSession, root: str) -> DataFrame:
    """Average residential m3 per bimester with a residential reading, per neighborhood."""
    return I.avg_residential(spark, root)


def consumption_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Yearly m3 at neighborhood, municipality and city level."""
    return C.consumption_rollup(I.clean_readings(spark, root), I.neighborhoods(spark, root))


def consumption_change(spark: SparkSession, root: str) -> DataFrame:
    """Bimester-on-bimester and year-on-year change, and a six-bimester moving mean."""
    return C.consumption_change(I.series(spark, root))


def consumption_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares projection six bimesters past each neighborhood's last one."""
    return C.consumption_outlook(I.series(spark, root))


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical residential m3 of each neighborhood in each bimester of the year."""
    return C.seasonal_profile(I.clean_readings(spark, root))


def consumption_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Bimesters in which a neighborhood used over twice or under half its usual residential volume."""
    return C.consumption_anomalies(I.clean_readings(spark, root))


def outlook_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Past error of the consumption outlook beside that of last year's value."""
    return C.outlook_backtest(I.series(spark, root))


def yearly_municipality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly m3 per municipality and its relative change."""
    return C.yearly_municipality_trend(I.clean_readings(spark, root), I.neighborhoods(spark, root))


def add_bimester(spark: SparkSession, root: str) -> DataFrame:
    """Year, bimester, period and bimester start of every distinct reading date."""
    dates = I.raw(spark, root, "readings").select("reading_date").distinct()
    return _add_bimester(dates, "reading_date")


def slice_readings(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2023-07-01", use_types: tuple[str, ...] = ("residential",)) -> DataFrame:
    """Clean readings of one map frame: a date range and a set of use types."""
    clean = I.clean_readings(spark, root)
    return C.slice_records(clean, "reading_date", start, end, use_type=list(use_types)).select(
        "reading_id", "account_id", "neighborhood_id", "reading_date", "use_type", "volume_l"
    )


def active_accounts_by_bimester(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct accounts read per neighborhood and bimester."""
    return C.active_accounts_by_bimester(I.clean_readings(spark, root))


def top_consuming_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The three largest accounts by litres in each neighborhood."""
    return C.top_consuming_accounts(I.clean_readings(spark, root), 3)


def account_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings above ten times their account's median volume."""
    return C.account_outliers(I.clean_readings(spark, root), 10)


def reading_gaps_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Bimesters without a reading between each account's first and last."""
    return C.reading_gaps_by_account(I.clean_readings(spark, root))


def reading_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Readings loaded in more than one version."""
    return C.reading_corrections(I.raw(spark, root, "readings"))


def late_readings_by_bimester(spark: SparkSession, root: str) -> DataFrame:
    """Readings per bimester that reached the export over 60 days after their date."""
    return C.late_readings_by_bimester(I.raw(spark, root, "readings"), 60)


def readings_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw reading rows that the clean table does not keep, with the reason."""
    return _quarantine(I.raw(spark, root, "readings"))


def consumption_per_dwelling(spark: SparkSession, root: str) -> DataFrame:
    """Average residential m3 per dwelling per bimester."""
    from cuenca.operators.supply import dwellings_by_neighborhood

    avg = I.avg_residential(spark, root)
    dw = dwellings_by_neighborhood(I.clean_housing(spark, root))
    return avg.join(dw, "neighborhood_id", "left").select(
        "neighborhood_id", "avg_m3", "dwellings",
        F.when(F.col("dwellings") != 0, F.col("avg_m3") / F.col("dwellings")).alias("m3_per_dwelling"),
    )


def drought_as_of_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each clean reading with its municipality's drought level in force on the reading date."""
    clean = I.clean_readings(spark, root).select("reading_id", "reading_date", "neighborhood_id")
    located = clean.join(I.neighborhoods(spark, root).select("neighborhood_id", "municipality_id"), "neighborhood_id", "left")
    return drought_as_of(located, I.clean_drought(spark, root), "reading_date", 45).select(
        "reading_id", "reading_date", "municipality_id", "drought_observed_on", "drought_level"
    )


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Neighborhoods lacking readings or housing, and ids used there that no neighborhood has."""
    nb = I.neighborhoods(spark, root).select("neighborhood_id")
    out = []
    for table, missing, unknown in (("readings", "no_readings", "unknown_in_readings"), ("housing", "no_housing", "unknown_in_housing")):
        used = I.raw(spark, root, table).filter(F.col("neighborhood_id").isNotNull()).groupBy("neighborhood_id").agg(F.count(F.lit(1)).alias("rows"))
        out.append(nb.join(used, "neighborhood_id", "left_anti").select(F.lit(missing).alias("kind"), "neighborhood_id", F.lit(0).cast("long").alias("rows")))
        out.append(used.join(nb, "neighborhood_id", "left_anti").select(F.lit(unknown).alias("kind"), "neighborhood_id", "rows"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result
