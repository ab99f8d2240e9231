"""Declared schemas of the raw tables and of the clean tables the jobs publish."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# polygons -> rings (first is the shell, later ones holes) -> vertices
GEOM = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

_L, _I, _S, _D, _TS, _F = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW = {
    "municipalities": _schema(("municipality_id", _L), ("name", _S)),
    "neighborhoods": _schema(("neighborhood_id", _L), ("name", _S), ("municipality_id", _L), ("geom", GEOM)),
    "zones": _schema(("zone_id", _L), ("feasibility", _I), ("feature", _S), ("source", _S), ("updated_on", _D)),
    "housing": _schema(
        ("block_id", _L), ("neighborhood_id", _L), ("census_year", _I), ("dwellings", _L), ("rationed", _L),
        ("with_cistern", _L), ("with_roof_tank", _L), ("rationed_no_storage", _L),
    ),
    "drought": _schema(("municipality_id", _L), ("observed_on", _D), ("level", _I), ("published_at", _TS)),
    "readings": _schema(
        ("reading_id", _L), ("account_id", _L), ("neighborhood_id", _L), ("colonia", _S), ("alcaldia", _S),
        ("reading_date", _D), ("use_type", _S), ("volume_l", _L), ("loaded_at", _TS),
    ),
    "reports": _schema(
        ("report_id", _L), ("reported_at", _TS), ("received_at", _TS), ("channel", _S), ("category", _S),
        ("x", _F), ("y", _F), ("neighborhood_text", _S), ("description", _S), ("status", _S), ("closed_at", _TS),
    ),
}

CLEAN_READINGS = _schema(
    ("reading_id", _L), ("account_id", _L), ("neighborhood_id", _L), ("reading_date", _D), ("year", _I),
    ("bimester", _I), ("period", _I), ("use_type", _S), ("volume_l", _L), ("loaded_at", _TS),
)

CLEAN_REPORTS = _schema(
    ("report_id", _L), ("reported_at", _TS), ("received_at", _TS), ("channel", _S), ("category", _S),
    ("x", _F), ("y", _F), ("neighborhood_id", _L), ("status", _S), ("closed_at", _TS),
    ("hours_to_close", _F), ("received_late", T.BooleanType()),
)

USE_TYPES = ("residential", "non_residential", "mixed")
REPORT_CATEGORIES = ("leak", "no_supply", "low_pressure", "quality", "other")
