"""Load the raw tables and check them against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cuenca.schemas import RAW


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def schema_problems(table: str, found: T.StructType, declared: T.StructType) -> list[tuple]:
    """(table, column, problem, expected_type, found_type) for every missing, mistyped or extra column."""
    have = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    out = []
    for name, dtype in want.items():
        if name not in have:
            out.append((table, name, "missing", dtype.simpleString(), None))
        elif have[name] != dtype:
            out.append((table, name, "mistyped", dtype.simpleString(), have[name].simpleString()))
    for name, dtype in have.items():
        if name not in want:
            out.append((table, name, "extra", None, dtype.simpleString()))
    return out


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    """Parquet files mark some columns non-nullable; types compare without that flag."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    return dtype


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table as stored, without any check."""
    return spark.read.parquet(table_path(root, name))


def load_table(spark: SparkSession, root: str, name: str, allow_extra: bool = True) -> DataFrame:
    """Load one raw table; fail on a missing or mistyped column, and on an undeclared one unless ``allow_extra``.

    Jobs that only read a table allow extra columns (a publisher may add one) and drop
    them; jobs that publish a clean table refuse them, until the declaration is settled.
    """
    df = read_raw(spark, root, name)
    declared = RAW[name]
    found = _strip_nullability(df.schema)
    problems = [p for p in schema_problems(name, found, declared) if not (allow_extra and p[2] == "extra")]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(f"{c} {p} (want {e}, found {f})" for _, c, p, e, f in problems))
    return df.select(*[f.name for f in declared.fields])


PROBLEM_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
    ]
)


def validate_table_schemas(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """One row per missing, mistyped or extra column over the seven raw tables.

    Only file footers are read. With ``fail=True`` a non-empty result raises, which
    is how a load job refuses tables that drifted from their declaration.
    """
    rows = []
    for name, declared in RAW.items():
        found = _strip_nullability(read_raw(spark, root, name).schema)
        rows.extend(schema_problems(name, found, declared))
    if fail and rows:
        raise SchemaMismatch("; ".join(f"{t}.{c}: {p}" for t, c, p, _, _ in rows))
    return spark.createDataFrame(rows, PROBLEM_SCHEMA)
