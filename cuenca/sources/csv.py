"""Typed reading of CSV exports, with rows that do not parse set apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "escape": '"',
    # surrounding spaces are data: keep them both ways
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _field(field: T.StructField) -> Column:
    """A value as a CSV field: a string in quotes, so that an empty one differs from NULL, which is nothing at all."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        text = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    else:
        text = F.date_format(value, TIMESTAMP_FORMAT) if isinstance(field.dataType, T.TimestampType) else value.cast("string")
    return F.coalesce(text, F.lit(""))


def write_csv(df: DataFrame, path: str, encoding: str = "ISO-8859-1") -> None:
    """One CSV export with a header, every string quoted, NULL as an empty unquoted field.

    Spark's writer quotes all fields or none, so it gets whole lines as its only column.
    """
    line = F.concat_ws(",", *map(_field, df.schema.fields)).alias(",".join(df.columns))
    df.select(line).write.mode("overwrite").options(header="true", encoding=encoding, sep="\u0001", quote="\u0000", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)


# A quoted empty field is read as this marker and turned back into "" afterwards;
# otherwise the reader would fold it into NULL along with the unquoted empty field.
EMPTY_MARKER = "\u0000empty\u0000"


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "ISO-8859-1") -> tuple[DataFrame, DataFrame]:
    """(good rows typed by ``schema``, rejected rows with their raw line).

    A line with a value that does not parse as its column's type is kept whole in
    ``raw_line`` instead of silently turning that value into NULL.
    """
    corrupt = "_raw_line"
    read_schema = T.StructType(schema.fields + [T.StructField(corrupt, T.StringType())])
    df = (
        spark.read.schema(read_schema)
        .options(**CSV_OPTIONS)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt)
        .option("emptyValue", EMPTY_MARKER)
        .csv(path)
        # Spark refuses plans that read only the raw-line column of a CSV scan (a count
        # of good rows would); materialising the typed rows once lifts that limit
        .checkpoint()
    )
    restored = [
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ]
    good = df.filter(F.col(corrupt).isNull()).select(*restored)
    bad = df.filter(F.col(corrupt).isNotNull()).select(F.col(corrupt).alias("raw_line"))
    return good, bad
