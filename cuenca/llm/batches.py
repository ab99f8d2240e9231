"""Run a Python function over the whole texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: A word: a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Texts that are handled, and whose results are handed back, at a time.
ROWS = 500


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``ROWS`` at most; an empty batch stays one."""
    for batch in batches:
        for start in range(0, max(batch.num_rows, 1), ROWS):
            yield batch.slice(start, ROWS)


def schema_of(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)


def map_texts(docs: DataFrame, schema: str, score: Callable[[str], tuple], null_text: str = "") -> DataFrame:
    """(doc_id, *score(text)) for every row of ``docs``; a null text counts as ``null_text``.

    ``schema`` names the columns that ``score`` returns. Only ``ROWS`` results are held
    at a time; there is no shuffle, so a lost task is simply rerun.
    """
    rows = docs.select("doc_id", "text")
    out = StructType([rows.schema["doc_id"], *schema_of(schema).fields])
    target = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            scored = [score(null_text if t is None else t) for t in batch.column(1).to_pylist()]
            columns = list(zip(*scored, strict=True)) or [()] * (len(target) - 1)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, list(target)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(target.field(0).type), *arrays], schema=target)

    return rows.mapInArrow(run, out)


def keep_rows(docs: DataFrame, keep: Callable[[str], bool]) -> DataFrame:
    """The rows of ``docs``, all columns, whose text (null: empty) passes ``keep``."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            yield batch.filter(pa.array([keep(t or "") for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
