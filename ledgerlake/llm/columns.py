"""Adding columns that Python computes from whole texts, a batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT = "__text"


def without(docs: DataFrame, names: Sequence[str]) -> list[str]:
    """Columns of ``docs`` except ``names``, compared as Spark does, without case."""
    gone = {name.lower() for name in names}
    return [c for c in docs.columns if c.lower() not in gone]


def add_columns(
    docs: DataFrame,
    text: str,
    make: Callable[[pa.Array], Sequence],
    fields: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with the columns that ``make`` computes from the text column.

    ``make`` gets a batch's texts and returns one array per field of the DDL
    string ``fields``. ``keep`` names the input columns to return, all by
    default. A new column replaces an input column of the same name.
    """
    new = T.StructType.fromDDL(fields)
    names = set(without(docs, new.names))
    kept = [c for c in (docs.columns if keep is None else keep) if c in names]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(_TEXT))
    schema = T.StructType(source.schema.fields[:-1] + new.fields)

    def run(batches):
        for batch in batches:
            made = [pa.array(values) for values in make(batch.column(len(kept)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], names=schema.names)

    return source.mapInArrow(run, schema)


def keep_rows(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame], condition: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` for which ``condition`` holds on the columns that ``judge`` adds.

    ``judge`` gets the documents and the name of their text column. Columns are
    renamed for it, so that an input column is never mistaken for one it adds.
    """
    names = [f"__column{k}" for k in range(len(docs.columns))]
    judged = judge(docs.toDF(*names), names[docs.columns.index(text)])
    return judged.where(condition).select(*names).toDF(*docs.columns)
