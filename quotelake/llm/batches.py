"""Run a Python function over the texts of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from quotelake.session import stored as stored


#: Bytes of text that a Python function gets at once, or one longer text.
PART_BYTES = 1 << 23


def split_batch(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of bounded text, so that long texts do not add up in a worker's memory."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
    full = np.flatnonzero(np.diff(ends // PART_BYTES, prepend=0)) if len(ends) else ends
    cuts = [0, *full[full > 0].tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with more underscores before it while ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def map_texts(df: DataFrame, keep: list[str], column: str, made: str,
              function: Callable[..., list[list]], also: tuple[str, ...] = (), kind: str = "string") -> DataFrame:
    """The ``keep`` columns of ``df`` and the columns that ``function`` makes.

    ``function`` gets the values of ``column`` as ``kind``, string or binary
    (NULL comes as an empty one), and those of the ``also`` columns, and returns one list per column of
    ``made``, a schema in DDL form. Other columns of ``df`` never reach Python.
    Where ``made`` names a column of
    ``keep``, the made column takes its place.
    """
    new = _parse_datatype_string(made)
    keep = [name for name in keep if name.lower() not in {f.name.lower() for f in new}]
    rows = df.select(*[df[name] for name in keep], F.coalesce(df[column].cast(kind), F.lit("").cast(kind)).alias("_text"),
                     *[df[name].alias(f"_also{i}") for i, name in enumerate(also)])
    n_kept = len(keep)
    out = StructType([*rows.schema.fields[:n_kept], *new.fields])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches if whole.num_rows for part in split_batch(whole, n_kept)):
            columns = function(*[batch.column(i).to_pylist() for i in range(n_kept, batch.num_columns)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).cast(arrow.field(i).type) for i in range(n_kept)]
                + [pa.array(values, arrow.field(n_kept + i).type) for i, values in enumerate(columns)],
                names=arrow.names)

    return rows.mapInArrow(run, out)


def chunks(texts: list[str], size: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` that hold about ``size`` characters each, or one longer text."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > size:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)
