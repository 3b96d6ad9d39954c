"""Adding columns that Python computes from one text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Texts handed over at once take about this much memory, or one text does.
BATCH_BYTES = 4_000_000


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without the columns of these names, compared as Spark does, ignoring case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c.replace('`', '``')}`"] for c in df.columns if c.lower() not in taken])


def add_text_columns(
    df: DataFrame,
    text: str,
    fields: Sequence[StructField],
    compute: Callable[[list[str | None]], Sequence[pa.Array]],
) -> DataFrame:
    """All columns of ``df`` and, after them, ``fields`` computed from the text column.

    ``compute`` gets a few megabytes of texts (None for null) and returns
    one array per field.  A column of ``df`` that has the name of a new field
    is replaced.  Rows stay where they are: nothing is shuffled.
    """
    names = [f.name for f in fields]
    kept = without(df, names)
    places = [i for i, column in enumerate(kept.columns) if column.lower() == text.lower()]
    if not places:  # the text itself is replaced, so a copy of it goes along, named apart from all columns
        kept = kept.select("*", df[text].alias("_".join(["source", *df.columns])))
    place, width = (places[0], len(kept.columns)) if places else (len(kept.columns) - 1, len(kept.columns) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, place):
                made = compute(part.column(place).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *made], names=[*part.schema.names[:width], *names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields[:width], *fields]))


def parts_of(batch: pa.RecordBatch, text: int, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``limit`` bytes of text, or one longer text, without copying."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, done + limit, side="right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop
