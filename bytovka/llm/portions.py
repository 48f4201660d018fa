"""Hand texts to Python a few at a time.

Spark sends thousands of rows together, which are far larger as Python strings
than in the Arrow batch that brings them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Characters of the texts that are Python strings at the same time.
PORTION = 1 << 21


def portions(batches: Iterable[pa.RecordBatch], size: int = PORTION) -> Iterator[pd.DataFrame]:
    """Rows in runs of about ``size`` characters in the column ``text``; a longer text is a run of its own."""
    for batch in batches:
        if len(batch):
            total = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
            starts = np.flatnonzero(np.diff(total // size, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
                yield batch.slice(start, end - start).to_pandas(integer_object_nulls=True)


def map_texts(
    texts: DataFrame, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str, size: int = PORTION
) -> DataFrame:
    """``texts.mapInPandas(work, schema)``, but ``work`` gets its rows in ``portions`` of their column ``text``."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in work(portions(batches, size)):
            yield pa.RecordBatch.from_pandas(made, schema=fields, preserve_index=False)

    return texts.mapInArrow(run, schema)


def joined(values: Iterable[bytes], kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow column of binary ``values``, or of another ``kind`` with such a layout, that are never all held apart."""
    body, ends = bytearray(), [0]
    for value in values:
        body += value
        ends.append(len(body))
    return pa.Array.from_buffers(kind or pa.binary(), len(ends) - 1, [None, pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(body)])
