"""Small dense matrices summed up over many rows.

The matrices' size follows the number of dimensions (vector entries, champions),
never the number of rows, so one fits into a task and on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def added_up(rows: DataFrame, size: int, products: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
             kind: str = "double") -> np.ndarray:
    """Sum of the matrices that ``products`` makes of every batch of rows; each has ``size`` columns.

    Every task adds up its own and sends one row for each row of the matrix, and
    Spark adds those up. No rows give an empty array.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for product in products(batch):
                total = product if total is None else total + product
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(np.arange(len(total)), pa.int32()), "entries": list(total)})

    partial = rows.mapInArrow(run, f"line int, entries array<{kind}>")
    sums = partial.groupBy("line").agg(F.array(*[F.sum(F.get("entries", F.lit(j))) for j in range(size)]).alias("entries"))
    return np.array([r.entries for r in sums.orderBy("line").collect()])
