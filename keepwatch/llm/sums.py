"""Element-wise summation of fixed-size per-partition arrays, such as hashed counts or network weight updates."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keepwatch.llm.frames import Columns, map_batches

_SLICE_LENGTH = 1 << 13
_SLICE_SCHEMA = "start long, numbers binary"


def sum_arrays(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type,
):
    """Apply ``function`` to each non-empty partition and return the element-wise sum of the resulting arrays.

    The arrays are sliced, shuffled by slice offset and summed on the executors, so the driver collects only one array
    regardless of the number of partitions.
    """

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is not None:
            array = function(chain([first_batch], batches)).astype(dtype, copy=False)
            starts = range(0, size, _SLICE_LENGTH)
            yield starts, [
                array[start : start + _SLICE_LENGTH].tobytes() for start in starts
            ]

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, slice_bytes in zip(*batch.to_pydict().values(), strict=True):
                totals[start] = totals.get(start, 0) + np.frombuffer(
                    slice_bytes, dtype
                ).astype(np.float64)
        yield list(totals), [total.astype(dtype).tobytes() for total in totals.values()]

    summed = map_batches(
        map_batches(df, emit_slices, _SLICE_SCHEMA).repartition("start"),
        sum_slices,
        _SLICE_SCHEMA,
    ).toArrow()
    result = np.zeros(size, dtype)
    for start, slice_bytes in zip(*summed.to_pydict().values(), strict=True):
        result[start : start + _SLICE_LENGTH] = np.frombuffer(slice_bytes, dtype)
    return result
