"""Serialization of feature vectors as one binary value per user.

Spark writes, reads and transfers vectors to Python element by element, but copies a binary value in one operation.
The UDFs reference only NumPy and Arrow, so executors can run them without this package installed.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

PACKED_FEATURES = "packed_features"

VectorReader = Callable[[pa.Array], pa.StructArray]
# An input column and the function that encodes each of its Arrow batches on the executors.
Encoding = tuple[Column, Callable[[pa.Array], np.ndarray]]


def encode_numeric(
    value: Column, median: float | None, mean: float | None, stddev: float
) -> Encoding:
    """Standardize a numeric column, imputing missing values with the median, or the mean if there is no median."""

    def encode(column: pa.Array) -> np.ndarray:
        if mean is None:
            return np.zeros(len(column))
        values = column.to_numpy(zero_copy_only=False)
        fill_value = 0 if median is None else (median - mean) / stddev
        return np.where(np.isfinite(values), (values - mean) / stddev, fill_value)

    return value.cast("double"), encode


def encode_categorical(value: Column, levels: Sequence[bytes], offset: int) -> Encoding:
    """Map categories to one-hot indices starting at ``offset``. Nulls map to the first level, unseen values to -1."""

    def encode(column: pa.Array) -> np.ndarray:
        if not levels:
            return np.full(len(column), -1)
        indices = pc.index_in(
            column.cast(pa.binary()), pa.array([*levels, None], pa.binary())
        )
        return np.append(offset + np.arange(len(levels)), [offset, -1])[
            indices.fill_null(-1).to_numpy()
        ]

    return value.cast("string"), encode


def _record_dtype(layout: dict[str, int]) -> np.dtype:
    index_dtype = np.min_scalar_type(-1 - layout["width"]).newbyteorder("<")
    return np.dtype(
        [
            ("scaled", "<f8", (layout["numbers"],)),
            ("slots", index_dtype, (layout["texts"],)),
        ]
    )


def pack_features(
    numeric: Sequence[Encoding], categorical: Sequence[Encoding], num_features: int
) -> Column:
    """Build the ``PACKED_FEATURES`` column from scaled numeric values and active one-hot indices (-1 for none)."""
    layout = {"numbers": len(numeric), "texts": len(categorical), "width": num_features}
    dtype, (input_cols, encoders) = _record_dtype(layout), zip(
        *numeric, *categorical, strict=True
    )

    def pack(*columns: pa.Array) -> pa.Array:
        records = np.empty(len(columns[0]), dtype)
        for target, encode, column in zip(
            [*records["scaled"].T, *records["slots"].T], encoders, columns, strict=True
        ):
            target[:] = encode(column)
        buffers = [None, pa.py_buffer(records.tobytes())]
        return pa.Array.from_buffers(
            pa.binary(dtype.itemsize), len(records), buffers
        ).cast(pa.binary())

    return F.arrow_udf(pack, "binary")(*input_cols).alias(
        PACKED_FEATURES, metadata=layout
    )


def make_unpacker(users: DataFrame) -> VectorReader:
    """Return a function that decodes this DataFrame's ``PACKED_FEATURES`` values into sparse vector structs."""
    layout = users.schema[PACKED_FEATURES].metadata
    fields = list(to_arrow_type(VectorUDT.sqlType()))
    dtype = _record_dtype(layout)
    num_numeric = layout["numbers"]

    def unpack(column: pa.Array) -> pa.Array:
        row_count = len(column)
        fixed_width = column.cast(pa.binary(dtype.itemsize))
        records = np.frombuffer(
            fixed_width.buffers()[1],
            dtype,
            row_count,
            fixed_width.offset * dtype.itemsize,
        )
        indices = np.empty((row_count, num_numeric + layout["texts"]), np.int32)
        indices[:, :num_numeric], indices[:, num_numeric:] = (
            np.arange(num_numeric),
            records["slots"],
        )
        values = np.ones(indices.shape)
        is_known = indices >= 0
        values[:, :num_numeric] = records["scaled"]
        offsets = np.append(0, is_known.sum(axis=1).cumsum()).astype(np.int32)
        arrays = [
            np.zeros(row_count, np.int8),
            np.full(row_count, layout["width"], np.int32),
        ]
        for entries, field in zip((indices, values), fields[2:], strict=True):
            arrays.append(
                pa.ListArray.from_arrays(offsets, entries[is_known], field.type)
            )
        return pa.StructArray.from_arrays(arrays, fields=fields)

    return unpack


def unpack_features(users: DataFrame) -> Column:
    """Decode the ``PACKED_FEATURES`` column into Spark ML vectors."""
    return F.arrow_udf(make_unpacker(users), VectorUDT())(PACKED_FEATURES)
