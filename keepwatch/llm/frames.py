"""Helpers for passing documents to vectorised Python code in small Arrow batches, regardless of partition size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepwatch.operators.joins import lookup
from keepwatch.runtime import ship_package, materialize_with_stats

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
# The vectorised code uses about 50 bytes per character, so a chunk of this size fits in the CPU cache.
_CHUNK_BYTES = 1 << 17

Columns = Sequence[Sequence]


def text_bytes(column: str | Column = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to the executors and lower the Arrow batch size, unless the session already sets it."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode an array of ``text_bytes`` values. Invalid UTF-8 bytes become replacement characters."""
    return [text.decode("utf-8", "replace") for text in texts.to_pylist()]


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices that group whole texts into chunks of at most ``_CHUNK_BYTES`` plus one text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 16, dtype=np.int64)
        // _CHUNK_BYTES
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
        )
    ]


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from one array or list per column."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def with_text_columns(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text_cols: Sequence[str | Column] = ("text",),
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only the text columns are sent to Python.

    ``func`` takes one list of strings per text column and returns one array or list per new column.
    """
    output_schema = arrow_schema(schema)

    @F.arrow_udf(schema)
    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*[decode_texts(column[chunk]) for column in columns])
            for chunk in chunk_slices(columns[0])
        ]
        return pa.concat_batches(
            [to_record_batch(result, output_schema) for result in results]
        ).to_struct_array()

    prepare_tasks(docs.sparkSession)
    return docs.drop(*output_schema.names).select(
        "*", F.inline(F.array(apply(*map(text_bytes, text_cols))))
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
):
    """Run ``mapInArrow`` over small batches. ``func`` yields one array or list per column of ``schema``."""
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            to_record_batch(columns, output_schema) for columns in func(batches)
        )
        # Python workers are reused across tasks and would otherwise hold a fit's peak memory for the rest of the job.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    prepare_tasks(df.sparkSession)
    return df.mapInArrow(apply, schema)


def sample_texts(labelled: DataFrame, texts_per_label: int) -> DataFrame:
    """Sample up to about ``texts_per_label`` distinct texts per label.

    Returns a materialized DataFrame of ``label``, ``text`` and the text hash ``key``. The texts with the smallest
    hashes are selected, so the sample does not depend on ids, duplicates or partitioning.
    """
    keyed = labelled.select("label", "text", F.xxhash64("text").alias("key"))
    rates = materialize_with_stats(
        keyed.groupBy("label").agg(
            (texts_per_label / F.count_distinct("key")).alias("rate")
        )
    )
    is_sampled = F.shiftrightunsigned("key", 11) / float(2**53) < F.col("rate")
    return materialize_with_stats(
        lookup(keyed, rates, "label", "inner").where(is_sampled).drop("rate").distinct()
    )


def select_binary_labelled(docs: DataFrame, label_col: str) -> DataFrame:
    """Select ``text`` and an integer ``label`` from rows with non-null text and a label of 0 or 1."""
    labelled = docs.select("text", F.col(label_col).try_cast("int").alias("label"))
    return labelled.where("text IS NOT NULL AND label IN (0, 1)")


def count_by_label(labelled: DataFrame) -> np.ndarray:
    """Return the row counts for ``label`` 0 and 1, in that order."""
    return np.array(
        labelled.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
