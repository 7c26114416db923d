"""Spark session utilities for all jobs: size limits, shared scratch storage and concurrent actions."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from importlib.resources import files as package_files
from threading import Lock
from typing import NamedTuple
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from keepwatch import files
from keepwatch.errors import ConfigurationError

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = "spark.keepwatch.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.keepwatch.maxGroupRows"
TREE_SAMPLE_ROWS = "spark.keepwatch.treeSampleRows"
BOOTSTRAP_ROWS = "spark.keepwatch.bootstrapRows"
MAX_BATCH_BYTES = "spark.keepwatch.maxBatchBytes"
MAX_CONCURRENT_FIT_ROWS = "spark.keepwatch.maxSideBySideRows"
MAX_UNAGGREGATED_ROWS = "spark.keepwatch.maxUntalliedRows"

_MAX_CONCURRENT_ACTIONS = 12
_SINGLE_PARTITION_MAX_BYTES = 256 * 1024
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class TableSize(NamedTuple):
    """A table's row count and uncompressed in-memory size in bytes."""

    rows: int
    bytes: int


_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_ship_package_lock = Lock()


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size of a broadcast table."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 1024 * 1024)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is treated as skewed and split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def tree_sample_rows(spark: SparkSession) -> int:
    """Return the approximate training row limit for tuned forests and for classification trees deeper than 10."""
    return int(spark.conf.get(TREE_SAMPLE_ROWS, "20000"))


def bootstrap_rows(spark: SparkSession) -> int:
    """Return the approximate maximum bootstrap sample size for each tree of a tuned forest."""
    return int(spark.conf.get(BOOTSTRAP_ROWS, "1000"))


def max_concurrent_fit_rows(spark: SparkSession) -> int:
    """Return the training row count above which executor memory allows only one model fit at a time."""
    return int(spark.conf.get(MAX_CONCURRENT_FIT_ROWS, "1000000"))


def max_unaggregated_rows(spark: SparkSession) -> int:
    """Return the training row count above which trees and random forests are fitted on counts of binned rows."""
    return int(spark.conf.get(MAX_UNAGGREGATED_ROWS, "1000000"))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the approximate limit on input file bytes per streaming or merge batch."""
    return int(spark.conf.get(MAX_BATCH_BYTES, str(16 * 1024**3)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on actual file sizes, without running a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a stored table to one partition if it is small, so that grouping and sorting it need no shuffle."""
    return df.coalesce(1) if estimated_bytes(df) <= _SINGLE_PARTITION_MAX_BYTES else df


def _variable_width_bytes_sql(field: StructField) -> str:
    name = f"`{field.name.replace('`', '``')}`"
    dtype = field.dataType
    if isinstance(dtype, NumericType | BooleanType):
        return "0"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"coalesce(8 * array_size({name}), 0)"
    return f"coalesce(octet_length({name if isinstance(dtype, StringType | BinaryType) else f'string({name})'}), 0)"


def _size_aggregates(df: DataFrame) -> list[Column]:
    """Build the aggregates for a ``TableSize``: 8 bytes per row and per value, plus variable-width value lengths."""
    row_bytes_sql = " + ".join(
        [f"{8 * (len(df.columns) + 1)}L", *map(_variable_width_bytes_sql, df.schema)]
    )
    return [
        F.expr("count(*) AS rows"),
        F.expr(f"coalesce(sum({row_bytes_sql}), 0) AS bytes"),
    ]


def measure_size(df: DataFrame) -> TableSize:
    """Measure the actual size of ``df``. This scans the data once, unless the size is already cached."""
    if df not in _sizes:
        _sizes[df] = TableSize(
            *coalesce_if_small(df).select(_size_aggregates(df)).first()
        )
    return _sizes[df]


def has_cached_size(df: DataFrame) -> bool:
    """Return whether the size of ``df`` is cached, so that ``measure_size`` needs no scan."""
    return df in _sizes


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unconfigured only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not _is_local_mode(spark):
        raise ConfigurationError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keepwatch-"))
    return sc.getCheckpointDir()


def unique_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return files.join(get_shared_dir(spark), f"keepwatch-{label}-{uuid.uuid4().hex}")


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that they do not need it installed."""
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        zip_buffer, unvisited = io.BytesIO(), [
            (__package__, package_files(__package__))
        ]
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            while unvisited:
                name, entry = unvisited.pop()
                if entry.is_dir():
                    unvisited += [
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif name.endswith(".py"):
                    archive.writestr(name, entry.read_bytes())
        archive_dir = (
            f"file:{SparkFiles.getRootDirectory()}/code"
            if _is_local_mode(spark)
            else get_shared_dir(spark)
        )
        path = files.join(archive_dir, f"keepwatch-code-{uuid.uuid4().hex}.zip")
        files.write_bytes(spark, path, zip_buffer.getvalue())
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
        spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())
        _contexts_with_package.add(spark.sparkContext)


def create_scratch_dir(spark: SparkSession, write: Callable[[str], None]) -> str:
    """Populate a new shared directory with ``write``. It is deleted when the application or ``scratch_scope`` ends."""
    path = unique_shared_path(spark, "scratch")
    write(path)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    if (scope := _scope.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.callback(lambda: file_system.delete(hadoop_path, True))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet via ``create_scratch_dir`` and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss and is read from columnar files.
    """
    return df.sparkSession.read.schema(df.schema).parquet(
        create_scratch_dir(df.sparkSession, df.write.parquet)
    )


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get file-based size statistics, and measure it if it is a broadcast candidate."""
    if has_cached_size(df):
        return df
    materialized_df = materialize(df)
    if estimated_bytes(materialized_df) <= max_broadcast_bytes(df.sparkSession):
        measure_size(materialized_df)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` created inside the block.

    Can also decorate a job whose result is stored or small, and so no longer depends on those tables.
    """
    with ExitStack() as cleanup_stack:
        token = _scope.set(cleanup_stack)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for an iterative fit and unpersist it on exit. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows and cache its size. Reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    df = (
        spark.createDataFrame(arrow_table, struct)
        if records
        else spark.createDataFrame([], struct).limit(0)
    )
    _sizes[df] = TableSize(
        len(records), arrow_table.nbytes + 8 * len(records) * (len(struct) + 1)
    )
    return df


def materialize_small_result(df: DataFrame) -> DataFrame:
    """Collect a small, bounded result (e.g. one row per model) into a reusable DataFrame, preserving row order."""
    return create_local_df(df.sparkSession, df.collect(), df.schema).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)
