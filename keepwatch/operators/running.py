"""Running sums and maxima over ordered groups of any size.

A window function sorts each group in a single task. To avoid that, skewed groups are range-partitioned by
their sort order: each range runs its own window, and the result is merged with the aggregate of preceding ranges.
Exact ranks, quantiles, ROC-AUC and as-of lookups are all built on this.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keepwatch.operators.joins import (
    broadcast_if_small,
    transform_with_skew_split,
    join_null_safe,
)
from keepwatch.runtime import materialize, materialize_with_stats

SortOrder = Sequence[str | Column]


@dataclass(frozen=True)
class _AssociativeAggregate:
    """An associative aggregate: ``over`` aggregates rows and ``merge`` combines two nullable partial results."""

    over: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    ignores_copies: bool = False


_SUM = _AssociativeAggregate(
    F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
)
_MAX = _AssociativeAggregate(F.max, F.greatest, ignores_copies=True)


def with_preceding_sum(
    df: DataFrame, value: str, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the group's preceding rows, and ``total``, the group's sum."""
    return _running_aggregate(df, value, _SUM, by, order).withColumn(
        "before", F.zeroifnull("before")
    )


def with_preceding_max(
    df: DataFrame, value: str, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add ``before``, the maximum ``value`` over the group's preceding rows, or null if there is none.

    Identical rows in a skewed group are deduplicated, since range partitioning cannot split them.
    """
    return _running_aggregate(df, value, _MAX, by, order).drop("total")


def with_row_number(
    df: DataFrame, output_column: str, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add an int column with the 1-based row number within each group."""
    counted_df = with_preceding_sum(df.withColumn("_one", F.lit(1)), "_one", by, order)
    return counted_df.withColumn(output_column, F.expr("int(before + 1)")).drop(
        "_one", "before", "total"
    )


def _preceding_rows_window(by: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_aggregate_by_window(
    df: DataFrame,
    value: str,
    fold: _AssociativeAggregate,
    by: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    agg_expr = fold.over(value)
    return df.withColumns(
        {
            "before": agg_expr.over(_preceding_rows_window(by, order)),
            "total": agg_expr.over(Window.partitionBy(*by)),
        }
    )


def _running_aggregate_by_range(
    df: DataFrame,
    value: str,
    fold: _AssociativeAggregate,
    by: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the rows to give both consumers below the same partition IDs.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    input_df = df.distinct() if fold.ignores_copies else df
    partitioned_df = materialize(
        input_df.repartitionByRange(num_partitions, *by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*by, "_range"]

    # Ranges are contiguous, so this has at most one row per group plus one per range.
    subtotals = partitioned_df.groupBy(*keys).agg(fold.over(value).alias("_subtotal"))
    range_offsets = _running_aggregate_by_window(
        subtotals, "_subtotal", fold, by, ["_range"]
    ).drop("_subtotal")

    local_agg_df = partitioned_df.withColumn(
        "_within", fold.over(value).over(_preceding_rows_window(keys, order))
    )
    joined_df = join_null_safe(
        local_agg_df, broadcast_if_small(materialize_with_stats(range_offsets)), keys
    )
    return joined_df.withColumn(
        "before", fold.merge(F.col("before"), F.col("_within"))
    ).drop("_range", "_within")


def _running_aggregate(
    df: DataFrame,
    value: str,
    fold: _AssociativeAggregate,
    by: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    transforms = [
        partial(strategy, value=value, fold=fold, by=by, order=order)
        for strategy in (_running_aggregate_by_window, _running_aggregate_by_range)
    ]
    return transform_with_skew_split(df, by, *transforms)
