"""Exact and approximate percentile ranks over a whole table.

A value's percentile rank is its 1-based ascending rank, using the average rank for ties,
divided by the number of values.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.functions.numbers import double_array
from keepwatch.operators.distributions import histogram
from keepwatch.operators.joins import fits_broadcast, lookup
from keepwatch.operators.running import with_preceding_sum
from keepwatch.runtime import run_concurrently, materialize, materialize_with_stats

# Half a grid step plus the sketch's rank error keeps every estimate within 0.002 of the true rank.
_GRID_STEPS = 500
_SKETCH_ACCURACY = 2000


def with_percentile_ranks(
    df: DataFrame, rank_columns: Mapping[str, str], among: DataFrame | None = None
) -> DataFrame:
    """Add exact percentile ranks. ``rank_columns`` maps each input column to its output column.

    Ranks are computed over ``df``, or over its superset ``among`` if given. Null and NaN are excluded and get a
    null rank. Only distinct values are sorted, and their ranks are joined back. Columns with too many distinct
    values to broadcast are ranked together in a narrow DataFrame, so the full rows are shuffled at most once.
    """
    value_exprs = {name: f"nanvl(double(`{name}`), NULL)" for name in rank_columns}
    cumulative_counts = with_preceding_sum(
        histogram(df if among is None else among, value_exprs),
        "row_count",
        ["column_name"],
        ["value"],
    )

    def build_rank_table(name: str) -> DataFrame:
        column_counts = cumulative_counts.where(f"column_name = '{name}'")
        mean_rank = "before + (row_count + 1) / 2"
        return materialize_with_stats(
            column_counts.selectExpr(
                f"value AS _{name}", f"({mean_rank}) / total AS {rank_columns[name]}"
            )
        )

    rank_tables = dict(
        zip(
            rank_columns,
            run_concurrently(
                df.sparkSession,
                [partial(build_rank_table, name) for name in rank_columns],
            ),
            strict=True,
        )
    )
    result = keyed_df = df.selectExpr(
        "*", *[f"{expr} AS _{name}" for name, expr in value_exprs.items()]
    )
    if (
        len(
            high_cardinality_columns := [
                name for name in rank_columns if not fits_broadcast(rank_tables[name])
            ]
        )
        > 1
    ):
        keys = [f"_{name}" for name in high_cardinality_columns]
        combined_ranks = distinct_keys = materialize(keyed_df.select(*keys).distinct())
        for name in high_cardinality_columns:
            combined_ranks = lookup(
                combined_ranks,
                rank_tables.pop(name),
                f"_{name}",
                skew_from=distinct_keys,
            )
        result = lookup(
            keyed_df, materialize_with_stats(combined_ranks), keys, null_safe=True
        )
    for name, rank_table in rank_tables.items():
        result = lookup(result, rank_table, f"_{name}", skew_from=keyed_df)
    return result.select(*df.columns, *rank_columns.values())


def with_approx_percentile_ranks(
    df: DataFrame, rank_columns: Mapping[str, str]
) -> DataFrame:
    """Approximate ``with_percentile_ranks`` to within 0.002 without a shuffle. Values must be finite.

    One pass sketches an evenly spaced quantile grid, and each rank is estimated from the value's position in
    that grid. Estimates are monotonically non-decreasing in the value.
    """
    probabilities = double_array((np.arange(_GRID_STEPS) + 0.5) / _GRID_STEPS)
    sketches = [
        F.percentile_approx(F.col(name).cast("double"), probabilities, _SKETCH_ACCURACY)
        for name in rank_columns
    ]
    row_count, *grids = df.agg(F.count("*"), *sketches).first()
    if row_count == 0:
        return df.withColumns(
            {rank: F.lit(None).cast("double") for rank in rank_columns.values()}
        )

    splits, estimates = zip(
        *[_build_rank_step_function(np.array(grid), row_count) for grid in grids],
        strict=True,
    )
    bucketizer = Bucketizer(
        splitsArray=list(splits),
        inputCols=list(rank_columns),
        outputCols=[f"_{name}" for name in rank_columns],
    )
    rank_exprs = {
        rank: double_array(bucket_ranks)[F.col(f"_{name}").cast("int")]
        for (name, rank), bucket_ranks in zip(
            rank_columns.items(), estimates, strict=True
        )
    }
    return (
        bucketizer.transform(df)
        .withColumns(rank_exprs)
        .drop(*bucketizer.getOutputCols())
    )


def _build_rank_step_function(
    grid: np.ndarray, row_count: int
) -> tuple[list[float], np.ndarray]:
    """Return the bucket splits and per-bucket ranks. Each grid value gets its own bucket, as it may have many ties."""
    lower_bounds = np.unique(
        np.concatenate([[-np.inf], grid, np.nextafter(grid, np.inf)])
    )
    midranks = (
        np.searchsorted(grid, lower_bounds, "left")
        + np.searchsorted(grid, lower_bounds, "right")
    ) / (2 * len(grid))
    # Bucketizer orders -0.0 below 0.0, so the bucket for zero must start at -0.0.
    lower_bounds[lower_bounds == 0] = -0.0
    return [*lower_bounds.tolist(), np.inf], np.minimum(midranks + 0.5 / row_count, 1.0)
