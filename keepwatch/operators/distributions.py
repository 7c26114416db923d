"""Exact distribution statistics, computed from value counts rather than from sorted rows.

A *histogram* here is a DataFrame of grouping columns, ``value`` and ``row_count``. Partial aggregation combines
duplicate values before the shuffle, so even a value found in a third of all rows causes no skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwatch.functions.numbers import double_literal, finite_sql
from keepwatch.operators.joins import lookup
from keepwatch.operators.running import with_preceding_sum
from keepwatch.runtime import create_local_df, materialize, materialize_with_stats

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Box-plot fences lie this many interquartile ranges outside the quartiles; the tolerance allows for rounding error.
_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def unpivot_values(df: DataFrame, exprs: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot SQL expressions into ``column_no`` and ``value`` rows, keeping ``id_cols`` and dropping null values."""
    stack_args = ", ".join(f"{index}, {expr}" for index, expr in enumerate(exprs))
    return df.selectExpr(
        *id_cols, f"stack({len(exprs)}, {stack_args}) AS (column_no, value)"
    ).where("value IS NOT NULL")


def column_name(columns: Sequence[str]) -> Column:
    """Map ``column_no`` back to its column name. Grouping by index keeps the aggregation keys small."""
    names = ", ".join(f"'{name}'" for name in columns)
    return F.expr(f"array({names})[column_no] AS column_name")


def histogram(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Materialize a histogram per ``column_name`` in a single scan. The named SQL expressions must share a type."""
    counts = (
        unpivot_values(df, list(exprs.values()))
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("row_count"))
    )
    return materialize(counts.select(column_name(list(exprs)), "value", "row_count"))


def numeric_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the histogram of finite values in numeric columns."""
    return histogram(df, {name: finite_sql(name) for name in columns})


def text_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the histogram of non-null values in string columns."""
    return histogram(df, {name: f"string(`{name}`)" for name in columns})


def fill_missing_column_stats(
    statistics: DataFrame, columns: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Ensure one row per ``column_name``. Missing statistics are null, or 0 for those listed in ``zero``."""
    names_df = create_local_df(
        statistics.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(F.broadcast(statistics), "column_name", "left").fillna(
        0, list(zero)
    )


def quantiles(
    counts: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles, ``value_count`` and ``mean`` for each group of a histogram.

    Quantile p is linearly interpolated at zero-based position p(n-1) of the sorted values.
    """

    def quantile_expr(name: str, probability: float) -> Column:
        position = f"{double_literal(probability)} * (total - 1)"
        lower, upper = (
            f"max(value) FILTER (WHERE before <= {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position})) AS {name}"
        )

    return (
        with_preceding_sum(counts, "row_count", by, ["value"])
        .groupBy(*by)
        .agg(
            F.expr("sum(row_count) AS value_count"),
            F.expr("sum(value * row_count) / sum(row_count) AS mean"),
            *[
                quantile_expr(name, probability)
                for name, probability in probabilities.items()
            ],
        )
    )


def with_quartiles(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each group's count, mean and quartiles onto its histogram rows."""
    return lookup(
        counts, materialize_with_stats(quantiles(counts, by, QUARTILES)), by, "inner"
    )


def box_plot_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, whisker ends and outlier counts for each group of a histogram."""
    fence_offset = _IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    value = F.col("value")
    row_count = F.col("row_count")
    is_low_outlier = value < F.col("q1") - fence_offset - _FENCE_TOLERANCE
    is_high_outlier = value > F.col("q3") + fence_offset + _FENCE_TOLERANCE
    inlier_value = F.when(~(is_low_outlier | is_high_outlier), value)
    return (
        with_quartiles(counts, by)
        .groupBy(*by, "value_count", *QUARTILES)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(is_low_outlier, row_count).otherwise(0)).alias("outliers_low"),
            F.sum(F.when(is_high_outlier, row_count).otherwise(0)).alias(
                "outliers_high"
            ),
        )
    )


def most_frequent() -> Column:
    """Return an aggregate expression for a histogram's mode, breaking ties by the smallest value."""
    return F.expr("min(struct(-row_count, value)).value")
