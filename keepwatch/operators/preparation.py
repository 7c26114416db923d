"""Imputation, scaling and one-hot encoding, fitted on one table and applied to any other."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepwatch.functions.numbers import double_literal, finite_sql
from keepwatch.functions.validity import churn_flag
from keepwatch.operators import distributions
from keepwatch.operators.joins import lookup
from keepwatch.operators.running import with_row_number
from keepwatch.runtime import materialize_with_stats


class ScalerStats(NamedTuple):
    """A column's mean and population standard deviation. A constant column has a ``spread`` of 1."""

    mean: float | None
    spread: float

    def sql(self, value: str) -> str:
        """Return a SQL expression that standardises ``value``."""
        return (
            f"({value} - {double_literal(self.mean)}) / {double_literal(self.spread)}"
        )


def count_and_scales(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, ScalerStats]]:
    """Compute the row count and the scaler statistics of each column's finite values in one scan."""
    stat_exprs = [
        f"struct(min({x}), max({x}), avg({x}), stddev_pop({x}))"
        for x in map(finite_sql, columns)
    ]
    row_count, *column_stats = df.selectExpr("count(*)", *stat_exprs).first()
    return row_count, {
        name: (
            ScalerStats(min_value, 1.0)
            if min_value == max_value
            else ScalerStats(mean, stddev)
        )
        for name, (min_value, max_value, mean, stddev) in zip(
            columns, column_stats, strict=True
        )
    }


def compute_scaler_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalerStats]:
    """Compute the scaler statistics of each column's finite values."""
    return count_and_scales(df, columns)[1]


def standardize_columns(
    df: DataFrame, scaler_stats: Mapping[str, ScalerStats]
) -> DataFrame:
    """Replace each column in ``scaler_stats`` with its z-score."""
    return df.withColumns(
        {name: F.expr(stats.sql(f"`{name}`")) for name, stats in scaler_stats.items()}
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each numeric column's finite values."""
    medians = distributions.quantiles(
        distributions.numeric_histogram(df, columns), ["column_name"], {"median": 0.5}
    )
    return dict.fromkeys(columns) | dict(
        medians.select("column_name", "median").collect()
    )


def compute_modes(
    category_counts: DataFrame, columns: Sequence[str]
) -> dict[str, str | None]:
    """Compute the mode of each column from a text histogram."""
    return dict.fromkeys(columns) | dict(
        category_counts.groupBy("column_name")
        .agg(distributions.most_frequent())
        .collect()
    )


def impute_missing_values(
    df: DataFrame, medians: Mapping[str, float | None], modes: Mapping[str, str | None]
) -> DataFrame:
    """Impute null, NaN and infinite values with the fitted medians and modes, and count them in ``filled_count``."""
    value_exprs = {name: finite_sql(name) for name in medians} | {
        name: f"string(`{name}`)" for name in modes
    }
    missing_count_expr = " + ".join(
        f"int({value} IS NULL)" for value in value_exprs.values()
    )
    imputed_numeric = {
        name: F.expr(f"coalesce({value_exprs[name]}, {double_literal(value)})")
        for name, value in medians.items()
    }
    imputed_categorical = {
        name: F.coalesce(F.expr(value_exprs[name]), F.lit(value))
        for name, value in modes.items()
    }
    return df.withColumns(
        imputed_numeric
        | imputed_categorical
        | {"filled_count": F.expr(missing_count_expr or "0")}
    )


def with_one_hot_indices(
    df: DataFrame, category_counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each row's one-hot indices (``active_slots``) and the size of the one-hot vector (``slot_count``).

    ``category_counts`` is a text histogram. Its categories are indexed from 0, by column and then in code point
    order; unseen values get no index. The categories stay in a DataFrame, so there is no limit on cardinality.
    """
    cardinalities = dict(category_counts.groupBy("column_name").count().collect())
    numbered_categories = with_row_number(
        category_counts, "place", ["column_name"], ["value"]
    )
    encoded_df, offset = df, 0
    for name in columns:
        category_indices = numbered_categories.where(
            f"column_name = '{name}'"
        ).selectExpr(f"value AS {name}", f"{offset} + place - 1 AS _slot_{name}")
        encoded_df = lookup(
            encoded_df, materialize_with_stats(category_indices), name, skew_from=df
        )
        offset += cardinalities.get(name, 0)
    indices_expr = (
        f"array_compact(array({', '.join(f'_slot_{name}' for name in columns)}))"
    )
    return encoded_df.selectExpr(
        *df.columns, f"{indices_expr} AS active_slots", f"{offset} AS slot_count"
    )


def class_weights(users: DataFrame) -> DataFrame:
    """Compute each class's count, share and balanced weight, which gives all classes the same total weight."""
    class_counts = users.groupBy(churn_flag().alias("churned_binary")).agg(
        F.count("*").alias("users")
    )
    global_window = Window.partitionBy()
    total_users = F.sum("users").over(global_window)
    class_size = F.col("users")
    return class_counts.withColumns(
        {
            "share": class_size / total_users,
            "weight": total_users / (class_size * F.count("*").over(global_window)),
        }
    )
