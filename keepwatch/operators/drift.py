"""Feature drift between a model's training baseline and later records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.functions.numbers import double_literal
from keepwatch.operators import distributions
from keepwatch.operators.joins import broadcast_if_small, lookup
from keepwatch.operators.running import with_preceding_sum
from keepwatch.runtime import materialize_with_stats

# Lower bound on a bin's share of rows, to avoid log(0) for empty bins.
_MIN_SHARE = 0.0001


def _compute_bin_edges(
    baseline: DataFrame, columns: Sequence[str]
) -> dict[str, list[float]]:
    """Return the minimum, nine exact deciles and maximum of each numeric column."""
    ranked = with_preceding_sum(
        distributions.numeric_histogram(baseline, columns),
        "row_count",
        ["column_name"],
        ["value"],
    )
    deciles = [
        f"max(value) FILTER (WHERE 10 * before < {decile} * total)"
        for decile in range(1, 10)
    ]
    edges = ranked.groupBy("column_name").agg(
        F.expr(f"array(min(value), {', '.join(deciles)}, max(value))")
    )
    return dict.fromkeys(columns, [None] * 11) | dict(edges.collect())


def _bin_struct_sql(value: str, out_of_range: str) -> str:
    return (
        f"CAST(struct({value}, {out_of_range}) AS STRUCT<bin: STRING, beyond: BOOLEAN>)"
    )


def _numeric_bin_sql(name: str, edges: Sequence[float]) -> str:
    min_value, *deciles, max_value = map(double_literal, edges)
    bin_index = f"size(filter(array({', '.join(deciles)}), decile -> decile < {name}))"
    return _bin_struct_sql(bin_index, f"{name} NOT BETWEEN {min_value} AND {max_value}")


def _psi_term(share: str, baseline_share: str) -> str:
    observed, expected = (
        f"greatest({value}, {_MIN_SHARE}D)" for value in (share, baseline_share)
    )
    return f"({observed} - {expected}) * ln({observed} / {expected})"


def population_stability(
    baseline: DataFrame,
    records: DataFrame,
    period: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute the population stability index (``psi``) and ``users`` and ``unseen`` counts per ``period`` and column.

    Numeric columns are binned by baseline decile, and values outside the baseline range count as unseen. Categorical
    columns get one bin per baseline category and one for all unseen values. Neither input may have missing values,
    and ``baseline`` is scanned three times.
    """
    bins = [
        _numeric_bin_sql(name, edges)
        for name, edges in _compute_bin_edges(baseline, numeric_cols).items()
    ]
    bins += [_bin_struct_sql(name, "false") for name in categorical_cols]
    share = (F.count("*") / max(baseline.count(), 1)).alias("expected")
    expected = materialize_with_stats(
        distributions.unpivot_values(baseline, bins)
        .groupBy("column_no", "value.bin")
        .agg(share)
    )
    grouped = distributions.unpivot_values(records, bins, period).groupBy(
        period, "column_no", "value.bin", "value.beyond"
    )
    observed = materialize_with_stats(
        lookup(grouped.count(), expected, ["column_no", "bin"])
        .groupBy(
            period,
            "column_no",
            "expected",
            F.expr("IF(expected IS NULL, NULL, bin) AS known_bin"),
        )
        .agg(
            F.expr("sum(count) AS rows"),
            F.expr("sum(IF(beyond OR expected IS NULL, count, 0)) AS unseen"),
        )
    )
    user_counts = materialize_with_stats(
        observed.where("column_no = 0")
        .groupBy(period)
        .agg(F.sum("rows").alias("users"))
    )

    # Start from the PSI of an empty period and adjust for observed bins, to avoid cross joining periods and bins.
    empty_psi = expected.groupBy("column_no").agg(
        F.expr(f"sum({_psi_term('0', 'expected')}) AS if_empty")
    )
    psi_delta = (
        f"sum({_psi_term('rows / users', 'expected')} - {_psi_term('0', 'expected')})"
    )
    return (
        lookup(observed, user_counts, period)
        .groupBy(period, "column_no", "users")
        .agg(F.expr(f"{psi_delta} AS change"), F.sum("unseen").alias("unseen"))
        .join(broadcast_if_small(empty_psi), "column_no")
        .withColumn("psi", F.expr("greatest(if_empty + change, 0D)"))
        .select(
            period,
            distributions.column_name([*numeric_cols, *categorical_cols]),
            "users",
            "psi",
            "unseen",
        )
    )
