"""Data profiling for an unvalidated subscriber table. All rows are counted, including duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.functions.numbers import double_array, finite_or_null
from keepwatch.functions.times import utc_month
from keepwatch.functions.validity import has_bad_label, lenient_churn_flag
from keepwatch.operators import distributions
from keepwatch.operators.running import with_row_number
from keepwatch.operators.screening import nan_to_null
from keepwatch.schema import VALID_RANGES, SUBSCRIBER_COLUMNS

# A rank error of at most 0.0002, and a standard error of 0.8% for distinct counts.
_QUANTILE_ACCURACY = 5000
_HLL_LG_CONFIG_K = 14


def _aggregate_to_rows(df: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    """Evaluate several lists of aggregates in one scan and return each list as a row."""
    structs = ", ".join(f"struct({expr})" for expr in agg_exprs)
    return df.selectExpr(f"array({structs}) AS entries").selectExpr("inline(entries)")


def _deduplicate_with_counts(df: DataFrame, *select_exprs: str) -> DataFrame:
    """Return ``select_exprs`` and the count ``_copies`` per distinct row. NaN counts as null, and nulls compare equal.

    Rows are deduplicated by a 128-bit hash, which is much cheaper to shuffle than the full row.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"`{name}` IS NULL, `{name}`" for name in df.columns)
    hashed_df = nan_to_null(df).selectExpr(
        *select_exprs,
        *[f"xxhash64({seed}, {hash_inputs}) AS _half_{seed}" for seed in (1, 2)],
    )
    return hashed_df.groupBy(*hashed_df.columns).agg(F.count("*").alias("_copies"))


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with the table's dimensions and its duplicate, distinct and incomplete row counts."""
    has_null = " OR ".join(f"`{name}` IS NULL" for name in df.columns)
    return _deduplicate_with_counts(df, f"{has_null} AS has_gap").selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        f"{len(df.columns)} AS column_count",
        "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
        "count(*) AS distinct_rows",
        "coalesce(sum(_copies) FILTER (WHERE has_gap), 0) AS incomplete_rows",
    )


def find_duplicate_ids(subscribers: DataFrame) -> DataFrame:
    """Find user IDs that appear in multiple rows, and flag whether those rows conflict or are exact duplicates."""
    return (
        _deduplicate_with_counts(
            subscribers.select(*SUBSCRIBER_COLUMNS).where("user_id IS NOT NULL"),
            "user_id",
        )
        .groupBy("user_id")
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
        .where("row_count > 1")
        .withColumn("conflicting", F.expr("versions > 1"))
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null or NaN values in each column."""
    agg_exprs = [
        f"'{name}' AS column_name, count(*) - count(`{name}`) AS null_count, count(*) AS rows"
        for name in columns
    ]
    return _aggregate_to_rows(nan_to_null(df), agg_exprs).selectExpr(
        "column_name",
        "null_count",
        "try_divide(null_count, rows) AS null_share",
        "null_count = 0 AS passes",
    )


def range_violations(subscribers: DataFrame) -> DataFrame:
    """Count violations of each range check. Missing values count as violations; absent columns are skipped."""
    agg_exprs = [
        f"""'{name}' AS column_name, {check_no} AS check_no, {low} AS low, {high} AS high,
            count_if({name} < {low}) AS below, count_if({name} > {high}) AS above,
            count_if({name} IS NULL) AS missing"""
        for check_no, (name, (low, high)) in enumerate(VALID_RANGES.items(), start=1)
        if name in subscribers.columns
    ]
    return _aggregate_to_rows(nan_to_null(subscribers), agg_exprs).selectExpr(
        "*", "below + above + missing AS violations"
    )


def audit_churn_labels(subscribers: DataFrame) -> DataFrame:
    """Return each distinct non-null churn label with its count, validity and leniently parsed value."""
    label_counts = (
        subscribers.where("churned IS NOT NULL")
        .groupBy("churned")
        .agg(F.count("*").alias("row_count"))
    )
    return label_counts.withColumns(
        {"is_legal": ~has_bad_label(), "churned_binary": lenient_churn_flag()}
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    stats_df = (
        distributions.with_quartiles(
            distributions.numeric_histogram(df, columns), ["column_name"]
        )
        .groupBy("column_name", "value_count", "mean", *distributions.QUARTILES)
        .agg(
            F.expr(
                "sqrt(try_divide(sum(row_count * (value - mean) * (value - mean)), value_count - 1)) AS std"
            ),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
        .select(
            "column_name",
            "value_count",
            "mean",
            "std",
            "min_value",
            *distributions.QUARTILES,
            "max_value",
        )
    )
    return distributions.fill_missing_column_stats(
        stats_df, columns, zero=["value_count"]
    )


def outlier_boxes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics for each column's finite values."""
    stats_df = distributions.box_plot_stats(
        distributions.numeric_histogram(df, columns), ["column_name"]
    )
    return distributions.fill_missing_column_stats(
        stats_df.drop("value_count"), columns, zero=["outliers_low", "outliers_high"]
    )


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, distinct count and mode of each text column."""
    stats_df = (
        distributions.text_histogram(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("value_count"),
            F.count("*").alias("unique_values"),
            distributions.most_frequent().alias("top_value"),
            F.max("row_count").alias("top_count"),
        )
    )
    return distributions.fill_missing_column_stats(
        stats_df, columns, zero=["value_count", "unique_values"]
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full frequency table of each text column, with each value's share and frequency rank."""
    counts = distributions.text_histogram(df, columns)
    ranked_df = with_row_number(
        counts, "place", ["column_name"], [F.desc("row_count"), "value"]
    )
    # Safe to broadcast: there is only one row per column.
    totals = F.broadcast(
        counts.groupBy("column_name").agg(F.sum("row_count").alias("values"))
    )
    return ranked_df.join(totals, "column_name").selectExpr(
        "column_name", "value", "row_count", "row_count / values AS share", "place"
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of each column's finite values with mergeable sketches, in one scan and without shuffling rows."""
    probabilities = double_array(percentile / 100 for percentile in percentiles)
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(finite_or_null(name)).alias("value_count"),
            F.percentile_approx(
                finite_or_null(name), probabilities, _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .selectExpr("inline(sketches)")
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "percent"))
        .selectExpr(
            "column_name", "percent", "value_count", "estimates[place] AS estimate"
        )
    )


def approx_distinct_user_counts(updates: DataFrame) -> DataFrame:
    """Count rows and approximate distinct users per country and month, per country, per month and in total.

    HyperLogLog sketches are built once per country and month, then merged for the coarser grouping levels.
    """
    sketches = (
        updates.dropna(subset=["user_id", "country", "changed_at"])
        .groupBy("country", utc_month("changed_at").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
        )
    )
    return (
        sketches.cube("country", "month")
        .agg(
            F.expr(
                "array('country_month', 'country', 'month', 'total')[int(grouping_id())] AS level_name"
            ),
            F.expr("sum(rows) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(users)) AS users_estimate"),
        )
        .selectExpr(
            "level_name",
            "coalesce(country, '*') AS country",
            "coalesce(date_format(month, 'yyyy-MM'), '*') AS month",
            "row_count",
            "users_estimate",
        )
    )
