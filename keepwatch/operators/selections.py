"""Dashboard metrics, computed for all saved filters at once.

Filters use only three dimensions: country, plan and churn label. Users are therefore pre-aggregated
by those dimensions, and only the reduced rows are joined to the filters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwatch.functions.risk import active_fee, has_churned
from keepwatch.operators import distributions
from keepwatch.operators.joins import broadcast_if_small, lookup
from keepwatch.operators.running import with_row_number
from keepwatch.operators.sampling import bucket_counts, sample_per_group
from keepwatch.operators.top import top_n_per_group
from keepwatch.runtime import create_local_df, materialize, materialize_with_stats
from keepwatch.schema import INPUT_TYPES, to_ddl

FILTER_DIMENSIONS = ("country", "subscription_type", "churned")
PREVIEW_ROWS = 100
SCATTER_POINTS = 5000
SCATTER_COLUMNS = (
    "user_id",
    "country",
    "churned",
    "watch_sessions_per_week",
    "completion_rate",
)

# Maps each chart to the SQL expression for the label it groups users by.
_PANELS = {
    "churn": "'all'",
    "activity": "nivel_actividad",
    "risk": "churn_risk_segment",
    "campaign": "campaign",
}

FilterValues = Sequence[str] | None


def create_filter(
    spark: SparkSession,
    countries: FilterValues = None,
    plans: FilterValues = None,
    churn: FilterValues = None,
) -> DataFrame:
    """Create an ad hoc filter with the saved filters' schema. None matches every value; an empty list matches nothing."""
    return create_local_df(
        spark, [(0, countries, plans, churn)], to_ddl(INPUT_TYPES["dashboard_filters"])
    )


def apply_filters(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Return each row once per matching filter, tagged with its ``filter_id``.

    This is an equi-join on country. A filter for all countries has a null join key, and every row is
    joined on both null and its own country.
    """
    countries_sql = (
        "IF(countries IS NULL, array(NULL), array_distinct(array_compact(countries)))"
    )
    filters_by_country = filters.selectExpr(
        "filter_id", "plans", "churn_values", f"explode({countries_sql}) AS _country"
    )
    keyed = df.withColumn(
        "_country",
        F.expr("explode(IF(country IS NULL, array(NULL), array(country, NULL)))"),
    )
    return (
        lookup(
            keyed,
            materialize_with_stats(filters_by_country),
            "_country",
            "inner",
            null_safe=True,
        )
        .where("plans IS NULL OR array_contains(plans, subscription_type)")
        .where("churn_values IS NULL OR array_contains(churn_values, churned)")
        .select("filter_id", *df.columns)
    )


def get_filter_options(users: DataFrame) -> DataFrame:
    """Return the distinct countries and plans, each list numbered in code point order."""
    value_counts = distributions.text_histogram(users, ["country", "subscription_type"])
    options = value_counts.selectExpr("column_name AS filter_name", "value")
    return with_row_number(options, "option_no", ["filter_name"], ["value"])


def compute_kpis(users: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute user count, churn percentage, mean watch time and active revenue per filter, even if no users match."""
    aggregated = users.groupBy(*FILTER_DIMENSIONS).agg(
        F.count("*").alias("users"),
        F.count_if(has_churned()).alias("churners"),
        F.sum("avg_watch_time_minutes").alias("minutes"),
        F.sum(active_fee()).alias("revenue"),
    )
    kpis = (
        apply_filters(aggregated, filters)
        .groupBy("filter_id")
        .agg(
            F.expr("sum(users) AS usuarios"),
            F.expr("100 * sum(churners) / sum(users) AS churn_rate_pct"),
            F.expr("sum(minutes) / sum(users) AS avg_watch_time"),
            F.expr("sum(revenue) AS active_revenue"),
        )
    )
    return (
        filters.select("filter_id")
        .join(kpis, "filter_id", "left")
        .fillna(0, ["usuarios", "active_revenue"])
    )


def compute_panel_counts(users: DataFrame, filters: DataFrame) -> DataFrame:
    """Count matching users per filter, chart, label and churn label."""
    counts = users.groupBy(
        *FILTER_DIMENSIONS, "nivel_actividad", "churn_risk_segment", "campaign"
    ).count()
    stack_args = ", ".join(f"'{panel}', {label}" for panel, label in _PANELS.items())
    return (
        apply_filters(counts, filters)
        .selectExpr(
            "filter_id",
            "churned",
            "count",
            f"stack({len(_PANELS)}, {stack_args}) AS (panel, label)",
        )
        .groupBy("filter_id", "panel", "label", "churned")
        .agg(F.sum("count").alias("usuarios"))
    )


def watch_time_box_stats(users: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of watch time per filter and churn label."""
    group_keys = ["filter_id", "churned"]
    histogram = users.groupBy(
        *FILTER_DIMENSIONS, F.col("avg_watch_time_minutes").alias("value")
    ).count()
    counts = materialize(
        apply_filters(histogram, filters)
        .groupBy(*group_keys, "value")
        .agg(F.sum("count").alias("row_count"))
    )
    return distributions.box_plot_stats(counts, group_keys).selectExpr(
        *group_keys,
        "value_count AS usuarios",
        *distributions.QUARTILES,
        "whisker_low",
        "whisker_high",
        "outliers_low + outliers_high AS outliers",
    )


def scatter_sample(
    users: DataFrame, filters: DataFrame, size: int = SCATTER_POINTS
) -> DataFrame:
    """Return a deterministic uniform sample of at most ``size`` matching users per filter. ``users`` is read twice."""
    buckets = apply_filters(bucket_counts(users, FILTER_DIMENSIONS), filters)
    sampled = sample_per_group(users, buckets, ["filter_id"], lambda _: F.lit(size))
    return sampled.select("filter_id", "draw_no", *SCATTER_COLUMNS)


def preview_users(
    users: DataFrame, filters: DataFrame, size: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the ``size`` matching users with the lowest ids per filter.

    Candidates are the lowest ids per dimension combination. Only ids are ranked; ``users`` is reread for the other columns.
    """
    candidates = top_n_per_group(
        users.select(*FILTER_DIMENSIONS, "user_id"),
        FILTER_DIMENSIONS,
        ["user_id"],
        size,
    ).drop("place")
    lowest_ids = top_n_per_group(
        apply_filters(candidates, filters), ["filter_id"], ["user_id"], size
    )
    return users.join(
        broadcast_if_small(
            materialize_with_stats(lowest_ids.select("filter_id", "user_id"))
        ),
        "user_id",
    )
