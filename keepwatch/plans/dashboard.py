"""Dashboard datasets, computed for every saved filter."""

from pyspark.sql import DataFrame, SparkSession

from keepwatch.operators import selections
from keepwatch.sources.inputs import Inputs


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries and plans available as filter options, in sorted order."""
    return selections.get_filter_options(Inputs(spark, data_dir).valid_subscribers())


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs for each filter."""
    inputs = Inputs(spark, data_dir)
    return selections.compute_kpis(
        inputs.valid_subscribers(), inputs.table("dashboard_filters")
    )


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user counts for each filter's churn, activity, risk and campaign charts."""
    inputs = Inputs(spark, data_dir)
    return selections.compute_panel_counts(
        inputs.unranked_users(), inputs.table("dashboard_filters")
    )


def dashboard_watch_time_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute watch time box plot statistics per filter, for churned and retained users."""
    inputs = Inputs(spark, data_dir)
    return selections.watch_time_box_stats(
        inputs.valid_subscribers(), inputs.table("dashboard_filters")
    )


def dashboard_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = selections.SCATTER_POINTS
) -> DataFrame:
    """Return a uniform sample of each filter's users for the scatter plot of sessions against completion rate."""
    inputs = Inputs(spark, data_dir)
    users = inputs.stored_subscribers(*selections.SCATTER_COLUMNS, "subscription_type")
    return selections.scatter_sample(users, inputs.table("dashboard_filters"), size)


def dashboard_preview(
    spark: SparkSession, data_dir: str, size: int = selections.PREVIEW_ROWS
) -> DataFrame:
    """Return each filter's first ``size`` clean users by id, with all columns."""
    inputs = Inputs(spark, data_dir)
    return inputs.clean_users(
        lambda valid_df: selections.preview_users(
            valid_df, inputs.table("dashboard_filters"), size
        )
    )
