"""Segmentation without a trained model: clusters around predefined centres, and rule-based risk segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwatch.functions.geometry import Centre
from keepwatch.functions.risk import RISK_SEGMENTS, risk_segment
from keepwatch.ml import cluster_quality
from keepwatch.ml.encoding import FeatureSpace
from keepwatch.ml.points import as_points
from keepwatch.operators.centres import (
    churn_profile,
    refine_centres,
    with_nearest_centre,
)
from keepwatch.operators.preparation import count_and_scales, standardize_columns
from keepwatch.runtime import create_local_df, scratch_scope
from keepwatch.sources.inputs import Inputs

# Business-defined segments: dormant, regular and heavy users, in the unscaled columns below.
CENTRE_COLUMNS = (
    "watch_sessions_per_week",
    "days_since_last_login",
    "content_interactions",
)
DEFAULT_CENTRES = ((6, 40, 20), (10, 15, 40), (15, 10, 62))

_BEHAVIOUR_COLUMNS = (
    "watch_sessions_per_week",
    "completion_rate",
    "days_since_last_login",
    "recommendation_click_rate",
    "content_interactions",
)
_RISK_CLUSTERS = range(len(RISK_SEGMENTS))


def assign_nearest_centre(
    spark: SparkSession, data_dir: str, centres: Sequence[Centre] = DEFAULT_CENTRES
) -> DataFrame:
    """Return each valid subscriber's nearest centre and the squared distance to it."""
    assigned = with_nearest_centre(
        Inputs(spark, data_dir).valid_subscribers(), CENTRE_COLUMNS, centres
    )
    return assigned.select("user_id", "cluster_ml", "dist2")


def cluster_churn_profile(
    spark: SparkSession, data_dir: str, centres: Sequence[Centre] = DEFAULT_CENTRES
) -> DataFrame:
    """Return the size, churn breakdown and mean behaviour of the cluster around each centre."""
    return churn_profile(
        with_nearest_centre(
            Inputs(spark, data_dir).valid_subscribers(), CENTRE_COLUMNS, centres
        )
    )


@scratch_scope()
def kmeans_from_given_centres(
    spark: SparkSession,
    data_dir: str,
    centres: Sequence[Centre] = DEFAULT_CENTRES,
    iterations: int = 20,
) -> DataFrame:
    """Run k-means initialised with the given centres, so that cluster IDs stay stable over time."""
    clusters = refine_centres(
        Inputs(spark, data_dir).valid_subscribers(), CENTRE_COLUMNS, centres, iterations
    )
    return create_local_df(
        spark,
        [
            (cluster_id, cluster.users, *cluster.centre, cluster.inertia)
            for cluster_id, cluster in enumerate(clusters)
        ],
        """cluster_ml int, usuarios bigint, centre_sessions double, centre_days double, centre_interactions double,
           inertia double""",
    )


def _risk_clusters(inputs: Inputs) -> DataFrame:
    """Return the valid subscribers' behaviour columns, with their zero-based risk segment index as ``cluster``."""
    users = inputs.stored_subscribers("user_id", *_BEHAVIOUR_COLUMNS)
    return users.withColumn(
        "cluster", F.array_position(F.lit(list(RISK_SEGMENTS)), risk_segment()) - 1
    )


@scratch_scope()
def segment_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the risk segments' inertia, Davies-Bouldin and Calinski-Harabasz scores on behaviour."""
    schema = "users bigint, segments int, inertia double, davies_bouldin double, calinski_harabasz double"
    users = _risk_clusters(Inputs(spark, data_dir))
    row_count, scales = count_and_scales(users, _BEHAVIOUR_COLUMNS)
    clusters = cluster_quality.describe_groups(
        standardize_columns(users, scales), _BEHAVIOUR_COLUMNS, len(RISK_SEGMENTS)
    )
    stats = clusters.only(_RISK_CLUSTERS)
    metrics = (
        row_count,
        len(stats.sizes),
        stats.inertia(),
        stats.davies_bouldin(),
        stats.calinski_harabasz(),
    )
    return create_local_df(spark, [metrics], schema)


@scratch_scope()
def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean Euclidean silhouette score per risk segment and overall, to within 0.01."""
    schema = "segment string, users bigint, silhouette double"
    users = _risk_clusters(Inputs(spark, data_dir))
    if users.isEmpty():
        return create_local_df(spark, [("all", 0, None)], schema)
    with as_points(
        users, FeatureSpace.learn(users, _BEHAVIOUR_COLUMNS), "cluster"
    ) as points:
        clusters = cluster_quality.describe_clusters(
            points, cluster_quality.given_cluster, len(RISK_SEGMENTS)
        )
        sums = cluster_quality.silhouette_sums(
            points, cluster_quality.given_cluster, clusters, [_RISK_CLUSTERS]
        )
    segments = [
        segment
        for segment in zip(RISK_SEGMENTS, clusters.sizes, sums, strict=True)
        if segment[1]
    ]
    rows = [
        (name, int(size), silhouette_sum / size if len(segments) > 1 else None)
        for name, size, silhouette_sum in [
            *segments,
            ("all", clusters.sizes.sum(), sums.sum()),
        ]
    ]
    return create_local_df(spark, rows, schema)
