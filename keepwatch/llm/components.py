"""Incremental connected components over edges between IDs, stored as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwatch.operators.joins import lookup
from keepwatch.runtime import create_local_df, measure_size, materialize_with_stats

_MIN_TASK_BYTES = 2 << 20


def coalesce_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Coalesce ``df`` based on the measured size of ``reference_df``, which must be at least as large as ``df``."""
    return df.coalesce(measure_size(reference_df).bytes // _MIN_TASK_BYTES + 1)


def empty_components(spark: SparkSession) -> DataFrame:
    """Create an empty component mapping, in which every ID is its own component.

    A component mapping has one (``id``, ``class_id``) row for each ID except the smallest in its component.
    """
    return create_local_df(spark, [], "id long, class_id long")


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``class_id``: the smallest ID in each row's component, or the row's own ``id`` if it has no edges."""
    return lookup(df, components, "id").withColumn(
        "class_id", F.coalesce("class_id", "id")
    )


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by each (``id``, ``partner``) edge and return the updated mapping.

    Each component takes its smallest neighbor as its parent, then paths are compressed by pointer jumping. Both steps
    use only aggregations and joins, so no component is ever collected in one place, and both take O(log n) passes.
    """
    while True:
        if measure_size(components).rows:
            for _ in range(2):
                edges = with_component_id(edges, components).selectExpr(
                    "partner AS id", "class_id AS partner"
                )
        pairs = edges.where("id != partner").selectExpr(
            "greatest(id, partner) AS id", "least(id, partner) AS partner"
        )
        edges = materialize_with_stats(pairs)
        if not measure_size(edges).rows:
            return components
        parents = coalesce_like(
            edges.groupBy("id").agg(F.min("partner").alias("class_id")), edges
        )
        components = _compress_paths(
            materialize_with_stats(components.unionByName(parents))
        )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Follow parent pointers until every ID maps directly to its root."""
    while True:
        hops = with_component_id(
            coalesce_like(parents, parents).selectExpr(
                "id AS member", "class_id AS id"
            ),
            parents,
        )
        if not hops.where("class_id != id").count():
            return parents
        parents = materialize_with_stats(hops.selectExpr("member AS id", "class_id"))
