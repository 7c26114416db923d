"""Test the properties that let jobs scale out: balanced tasks, pruned scans and shared scratch storage."""

import re
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch import runtime
from keepwatch.errors import ConfigurationError
from keepwatch.operators import joins, running
from keepwatch.plans import dashboard, quality, reports, users


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark, as_if_large, configure) -> DataFrame:
    """Return a skewed DataFrame of 3,000 rows, two thirds of which have key 0."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    return spark.range(0, 3000, 1, 16).selectExpr(
        "id", "IF(id % 3 = 0, id + 1, 0) AS key", "id % 7 AS value"
    )


def test_running_sum_distributes_hot_key_across_partitions(skewed):
    running_sum_df = running.with_preceding_sum(skewed, "value", ["key"], ["id"])
    hot_key_rows = running_sum_df.where("key = 0").orderBy("id").collect()
    assert [row.before for row in hot_key_rows] + [hot_key_rows[0].total] == list(
        accumulate((row.value for row in hot_key_rows), initial=0)
    )
    assert get_max_partition_fraction(running_sum_df.where("before >= 0")) < 0.25


def test_non_broadcast_lookup_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = joins.lookup(skewed, lookup_df, "key")
    assert sorted(joined_df.collect()) == sorted(
        skewed.join(lookup_df, "key", "left").collect()
    )
    assert get_max_partition_fraction(joined_df) < 0.25


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark):
    source_df = spark.range(0, 300_000, 1, 1).selectExpr(
        "id % 7 AS id", "repeat('x', 3000) AS text"
    )
    lookup_df = runtime.materialize(source_df)
    assert runtime.estimated_bytes(lookup_df) < 2**20
    assert not joins.fits_broadcast(lookup_df)
    assert "Broadcast" not in get_executed_plan(
        joins.lookup(spark.range(3), lookup_df, "id", "left_semi")
    )
    assert joins.fits_broadcast(lookup_df.selectExpr("id", "left(text, 5)"))


def test_materialize_with_stats_caches_table_size(spark):
    df = runtime.materialize_with_stats(
        spark.range(10).selectExpr(
            "id", "repeat('é', 5) AS text", "array(1, 2) AS pair"
        )
    )
    assert runtime.has_cached_size(df)
    assert (
        runtime.measure_size(df)
        == (10, 10 * (4 * 8 + 10 + 16))
        == runtime.measure_size(df.select("*"))
    )
    assert runtime.measure_size(runtime.materialize_with_stats(df.where("false"))) == (
        0,
        0,
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.percentile_ranks,
        reports.retention_targets,
        dashboard.dashboard_watch_time_box,
        users.lookup_users_as_of_request,
    ],
)
def test_plan_avoids_cross_joins_single_partition_and_python_udfs(
    spark, small_tables, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|Python",
        get_executed_plan(job(spark, small_tables)),
    )


def test_scratch_scope_removes_only_its_own_tables_from_shared_dir(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            runtime.CHECKPOINT_DIR: str(tmp_path),
        }
    )
    unscoped_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope():
        runtime.run_concurrently(
            spark, [lambda: runtime.materialize(spark.range(3))] * 2
        )
        assert len(list(tmp_path.iterdir())) == 3
    assert list(tmp_path.iterdir()) == [
        Path(urlparse(unscoped_df.inputFiles()[0]).path).parent
    ]


def test_cluster_without_shared_dir_raises_configuration_error():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(stub_session)
