"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 256


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1 in ``place``.

    Each group is first pruned within a fixed number of salt buckets, so the task that ranks the whole group
    sees at most ``limit`` rows per bucket, regardless of group size.
    """

    def rank_and_limit(rows: DataFrame, *partition_keys: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return rows.withColumn("place", row_number).where(F.col("place") <= limit)

    # One salt per input partition lets Spark drop all but `limit` rows per group before the shuffle.
    salted = df.withColumn("_salt", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    return rank_and_limit(
        rank_and_limit(salted, *by, "_salt").drop("_salt", "place"), *by
    )
