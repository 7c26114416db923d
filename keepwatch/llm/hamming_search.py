"""Exact nearest-neighbour search over binary codes, using multi-index hashing with an increasing search radius."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.llm.binary_codes import most_common_length
from keepwatch.llm.frames import Columns
from keepwatch.llm.multi_index import (
    MultiIndex,
    ShardingConfig,
    to_code_matrix,
    deduplicate_by_id,
)
from keepwatch.runtime import measure_size, materialize_with_stats

# The first-pass radius is chosen so that this fraction of the pilot queries find all k neighbours.
_FIRST_PASS_SHARE = 0.95


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    sharding: ShardingConfig = ShardingConfig(),
    pilot_queries: int = 100,
) -> DataFrame:
    """Return each query's ``k`` nearest codes as ``query_id``, 1-based ``rank``, ``vec_id`` and Hamming ``distance``.

    Both inputs need a ``vec_id`` and a binary ``code``. Each shard increases its segment radii until they provably
    cover the k-th verified distance, so the result matches a brute-force search. Ties are broken by the smaller id,
    and rows with the query's own id are excluded. A query returns fewer than ``k`` rows only if there are fewer than
    ``k`` candidates.

    The k-th distance within a shard is much larger than the global one, so up to ``pilot_queries`` queries are run
    first to estimate the global distance and cap the shards' search radius. Queries with fewer than ``k`` codes within
    that radius are retried without a cap, so the pilot affects only performance, never the result.

    Rows with a null id are dropped, as are codes that are null, empty or not of the most common length. Duplicate ids
    keep their smallest code. Other columns are ignored, and an empty input gives an empty result.
    """
    code_length = F.octet_length("code")
    code_bytes = most_common_length(codes.where(code_length > 0), code_length)
    valid_codes, valid_queries = (
        materialize_with_stats(
            deduplicate_by_id(df.where(code_length == code_bytes), "code")
        )
        for df in (codes, queries)
    )

    def search_shard(
        shard: pa.Table, query_block: pa.Table, radius: int
    ) -> Iterator[Columns]:
        # Fetch k + 1 neighbours because the results may include the query itself.
        return MultiIndex(to_code_matrix(shard["code"])).search(
            to_code_matrix(query_block["code"]), radius, k + 1
        )

    radii = [8 * code_bytes]
    if (
        measure_size(valid_codes).rows > sharding.shard_rows
        and measure_size(valid_queries).rows > pilot_queries
    ):
        pilot_sample = materialize_with_stats(
            valid_queries.orderBy(F.xxhash64("vec_id")).limit(pilot_queries)
        )
        kth_neighbours = sharding.nearest(
            valid_codes, pilot_sample, partial(search_shard, radius=radii[0]), k
        ).where(F.col("rank") == k)
        if (
            initial_radius := kth_neighbours.select(
                F.percentile_approx("score", _FIRST_PASS_SHARE)
            ).first()[0]
        ) is not None:
            radii.insert(0, int(initial_radius))
    neighbours = sharding.widening(valid_codes, valid_queries, search_shard, k, radii)
    return neighbours.selectExpr("query_id", "rank", "vec_id", "int(score) AS distance")
