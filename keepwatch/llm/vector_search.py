"""Approximate nearest neighbour search using multi-index hashing of learned binary codes and exact reranking.

A query retrieves every code within a Hamming radius and reranks the candidates by exact Euclidean distance. A
neighbour is missed only if its code lies outside the radius, so the radius is tuned against measured recall.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.llm.binary_codes import (
    BinaryEncoder,
    most_common_length,
    filter_valid_vectors,
    to_vector_matrix,
)
from keepwatch.llm.frames import Columns
from keepwatch.llm.multi_index import (
    MultiIndex,
    ShardingConfig,
    to_code_matrix,
    deduplicate_by_id,
)
from keepwatch.operators.joins import broadcast_if_small
from keepwatch.runtime import measure_size, materialize_with_stats

log = logging.getLogger(__name__)


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return to_vector_matrix(table["embedding"], len(table["embedding"][0]))


def _probe(shard: pa.Table, block: pa.Table, radius: int) -> Iterator[Columns]:
    vectors = _to_embedding_matrix(shard)
    matches = MultiIndex(to_code_matrix(shard["code"])).search(
        to_code_matrix(block["code"]), radius
    )
    for query, (candidate_indices, _) in zip(
        _to_embedding_matrix(block), matches, strict=True
    ):
        yield candidate_indices, _euclidean_distances(vectors[candidate_indices], query)


def _scan(shard: pa.Table, block: pa.Table) -> Iterator[Columns]:
    vectors = _to_embedding_matrix(shard)
    for query in _to_embedding_matrix(block):
        yield np.arange(len(vectors)), _euclidean_distances(vectors, query)


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``vec_id``, ``embedding`` and ``code`` rows, and the Hamming radius used to search them."""

    rows: DataFrame
    encoder: BinaryEncoder
    radius: int
    sharding: ShardingConfig

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the approximate top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id``, distance ``score``.

        Ties are broken by the smaller id, and a row with the query's own id is excluded. A query with fewer than ``k``
        matches is retried with a larger radius, so it returns fewer only if the index is exhausted. Queries are
        validated like the indexed rows, and invalid queries return no results.
        """
        bits = self.encoder.rotation.shape[1]
        radii = [self.radius]
        while radii[-1] < bits:
            radii.append(radii[-1] + max(radii[-1] - self.radius, bits // 8, 1))
        return self.sharding.widening(
            self.rows, self._encoded(queries), _probe, k, radii
        )

    def search_exactly(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the exact ``k`` nearest neighbours by brute force, with the same schema as ``search``."""
        return self.sharding.nearest(self.rows, self._encoded(queries), _scan, k)

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Compute recall@k of ``search`` against exact search, or return 1 if there are no true neighbours."""
        exact_df = materialize_with_stats(self.search_exactly(queries, k))
        num_missed = exact_df.join(
            self.search(queries, k), ["query_id", "vec_id"], "left_anti"
        ).count()
        return 1 - num_missed / max(measure_size(exact_df).rows, 1)

    def tuned(self, queries: DataFrame, k: int, recall: float) -> "VectorIndex":
        """Return this index with the smallest radius that achieves the target ``recall`` on a small query set."""
        query_codes_df = self._encoded(queries).selectExpr(
            "vec_id AS query_id", "code AS query_code"
        )
        exact_df = materialize_with_stats(
            self.search_exactly(queries, k).join(query_codes_df, "query_id")
        )
        codes = (
            self.rows.join(broadcast_if_small(exact_df), "vec_id")
            .select("code", "query_code")
            .toArrow()
        )
        if not codes.num_rows:
            return self
        distances = np.bitwise_count(
            to_code_matrix(codes["code"]) ^ to_code_matrix(codes["query_code"])
        ).sum(axis=1)
        radius = int(np.quantile(distances, recall, method="inverted_cdf"))
        log.info(
            "Hamming radius %d has a recall of %.3f against brute force.",
            radius,
            np.mean(distances <= radius),
        )
        return replace(self, radius=radius)

    def _encoded(self, queries: DataFrame) -> DataFrame:
        return materialize_with_stats(
            self.encoder.with_codes(
                deduplicate_by_id(filter_valid_vectors(queries), "embedding")
            )
        )


def build_vector_index(
    vectors: DataFrame,
    bits: int = 128,
    k: int = 10,
    recall: float = 0.98,
    sample_rows: int = 10_000,
    tuning_queries: int = 100,
    sharding: ShardingConfig = ShardingConfig(),
) -> VectorIndex:
    """Index every valid ``embedding`` by ``vec_id``, tuned to find ``k`` neighbours at the target ``recall``.

    The rotation is fitted on at most ``sample_rows`` rows. The radius is tuned by exact search over all rows, using at
    most ``tuning_queries`` of them as queries. Rows with a null id are excluded, as are vectors that are null or zero,
    have a null or non-finite component, or differ from the most common length. Ids are deduplicated by keeping the
    smallest vector. An empty input produces an index that returns no results.
    """
    valid_df = materialize_with_stats(
        deduplicate_by_id(filter_valid_vectors(vectors), "embedding")
    )
    dimensions = most_common_length(valid_df, F.array_size("embedding"))
    matching_dim_df = valid_df.where(F.array_size("embedding") == dimensions)

    def sample_vectors(num_rows: int, seed: int) -> DataFrame:
        return matching_dim_df.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(
            num_rows
        )

    encoder = BinaryEncoder.learn(
        to_vector_matrix(
            sample_vectors(sample_rows, 0).toArrow()["embedding"], dimensions
        ),
        bits,
    )
    index = VectorIndex(
        materialize_with_stats(encoder.with_codes(valid_df)), encoder, bits, sharding
    )
    return index.tuned(sample_vectors(tuning_queries, 1), k, recall)
