"""Multi-index hashing of binary codes (Norouzi, Punjani and Fleet, 2012), with one index per shard.

Codes are split into ``m`` segments, each with a hash table. Step ``t`` of a search probes table ``t mod m`` at radius
``t div m``. A code not found in steps 0 to ``t`` differs from the query by more than the probed radius in every
segment, and so by more than ``t`` bits in total. After step ``t``, every code within distance ``t`` has been found.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.llm.arrays import lengths_to_offsets, concat_ranges
from keepwatch.llm.frames import Columns, arrow_schema, prepare_tasks, to_record_batch
from keepwatch.operators.joins import lookup
from keepwatch.operators.top import top_n_per_group
from keepwatch.runtime import measure_size, union_all, materialize_with_stats

_CANDIDATE_BATCH_SIZE = 1 << 19


class Matches(NamedTuple):
    """Parallel arrays with the query index, row index and Hamming distance of each match."""

    queries: np.ndarray
    rows: np.ndarray
    distances: np.ndarray


def to_code_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length binary values to a byte matrix."""
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)


class MultiIndex:
    """Per-segment hash tables for one shard. The segment length is chosen to give about one code per bucket."""

    def __init__(self, codes: np.ndarray):
        self.bits = 8 * codes.shape[1]
        max_segment_bits = min(max(round(math.log2(len(codes))), 4), 20)
        self._segments = np.array_split(
            np.arange(self.bits), math.ceil(self.bits / max_segment_bits)
        )
        self._keys, self._words = self._split(codes)
        self._rows = np.argsort(self._keys, axis=1, kind="stable")
        self._sizes = [
            np.bincount(keys, minlength=2**max_segment_bits) for keys in self._keys
        ]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]
        self._flips = [
            np.bitwise_count(np.arange(2 ** len(segment))) for segment in self._segments
        ]

    def _split(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split codes into segment keys and 64-bit words, with one column per code."""
        bits = np.unpackbits(codes, axis=1)
        keys = np.array(
            [
                bits[:, segment] @ (1 << np.arange(len(segment)))
                for segment in self._segments
            ]
        )
        return (
            keys,
            np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64).T.copy(),
        )

    def _probe(
        self, keys: np.ndarray, words: np.ndarray, step: int, max_distances: np.ndarray
    ) -> Matches:
        """Return the matches first found at ``step``, for queries whose maximum distance is at least ``step``."""
        radius, table = divmod(step, len(self._segments))
        active = np.flatnonzero(max_distances >= step)
        buckets = keys[table, active, None] ^ np.flatnonzero(
            self._flips[table] == radius
        )
        sizes = self._sizes[table][buckets]
        queries = np.repeat(active, sizes.sum(axis=1))
        rows = self._rows[table][
            concat_ranges(self._starts[table][buckets.ravel()], sizes.ravel())
        ]
        distances = np.zeros(len(rows), np.int32)
        for index_word, query_word in zip(self._words, words, strict=True):
            distances += np.bitwise_count(index_word[rows] ^ query_word[queries])

        in_range = np.flatnonzero(distances <= max_distances[queries])
        radii = np.bitwise_count(
            self._keys[:, rows[in_range]] ^ keys[:, queries[in_range]]
        ).astype(np.int64)
        first_steps = (radii * len(radii) + np.arange(len(radii))[:, None]).min(axis=0)
        new_matches = in_range[first_steps == step]
        return Matches(queries[new_matches], rows[new_matches], distances[new_matches])

    def search(
        self, codes: np.ndarray, radius: int, k: int | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each query code, yield the row indices and distances of all indexed codes within ``radius``.

        If ``k`` is given, a query's radius shrinks to the distance of its ``k``-th nearest neighbor so far. Its search
        stops at the step that covers this distance, when every code at least as close has been found.
        """
        batch_size = max(_CANDIDATE_BATCH_SIZE // self._keys.shape[1], 1)
        for start in range(0, len(codes), batch_size):
            keys, words = self._split(codes[start : start + batch_size])
            max_distances = np.full(keys.shape[1], min(radius, self.bits))
            distance_counts = np.zeros((len(max_distances), self.bits + 1), np.int64)
            step_matches: list[Matches] = []
            while len(step_matches) <= max_distances.max():
                step_matches.append(
                    self._probe(keys, words, len(step_matches), max_distances)
                )
                if k is not None:
                    np.add.at(
                        distance_counts,
                        (step_matches[-1].queries, step_matches[-1].distances),
                        1,
                    )
                    max_distances = np.minimum(
                        max_distances, (distance_counts.cumsum(axis=1) < k).sum(axis=1)
                    )
            queries, rows, distances = map(
                np.concatenate, zip(*step_matches, strict=True)
            )
            in_range = np.flatnonzero(distances <= max_distances[queries])
            ends = np.cumsum(
                np.bincount(queries[in_range], minlength=len(max_distances))
            )
            for match_indices in np.split(
                in_range[np.argsort(queries[in_range], kind="stable")], ends[:-1]
            ):
                yield rows[match_indices], distances[match_indices]


@dataclass(frozen=True)
class ShardingConfig:
    """Target numbers of indexed rows and queries per task.

    Both are hash-partitioned by id, so even a vector shared by a third of all rows causes no skew.
    """

    shard_rows: int = 16_384
    block_queries: int = 8_192

    def nearest(
        self,
        rows: DataFrame,
        queries: DataFrame,
        search: Callable[[pa.Table, pa.Table], Iterator[Columns]],
        k: int,
    ) -> DataFrame:
        """Return each query's top ``k`` candidates across shards as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``search`` takes a shard and a block of queries, and yields each query's candidate row indices within the shard
        and their scores. Candidates are ranked by ascending score, then id. A query's own id is excluded.
        """
        num_shards = max(math.ceil(measure_size(rows).rows / self.shard_rows), 1)
        num_blocks = max(math.ceil(measure_size(queries).rows / self.block_queries), 1)
        schema = "query_id long, vec_id long, score double"
        pa_schema = arrow_schema(schema)

        def partition_and_replicate(
            df: DataFrame,
            hash_col: str,
            num_buckets: int,
            replica_col: str,
            replicas: int,
        ):
            replica_id = F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
            keyed = df.withColumn(
                hash_col, F.pmod(F.hash("vec_id"), F.lit(num_buckets))
            ).withColumn(replica_col, replica_id)
            return keyed.groupBy("shard", "block")

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not (shard.num_rows and block.num_rows):
                return pa_schema.empty_table()
            ids, results = shard["vec_id"].to_numpy(), []
            for query_id, (indices, scores) in zip(
                block["vec_id"].to_numpy(), search(shard, block), strict=True
            ):
                ranked = np.lexsort([ids[indices], scores])
                top_k = ranked[ids[indices[ranked]] != query_id][:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[indices[top_k]],
                        scores[top_k].astype(float),
                    )
                )
            return pa.table(
                to_record_batch(
                    list(map(np.concatenate, zip(*results, strict=True))), pa_schema
                )
            )

        prepare_tasks(rows.sparkSession)
        query_groups = partition_and_replicate(
            queries.toDF(*queries.columns), "block", num_blocks, "shard", num_shards
        )
        cogrouped = partition_and_replicate(
            rows, "shard", num_shards, "block", num_blocks
        ).cogroup(query_groups)
        ranked = top_n_per_group(
            cogrouped.applyInArrow(search_shard, schema),
            ["query_id"],
            ["score", "vec_id"],
            k,
        )
        return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")

    def widening(
        self,
        rows: DataFrame,
        queries: DataFrame,
        search: Callable[..., Iterator[Columns]],
        k: int,
        radii: Sequence[int],
    ) -> DataFrame:
        """Run ``nearest`` with an expanding radius. ``search`` must also accept a ``radius`` argument.

        A query's results come from the first of the ascending ``radii`` that yields ``k`` candidates across all shards,
        or from the last if none does. Only queries with fewer than ``k`` candidates are retried at the next radius.
        """
        results = []
        for radius in radii:
            neighbors = materialize_with_stats(
                self.nearest(rows, queries, partial(search, radius=radius), k)
            )
            if (
                radius == radii[-1]
                or measure_size(neighbors).rows == k * measure_size(queries).rows
            ):
                break
            completed_ids = materialize_with_stats(
                neighbors.where(F.col("rank") == k).select("query_id")
            )
            results.append(lookup(neighbors, completed_ids, "query_id", "left_semi"))
            queries = materialize_with_stats(
                lookup(queries, completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
        return union_all([*results, neighbors])


def deduplicate_by_id(df: DataFrame, column: str) -> DataFrame:
    """Return one row per non-null ``vec_id`` with the minimum value of ``column``."""
    with_id = df.where(F.col("vec_id").isNotNull())
    return with_id.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(column).alias(column)
    )
