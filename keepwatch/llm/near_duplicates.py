"""Cluster near-duplicate documents using BagMinHash and LSH banding, verifying every edge against the texts.

Clusters are connected components of similar pairs. Every similar pair that shares an LSH bucket ends up in the same
cluster, without enumerating all pairs in a bucket:

1. Documents with identical bags of shingles are deduplicated before banding.
2. Each bucket's most central member becomes its leader, and buckets with the same leader merge into a *candidate
   group*. A set of near-duplicates thus forms one group instead of one bucket per band.
3. Each document is verified against its closest leader, which resolves most of such a group in linear time.
4. Oversized groups are pruned of documents with too much unique text to be similar to any other, such as pages that
   only share a template.
5. Groups that still span several clusters are split into tiles of bounded size. Within a tile, a prefilter with no
   false negatives compares documents from different clusters, and only the pairs that pass are verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.llm.arrays import hash_pairs
from keepwatch.llm.bagminhash import build_shingle_bags, compute_signatures
from keepwatch.llm.components import (
    merge_components,
    empty_components,
    coalesce_like,
    with_component_id,
)
from keepwatch.llm.frames import Columns, map_batches, with_text_columns
from keepwatch.llm.parity import build_parity_bitmaps, similarity_upper_bounds
from keepwatch.llm.private_shingles import with_private_counts
from keepwatch.llm.text import Texts
from keepwatch.operators.joins import broadcast_if_small, fits_broadcast, lookup
from keepwatch.runtime import materialize, measure_size, materialize_with_stats

_MIN_TEXTS_PER_TASK = 500


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters texts whose bags of word shingles have a weighted Jaccard similarity of at least ``threshold``.

    The probability that such a pair shares no bucket is at most ``(1 - threshold**band_rows) ** bands``, or one in
    twenty million with the defaults. A task compares at most twice ``block_rows`` documents at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    block_rows: int = 256

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with ``class_id`` (the smallest id in its cluster) and ``is_duplicate``.

        Case, whitespace and punctuation are ignored, and a text shorter than a shingle counts as one shingle. A text
        without words matches only identical text, and a null text matches nothing. Rows with the same ``doc_id`` are
        treated as one document that can match on any of its texts. Rows with a null ``doc_id`` are dropped.
        """
        texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where(
            "id IS NOT NULL"
        )
        sketched = with_text_columns(
            texts, self._sketch, "bag binary, buckets array<long>"
        )
        sketches = materialize(
            sketched.selectExpr("id", "if(text IS NULL, NULL, bag) AS bag", "buckets")
        )
        non_null = sketches.where("bag IS NOT NULL")
        bags = materialize(
            non_null.groupBy("bag").agg(
                F.min("id").alias("id"), F.first("buckets").alias("buckets")
            )
        )
        exact_edges = lookup(
            non_null.select("id", "bag"), bags.selectExpr("bag", "id AS partner"), "bag"
        ).drop("bag")

        members = _find_shared_buckets(bags)
        candidates = _materialize_like(
            members.groupBy("id").agg(F.sum("bucket_rows").alias("centrality")),
            like=members,
        )
        candidate_texts = _select_and_coalesce_texts(
            lookup(texts, candidates, "id", "left_semi").distinct(), candidates
        )
        profiles = materialize(
            with_text_columns(
                candidate_texts, self._profile, "size long, parity binary"
            )
        )
        circles = _materialize_like(
            _assign_bucket_leaders(members, candidates), like=members
        )
        leader_edges = self._verified(
            _materialize_like(_closest_leaders(circles), like=circles), profiles
        )
        clusters = merge_components(
            empty_components(docs.sparkSession), exact_edges.unionByName(leader_edges)
        )
        clusters = self._settled(
            clusters, self._without_loners(circles, profiles), profiles
        )

        labeled = with_component_id(sketches.select("id").distinct(), clusters)
        return labeled.selectExpr(
            "id AS doc_id", "class_id", "id != class_id AS is_duplicate"
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one row with all its columns for the smallest ``doc_id`` in each cluster."""
        canonical_ids = materialize_with_stats(
            self.classes(docs).where("NOT is_duplicate").select("doc_id")
        )
        rows = lookup(docs, canonical_ids, "doc_id", "left_semi").to(docs.schema)
        repeated_ids = materialize_with_stats(
            docs.groupBy("doc_id").count().where("count > 1")
        )
        if not measure_size(repeated_ids).rows:
            return rows
        deduplicated = lookup(rows, repeated_ids, "doc_id", "left_semi").dropDuplicates(
            ["doc_id"]
        )
        return (
            lookup(rows, repeated_ids, "doc_id", "left_anti")
            .unionByName(deduplicated)
            .to(docs.schema)
        )

    def _sketch(self, texts: Texts) -> Columns:
        """Compute a 128-bit fingerprint of each text's shingle bag, and its LSH bucket in each band."""
        bags = build_shingle_bags(texts, self.shingle_words)
        banded = compute_signatures(bags, self.bands * self.band_rows).reshape(
            len(texts), self.bands, self.band_rows
        )
        buckets = reduce(hash_pairs, np.moveaxis(banded, 2, 0)).view(np.int64)
        contents = bags.elements.holding(
            hash_pairs(bags.elements.values, bags.weights)
        ).rows()
        payloads = [
            content.tobytes() or text.encode()
            for content, text in zip(contents, texts, strict=True)
        ]
        return (
            [blake2b(payload, digest_size=16).digest() for payload in payloads],
            [
                row if size else None
                for row, size in zip(buckets, bags.sizes, strict=True)
            ],
        )

    def _profile(self, texts: Texts) -> Columns:
        bags = build_shingle_bags(texts, self.shingle_words)
        return bags.sizes, build_parity_bitmaps(bags)

    def _similarities(self, texts: Texts, partner_texts: Texts) -> Columns:
        left, right = (
            build_shingle_bags(side, self.shingle_words).units()
            for side in (texts, partner_texts)
        )
        set_pairs = zip(left.rows(), right.rows(), strict=True)
        overlaps = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs]
        )
        return [overlaps / np.maximum(left.lengths + right.lengths - overlaps, 1)]

    def _verified(self, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return the (``id``, ``partner``) pairs with similar texts. One shuffle co-locates both texts of a pair."""
        left = _join_pair_texts(pairs, profiles.select("id", "text"), "id")
        right = _join_pair_texts(
            pairs,
            profiles.selectExpr("id AS partner", "text AS partner_text"),
            "partner",
        )
        text_pairs = _select_and_coalesce_texts(
            left.join(right.hint("merge"), ["id", "partner"]), pairs
        )
        scored = with_text_columns(
            text_pairs,
            self._similarities,
            "similarity double",
            ["text", "partner_text"],
        )
        return scored.where(F.col("similarity") >= self.threshold).select(
            "id", "partner"
        )

    def _without_loners(self, members: DataFrame, profiles: DataFrame) -> DataFrame:
        """Prune members of oversized candidate groups that provably match no other member of their group."""
        large_groups = _materialize_like(
            members.groupBy("leader")
            .count()
            .where(F.col("count") > 2 * self.block_rows),
            like=members,
        )
        if not measure_size(large_groups).rows:
            return members
        to_check = materialize_with_stats(
            lookup(members, large_groups, "leader", "left_semi")
        )
        counts = with_private_counts(
            lookup(profiles, to_check, "id", "left_semi"), self.shingle_words
        )
        stats = to_check.join(
            broadcast_if_small(_materialize_like(counts, like=to_check)), "id"
        )
        minima = stats.groupBy("leader").agg(
            F.min("size").alias("least_size"), F.min("private").alias("least_private")
        )
        upper_bound = F.expr(
            "try_divide(size - private, size + greatest(least_private, least_size - (size - private)))"
        )
        candidates = lookup(
            stats, _materialize_like(minima, like=large_groups), "leader"
        ).where(upper_bound >= self.threshold)
        small_group_members = lookup(members, large_groups, "leader", "left_anti")
        return materialize_with_stats(
            small_group_members.unionByName(candidates.select(members.columns))
        )

    def _settled(
        self, clusters: DataFrame, members: DataFrame, profiles: DataFrame
    ) -> DataFrame:
        """Merge clusters until no candidate group contains a similar pair from two different clusters.

        A tile emits only each document's top ``allowance`` candidates. A group whose candidates were truncated is
        retried with a higher limit as long as it spans several clusters, so no match is missed.
        """
        allowance = 2
        while True:
            tiles = _assign_block_pairs(members, clusters, self.block_rows)
            tile_profiles = tiles.join(
                profiles.where("size > 0").drop("text").hint("merge"), "id"
            )
            ordered = tile_profiles.repartition("leader", "tile").sortWithinPartitions(
                "leader", "tile", "id"
            )
            prefilter = partial(self._screen_tiles, allowance=allowance)
            schema = "leader long, id long, partner long, held_back boolean"
            candidates = materialize_with_stats(map_batches(ordered, prefilter, schema))
            if not measure_size(candidates).rows:
                return clusters
            pairs = _materialize_like(
                candidates.select("id", "partner").distinct(), like=candidates
            )
            clusters = merge_components(clusters, self._verified(pairs, profiles))
            truncated = _materialize_like(
                candidates.where("held_back").select("leader").distinct(),
                like=candidates,
            )
            if not measure_size(truncated).rows:
                return clusters
            members = materialize_with_stats(
                lookup(members, truncated, "leader", "left_semi")
            )
            allowance = 16 * allowance

    def _screen_tiles(
        self, batches: Iterator[pa.RecordBatch], allowance: int
    ) -> Iterator[Columns]:
        columns = ["leader", "tile", "id", "class_id", "size", "parity"]
        rows = (
            row
            for batch in batches
            for row in zip(*batch.select(columns).to_pydict().values(), strict=True)
        )
        for (leader, _), tile in groupby(rows, itemgetter(0, 1)):
            _, _, *numeric_cols, bitmaps = zip(*tile, strict=True)
            ids, class_ids, sizes = np.array(numeric_cols)
            unique_class_ids, counts = np.unique(class_ids, return_counts=True)
            probes = np.flatnonzero(class_ids != unique_class_ids[counts.argmax()])
            bounds = similarity_upper_bounds(bitmaps, sizes, probes, self.threshold) * (
                class_ids[probes, None] != class_ids
            )
            if max_candidates := np.count_nonzero(bounds, axis=1).max(initial=0):
                top_indices = np.argsort(-bounds, axis=1, kind="stable")[:, :allowance]
                probe, rank = np.nonzero(
                    np.take_along_axis(bounds, top_indices, axis=1)
                )
                low, high = np.sort(
                    [ids[probes[probe]], ids[top_indices[probe, rank]]], axis=0
                )
                yield np.full(len(low), leader), high, low, np.full(
                    len(low), max_candidates > allowance
                )


def _materialize_like(df: DataFrame, like: DataFrame) -> DataFrame:
    """Coalesce and materialize ``df``, which is no larger than ``like``. Most steps are far smaller than the corpus."""
    return materialize_with_stats(coalesce_like(df, like))


def _select_and_coalesce_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Coalesce ``texts`` based on the measured row count of ``ids`` (ids or pairs) to avoid tiny tasks."""
    return texts.coalesce(measure_size(ids).rows // _MIN_TEXTS_PER_TASK + 1)


def _join_pair_texts(pairs: DataFrame, texts: DataFrame, key: str) -> DataFrame:
    """Join the text for one side of each pair. Broadcast ``pairs`` if it is small; otherwise salt the hot keys."""
    return (
        texts.join(F.broadcast(pairs), key)
        if fits_broadcast(pairs)
        else lookup(pairs, texts, key, "inner")
    )


def _find_shared_buckets(bags: DataFrame) -> DataFrame:
    """Return the members (``bucket``, ``id``, ``bucket_rows``) of buckets that contain more than one bag."""
    entries = bags.select("id", F.explode("buckets").alias("bucket"))
    shared = materialize_with_stats(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("bucket_rows"))
        .where("bucket_rows > 1")
    )
    return materialize_with_stats(lookup(entries, shared, "bucket", "inner"))


def _assign_bucket_leaders(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per ``id`` and bucket ``leader``, with the leader's ``centrality`` and the bucket ``count``.

    A bucket's leader is the member with the largest total bucket size. Among edited copies, it is the least edited one.
    """
    scored = members.join(broadcast_if_small(candidates), "id")
    leaders = scored.groupBy("bucket").agg(
        F.expr("max(struct(centrality, id AS leader)) AS best")
    )
    with_leader = lookup(
        members,
        _materialize_like(leaders.select("bucket", "best.*"), like=members),
        "bucket",
    )
    return with_leader.groupBy("id", "leader", "centrality").count()


def _closest_leaders(circles: DataFrame) -> DataFrame:
    """For each ``id``, return the ``partner`` that leads the most of its buckets, provided it leads more than one."""
    closest = F.expr("max(struct(count, centrality, leader)).leader AS partner")
    return circles.where("id != leader AND count > 1").groupBy("id").agg(closest)


def _assign_block_pairs(
    members: DataFrame, clusters: DataFrame, block_rows: int
) -> DataFrame:
    """Return one row per member and tile (pair of blocks) for candidate groups that span several clusters.

    A group's largest cluster gets dedicated blocks, which are paired with the other blocks but not with each other.
    """
    labeled = with_component_id(members, clusters)
    counts = coalesce_like(labeled.groupBy("leader", "class_id").count(), members)
    totals = counts.groupBy("leader").agg(
        F.expr("max(struct(count, class_id)) AS main"), F.sum("count").alias("total")
    )
    layouts = totals.where("main.count < total").selectExpr(
        "leader",
        "main.class_id AS main_class",
        f"ceil((total - main.count) / {block_rows}) AS other_blocks",
        f"ceil(main.count / {block_rows}) AS main_blocks",
    )
    in_main = F.col("class_id") == F.col("main_class")
    main_block = F.expr("other_blocks + pmod(xxhash64(id), main_blocks)")
    block = F.when(in_main, main_block).otherwise(
        F.expr("pmod(xxhash64(id), other_blocks)")
    )
    num_paired_blocks = F.col("other_blocks") + F.when(in_main, 0).otherwise(
        F.col("main_blocks")
    )
    return (
        lookup(labeled, _materialize_like(layouts, like=members), "leader", "inner")
        .select(
            "leader",
            "id",
            "class_id",
            block.alias("own"),
            F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)),
        )
        .where("own != col")
        .selectExpr(
            "leader",
            "shiftleft(least(own, col), 32) + greatest(own, col) AS tile",
            "id",
            "class_id",
        )
    )
