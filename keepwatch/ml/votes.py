"""Vectorized tree ensemble scoring. Votes are summed within each partition to avoid one row per user and tree."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from itertools import pairwise
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwatch import files
from keepwatch.ml.encoding import FEATURES, features_for_python
from keepwatch.ml.packed import PACKED_FEATURES, make_unpacker
from keepwatch.runtime import create_scratch_dir, scratch_scope, ship_package

_BLOCK_BYTES = 2**25
_VOTING_BATCH_ROWS = 20_000


@dataclass(frozen=True)
class VotingTree:
    """A decision tree stored as arrays.

    ``question`` holds each node's split index, ``sides`` its true and false child indices (negative for a leaf),
    and ``votes`` the output values of each leaf.
    """

    question: np.ndarray
    sides: np.ndarray
    votes: np.ndarray

    @cached_property
    def _levels(self) -> list[tuple[np.ndarray, ...]]:
        levels, nodes = [], np.zeros(1, int)
        while len(nodes := nodes[self.sides[nodes, 0] >= 0]):
            levels.append((nodes, self.question[nodes], *self.sides[nodes].T.copy()))
            nodes = self.sides[nodes].ravel()
        return levels

    @cached_property
    def _leaves_by_digit(self) -> list[np.ndarray]:
        """For each bit of the leaf index, most significant first, the leaves that have that bit set."""
        leaves = np.flatnonzero(self.sides[:, 0] < 0)
        bits = reversed(range((len(leaves) - 1).bit_length()))
        return [leaves[(np.arange(len(leaves)) >> bit) % 2 == 1] for bit in bits]

    def votes_for(self, split_masks: np.ndarray, row_count: int) -> np.ndarray:
        """Return each user's leaf values. ``split_masks`` holds one bitmask per split, with one bit per user."""
        node_masks = np.empty((len(self.sides), split_masks.shape[1]), np.uint8)
        node_masks[0] = 0xFF
        for nodes, split_ids, left, right in self._levels:
            parent_masks = node_masks.take(nodes, axis=0)
            left_masks = parent_masks & split_masks.take(split_ids, axis=0)
            node_masks[left], node_masks[right] = left_masks, parent_masks ^ left_masks
        leaf_ids = np.zeros(row_count, np.min_scalar_type(len(self.votes)))
        for leaves in self._leaves_by_digit:
            leaf_ids += leaf_ids + np.unpackbits(
                np.bitwise_or.reduce(node_masks.take(leaves, axis=0)), count=row_count
            )
        return self.votes.take(leaf_ids, axis=0)


@dataclass(frozen=True)
class VotingForest:
    """A tree ensemble with one output per entry in ``settings``. Each split tests ``feature <= threshold``."""

    settings: Sequence[int]
    features: np.ndarray
    thresholds: np.ndarray
    trees: Sequence[VotingTree]

    def sums(self, vectors: pa.StructArray) -> np.ndarray:
        """Sum the trees' votes for each feature vector and setting."""
        used_features, feature_rows = np.unique(self.features, return_inverse=True)
        row_bytes = (
            8 * len(used_features)
            + (len(feature_rows) + max(len(tree.sides) for tree in self.trees)) // 8
            + 1
        )
        step = max(_BLOCK_BYTES // row_bytes, 8)
        sums = np.zeros((len(vectors), len(self.settings)))
        for start in range(0, len(vectors), step):
            values = _extract_feature_values(used_features, vectors.slice(start, step))
            block_sums = sums[start : start + step]
            split_masks = np.empty(
                (len(feature_rows), (len(block_sums) + 7) // 8), np.uint8
            )
            for split_id, threshold in enumerate(self.thresholds):
                split_masks[split_id] = np.packbits(
                    values[feature_rows[split_id]] <= threshold
                )
            for tree in self.trees:
                block_sums += tree.votes_for(split_masks, len(block_sums))
        return sums


@dataclass(frozen=True)
class SavedNodes:
    """All nodes of a saved model, ordered by tree and then in preorder. A leaf's child indices are -1.

    A row goes to the left child if its ``feature`` is at most ``left_value``, or equals it for a one-hot feature.
    """

    VALUE: ClassVar[str] = "prediction"

    tree: np.ndarray
    rows: np.ndarray
    value: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    left_value: np.ndarray
    is_indicator: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Read the node table of a saved tree or forest."""
        nodes = (
            df.select("treeID", "nodeData.*")
            if "treeID" in df.columns
            else df.selectExpr("0 treeID", "*")
        )
        split_exprs = (
            "split.featureIndex",
            "get(split.leftCategoriesOrThreshold, 0)",
            "split.numCategories > 0",
        )
        table = nodes.selectExpr(
            "treeID",
            "id",
            "rawCount",
            cls.VALUE,
            "leftChild",
            "rightChild",
            *split_exprs,
        ).toArrow()
        ordered = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_ids, node_ids, row_counts, values, left, right, *splits = (
            column.to_numpy() for column in ordered.columns
        )
        root_offsets = np.arange(len(tree_ids)) - node_ids
        return cls(
            tree_ids,
            row_counts,
            values,
            np.where(left < 0, -1, root_offsets + [left, right]).T,
            *splits,
        )

    def only(self, mask: np.ndarray) -> Self:
        """Filter the nodes by ``mask``. A node whose children are both removed becomes a leaf."""
        new_indices = np.where(mask, mask.cumsum() - 1, -1)
        filtered = replace(
            self,
            **{field.name: getattr(self, field.name)[mask] for field in fields(self)},
        )
        return replace(
            filtered,
            children=np.where(
                filtered.children < 0, -1, new_indices[filtered.children]
            ),
        )

    def forest(self, settings: Sequence[int], votes: np.ndarray) -> VotingForest:
        """Build a forest with leaf values from ``votes``, which has one row per node and one column per setting."""
        is_internal = self.children[:, 0] >= 0
        split_ids = np.zeros(len(self.tree), int)
        node_splits = np.column_stack(
            [self.feature, np.where(self.is_indicator, 0, self.left_value)]
        )
        unique_splits, split_ids[is_internal] = np.unique(
            node_splits[is_internal], axis=0, return_inverse=True
        )
        swap_children = self.is_indicator & (self.left_value == 1)
        children = np.where(
            swap_children[:, None], self.children[:, ::-1], self.children
        )
        spans = [
            slice(*bounds)
            for bounds in pairwise(
                np.flatnonzero(np.diff(self.tree, prepend=-1, append=-1))
            )
        ]
        trees = [
            VotingTree(
                split_ids[span],
                children[span] - span.start,
                votes[span][~is_internal[span]],
            )
            for span in spans
        ]
        return VotingForest(
            settings, unique_splits[:, 0].astype(int), unique_splits[:, 1], trees
        )


def _extract_feature_values(
    features: np.ndarray, vectors: pa.StructArray
) -> np.ndarray:
    """Extract ``features`` from sparse or dense vectors into a matrix of shape (features, vectors)."""
    lengths = vectors.field("values").value_lengths().to_numpy()
    vector_ids = np.repeat(np.arange(len(vectors)), lengths)
    feature_ids = (
        np.arange(len(vector_ids)) - (np.cumsum(lengths) - lengths)[vector_ids]
    )
    is_sparse = vectors.field("type").to_numpy() == 0
    feature_ids[is_sparse[vector_ids]] = vectors.field("indices").flatten().to_numpy()
    feature_rows = np.full(
        max(feature_ids.max(initial=0), features.max(initial=0)) + 1, len(features)
    )
    feature_rows[features] = np.arange(len(features))
    values = np.zeros((len(features) + 1, len(vectors)))
    values[feature_rows[feature_ids], vector_ids] = (
        vectors.field("values").flatten().to_numpy()
    )
    return values[:-1]


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches to about ``target_rows`` rows or more, to amortize the per-batch cost of traversing all trees."""
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= target_rows:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered = []
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def sum_votes(examples: DataFrame, forests: Sequence[VotingForest]) -> DataFrame:
    """Compute the ``prediction`` for each example and forest ``setting`` in a single pass, without a shuffle."""
    output_cols = ["user_id", "label", "setting", "prediction"]
    features, read_vectors = features_for_python(examples)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _VOTING_BATCH_ROWS):
            vectors = read_vectors(batch[FEATURES])
            for forest in forests:
                for setting, sums in zip(
                    forest.settings, forest.sums(vectors).T, strict=True
                ):
                    setting_ids = np.full(len(batch), setting, np.int32)
                    yield pa.record_batch(
                        [batch["user_id"], batch["label"], setting_ids, sums],
                        output_cols,
                    )

    ship_package(examples.sparkSession)
    schema = examples.selectExpr(
        "user_id", "label", "0 AS setting", "0D AS prediction"
    ).schema.toNullable()
    return examples.select("user_id", "label", features).mapInArrow(
        predict_batches, schema
    )


def mean_vote(model: RandomForestRegressionModel, users: DataFrame) -> Column:
    """Compute the forest's prediction directly from ``PACKED_FEATURES``, without creating a vector object per row."""
    spark = users.sparkSession
    unpack = make_unpacker(users)
    with scratch_scope():
        nodes = SavedNodes.of(
            spark.read.parquet(
                files.join(create_scratch_dir(spark, model.save), "data")
            )
        )
    forest = nodes.forest([0], nodes.value[:, None])

    def predict(column: pa.Array) -> pa.Array:
        return pa.array(forest.sums(unpack(column))[:, 0] / len(forest.trees))

    ship_package(spark)
    return F.arrow_udf(predict, "double")(PACKED_FEATURES)
