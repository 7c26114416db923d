"""Histogram-based training of Spark ML decision trees and random forests on millions of users.

Spark ML scans every feature of every row for each tree and level, including the zeros of one-hot features. Here each
level scans one value per column, only for the rows in a tree's sample, and only for the smaller child of each split.
The larger child's histogram is obtained by subtraction from the parent's. Training uses the full dataset, follows
Spark ML's binning and split rules, and produces a Spark ML model. Only the random sampling differs: it depends on
user IDs rather than row order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch import files
from keepwatch.errors import TrainingDataError
from keepwatch.ml.bins import Bins
from keepwatch.ml.encoding import FEATURES
from keepwatch.ml.models import fit_in_turn
from keepwatch.ml.votes import VotingTree
from keepwatch.runtime import (
    cached,
    create_local_df,
    materialize,
    max_unaggregated_rows,
    create_scratch_dir,
)

# Memory budget for the histograms of one pass. Nodes that do not fit are deferred to a later pass.
_PASS_BYTES = 48 * 1024**2
# Labels are quantized to this many bits of their absolute total, so sums are exact in any order.
_LABEL_BITS = 49


@dataclass(eq=False)
class _Node:
    """A tree node that splits on bin ``cell``. Node ``number`` n has children 2n (true) and 2n + 1 (false)."""

    tree: int
    number: int = 1
    total: complex = 0j
    cell: int = 0
    gain: float = -1.0
    children: Sequence["_Node"] = ()

    def preorder(self) -> Iterator["_Node"]:
        """Yield this node and its descendants in preorder."""
        yield self
        for child in self.children:
            yield from child.preorder()

    def sides(self) -> list[list[int]]:
        """Return the preorder indices of each node's children, or ``[-1, -1]`` for a leaf."""
        node_indices = {node: index for index, node in enumerate(self.preorder())}
        return [
            [node_indices[child] for child in node.children] or [-1, -1]
            for node in node_indices
        ]


class _TreeGrower:
    """Grows trees using an estimator's hyperparameters.

    Labels must lie within ``label_range``. ``class_weights`` is None for regression.
    """

    def __init__(
        self,
        learner: Estimator,
        bins: Bins,
        label_range: tuple,
        class_weights: tuple | None,
    ):
        self.bins = bins
        self.label_range = label_range
        self.class_weights = class_weights
        self.depth = learner.getMaxDepth()
        self.min_leaf = learner.getMinInstancesPerNode()
        self.is_forest = learner.hasParam("numTrees")
        self.seed = learner.getSeed()
        self.features = bins.features
        self.trees, self.width = (
            learner.getNumTrees() if self.is_forest else 1
        ), self.features[-1] + 1
        strategy = learner.getFeatureSubsetStrategy() if self.is_forest else "all"
        self.open_features = {
            "all": self.width,
            "sqrt": math.ceil(math.sqrt(self.width)),
        }[strategy]

    def grow(self, blocks: DataFrame) -> list[_Node]:
        """Grow all trees and return their roots.

        Each pending node carries its parent's histogram, so its sibling's can be derived by subtraction.
        """
        roots = [_Node(tree_id) for tree_id in range(self.trees)]
        pending = [(root, None, None) for root in roots]
        max_nodes = max(_PASS_BYTES // (16 * len(self.features)), 1)
        while pending:
            pending, batch = pending[:-max_nodes], pending[-max_nodes:]
            histograms = self.bins.tally(
                blocks, *_build_leaf_routing([node for node, _, _ in batch], roots)
            )
            for (node, sibling, parent_histogram), histogram in zip(
                batch, histograms, strict=True
            ):
                pending += self._split(node, histogram.copy())
                if sibling:
                    pending += self._split(sibling, parent_histogram - histogram)
        return roots

    def saved_nodes(self, root: _Node) -> Iterator[dict]:
        """Yield a tree's nodes in Spark ML's persistence format.

        Splits whose two leaves have the same prediction are pruned. Variance is not recorded.
        """
        for node in reversed(list(root.preorder())):
            if node.children and not any(child.children for child in node.children):
                if (
                    len({self._figures(child)["prediction"] for child in node.children})
                    == 1
                ):
                    node.children, node.gain = (), -1.0
        for node_id, (node, (left, right)) in enumerate(
            zip(root.preorder(), root.sides(), strict=True)
        ):
            split = {
                "featureIndex": int(self.features[node.cell]) if node.children else -1,
                "leftCategoriesOrThreshold": (
                    [self.bins.threshold(node.cell)] if node.children else []
                ),
                "numCategories": -1,
            }
            node_data = {
                "id": node_id,
                "gain": node.gain,
                "leftChild": left,
                "rightChild": right,
                "split": split,
            }
            yield node_data | self._figures(node) | {"rawCount": int(node.total.real)}

    def _figures(self, node: _Node) -> dict:
        weight, label_sum = self._weighted(node.total)
        mean = label_sum / weight if weight else 0.0
        if self.class_weights is None:
            prediction = min(max(mean, self.label_range[0]), self.label_range[1])
            return {
                "prediction": prediction,
                "impurity": math.nan,
                "impurityStats": [weight, label_sum, math.nan],
            }
        neg_weight = (node.total.real - node.total.imag) * self.class_weights[0]
        gini = 2 * mean * (1 - mean)
        return {
            "prediction": float(label_sum > neg_weight),
            "impurity": gini,
            "impurityStats": [neg_weight, label_sum],
        }

    def _weighted(self, stats: np.ndarray | complex) -> tuple:
        """Return the total weight and weighted label sum, given row counts (real part) and label sums (imaginary)."""
        if self.class_weights is None:
            return stats.real, stats.imag
        pos_weight = stats.imag * self.class_weights[1]
        return (stats.real - stats.imag) * self.class_weights[
            0
        ] + pos_weight, pos_weight

    def _split(self, node: _Node, histogram: np.ndarray) -> list[tuple]:
        """Apply the split that most reduces variance or Gini impurity, and return any pending histogram work.

        For binary labels the variance is half the Gini impurity, so one gain formula covers both.
        """
        node.total, left_stats = complex(histogram[-1]), self.bins.agreeing(histogram)
        is_valid = (
            np.minimum(left_stats.real, node.total.real - left_stats.real)
            >= self.min_leaf
        )
        if self.open_features < self.width:
            feature_ranks = np.random.default_rng(
                [self.seed, node.tree, node.number]
            ).permutation(self.width)
            is_valid &= feature_ranks[self.features] < self.open_features
        bin_ids = np.flatnonzero(is_valid)
        (left, left_sum), (right, right_sum) = self._weighted(
            left_stats[bin_ids]
        ), self._weighted(node.total - left_stats[bin_ids])
        gains = (
            left
            * right
            / (left + right) ** 2
            * (left_sum / left - right_sum / right) ** 2
        )
        if not gains.any():
            return []
        node.cell, node.gain = int(bin_ids[gains.argmax()]), float(gains.max()) * (
            2 if self.class_weights else 1
        )
        totals = complex(left_stats[node.cell]), node.total - complex(
            left_stats[node.cell]
        )
        node.children = [
            _Node(node.tree, 2 * node.number + side, total)
            for side, total in enumerate(totals)
        ]
        smaller, larger = sorted(node.children, key=lambda child: child.total.real)
        return (
            [(smaller, larger, histogram)]
            if node.number.bit_length() < self.depth
            else []
        )


def _build_leaf_routing(
    leaves: Sequence[_Node], roots: Sequence[_Node]
) -> tuple[list[int], dict[int, VotingTree]]:
    """Return the split bins and trees that map each row to its leaf's index in ``leaves``, or -1 for other leaves."""
    leaf_indices = {leaf: index for index, leaf in enumerate(leaves)}
    splits = {}
    trees = {}
    for tree_id in sorted({leaf.tree for leaf in leaves}):
        nodes = list(roots[tree_id].preorder())
        split_ids = [
            splits.setdefault(node.cell, len(splits)) if node.children else 0
            for node in nodes
        ]
        leaf_values = [
            leaf_indices.get(node, -1) for node in nodes if not node.children
        ]
        trees[tree_id] = VotingTree(
            np.array(split_ids), np.array(roots[tree_id].sides()), np.array(leaf_values)
        )
    return list(splits), trees


def needs_fixed_order(users: DataFrame) -> bool:
    """Return whether training on half or more of these users could use Spark ML's order-dependent sampling."""
    return users.count() <= 2 * max_unaggregated_rows(users.sparkSession)


def fit_trees(learner: Estimator, training: DataFrame) -> Model:
    """Fit a decision tree or random forest on all encoded rows. Rows of the same class must have the same weight."""
    if (row_count := training.count()) <= max_unaggregated_rows(training.sparkSession):
        return fit_in_turn(learner, training)
    weight = F.col(learner.getWeightCol()) if learner.isSet("weightCol") else F.lit(1.0)
    label = F.col(learner.getLabelCol()).cast("double")
    examples = training.select(
        "user_id", label.alias("label"), weight.alias("weight"), FEATURES
    )
    weight_exprs = [
        f"coalesce(max(IF(label = {value}, weight, NULL)), 1D)" for value in (0, 1)
    ]
    label_exprs = (
        "min(label)",
        "max(label)",
        "sum(abs(coalesce(label, double('NaN'))))",
    )
    min_label, max_label, abs_label_sum, *weights = examples.selectExpr(
        *label_exprs, *weight_exprs
    ).first()
    if not math.isfinite(abs_label_sum):
        raise TrainingDataError("Every training row needs a finite label.")
    label_step = 2.0 ** (math.frexp(abs_label_sum)[1] - _LABEL_BITS)

    bins = Bins.learn(examples, row_count, learner.getMaxBins())
    grower = _TreeGrower(
        learner,
        bins,
        (min_label, max_label),
        tuple(weights) if learner.hasParam("probabilityCol") else None,
    )
    quantized = examples.withColumn(
        "label", F.rint(F.col("label") / label_step) * label_step
    )
    bootstrap = grower.is_forest and learner.getBootstrap()
    with cached(
        bins.blocks(quantized, row_count, grower.trees, bootstrap=bootstrap)
    ) as blocks:
        return _to_spark_model(learner, training, grower, grower.grow(blocks))


def _to_spark_model(
    learner: Estimator, training: DataFrame, grower: _TreeGrower, roots: Sequence[_Node]
) -> Model:
    """Convert the trained trees to a Spark ML model.

    Spark can only create a model by fitting or loading, so this saves a placeholder model fitted on one user,
    overwrites its node data and reloads it.
    """
    spark = training.sparkSession
    both_labels = F.explode(F.array(F.lit(0.0), F.lit(1.0)))
    single_row = spark.createDataFrame(
        spark.sparkContext.parallelize(training.take(1), 1), training.schema
    )
    placeholder = learner.fit(
        materialize(single_row.withColumn(learner.getLabelCol(), both_labels))
    )
    model_dir = create_scratch_dir(spark, placeholder.save)
    schema = spark.read.parquet(files.join(model_dir, "data")).schema
    nodes = [(root.tree, node) for root in roots for node in grower.saved_nodes(root)]
    rows = (
        nodes
        if grower.is_forest
        else [[node[name] for name in schema.names] for _, node in nodes]
    )
    create_local_df(spark, rows, schema).coalesce(1).write.mode("overwrite").parquet(
        files.join(model_dir, "data")
    )
    return type(placeholder).load(model_dir)
