"""Feature binning and per-node histogram aggregation for tree training.

Each task builds histograms for its own blocks and Spark sums them. Their size is independent of the number of users.
Histogram cells are complex numbers, so one addition updates both the row count (real) and the label sum (imaginary).
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.ml.encoding import FEATURES, features_for_python
from keepwatch.ml.votes import VotingTree, coalesce_batches
from keepwatch.operators.sampling import shuffle_key, seeded_uniform
from keepwatch.runtime import ship_package

# As in Spark ML, bin edges are quantiles of a sample of about this many rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_BIN_EDGE_SEED = 107
_BOOTSTRAP_SEED = 109
_BLOCK_ROWS = 50_000
_TASK_ROWS = 1_000_000
_CELLS_PER_CHUNK = 2**13
_BLOCKS_PER_BATCH = 5
_JOINT_CELLS = 2**12
# With fewer users per leaf and bin combination, marginalising the joint histogram costs more than bundling saves.
_USERS_PER_JOINT_CELL = 6
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(16)])
# Maps 16 random bits to the number of times a user appears in a bootstrap sample.
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


@dataclass(frozen=True)
class _FeatureBundle:
    """Features aggregated together with one addition per row, using ``codes`` that identify their bin combinations.

    Feature ``i`` occupies ``spans[i]`` histogram cells, starting at ``first_cells[i]``.
    """

    codes: np.ndarray
    first_cells: np.ndarray
    spans: np.ndarray

    def add(
        self,
        histograms: np.ndarray,
        rows: np.ndarray,
        leaf_indices: np.ndarray,
        stats: np.ndarray,
    ) -> np.ndarray:
        """Add the ``stats`` of the given rows to their leaves' histograms and return the total added per leaf."""
        num_combinations = self.spans.prod()
        joint = np.zeros(len(histograms) * num_combinations, complex)
        flat_indices = leaf_indices * num_combinations
        flat_indices += self.codes.take(rows)
        np.add.at(joint, flat_indices, stats)
        for start, span in zip(self.first_cells, self.spans, strict=True):
            joint = joint.reshape(len(histograms), span, -1)
            histograms[:, start : start + span] += joint.sum(axis=2)
            joint = joint.sum(axis=1)
        return joint.ravel()


@dataclass(frozen=True)
class Bins:
    """The histogram layout: ``size`` cells per numeric feature, with edges at ``borders``, then one per indicator.

    Each cell also identifies a split condition: the numeric value is in that bin or a lower one, or the indicator is 0.
    """

    borders: Sequence[np.ndarray]
    size: int
    indicators: int

    @classmethod
    def learn(cls, examples: DataFrame, num_rows: int, num_bins: int) -> "Bins":
        """Fit bins of roughly equal total ``weight`` to ``num_rows`` examples encoded by ``stored_vectors``."""
        ml_attr = examples.schema[FEATURES].metadata["ml_attr"]
        num_numeric = len(ml_attr["attrs"].get("numeric", ()))
        sample_df = examples.where(
            seeded_uniform(_BIN_EDGE_SEED) <= _BIN_EDGE_SAMPLE_ROWS / num_rows
        )
        scaled = F.slice(F.unwrap_udt(FEATURES)["values"], 1, num_numeric).alias(
            "scaled"
        )
        sample = (
            sample_df.select("user_id", "weight", scaled).toArrow().sort_by("user_id")
        )
        values = (
            sample["scaled"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(sample), num_numeric)
        )
        edges = [
            _compute_bin_edges(column, sample["weight"].to_numpy(), num_bins)
            for column in values.T
        ]
        return cls(edges, num_bins, ml_attr["num_attrs"] - num_numeric)

    @property
    def numeric_cells(self) -> int:
        """The number of numeric feature cells, which precede the indicator cells."""
        return len(self.borders) * self.size

    @property
    def features(self) -> np.ndarray:
        """The feature index of each cell."""
        num_numeric = len(self.borders)
        return np.append(
            np.repeat(np.arange(num_numeric), self.size),
            num_numeric + np.arange(self.indicators),
        )

    def threshold(self, cell: int) -> float:
        """Return the largest feature value that satisfies the cell's split condition."""
        return (
            float(self.borders[cell // self.size][cell % self.size])
            if cell < self.numeric_cells
            else 0.5
        )

    def agreeing(self, histogram: np.ndarray) -> np.ndarray:
        """Return the stats of a node's rows that satisfy each split. The histogram's last value is the node total."""
        cumulative = (
            histogram[: self.numeric_cells].reshape(-1, self.size).cumsum(axis=1)
        )
        return np.append(cumulative, histogram[-1] - histogram[self.numeric_cells : -1])

    def blocks(
        self, examples: DataFrame, num_rows: int, num_trees: int, *, bootstrap: bool
    ) -> DataFrame:
        """Pack users into blocks of bin codes, labels and per-tree sample counts. Counts depend only on the user id."""
        features, read_vectors = features_for_python(examples)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, _BLOCK_ROWS):
                keys = batch["key"].to_numpy()
                codes = self._codes(read_vectors(batch[FEATURES]))
                counts = (
                    _bootstrap_counts(keys, num_trees)
                    if bootstrap
                    else np.ones((num_trees, len(keys)), np.uint8)
                )
                arrays = {
                    "codes": codes,
                    "labels": batch["label"].to_numpy(),
                    "draws": counts,
                }
                yield pa.record_batch(
                    {name: [array.tobytes()] for name, array in arrays.items()}
                )

        ship_package(examples.sparkSession)
        key = shuffle_key(_BOOTSTRAP_SEED).alias("key")
        cores = examples.sparkSession.sparkContext.defaultParallelism
        input_df = examples.select(key, "label", features)
        num_partitions = cores * math.ceil(num_rows / _TASK_ROWS / cores)
        return input_df.mapInArrow(
            pack_blocks, "codes binary, labels binary, draws binary"
        ).repartition(num_partitions)

    def tally(
        self, blocks: DataFrame, splits: Sequence[int], trees: Mapping[int, VotingTree]
    ) -> np.ndarray:
        """Build one histogram per selected leaf. A leaf's vote is its output row index, or negative to skip it."""
        height = 1 + max(tree.votes.max() for tree in trees.values())
        width = self.numeric_cells + self.indicators + 2

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(height * width, complex)
            for block in _merge_blocks(_unpack_blocks(batches, self._code_type)):
                self._add_block(sums.reshape(height, width), block, splits, trees)
            for start in range(0, len(sums), _CELLS_PER_CHUNK):
                yield pa.record_batch(
                    {
                        "start": [start],
                        "sums": [sums[start : start + _CELLS_PER_CHUNK].tobytes()],
                    }
                )

        def sum_chunks(chunks: pa.Table) -> pa.Table:
            sums = sum(
                np.frombuffer(chunk.as_py(), complex) for chunk in chunks["sums"]
            )
            return pa.table({"start": chunks["start"][:1], "sums": [sums.tobytes()]})

        schema = "start bigint, sums binary"
        chunks = (
            blocks.mapInArrow(aggregate_partition, schema)
            .groupBy("start")
            .applyInArrow(sum_chunks, schema)
            .toArrow()
        )
        sums = np.frombuffer(
            b"".join(chunks.sort_by("start")["sums"].to_pylist()), complex
        )
        # Drop the cell before the total, which accumulated the padding from ``_codes``.
        return np.delete(sums.reshape(height, width), -2, axis=1)

    def _add_block(
        self,
        sums: np.ndarray,
        block: Sequence[np.ndarray],
        splits: Sequence[int],
        trees: Mapping[int, VotingTree],
    ) -> None:
        codes, labels, counts = block
        split_masks = np.empty((len(splits), (len(labels) + 7) // 8), np.uint8)
        for index, cell in enumerate(splits):
            split_masks[index] = np.packbits(self._answers(codes, cell))
        users_per_leaf = len(labels) * len(trees) // len(sums)
        unit_stats = 1 + 1j * labels
        bundles = self._joints(
            codes, min(users_per_leaf // _USERS_PER_JOINT_CELL, _JOINT_CELLS)
        )
        for index, tree in trees.items():
            is_selected = tree.votes >= 0
            one_based_ids = (is_selected * is_selected.cumsum()).astype(
                np.min_scalar_type(len(is_selected))
            )
            leaves = replace(tree, votes=one_based_ids).votes_for(
                split_masks, len(labels)
            )
            rows = np.flatnonzero((leaves > 0) & (counts[index] > 0))
            leaf_indices = leaves.take(rows).astype(np.intp) - 1
            stats = unit_stats.take(rows) * counts[index].take(rows)
            tree_sums = np.zeros((is_selected.sum(), sums.shape[1]), complex)
            for bundle in bundles:
                tree_sums[:, -1] = bundle.add(tree_sums, rows, leaf_indices, stats)
            sums[tree.votes[is_selected]] += tree_sums

    def _joints(self, codes: np.ndarray, max_cells: int) -> list[_FeatureBundle]:
        """Greedily bundle the rows of ``codes``. A multi-row bundle has at most ``max_cells`` bin combinations."""
        min_codes = codes.min(axis=1)
        groups = []
        bundles = []
        spans = (codes.max(axis=1) - min_codes).astype(np.intp) + 1
        first_cells = (
            np.minimum(np.arange(len(codes)) * self.size, self.numeric_cells)
            + min_codes
        )
        for index in np.argsort(-spans):
            if candidates := [
                group
                for group in groups
                if spans[group].prod() * spans[index] <= max_cells
            ]:
                candidates[0].append(index)
            else:
                groups.append([index])
        for group in groups:
            joint_codes = np.zeros(
                codes.shape[1], np.min_scalar_type(spans[group].prod())
            )
            for index in group:
                joint_codes *= int(spans[index])
                joint_codes += codes[index] - min_codes[index]
            bundles.append(
                _FeatureBundle(joint_codes, first_cells[group], spans[group])
            )
        return bundles

    @property
    def _code_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.size, self.indicators))

    def _codes(self, vectors: pa.StructArray) -> np.ndarray:
        """Return a row of bins per numeric feature, then rows of active indicators padded with ``self.indicators``."""
        num_numeric = len(self.borders)
        lengths = vectors.field("indices").value_lengths().to_numpy()
        indices, values = (
            vectors.field(name).flatten().to_numpy() for name in ("indices", "values")
        )
        starts = np.cumsum(lengths) - lengths
        codes = np.empty((lengths.max(), len(vectors)), self._code_type)
        for position, edges in enumerate(self.borders):
            codes[position] = (values.take(starts + position) > edges[:, None]).sum(
                axis=0, dtype=self._code_type
            )
        for position in range(num_numeric, len(codes)):
            indicator_indices = (
                indices.take(starts + position, mode="clip") - num_numeric
            )
            codes[position] = np.where(
                position < lengths, indicator_indices, self.indicators
            )
        return codes

    def _answers(self, codes: np.ndarray, cell: int) -> np.ndarray:
        if cell < self.numeric_cells:
            return codes[cell // self.size] <= cell % self.size
        return (codes[len(self.borders) :] != cell - self.numeric_cells).all(axis=0)


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return up to ``num_bins - 1`` midpoints of adjacent distinct values: all, or those nearest the quantiles."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    cum_weights = np.cumsum(np.bincount(inverse, weights))
    edges = []
    for midpoint, mid_weight in zip(
        midpoints, (cum_weights[:-1] + cum_weights[1:]) / 2, strict=True
    ):
        if mid_weight > (len(edges) + 1) * cum_weights[-1] / num_bins:
            edges.append(midpoint)
    return np.array(edges)


def _bootstrap_counts(keys: np.ndarray, num_trees: int) -> np.ndarray:
    """Return Poisson bootstrap counts for each tree and user, seeded by the user's random key."""
    counts = np.empty((num_trees, len(keys)), np.uint8)
    state = keys.view(np.uint64)
    for tree_index in range(num_trees):
        state = (state ^ (state >> 29)) * np.uint64(0xBF58476D1CE4E5B9) + 1
        counts[tree_index] = _POISSON_LOOKUP.take((state >> 48).view(np.int64))
    return counts


def _merge_blocks(
    blocks: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small batches of consecutive blocks that have the same number of code rows."""
    for _, group in groupby(blocks, key=lambda block: len(block[0])):
        for batch in batched(group, _BLOCKS_PER_BATCH):
            yield [
                np.concatenate(arrays, axis=-1) for arrays in zip(*batch, strict=True)
            ]


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], code_type: np.dtype
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for codes, labels, counts in zip(*batch.columns, strict=True):
            label_array = np.frombuffer(labels.as_py())
            arrays = np.frombuffer(codes.as_py(), code_type), np.frombuffer(
                counts.as_buffer(), np.uint8
            )
            yield arrays[0].reshape(-1, len(label_array)), label_array, arrays[
                1
            ].reshape(-1, len(label_array))
