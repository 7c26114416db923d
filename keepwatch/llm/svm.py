"""Linear hinge-loss SVMs for text, trained by dual coordinate descent over parallel shards.

In each round, every shard starts from the same weights and optimizes its local dual variables by coordinate descent
(Hsieh et al., 2008). Each shard assumes that all others make the same update, so the updates can safely be summed
(CoCoA+, Ma et al., 2015). Tasks are stateless, so a failed task can simply be retried.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.llm.arrays import Ragged, lengths_to_offsets
from keepwatch.llm.frames import (
    Columns,
    chunk_slices,
    decode_texts,
    map_batches,
    text_bytes,
)
from keepwatch.llm.text import Texts
from keepwatch.runtime import cached, measure_size

_SHARD_UPDATE_SCHEMA = "shard int, machine int, dual_step array<double>, slots array<int>, weight_step array<float>, hinge double"


class SparseExamples(NamedTuple):
    """Sparse feature vectors: each example's distinct hash slots, feature values and source text index."""

    slots: Ragged
    values: np.ndarray
    sources: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute the margin of each example. The last entry of ``weights`` is the intercept."""
        return (
            self.slots.holding(weights.take(self.slots.values) * self.values).sums()
            + weights[-1]
        )


@dataclass(frozen=True)
class Solver:
    """SVM solver that stops at a relative duality gap of ``tolerance``, or after at most ``rounds`` rounds."""

    cost: float = 1.0
    rounds: int = 5
    local_epochs: int = 2
    tolerance: float = 0.01
    shard_bytes: int = 1 << 20

    def fit(
        self,
        sample_df: DataFrame,
        featurize: Callable[[Texts], SparseExamples],
        signs: np.ndarray,
        num_slots: int,
    ):
        """Train the SVMs and return one row per model: ``num_slots`` weights followed by the intercept.

        ``sample_df`` contains ``text``, its hash ``key`` and ``label``, a column index into ``signs``. Each row of
        ``signs`` defines one binary model: 1 for positive labels, -1 for negative labels and 0 for excluded labels.
        """
        weights = np.zeros((len(signs), num_slots + 1), np.float32)
        duals: dict[tuple[int, int], np.ndarray] = {}
        unconverged = list(range(len(signs)))
        num_shards = measure_size(sample_df).bytes // self.shard_bytes + 1
        with cached(_build_shards(sample_df, num_shards)) as shards_df:
            for _ in range(self.rounds):
                if not unconverged:
                    break
                models = {
                    model_id: (signs[model_id], weights[model_id])
                    for model_id in unconverged
                }
                compute_updates = partial(
                    self._propose, featurize, models, duals, num_shards
                )
                updates = (
                    map_batches(shards_df, compute_updates, _SHARD_UPDATE_SCHEMA)
                    .toArrow()
                    .sort_by("shard")
                )
                unconverged = [
                    model_id
                    for model_id in unconverged
                    if self._advance(model_id, updates, weights[model_id], duals)
                ]
        return weights

    def _propose(
        self, featurize, models: dict, duals: dict, num_shards: int, batches
    ) -> Iterator[Columns]:
        for batch in batches:
            for shard, labels, texts in zip(
                batch["shard"].to_pylist(), batch["labels"], batch["texts"], strict=True
            ):
                examples = _featurize_in_chunks(featurize, texts.values)
                example_labels = labels.values.to_numpy()[examples.sources]
                for model_id, (signs, weights) in models.items():
                    targets = signs[example_labels]
                    old_duals = duals.get((shard, model_id), np.zeros(len(targets)))
                    hinge_loss = np.maximum(0, 1 - targets * examples.margins(weights))[
                        targets != 0
                    ].sum()
                    new_duals, new_weights = self._descend(
                        examples, targets, old_duals.copy(), weights.copy(), num_shards
                    )
                    changed_slots = np.flatnonzero(new_weights != weights).astype(
                        np.int32
                    )
                    weight_step = (
                        new_weights[changed_slots] - weights[changed_slots]
                    ) / num_shards
                    yield [shard], [model_id], [new_duals - old_duals], [
                        changed_slots
                    ], [weight_step], [hinge_loss]

    def _descend(
        self,
        examples: SparseExamples,
        targets: np.ndarray,
        duals: np.ndarray,
        weights: np.ndarray,
        num_shards: int,
    ):
        """Run dual coordinate descent on one shard, scaling weight updates as if every shard made the same update."""
        slots = examples.slots.rows()
        values = examples.slots.holding(examples.values).rows()
        curvatures = num_shards * (
            examples.slots.holding(examples.values**2).sums() + 1
        )
        rng = np.random.default_rng(np.count_nonzero(duals))
        for _ in range(self.local_epochs):
            for row in rng.permutation(np.flatnonzero(targets)).tolist():
                target = float(targets[row])
                dual = float(duals[row])
                margin = float(weights.take(slots[row]) @ values[row] + weights[-1])
                duals[row] = new_dual = min(
                    max(dual + (1 - target * margin) / float(curvatures[row]), 0.0),
                    self.cost,
                )
                if new_dual != dual:
                    weights[slots[row]] += (
                        num_shards * target * (new_dual - dual) * values[row]
                    )
                    weights[-1] += num_shards * target * (new_dual - dual)
        return duals, weights

    def _advance(
        self, model_id: int, updates: pa.Table, weights: np.ndarray, duals: dict
    ) -> bool:
        """Apply shard updates to a model's weights and duals in place. If converged, skip them and return False."""
        model_updates = updates.filter(pc.field("machine") == model_id)
        keys = [(shard, model_id) for shard in model_updates["shard"].to_pylist()]
        l2_penalty = float(np.square(weights).sum()) / 2
        primal = l2_penalty + self.cost * model_updates["hinge"].to_numpy().sum()
        dual = sum(duals[key].sum() for key in keys if key in duals) - l2_penalty
        if primal - dual <= self.tolerance * primal:
            return False
        slots, values = (
            pc.list_flatten(model_updates[name]).to_numpy()
            for name in ("slots", "weight_step")
        )
        weights += np.bincount(slots, values, len(weights))
        for key, dual_step in zip(
            keys, model_updates["dual_step"].to_numpy(), strict=True
        ):
            duals[key] = duals.get(key, 0.0) + dual_step
        return True


def _featurize_in_chunks(
    featurize: Callable[[Texts], SparseExamples], texts: pa.Array
) -> SparseExamples:
    """Featurize a shard's texts in chunks, since extracting features takes far more memory than storing them."""
    chunks = {
        chunk.start: featurize(decode_texts(texts[chunk]))
        for chunk in chunk_slices(texts)
    }
    columns = [
        (chunk.slots.values, chunk.slots.lengths, chunk.values, start + chunk.sources)
        for start, chunk in chunks.items()
    ]
    slots, lengths, values, text_indices = map(
        np.concatenate, zip(*columns, strict=True)
    )
    return SparseExamples(
        Ragged(slots, lengths_to_offsets(lengths)), values, text_indices
    )


def _build_shards(sample_df: DataFrame, num_shards: int) -> DataFrame:
    """Group the sample into one row per shard, with labels and texts in a deterministic order."""
    example = F.struct(
        "key", F.col("label").cast("int").alias("label"), text_bytes().alias("text")
    )
    return (
        sample_df.withColumn("shard", F.pmod("key", F.lit(num_shards)).cast("int"))
        .repartitionById(
            min(num_shards, sample_df.sparkSession.sparkContext.defaultParallelism),
            "shard",
        )
        .groupBy("shard")
        .agg(F.sort_array(F.collect_list(example)).alias("examples"))
        .selectExpr("shard", "examples.label AS labels", "examples.text AS texts")
    )
