"""Sample documents to match target token proportions by source, language and topic simultaneously.

Iterative proportional fitting (Deming and Stephan, 1940) scales the sampling rate of each cell, a combination of
categories, to match each marginal in turn until the rates converge. It is implemented entirely with the DataFrame API.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwatch.operators.joins import lookup
from keepwatch.runtime import (
    materialize,
    max_group_rows,
    measure_size,
    materialize_with_stats,
)

log = logging.getLogger(__name__)

# Lowercase keywords for each coarse topic. The first topic with a matching keyword takes precedence.
TOPIC_KEYWORDS = {
    "legal": ("licens", "copyright", "rights reserved"),
    "technical": (" = ", "://", "();"),
    "contact": ("@", "tel:"),
}
_ITERATIONS_PER_CHECK = 4
_DEVIATION_THRESHOLD = 0.01
# Without a cap, the scale factor of a category with too few tokens to meet its target would grow unbounded.
_MAX_SCALE_FACTOR = 1e30


@dataclass(frozen=True)
class TemperatureTarget:
    """Weights each category by its token count raised to ``exponent``: 1 preserves the mix, 0 makes it uniform."""

    exponent: float


Target = Mapping[str | None, float] | TemperatureTarget


def word_count(text: str = "text") -> Column:
    """Count whitespace-separated words as a cheap approximation of the token count."""
    return F.regexp_count(text, F.lit(r"\S+"))


def keyword_topic(
    text: str = "text", keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Assign a coarse topic to unlabeled text: the first topic with a matching keyword, otherwise ``general``."""

    def match_topic(lowered: Column) -> Column:
        matches = [
            F.when(reduce(or_, map(lowered.contains, terms)), topic)
            for topic, terms in keywords.items()
        ]
        return F.coalesce(*matches, F.lit("general"))

    return F.transform(F.array(F.lower(text)), match_topic)[0]


@dataclass(frozen=True)
class Marginal:
    """A column or expression that categorizes documents, and the target distribution over those categories.

    Explicit weights need not sum to 1. They are normalized over the categories that have tokens, and a category
    without a weight is excluded from the sample. Null is treated as a regular category, with the key None.
    """

    category: str | Column
    target: Target

    def weight(self, category: Column, tokens: Column) -> Column:
        """Return the unnormalized target weight of a category with the given token count."""
        if isinstance(self.target, TemperatureTarget):
            return F.pow(tokens, self.target.exponent)
        if min(self.target.values(), default=0) < 0:
            raise ValueError("A target weight cannot be negative.")
        cases = [
            F.when(category.eqNullSafe(name), float(weight))
            for name, weight in self.target.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))


@dataclass(frozen=True)
class Mixer:
    """Samples about ``fraction`` of all tokens while matching the target ``marginals``.

    Sampling is without replacement. A category with fewer tokens than its target is included in full, and a warning
    reports the deviation from the targets. Fitting stops when no probability changes by more than ``tolerance``, or
    with a warning after ``max_sweeps`` iterations.
    """

    marginals: Sequence[Marginal]
    fraction: float = 0.5
    tolerance: float = 1e-4
    max_sweeps: int = 100
    seed: int = 0

    def draw(self, docs: DataFrame, tokens: str | Column) -> DataFrame:
        """Add each document's calibrated ``probability`` and a ``sampled`` flag based on a hash of its ``doc_id``.

        Null and negative token counts are treated as 0, and a cell without tokens has probability 0. All rows are kept,
        rows with the same id get the same random value, and existing columns with these two names are replaced.
        """
        prefix = "_" * max(map(len, docs.columns))
        keys = [f"{prefix}category{i}" for i in range(len(self.marginals))]
        categories = [
            F.col(col) if isinstance(col := marginal.category, str) else col
            for marginal in self.marginals
        ]
        keyed = docs.withColumns(
            {
                key: category.cast("string")
                for key, category in zip(keys, categories, strict=True)
            }
        )
        cells = keyed.groupBy(*keys).agg(
            F.sum(F.greatest(tokens, F.lit(0))).cast("double").alias("tokens")
        )
        rates = self._raked(materialize_with_stats(cells.where("tokens > 0")), keys)

        with_rates = lookup(
            keyed.drop("probability", "sampled"), rates, keys, null_safe=True
        ).drop(*keys)
        uniform_hash = F.shiftrightunsigned(
            F.xxhash64("doc_id", F.lit(self.seed)), 11
        ) / float(2**53)
        probability = F.coalesce("probability", F.lit(0.0))
        return with_rates.withColumns(
            {"probability": probability, "sampled": uniform_hash < probability}
        )

    def _raked(self, cells: DataFrame, keys: list[str]) -> DataFrame:
        """Fit each cell's ``probability``: the product of its categories' scale factors, capped at 1."""
        totals = _Totals(
            in_one_task=measure_size(cells).rows <= max_group_rows(cells.sparkSession)
        )
        probability = F.least("factor", F.lit(1.0))
        expected_tokens = F.col("tokens") * probability
        state = self._with_targets(cells, keys, totals).withColumn(
            "factor", F.lit(float(self.fraction))
        )
        for _ in range(0, self.max_sweeps, _ITERATIONS_PER_CHECK):
            for _ in range(_ITERATIONS_PER_CHECK):
                state = state.withColumn("earlier", probability)
                for key in keys:
                    scaled = F.expr(
                        f"least(factor * zeroifnull(try_divide({key}_target, total)), {_MAX_SCALE_FACTOR})"
                    )
                    state = totals.add(state, expected_tokens, key).withColumn(
                        "factor", scaled
                    )
            state = materialize(state)
            if state.where(
                F.abs(probability - F.col("earlier")) > self.tolerance
            ).isEmpty():
                break
        else:
            log.warning(
                "The sampling rates were still moving after %d sweeps.", self.max_sweeps
            )
        self._warn_of_misses(state, expected_tokens, keys)
        return materialize_with_stats(
            state.select(*keys, probability.alias("probability"))
        )

    def _warn_of_misses(
        self, cells: DataFrame, expected_tokens: Column, keys: list[str]
    ) -> None:
        stack_args = ", ".join(
            f"{i}, {key}, {key}_target" for i, key in enumerate(keys)
        )
        stacked = F.expr(
            f"stack({len(keys)}, {stack_args}) AS (marginal, category, target)"
        )
        by_category = cells.select(expected_tokens.alias("tokens"), stacked).groupBy(
            "marginal", "category"
        )
        deviations = by_category.agg(
            F.expr("abs(try_divide(sum(tokens), max(target)) - 1) AS miss")
        )
        if (
            max_deviation := deviations.select(F.max("miss")).first()[0] or 0
        ) > _DEVIATION_THRESHOLD:
            log.warning(
                "The documents cannot meet all target shares: one is missed by %.0f%%.",
                100 * max_deviation,
            )

    def _with_targets(
        self, cells: DataFrame, keys: list[str], totals: "_Totals"
    ) -> DataFrame:
        """Add one column per marginal with the target token count for the cell's category."""
        weight_aggs = []
        for key, marginal in zip(keys, self.marginals, strict=True):
            weight = marginal.weight(F.col(key), F.col("total"))
            weight_cols = {
                f"{key}_weight": weight,
                f"{key}_part": weight * F.col("tokens") / F.col("total"),
            }
            cells = totals.add(cells, F.col("tokens"), key).withColumns(weight_cols)
            weight_aggs.append(F.sum(f"{key}_part"))
        total_tokens, *weight_sums = cells.select(F.sum("tokens"), *weight_aggs).first()
        scales = [
            self.fraction * total_tokens / weight if weight else 0.0
            for weight in weight_sums
        ]
        targets = {
            f"{key}_target": F.col(f"{key}_weight") * scale
            for key, scale in zip(keys, scales, strict=True)
        }
        return cells.withColumns(targets).select(*keys, "tokens", *targets)


@dataclass(frozen=True)
class _Totals:
    """Computes per-category sums: a shuffle-free window for small inputs, else a distributed aggregation and join."""

    in_one_task: bool

    def add(self, cells: DataFrame, value: Column, key: str) -> DataFrame:
        """Set ``total`` to the sum of ``value`` over the cells with the same ``key``."""
        if self.in_one_task:
            return cells.coalesce(1).withColumn(
                "total", F.sum(value).over(Window.partitionBy(key))
            )
        materialized = materialize_with_stats(cells.drop("total"))
        sums = materialize_with_stats(
            materialized.groupBy(key).agg(F.sum(value).alias("total"))
        )
        return lookup(materialized, sums, key, null_safe=True)
