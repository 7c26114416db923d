"""Feature encoding: numeric columns are imputed and standardised, and categorical columns are one-hot encoded."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, fields
from functools import cached_property, partial
from itertools import accumulate, batched

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from keepwatch.errors import TrainingDataError
from keepwatch.functions.numbers import array_literal
from keepwatch.ml.packed import (
    PACKED_FEATURES,
    VectorReader,
    pack_features,
    encode_numeric,
    encode_categorical,
    unpack_features,
    make_unpacker,
)
from keepwatch.operators import distributions
from keepwatch.operators.joins import lookup
from keepwatch.operators.preparation import (
    ScalerStats,
    count_and_scales,
    compute_medians,
)
from keepwatch.operators.running import with_row_number
from keepwatch.operators.screening import require_columns
from keepwatch.runtime import (
    run_concurrently,
    coalesce_if_small,
    materialize,
    create_scratch_dir,
    measure_size,
    materialize_with_stats,
)

FEATURES = "features"

# Columns with up to this many short values use an array literal lookup, which is far cheaper per row than a join.
_LISTED_LEVELS = 256
_MAX_INLINE_BYTES = 128
# A levels table up to this size is sent in full to the feature-packing tasks, however long a single value is.
_SENT_BYTES = 2**20
# Spark's codegen handles up to 100 aggregation buffer fields, and each column's scaler statistics need seven.
_SCALES_PER_SCAN = 12


def feature_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Return the numeric, string and boolean columns of ``df`` that are not in ``exclude``."""
    supported = (NumericType, StringType, BooleanType)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, supported) and field.name not in exclude
    ]


@dataclass(frozen=True)
class FeatureSpace:
    """Preprocessing state fitted on a training set of ``rows`` rows.

    ``levels`` is a DataFrame, so cardinality is unbounded. Each ``_term`` holds a categorical column's index and one
    of its values, and ``_place`` is that value's frequency rank. Nulls are imputed with the most frequent value,
    rank 0. Missing numeric values are imputed with the median, or with the mean if no medians were computed.
    """

    rows: int
    scales: dict[str, ScalerStats]
    level_counts: dict[str, int]
    medians: dict[str, float | None]
    levels: DataFrame | None = field(compare=False)

    @classmethod
    def learn(
        cls, train_df: DataFrame, columns: Sequence[str], *, with_medians: bool = False
    ) -> "FeatureSpace":
        """Fit on training rows. Exact medians require a shuffle, so request them only if values can be missing."""
        numeric_cols = [
            name
            for name in columns
            if isinstance(train_df.schema[name].dataType, NumericType)
        ]
        categorical_cols = [name for name in columns if name not in numeric_cols]
        jobs = [
            lambda: _fit_scales(train_df, numeric_cols),
            lambda: (
                _fit_category_levels(train_df, categorical_cols)
                if categorical_cols
                else ({}, None)
            ),
            lambda: (
                compute_medians(train_df, numeric_cols)
                if with_medians and numeric_cols
                else {}
            ),
        ]
        (num_rows, scales), (level_counts, levels), medians = run_concurrently(
            train_df.sparkSession, jobs
        )
        if num_rows == 0:
            raise TrainingDataError("There are no rows to learn from.")
        return cls(num_rows, scales, level_counts, medians, levels)

    @classmethod
    def from_document(
        cls, document: dict, levels: DataFrame | None = None
    ) -> "FeatureSpace":
        """Restore a feature space from the output of ``as_document``."""
        scales = {
            name: ScalerStats(*scale) for name, scale in document["scales"].items()
        }
        return cls(**document | {"scales": scales, "levels": levels})

    def as_document(self) -> dict:
        """Return every field except ``levels`` as a JSON-serialisable dict."""
        return {
            attr.name: getattr(self, attr.name)
            for attr in fields(self)
            if attr.name != "levels"
        }

    @property
    def columns(self) -> list[str]:
        """The input columns: numeric first, then categorical."""
        return [*self.scales, *self.level_counts]

    @property
    def width(self) -> int:
        """The number of features: one per numeric column and one per category level."""
        return len(self.scales) + sum(self.level_counts.values())

    def scaled(self) -> Column:
        """Return an array of the imputed and standardised numeric columns."""
        column_stats = [
            {"median": self.medians.get(name), **scale._asdict()}
            for name, scale in self.scales.items()
        ]

        def standardise(value: Column, stats: Column) -> Column:
            imputed = F.when(F.abs(value) < math.inf, value).otherwise(stats["median"])
            return F.coalesce((imputed - stats["mean"]) / stats["spread"], F.lit(0.0))

        stats_array = array_literal(
            column_stats, "array<struct<median: double, mean: double, spread: double>>"
        )
        return F.zip_with(_array_of(self.scales, "double"), stats_array, standardise)

    def with_coordinates(self, df: DataFrame) -> DataFrame:
        """Add the arrays ``scaled`` and ``slots``. A slot is a categorical value's feature index, or -1 if unseen."""
        slots_sql = ", ".join(self._slots())
        array_cols = self.scaled().alias("scaled"), F.expr(
            f"CAST(array({slots_sql}) AS ARRAY<INT>) AS slots"
        )
        return self._with_places(df).select(*df.columns, *array_cols)

    def with_vectors(self, df: DataFrame, *, keep_packed: bool = False) -> DataFrame:
        """Add the sparse Spark ML ``features`` vector. Rows are never dropped, even with missing or unseen values.

        ``keep_packed`` also adds ``PACKED_FEATURES``. Reading only that column avoids the cost of building the vector.
        """
        encoded_df = self._with_unpacked(self._packed(df, df.columns))
        return encoded_df if keep_packed else encoded_df.drop(PACKED_FEATURES)

    def stored_vectors(self, df: DataFrame, *keep: str) -> DataFrame:
        """Materialise the ``keep`` columns and the ``features`` of ``with_vectors`` using ``create_scratch_dir``.

        Parquet stores a vector as a plain struct. Writing it directly avoids building a vector per categorical column.
        """
        num_numeric = len(self.scales)
        spark = df.sparkSession
        numeric_indices = (
            f"CAST(array({', '.join(map(str, range(num_numeric)))}) AS ARRAY<INT>)"
        )
        indices = f"concat({numeric_indices}, array_remove(slots, -1))"
        values = f"concat(scaled, array_repeat(1D, size(indices) - {num_numeric}))"
        vector_sql = f"struct(0Y AS type, {self.width} AS size, indices, {values} AS values) AS {FEATURES}"
        encoded_df = (
            self.with_coordinates(df)
            .withColumn("indices", F.expr(indices))
            .select(*keep, F.expr(vector_sql))
        )
        schema = StructType(
            [
                *encoded_df.schema[:-1],
                StructField(FEATURES, VectorUDT(), True, self._attributes()),
            ]
        )
        return spark.read.schema(schema).parquet(
            create_scratch_dir(spark, encoded_df.write.parquet)
        )

    def packed_vectors(self, df: DataFrame, *keep: str) -> DataFrame:
        """Like ``stored_vectors``, for large inputs: store only ``PACKED_FEATURES`` and unpack ``features`` on read."""
        return self._with_unpacked(materialize(self._packed(df, keep)))

    def _packed(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        scaled = [
            encode_numeric(F.col(f"`{col}`"), self.medians.get(col), *stats)
            for col, stats in self.scales.items()
        ]
        if self._sent_levels is None:
            df = self._with_places(df)
            slots = [(F.expr(slot), np.asarray) for slot in self._slots()]
        else:
            require_columns(df, self.columns, "The model's input")
            offsets = accumulate(self.level_counts.values(), initial=len(self.scales))
            slots = [
                encode_categorical(F.col(f"`{col}`"), levels, next(offsets))
                for col, levels in self._sent_levels.items()
            ]
        return df.select(*keep, pack_features(scaled, slots, self.width))

    @cached_property
    def _sent_levels(self) -> dict[str, list[bytes]] | None:
        """Each categorical column's levels in rank order, or None if their total size is too large to send to tasks."""
        if not self.level_counts:
            return {}
        if measure_size(self.levels).bytes > _SENT_BYTES:
            return None
        values = [[] for _ in self.level_counts]
        for _, term in sorted(
            self.levels.selectExpr("_place", "binary(_term)").collect()
        ):
            column_index, has_value, value = bytes(term).partition(b"=")
            if has_value:
                values[int(column_index)].append(value)
        return dict(zip(self.level_counts, values, strict=True))

    def _with_unpacked(self, users: DataFrame) -> DataFrame:
        return users.select(
            "*", unpack_features(users).alias(FEATURES, metadata=self._attributes())
        )

    def _attributes(self) -> dict:
        """Build the Spark ML attribute metadata that marks each feature as numeric or binary."""
        kinds = {
            "numeric": range(len(self.scales)),
            "binary": range(len(self.scales), self.width),
        }
        attributes = {
            kind: [{"idx": index} for index in indices]
            for kind, indices in kinds.items()
            if indices
        }
        return {"ml_attr": {"attrs": attributes, "num_attrs": self.width}}

    def _slots(self) -> list[str]:
        offsets = accumulate(self.level_counts.values(), initial=len(self.scales))
        return [
            f"coalesce({next(offsets)} + _place_{index}, -1)"
            for index in range(len(self.level_counts))
        ]

    def _with_places(self, df: DataFrame) -> DataFrame:
        """Add ``_place_<n>``, the level index of the n-th categorical column, which is null for unseen values."""
        require_columns(df, self.columns, "The model's input")
        indexed_df, inline_exprs = df, []
        for index, name in enumerate(self.level_counts):
            if levels_sql := self._level_lists.get(index):
                rank_sql = f"nullif(int(coalesce(array_position({levels_sql}, string(`{name}`)), 1)), 0) - 1"
                inline_exprs.append(f"{rank_sql} AS _place_{index}")
                continue
            join_key = F.expr(f"concat_ws('=', '{index}', string(`{name}`)) AS _term")
            joined_df = lookup(
                indexed_df.select("*", join_key),
                self.levels,
                "_term",
                skew_from=df.select(join_key),
            )
            indexed_df = joined_df.drop("_term").withColumnRenamed(
                "_place", f"_place_{index}"
            )
        return indexed_df.selectExpr("*", *inline_exprs)

    @cached_property
    def _level_lists(self) -> dict[int, str]:
        """SQL arrays of levels in rank order, keyed by column index, for low-cardinality columns with short values."""
        counts = {
            i: count
            for i, count in enumerate(self.level_counts.values())
            if 0 < count <= _LISTED_LEVELS
        }
        parts_df = self.levels.selectExpr(
            "split(_term, '=', 2) AS parts", "_term", "_place"
        ).where("size(parts) = 2")
        value_sql = "substring(binary(_term), length(parts[0]) + 2) AS value"
        can_inline = F.col("number").isin(list(counts)) & (
            F.length("value") <= _MAX_INLINE_BYTES
        )
        rows = sorted(
            parts_df.selectExpr("int(parts[0]) AS number", "_place", value_sql)
            .where(can_inline)
            .collect()
        )
        literals = {
            i: [f"string(X'{row.value.hex()}')" for row in rows if row.number == i]
            for i in counts
        }
        return {
            i: f"array({', '.join(values)})"
            for i, values in literals.items()
            if len(values) == counts[i]
        }


def features_for_python(examples: DataFrame) -> tuple[Column, VectorReader]:
    """Return ``features`` in the format that is cheapest to transfer to Python, and a function to decode it there."""
    if PACKED_FEATURES in examples.columns:
        return F.col(PACKED_FEATURES).alias(FEATURES), make_unpacker(examples)
    return F.unwrap_udt(FEATURES).alias(FEATURES), lambda vectors: vectors


def _array_of(columns: Iterable[str], kind: str) -> Column:
    # One function over an array, unlike an expression per column, keeps Spark's generated code small enough to JIT.
    return F.expr(
        f"CAST(array({', '.join(f'{kind}(`{name}`)' for name in columns)}) AS ARRAY<{kind}>)"
    )


def _fit_scales(
    train_df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, ScalerStats]]:
    """Run ``count_and_scales`` on batches of columns, which is far cheaper than a single scan without codegen."""
    batches = list(batched(columns, _SCALES_PER_SCAN)) or [()]
    results = run_concurrently(
        train_df.sparkSession,
        [partial(count_and_scales, train_df, batch) for batch in batches],
    )
    return results[0][0], {
        name: scale for _, scales in results for name, scale in scales.items()
    }


def _fit_category_levels(
    train_df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, int], DataFrame]:
    """Return each column's cardinality and the levels table. A term without a value represents null."""
    values_df = distributions.unpivot_values(
        train_df, [f"string(`{name}`)" for name in columns]
    )
    counts_df = coalesce_if_small(
        materialize(values_df.groupBy("column_no", "value").count())
    )
    terms = "array_compact(array(concat_ws('=', string(column_no), value), IF(place = 1, string(column_no), NULL)))"
    ranked_df = with_row_number(
        counts_df, "place", ["column_no"], [F.desc("count"), "value"]
    )
    levels_df = ranked_df.selectExpr(
        f"explode({terms}) AS _term", "place - 1 AS _place"
    )
    jobs = [
        lambda: dict(counts_df.groupBy("column_no").count().collect()),
        lambda: materialize_with_stats(levels_df),
    ]
    cardinalities, levels_table = run_concurrently(train_df.sparkSession, jobs)
    return {
        name: cardinalities.get(index, 0) for index, name in enumerate(columns)
    }, levels_table
