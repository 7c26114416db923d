"""Binary quantization of vectors into codes whose Hamming distance approximates angular distance."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwatch.llm.frames import prepare_tasks


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` for non-null, nonzero vectors whose components are all finite."""
    all_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return df.select("vec_id", "embedding").where(
        all_finite & F.exists("embedding", lambda x: x != 0)
    )


def most_common_length(df: DataFrame, length: Column) -> int:
    """Return the mode of ``length``, breaking ties by smallest value. Defaults to 1 for an empty DataFrame."""
    return df.select(F.mode(length, True)).first()[0] or 1


def to_vector_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(
        len(vectors), dimensions
    )


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a vector as one sign bit per hyperplane through ``centre``. ``rotation`` has one column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def signs(cls, dimensions: int) -> "BinaryEncoder":
        """Create a sign quantization encoder: one bit per component, set if the component is positive."""
        return cls(np.zeros(dimensions), np.eye(dimensions))

    @classmethod
    def learn(
        cls, sample: np.ndarray, bits: int, iterations: int = 30
    ) -> "BinaryEncoder":
        """Fit a rotation that minimizes quantization error, using iterative quantization (Gong and Lazebnik, 2011).

        With fewer bits than dimensions it rotates within the PCA subspace; with more, it forms a tight frame.
        """
        mean = sample.sum(axis=0) / max(len(sample), 1)
        centered = (sample - mean) / (np.abs(sample).max(initial=0) or 1)
        components = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -bits:]
        projected = centered @ components
        cross_covariance = np.random.default_rng(0).normal(
            size=(components.shape[1], bits)
        )
        for _ in range(iterations + 1):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            cross_covariance = projected.T @ np.sign(projected @ rotation)
        return cls(mean, components @ rotation)

    def with_codes(self, vectors_df: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``embedding`` and the binary ``code`` for valid vectors of this encoder's dimension."""

        @F.arrow_udf("binary")
        def encode(embeddings: pa.Array) -> pa.Array:
            sign_bits = (
                to_vector_matrix(embeddings, len(self.centre)) - self.centre
            ) @ self.rotation > 0
            return pa.array(
                [code.tobytes() for code in np.packbits(sign_bits, axis=1)], pa.binary()
            )

        prepare_tasks(vectors_df.sparkSession)
        valid_df = filter_valid_vectors(vectors_df).where(
            F.array_size("embedding") == len(self.centre)
        )
        return valid_df.withColumn("code", encode("embedding"))
