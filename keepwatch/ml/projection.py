"""Principal component analysis (PCA) for projecting users onto two dimensions.

The covariance matrix is never materialized because it has a row and a column per category. Each pass over the data
multiplies it by a small block of vectors, and the components are estimated in the subspace they span (block Davidson).
"""

import logging
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.errors import TrainingDataError
from keepwatch.ml.encoding import FeatureSpace
from keepwatch.ml.points import as_points, with_block_columns
from keepwatch.operators.sampling import SEED

logger = logging.getLogger(__name__)

_DIRECTIONS_PER_PASS = 24
_RETAINED_DIRECTIONS = 96
_MAX_PASSES = 100
_TOLERANCE = 1e-11


def with_principal_components(
    users: DataFrame, columns: Sequence[str], k: int = 2
) -> DataFrame:
    """Add the top ``k`` centred component scores ``pc1``, ``pc2``, ... and their explained variance ratios.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    space = FeatureSpace.learn(users, columns)
    if space.rows < 2:
        raise TrainingDataError("Principal components need at least two users.")
    with as_points(users, space) as points:
        mean, mean_squares = (
            points.total(lambda block, _: block.moments(), 2) / space.rows
        )

        def multiply_by_covariance(directions: np.ndarray) -> np.ndarray:
            vectors = np.ascontiguousarray(directions.T)
            sums = points.total(
                lambda block, _: block.weighted_sums(
                    block.times(vectors) - vectors @ mean
                ),
                len(vectors),
            )
            return sums.T / space.rows

        variances, components = _leading_eigenvectors(
            multiply_by_covariance, space.width, k
        )

    loadings = np.array(
        [component * np.sign(max(component, key=abs)) for component in components.T]
    )
    schema = ", ".join(f"pc{index} double" for index in range(1, len(loadings) + 1))
    scored = with_block_columns(
        users, space, lambda block: (block.times(loadings) - loadings @ mean).T, schema
    )
    total_variance = F.lit(float((mean_squares - mean**2).sum()))
    ratios = [
        F.try_divide(F.lit(float(variance)), total_variance) for variance in variances
    ]
    return scored.withColumns(
        {f"explained_{index}": ratio for index, ratio in enumerate(ratios, start=1)}
    )


def _leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], dim: int, k: int
):
    """Return the ``k`` largest eigenvalues of a symmetric matrix and their eigenvectors, using only matrix products."""
    basis = products = np.empty((dim, 0))
    new_basis = np.linalg.qr(
        np.random.default_rng(SEED).normal(size=(dim, max(_DIRECTIONS_PER_PASS, k)))
    ).Q
    for _ in range(_MAX_PASSES):
        basis = np.hstack([basis, new_basis])
        products = np.hstack([products, multiply(new_basis)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        top = np.argsort(-eigenvalues)[: _RETAINED_DIRECTIONS + k]
        eigenvalues = eigenvalues[top]
        basis = basis @ rotation[:, top]
        products = products @ rotation[:, top]
        residuals = products - basis * eigenvalues
        if len(eigenvalues) == dim or np.linalg.norm(
            residuals[:, :k]
        ) <= _TOLERANCE * max(eigenvalues[0], 1):
            break
        new_basis = np.linalg.qr(
            np.hstack([basis, residuals[:, :_DIRECTIONS_PER_PASS]])
        ).Q[:, len(eigenvalues) :]
    else:
        logger.warning(
            "The principal components had not settled after %s passes.", _MAX_PASSES
        )
    return eigenvalues[:k], basis[:, :k]
