"""Dominant common factors in the daily returns of all tickers.

The factors are the top right singular vectors of the ticker-by-date matrix A. Each task multiplies its partition's
contribution to AᵀA by a narrow block of basis vectors, and Spark sums the partial products. Each product
extends a block Krylov subspace until the factors converge or the subspace spans all dates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.models.vectors import dense_blocks, limited_moves
from quotelake.operators.histories import Histories, pack
from quotelake.runtime import materialize

_SCHEMA = pa.schema(
    {
        "factor": pa.int32(),
        "date": pa.date32(),
        "loading": pa.float64(),
        "captured": pa.float64(),
    }
)
_TOLERANCE = 1e-3


def _multiply_gram_matrix(
    vectors: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix AᵀA by ``basis``."""
    broadcast_basis = vectors.sparkSession.sparkContext.broadcast(basis)
    width = basis.shape[1]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial = np.zeros((len(calendar), width))
        for histories in Histories.each(batches):
            for block in dense_blocks(histories, calendar):
                partial += block.T @ (block @ broadcast_basis.value)
        nonzero = np.flatnonzero(partial.any(axis=1))
        rows = pa.ListArray.from_arrays(
            np.arange(len(nonzero) + 1, dtype=np.int32) * width,
            partial[nonzero].ravel(),
        )
        yield pa.record_batch({"place": nonzero, "share": rows})

    partials = vectors.mapInArrow(
        multiply_partition, "place bigint, share array<double>"
    )
    sums = (
        partials.groupBy("place")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("share"))).alias("sum"))
        .toArrow()
    )
    product = np.zeros((len(calendar), width))
    product[sums["place"].to_numpy()] = (
        sums["sum"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    return product


def _top_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenpairs of a symmetric matrix, excluding numerically zero eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    top_indices = [
        i
        for i in np.argsort(-eigenvalues)[:k]
        if eigenvalues[i] > 1e-12 * eigenvalues.max() > 0
    ]
    return eigenvalues[top_indices], eigenvectors[:, top_indices]


def _block_lanczos(
    vectors: DataFrame, calendar: np.ndarray, k: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top ``k`` eigenpairs of AᵀA, with one pass over the tickers per ``width`` basis vectors."""
    basis = products = np.zeros((len(calendar), 0))
    block = np.random.default_rng(0).standard_normal((len(calendar), width))
    while True:
        basis_block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = _multiply_gram_matrix(vectors, calendar, basis_block)
        basis = np.hstack([basis, basis_block])
        products = np.hstack([products, block])
        eigenvalues, coefficients = _top_eigenpairs(basis.T @ products, k)
        residuals = np.linalg.norm(
            products @ coefficients - basis @ coefficients * eigenvalues, axis=0
        )
        if basis.shape[1] == len(calendar) or np.all(
            residuals <= _TOLERANCE * eigenvalues
        ):
            return eigenvalues, basis @ coefficients


def compute_market_factors(
    returns: DataFrame, k: int = 3, limit: float = 0.2, width: int = 64
) -> DataFrame:
    """Compute each factor's ``loading`` on every date that has a return.

    ``captured`` is the factor's eigenvalue: the sum of squared projections of the tickers' unit vectors onto it.
    """
    spark = returns.sparkSession
    vectors = materialize(
        pack(limited_moves(returns, F.col("log_return"), limit), "move"), "vectors"
    )
    days = (
        vectors.select(F.explode("date").alias("date"))
        .select(F.unix_date("date"))
        .distinct()
    )
    calendar = np.sort(days.toArrow()[0].to_numpy())
    if len(calendar) == 0:
        return spark.createDataFrame(_SCHEMA.empty_table())
    eigenvalues, loadings = _block_lanczos(vectors, calendar, k, max(width, k))
    loadings = loadings * np.where(loadings.sum(axis=0) < 0, -1, 1)
    columns = [
        np.repeat(np.arange(len(eigenvalues), dtype=np.int32) + 1, len(calendar)),
        pa.array(np.tile(calendar, len(eigenvalues)), pa.int32()).cast(pa.date32()),
        loadings.T.ravel(),
        np.repeat(eigenvalues, len(calendar)),
    ]
    return spark.createDataFrame(pa.table(columns, schema=_SCHEMA))
