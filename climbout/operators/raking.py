"""Raking (matrix scaling): scale many small tables to match target row and column totals."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-12
MAX_STEPS = 1_000

# Pickle this module by value, so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rake_cells(cells: Column, row_weights: Column, column_totals: Column) -> Column:
    """Scale a table's cells by one factor per row and one per column to match both margins.

    ``cells`` and the result are flattened in row-major order. The grand total is allocated to rows in
    proportion to ``row_weights``. All tables must have the same shape, and all values must be positive.
    """
    return F.arrow_udf(_rake_batch, "array<double>")(cells, row_weights, column_totals)


def _rake_batch(cells: pa.Array, weights: pa.Array, totals: pa.Array) -> pa.Array:
    cells_np, weights_np, totals_np = (
        list_array.flatten().to_numpy().astype(float).reshape(len(list_array), -1)
        for list_array in (cells, weights, totals)
    )
    fitted = fit_margins(
        cells_np.reshape(len(cells_np), weights_np.shape[1], totals_np.shape[1]),
        weights_np,
        totals_np,
    )
    offsets = np.arange(len(cells_np) + 1, dtype=np.int32) * cells_np.shape[1]
    return pa.ListArray.from_arrays(offsets, fitted.ravel())


def fit_margins(
    tables: np.ndarray, row_weights: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Rake a batch of tables to their target margins.

    Rows are always scaled to their totals, so only the log column factors are unknown. Damped Newton
    steps converge in a few iterations, even for ill-conditioned tables on which iterative
    proportional fitting takes millions.
    """
    row_totals = row_weights * (totals.sum(axis=1) / row_weights.sum(axis=1))[:, None]
    identity = np.eye(totals.shape[1])
    # Factors are only determined up to a constant, so hold each table's largest column fixed.
    free_mask = 1 - identity[totals.argmax(axis=1)]
    shares = tables * (totals / tables.sum(axis=1))[:, None, :]
    for _ in range(MAX_STEPS):
        shares = shares / shares.sum(axis=2, keepdims=True)
        fitted = shares * row_totals[:, :, None]
        residual = free_mask * (1 - fitted.sum(axis=1) / totals)
        unconverged = np.abs(residual).max(axis=1, keepdims=True) > TOLERANCE
        if not unconverged.any():
            return fitted
        cross_terms = np.einsum("nri,nrj->nij", fitted, shares) * (1 - identity)
        jacobian = (
            identity * cross_terms.sum(axis=2, keepdims=True) - cross_terms
        ) / totals[:, :, None]
        jacobian = (
            jacobian * free_mask[:, :, None]
            + identity * (1 - free_mask + TOLERANCE / 100)[:, :, None]
        )
        step = np.linalg.solve(jacobian, (residual * unconverged)[:, :, None])[:, :, 0]
        step_range = np.ptp(step, axis=1, keepdims=True) + TOLERANCE
        shares = shares * np.exp(step * np.log1p(step_range) / step_range)[:, None, :]
    raise ArithmeticError("raking did not converge")
