"""Forecast many short series that follow an S-curve up to a level with linear drift.

    rate(t) = floor * (1 - g) + (level + drift * t) * g,    g = logistic((t - midpoint) / width)

For a fixed shape (midpoint and width), this is a linear regression. A grid of shapes is fitted at once and
combined by Bayesian model averaging. If the data cannot show whether growth has plateaued, the fits
disagree and the interval is wide. Rates are percentages of a baseline, and time is in months.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CURVE_WIDTHS = (0.05, 1, 2, 2.8, 3.5, 4.3, 5.2, 6.5, 8, 12)

# Prior means and standard deviations for the floor, level and drift.
PRIOR_MEAN = np.array([10, 100, 0.2])
PRIOR_DEVIATION = np.array([30, 30, 0.5])

HALF_LIFE = 12
NEIGHBOURS = 2
POOLED_MONTHS = 2

# Noise is proportional to the rate, or to this minimum where the rate is lower.
MIN_SCALE = 20
MIN_NOISE = 1e-3
MIN_OUTLIER_THRESHOLD = 0.05

FORECAST_SCHEMA = "drift double, low double, rate double, high double, earliest int, expected int, latest int"

# Pickle this module by value, so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def forecast_curves(
    series: Column, target_rate: float, horizon: int, confidence: float
) -> Column:
    """Estimate the drift, and intervals for the rate at month ``horizon`` and when it reaches ``target_rate``.

    ``series`` is a struct of ascending ``months`` ending at 0, their ``rates``, the relative ``noise``
    of a typical series, and the ``first`` and ``last`` month to search for the target.
    """
    schema = StructType.fromDDL(FORECAST_SCHEMA)
    arrow_type = to_arrow_type(schema)
    tail_prob = (1 - confidence) / 2

    def forecast_series(record: dict) -> tuple:
        fits = fit_shapes(
            np.array(record["months"], float),
            np.array(record["rates"]),
            record["noise"],
        )
        rate, stddev = fits.rate_at(horizon)
        margin = NormalDist().inv_cdf(1 - tail_prob) * stddev
        months = (
            fits.first_month(target_rate, prob, record["first"], record["last"])
            for prob in (tail_prob, 0.5, 1 - tail_prob)
        )
        return (
            fits.weight @ fits.coefficients[:, 2],
            rate - margin,
            rate,
            rate + margin,
            *months,
        )

    @F.arrow_udf(schema)
    def forecast_all(batch: pa.Array) -> pa.Array:
        return pa.array(
            [record and forecast_series(record) for record in batch.to_pylist()],
            arrow_type,
        )

    return forecast_all(series)


@dataclass(frozen=True)
class ShapeFits:
    """The midpoint, width, posterior weight and regression fit of each curve shape."""

    shapes: np.ndarray
    weight: np.ndarray
    coefficients: np.ndarray
    covariance: np.ndarray

    def rate_at(self, month: int) -> tuple[float, float]:
        """Return the posterior mean and standard deviation of the rate across all shapes."""
        means, variances = (values[:, 0] for values in self._predict(np.array([month])))
        mean = self.weight @ means
        return mean, np.sqrt(self.weight @ (variances + (means - mean) ** 2))

    def first_month(
        self, target_rate: float, min_prob: float, first: int, last: int
    ) -> int | None:
        """Return the first month in which the rate meets ``target_rate`` with probability at least ``min_prob``.

        Search steps grow geometrically as the curves become linear; the step crossing the threshold is refined.
        """
        while first <= last:
            months = (
                np.unique(np.geomspace(1, last - first + 1, 200).round().astype(int))
                + first
                - 1
            )
            means, variances = self._predict(months)
            reached = np.flatnonzero(
                self.weight @ _normal_cdf((means - target_rate) / np.sqrt(variances))
                >= min_prob
            )
            if not len(reached):
                break
            first = months[reached[0] - 1] + 1 if reached[0] else first
            last = months[reached[0]]
            if first == last:
                return int(last)
        return None

    def _predict(self, months: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        design = _design_matrix(self.shapes, months)
        variances = (design @ self.covariance * design).sum(axis=2)
        return (design @ self.coefficients[:, :, None])[:, :, 0], np.maximum(
            variances, MIN_NOISE**2
        )


def fit_shapes(months: np.ndarray, rates: np.ndarray, pooled_noise: float) -> ShapeFits:
    """Fit each shape to the full series, shrinking the noise estimate toward ``pooled_noise`` for short series."""
    linear_shape = [(-np.inf, 1.0)]
    shapes = np.array(
        linear_shape
        + [(month - 0.5, width) for month in months for width in CURVE_WIDTHS]
    )
    obs_weights, scale = _month_weights(months, rates)
    design = _design_matrix(shapes, months)
    weighted_design = (design * (obs_weights / scale**2)[:, None]).transpose(0, 2, 1)
    gram = weighted_design @ design
    moments = weighted_design @ rates
    prior_precision = PRIOR_DEVIATION**-2

    def solve_posterior(variance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        covariance = np.linalg.inv(gram / variance + np.diag(prior_precision))
        coefficients = (
            covariance @ (moments / variance + prior_precision * PRIOR_MEAN)[:, :, None]
        )
        weighted_rss = (
            ((design @ coefficients)[:, :, 0] - rates) / scale
        ) ** 2 @ obs_weights
        return coefficients[:, :, 0], covariance, weighted_rss

    pooled_rss = (
        solve_posterior(MIN_NOISE**2)[2].min() + POOLED_MONTHS * pooled_noise**2
    )
    residual_dof = max(
        obs_weights.sum()
        - len(PRIOR_MEAN) * (obs_weights @ obs_weights) / obs_weights.sum(),
        0,
    )
    variance = max(pooled_rss / (residual_dof + POOLED_MONTHS), MIN_NOISE**2)
    coefficients, covariance, weighted_rss = solve_posterior(variance)
    penalized_loss = (
        weighted_rss / variance + (coefficients - PRIOR_MEAN) ** 2 @ prior_precision
    )
    log_evidence = (np.linalg.slogdet(covariance)[1] - penalized_loss) / 2
    # Give the linear model as much prior probability as all curves combined.
    log_evidence[0] += np.log(len(shapes))
    weights = np.exp(log_evidence - log_evidence.max())
    keep_mask = weights > 1e-9
    return ShapeFits(
        shapes[keep_mask],
        weights[keep_mask] / weights.sum(),
        coefficients[keep_mask],
        covariance[keep_mask],
    )


def _month_weights(
    months: np.ndarray, rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each month's weight and noise scale, downweighting older months and local outliers."""
    padded = np.pad(rates, NEIGHBOURS, constant_values=np.nan)
    rolling_median = np.nanmedian(
        sliding_window_view(padded, 2 * NEIGHBOURS + 1), axis=1
    )
    scale = np.maximum(np.abs(rolling_median), MIN_SCALE)
    relative_deviation = np.abs(rates - rolling_median) / scale
    outlier_threshold = max(
        4 * np.quantile(relative_deviation, 0.7), MIN_OUTLIER_THRESHOLD
    )
    return (
        0.5 ** (-months / HALF_LIFE)
        / (1 + (relative_deviation / outlier_threshold) ** 4),
        scale,
    )


def _design_matrix(shapes: np.ndarray, months: np.ndarray) -> np.ndarray:
    sigmoid = 0.5 + 0.5 * np.tanh((months - shapes[:, :1]) / shapes[:, 1:] / 2)
    return np.stack((1 - sigmoid, sigmoid, sigmoid * months), axis=2)


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Compute the standard normal CDF using Page's approximation, accurate to 0.0002."""
    return 0.5 + 0.5 * np.tanh(np.sqrt(2 / np.pi) * z * (1 + 0.044715 * z * z))
