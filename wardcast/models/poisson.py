"""Ridge Poisson regression on a few categorical factors and numeric measures, fitted from grouped sums.

Rows with the same factor levels differ only in their measures. Each iteration is therefore a single aggregation
of about a dozen sums per combination of levels, regardless of the number of indicator variables. Initialization,
regularization and the convergence criterion match MLlib's ``GeneralizedLinearRegression``, as do the coefficients,
but that estimator computes products over the full indicator vector for every row in every iteration.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log

# The initial estimate is fitted to log counts, so zero counts are clipped to this value.
_MIN_COUNT = 0.1
_MIN_MEAN = 1e-16
_MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class PoissonRegression:
    """Column specification for a Poisson model of the count column ``target``. All columns must be non-null.

    ``factors`` maps each integer column to its number of levels, with 0 as the reference level. ``offset`` is added
    to the log of the mean. Coefficients are ordered as the intercept followed by one per entry in ``features``.
    """

    target: str
    offset: str
    factors: Mapping[str, int]
    measures: Sequence[str]

    @property
    def features(self) -> list[str]:
        indicators = [
            name if num_levels == 2 else f"{name}_{level}"
            for name, num_levels in self.factors.items()
            for level in range(1, num_levels)
        ]
        return [*indicators, *self.measures]

    def mean(self, coefficients: Sequence[float]) -> Column:
        """Return the expected count for each row."""
        return self._mean_of(self._effect(coefficients))

    def fit(
        self, rows: DataFrame, reg_param: float, max_iter: int, tolerance: float
    ) -> list[float]:
        """Fit by iteratively reweighted least squares until all coefficients change by less than ``tolerance``."""
        count, mean = col(self.target), col("_mean")
        log_count = log(greatest(count, lit(_MIN_COUNT))) - col(self.offset)
        coefficients = _solve_least_squares(
            self._moments(rows, log_count, lit(1.0)), reg_param, standardize=True
        )
        for _ in range(max_iter):
            fitted_df = rows.withColumn("_effect", self._effect(coefficients))
            fitted_df = fitted_df.withColumn("_mean", self._mean_of(col("_effect")))
            moments = self._moments(
                fitted_df, col("_effect") + (count - mean) / mean, mean
            )
            prev_coefficients = coefficients
            coefficients = _solve_least_squares(moments, reg_param)
            if np.abs(coefficients - prev_coefficients).max() < tolerance:
                break
        return coefficients.tolist()

    def _mean_of(self, linear_predictor: Column) -> Column:
        return greatest(exp(linear_predictor + col(self.offset)), lit(_MIN_MEAN))

    def _effect(self, coefficients: Sequence[float]) -> Column:
        coef_iter = map(float, coefficients)
        linear_predictor = lit(next(coef_iter))
        for name, num_levels in self.factors.items():
            linear_predictor += lit([0.0, *islice(coef_iter, num_levels - 1)])[
                col(name)
            ]
        for name, coef in zip(self.measures, coef_iter, strict=True):
            linear_predictor += col(name) * coef
        return linear_predictor

    def _moments(self, rows: DataFrame, response: Column, weight: Column) -> np.ndarray:
        """Compute the weighted second-moment matrix of the constant term, the features and the response."""
        terms = [lit(1.0), *map(col, self.measures), col("_response")]
        agg_exprs = [
            F.sum(weight * left * right)
            for left, right in combinations_with_replacement(terms, 2)
        ]
        groups = (
            rows.withColumn("_response", response)
            .groupBy(*self.factors)
            .agg(*agg_exprs)
            .collect()
        )
        levels, totals = np.hsplit(np.array(sorted(groups)), [len(self.factors)])

        products = np.empty((len(groups), len(terms), len(terms)))
        left, right = np.triu_indices(len(terms))
        products[:, left, right] = products[:, right, left] = totals
        # Within a group, each indicator is either 0 or equal to the constant term.
        indicators = [
            levels[:, [index]] == np.arange(1, size)
            for index, size in enumerate(self.factors.values())
        ]
        constants = np.hstack([np.ones((len(groups), 1)), *indicators])
        expansion_matrix = np.zeros((len(groups), len(self.features) + 2, len(terms)))
        expansion_matrix[:, : constants.shape[1], 0] = constants
        expansion_matrix[:, constants.shape[1] :, 1:] = np.eye(len(terms) - 1)
        moments = (
            expansion_matrix @ products @ expansion_matrix.transpose(0, 2, 1)
        ).sum(axis=0)
        return moments / moments[0, 0]


def _solve_least_squares(
    moments: np.ndarray, reg_param: float, standardize: bool = False
) -> np.ndarray:
    """Solve the ridge normal equations for the unpenalized intercept and the slopes. Constant features get slope 0."""
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    variances = np.maximum(covariance.diagonal(), _MIN_VARIANCE)
    nonconstant_idx = np.flatnonzero(variances[:-1] > _MIN_VARIANCE)
    scales = (
        variances[nonconstant_idx] / np.sqrt(variances[-1])
        if standardize
        else np.ones(len(nonconstant_idx))
    )
    slopes = np.zeros(len(means) - 1)
    regularized_cov = covariance[np.ix_(nonconstant_idx, nonconstant_idx)] + np.diag(
        reg_param * scales
    )
    slopes[nonconstant_idx] = np.linalg.solve(
        regularized_cov, covariance[nonconstant_idx, -1]
    )
    return np.concatenate([[means[-1] - means[:-1] @ slopes], slopes])
