"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using DataFrames.

The estimate is the mean and covariance of the half of a cohort whose covariance has the smallest
determinant. It is found with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999),
starting from the medians: select the half nearest to the current estimate, then refit. As in the
regularized MCD of Boudt et al. (2020), a fixed variance is added to each coordinate, which keeps
the matrix invertible when most points share a value.

A C-step avoids sorting the points by aggregating moments into narrow distance bins, so a cohort of
any size reduces to a few hundred rows before the shuffle. The boundary bin gets a partial weight.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, log1p

from farefence.operators.skew import join_lookup
from farefence.sources.workspace import materialize

_BINS_PER_LOG_UNIT = 200
_MAX_ITERATIONS = 30
_LOG_DETERMINANT_TOLERANCE = 0.01


def fit_covariances(points: DataFrame, noise_std: Sequence[float]) -> DataFrame:
    """Fit an MCD estimate per ``cohort`` of a materialized table with columns ``x0``, ``x1``, ...

    ``noise_std`` is the regularizing standard deviation for each coordinate. Returns a materialized
    table with each cohort's ``size``, mean ``m0``, ... and Cholesky factor ``l0_0``, ``l1_0``, ...
    """
    axes = range(len(noise_std))
    # Round to a fraction of the noise to limit the distinct values the median has to buffer.
    medians = [
        f"median(round(x{i} / {noise_std[i] / 8}D)) * {noise_std[i] / 8}D AS m{i}"
        for i in axes
    ]
    cholesky_cols = {
        f"l{i}_{j}": lit(float(noise_std[i]) if i == j else 0.0)
        for i, j in _lower_triangle_indices(noise_std)
    }
    initial_centers = points.groupBy("cohort").agg(*map(F.expr, medians))
    model = materialize(
        initial_centers.withColumns({**cholesky_cols, "log_determinant": lit(math.inf)})
    )
    for _ in range(_MAX_ITERATIONS):
        model = materialize(_run_concentration_step(points, model, noise_std))
        if model.filter(col("gain") > _LOG_DETERMINANT_TOLERANCE).isEmpty():
            break
    return model.drop("gain", "log_determinant")


def with_distances(points: DataFrame, model: DataFrame, num_dims: int) -> DataFrame:
    """Add each point's Mahalanobis ``squared_distance``; null if its cohort has no estimate."""
    axes = range(num_dims)
    whitened = [
        f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} AS z{i}"
        for i in axes
    ]
    sum_of_squares = " + ".join(f"z{i} * z{i}" for i in axes)
    joined = join_lookup(points, model, ["cohort"], points.columns, "left")
    return joined.selectExpr("*", *whitened, f"{sum_of_squares} AS squared_distance")


def _lower_triangle_indices(noise_std: Sequence[float]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(noise_std)) for j in range(i + 1)]


def _run_concentration_step(
    points: DataFrame, model: DataFrame, noise_std: Sequence[float]
) -> DataFrame:
    num_dims = len(noise_std)
    tril_indices = _lower_triangle_indices(noise_std)
    moments = {f"m{i}": f"x{i}" for i in range(num_dims)}
    moments |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in tril_indices}
    distance_bin = floor(log1p("squared_distance") * _BINS_PER_LOG_UNIT).alias("shell")
    bin_moments = (
        with_distances(points, model, num_dims)
        .groupBy("cohort", col("log_determinant").alias("before"), distance_bin)
        .agg(
            count("*").alias("n"),
            *(avg(F.expr(expr)).alias(name) for name, expr in moments.items()),
        )
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY cohort) AS size",
            "sum(n) OVER (PARTITION BY cohort ORDER BY shell) - n AS nearer",
        )
    )
    bin_weight = F.expr(
        f"greatest(least((size + {num_dims + 1}) DIV 2 - nearer, n), 0)"
    )
    support_moments = bin_moments.groupBy("cohort", "size", "before").agg(
        *(
            (F.sum(bin_weight * col(name)) / F.sum(bin_weight)).alias(name)
            for name in moments
        )
    )

    # The nearest half of a normal sample underestimates the covariance by this factor.
    consistency_factor = 0.5 / chi_square_cdf(
        chi_square_quantile(0.5, num_dims), num_dims + 2
    )
    cholesky_exprs = []
    for i, j in tril_indices:
        residual = f"{consistency_factor}D * (s{i}_{j} - m{i} * m{j})"
        residual += "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
        entry = (
            f"sqrt({noise_std[i] ** 2}D + {residual})"
            if i == j
            else f"({residual}) / l{j}_{j}"
        )
        cholesky_exprs.append(f"{entry} AS l{i}_{j}")
    log_det_expr = " + ".join(f"2 * ln(l{i}_{i})" for i in range(num_dims))
    return support_moments.selectExpr(
        "*",
        *cholesky_exprs,
        f"{log_det_expr} AS log_determinant",
        "before - log_determinant AS gain",
    ).drop("before", *(f"s{i}_{j}" for i, j in tril_indices))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF by recurrence over the degrees of freedom ``dof``."""
    half_value = value / 2
    if dof <= 2:
        return math.erf(math.sqrt(half_value)) if dof == 1 else -math.expm1(-half_value)
    term = half_value ** (dof / 2 - 1) * math.exp(-half_value) / math.gamma(dof / 2)
    return chi_square_cdf(value, dof - 2) - term


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return low
