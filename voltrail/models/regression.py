"""Batched least-squares regression in SQL expressions, with one row of covariances per fit."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Residual variance below this is rounding error: the predictor is constant or collinear with earlier ones.
_MIN_VARIANCE = 1e-7


def moment_aggs(variables: Sequence[str]) -> dict[str, str]:
    """Build aggregates for each variable's `mean_a` and each pair's `cov_a_b` (upper triangle, in `variables` order)."""
    covariances = {
        f"cov_{a}_{b}": f"covar_pop({a}, {b})"
        for a, b in combinations_with_replacement(variables, 2)
    }
    return {f"mean_{a}": f"avg({a})" for a in variables} | covariances


def pooled_moment_aggs(variables: Sequence[str]) -> dict[str, str]:
    """Build aggregates that pool `moment_aggs` rows into overall means and covariances, weighting rows equally."""
    pairs = combinations_with_replacement(variables, 2)
    covariances = {
        f"cov_{a}_{b}": f"avg(cov_{a}_{b}) + covar_pop(mean_{a}, mean_{b})"
        for a, b in pairs
    }
    return {f"mean_{a}": f"avg(mean_{a})" for a in variables} | covariances


def partial_out(
    moments: DataFrame, predictors: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Replace the moments of `targets` with those of their residuals after a linear regression on `predictors`.

    The slopes are also applied to the means, so means given as offsets from a centre become residuals.
    Predictors with near-zero variance are skipped.
    """
    for i, x in enumerate(predictors):
        remaining = [*predictors[i + 1 :], *targets]
        slopes = {
            a: f"IF(cov_{x}_{x} > {_MIN_VARIANCE}, cov_{x}_{a} / cov_{x}_{x}, 0)"
            for a in remaining
        }
        pairs = combinations_with_replacement(remaining, 2)
        residual_exprs = {
            f"cov_{a}_{b}": f"cov_{a}_{b} - {slopes[a]} * cov_{x}_{b}" for a, b in pairs
        }
        residual_exprs |= {
            f"mean_{a}": f"mean_{a} - {slopes[a]} * mean_{x}" for a in remaining
        }
        moments = moments.withColumns(
            {name: F.expr(expr) for name, expr in residual_exprs.items()}
        )
    return moments
