"""Low-dimensional linear models fitted from Spark aggregates.

A single pass over the data builds the normal equations, whose size depends only on the number of
features. The fitted model is a SQL expression, so scoring stays in Spark's generated code.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_products(
    df: DataFrame, terms: Sequence[str], weight: str = "1D"
) -> np.ndarray:
    """Return the Gram matrix of weighted sums of ``terms[i] * terms[j]``, or all zeros if ``df`` is empty."""
    term_values = df.selectExpr(
        f"{weight} AS w", *(f"double({term}) AS x{i}" for i, term in enumerate(terms))
    )
    upper_idx = np.triu_indices(len(terms))
    sum_exprs = ", ".join(
        f"coalesce(sum(w * x{i} * x{j}), 0D)" for i, j in zip(*upper_idx)
    )
    matrix = np.zeros((len(terms), len(terms)))
    matrix[upper_idx] = term_values.agg(F.expr(f"array({sum_exprs})")).first()[0]
    return matrix + np.triu(matrix, 1).T


def fit_least_squares(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    l2_penalty: float,
    weight: str = "1D",
) -> np.ndarray:
    """Return the coefficients that minimise the weighted squared error plus ``l2_penalty`` times their squared norm.

    The ridge penalty keeps the system solvable with few or no rows, where the coefficients shrink to zero.
    """
    gram = cross_products(df, [*features, target], weight)
    return np.linalg.solve(
        gram[:-1, :-1] + l2_penalty * np.eye(len(features)), gram[:-1, -1]
    )


def linear_form(coefficients: Sequence[float], features: Sequence[str]) -> str:
    """Build a SQL expression for the dot product of ``coefficients`` and ``features``."""
    terms = (
        f"{float(coef)!r}D * ({feature})"
        for coef, feature in zip(coefficients, features, strict=True)
    )
    return f"({' + '.join(terms)})"
