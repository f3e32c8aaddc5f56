"""Closed-form models fitted with a single aggregation over the periods."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from stormcell.functions.sql import aliased_columns
from stormcell.plans.masters import counters as c
from stormcell.plans.measurements.keys import CELL_COLUMNS
from stormcell.workspace import create_small_df

COMPONENT_COUNTERS = (
    c.SETUP_ATTEMPTS,
    c.DROPS,
    c.DOWNLINK_MB,
    c.MEAN_USERS,
    c.PEAK_USERS,
    c.POWER_DBM,
    c.NOISE_DBM,
    c.SETUPS_REFUSED,
)


def fit_power_regression(periods: DataFrame, min_periods: int = 30) -> DataFrame:
    """Fit a least-squares regression of transmit power on users per cell, using fully available periods."""
    users, power = c.MEAN_USERS, c.POWER_DBM
    return (
        periods.filter(
            f"{users} IS NOT NULL AND {power} IS NOT NULL AND {c.SECONDS_UNAVAILABLE} = 0"
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            *aliased_columns(
                n_periods="count(1)",
                idle_dbm=f"regr_intercept({power}, {users})",
                db_per_user=f"regr_slope({power}, {users})",
                r_squared=f"if(min({power}) < max({power}), regr_r2({power}, {users}), NULL)",
                users_vary=f"min({users}) < max({users})",
            )
        )
        .filter(f"n_periods >= {min_periods} AND users_vary")
        .drop("users_vary")
    )


def compute_principal_components(
    periods: DataFrame,
    counters: Sequence[str] = COMPONENT_COUNTERS,
    n_components: int = 3,
) -> DataFrame:
    """Compute the top principal components of the counters' correlation matrix, skipping incomplete periods.

    Constant counters are excluded, and each component is signed so its largest-magnitude weight is positive.
    Spark aggregates the table to a covariance matrix, whose size depends only on the number of counters.
    """
    pairs = list(combinations_with_replacement(range(len(counters)), 2))
    covariance_exprs = ", ".join(
        f"covar_pop({counters[i]}, {counters[j]})" for i, j in pairs
    )
    varies_exprs = ", ".join(f"min({counter}) < max({counter})" for counter in counters)
    summary = (
        periods.dropna(subset=list(counters))
        .agg(
            *aliased_columns(
                n_rows="count(1)",
                covariances=f"array({covariance_exprs})",
                varies=f"array({varies_exprs})",
            )
        )
        .first()
    )
    rows = []
    if varying_indices := [
        i for i, is_varying in enumerate(summary.varies) if is_varying
    ]:
        covariance = np.empty((len(counters), len(counters)))
        for (i, j), value in zip(pairs, summary.covariances, strict=True):
            covariance[i, j] = covariance[j, i] = value
        covariance = covariance[np.ix_(varying_indices, varying_indices)]
        stddev = np.sqrt(np.diag(covariance))
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddev, stddev)
        )
        for component in range(1, min(n_components, len(varying_indices)) + 1):
            weights = eigenvectors[:, -component]
            weights = weights * np.sign(weights[np.argmax(np.abs(weights).round(12))])
            explained_variance_ratio = float(eigenvalues[-component]) / len(
                varying_indices
            )
            rows += [
                (
                    component,
                    counters[i].upper(),
                    float(weight),
                    explained_variance_ratio,
                    summary.n_rows,
                )
                for i, weight in zip(varying_indices, weights, strict=True)
            ]
    schema = (
        "component int, counter string, weight double, explained double, n_rows bigint"
    )
    return create_small_df(periods.sparkSession, rows, schema)
