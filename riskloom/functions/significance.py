"""Tail probabilities of test statistics, computed by series expansion in native Spark expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, ceil, exp, lit, log, sequence, sqrt

from riskloom.functions.scalars import clip, first_match, sum_of

_KOLMOGOROV_TERMS = range(1, 6)


def kolmogorov_tail(statistic: Column) -> Column:
    """Return the upper-tail probability of the limiting Kolmogorov distribution.

    Uses the theta series below 1 and the alternating series otherwise. Each converges within five
    terms on its range.
    """
    squared = statistic * statistic
    theta_series = sum_of(
        exp(-(((2 * k - 1) * math.pi) ** 2) / 8 / squared) for k in _KOLMOGOROV_TERMS
    )
    alternating_series = sum_of(
        (-1) ** (k - 1) * exp(-2.0 * k * k * squared) for k in _KOLMOGOROV_TERMS
    )
    theta_tail = 1.0 - math.sqrt(2 * math.pi) / statistic * theta_series
    return first_match(
        [(statistic < 0.1, 1.0), (statistic < 1.0, theta_tail)],
        2.0 * alternating_series,
    )


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability for any positive number of degrees of freedom.

    With one degree of freedom and z squared as the statistic, this is the two-sided normal p-value.
    """
    shape, x = dof / 2.0, statistic / 2.0
    # Gamma(shape + 1) = shape * (shape - 1) * ..., multiplied by sqrt(pi) if the last factor is 1/2.
    doubled_factors = sequence(dof.cast("int"), lit(1), lit(-2))
    log_gamma = aggregate(
        doubled_factors,
        dof % 2 * math.log(math.pi) / 2,
        lambda acc, n: acc + log(n / 2),
    )
    # The terms decay like a Poisson tail, converging to double precision eight standard deviations past x.
    term_indices = sequence(ceil(x + 8 * sqrt(x) + 10), lit(1))
    series = aggregate(
        term_indices, lit(1.0), lambda acc, k: 1.0 + acc * x / (shape + k)
    )
    cdf = exp(shape * log(x) - x - log_gamma) * series
    tail_cutoff = dof + 12 * sqrt(dof) + 72
    return first_match(
        [
            (statistic <= 0, 1.0),
            (statistic <= tail_cutoff, clip(1.0 - cdf, 0.0, 1.0)),
            (statistic.isNotNull(), 0.0),
        ]
    )
