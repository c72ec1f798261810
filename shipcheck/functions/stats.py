"""Statistics as Spark column expressions.

Spark has no ``erf``, so the upper normal tail uses Marsaglia's series
(Journal of Statistical Software 11(4), 2004):

    Phi(z) = 1/2 + phi(z) * (z + z^3/3 + z^5/(3*5) + ...)

folded in Horner form with ``aggregate`` over a fixed term count, which stays
inside whole-stage code generation and needs no Python.  Beyond |z| = 3, where
the difference from 1/2 loses digits, the tail is Laplace's continued fraction:

    phi(z) / (z + 1/(z + 2/(z + 3/(z + ...))))
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% critical value of the standard normal distribution.
Z_975 = 1.959963984540054
_SERIES_TERMS = 120
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division that is NULL, not an error, on a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def upper_normal_tail(z: Column) -> Column:
    """1 - Phi(z) for the standard normal distribution; NULL for NULL z."""
    zz = z * z
    horner = F.aggregate(
        F.sequence(F.lit(_SERIES_TERMS), F.lit(1), F.lit(-1)),
        F.lit(1.0).cast("double"),
        lambda acc, k: F.lit(1.0) + acc * zz / (k * 2 + 1),
    )
    far = F.abs(z)
    fraction = F.aggregate(F.sequence(F.lit(_SERIES_TERMS), F.lit(1), F.lit(-1)), far, lambda acc, k: far + k / acc)
    far_tail = F.exp(-zz / 2) * F.lit(_INV_SQRT_2PI) / fraction
    series_tail = F.lit(0.5) - F.exp(-zz / 2) * F.lit(_INV_SQRT_2PI) * z * horner
    return (F.when(z.isNull(), F.lit(None).cast("double"))
            .when(z > 3, far_tail)
            .when(z < -3, F.lit(1.0) - far_tail)
            .otherwise(series_tail))


def pooled_ztest(x_a: Column, n_a: Column, x_b: Column, n_b: Column) -> tuple[Column, Column]:
    """One-sided pooled two-proportion z-test that arm B's rate exceeds arm A's.

    Returns ``(z, p)``, both NULL when the pooled rate is 0 or 1 (no variance)
    or an arm is empty.
    """
    x_a, n_a, x_b, n_b = (c.cast("double") for c in (x_a, n_a, x_b, n_b))
    p_a = ratio(x_a, n_a)
    p_b = ratio(x_b, n_b)
    pooled = ratio(x_a + x_b, n_a + n_b)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (ratio(F.lit(1.0), n_a) + ratio(F.lit(1.0), n_b)))
    z = F.when((pooled > 0) & (pooled < 1), ratio(p_b - p_a, se))
    return z, upper_normal_tail(z)


def wald_interval(x_a: Column, n_a: Column, x_b: Column, n_b: Column,
                  critical: float = Z_975) -> tuple[Column, Column]:
    """Unpooled two-sided Wald interval for the rate difference B - A."""
    p_a = ratio(x_a, n_a)
    p_b = ratio(x_b, n_b)
    half = F.lit(critical) * F.sqrt(ratio(p_a * (F.lit(1.0) - p_a), n_a)
                                    + ratio(p_b * (F.lit(1.0) - p_b), n_b))
    diff = p_b - p_a
    return diff - half, diff + half


def round6(c: Column) -> Column:
    """Round half away from zero to 6 places, as every reported rate is."""
    return F.round(c, 6)
