"""Standard normal distribution function as a column expression.

Spark has no erf; this uses the complementary error function approximation of
Numerical Recipes (erfcc, Chebyshev fit), fractional error below 1.2e-7.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the erfcc Chebyshev fit, in order of the polynomial in t.
_ERFC_COEFFS = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
                0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]


def _erfc(x: Column) -> Column:
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    poly = F.lit(_ERFC_COEFFS[-1])
    for coeff in reversed(_ERFC_COEFFS[:-1]):
        poly = poly * t + F.lit(coeff)
    ans = t * F.exp(-z * z + poly)
    return F.when(x >= 0, ans).otherwise(F.lit(2.0) - ans)


def normal_cdf(z: Column) -> Column:
    """Phi(z) = erfc(-z / sqrt(2)) / 2."""
    return F.lit(0.5) * _erfc(-z / F.lit(2.0 ** 0.5))


def two_sided_tail(z: Column) -> Column:
    """2 * (1 - Phi(|z|)): how typical a standardised value is."""
    return F.lit(2.0) * (F.lit(1.0) - normal_cdf(F.abs(z)))
