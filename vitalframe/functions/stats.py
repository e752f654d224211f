"""Statistical column expressions with no Spark built-in."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz & Stegun 7.1.26 coefficients of the complementary error function.
ERFC_P = 0.3275911
ERFC_A = [0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429]


def erfc(x: Column) -> Column:
    """Complementary error function for x >= 0 (A&S 7.1.26, error below 1.5e-7)."""
    u = F.lit(1.0) / (F.lit(1.0) + F.lit(ERFC_P) * x)
    poly = None
    for i, a in enumerate(ERFC_A, start=1):
        term = F.lit(a) * F.pow(u, i)
        poly = term if poly is None else poly + term
    return F.exp(-(x * x)) * poly


def welch_p_value(t: Column, dof: Column) -> Column:
    """Two-sided p of a t statistic via a normal approximation of Student's t."""
    z = F.abs(t) * (F.lit(1.0) - F.lit(1.0) / (F.lit(4.0) * dof)) / F.sqrt(F.lit(1.0) + t * t / (F.lit(2.0) * dof))
    return erfc(z / F.lit(math.sqrt(2.0)))
