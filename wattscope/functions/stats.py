"""Expression helpers for exact sums and means, and for values that are not numbers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattscope.config import STEP_MINUTES

# Scale of the exact decimal sums: values are rounded to 6 decimals before summing.
EXACT = "decimal(24,6)"
# No meter draws as much; such values and infinities count as missing, as they would not fit the sums.
TOO_LARGE = 1e18
# Scale for energies: power with 6 decimals times a part of an hour has more of them.
EXACT_ENERGY = "decimal(30,10)"


def exact(c: str | Column) -> Column:
    """A double as a decimal rounded to 6 places, so that sums are exact and order-free."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(EXACT)


def exact_avg(c: str | Column) -> Column:
    """Mean of energies with at most 10 decimals: an exact decimal sum over the count.

    The sum does not depend on row order, so the mean is the same for any
    partitioning or batch split (a plain double average is not).
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c.cast(EXACT_ENERGY)).cast("double"), F.count(c).cast("double"))


def step_hours(step_minutes: int = STEP_MINUTES) -> Column:
    """Hours per step as an exact decimal literal (0.5 for 30-minute steps)."""
    return F.lit(Decimal(step_minutes) / Decimal(60)).cast("decimal(12,10)")


def finite_or_null(c: str | Column) -> Column:
    """NaN and infinities become NULL; other values pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
