"""Rounding, exact means and clipping as Spark column expressions.

Reports round half to even at a fixed number of places.  Spark's ``round``
rounds half up and ``bround`` works on the binary value, so both disagree with
decimal half-even rounding on values such as 14.125; scaling, ``rint`` and
scaling back does not.

Means of stored decimals (2 dp readings, integer counts) are taken over the
exact decimal sum, so the result does not depend on how rows were split
across partitions: a floating-point sum in a different order can flip a value
that sits on a rounding tie.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used to sum stored readings exactly.
SUM_DECIMAL = "decimal(38,6)"
# Below this many millionths, whole numbers of them are added up as such: two billion values can't overflow.
WHOLE_MILLIONTHS = 2.0**32


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double half to even at ``places`` decimals; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column as a decimal.

    Decimals take several times as long to add up as integers, so only values that are
    large or have more than six places are turned into decimals one by one.
    """
    c = F.col(c) if isinstance(c, str) else c
    millionths = F.rint(c * F.lit(1e6))
    whole = (F.abs(millionths) < F.lit(WHOLE_MILLIONTHS)) & (millionths / F.lit(1e6) == c)
    most = (F.sum(F.when(whole, millionths.cast("long"))).cast("decimal(20,0)") * F.lit(Decimal("0.000001"))).cast(SUM_DECIMAL)
    rest = F.sum(F.when(~whole, c.cast(SUM_DECIMAL)))
    return F.coalesce((most + rest).cast(SUM_DECIMAL), most, rest)


def rounded_ratio(total: Column, n: Column, places: int) -> Column:
    """An exact total over a count, rounded half to even at ``places`` decimals; NULL if the count is 0."""
    scaled = F.try_divide((total * F.lit(int(10**places))).cast("double"), n.cast("double"))
    return F.rint(scaled) / F.lit(float(10**places))


def exact_mean(c: Column | str, places: int | None = None) -> Column:
    """Mean over non-NULL values from an exact decimal sum.

    With ``places``, the mean is rounded half to even there; NULL when no value.
    """
    c = F.col(c) if isinstance(c, str) else c
    total = exact_sum(c)
    n = F.count(c)
    if places is None:
        return F.try_divide(total.cast("double"), n.cast("double"))
    return rounded_ratio(total, n, places)


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi], keeping NULL (``least``/``greatest`` alone skip NULLs)."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
