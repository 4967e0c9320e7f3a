"""Share of an amount prorated by a weight, as ledger postings compute it.

Both variants are plain column expressions, so they stay inside whole-stage
code generation; no Python runs per row. Money is a signed long in thousandths
of the currency.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _dbl(c: Column) -> Column:
    return c.cast("double")


def share_legacy(weight: Column, total: Column, amount: Column) -> Column:
    """Share with the ledger's historical rounding, step by step in doubles.

    x = ((w / t) * a) / 1000 is the share in currency units and h = x * 100 the
    same in hundredths. The hundredth goes up (towards +infinity) when
    h * 10 - floor(h) * 10 exceeds 4, otherwise it is cut; the result is scaled
    back to thousandths and truncated toward zero. This is neither half-up
    rounding nor exact: (1, 1, 2010) gives 2009 and (1, 1, -15) gives -10.
    NULL when the total is 0.
    """
    x = ((_dbl(weight) / _dbl(total)) * _dbl(amount)) / F.lit(1000.0)
    h = x * F.lit(100.0)
    floor_h = _dbl(F.floor(h))
    ceil_h = _dbl(F.ceil(h))
    rounded = (
        F.when(h * F.lit(10.0) - floor_h * F.lit(10.0) > F.lit(4.0), ceil_h / F.lit(100.0))
        .otherwise(floor_h * F.lit(10.0) / F.lit(1000.0))
    )
    return F.when(total != 0, (rounded * F.lit(1000.0)).cast("long"))


def share_exact(weight: Column, total: Column, amount: Column) -> Column:
    """Share with the same threshold as :func:`share_legacy`, in exact integers.

    With v = w * a / t and f = floor(v / 10) * 10, the share is f + 10 when
    v - f > 4, else f. The rational is never formed: numerator and denominator
    are cross-multiplied in DECIMAL(38, 0), where a long product cannot
    overflow. NULL when the total is 0.
    """
    sign = F.when(total < 0, F.lit(-1)).otherwise(F.lit(1)).cast(_DEC)
    num = weight.cast(_DEC) * amount.cast(_DEC) * sign
    unit = total.cast(_DEC) * sign
    den = unit * F.lit(10).cast(_DEC)
    rem = num % den  # truncating remainder: takes the sign of num
    quot = ((num - rem) / den).cast(_DEC)  # exact: num - rem is a multiple of den
    floor_q = F.when(rem < 0, quot - F.lit(1).cast(_DEC)).otherwise(quot)
    floor_r = F.when(rem < 0, rem + den).otherwise(rem)
    bump = F.when(floor_r > unit * F.lit(4).cast(_DEC), F.lit(10)).otherwise(F.lit(0))
    return F.when(total != 0, (floor_q * F.lit(10).cast(_DEC) + bump.cast(_DEC)).cast("long"))


def share(weight: Column, total: Column, amount: Column, rounding: str = "legacy") -> Column:
    """Dispatch on the rounding option (``"legacy"`` or ``"exact"``)."""
    if rounding == "legacy":
        return share_legacy(weight, total, amount)
    if rounding == "exact":
        return share_exact(weight, total, amount)
    raise ValueError(f"unknown rounding {rounding!r}")
