"""Money as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(c: Column | str, precision: int = 18) -> Column:
    """A money amount as ``decimal(precision, 2)``, rounded half away from zero.

    Loose CSV readers leave money as binary floating point. Sums of decimals
    do not depend on partition order, so a segment threshold such as 100.00
    cannot flip between runs. The cast rounds the shortest decimal form of the
    double half up, so 48.37 stays 48.37. The wide intermediate type keeps all
    digits of a double, so an amount is rounded only once. An amount out of
    range gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.try_cast("decimal(38,18)"), 2).try_cast(f"decimal({precision},2)")


def exact_rounded_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, exactly.

    ``num`` may carry at most ``places`` decimals and ``den`` is a count.
    Decimal division in Spark rounds the quotient at scale 6 first, so
    rounding it again could cross a half; here the quotient stays integral:
    with N = num * 10^places, the result is sign(N) * floor((2|N| + den) /
    2den) / 10^places, the floor taken exactly through ``pmod``. NULL when
    ``den`` is 0.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    scaled = (num.cast("decimal(38,10)") * F.lit(10**places)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(scaled) * F.lit(2) + d
    b = d * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when(scaled < 0, -q).otherwise(q)
    return F.when(d > 0, (signed / F.lit(10**places)).cast(f"decimal(38,{places})"))
