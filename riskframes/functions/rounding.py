"""One rounding rule for every published figure: half away from zero.

Spark's ``round`` and other engines disagree on a handful of binary doubles
that sit just below a tie, so the rule is spelled out with ``floor`` and the
same operation order everywhere: ``sign(x) * floor(abs(x) * 10^n + 0.5) / 10^n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, places: int) -> Column:
    """Round ``col`` to ``places`` decimals, ties away from zero; NULL stays NULL.

    ``-0.0`` is normalised to ``0.0`` so that sorted and hashed output is stable.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    magnitude = F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    signed = F.when(c < 0, -magnitude).otherwise(magnitude)
    # NaN and infinities pass through untouched; floor() would reject them.
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(signed == 0, F.lit(0.0)).when(finite, signed).otherwise(c)


def money_sum(col: Column | str) -> Column:
    """Cent-exact sum of amounts already rounded to two places, as a double.

    Summing as DECIMAL(38, 2) makes the total independent of row order and
    partitioning, which a double sum is not.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,2)")).cast("double")
