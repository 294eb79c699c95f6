"""Number parsing and exact rounding.

Ratios and means are computed in decimal arithmetic and rounded half away
from zero, then turned into doubles, so ``23 / 80 * 100`` gives 28.8 and not
the 28.7 that binary floating point produces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedline.functions.text import WHITE_SPACE

# A plain decimal number: optional sign, digits with an optional point.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

WIDE = "decimal(38,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _plain(s: Column) -> Column:
    """A stripped plain decimal number; null for exponents, too many digits and anything else."""
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast(WIDE))


def parse_amount(c, dtype: str = "decimal(16,2)") -> Column:
    """Indian amounts: drop the rupee sign and commas; a trailing L or l means lakh.

    ``12,34,567`` is 1234567, ``₹ 45.5 L`` is 4550000; anything else
    (``1.2 Cr``, ``n/a``, ``1e5``, empty, null) is null.
    """
    s = F.btrim(F.translate(_col(c), "₹,", ""), F.lit(WHITE_SPACE))
    lakh = F.btrim(F.substring(s, 1, F.greatest(F.length(s) - 1, F.lit(0))), F.lit(WHITE_SPACE))
    val = F.when(s.endswith("L") | s.endswith("l"), _plain(lakh) * F.lit(100000)).otherwise(_plain(s))
    return val.try_cast(dtype)


def coerce_units(c) -> Column:
    """Unit counts: commas removed, numbers truncated toward zero, anything else 0."""
    s = F.btrim(F.replace(_col(c), F.lit(","), F.lit("")), F.lit(WHITE_SPACE))
    return F.coalesce(_plain(s).try_cast("int"), F.lit(0))


def parse_days(c) -> Column:
    """Plain decimal day counts rounded half up to an integer; anything else null."""
    return F.round(_plain(F.btrim(_col(c), F.lit(WHITE_SPACE))), 0).try_cast("int")


def ratio(num, den, scale: int, times: int = 1, operand: str = "decimal(22,0)") -> Column:
    """round(times × num ÷ den, scale) in exact decimals, half away from zero.

    ``operand`` is the decimal type both sides are cast to; the default suits
    whole numbers and keeps 16 digits after the point in the quotient. A zero
    or null divisor gives null. The result is a double.
    """
    n = (_col(num).cast(operand) * F.lit(times)).cast(operand)
    d = _col(den).cast(operand)
    q = F.when(d != 0, n / d)
    return F.round(q, scale).cast("double")


def mean_rounded(total, count, scale: int, divide_by: int = 1) -> Column:
    """round(total ÷ (count × divide_by), scale) exactly; null when count is 0."""
    return ratio(total, _col(count) * F.lit(divide_by), scale)


def round_half_away(c, scale: int) -> Column:
    """Round a double half away from zero through its exact decimal value."""
    return F.round(_col(c).cast("decimal(38,10)"), scale).cast("double")
