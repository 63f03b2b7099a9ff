"""Numeric parsing and exact rounding.

Ratios reported to two places are rounded in integer arithmetic, so that a value lying
exactly on a half is never pushed across by binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.text import strip_edges

_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def clean_amount(col: Column) -> Column:
    """Parse a typed amount: strip, decimal comma to dot, plain number or NULL.

    Spark's cast would accept ``1d``, ``NaN`` or ``Infinity``; the pattern rejects them.
    """
    text = F.regexp_replace(strip_edges(col), ",", ".")
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


_INT = "decimal(38,0)"


def div_round_half_away(num: Column, den: Column) -> Column:
    """``round(num / den)`` for integral columns, halves away from zero; NULL if den is 0.

    Works in DECIMAL(38,0), so scaled sums of money cannot overflow a LONG.
    """
    a, b = F.abs(num).cast(_INT), F.abs(den).cast(_INT)
    r = F.pmod(a, F.when(b != 0, b))
    q = ((a - r) / b).cast(_INT)
    rounded = q + F.when(2 * r >= b, 1).otherwise(0)
    negative = (num < 0) != (den < 0)
    return F.when(b != 0, F.when(negative, -rounded).otherwise(rounded).cast(_INT))


def to_decimal_places(unscaled: Column, places: int, precision: int) -> Column:
    """An integer count of 10^-places units as DECIMAL(precision, places), exactly."""
    step = F.lit(10 ** -places).cast(f"decimal({places + 1},{places})") if places else F.lit(1)
    return (unscaled.cast("decimal(30,0)") * step).cast(f"decimal({precision},{places})")


def percent(num: Column, den: Column, places: int = 2, precision: int = 5) -> Column:
    """``100 * num / den`` for counts, rounded half up, as DECIMAL; NULL when den is 0."""
    scaled = num.cast(_INT) * F.lit(100 * 10 ** places).cast(_INT)
    return to_decimal_places(div_round_half_away(scaled, den), places, precision)


def ratio_round(num: Column, den: Column, places: int, precision: int,
                num_scale: int = 0, den_scale: int = 0, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places``, as DECIMAL.

    ``num`` and ``den`` are exact values with the given decimal scales (0 for counts);
    both are turned into integers first, so the division is exact.
    """
    n = (num * (10 ** num_scale)).cast(_INT)
    d = (den * (10 ** den_scale)).cast(_INT)
    scaled = n * F.lit(factor * 10 ** (places + den_scale)).cast(_INT)
    unscaled = div_round_half_away(scaled, d * F.lit(10 ** num_scale).cast(_INT))
    return to_decimal_places(unscaled, places, precision)
