"""Rounding rules for place keys and the text form of coordinates.

Three rules meet in the weather join and must stay distinct:

* ``grid_key``: the join key, ``round(x * 100) / 100`` on doubles, half away from zero;
* ``request_coordinate``: the place sent to the weather service, an exact decimal
  rounded half away from zero (``-16.025`` gives ``-16.03``);
* ``response_coordinate``: the place the service answered with, rounded the way
  a correctly rounded binary float is (``-48.125`` gives ``-48.12``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwx.functions._util import as_col


def grid_key(c, digits: int = 2) -> Column:
    """Round a DOUBLE to a grid of 10**-digits with ``round(x * 10**d) / 10**d``.

    ``round(x, 2)`` is not used on purpose: it rounds the decimal repr of the
    double and disagrees with the scaled form on some ties.
    """
    scale = float(10 ** digits)
    return F.round(as_col(c) * F.lit(scale), 0) / F.lit(scale)


def request_coordinate(c) -> Column:
    """Comma-decimal text to an exact DECIMAL(10,6), rounded half away from zero to 2 places.

    Unreadable text gives NULL.
    """
    exact = F.replace(as_col(c), F.lit(","), F.lit(".")).try_cast("decimal(10,6)")
    return F.round(exact, 2).cast("decimal(10,2)")


_SCALE_LARGE = 2 ** 52   # makes every double with 1 <= |x| < 2048 an exact integer
_SCALE_SMALL = 2 ** 60   # same for 2**-8 <= |x| < 1


def response_coordinate(c) -> Column:
    """Round a DOUBLE to 2 places by its exact binary value (ties only on binary halves, to even).

    Spark's ``bround`` rounds the shortest decimal repr, which differs from the
    exact value only when that repr is itself a tie such as ``-16.025``. Those
    cases are settled by comparing the double, scaled to an exact integer,
    with the tie in exact decimal arithmetic.
    """
    x = as_col(c)
    repr_text = x.cast("string")
    is_tie_repr = repr_text.rlike(r"^-?[0-9]+\.[0-9][0-9]5$") & (F.abs(x) < F.lit(2048.0))
    tie = repr_text.try_cast("decimal(20,3)")
    small = F.abs(x) < F.lit(1.0)
    scale_d = F.when(small, F.lit(float(_SCALE_SMALL))).otherwise(F.lit(float(_SCALE_LARGE)))
    scale_dec = F.when(small, F.lit(Decimal(_SCALE_SMALL))).otherwise(F.lit(Decimal(_SCALE_LARGE)))
    scaled_x = (x * scale_d).try_cast("long").cast("decimal(38,0)") * F.lit(Decimal(1000))
    scaled_tie = (tie * F.lit(Decimal(1000))).cast("decimal(38,0)") * scale_dec
    below = F.floor(tie * F.lit(Decimal(100))).cast("decimal(38,0)") / F.lit(Decimal(100))
    tie_rounded = (
        F.when(scaled_x == scaled_tie, F.bround(tie, 2))
        .when(scaled_x > scaled_tie, below + F.lit(Decimal("0.01")))
        .otherwise(below)
    ).cast("double")
    rounded = F.when(is_tie_repr, tie_rounded).otherwise(F.bround(x, 2))
    # Rounding a small negative value to zero keeps the sign, as float rounding does.
    return F.when((rounded == 0) & (x < 0), F.lit(-0.0)).otherwise(rounded)


def float_text(c) -> Column:
    """Shortest float form of a number: ``-7.3``, ``-48.0``, ``-22.78``."""
    return as_col(c).cast("double").cast("string")
