"""Weather-code labels and day/night phase."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwx.functions._util import as_col
from roadwx.schemas import WMO_LABELS, WMO_UNKNOWN


def _label_map(labels: dict[int, str]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in sorted(labels.items())))


def wmo_label(code, labels: dict[int, str] | None = None, fallback: str | None = WMO_UNKNOWN,
              fallback_prefix: str | None = None) -> Column:
    """Label an integer weather code through a literal map.

    With ``fallback`` every unknown code and NULL gets that text; with
    ``fallback_prefix`` an unknown code gets ``<prefix><code>`` instead.
    """
    code_col = as_col(code)
    found = F.try_element_at(_label_map(labels or WMO_LABELS), code_col)
    if fallback_prefix is not None:
        return F.coalesce(found, F.concat(F.lit(fallback_prefix), code_col.cast("string")))
    return F.coalesce(found, F.lit(fallback))


def day_phase(epoch, sunrise, sunset) -> Column:
    """'Día' when sunrise <= t <= sunset, '?' when a bound is NULL or 0, else 'Noche'."""
    t, rise, set_ = as_col(epoch), as_col(sunrise), as_col(sunset)
    unknown = rise.isNull() | set_.isNull() | (rise == 0) | (set_ == 0)
    return (F.when(unknown, F.lit("?"))
            .when((t >= rise) & (t <= set_), F.lit("Día"))
            .otherwise(F.lit("Noche")))


def day_phase_from_flag(is_day) -> Column:
    """'Día' when the day flag is 1, 'Noche' for anything else."""
    return F.when(as_col(is_day) == 1, F.lit("Día")).otherwise(F.lit("Noche"))
