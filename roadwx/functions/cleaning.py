"""Text cleaning and lenient typing of raw text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwx.functions._util import as_col

# Edge characters removed by strip_field: ASCII white space (tab, line feed,
# vertical tab, form feed, carriage return, space), the information separators
# 0x1C-0x1F, next line 0x85 and no-break space 0xA0. Plain trim() removes only
# spaces, so the whole set is passed as trim characters.
EDGE_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"


def strip_field(c) -> Column:
    """Strip leading and trailing white space, including tab and no-break space."""
    return F.trim(as_col(c), F.lit(EDGE_WHITESPACE))


def null_if(c, sentinel: str) -> Column:
    """NULL when the text equals the sentinel exactly (case-sensitive), else the text."""
    return F.nullif(as_col(c), F.lit(sentinel))


def comma_number(c, data_type: str = "double", sentinel: str | None = "NA") -> Column:
    """Comma-decimal text to a number: every comma becomes a dot, junk gives NULL.

    ``1.234,5`` becomes ``1.234.5`` and therefore NULL, as does a value that
    overflows the target type.
    """
    text = as_col(c)
    if sentinel is not None:
        text = null_if(text, sentinel)
    return F.replace(text, F.lit(","), F.lit(".")).try_cast(data_type)


def safe_int(c) -> Column:
    """Text to INT, rounding decimal text half away from zero; junk and overflow give NULL.

    ``1.5`` gives 2 and ``1e2`` gives 100, where a direct cast would refuse both.
    """
    exact = as_col(c).try_cast("decimal(38,18)")
    return F.round(exact, 0).try_cast("int")


def to_double(c, strict: bool = False) -> Column:
    """Text to DOUBLE. Strict casts fail the job on bad text; lenient ones give NULL."""
    col = as_col(c)
    return col.cast("double") if strict else col.try_cast("double")


def flag(c) -> Column:
    """True when the text is the integer 1, false for other integers, NULL for '' or junk."""
    return safe_int(c) == F.lit(1)


def split_multivalue(c, sep: str = ";") -> Column:
    """Split a delimited text into distinct, stripped, non-empty values."""
    parts = F.split(as_col(c), F.lit(sep), -1)
    cleaned = F.transform(parts, lambda p: strip_field(p))
    return F.array_distinct(F.filter(cleaned, lambda p: p != F.lit("")))
