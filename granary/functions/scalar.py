"""Scalar column expressions shared by the operators.

All helpers return Spark ``Column`` expressions made of built-in functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from granary import config

# Whitespace stripped from text cells: ASCII blanks, tabs and line breaks, the
# information separators U+001C-U+001F, next line U+0085, no-break space
# U+00A0, ogham space U+1680, the spaces U+2000-U+200A, line and paragraph
# separators U+2028-U+2029, narrow no-break space U+202F, medium mathematical
# space U+205F and ideographic space U+3000.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, tabs and no-break spaces included.

    A character-set trim, not a regular expression, so it stays cheap even
    when the optimizer evaluates it more than once.
    """
    return F.trim(_col(c), F.lit(WHITESPACE))


def nonempty(c: Column | str) -> Column:
    """True when the value is present and not the empty string."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def first_non_empty(*cols: Column | str) -> Column:
    """First argument that is neither NULL nor the empty string, else NULL."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])


def to_int(c: Column | str) -> Column:
    """The text as an optionally signed integer, blanks around allowed; NULL if it is not one."""
    return strip_ws(c).try_cast("int")


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed integer, blanks around allowed."""
    return to_int(c).isNotNull()


def fitting(c: Column | str, kind: str, name: str | None = None) -> Column:
    """Cast to a decimal type; a number outside its range stops the job instead of turning into NULL."""
    name, c = name or c, _col(c)
    cast = c.try_cast(kind)
    return F.when(c.isNotNull() & cast.isNull(), F.raise_error(F.lit(f"{name} does not fit its column"))).otherwise(cast)


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]. Like SQL LEAST/GREATEST, a NULL input yields ``lo``."""
    return F.least(F.lit(hi), F.greatest(F.lit(lo), c))


def round_dec(c: Column, places: int) -> Column:
    """Round half away from zero after pinning the value to 10 decimal places.

    Doubles are first cast to ``decimal(28,10)`` so that binary noise such as
    ``11.799999999999999`` rounds as the decimal value it stands for.
    """
    return F.round(c.cast("decimal(28,10)"), places)


def bround_dec(c: Column, places: int) -> Column:
    """Round half to even after pinning the value to 10 decimal places."""
    return F.bround(c.cast("decimal(28,10)"), places)


def risk_level(score: Column | str) -> Column:
    """Level band of a (rounded) risk score; NULL stays NULL."""
    s = _col(score)
    low, medium, high = config.LEVEL_BOUNDS
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < low, "low")
        .when(s < medium, "medium")
        .when(s < high, "high")
        .otherwise("critical")
    )
