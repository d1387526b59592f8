"""Column-level helpers built from Spark's built-in functions (no Python UDFs)."""

from granary.functions.scalar import (
    bround_dec,
    clamp,
    first_non_empty,
    fitting,
    is_integer_text,
    nonempty,
    risk_level,
    round_dec,
    strip_ws,
    to_int,
)

__all__ = [
    "bround_dec",
    "clamp",
    "first_non_empty",
    "fitting",
    "is_integer_text",
    "nonempty",
    "risk_level",
    "round_dec",
    "strip_ws",
    "to_int",
]
