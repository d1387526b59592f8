"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_order(
    df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str], last: bool = False
) -> DataFrame:
    """One row per key: the values of the row that comes first (or last) by ``order``.

    An aggregation with ``min_by``/``max_by`` on a struct, so rows are combined
    map-side before the shuffle and a hot key never gathers in one window
    partition. ``order`` must be unique within a key for a deterministic pick.
    """
    pick = F.max_by if last else F.min_by
    agg = pick(F.struct(*values), F.struct(*order)).alias("_pick")
    return df.groupBy(*key).agg(agg).select(*key, *[F.col("_pick." + v).alias(v) for v in values])
