"""Rows that share a bucket, dealt to tasks in whole groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_chunks(places: DataFrame, members: str, member_id: str, rows: int) -> DataFrame:
    """Add chunk, low and high: large buckets are cut into chunks of about ``rows`` members.

    ``members`` names the column with the bucket's size. Each chunk meets every
    chunk of its bucket once, itself included; ``low`` and ``high`` name the two.
    """
    chunks = F.ceil(F.col(members) / rows).cast("int")
    places = places.withColumn("chunk", F.pmod(F.xxhash64(member_id), chunks).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), chunks - 1), lambda other: F.struct(F.least("chunk", other).alias("low"), F.greatest("chunk", other).alias("high")))
    return places.withColumn("meet", F.explode(meets)).select("*", "meet.low", "meet.high").drop("meet")


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of complete groups, of about ``rows`` rows or one larger group."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        count += len(batch)
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        last = np.ones(len(table), dtype=bool)
        for key in keys:
            last &= pc.equal(table[key], table[key][-1]).to_numpy()
        cut = int(np.argmin(last[::-1])) if not last.all() else len(table)
        if cut < len(table):
            yield table.slice(0, len(table) - cut).combine_chunks()
            held, count = table.slice(len(table) - cut).to_batches(), cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new group begins, with the number of rows at the end."""
    new = np.zeros(len(table), dtype=bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), len(table))
