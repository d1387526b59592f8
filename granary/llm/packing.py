"""Packing of documents into training windows of equal capacity.

Documents are cut where they fill a window. What is left over is dealt to
groups of bounded size, and each group is split into near-equal windows by
Karmarkar-Karp differencing: the two partial partitions with the largest
imbalance are merged, heavy windows of one onto light windows of the other.
A group takes one more share of windows for as long as one exceeds the capacity.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.common import stored
from granary.llm.token_files import binaries
from granary.llm.tokens import text_encoder

# Documents whose remainders are packed together.
GROUP_DOCUMENTS = 250


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Cut each document's ids into pieces that fill a window, and at most two shorter ones.

    Returns doc_id, start, length, doc_tokens and ids (little-endian unsigned
    32-bit). A null text is an empty one and gives a piece with the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, end_id)
        for batch in batches:
            ids, n = encoder.encode(batch.column(1).to_pylist())
            rest = n % capacity
            # full windows, then the remainder, halved where it is over half a window
            pieces = n // capacity + (rest > 0) + (rest > capacity // 2)
            doc = np.repeat(np.arange(len(n)), pieces)
            order = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            full = (n // capacity)[doc]
            start = np.minimum(order, full) * capacity + np.where(order > full, capacity // 2, 0)
            stop = np.append(start[1:], 0)
            last = order == pieces[doc] - 1
            stop[last] = n[doc[last]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(stop - start), pa.array(n[doc]), binaries(ids.astype("<u4"), stop - start)],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def differencing(sizes: list[int], windows: int) -> list[tuple[int, tuple[int, ...]]]:
    """Split ``sizes`` into near-equal windows: (sum, positions) of each that isn't empty, heaviest first."""
    heap = [(-size, i, [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    for made in range(len(sizes), 2 * len(sizes) - 1):
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        # Both run from heavy to light. Windows that don't fit beside each other are joined, light onto heavy.
        joined = max(0, len(one) + len(other) - windows)
        merged = one[: len(one) - joined] + other[: len(other) - joined]
        merged += [(a + b, p + q) for (a, p), (b, q) in zip(one[len(one) - joined :], reversed(other[len(other) - joined :]))]
        merged.sort(reverse=True)
        lightest = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (lightest - merged[0][0], made, merged))
    return heap[0][2] if heap else []


def near_equal_windows(sizes: list[int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """The fewest windows, in steps of a hundredth, that differencing fills within the capacity."""
    windows = -(-sum(sizes) // capacity)
    while (found := differencing(sizes, windows)) and found[0][0] > capacity:
        windows += windows // 128 + 1
    return found


def pack(pieces: DataFrame, capacity: int, n_documents: int) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``capacity``.

    All other columns are kept. Offsets in a sequence start at 0 and leave no gap.
    """
    groups = max(1, n_documents // GROUP_DOCUMENTS)
    # Written first: both branches below read the pieces, and texts must not be encoded twice.
    numbered = stored(pieces.withColumn("sequence_id", F.monotonically_increasing_id()), "pieces")
    full = numbered.where(F.col("length") == capacity).withColumn("sequence_id", F.col("sequence_id") * 2).withColumn("offset", F.lit(0).cast("long"))
    rest = numbered.where(F.col("length") < capacity).withColumn("sequence_id", F.col("sequence_id") % groups)

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        window, offset = np.zeros(len(group), dtype=np.int64), np.zeros(len(group), dtype=np.int64)
        sizes = group["length"].tolist()
        for number, (_, members) in enumerate(near_equal_windows(sizes, capacity)):
            at = 0
            for i in members:
                window[i], offset[i] = number, at
                at += sizes[i]
        return group.assign(sequence_id=((group["sequence_id"] * (1 << 24)) + window) * 2 + 1, offset=offset)

    return full.unionByName(rest.groupBy("sequence_id").applyInPandas(packed, full.schema))
