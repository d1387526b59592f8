"""Packs documents into as few sequences as possible, cutting only those that exceed one.

Only lengths decide where pieces go, and there are no more of them than tokens in a
sequence. So the plan is made from the number of pieces of each length, whatever the
size of the corpus. Large lengths are parted into groups of about equal numbers and
rounded up to the largest of their group. For these few sizes, column generation
finds how often to use which mix. Actual pieces then take the places, and small
ones fill the space left, largest first, each where it leaves the least.

The plan is a list of runs: pieces of one length, by their numbers, that go to
successive sequences. Each task looks up its own pieces there.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.common import stored
from granary.llm.tokens import text_encoder

LARGE = 1 / 8  # of a sequence: longer pieces are large
SIZES = (16, 24, 40)  # groups of large lengths; the number that needs the fewest sequences is taken
ROUNDS = 500  # of column generation, at most


def best_mix(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The mix of sizes within the capacity that has the highest price."""
    best = np.zeros(capacity + 1)
    chosen: list[np.ndarray] = []
    for _ in range(int(capacity // sizes.min())):  # one piece more each time
        options = np.full((len(sizes), capacity + 1), -np.inf)
        for i, size in enumerate(sizes):
            options[i, size:] = best[: capacity + 1 - size] + prices[i]
        pick = options.argmax(0)
        better = options[pick, np.arange(capacity + 1)] > best + 1e-12
        chosen.append(np.where(better, pick, -1))
        best = np.where(better, options[pick, np.arange(capacity + 1)], best)
        if not better.any():
            break
    mix, left = np.zeros(len(sizes), dtype=np.int64), capacity
    for pick in reversed(chosen):
        if pick[left] >= 0:
            mix[pick[left]] += 1
            left -= sizes[pick[left]]
    return mix, float(prices @ mix)


def mixes(sizes: np.ndarray, numbers: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """Mixes of sizes and how often to use each, so that all pieces but a few take the fewest sequences."""
    basis = np.diag(capacity // sizes).astype(float)
    times = numbers / np.diag(basis)
    for _ in range(ROUNDS):
        mix, price = best_mix(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))), capacity)
        if price <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, mix.astype(float))
        limits = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        out = int(limits.argmin())
        times = np.maximum(times - limits[out] * change, 0)
        times[out], basis[:, out] = limits[out], mix
    for i in np.flatnonzero(times >= 1):
        yield basis[:, i].astype(np.int64), int(times[i] + 1e-9)


class Plan:
    """Runs of pieces: length, number of the first, how many go to each sequence, first sequence, offset there."""

    def __init__(self, numbers: np.ndarray, capacity: int, sizes: int):
        self.capacity = capacity
        self.left = numbers.copy()  # pieces of each length without a place
        self._taken = np.zeros_like(numbers)
        self._runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._space: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of sequences
        self._open = np.zeros(capacity + 1, dtype=bool)
        self._mix_large(sizes)
        for length in range(capacity, 0, -1):
            self._best_fit(length)
        self.runs = np.array(sorted(self._runs), dtype=np.int64).reshape(-1, 5)

    def _place(self, length: int, each: int, first: int, sequences: int, offset: int) -> None:
        self._runs.append((length, int(self._taken[length]), each, first, offset))
        self._taken[length] += each * sequences
        self.left[length] -= each * sequences

    def _free(self, space: int, first: int, sequences: int) -> None:
        if sequences and space:
            self._space[space].append((first, sequences))
            self._open[space] = True

    def _mix_large(self, sizes: int) -> None:
        lengths = np.flatnonzero(self.left)
        lengths = lengths[lengths > self.capacity * LARGE][::-1]
        if not len(lengths):
            return
        rank = np.cumsum(self.left[lengths]) - self.left[lengths]
        group = rank * sizes // self.left[lengths].sum()
        groups = [lengths[group == g] for g in np.unique(group)]
        largest = np.array([g[0] for g in groups])
        for mix, times in mixes(largest, np.array([self.left[g].sum() for g in groups]), self.capacity):
            times = min([times, *(self.left[g].sum() // n for g, n in zip(groups, mix) if n)])
            parts = [(self.sequences, int(times), 0)]  # first sequence, sequences, tokens in each
            self.sequences += int(times)
            for members in (g for g, n in zip(groups, mix) for _ in range(n)):
                filled = []
                while parts:
                    first, sequences, used = parts.pop()
                    length = int(members[np.argmax(self.left[members] > 0)])
                    n = min(sequences, int(self.left[length]))
                    self._place(length, 1, first, n, used)
                    filled.append((first, n, used + length))
                    if n < sequences:
                        parts.append((first + n, sequences - n, used))
                parts = filled
            for first, sequences, used in parts:
                self._free(self.capacity - used, first, sequences)

    def _best_fit(self, length: int) -> None:
        while (n := int(self.left[length])) > 0:
            space = length + int(np.argmax(self._open[length:]))
            if self._open[space]:
                first, sequences = self._space[space].pop()
                self._open[space] = bool(self._space[space])
            else:
                space = self.capacity
                first, sequences = self.sequences, -(-n // (space // length))
                self.sequences += sequences
            # After one piece, the same sequence has the least space that is enough.
            each = min(space // length, n)
            full = min(sequences, n // each)
            self._place(length, each, first, full, self.capacity - space)
            self._free(space - each * length, first, full)
            self._free(space, first + full, sequences - full)

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, each known by its length and its number among those of this length."""
        key = self.runs[:, 0] << 44 | self.runs[:, 1]
        _, start, each, first, offset = self.runs[np.searchsorted(key, length << 44 | number, side="right") - 1].T
        return first + (number - start) // each, offset + (number - start) % each * length


def fewest_sequences(numbers: np.ndarray, capacity: int) -> Plan:
    """The best plan for ``numbers[length]`` pieces of each length."""
    return min((Plan(numbers, capacity, sizes) for sizes in SIZES), key=lambda plan: plan.sequences)


def sequence_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's token ids with ``end_id`` after them, cut every ``capacity`` tokens.

    Returns doc_id, piece (from 0), start, length and ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers). A null text is an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, end_id)
        for batch in batches:
            ids, n = encoder.encode(batch.column(1).to_pylist())
            pieces = -(-n // capacity)
            doc = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(n[doc] - piece * capacity, capacity)
            data, ends = memoryview(ids.astype("<u4")).cast("B"), np.cumsum(length) * 4
            crc = [zlib.crc32(data[end - 4 * size : end]) for end, size in zip(ends.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_tightly(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``capacity``.

    All other columns are kept. Repeated rows are pieces of their own. Offsets in a
    sequence start at 0 and leave no gap.
    """

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column(at).to_numpy()
            order = np.argsort(length, kind="stable")
            number = np.empty(len(batch), dtype=np.int64)
            number[order] = np.arange(len(batch)) - np.searchsorted(length[order], length[order]) + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            yield batch.append_column("_part", pa.array(np.full(len(batch), part))).append_column("_number", pa.array(number))

    names = pieces.columns
    at = names.index("length")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # Written once: the numbers hold for this order of the rows only.
    rows = stored(pieces.mapInArrow(numbered, f"{columns}, _part long, _number long"), "numbered-pieces")
    parts = stored(rows.groupBy("_part", "length").agg(F.count("*").alias("_n")), "lengths")
    numbers = np.zeros(capacity + 1, dtype=np.int64)
    for r in parts.groupBy("length").agg(F.sum("_n").alias("n")).collect():  # at most one row for each length
        numbers[r["length"]] = r["n"]
    plan = fewest_sequences(numbers, capacity)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.places(batch.column("length").to_numpy(), batch.column("_number").to_numpy())
            yield batch.select(names).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    rows = rows.join(parts.select("_part", "length", before.alias("_before")), ["_part", "length"])
    rows = rows.withColumn("_number", F.col("_number") + F.col("_before")).select(*names, "_number")
    return rows.mapInArrow(placed, f"{columns}, sequence_id long, offset long")
