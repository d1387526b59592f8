"""A static range asymmetric numeral system for token ids.

All blocks share one table of frequencies that sum to 2**TABLE_BITS. Within a
block the ids are dealt to interleaved lanes, so that numpy codes one id of
every lane at a time. Each block has checkpoints, from which decoding can
start, and a checksum.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

TABLE_BITS = 18
LANES = 2048
CHECKPOINT_STEPS = 256
LOW = np.uint64(1 << 31)
HALF = np.uint64(32)
BITS = np.uint64(TABLE_BITS)
HEADER = struct.Struct("<4sQIIIQ")
MAGIC = b"ANS1"


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to 2**TABLE_BITS, at least 1 for each id that occurs."""
    counts = np.asarray(counts, dtype=np.int64)
    used = counts > 0
    size = 1 << TABLE_BITS
    if used.sum() > size:
        raise ValueError(f"more than {size} distinct ids")
    if not used.any():
        return np.zeros(len(counts), dtype=np.int64)
    freq = np.where(used, np.maximum(1, (counts * (size / counts.sum())).astype(np.int64)), 0)
    order = np.argsort(-freq, kind="stable")
    left = size - int(freq.sum())
    if left > 0:
        freq[order[0]] += left
    while left < 0:
        for i in order:
            taken = min(-left, int(freq[i]) // 2)
            freq[i] -= taken
            left += taken
            if left == 0 or freq[i] <= 1:
                break
    return freq


class BlockCodec:
    """Encodes and decodes blocks of ids with one table of frequencies."""

    def __init__(self, frequencies: np.ndarray):
        freq = np.asarray(frequencies, dtype=np.uint64)
        self._freq = freq
        self._start = np.cumsum(freq, dtype=np.uint64) - freq
        self._symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        """One block. Lanes are coded from the last step to the first, so that decoding runs forwards."""
        n = len(ids)
        state = np.full(LANES, LOW, dtype=np.uint64)
        words: list[np.ndarray] = []
        marks: list[tuple[int, np.ndarray]] = []
        written = 0
        for step in range(-(-n // LANES) - 1, -1, -1):
            now = ids[step * LANES : (step + 1) * LANES]
            freq, x = self._freq[now], state[: len(now)]
            full = x >= (freq << np.uint64(63 - TABLE_BITS))
            out = x[full]
            words.append(out.astype(np.uint32))
            written += len(out)
            x[full] = out >> HALF
            high, low = np.divmod(x, freq)
            state[: len(now)] = (high << BITS) + low + self._start[now]
            if step % CHECKPOINT_STEPS == 0:
                marks.append((written, state.copy()))
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, dtype=np.uint32)
        at = np.array([written - m for m, _ in marks[::-1]], dtype="<u8")
        states = np.concatenate([s for _, s in marks[::-1]]) if marks else np.zeros(0, dtype=np.uint64)
        body = at.tobytes() + states.astype("<u8").tobytes() + stream.astype("<u4").tobytes()
        return HEADER.pack(MAGIC, n, LANES, len(at), zlib.crc32(body), len(stream)) + body

    def decode(self, block: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a block, read from the nearest checkpoint before them."""
        magic, n, lanes, n_marks, checksum, n_words = HEADER.unpack_from(block)
        body = memoryview(block)[HEADER.size :]
        if magic != MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("damaged block")
        stop = n if stop is None else min(stop, n)
        if start >= stop:
            return np.zeros(0, dtype=np.uint32)
        at = np.frombuffer(body, "<u8", n_marks)
        states = np.frombuffer(body, "<u8", n_marks * lanes, n_marks * 8).reshape(n_marks, lanes)
        stream = np.frombuffer(body, "<u4", n_words, n_marks * 8 * (1 + lanes)).astype(np.uint64)
        mark = start // (lanes * CHECKPOINT_STEPS)
        state, read = states[mark].astype(np.uint64), int(at[mark])
        first = mark * CHECKPOINT_STEPS * lanes
        found = np.empty(stop - first, dtype=np.uint32)
        mask = np.uint64((1 << TABLE_BITS) - 1)
        for begin in range(first, stop, lanes):
            x = state[: min(lanes, n - begin)]
            slot = x & mask
            now = self._symbol[slot]
            x = self._freq[now] * (x >> BITS) + slot - self._start[now]
            short = np.flatnonzero(x < LOW)
            x[short] = (x[short] << HALF) | stream[read : read + len(short)]
            read += len(short)
            state[: len(x)] = x
            found[begin - first : begin - first + lanes] = now[: stop - begin]
        return found[start - first :]
