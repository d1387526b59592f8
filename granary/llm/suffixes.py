"""Suffix sorting by a difference cover modulo three."""

from __future__ import annotations

import numpy as np


def paired(high: np.ndarray, low: np.ndarray, low_values: int) -> np.ndarray:
    """One number for each pair that orders like the pair."""
    if int(high.max(initial=0)) >= (1 << 62) // low_values:
        high = np.unique(high, return_inverse=True)[1]
    return high * low_values + low


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a row of positive numbers, in sorted order.

    The suffixes at two of every three places are sorted by their first three
    numbers. These triples are named by rank, and where names repeat, the row of
    names is sorted the same way. The other suffixes follow from a number and a
    sorted rest, and both are merged.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), dtype=np.int64)
    padded = np.concatenate([text.astype(np.int64), np.zeros(4, dtype=np.int64)])
    values = int(padded.max()) + 1
    # An extra place at the end keeps the two thirds apart in the row of names.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = paired(paired(padded[sample], padded[sample + 1], values), padded[sample + 2], values)
    order = np.argsort(triples, kind="stable")
    names = np.empty(len(sample), dtype=np.int64)
    names[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if names.max() < len(names):
        order = suffix_order(names)
    sample = sample[order]
    rank = np.zeros(n + 4, dtype=np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < n]

    ranks = len(rank) + 1
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(paired(padded[rest], rank[rest + 1], ranks), kind="stable")]
    # How many sorted suffixes of the sample come before each of the rest.
    one, two = sample[sample % 3 == 1], sample[sample % 3 == 2]
    before = np.searchsorted(padded[one] * ranks + rank[one + 1], padded[rest] * ranks + rank[rest + 1])
    both = np.concatenate([two, rest])
    keys = paired(paired(padded[both], padded[both + 1], values), rank[both + 2], ranks)
    before += np.searchsorted(keys[: len(two)], keys[len(two) :])
    merged = np.empty(n, dtype=np.int64)
    places = before + np.arange(len(rest))
    merged[places] = rest
    free = np.ones(n, dtype=bool)
    free[places] = False
    merged[free] = sample
    return merged
