"""Packing into the fewest sequences: every token once, no gap, close to the least possible number."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from granary.llm.best_fit import fewest_sequences, pack_tightly, sequence_pieces

SCHEMA = "doc_id long, text string, length string, _n string"
TOKENIZER = "word_bpe_49k.json"


def test_sequences_are_nearly_full():
    rng = np.random.default_rng(0)
    cases = [(rng.integers(1300, 1420, 50_000), 1.01), (np.clip(rng.lognormal(6, 1, 50_000), 1, 4096).astype(int), 1.002), (np.full(300, 1366), 1.5), (np.array([4096, 1]), 2), (np.zeros(0, int), 1)]
    for lengths, excess in cases:
        plan = fewest_sequences(np.bincount(lengths, minlength=4097), 4096)
        assert plan.sequences <= np.ceil(lengths.sum() / 4096) * excess
        assert plan.left.sum() == 0


@pytest.mark.parametrize("capacity", [7, 64])
def test_each_token_has_one_place(spark, capacity):
    from tokenizers import Tokenizer

    # Texts made up for the test: empty, null, one of many pieces, repeated, blanks alone.
    texts = ["a few words", None, "", "long " * 900, "a few words", "   x", *("word " * n for n in range(40))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(0, texts[0], None, None)], SCHEMA).repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    library = Tokenizer.from_file(path)
    rows = pack_tightly(sequence_pieces(docs, path, 1, capacity), capacity).collect()
    expected = []
    for i, text in [*enumerate(texts), (0, texts[0])]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[start : start + capacity], "<u4")
            expected.append((i, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    assert pack_tightly(sequence_pieces(spark.createDataFrame([], SCHEMA), path, 1, 64), 64).count() == 0
