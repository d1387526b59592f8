"""Token counts of documents under a unigram model, without their tokens.

The model gives each piece of a vocabulary a probability by its rank. The most
likely split of a word is found from left to right: the best score up to a
character is that of an earlier character plus the piece between them. New
words go through a trie, so that words with a common beginning share its scores.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.tokens import WordTable, in_a_row

WORDS = re.compile(r" *[^ .,;:!?]+|[.,;:!?]+| +")
# Score of one byte of a character that no piece holds.
BYTE_SCORE = -20.0


class UnigramCounter:
    """Counts the pieces in the best split of each word."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)

    def counts(self, words: list[str]) -> list[int]:
        """Pieces of each word. In sorted order the words are the paths of a trie, depth first."""
        found = [0] * len(words)
        score, pieces, before = [0.0], [0], ""
        for i in sorted(range(len(words)), key=words.__getitem__):
            word = words[i]
            shared = 0
            while shared < min(len(before), len(word)) and before[shared] == word[shared]:
                shared += 1
            del score[shared + 1 :], pieces[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "replace"))
                best, n = score[end - 1] + size * BYTE_SCORE, pieces[end - 1] + size
                for start in range(max(0, end - self._longest), end):
                    own = self._scores.get(word[start:end])
                    if own is not None and score[start] + own > best:
                        best, n = score[start] + own, pieces[start] + 1
                score.append(best)
                pieces.append(n)
            found[i], before = pieces[-1], word
        return found


def ranked_scores(model_path: str) -> dict[str, float]:
    """Log-probabilities of a model file's pieces: falling with the rank by Zipf's law."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto()
    with open(model_path, "rb") as f:
        model.ParseFromString(f.read())
    pieces = [p.piece.replace("▁", " ") for p in model.pieces if p.type == 1]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


@functools.lru_cache(maxsize=2)
def word_counts(model_path: str) -> WordTable:
    """The worker's table of counted words for this model file."""
    counter = UnigramCounter(ranked_scores(model_path))
    return WordTable(lambda words: in_a_row([np.array([n], dtype=np.uint32) for n in counter.counts(words)]))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_words and n_tokens of each document; a null or empty text has none of either."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_counts(model_path)
        for batch in batches:
            rows: list[int] = []
            words = np.zeros(len(batch), dtype=np.int64)
            for i, text in enumerate(batch.column(1).to_pylist()):
                rows.extend(map(table.__getitem__, WORDS.findall(text or "")))
                words[i] = len(rows)
            total = np.concatenate([[0], np.cumsum(table.ids(rows)[0], dtype=np.int64)])[words]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(words, prepend=0)), pa.array(np.diff(total, prepend=0))], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_words long, n_tokens long")
