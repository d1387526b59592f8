"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-pair merges never cross a word boundary, so a text's ids are the ids of
its words in a row. A worker keeps the ids of the words it has met and hands
only new words to the tokenizers library.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Sequence

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# White space other than the six ASCII characters, and the opening of special
# tokens: texts that hold any of these are encoded in one piece.
UNSAFE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]|<\\|")
# A run of Latin letters up to a blank or stop, the stops after it, or any other
# run without white space. One blank joins the word after it, other white space
# stands alone; some tokenizers drop all of it.
LETTERS = "[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u017f]"
WORD = rf"{{0}}{LETTERS}+(?![^ \t-\r.,;:!?])|[.,;:!?]+(?![^ \t-\r])|{{0}}[^ \t-\r]+"
WITH_SPACES = re.compile(WORD.format("[ ]?") + r"|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
WITHOUT_SPACES = re.compile(WORD.format(""))
# Memory that a worker's table of words may take before it starts a new one, and
# what a word takes besides its characters: the string, its number, its place in
# the table and its ids.
TABLE_BYTES = 110_000_000
WORD_BYTES = 170


def in_a_row(arrays: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in one array, where those of each word start, and how many they are."""
    lengths = np.fromiter(map(len, arrays), np.int64, len(arrays))
    return np.concatenate([np.zeros(0, dtype=np.uint32), *arrays]), np.cumsum(lengths) - lengths, lengths


class WordTable(dict):
    """Row numbers of words in a table of ids; an unknown word gets the next row.

    ``encode`` gives the ids of a list of words in the form of ``in_a_row``. The
    first rows hold one of ``ends`` each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]], ends: Sequence[int] = ()):
        super().__init__()
        self._encode = encode
        self._ends = np.array(ends, dtype=np.uint32)
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self._new: list[str] = []
        self._bytes = 0
        self._rows = len(self._ends)
        self._flat = self._ends
        self._starts, self._lengths = np.arange(self._rows), np.ones(self._rows, dtype=np.int64)

    def __missing__(self, word: str) -> int:
        row = self[word] = self._rows
        self._rows += 1
        self._new.append(word)
        self._bytes += WORD_BYTES + 2 * len(word)
        return row

    def ids(self, rows: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these rows in a row, and how many each row gave."""
        if self._new:
            flat, starts, lengths = self._encode(self._new)
            self._starts = np.concatenate([self._starts, starts + len(self._flat)])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._flat = np.concatenate([self._flat, flat])
            self._new = []
        index = np.asarray(rows, dtype=np.int64)
        n = self._lengths[index]
        at = np.repeat(self._starts[index] - np.cumsum(n) + n, n) + np.arange(n.sum())
        ids = self._flat[at]
        if self._bytes > TABLE_BYTES:
            self._reset()
        return ids, n


class TextEncoder:
    """Encodes texts with a tokenizer file and closes each with ``end_id``."""

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        suffix = spec["model"].get("end_of_word_suffix")
        self._split = (WITHOUT_SPACES if suffix else WITH_SPACES).findall
        # Words of letters alone are encoded as one text: their last piece has the
        # suffix, or their first piece has the blank that came with them. The capital
        # I with a dot is left out: in lower case its dot is a character by itself.
        self._letters = re.compile(("" if suffix else " ") + f"(?!.*\u0130){LETTERS}{{1,99}}").fullmatch
        self._blank = " " if suffix else ""
        vocabulary = self._tokenizer.get_vocab()
        self._edge = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._edge[[i for token, i in vocabulary.items() if (token.endswith(suffix) if suffix else token.startswith("\u0120"))]] = True
        self._edge_is_last = bool(suffix)
        # Stands after each word when others are encoded as one text.
        self._mark, self._after = ("\0", " \0 ") if suffix else ("\n", "\n")
        self._mark_id = self._tokenizer.encode(self._mark, add_special_tokens=False).ids[0]
        self._whole: set[str] = set()  # texts that stand as one word
        self._words = WordTable(self._encode, [end_id])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the words, and where each starts and how many it has. Most words share texts of up to 500.

        Whole texts that stand as one word don't: their white space may merge with
        what separates the words.
        """
        letters, marked, alone = [], [], []
        for i, w in enumerate(words):
            if self._letters(w):
                letters.append(i)
            elif len(w) < 100 and self._mark not in w and not w.isspace() and w not in self._whole:
                marked.append(i)
            else:
                alone.append(i)
        self._whole.clear()
        one, _, _ = in_a_row(self._ids([self._blank.join([words[i] for i in letters[at : at + 500]]) for at in range(0, len(letters), 500)]))
        edges = np.flatnonzero(self._edge[one])
        bounds = np.append(0, edges + 1) if self._edge_is_last else np.append(edges, len(one))
        two, _, _ = in_a_row(self._ids(["".join([words[i] + self._after for i in marked[at : at + 500]]) for at in range(0, len(marked), 500)]))
        marks = np.flatnonzero(two == self._mark_id)
        three, own_starts, own = in_a_row(self._ids([words[i] for i in alone]))
        starts, lengths = np.empty(len(words), dtype=np.int64), np.empty(len(words), dtype=np.int64)
        starts[letters], lengths[letters] = bounds[:-1], np.diff(bounds)
        starts[marked], lengths[marked] = len(one) + np.append(0, marks + 1)[:-1], np.diff(marks, prepend=-1) - 1
        starts[alone], lengths[alone] = len(one) + len(two) + own_starts, own
        return np.concatenate([one, two, three]), starts, lengths

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text.

        A null text counts as empty: it has the end id alone.
        """
        rows: list[int] = []
        ends = np.empty(len(texts), dtype=np.int64)
        row_of = self._words.__getitem__
        for i, text in enumerate(texts):
            if text and UNSAFE.search(text):
                self._whole.add(text)
                rows.append(row_of(text))
            elif text:
                rows.extend(map(row_of, self._split(text)))
            ends[i] = len(rows)
            rows.append(0)
        ids, n = self._words.ids(rows)
        total = np.cumsum(n)[ends] if len(texts) else np.zeros(0, dtype=np.int64)
        return ids, np.diff(total, prepend=0)


def largest_id(path: str) -> int:
    """The largest id that a tokenizer file gives."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    return max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec.get("added_tokens", []))])


@functools.lru_cache(maxsize=2)
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """The worker's encoder for this file; tasks of one worker share its word table."""
    return TextEncoder(path, end_id)
