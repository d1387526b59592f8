"""Encoding with a SentencePiece model that keeps the bytes each piece came from.

A text is normalised by the longest prefixes in the model's compiled character
map, with the source offset of every normalised byte. Pieces are found word by
word, as no piece runs past the end of a word, and each is projected to the
span of source bytes that it stands for.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.tokens import WordTable, in_a_row

BLANK = "▁"  # stands for a blank in normalised text
BYTE_PIECE = 6  # type number of pieces for single bytes in a model file


class CharacterMap:
    """The replacements of a compiled character map: a double-array trie over UTF-8 bytes."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._texts = compiled[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text`` from ``at``."""

        def children(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        found = None
        node = children(self._units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self._units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= children(unit)
            if unit >> 8 & 1:
                start = self._units[node] & 0x7FFFFFFF
                found = i + 1 - at, self._texts[start : self._texts.index(b"\0", start)]
        return found


class PieceEncoder:
    """Encodes texts as a SentencePiece model does, with source spans."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.library = SentencePieceProcessor(model_file=path)
        model = ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        spec = model.normalizer_spec
        if spec.remove_extra_whitespaces or not spec.add_dummy_prefix or not spec.escape_whitespaces:
            raise ValueError("only models that keep blanks and put one before the text are supported")
        pieces = [p.piece for p in model.pieces]
        if any(BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("the model has pieces that run past the end of a word")
        self.map = CharacterMap(spec.precompiled_charsmap)
        # Bytes of normalised text, written with plain blanks, that each id stands for.
        self.widths = np.array([1 if p.type == BYTE_PIECE else len(p.piece.replace(BLANK, " ").encode()) for p in model.pieces])
        # Stops are split from the letters before them if no piece holds both.
        stops = "" if any(re.search(r"[^\W\d_][.,;:!?]", p) for p in pieces) else ".,;:!?"
        self._split = re.compile(rf" *[^ {stops}]+|[{stops}]+| +[{stops}]*" if stops else r" *[^ ]+| +").findall
        self._lead = self.library.encode("a")
        self._words = WordTable(lambda words: in_a_row(self._encode(words)))

    def _encode(self, words: list[str]) -> list[np.ndarray]:
        # The library puts a blank before each text but an empty one: leave out the word's own, or lead with a letter.
        led = [w == " " or w[0] != " " for w in words]
        found = self.library.encode(["a" + w if a else w[1:] for w, a in zip(words, led)], num_threads=1)
        return [np.array(ids[len(self._lead) :] if a else ids, dtype=np.uint32) for a, ids in zip(led, found)]

    def normalised(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text after the character map, and the source offset of each of its bytes and its end.

        The offsets are left out where the map changes nothing.
        """
        if not self.map and BLANK not in text:
            return text, None
        source = text.encode()
        out, offsets, at = bytearray(), [], 0
        while at < len(source):
            width, new = self.map and self.map.longest(source, at) or (0, b"")
            if source.startswith(BLANK.encode(), at):
                width, new = len(BLANK.encode()), b" "
            elif not width:
                lead = source[at]
                width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                new = source[at : at + width]
            out += new
            offsets += [at] * len(new)
            at += width
        return out.decode(), np.array([*offsets, at])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, ids of each text, and first and end byte of each piece in its text."""
        rows: list[int] = []
        words = np.zeros(len(texts), dtype=np.int64)
        maps: list[tuple[int, np.ndarray]] = []
        row_of = self._words.__getitem__
        for i, text in enumerate(texts):
            if text:
                text, offsets = self.normalised(text)
                if offsets is not None:
                    maps.append((i, offsets))
                if text:
                    rows.extend(map(row_of, self._split(" " + text)))
            words[i] = len(rows)
        ids, n = self._words.ids(rows)
        total = np.concatenate([[0], np.cumsum(n)])[words]
        n = np.diff(total, prepend=0)
        width = self.widths[ids]
        stop = np.cumsum(width)
        before = np.concatenate([[0], stop])[total - n]
        stop -= np.repeat(before, n) + 1  # less the blank put before the text
        start = np.maximum(stop - width, 0)
        for i, offsets in maps:
            own = slice(total[i] - n[i], total[i])
            start[own], stop[own] = offsets[start[own]], offsets[stop[own]]
        return ids, n, start, stop


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for this model file."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids, starts, ends (byte spans of the pieces) and decoded text of each document.

    A null text is an empty one: it has no pieces and decodes to an empty text.
    A piece for one byte of a character has that byte as its span.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            ids, n, start, stop = encoder.encode(batch.column(1).to_pylist())
            at = pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32))
            each = [pa.ListArray.from_arrays(at, pa.array(x.astype(np.int32))) for x in (ids, start, stop)]
            decoded = encoder.library.decode([x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])], num_threads=1) if len(n) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), *each, pa.array(decoded, pa.string())], ["doc_id", "ids", "starts", "ends", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string")
