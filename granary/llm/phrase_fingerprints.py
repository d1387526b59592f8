"""Fingerprints of documents from their Lempel-Ziv phrases.

A text is read as phrases, each the shortest that has not come before. Texts
that would compress well together share many phrases, so the likeness of two
texts is that of their phrase sets, estimated from the least hashes in fixed
ranges of hash values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 128
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def phrase_ends(text: str) -> list[int]:
    """Where each phrase of a text ends; the last may be one that has come before."""
    seen: set[str] = set()
    ends = []
    phrase = ""
    for end, char in enumerate(text, 1):
        phrase += char
        if phrase not in seen:
            seen.add(phrase)
            ends.append(end)
            phrase = ""
    if phrase:
        ends.append(len(text))
    return ends


def powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, dtype=np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


class Fingerprinter:
    """Signatures of phrase sets, one 16-bit value for each range of hashes (0: no phrase there)."""

    def __init__(self) -> None:
        self._up, self._down = powers(BASE, 1 << 12), powers(INVERSE, 1 << 12)

    def signature(self, text: str) -> np.ndarray:
        found = np.zeros(RANGES, dtype=np.uint16)
        if not text:
            return found
        if len(text) >= len(self._up):
            self._up, self._down = powers(BASE, 2 * len(text)), powers(INVERSE, 2 * len(text))
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        # A phrase's hash is a difference of running sums, moved to the start of the text.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self._up[: len(codes)])])
        ends = np.array(phrase_ends(text))
        starts = np.concatenate([[0], ends[:-1]])
        x = (sums[ends] - sums[starts]) * self._down[starts]
        for shift, factor in ((32, 0xBF58476D1CE4E5B9), (29, 0x94D049BB133111EB), (32, 1)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x.sort()
        ranges = (x >> np.uint64(57)).astype(np.int64)
        least = np.flatnonzero(np.diff(ranges, prepend=-1))
        found[ranges[least]] = ((x[least] >> np.uint64(41)) & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(1)
        return found


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal values among the ranges that either set reaches; two empty sets are alike."""
    used = (one > 0) | (other > 0)
    return float(((one == other) & used).sum() / used.sum()) if used.any() else 1.0


def with_next_document(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows in stretches by doc_id, each closed by a copy of the row that follows it.

    The last stretch is closed by the first row. A task thus meets every document
    and its successor side by side. Rows with the same doc_id are ordered by text.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"), F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cuts = sorted(set(docs.stat.approxQuantile("place", [i / buckets for i in range(1, buckets)], 0.2 / buckets))) if buckets > 1 else []
    cuts = [int(c) for c in cuts]
    stretch = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("place"))) if cuts else F.lit(0)
    docs = docs.withColumn("stretch", stretch)
    # One row for each stretch: where it begins.
    begins = sorted((r[0], r[1]) for r in docs.groupBy("stretch").agg(F.min("place")).collect())
    closes = {place: begins[i - 1][0] for i, (_, place) in enumerate(begins)}
    once = F.array(F.struct("stretch", F.lit(False).alias("copy")))
    if not closes:
        return docs.select("stretch", F.lit(False).alias("copy"), "place", "doc_id", "text")
    closed = F.create_map(*(F.lit(x) for pair in closes.items() for x in pair))
    twice = F.array(F.struct("stretch", F.lit(False).alias("copy")), F.struct(closed[F.col("place")].alias("stretch"), F.lit(True).alias("copy")))
    rows = docs.withColumn("to", F.explode(F.when(F.col("place").isin(*closes), twice).otherwise(once)))
    return rows.select("to.stretch", "to.copy", "place", "doc_id", "text").repartitionByRange(buckets, "stretch").sortWithinPartitions("stretch", "copy", "place", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and a version whose last half comes from the next one.

    Returns doc_id, n_chars, edited_text_sha256, fingerprint, edited_fingerprint,
    and the likeness of the document to its edited version and to the next
    document. A null text is an empty one. The document after the last is the first.
    """
    buckets = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = Fingerprinter()
        held = None  # the last document, which waits for the next
        for batch in batches:
            rows = []
            for copy, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if held is None and copy:
                    continue
                own = signed.signature(text)
                if held is not None:
                    last_id, last, before = held
                    half = len(last) // 2
                    edited = last[: len(last) - half] + text[:half]
                    changed = signed.signature(edited)
                    rows.append((last_id, len(last), hashlib.sha256(edited.encode()).hexdigest(), before.tobytes().hex(), changed.tobytes().hex(), likeness(before, changed), likeness(before, own)))
                held = None if copy else (doc_id, text, own)
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next_document(docs, buckets).select("copy", "doc_id", "text").mapInArrow(fingerprints, schema)
