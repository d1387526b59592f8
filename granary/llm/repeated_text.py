"""Removes text of a hundred bytes or more that has come before in the corpus.

A suffix array of the whole corpus would put many times its size through every
sort. So the suffixes are first dealt out by content: each string of 100 bytes
belongs to the run of 32 bytes within it that hashes lowest, its anchor. Equal
strings have equal anchors. Strings around an anchor that occurs once in the
corpus are unique and go no further. The others meet in one task by anchor,
where a difference-cover sort brings equal strings side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.llm.common import stored
from granary.llm.groups import whole_groups
from granary.llm.phrase_fingerprints import BASE, INVERSE, powers
from granary.llm.suffixes import suffix_order

LENGTH = 100  # bytes of a repeat
ANCHOR = 32  # bytes of an anchor
PLACE_BITS = 30  # for places within a document, beside the leading bits of a hash
# Different surroundings of one anchor that a task compares; of more common ones, strings are grouped across tasks.
TASK_SURROUNDINGS = 20_000
BLOCK_ROWS = 6_000


class Anchors:
    """Finds the anchors of a text and the strings that belong to each."""

    def __init__(self) -> None:
        self._up, self._down = powers(BASE, 1 << 14), powers(INVERSE, 1 << 14)

    def find(self, text: bytes) -> tuple[np.ndarray, ...]:
        """For each anchor, its hash, that of the text its strings cover, where this starts, and its length."""
        n = len(text)
        if n < LENGTH:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        if n >= len(self._up):
            self._up, self._down = powers(BASE, 2 * n), powers(INVERSE, 2 * n)
        codes = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self._up[:n])])
        hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * self._down[: n - ANCHOR + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(29)
        # Least hash among the runs of each string, the first of equal ones.
        place = np.uint64((1 << PLACE_BITS) - 1)
        least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        runs, width = LENGTH - ANCHOR + 1, 1
        while width < runs:
            step = min(width, runs - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & place).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        size = np.diff(np.append(first, len(anchor))) + LENGTH - 1
        around = (sums[first + size] - sums[first]) * self._down[first]
        around ^= around >> np.uint64(32)
        return hashes[anchor[first]].view(np.int64), around.view(np.int64), first.astype(np.int32), size.astype(np.int32)


def repeats(table: pa.Table) -> pa.RecordBatch:
    """Strings of the surroundings in ``table`` that occur in an earlier one, as byte ranges of their documents."""
    texts = table["around"].to_pylist()
    sizes = np.array(list(map(len, texts)))
    buffer = b"\0".join(texts) + b"\0" * 9
    codes = np.frombuffer(buffer, np.uint8).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), sizes + 1)
    start = np.cumsum(sizes + 1) - sizes - 1
    inside = np.arange(len(row)) - start[row]
    order = suffix_order(codes[: len(row)] + 1)
    order = order[inside[order] + LENGTH <= sizes[row[order]]]
    # Compare each string with its neighbour, eight bytes at a time.
    eight = np.ndarray((len(buffer) - 7,), "<u8", buffer, strides=(1,))
    same = np.ones(max(len(order) - 1, 0), dtype=bool)
    for at in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        part = eight[order + at]
        same &= part[1:] == part[:-1]
    group = np.flatnonzero(np.append(True, ~same)[: len(order)])
    docs = np.lexsort((table["tie"].to_numpy(), table["doc"].to_numpy()))
    new = (np.diff(table["doc"].to_numpy()[docs], prepend=0) != 0) | (np.diff(table["tie"].to_numpy()[docs], prepend=0) != 0)
    number = np.empty(len(docs), dtype=np.int64)
    number[docs] = np.cumsum(new)
    begin = table["start"].to_numpy()[row[order]] + inside[order]
    place = (number[row[order]] << 32) + begin
    earliest = np.repeat(np.minimum.reduceat(place, group), np.diff(np.append(group, len(place)))) if len(place) else place
    later = np.sort(order[place > earliest])
    # Neighbouring strings become one range.
    opens = np.flatnonzero(np.diff(later, prepend=-2) != 1)
    closes = np.append(opens[1:], len(later))[: len(opens)] - 1
    at = row[later[opens]]
    return pa.RecordBatch.from_arrays(
        [
            table["doc"].combine_chunks().take(pa.array(at)),
            table["tie"].combine_chunks().take(pa.array(at)),
            pa.array((table["start"].to_numpy()[at] + inside[later[opens]]).astype(np.int32)),
            pa.array((table["start"].to_numpy()[at] + inside[later[closes]] + LENGTH).astype(np.int32)),
        ],
        ["doc", "tie", "start", "stop"],
    )


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges (doc, tie, start, stop) of ``docs`` that repeat earlier text. They may overlap.

    ``docs`` has a place in the order of documents (doc, tie) and a text.
    """
    columns = docs.columns

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors()
        for batch in batches:
            found = [anchors.find((text or "").encode()) for text in batch.column(2).to_pylist()]
            at = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [pa.array(np.concatenate([f[i] for f in found])) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *columns], ["doc", "tie", "anchor", "around", "start", "size"])

    anchors = docs.select("doc", "tie", "text").mapInArrow(anchored, "doc long, tie long, anchor long, around long, start int, size int")
    common = anchors.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    found = stored(anchors.join(common, "anchor"), "common-anchors")

    # Equal surroundings go on as one, that of the earliest place. All later ones are repeats as a whole.
    place = F.struct("doc", "tie", "start")
    distinct = found.groupBy("anchor", "around").agg(F.min(place).alias("first"), F.count("*").alias("times"), F.first("size").alias("size"))
    distinct = stored(distinct, "surroundings")
    copied = distinct.where("times > 1").select("anchor", "around", "first")
    copies = found.join(copied, ["anchor", "around"]).where(place != F.col("first")).select("doc", "tie", "start", (F.col("start") + F.col("size")).alias("stop"))

    several = distinct.groupBy("anchor").agg(F.count("*").alias("around_it")).where("around_it > 1")
    several = distinct.join(several, "anchor").select("anchor", "first.*", "size", "around_it")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, tie, text, places in zip(*(batch.column(name) for name in ("doc", "tie", "text", "places"))):
                body, each = text.as_py().encode(), places.values
                start, size = each.field("start"), each.field("size")
                around = [body[a : a + b] for a, b in zip(start.to_pylist(), size.to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.repeat(doc, len(each)), pa.repeat(tie, len(each)), each.field("anchor"), start, pa.array(around, pa.binary())], ["doc", "tie", "anchor", "start", "around"])

    def with_text(places: DataFrame) -> DataFrame:
        wanted = places.groupBy("doc", "tie").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("places"))
        # All columns are passed on, so that Spark deals the documents out once for all joins.
        return docs.join(wanted, ["doc", "tie"]).select(*columns, "places").mapInArrow(cut, "doc long, tie long, anchor long, start int, around binary")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"], BLOCK_ROWS):
            yield repeats(table)

    usual = with_text(several.where(F.col("around_it") <= TASK_SURROUNDINGS)).repartition("anchor").sortWithinPartitions("anchor")
    usual = usual.mapInArrow(compared, "doc long, tie long, start int, stop int")
    strings = with_text(several.where(F.col("around_it") > TASK_SURROUNDINGS)).withColumn("at", F.explode(F.sequence(F.lit(0), F.length("around") - LENGTH)))
    strings = strings.select("doc", "tie", (F.col("start") + F.col("at")).alias("start"), F.substring("around", F.col("at") + 1, F.lit(LENGTH)).alias("string"))
    earliest = strings.groupBy("string").agg(F.min(place).alias("first"))
    most = strings.join(earliest, "string").where(place != F.col("first")).select("doc", "tie", "start", (F.col("start") + LENGTH).alias("stop"))
    return copies.union(usual).union(most)


def moved(text: bytes, at: int, step: int) -> int:
    """The next place from ``at`` at which a character begins or the text ends."""
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at += step
    return at


def without_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """All columns of ``docs`` (doc_id, text), and kept, starts and ends.

    ``kept`` has the UTF-8 bytes that no string of 100 bytes covers which also
    starts earlier: in a document with a smaller doc_id, or before it in the same
    one. ``starts`` and ``ends`` are the removed ranges; with ``whole_characters``
    they leave out characters that are covered in part. A null text is an empty
    one. Different texts with the same doc_id count as two documents; whole rows
    that repeat count as one, which all of them show.
    """
    columns = docs.columns
    names = ["text" if c == "text" else f"own_{i}" for i, c in enumerate(columns)]
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    keyed = docs.select(doc.alias("doc"), F.xxhash64("text").alias("tie"), *(F.col(c).alias(n) for c, n in zip(columns, names)))
    ranges = repeated_ranges(keyed).groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    rows = keyed.join(ranges, ["doc", "tie"], "left").select(*keyed.columns, "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, starts, ends = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges")):
                text = (text or "").encode()
                parts, opens, closes, at = [], [], [], 0
                if ranges.is_valid:
                    first, last = (ranges.values.field(i).to_numpy() for i in range(2))
                    order = np.argsort(first, kind="stable")
                    first, reach = first[order], np.maximum.accumulate(last[order])
                    new = np.flatnonzero(np.append(True, first[1:] > reach[:-1]))
                    opens, closes = first[new].tolist(), reach[np.append(new[1:], len(first)) - 1].tolist()
                if whole_characters:
                    opens = [moved(text, a, 1) for a in opens]
                    closes = [moved(text, b, -1) for b in closes]
                for a, b in zip(opens, closes):
                    parts.append(text[at:a])
                    at = b
                kept.append(b"".join([*parts, text[at:]]))
                starts.append(opens)
                ends.append(closes)
            added = [pa.array(kept, pa.binary()), pa.array(starts, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *added], [*columns, "kept", "starts", "ends"])

    ranges = T.ArrayType(T.IntegerType())
    schema = T.StructType([*docs.schema.fields]).add("kept", "binary").add("starts", ranges).add("ends", ranges)
    return rows.mapInArrow(cut, schema)
