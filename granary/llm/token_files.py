"""Token ids of a corpus as compressed blocks in document order.

``write_token_files`` encodes the texts, counts every id over the corpus for
the shared frequency table, sorts the documents by id across the cluster and
writes blocks of about a million ids. ``read_token_files`` decodes the blocks
independently of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.common import new_folder
from granary.llm.entropy import BlockCodec, scaled_frequencies
from granary.llm.tokens import largest_id, text_encoder

# Ids after which a block is closed; a longer document makes a longer block.
BLOCK_IDS = 1 << 20


def binaries(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value for each document from the ids of all in a row."""
    width = ids.dtype.itemsize
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * width
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets.astype("<i8")), pa.py_buffer(ids)]).cast(pa.binary())


def encoded_documents(docs: DataFrame, tokenizer_path: str, end_id: int, kind: str = "<u4") -> DataFrame:
    """doc_id, n_tokens and ids of each document; ``kind`` is the numpy type of an id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, end_id)
        for batch in batches:
            ids, n = encoder.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), binaries(ids.astype(kind), n)], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def count_ids(encoded: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs. The result is as long as the vocabulary, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, dtype=np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of ``docs`` under ``path``: ``frequencies``, ``blocks`` and where blocks start.

    A null text is an empty one, which has its end id alone. Rows with the same
    doc_id stand side by side, ordered by their ids; rows without one come first.
    """
    spark = docs.sparkSession
    kind = "<u2" if max(largest_id(tokenizer_path), end_id) < 1 << 16 else "<u4"
    encoded_documents(docs, tokenizer_path, end_id, kind).write.parquet(f"{path}/encoded")
    encoded = spark.read.parquet(f"{path}/encoded")
    frequencies = scaled_frequencies(count_ids(encoded, kind))
    spark.createDataFrame([(frequencies.astype("<i8").tobytes(),)], "frequencies binary").coalesce(1).write.parquet(f"{path}/frequencies")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, block = BlockCodec(frequencies), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        parts: list[np.ndarray] = []

        def closed() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            columns = [[part], [block], [len(ids)], [doc_ids], [list(map(len, parts))], [codec.encode(ids)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "block", "n_ids", "doc_ids", "lengths", "payload"])

        held = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids.as_buffer(), kind))
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield closed()
                    doc_ids, parts, held, block = [], [], 0, block + 1
        if parts:
            yield closed()

    ordered = encoded.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(blocks, "part int, block int, n_ids long, doc_ids array<long>, lengths array<long>, payload binary").write.parquet(f"{path}/blocks")

    written = spark.read.parquet(f"{path}/blocks").select("part", "block", "n_ids")
    # One row for each part, then running sums over parts and over the blocks of a part.
    parts = written.groupBy("part").agg(F.sum("n_ids").alias("ids_in_part"))
    parts = parts.select("part", (F.sum("ids_in_part").over(Window.orderBy("part")) - F.col("ids_in_part")).alias("part_start"))
    starts = written.select("part", "block", (F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).alias("in_part"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("in_part")).alias("start"))
    # A table by itself, a few bytes for each block: blocks need not be shuffled to meet it.
    starts.write.parquet(f"{path}/starts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of each document."""
    frequencies = np.frombuffer(spark.read.parquet(f"{path}/frequencies").first()[0], "<i8")
    blocks = spark.read.parquet(f"{path}/blocks")
    starts = spark.read.parquet(f"{path}/starts")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BlockCodec(frequencies)
        for batch in batches:
            for start, doc_ids, lengths, payload in zip(*(batch.column(i) for i in range(4))):
                n = lengths.values.to_numpy(zero_copy_only=False)
                ids = codec.decode(payload.as_py())
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(start.as_py() + np.cumsum(n) - n), pa.array(n), binaries(ids.astype("<u4"), n)], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "lengths", "payload").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the corpus to a new folder of the shared storage and read it back."""
    path = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_path, end_id)
    return read_token_files(docs.sparkSession, path)
