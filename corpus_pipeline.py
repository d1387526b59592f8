"""Prepares a folder's documents for training, one stage after the other.

Each stage takes all documents that the one before it kept. The last returns
their pieces in training windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import read_table, stored, tokenizer_file
from granary.llm.near_duplicates import link_documents
from granary.llm.packing import pack, token_pieces
from granary.llm.repeated_text import without_repeats
from granary.llm.toxicity import train_toxicity, without_toxic

WINDOW_TOKENS = 1024
END_ID = 0


def hidden_names(docs: DataFrame) -> DataFrame:
    """The same columns, all but doc_id and text under names that no stage uses for its own."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"own_{i}" for i, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    return without_toxic(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id.

    Ids may repeat or be null, so each row is known by a number, which is written
    once: numbering the rows anew could deal other numbers.
    """
    own = hidden_names(docs)
    numbered = stored(own.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    linked = link_documents(numbered.select(F.col("row").alias("doc_id"), "text")).where("doc_id <> component_id")
    linked = stored(linked.select(F.col("doc_id").alias("row"), "component_id"), "linked-rows")
    members = linked.union(linked.select("component_id", "component_id").distinct()).join(numbered.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = members.groupBy("component_id").agg(first.alias("row"))
    copies = stored(members.join(kept, "row", "left_anti").select("row"), "near-copies")
    return numbered.join(copies, "row", "left_anti").select(own.columns).toDF(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of a hundred bytes or more that came before."""
    own = hidden_names(docs)
    cut = without_repeats(own, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    rows = cut.withColumn("text", text).select(own.columns).toDF(*docs.columns)
    return rows.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else rows


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces with their places in the training windows."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, WINDOW_TOKENS)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")), WINDOW_TOKENS, docs.count())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the folder's documents; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
