"""The text operators on the tables of a data folder, with a digest of what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.best_fit import pack_tightly, sequence_pieces
from granary.llm.common import read_table, tokenizer_file
from granary.llm.lexical_search import rank_documents
from granary.llm.license_scan import find_licenses
from granary.llm.near_duplicates import link_documents
from granary.llm.packing import pack, token_pieces
from granary.llm.phrase_fingerprints import fingerprint_documents
from granary.llm.repeated_text import without_repeats
from granary.llm.sentence_pieces import encode_pieces
from granary.llm.token_counts import count_tokens
from granary.llm.token_files import token_file_round_trip
from granary.llm.toxicity import score_toxicity, train_toxicity
from granary.llm.vector_duplicates import link_vectors

WINDOW_TOKENS = 1024
SEQUENCE_TOKENS = 4096
HELD_OUT_FOLD = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that came before."""
    docs = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), (size - F.length("kept")).alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of a document in training windows of 1024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 0, WINDOW_TOKENS)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), WINDOW_TOKENS, docs.count())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a model that saw no label of the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(f"NOT {HELD_OUT_FOLD}"))
    return score_toxicity(docs, model).select("doc_id", F.expr(HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "starts", "ends")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' token ids as read back from compressed files."""
    docs = token_file_round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of each document and the text they decode to."""
    docs = encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the documents, with coverage and position."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles; one of each is kept."""
    return link_documents(read_table(spark, data_dir, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more; one of each is kept."""
    return link_vectors(read_table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def tightly_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in as few sequences of 4096 tokens as possible; only longer ones are cut."""
    pieces = sequence_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1, SEQUENCE_TOKENS)
    return pack_tightly(pieces, SEQUENCE_TOKENS)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    found = rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), "item_id", 10)
    return found.withColumnRenamed("query_id", "item_id")
