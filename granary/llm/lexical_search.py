"""Ranks documents for queries by the words they share, rare words counting most.

The words of the queries are divided among owners, by how many documents hold
them. Queries travel from owner to owner in bundles, rarest words first. Each
bundle carries the documents found so far with their sums, and each owner adds
what its words contribute. All contributions are integers, so their order does
not change a sum.

Documents are dealt to blocks of bounded size, and bundles visit each block, so a
word that every document holds is spread over all tasks. A document that can no
longer come among the best of its block is left behind. That changes no result:
the best of all documents are among the best of their blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.common import stored

# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# An owner holds words that at most this share of the documents has.
OWNERS = (1 / 64, 1 / 8, 1.0)
BLOCK_DOCUMENTS = 16_000
BUNDLE_QUERIES = 500
MOST_IMPACT = 1_000_000  # what a word's count can't exceed, see ``impact`` below
WORDS_AT_ONCE = 4_000_000  # bytes of text
NO_ID = -(1 << 63)  # stands for a null doc_id, which comes first among equals


def text_terms(texts: pa.Array) -> pa.ListArray:
    """The words of each text, only A to Z in lower case. Empty strings may stand at the ends."""
    return pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)


def term_counts(docs: DataFrame) -> DataFrame:
    """row (a number for each document), doc_id, n_terms, term and tf, for each different word of a document.

    The empty term stands once in each document, whatever it holds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // WORDS_AT_ONCE, prepend=0)) if len(size) else []
            for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
                if stop > start:
                    yield counted(batch.slice(start, stop - start))

    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = text_terms(batch.column(2))
        doc, coded = pc.list_parent_indices(words).to_numpy().astype(np.int64), words.flatten().dictionary_encode()
        codes, terms = coded.indices.to_numpy(), coded.dictionary
        real = codes != pc.index(terms, "").as_py()
        doc, codes = doc[real], codes[real]
        n = np.bincount(doc, minlength=len(batch))
        found, tf = np.unique(doc * max(len(terms), 1) + codes, return_counts=True)
        doc = np.concatenate([found // max(len(terms), 1), np.arange(len(batch))])
        names = pa.concat_arrays([terms.take(pa.array(found % max(len(terms), 1))), pa.array([""] * len(batch), pa.string())])
        at = pa.array(doc)
        return pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(n[doc]), names, pa.array(np.concatenate([tf, np.ones(len(batch), np.int64)]))], ["row", "doc_id", "n_terms", "term", "tf"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "row long, doc_id long, n_terms long, term string, tf long")


def query_terms(queries: DataFrame, query_id: str) -> DataFrame:
    """The different words of each query: query_id and term."""
    # Java's expression for the separators is the same as that of ``text_terms``.
    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return queries.select(F.col(query_id).alias("query_id"), F.explode(F.split(lower, SEPARATORS)).alias("term")).where("term <> ''").distinct()


def numbers(n: int) -> F.Column:
    """The numbers below ``n`` as an array."""
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def owner_stage(owner: int, best: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds one owner's contributions to the bundles of a block, and leaves behind documents without a chance."""
    last = owner == len(OWNERS) - 1

    def lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        array = column.combine_chunks()
        return array.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(array).to_numpy())]).astype(np.int64)

    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        terms, term_at = lists(bundles["terms"])
        weights, owners = lists(bundles["weights"])[0], lists(bundles["owners"])[0]
        (held, held_at), held_ids, sums = lists(bundles["rows"]), lists(bundles["doc_ids"])[0], lists(bundles["sums"])[0]
        rows, place = np.unique(np.concatenate([postings["row"].to_numpy(), held]), return_inverse=True)
        doc_ids = np.empty(len(rows), dtype=np.int64)
        doc_ids[place] = np.concatenate([postings["doc_id"].to_numpy(), held_ids])
        held_place = place[len(postings) :]
        by_term = np.argsort(postings["term_id"].to_numpy(), kind="stable")
        place, impact, known = place[: len(postings)][by_term], postings["impact"].to_numpy()[by_term], postings["term_id"].to_numpy()[by_term]
        starts, stops = np.searchsorted(known, terms), np.searchsorted(known, terms, side="right")
        out = []
        for query in range(len(bundles)):
            total = np.zeros(len(rows), dtype=np.int64)
            total[held_place[held_at[query] : held_at[query + 1]]] = sums[held_at[query] : held_at[query + 1]]
            own = slice(term_at[query], term_at[query + 1])
            for start, stop, weight in zip(*(a[own][owners[own] == owner].tolist() for a in (starts, stops, weights))):
                total[place[start:stop]] += weight * impact[start:stop]
            keep = np.flatnonzero(total)
            if len(keep) > best:
                left = int(weights[own][owners[own] > owner].sum()) * MOST_IMPACT
                keep = keep[total[keep] >= np.partition(total[keep], -best)[-best] - left]
            if last:
                keep = keep[np.lexsort((rows[keep], doc_ids[keep], -total[keep]))[:best]]
            out.append((rows[keep], doc_ids[keep], total[keep]))
        ends = pa.array(np.concatenate([[0], np.cumsum([len(r) for r, _, _ in out])]).astype(np.int32))
        found = bundles.select(["bundle", "block", "query_id", "terms", "weights", "owners"])
        for i, name in enumerate(("rows", "doc_ids", "sums")):
            values = np.concatenate([np.zeros(0, np.int64), *(o[i] for o in out)])
            found = found.append_column(name, pa.ListArray.from_arrays(ends, pa.array(values)))
        return found

    return add


def rank_documents(docs: DataFrame, queries: DataFrame, query_id: str = "item_id", best: int = 10) -> DataFrame:
    """The ``best`` documents for each query: query_id, rank, doc_id and score (above 0).

    A word weighs floor(1000 * ln((2N + 2) / (2 df + 1))), where N documents have
    words and df hold this one. Its count tf in a document of n words is worth
    10^9 tf / (1000 tf + 8 m), rounded down, with m = 10 + 90 n N / L, rounded
    down, for L words in all. Equal scores are ordered by doc_id. Rows that share a
    doc_id count, and are listed, as documents of their own. Queries that share an
    id are one query. Null texts have no words.
    """
    spark = docs.sparkSession
    wanted = query_terms(queries, query_id)
    numbered = stored(wanted.select("term").union(spark.range(1).select(F.lit("").alias("term"))).distinct().select("term", F.monotonically_increasing_id().alias("term_id")), "query-terms")
    counts = stored(term_counts(docs).join(numbered, "term").select("row", "doc_id", "n_terms", "term_id", "tf", (F.col("term") == "").alias("marks_document")), "term-counts")

    size = counts.where("marks_document").agg(F.count_if(F.col("n_terms") > 0).alias("n"), F.sum("n_terms").alias("l"), F.count("*").alias("rows")).first()
    n_docs, n_words = size["n"], max(size["l"] or 0, 1)
    blocks = -(-size["rows"] // BLOCK_DOCUMENTS) or 1
    counts = counts.where("NOT marks_document")

    df = counts.groupBy("term_id").agg(F.count("*").alias("df"))
    owner = F.lit(len(OWNERS) - 1)
    for i in reversed(range(len(OWNERS) - 1)):
        owner = F.when(F.col("df") <= n_docs * OWNERS[i], i).otherwise(owner)
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("int")
    words = stored(df.join(numbered, "term_id").select("term", "term_id", weight.alias("weight"), owner.alias("owner")), "query-words")

    # One row for each query and block, with the query's words and no documents yet.
    word = F.struct("owner", "term_id", "weight")
    asked = wanted.join(words, "term").groupBy("query_id").agg(F.sort_array(F.collect_list(word)).alias("words"))
    asked = stored(asked, "queries")
    bundles_of = -(-asked.count() // BUNDLE_QUERIES) or 1
    nothing = F.array().cast("array<long>")
    bundles = asked.select(
        F.pmod(F.xxhash64("query_id"), F.lit(bundles_of)).alias("bundle"),
        F.explode(numbers(blocks)).alias("block"),
        "query_id",
        F.col("words.term_id").alias("terms"),
        F.col("words.weight").alias("weights"),
        F.col("words.owner").alias("owners"),
        nothing.alias("rows"),
        nothing.alias("doc_ids"),
        nothing.alias("sums"),
    )

    m = F.expr(f"10 + (90 * n_terms * {n_docs}L) div {n_words}L")
    impact = F.expr("(1000000000L * tf) div (1000L * tf + 8 * m)")
    postings = counts.join(words.select("term_id", "owner"), "term_id").withColumn("m", m).select(
        "owner",
        F.explode(numbers(bundles_of)).alias("bundle"),
        F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"),
        "row",
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"),
        "term_id",
        impact.alias("impact"),
    )
    for i in range(len(OWNERS)):
        owned = postings.where(F.col("owner") == i).drop("owner")
        bundles = bundles.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(owner_stage(i, best), bundles.schema)

    found = bundles.select("query_id", F.explode(F.arrays_zip("sums", "doc_ids", "rows")).alias("f")).select("query_id", "f.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("sums"), "doc_ids", "rows")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("query_id", "rank", F.nullif("doc_ids", F.lit(NO_ID)).alias("doc_id"), F.col("sums").alias("score"))
