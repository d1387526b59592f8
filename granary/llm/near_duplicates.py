"""Near-duplicate documents by compressed minimum hashes of their word shingles.

For each of 128 hash functions, a document keeps the leading zeros of its least
value and the eight bits that follow, 14 bits in all. Four such registers make a
band; documents that share a band are candidates. The share of equal registers,
corrected for chance collisions, estimates their likeness, and the full sets of
shingles decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.common import stored
from granary.llm.components import components
from granary.llm.groups import group_starts, in_chunks, whole_groups

WORDS = 5
MIN_PERCENT = 75  # shared shingles of all shingles of two documents
FUNCTIONS = 128
BANDS = FUNCTIONS // 4
MANTISSA_BITS = 8
REGISTER_BITS = 15  # one bit between registers stays free
LEADERS = 2  # members of a bucket that all others are compared with, one after the other
CHUNK_ROWS = 1000  # members of a bucket that a task compares with as many others


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of the runs of five words; of all words if there are fewer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(h))
    runs = np.full(len(h) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = (runs ^ h[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(31)
    return np.unique(runs)


def registers(values: np.ndarray) -> np.ndarray:
    """The compressed least hashes of a set, four to a long."""
    factors, shifts = FACTORS
    least = np.full(FUNCTIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(values), 256):  # a part at a time stays in the processor's cache
        np.minimum(least, (values[i : i + 256, None] * factors + shifts).min(axis=0), out=least)
    zeros = np.uint64(64) - np.frexp(least.astype(np.float64))[1].astype(np.uint64)
    zeros = np.minimum(zeros, np.uint64(63))
    after = (least << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    found = ((zeros << np.uint64(MANTISSA_BITS)) | after).reshape(-1, 4)
    return (found << (np.arange(4, dtype=np.uint64) * np.uint64(REGISTER_BITS))).sum(axis=1, dtype=np.uint64).view(np.int64)


# An odd factor and a summand for each function.
FACTORS = np.random.default_rng(20).integers(0, 1 << 64, (2, FUNCTIONS), dtype=np.uint64) | np.uint64(1)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the set and its registers for each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch.column(1).to_pylist()]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(digests), pa.array([registers(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "registers"],
            )

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, registers array<long>")


def least_equal(n: Column | int | np.ndarray, m: Column | int | np.ndarray) -> Column | np.ndarray:
    """Equal registers that two sets of these sizes have if they are alike enough.

    Chance adds to the expected number, and four standard deviations are allowed for.
    """
    least = MIN_PERCENT / 100
    chance = np.log(2) * n * m / ((n + m) * (n + m)) / 2**MANTISSA_BITS
    return ((least - 4 * np.sqrt(least * (1 - least) / FUNCTIONS)) * (1 - chance) + chance) * FUNCTIONS


def may_be_alike(one: str, other: str) -> Column:
    """Whether the sketches of two candidates leave it open that they are alike."""
    # Adding ones below the free bit of each register carries into it unless the register is 0.
    free = sum(1 << (REGISTER_BITS * i + REGISTER_BITS - 1) for i in range(4))
    ones = sum(((1 << (REGISTER_BITS - 1)) - 1) << (REGISTER_BITS * i) for i in range(4))
    unequal = F.lit(0)
    for i in range(BANDS):
        differing = F.col(f"{one}.registers")[i].bitwiseXOR(F.col(f"{other}.registers")[i])
        unequal = unequal + F.bit_count((differing + F.lit(ones)).bitwiseAND(F.lit(free)))
    return FUNCTIONS - unequal >= least_equal(F.col(f"{one}.n_shingles"), F.col(f"{other}.n_shingles"))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= MIN_PERCENT * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def links_within(bucket: pa.Table) -> list[tuple[int, int]]:
    """Links between members of a bucket that lie in different components, as far as these need joining."""
    ids, component, chunk = (bucket[name].to_numpy().copy() for name in ("id", "component", "chunk"))
    sets = [np.sort(s.values.to_numpy().view(np.uint64)) for s in bucket["shingles"]]
    n = np.array(list(map(len, sets)))
    longs = np.array(bucket["registers"].to_pylist())
    parts = np.concatenate([(longs >> (REGISTER_BITS * i)) & ((1 << REGISTER_BITS) - 1) for i in range(4)], axis=1).astype(np.uint16)
    band, halves = bucket["band"][0].as_py(), len(np.unique(chunk)) > 1
    found = []
    for i in range(len(ids) - 1):
        others = np.flatnonzero((component[i + 1 :] != component[i]) & ((chunk[i + 1 :] != chunk[i]) | (not halves))) + i + 1
        others = others[(parts[others] == parts[i]).sum(axis=1) >= least_equal(n[others], n[i])]
        others = others[(longs[others] == longs[i]).argmax(axis=1) == band]  # a pair counts in the first band that it shares
        if len(others):
            rows = np.concatenate([sets[j] for j in others])
            hit = sets[i][np.minimum(np.searchsorted(sets[i], rows), n[i] - 1)] == rows
            both = np.add.reduceat(hit, np.cumsum(n[others]) - n[others], dtype=np.int64)
            for j in others[100 * both >= MIN_PERCENT * (n[i] + n[others] - both)]:
                found.append((int(ids[i]), int(ids[j])))
                component[component == component[j]] = component[i]
    return found


def link_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest linked doc_id) of each document.

    Documents without words, null texts included, are linked with nothing.
    Documents with equal sets count as one until the end.

    Every member of a bucket is first compared with the one that shares most
    buckets, which has the fewest changes of its own and joins large groups in few
    steps. What is still apart after some such leaders is compared within the tasks.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = stored(sketches(docs), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    bands = classes.select("id", F.posexplode("registers").alias("band", "key"))
    buckets = bands.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    places = stored(bands.join(buckets, ["band", "key"]), "shared-bands")
    central = places.groupBy("id").agg(F.sum("members").alias("central"))
    places = stored(places.join(central, "id"), "central-places")

    # Written by themselves, the ids are small enough for Spark to send them to the texts rather than the reverse.
    members = stored(places.select("id").distinct(), "candidate-ids")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    sets = stored(docs.join(members.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi").mapInArrow(full_sets, "id long, shingles array<long>"), "candidate-sets")
    known = stored(classes.join(members, "id").select("id", "n_shingles", "registers"), "candidate-sketches")
    alike = may_be_alike("x", "y")
    links = None
    for _ in range(LEADERS):
        leaders = places.groupBy("band", "key").agg(F.max(F.struct("central", "id"))["id"].alias("leader"))
        places = stored(places.join(leaders, ["band", "key"]).where("id <> leader"), "followers")
        pairs = places.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
        pairs = pairs.join(known.alias("x"), F.col("a") == F.col("x.id")).join(known.alias("y"), F.col("b") == F.col("y.id")).where(alike).select("a", "b")
        found = confirmed(pairs, sets)
        links = stored(links.union(found) if links else found, "links-to-leaders")
        parts = components(links)
        # Go on with buckets whose members, without their leaders, lie in several components.
        places = places.select("band", "key", "id", "central").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = places.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band", "key")
        places = stored(places.join(mixed, ["band", "key"]), "open-places")

    group = ["band", "key", "low", "high"]
    open_buckets = places.groupBy("band", "key").agg(F.count("*").alias("members"))
    places = in_chunks(places.join(open_buckets, ["band", "key"]), "members", "id", CHUNK_ROWS)
    places = places.join(known.select("id", "registers"), "id").join(sets, "id").select(*group, "id", "component", "chunk", "registers", "shingles")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group, 2 * CHUNK_ROWS):
            starts = group_starts(table, group)
            found = [link for a, b in zip(starts, starts[1:]) for link in links_within(table.slice(a, b - a))]
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in found], pa.int64()) for i in range(2)], ["a", "b"])

    rest = places.repartition(*group).sortWithinPartitions(*group).mapInArrow(compared, "a long, b long")
    parts = components(links.union(rest))

    classes = classes.select("digest", "id").join(parts, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return sketched.join(classes, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
