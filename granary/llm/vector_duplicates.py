"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Unit vectors are projected on random normal directions and the projections are
cut into steps. Vectors that agree in all steps of one table share a bucket,
and the cosines of all pairs within a bucket decide. At the least cosine of
0.93, a pair shares one of the tables' buckets with a chance of over 0.99,
closer pairs sooner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.common import stored
from granary.llm.components import components
from granary.llm.groups import group_starts, in_chunks, whole_groups

MIN_COSINE = 0.93
TABLES = 27
PROJECTIONS = 8
STEP = 1.5
CHUNK_ROWS = 1000  # a larger bucket is compared in pairs of chunks of about this size


def bucket_keys(units: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """One key for each vector and table, from its label and the steps of its projections."""
    random = np.random.default_rng(units.shape[1])
    directions = random.standard_normal((units.shape[1], TABLES * PROJECTIONS))
    steps = np.floor(units @ directions / STEP + random.random(TABLES * PROJECTIONS)).astype(np.int64).view(np.uint64)
    keys = np.repeat((labels.astype(np.int64).view(np.uint64) * np.uint64(1000003) + np.uint64(units.shape[1]))[:, None], TABLES, axis=1) + np.arange(TABLES, dtype=np.uint64)
    for i in range(PROJECTIONS):
        keys = (keys ^ steps[:, i::PROJECTIONS]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def unit_vectors(vectors: pa.ChunkedArray | pa.Array, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
    found = np.array(vectors.to_pylist(), dtype=np.float64)[rows]
    found /= np.abs(found).max(axis=1, keepdims=True)  # first, so that no square overflows
    return found / np.sqrt((found * found).sum(axis=1, keepdims=True))


def compared(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector of one bucket to others, and a vector of each one's component.

    A pair counts in the first table alone in which it shares a bucket.
    """
    units, side, n = unit_vectors(table["vector"]), table["chunk"].to_numpy(), table["n"].to_numpy()
    keys, number = np.array(table["keys"].to_pylist()), table["number"][0].as_py()
    linked = units @ units.T >= MIN_COSINE
    if side[0] != side[-1] or (side != side[0]).any():
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, False)
    new = linked.copy()
    for earlier in range(number):
        new &= keys[:, None, earlier] != keys[None, :, earlier]
    root = np.arange(len(n))
    open_ = linked.any(axis=1)
    while open_.any():
        start = int(np.argmax(open_))
        reached = np.zeros(len(n), dtype=bool)
        edge = np.array([start])
        reached[start] = True
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
            reached[edge] = True
        root[reached] = start
        open_ &= ~reached
    return new @ n, root


def link_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links and component_id of each row of ``vectors`` (vec_id, embedding, label).

    Only vectors with the same label are compared. Vectors without a label, of
    length zero, or with null or non-finite parts have no links and are their own
    component. Equal vectors are compared once and counted each.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("long"))
    sound = (
        F.col("label").isNotNull()
        & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    classes = stored(rows.where("sound").groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n")), "vector-classes")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(1)])
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                keys = bucket_keys(unit_vectors(same.column(1)), same.column(0).to_numpy())
                yield pa.RecordBatch.from_arrays([same.column(2), pa.array(keys.tolist(), pa.list_(pa.int64()))], ["first_id", "keys"])

    keys = stored(classes.mapInArrow(hashed, "first_id long, keys array<long>"), "vector-keys")
    places = keys.select("first_id", "keys", F.posexplode("keys").alias("number", "key"))
    shared = places.groupBy("number", "key").agg(F.count("*").alias("members")).where("members > 1")
    places = in_chunks(places.join(shared, ["number", "key"]), "members", "first_id", CHUNK_ROWS).drop("members")
    group = ["number", "key", "low", "high"]
    places = places.join(classes.select("first_id", "vector", "n"), "first_id").repartition(*group).sortWithinPartitions(*group)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group, 2 * CHUNK_ROWS):
            starts = group_starts(table, group)
            ids = table["first_id"].to_numpy()
            for start, stop in zip(starts, starts[1:]):
                if stop - start > 1:
                    n, root = compared(table.slice(start, stop - start))
                    own = ids[start:stop]
                    some = np.flatnonzero((n > 0) | (root != np.arange(len(root))))
                    yield pa.RecordBatch.from_arrays([pa.array(own[some]), pa.array(own[root[some]]), pa.array(n[some])], ["a", "b", "n_links"])

    found = stored(places.mapInArrow(links, "a long, b long, n_links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("n_links").alias("other_links"))
    joined = components(found.select("a", "b")).withColumnRenamed("id", "first_id")
    classes = classes.join(counts, "first_id", "left").join(joined, "first_id", "left").select(
        "label",
        "vector",
        (F.coalesce("other_links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    linked = rows.where("sound").join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return linked.union(rows.where("NOT sound").select("vec_id", F.lit(0).cast("long"), "vec_id"))
