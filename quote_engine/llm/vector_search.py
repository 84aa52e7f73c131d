"""Approximate nearest neighbours over balanced posting lists.

Centroids fitted on a sample split the vectors into lists of about equal length. A vector near a border between lists is
put into each of them. Queries find their lists through a graph of the centroids and keep those not much farther than
the nearest one; the vectors of these lists are then measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quote_engine.session import stored

#: Components of the sampled vectors that the centroids are fitted on, in all.
SAMPLE_VALUES = 2_000_000
#: Vectors in a list on average, and sampled vectors for each centroid at least.
LIST_VECTORS = 256
SAMPLED_PER_LIST = 8
#: A vector also joins the lists whose centroid is at most so much farther than its nearest, up to a number of lists.
BORDER_RATIO, MAX_COPIES = 1.08, 4
#: A query reads the lists whose centroid is at most so much farther than its nearest, within these numbers of lists.
QUERY_RATIO, MIN_LISTS, MAX_LISTS = 1.5, 8, 48
#: Centroids with less than this part of the average list give their vectors to others.
SMALL_LIST = 1 / 8
#: Vectors and queries that one task measures against each other at once; longer lists are split.
BLOCK_VECTORS, BLOCK_QUERIES = 4_096, 1_024
GRAPH_LINKS = 16


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``a`` to every row of ``b``, to within rounding."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1), 0)


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centres of groups made by halving the sample along its widest direction, then moved to their nearest vectors."""
    groups = [np.arange(len(sample))]
    while len(groups) < lists:
        groups.sort(key=len)
        group = groups.pop()
        points = sample[group] - sample[group].mean(axis=0)
        axis = points[np.argmax((points * points).sum(axis=1))]
        for _ in range(5):
            axis = points.T @ (points @ axis)
            axis /= np.linalg.norm(axis) or 1.0
        order = np.argsort(points @ axis, kind="stable")
        groups += [group[order[: len(order) // 2]], group[order[len(order) // 2 :]]]
    centroids = np.array([sample[group].mean(axis=0) for group in groups])
    for _ in range(4):
        nearest = np.concatenate([distances(sample[n : n + 4096], centroids).argmin(1) for n in range(0, len(sample), 4096)])
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids[counts >= SMALL_LIST * len(sample) / len(centroids)]


class CentroidGraph:
    """Centroids linked to their nearest ones and to a few far ones, searched greedily from fixed entries."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        count = len(centroids)
        near = min(GRAPH_LINKS, count - 1)
        links = [distances(centroids[n : n + 1024], centroids).argsort(1)[:, 1 : near + 1] for n in range(0, count, 1024)]
        far = np.random.default_rng(5).integers(0, count, (count, 4))
        self.links = np.concatenate([np.concatenate(links), far], axis=1)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each vector, nearest first, and their distances."""
        width = min(width, len(self.centroids))
        rows = np.arange(len(vectors))[:, None]
        entries = np.linspace(0, len(self.centroids) - 1, width).astype(int)
        best = np.tile(entries, (len(vectors), 1))
        far = distances(vectors, self.centroids[entries])
        done = np.zeros(best.shape, dtype=bool)
        while not done.all():
            step = np.where(done, np.inf, far).argmin(1)
            done[rows[:, 0], step] = True
            new = np.sort(self.links[best[rows[:, 0], step]], axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[(new[:, :, None] == best[:, None, :]).any(2)] = -1
            gap = self.centroids[new] - vectors[:, None, :]
            reach = np.where(new < 0, np.inf, np.einsum("qld,qld->ql", gap, gap))
            best, far = np.concatenate([best, new], axis=1), np.concatenate([far, reach], axis=1)
            done = np.concatenate([done, new < 0], axis=1)
            order = far.argsort(1, kind="stable")[:, :width]
            best, far, done = best[rows, order], far[rows, order], done[rows, order]
        return best, np.sqrt(far)


def usable(vector: Column) -> Column:
    """Whether a vector (array of double) is neither null nor zero and has finite components only."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def _lists(vectors: DataFrame, graph, ratio: float, least: int, most: int) -> DataFrame:
    """Each vector once for every list whose centroid is near enough."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                found, far = graph.value.search(values, most)
                row, column = np.nonzero((far <= ratio * far[:, :1]) | (np.arange(far.shape[1]) < least))
                yield pa.record_batch(
                    [pa.array(found[row, column].astype(np.int32)), *part.take(pa.array(row)).columns],
                    names=["list", "id", "vector"],
                )

    return vectors.mapInArrow(place, "list int, id long, vector array<double>")


def _nearest_in_block(k: int):
    """Measures the queries of a block against its vectors; each query's ``k`` nearest, ties to the smaller id."""

    def measure(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids = vectors["id"].to_numpy()
        values, wanted = (
            table["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
            for table in (vectors, queries)
        )
        found = []
        for query, vector in zip(queries["id"].to_pylist(), wanted, strict=True) if len(ids) else ():
            gap = values - vector
            score = np.sqrt((gap * gap).sum(axis=1))
            order = np.lexsort((ids, score))
            order = order[ids[order] != query]
            _, first = np.unique(ids[order], return_index=True)
            order = order[np.sort(first)[:k]]
            found.append((np.full(len(order), query), ids[order], score[order]))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)] or [np.zeros(0, "i8")] * 3
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query_id", "vec_id", "score"])

    return measure


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of each query's nearest found.

    Both tables have ``vec_id`` and ``embedding``. A vector with the query's own id is no candidate. Ties go to the
    smaller id. Null and zero vectors, those with null or non-finite components, and those whose dimension is not the
    table's most frequent one take no part. Of rows with one id, the nearest counts. A query gets fewer than ``k`` rows
    only if there are fewer candidates in its lists.

    Up to one list's length of vectors, there is a single list and the search is exact.
    """
    spark = vectors.sparkSession
    vectors, queries = (
        table.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & usable(F.col("vector")))
        for table in (vectors, queries)
    )
    sizes = vectors.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension, count = sizes
    vectors, queries = (table.where(F.size("vector") == dimension) for table in (vectors, queries))

    share = min(1.0, SAMPLE_VALUES / dimension / count)
    place = F.pmod(F.xxhash64("id"), F.lit(2**40)) / F.lit(float(2**40))
    sample = np.array([row[0] for row in vectors.where(place < share).select("vector").sort("vector").collect()])
    lists = max(min(count // LIST_VECTORS, len(sample) // SAMPLED_PER_LIST), 1)
    centroids = balanced_centroids(sample, lists) if len(sample) else np.zeros((1, dimension))
    graph = spark.sparkContext.broadcast(CentroidGraph(centroids))

    postings = stored(_lists(vectors, graph, BORDER_RATIO, 1, MAX_COPIES), "vector_search")
    probes = stored(_lists(queries, graph, QUERY_RATIO, MIN_LISTS, MAX_LISTS), "vector_search")
    vector_parts = postings.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("vector_parts"))
    query_parts = probes.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_parts"))
    parts = vector_parts.join(query_parts, "list").collect()

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Splits a list's rows into blocks, each once for every block of the other side."""
        table = spark.createDataFrame(parts, "list int, vector_parts long, query_parts long")
        rows = rows.join(F.broadcast(table), "list").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))

    block = ["list", "vector", "query"]
    postings, probes = (table.withColumnRenamed("vector", "values") for table in (postings, probes))
    found = (
        dealt(postings, "vector", "query")
        .groupBy(*block)
        .cogroup(dealt(probes, "query", "vector").groupBy(*block))
        .applyInArrow(_nearest_in_block(k), "query_id long, vec_id long, score double")
    )
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
