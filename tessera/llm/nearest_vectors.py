"""Approximate nearest neighbours by collision counting.

Vectors are projected on random lines, and each line keeps its projections as one sorted array. A
query opens a window around its own projection on every line and widens all windows together
(virtual rehashing: wider buckets without new tables). A vector inside enough windows is verified
exactly. The search ends once enough vectors were verified or every window holds everything.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.tables import read_table

ship_by_value(__name__)

#: Vectors and queries that one task holds, in expectation.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 2048
LINES = 96
#: Share of the lines on which a vector must lie in the query's window.
COLLISIONS = 0.7
#: Verified vectors at which a search ends: a fixed number and a share of the block.
ENOUGH, ENOUGH_SHARE = 300, 0.08
RESULT = "query_id long, vec_id long, score double"


class SortedLines:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int = LINES, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        self.axes = np.random.default_rng(seed).normal(size=(vectors.shape[1], lines))
        at = (vectors / np.sqrt((vectors * vectors).sum(1))[:, None]) @ self.axes
        order = np.argsort(at, axis=0)
        self.sorted = np.take_along_axis(at, order, 0).T.copy()
        # The place of every vector on every line, so that a window is a range of places.
        kind = np.uint16 if len(ids) < 1 << 16 else np.uint32
        self.place = np.empty((lines, len(ids)), kind)
        np.put_along_axis(self.place, order.T, np.arange(len(ids), dtype=kind)[None], 1)
        self.offset, self.inside = np.empty_like(self.place), np.empty(self.place.shape, bool)
        self.rows = np.empty_like(vectors)
        self.norms = np.sqrt((vectors * vectors).sum(1))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` best verified vectors, ties to the smaller id."""
        n, lines = len(self.ids), len(self.sorted)
        centre = (query / np.sqrt((query * query).sum())) @ self.axes
        enough, half = k + ENOUGH + ENOUGH_SHARE * n, 0.8
        while True:
            ends = np.array([line.searchsorted((c - half, c + half)) for line, c in zip(self.sorted, centre, strict=True)])
            low, width = (x.astype(self.place.dtype)[:, None] for x in (ends[:, 0], ends[:, 1] - ends[:, 0]))
            np.subtract(self.place, low, out=self.offset)  # unsigned: places before the window wrap around
            np.less(self.offset, width, out=self.inside)
            hits = np.add.reduce(self.inside.view(np.uint8), axis=0, dtype=np.uint8)
            found = np.nonzero(hits >= COLLISIONS * lines)[0]
            if len(found) >= enough or width.min() == n:
                break
            half *= 1.15
        found = found[self.ids[found] != query_id]
        # each row is summed alone, so that equal vectors score alike
        rows = np.take(self.vectors, found, axis=0, out=self.rows[:len(found)], mode="clip")
        score = np.multiply(rows, query, out=rows).sum(1) / (self.norms[found] * np.sqrt((query * query).sum()))
        best = np.lexsort((self.ids[found], -score))[:k]
        return self.ids[found][best], score[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest cosine found for each query.

    Both inputs have vec_id and embedding. Every block of vectors is searched for every block of
    queries, and the best of all blocks are ranked. Rows with a null id, and vectors that are null,
    empty, zero or hold a null or non-finite component, take no part. Only vectors of a query's own
    length are compared with it, and never rows with its own id. Repeated query ids count once.
    """
    size = F.size("embedding")
    sound = (F.col("vec_id").isNotNull() & (size > 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    clean = lambda df: df.where(sound).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    vectors = clean(vectors)
    queries = clean(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    spot = lambda n: F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("*", size.alias("size"), spot(blocks).alias("b"), every(query_blocks).alias("q"))
    right = queries.select("*", size.alias("size"), spot(query_blocks).alias("q"), every(blocks).alias("b"))

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(asked):
            lines = SortedLines(index.vec_id.to_numpy(), np.stack(index.embedding.to_list()))
            for query_id, query in zip(asked.vec_id, asked.embedding, strict=True):
                ids, scores = lines.search(query_id, np.asarray(query), k)
                out += zip([query_id] * len(ids), ids, scores, strict=True)
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["size", "b", "q"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50, among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
