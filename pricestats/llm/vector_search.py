"""Nearest neighbours with a forest of sorted hash strings.

The vectors are dealt at random into shards of bounded size.  For each of its
trees, a shard keeps a sorted array of long hash strings: one bit for each of
64 random hyperplanes, which run between the vectors wherever these lie.  A
query descends every tree to the entries that share the longest prefix with its
own hash.  It then ascends all trees together, one bit at a time, and takes in
the entries that share the shorter prefix, until it has enough candidates.
These are compared exactly.

The last neighbour found this way bounds the search: one matrix product tells
which rows of the shard may lie no farther, and these are compared exactly too.
So no neighbour is missed, however the vectors are spread.

Ascending takes in whole levels, so copies of a vector, which have equal hashes,
are found together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BITS = 64


def hash_strings(vectors: np.ndarray, planes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """By tree and vector, which side of each hyperplane the vector lies on, as one number."""
    trees = zip(planes.reshape(-1, BITS, vectors.shape[1]), offsets.reshape(-1, BITS))
    sides = np.stack([vectors @ p.T > o for p, o in trees])
    return np.packbits(sides, axis=2).view(">u8")[..., 0].astype(np.uint64)


class Forest:
    """Sorted hash strings of the vectors of one shard."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self.centre = vectors.mean(axis=0)
        self.scale = np.abs(vectors - self.centre).max() or 1.0
        self.planes = rng.standard_normal((trees * BITS, vectors.shape[1])).astype(np.float32)
        # Each hyperplane runs halfway between two of the vectors, so that it divides them.
        pairs = self.placed(vectors[rng.integers(len(vectors), size=(2, len(self.planes)))])
        self.offsets = (self.planes * pairs.mean(axis=0)).sum(axis=1)
        hashes = self.hashed(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.hashes = np.take_along_axis(hashes, self.order, axis=1)

    def placed(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors seen from the centre of the shard, in its scale, where single precision is enough."""
        return ((vectors - self.centre) / self.scale).astype(np.float32)

    def hashed(self, vectors: np.ndarray) -> np.ndarray:
        return hash_strings(self.placed(vectors), self.planes, self.offsets)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query the rows found by ascending until there are ``wanted``."""
        own = self.hashed(queries)
        trees, size = self.hashes.shape
        # The bounds of every prefix length in every tree, for all queries at once.
        bounds = np.empty((2, BITS + 1, trees, len(queries)), np.int64)
        for level in range(BITS + 1):
            rest = np.uint64((1 << (BITS - level)) - 1)
            for t in range(trees):
                bounds[0, level, t] = np.searchsorted(self.hashes[t], own[t] & ~rest, side="left")
                bounds[1, level, t] = np.searchsorted(self.hashes[t], own[t] | rest, side="right")
        reached = (bounds[1] - bounds[0]).sum(axis=1)  # with repeats, at least the number of distinct rows
        for q in range(len(queries)):
            level = int(np.flatnonzero(reached[:, q] >= min(wanted, trees * size))[-1])
            while True:
                found = np.zeros(size, bool)
                for t in range(trees):
                    found[self.order[t, bounds[0, level, t, q] : bounds[1, level, t, q]]] = True
                rows = np.flatnonzero(found)
                if len(rows) >= min(wanted, size) or level == 0:
                    break
                level -= 1
            yield rows


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - point) ** 2).sum(axis=1))


def no_farther(vectors: np.ndarray, points: np.ndarray, limits: np.ndarray, at_once: int = 128) -> Iterator[np.ndarray]:
    """For each point the rows within its limit, and those that rounding can't tell from them."""
    centre = vectors.mean(axis=0)
    vectors, points = vectors - centre, points - centre
    own, asked = (vectors**2).sum(axis=1), (points**2).sum(axis=1)
    rounding = 8 * (vectors.shape[1] + 8) * np.finfo(np.float64).eps
    for at in range(0, len(points), at_once):
        some = slice(at, at + at_once)
        lengths = own + asked[some, None]
        squares = lengths * (1 - rounding) - 2 * (points[some] @ vectors.T)
        beyond = squares > limits[some, None] ** 2 * (1 + rounding)
        for row in beyond:
            yield np.flatnonzero(~row)


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard: int = 16_384,
    block: int = 1_024,
    trees: int = 64,
    share: float = 0.02,
    seed: int = 11,
) -> DataFrame:
    """The ``k`` nearest rows of each query, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``; a row is no neighbour of its
    own id.  Returns ``query_id, rank, vec_id, score``, nearest first and ties
    by the smaller ``vec_id``.  ``share`` is the part of each shard that a
    query takes from the trees; a larger one leaves fewer rows to compare after it.
    Vectors that are null, zero or of another length than most, or that hold a
    null or a value that is not finite, take no part.  Repeated rows count
    once.  An empty table gives an empty result, and other columns are ignored.
    """

    def usable(df: DataFrame, size: int | None = None) -> DataFrame:
        v = F.col("embedding")
        fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        fine = fine & F.col("vec_id").isNotNull() & (F.lit(True) if size is None else F.size(v) == size)
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(fine)

    usual = usable(vectors).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual["n"] if usual else 0
    rows, asked = usable(vectors, size), usable(queries, size)
    shards = max(1, -(-(usual["count"] if usual else 0) // shard))
    blocks = max(1, -(-asked.count() // block))
    # Every shard meets every block of queries in one task of bounded size.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("block", every(blocks))
    asks = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("shard", every(shards))

    def search(own: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asks):
            own, asks = own.drop_duplicates("vec_id"), asks.drop_duplicates("vec_id")
            ids, matrix = own["vec_id"].to_numpy(), np.stack(own["embedding"])
            wanted = max(20 * k, int(share * len(own)))
            points, limits = np.stack(asks["embedding"]), np.full(len(asks), np.inf)
            for q, near in enumerate(Forest(matrix, trees, seed).candidates(points, wanted)):
                score = distances(matrix[near[ids[near] != asks["vec_id"].iat[q]]], points[q])
                if len(score) >= k:
                    limits[q] = np.partition(score, k - 1)[k - 1]
            for query, point, near in zip(asks["vec_id"], points, no_farther(matrix, points, limits)):
                near = near[ids[near] != query]
                score = distances(matrix[near], point)
                best = np.lexsort((ids[near], score))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["shard", "block"]
    near = index.groupBy(*keys).cogroup(asks.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
