"""Hard negatives: rows of other labels that are nearly as close to an anchor as its own.

Vectors are whole numbers and closeness is their inner product, so all results
are exact.  For each anchor, the closest rows of its label are its positives.
For each positive, the negatives are the closest rows of other labels whose
scores lie in a window below the positive's.

The rows are sorted along a Hilbert curve and stored as Parquet in blocks.  Every
block keeps its rows and a zone map: the least and the greatest value of each
dimension.  Interval arithmetic on a zone map bounds the scores that an anchor can
find in a block; a block is compared only with the anchors for which these
bounds meet a window that still lacks better rows.

Neighbouring blocks make up a shard of bounded size.  A task holds one shard, and
the anchors stream past it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricestats.llm.common import stored

NONE = np.iinfo(np.int64).min
BLOCK_COLUMNS = "ids array<long>, labels array<long>, vectors array<long>, lows array<long>, highs array<long>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of each row of cell numbers below ``2**bits``.

    The cells are turned, from the coarsest bit to the finest, so that each
    part of the curve ends beside the next one's start.
    """
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        rest = (1 << bit) - 1
        for axis in x:
            high = (axis >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ axis) & rest)
            x[0] ^= np.where(high, rest, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:  # doubles are exact, and faster
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def first_of_groups(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` entries of each group with the highest scores, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


class Shard:
    """The blocks of one shard, asked for the best scores within windows."""

    def __init__(self, blocks: list[tuple[np.ndarray, ...]]):
        self.blocks = [(ids, labels, vectors.reshape(len(ids), -1)) for ids, labels, vectors, _, _ in blocks]
        self.lows, self.highs = np.stack([b[3] for b in blocks]), np.stack([b[4] for b in blocks])

    def best(self, ids, labels, vectors, low, high, same: bool, k: int) -> tuple[np.ndarray, ...]:
        """For every asking row and window the ``k`` best rows with scores from ``low`` to ``high``.

        ``low`` and ``high`` have a row for each asking row and a column for
        each of its windows.  Only rows of the same label count, or only others.
        Returns the asking row's number, the window, the score and the id.
        """
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        most = products(up, self.highs) + products(down, self.lows)
        least = products(up, self.lows) + products(down, self.highs)
        windows = low.shape[1]
        reach = low.copy()  # rises to the k-th best score found
        found = tuple(np.empty(0, np.int64) for _ in range(3))
        for b in np.argsort(-most.max(axis=0, initial=NONE)):
            asking = np.flatnonzero(((most[:, b, None] >= reach) & (least[:, b, None] <= high) & (low <= high)).any(axis=1))
            if not len(asking):
                continue
            own_ids, own_labels, own = self.blocks[b]
            score = products(vectors[asking], own)
            fits = (labels[asking, None] == own_labels) == same
            fits &= (score >= reach[asking].min(axis=1)[:, None]) & (score <= high[asking].max(axis=1)[:, None])
            fits &= ids[asking, None] != own_ids
            row, column = np.nonzero(fits)
            value, row_at = score[row, column], asking[row]
            hit, window = np.nonzero((value[:, None] >= reach[row_at]) & (value[:, None] <= high[row_at]))
            if not len(hit):
                continue
            found = tuple(np.concatenate(p) for p in zip(found, (row_at[hit] * windows + window, value[hit], own_ids[column[hit]])))
            kept = first_of_groups(*found, k)
            found = tuple(p[kept] for p in found)
            group, at, n = np.unique(found[0], return_index=True, return_counts=True)
            full = n == k
            reach.reshape(-1)[group[full]] = np.maximum(reach.reshape(-1)[group[full]], found[1][at[full] + k - 1])
        return found[0] // windows, found[0] % windows, found[1], found[2]


def whole_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """``vec_id, label, vector`` with the components of ``embedding`` times ``scale``, rounded down."""
    v = F.col("embedding")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < 2.0**31))
    vector = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.where(fine & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))


def spreads(rows: DataFrame) -> list:
    """Mean and spread of every dimension, the widest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = batch.column(0).flatten().to_numpy().reshape(len(batch), -1).astype(np.float64)
                columns = [np.arange(values.shape[1]), np.full(values.shape[1], len(values)), values.sum(axis=0), (values**2).sum(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["axis", "n", "total", "squares"])

    parts = rows.select("vector").mapInArrow(run, "axis long, n long, total double, squares double")
    mean = F.sum("total") / F.sum("n")
    spread = F.sqrt(F.greatest(F.sum("squares") / F.sum("n") - mean * mean, F.lit(1e-9)))
    return parts.groupBy("axis").agg(mean.alias("mean"), spread.alias("spread")).orderBy(F.desc("spread"), "axis").collect()


def hilbert_blocks(rows: DataFrame, shards: int, block: int, axes: int = 8, bits: int = 7) -> DataFrame:
    """``shard`` and the columns of a block, stored; blocks follow a Hilbert curve over the widest dimensions."""
    widest = spreads(rows)[:axes]
    axis, mean, spread = (np.array([r[c] for r in widest]) for c in ("axis", "mean", "spread"))

    @F.pandas_udf("long")
    def key(vectors):
        points = np.stack(vectors)[:, axis.astype(int)]
        return vectors.map(len) * 0 + hilbert_keys(np.clip(((points - mean) / (4 * spread) + 0.5) * (1 << bits), 0, (1 << bits) - 1), bits)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), block):
                own = batch.slice(at, block)
                ids, labels, shard = own.column(0), own.column(1), own.column(3)[0].as_py()
                vectors = own.column(2).flatten().to_numpy().reshape(len(own), -1)
                lists = [[c] for c in (ids.to_numpy(), labels.to_numpy(), vectors.reshape(-1), vectors.min(axis=0), vectors.max(axis=0))]
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *[pa.array(c, pa.list_(pa.int64())) for c in lists]], ["shard", "ids", "labels", "vectors", "lows", "highs"])

    keyed = stored(rows.withColumn("key", key("vector")), "hilbert-keys")
    ordered = keyed.repartitionByRange(shards, "key", "vec_id").sortWithinPartitions("key", "vec_id")
    return stored(ordered.select("vec_id", "label", "vector", F.spark_partition_id().alias("shard")).mapInArrow(pack, f"shard int, {BLOCK_COLUMNS}"), "hilbert-blocks")


def ask_shards(blocks: DataFrame, asks: DataFrame, shards: int, search: Callable, schema: str, at_once: int = 512) -> DataFrame:
    """What ``search(shard, ids, labels, vectors, targets)`` yields for all rows of ``asks`` in every shard.

    ``asks`` has ``vec_id, label, vector, targets``.  A task gets the blocks of
    its shard first and then the asking rows, ``at_once`` at a time.
    """
    held = blocks.select("shard", F.lit(False).alias("asks"), "ids", "labels", "vectors", "lows", "highs", F.lit(None).cast("array<long>").alias("targets"))
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    none = F.lit(None).cast("array<long>")
    sent = asks.select(every.alias("shard"), F.lit(True).alias("asks"), F.array("vec_id").alias("ids"), F.array("label").alias("labels"), F.col("vector").alias("vectors"), none.alias("lows"), none.alias("highs"), "targets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, shard = None, [], None
        for batch in batches:
            numbers, asking = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asking[1:] != asking[:-1])) + 1
            for start, end in zip([0, *changes.tolist()], [*changes.tolist(), len(batch)]):
                if start < end and numbers[start] != now:
                    now, parts, shard = numbers[start], [], None
                if start < end and not asking[start]:
                    parts += [tuple(batch.column(c)[row].values.to_numpy().copy() for c in range(2, 7)) for row in range(start, end)]
                elif parts:  # a shard may have no rows
                    shard = shard or Shard(parts)
                    for at in range(start, end, at_once):
                        some = batch.slice(at, min(at_once, end - at))
                        ids, labels, vectors, targets = (some.column(c).flatten().to_numpy() for c in (2, 3, 4, 7))
                        yield search(shard, ids, labels, vectors.reshape(len(some), -1), targets.reshape(len(some), -1))

    placed = held.unionByName(sent).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
    return placed.mapInArrow(run, schema)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, scale: float = 256.0, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100),
    shard: int = 65_536, block: int = 512,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for all anchors.

    Both tables have ``vec_id``, ``label`` and ``embedding``; a row is never its
    own positive.  Scores are inner products of the components times ``scale``,
    rounded down.  A negative's score lies between the two percentages of the
    positive's.  Ties go to the smaller ``vec_id``, and ``rank`` counts from 1.

    Rows take no part that lack an id, a label or a vector, have a component
    that is null, not finite or beyond 32 bits, or another number of dimensions
    than most.  Of repeated ids one row counts, the least by label and vector.
    An empty table gives an empty result, and other columns are ignored.
    """
    found = whole_vectors(rows, scale)
    usual = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size, total = (usual["n"], usual["count"]) if usual else (0, 0)
    single = lambda df: df.where(F.size("vector") == size).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector")
    found, asked = single(found), single(whole_vectors(anchors, scale))
    # Shards are bounded in size, and there are enough of them to keep all cores at work.
    shards = max(1, -(-total // shard), min(-(-total // 4096), rows.sparkSession.sparkContext.defaultParallelism))
    blocks = hilbert_blocks(found, shards, block)
    if size == 0 or blocks.isEmpty():
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    names = ["anchor_id", "target", "score", "vec_id"]
    schema = "anchor_id long, target long, score long, vec_id long"

    def closest(own: Shard, ids, labels, vectors, targets) -> pa.RecordBatch:
        everything = np.full((len(ids), 1), NONE), np.full((len(ids), 1), np.iinfo(np.int64).max)
        row, target, score, near = own.best(ids, labels, vectors, *everything, True, positives)
        return pa.RecordBatch.from_arrays([pa.array(a) for a in (ids[row], target, score, near)], names)

    def within(own: Shard, ids, labels, vectors, targets) -> pa.RecordBatch:
        low, high = -(-targets * window[0] // 100), targets * window[1] // 100
        row, target, score, near = own.best(ids, labels, vectors, low, high, False, negatives)
        return pa.RecordBatch.from_arrays([pa.array(a) for a in (ids[row], target, score, near)], names)

    # Each shard gives a few rows for an anchor; the best of them are chosen here.
    first = lambda df, keys, k: df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)
    own = first(ask_shards(blocks, asked.withColumn("targets", F.array(F.lit(0).cast("long"))), shards, closest, schema), ["anchor_id"], positives)
    own = stored(own.select("anchor_id", (F.col("rank") - 1).cast("long").alias("target"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Anchors with fewer positives get windows that nothing fits.
    scores = own.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("target", "positive_score"))).alias("p")).select("anchor_id", F.col("p.positive_score").alias("targets"))
    filled = F.slice(F.concat("targets", F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives)
    windows = asked.join(scores, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", filled.alias("targets"))
    hard = first(ask_shards(blocks, windows, shards, within, schema), ["anchor_id", "target"], negatives)
    return hard.join(own, ["anchor_id", "target"]).select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
