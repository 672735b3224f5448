"""Mixing of document sources to target weights, every source at its own rate.

Each source's documents, in a random but fixed order, are cut into blocks.  On
a common clock, block ``k`` of a source with weight ``w`` is released at
``k / w`` and due at ``(k + 1) / w``.  Of the released blocks, the one that is
due first comes next.  So every source stays within less than one block of its
exact share, however many there are.

The clock moves by one over the weights of all sources that last, for each block.
When a source runs out, the others share its part from then on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestats.llm.common import checkpointed, position_within


def earliest_due(sources: list[tuple[int, float]]) -> Iterator[tuple[int, int]]:
    """The source and number of every block in order, for sources given by number of blocks and weight.

    Blocks due at the same time go by the number of their source.
    """
    now, weight = 0.0, sum(w for _, w in sources)
    waiting = [(0.0, source, 0) for source in range(len(sources))]
    released: list[tuple[float, int, int]] = []
    while waiting or released:
        # A release may lie beyond the clock by its rounding alone, also when no other block is left.
        while waiting and (waiting[0][0] <= now * (1 + 1e-12) or not released):
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(released, ((block + 1) / sources[source][1], source, block))
        due, source, block = heapq.heappop(released)
        yield source, block
        blocks, own = sources[source]
        now += 1 / weight
        if block + 1 < blocks:
            heapq.heappush(waiting, (due, source, block + 1))
        elif waiting or released:
            weight -= own
            now += (own * now - blocks) / weight  # what the source had too little or too much is left to the others


class Schedule:
    """Slots for the blocks of sources, given as ``(documents, weight): number of such sources``."""

    def __init__(self, kinds: dict[tuple[int, float], int], block: int):
        self.block, self.first, sources, places = block, {}, [], [0]
        for (docs, weight), copies in sorted(kinds.items()):
            blocks = -(-docs // block)
            self.first[docs, weight] = places[-1], blocks
            sources += [(blocks, weight)] * copies
            places += range(places[-1] + blocks, places[-1] + copies * blocks + 1, blocks)
        self.slots = np.empty(places[-1], np.int64)
        for slot, (source, number) in enumerate(earliest_due(sources)):
            self.slots[places[source] + number] = slot

    def slots_of(self, kind: tuple[int, float], source: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The slots of blocks of sources of one kind, both numbered from 0."""
        first, blocks = self.first[kind]
        return self.slots[first + source * blocks + block]


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block: int = 8, power: float = 0.5, seed: int = 7, most_blocks: int = 500_000) -> DataFrame:
    """``doc_id, source, mix_position`` for every document of ``docs``.

    In the order of ``mix_position`` every source keeps its share of the
    documents as long as it lasts.  ``weights`` gives the target weights by
    source, with that of all others together under ``None``; without it a
    source weighs its number of documents to the ``power``, which lifts small
    sources.  A null source is a source of its own.  Rows equal in ``doc_id``
    and ``source`` are one document.  Positions rise but may leave gaps.  An
    empty table gives an empty result, and other columns are ignored.

    The schedule is made on the driver, from one entry for each source and block.
    So blocks hold more than ``block`` documents where there would be more than
    ``most_blocks`` of them.
    """
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source")).distinct()
    lane, weight = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), F.pow("n", F.lit(power))
    if weights:
        least = min((w for w in weights.values() if w > 0), default=1.0) / 1000  # of sources to which no weight is given
        given = {"" if s is None else f"={s}": float(max(w, least)) for s, w in weights.items()}
        lane = F.when(lane.isin(list(given)), lane).otherwise("")
        weight = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in given.items() for x in pair]), F.col("lane")), F.lit(least))
    keyed = rows.select(lane.alias("lane"), F.xxhash64(F.lit(seed), "doc_id", "source").alias("_order"), "doc_id", "source")
    ordered = position_within(keyed, ["lane"], ["_order", "doc_id", "source"])
    sizes = checkpointed(keyed.groupBy("lane").agg(F.count(F.lit(1)).alias("n")).withColumn("weight", weight))
    kinds = {(r.n, r.weight): r["count"] for r in sizes.groupBy("n", "weight").count().collect()}
    block = max(block, -(-sum(n * copies for (n, _), copies in kinds.items()) // most_blocks))
    sent = docs.sparkSession.sparkContext.broadcast(Schedule(kinds, block))
    lanes = position_within(sizes, ["n", "weight"], ["lane"]).withColumnRenamed("position", "turn")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            slots = np.empty(len(rows), np.int64)
            at, turn = rows["position"].to_numpy(), rows["turn"].to_numpy()
            for kind, group in rows.groupby(["n", "weight"], sort=False).indices.items():
                slots[group] = sent.value.slots_of(kind, turn[group], at[group] // block)
            yield rows[["doc_id", "source"]].assign(mix_position=slots * block + at % block)

    kind = dict(rows.dtypes)["doc_id"]
    return ordered.join(lanes, "lane").select("n", "weight", "turn", "position", F.col("doc_id").cast("string"), "source").mapInPandas(
        place, "doc_id string, source string, mix_position long"
    ).select(F.col("doc_id").cast(kind), "source", "mix_position")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block: int = 8, power: float = 0.5) -> DataFrame:
    """Every row of ``docs`` with its ``mix_position``, sorted by it.

    Different texts have places of their own, also without a ``doc_id`` or with the same.
    """
    marked = docs.drop("mix_position").withColumn("_row", F.xxhash64("doc_id", "text"))
    places = mix(marked.select(F.col("_row").alias("doc_id"), "source"), weights, block, power)
    places = places.select(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), "mix_position")
    same = (F.col("_row") == F.col("_doc")) & F.col("source").cast("string").eqNullSafe(F.col("_source"))
    return marked.join(places, same).orderBy("mix_position").drop("_row", "_doc", "_source")
