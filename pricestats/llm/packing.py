"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence, dealt at random (by a
hash) into groups of some thousand, and packed group by group with first-fit
decreasing: pieces go from longest to shortest, each into the first sequence
that has room.  Documents that come in an order, as that of a mix of sources,
are grouped by stretches of it instead, and their sequences follow it.  A tournament tree over the free room of the sequences finds
that sequence in logarithmic time.  Groups of this size waste about as little
as one packing of everything would, and each is a small task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestats.llm.vocabulary import word_ids

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, order: str | None = None) -> DataFrame:
    """The pieces of every document's token ids, with ``end_id`` after the last, and the document's ``place`` by ``order``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text, place in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = b"".join(known.of((text.as_py() or "").replace("\n", " ").split(" "))) + end
                for at in range(0, len(ids), 4 * size):
                    part = ids[at : at + 4 * size]
                    rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4, place))
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], [*COLUMNS, "place"])

    place = (F.col(order) if order else F.lit(None)).cast("long")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), place).mapInArrow(run, PIECES + ", place long")


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of every piece; no length exceeds ``size``."""
    order = np.argsort(-lengths, kind="stable")
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [size] * (2 * leaves)  # a node holds the most room of any sequence below it
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in order.tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node = 2 * node if room[2 * node] >= need else 2 * node + 1
        bins[i], offsets[i] = node - leaves, size - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, size: int = 4096, group: int = 4096, order: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.  A null or empty text is a document of ``end_id`` alone.
    Repeated rows are packed as often as they came, an empty table gives an
    empty result, and other columns are ignored.  ``group`` is the mean number
    of documents packed together; ``tokenizer`` is the path of a tokenizer file,
    by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    ``order`` names a column of whole numbers, one for each document.  Then
    every ``group`` numbers are packed together, and ``sequence_id`` rises with
    them; within a group, sequences are in the order of their longest pieces.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenised_pieces(docs, tokenizer, end_id, size, order)
    if order:
        dealt = pieces.withColumn("group", F.floor(F.col("place") / group))
    else:
        groups = max(1, -(-docs.count() // group))
        dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), size)
        if order:
            longest = np.unique(bins, return_index=True)[1]
            bins = np.argsort(np.argsort(rows["place"].to_numpy()[longest], kind="stable"))[bins]
        sequences = (rows["group"].to_numpy() << 32) + bins
        return rows.select(COLUMNS).append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))

    return dealt.groupBy("group").applyInArrow(place, PIECES + ", sequence_id long, offset long")
