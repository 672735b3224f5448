"""Token ids of a corpus in compressed files that are decoded in parallel.

The ids of all documents, in ascending order of ``doc_id``, are coded with a
range asymmetric numeral system.  One frequency table, counted over the whole
corpus, serves all blocks.  A block codes a million ids in interleaved lanes,
each with a state of its own, so that numpy handles a step of all lanes at once.

Blocks are independent.  Inside a block, every quarter million ids a checkpoint
keeps the states of all lanes and the place in the coded words, with a checksum
of the ids up to the next one.  A reader makes each checkpoint a row with its
own slice of the words, and decodes these rows in any order on any number of
tasks.

A folder holds ``frequencies`` and ``blocks``, both Parquet.  The files of
``blocks`` and their rows are in the order of the documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricestats.llm.common import stored
from pricestats.llm.vocabulary import PieceCache, load_tokenizer

#: Frequencies add up to two to this power; a vocabulary can't have more ids.
BITS = 20
#: States lie from here to 2**63; 32 bits are written out when one would grow beyond.
LOW = np.uint64(1 << 31)
LANES, SEGMENT, BLOCK = 512, 1 << 18, 1 << 20

PIECE = pa.struct([("doc_id", pa.int64()), ("doc_at", pa.int64()), ("n_tokens", pa.int64()), ("piece_start", pa.int64()), ("length", pa.int32())])
SEGMENTS = pa.list_(pa.struct([("states", pa.binary()), ("word_at", pa.int32()), ("n_words", pa.int32()), ("n_ids", pa.int32()), ("crc32", pa.int64()), ("pieces", pa.list_(PIECE))]))
BLOCKS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("words", pa.binary()), ("segments", SEGMENTS)])
BLOCKS_DDL = """part int, block int, n_ids long, words binary, segments array<struct<states: binary, word_at: int, n_words: int,
    n_ids: int, crc32: long, pieces: array<struct<doc_id: long, doc_at: long, n_tokens: long, piece_start: long, length: int>>>>"""


# -- token ids of texts ---------------------------------------------------------

def encoded_parts(encoder, parts: list[str], at_once: int = 1024) -> list[bytes]:
    """The ids of each part of a text as 32-bit numbers.

    A line break between two parts is a token of its own, so parts without white
    space at their ends are joined by it for one call and cut apart afterwards.
    """
    ids_of = lambda texts: [np.array(e.ids, "<u4") for e in encoder.encode_batch_fast(texts, add_special_tokens=False)]
    line = ids_of(["\n"])[0]
    simple = [len(line) == 1 and p.isprintable() and p != " " and " " not in p[1:] for p in parts]
    joined = [p for p, s in zip(parts, simple) if s]
    found, other = [], iter(ids_of([p for p, s in zip(parts, simple) if not s]))
    for at in range(0, len(joined), at_once):
        ids = ids_of(["\n".join(joined[at : at + at_once])])[0]
        ends, raw = (4 * np.flatnonzero(ids == line[0])).tolist(), ids.tobytes()
        found += [raw[start:end] for start, end in zip([0, *(end + 4 for end in ends)], [*ends, len(raw)])]
    found = iter(found)
    return [next(found) if s else next(other).tobytes() for s in simple]


@lru_cache(maxsize=2)
def part_ids(path: str) -> PieceCache:
    """Ids of parts of texts (UTF-8) as 32-bit numbers; a Python worker keeps them for its later tasks."""
    encoder = load_tokenizer(path)
    return PieceCache(lambda parts: encoded_parts(encoder, [p.decode() for p in parts]), room=4_000_000)


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 text where a new pre-token begins, whatever surrounds them.

    These are spaces after a character other than white space, and common
    punctuation after a letter from a to z.
    """
    at = np.flatnonzero(data == 0x20)
    last, before = data[at - 1], data[at - 2]
    # Endings of white space of two or three bytes; other characters that end alike are just not cut after.
    white = ((before == 0xC2) & ((last == 0x85) | (last == 0xA0))) | np.isin(before, (0x80, 0x81, 0x9A))
    spaces = at[(at > 1) & (last > 0x20) & (last != 0x7F) & ((last < 0x7F) | ~white)]
    marks = np.flatnonzero(MARKS[data])
    letter = (data[marks - 1] | 0x20) - 0x61 < 26
    return np.sort(np.concatenate([spaces, marks[(marks > 0) & letter]]), kind="stable")


#: Whether a byte is one of the marks that end words; none is part of a special token.
MARKS = np.isin(np.arange(256), list(b".,;:!?\"'()"))


def encoded_texts(texts: pa.Array, known: PieceCache, at_once: int = 100_000) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, and where each text begins and the last ends."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), "")])
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.empty(0, "<u4"), np.zeros(len(offsets), np.int64)
    cuts = safe_cuts(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]) + offsets[0]
    bounds = np.sort(np.concatenate([offsets, cuts.astype(np.int32)]), kind="stable")  # two sorted runs
    bounds = bounds[np.r_[True, bounds[1:] != bounds[:-1]]]
    found, ends = [], [np.zeros(1, np.int64)]
    for first in range(0, len(bounds) - 1, at_once):
        own = bounds[first : first + at_once + 1]
        parts = pa.Array.from_buffers(pa.binary(), len(own) - 1, [None, pa.py_buffer(own), data]).dictionary_encode()
        ids = list(known.of(parts.dictionary.to_pylist()))
        sizes, which = np.fromiter(map(len, ids), np.int64, len(ids)) // 4, parts.indices.to_numpy()
        counts, starts = sizes[which], np.cumsum(sizes) - sizes
        after = np.cumsum(counts)
        found.append(np.frombuffer(b"".join(ids), "<u4")[np.repeat(starts[which] - after + counts, counts) + np.arange(after[-1])])
        ends.append(after + ends[-1][-1])
    return np.concatenate(found), np.concatenate(ends)[np.searchsorted(bounds, offsets)]


# -- coding ---------------------------------------------------------------------

class Table:
    """Frequencies of ids, scaled so that every counted id has a part of the range."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.ids, self.frequency = ids.astype(np.uint32), frequencies.astype(np.uint64)
        self.below = np.cumsum(self.frequency) - self.frequency
        self.place = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.place[ids] = np.arange(len(ids))

    @classmethod
    def counted(cls, counts: dict[int, int]) -> Table:
        total, spare = sum(counts.values()), (1 << BITS) - len(counts)
        if spare < 0:
            raise ValueError(f"more than {1 << BITS} different ids")
        scaled = {i: 1 + n * spare // total for i, n in sorted(counts.items())}
        if scaled:
            scaled[max(counts, key=counts.get)] += (1 << BITS) - sum(scaled.values())
        return cls(np.array(list(scaled), np.int64), np.array(list(scaled.values()), np.int64))

    def encode(self, ids: np.ndarray, segment: int = SEGMENT) -> tuple[np.ndarray, list[tuple[np.ndarray, int, int]]]:
        """The words of a block, and for every segment its states, first word and first id."""
        lanes = min(LANES, max(1, len(ids) // 256))
        place = self.place[ids]
        frequency, below = self.frequency[place], self.below[place]
        state, words, n_words, marks = np.full(lanes, LOW), [], 0, []
        per_segment = max(1, segment // lanes) * lanes
        for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
            f, x = frequency[at : at + lanes], state[: len(ids) - at]
            full = x >= f << np.uint64(63 - BITS)
            if full.any():
                words.append(x[full].astype("<u4"))
                n_words += len(words[-1])
                x = np.where(full, x >> np.uint64(32), x)
            high, rest = np.divmod(x, f)
            state[: len(f)] = (high << np.uint64(BITS)) + rest + below[at : at + lanes]
            if at % per_segment == 0:
                marks.append((state.copy(), n_words, at))
        words.reverse()
        return np.concatenate([*words, np.empty(0, "<u4")]), [(s, n_words - n, at) for s, n, at in reversed(marks)]

    def decode(self, states: np.ndarray, words: np.ndarray, n_ids: int) -> np.ndarray:
        """The ids of a segment."""
        if not hasattr(self, "owner"):
            self.owner = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.frequency.astype(np.int64))
        state, lanes, used = states.copy(), len(states), 0
        found = np.empty(n_ids, np.int32)
        for at in range(0, n_ids, lanes):
            x = state[: n_ids - at]
            slot = x & np.uint64((1 << BITS) - 1)
            place = self.owner[slot]
            found[at : at + lanes] = place
            x = self.frequency[place] * (x >> np.uint64(BITS)) + slot - self.below[place]
            short = np.flatnonzero(x < LOW)
            if len(short):
                x[short] = (x[short] << np.uint64(32)) | words[used : used + len(short)]
                used += len(short)
            state[: len(x)] = x
        return self.ids[found]


# -- writing and reading ----------------------------------------------------------

def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Write the token ids of all texts, each with ``end_id`` after it, to the new folder ``path``.

    A null text counts as empty, so only ``end_id`` stands for it.  Documents
    without a ``doc_id`` come first; those with the same lie beside each other,
    repeated rows as often as they came.  An empty table gives an empty folder
    that can be read.  Other columns are ignored.  ``tokenizer`` is the path of
    a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    width = "<u2" if load_tokenizer(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"  # of the stored ids before coding
    end = np.array([end_id], width).tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = part_ids(tokenizer)
        for batch in batches:
            ids, bounds = encoded_texts(batch.column(2), known)
            ids = ids.astype(width)
            own = [ids[a:b].tobytes() + end for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(own, pa.binary())], ["doc_id", "tie", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                own = np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=len(seen))
                own[: len(seen)] += seen
                seen = own
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(seen[found])], ["id", "n"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), F.col("text").cast("string"))
    ids = stored(texts.mapInArrow(tokenise, "doc_id long, tie long, ids binary"), "token-ids")
    counts = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = Table.counted({r.id: r.n for r in counts.collect()})  # a row for each id of the vocabulary
    rows = list(zip(table.ids.tolist(), table.frequency.astype(np.int64).tolist()))
    docs.sparkSession.createDataFrame(rows, "id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    sent = docs.sparkSession.sparkContext.broadcast(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pieces, size, before, block, part = [], [], 0, 0, 0, 0

        def coded() -> pa.RecordBatch:
            own = np.concatenate(held)
            words, marks = sent.value.encode(own, SEGMENT)
            segments, todo = [], iter(pieces)
            piece = next(todo)
            for (states, word, at), after in zip(marks, [*marks[1:], (None, len(words), len(own))]):
                inside, left = [], after[2] - at
                while left:
                    doc, doc_at, n, start, length = piece
                    took = min(left, length)
                    inside.append({"doc_id": doc, "doc_at": doc_at, "n_tokens": n, "piece_start": start, "length": took})
                    left -= took
                    piece = (doc, doc_at, n, start + took, length - took) if took < length else next(todo, None)
                crc = zlib.crc32(own[at : after[2]].astype("<u4"))
                segments.append({"states": states.astype("<u8").tobytes(), "word_at": word, "n_words": after[1] - word, "n_ids": after[2] - at, "crc32": crc, "pieces": inside})
            return pa.RecordBatch.from_pylist([{"part": part, "block": block, "n_ids": len(own), "words": words.tobytes(), "segments": segments}], BLOCKS)

        for batch in batches:
            for doc, ids, part in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = np.frombuffer(ids.as_buffer(), width)
                at = 0
                while at < len(ids):
                    held.append(ids[at : at + BLOCK - size])
                    pieces.append((doc, before, len(ids), at, len(held[-1])))
                    at, size = at + len(held[-1]), size + len(held[-1])
                    if size == BLOCK:
                        yield coded()
                        held, pieces, size, block = [], [], 0, block + 1
                before += len(ids)
        if held:
            yield coded()

    # Row numbers, the last key, spread rows that are all alike over several tasks.
    keys = ["doc_id", "tie", "row"]
    ordered = ids.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    blocks = ordered.select("doc_id", "ids", F.spark_partition_id().alias("part")).mapInArrow(encode, BLOCKS_DDL)
    blocks.write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, piece_start, length, ids`` for the documents of a folder.

    ``start`` counts the ids of all documents before this one.  ``ids`` are
    little-endian 32-bit numbers.  A document that crosses a checkpoint comes
    in several pieces, told by ``piece_start``.  Ids that don't agree with
    their checksum raise an error.
    """
    rows = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()  # a row for each id of the vocabulary
    sent = spark.sparkContext.broadcast(Table(np.array([r.id for r in rows], np.int64), np.array([r.frequency for r in rows], np.int64)))
    blocks = spark.read.schema(BLOCKS_DDL).parquet(f"{path}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each written file
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    segments = blocks.select("part", "words", F.explode("segments").alias("s")).select(
        "part", "s.states", F.substring("words", 4 * F.col("s.word_at") + 1, 4 * F.col("s.n_words")).alias("words"), "s.n_ids", "s.crc32", "s.pieces"
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                states, words, n_ids, crc, part_start = (batch.column(i)[row] for i in (0, 1, 2, 3, 5))
                ids = sent.value.decode(np.frombuffer(states.as_buffer(), "<u8"), np.frombuffer(words.as_buffer(), "<u4"), n_ids.as_py()).astype("<u4")
                if zlib.crc32(ids) != crc.as_py():
                    raise ValueError("token ids don't agree with their checksum")
                own = pa.RecordBatch.from_struct_array(batch.column(4)[row].values)
                ends = np.cumsum(own["length"].to_numpy())
                cut = [ids[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
                start = pc.add(own["doc_at"], part_start)
                yield pa.RecordBatch.from_arrays([own["doc_id"], start, own["n_tokens"], own["piece_start"], own["length"], pa.array(cut, pa.binary())], ["doc_id", "start", "n_tokens", "piece_start", "length", "ids"])

    return segments.join(parts, "part").select("states", "words", "n_ids", "crc32", "pieces", "part_start").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, piece_start long, length int, ids binary"
    )


# -- checksums of whole documents ---------------------------------------------------

def crc32_joined(first: int, second: int, length: int) -> int:
    """The crc32 of two byte strings one after the other, from theirs and the length of the second."""

    def times(a: int, b: int) -> int:
        """The product of two polynomials over bits, highest power first, by the polynomial of crc32."""
        product = 0
        for bit in range(31, -1, -1):
            product ^= b if a >> bit & 1 else 0
            b = b >> 1 ^ (0xEDB88320 if b & 1 else 0)
        return product

    power, shift = 1 << 31, 1 << 23  # x**0 and x**8, one byte
    while length:
        power, shift, length = times(power, shift) if length & 1 else power, times(shift, shift), length >> 1
    return times(first, power) ^ second


def document_checksums(pieces: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of whole documents from :func:`read_token_files`."""

    @F.pandas_udf("long")
    def joined(found: pd.Series) -> pd.Series:
        def whole(own) -> int:
            crc = own[0]["crc32"]
            for piece in own[1:]:
                crc = crc32_joined(crc, piece["crc32"], 4 * piece["length"])
            return crc

        return found.map(whole)

    told = pieces.select("doc_id", "start", "n_tokens", F.struct("piece_start", F.crc32("ids").alias("crc32"), "length").alias("piece"))
    found = told.groupBy("doc_id", "start", "n_tokens").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    return found.select("doc_id", "start", "n_tokens", joined("pieces").alias("ids_crc32"))
