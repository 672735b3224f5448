"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

Every document gets a 64-bit fingerprint of its word shingles.  Documents
whose fingerprints differ in at most three bits are linked, and linked
documents form a group.

**Keys.**  A fingerprint is cut into four segments of 16 bits.  With at most
three differing bits, some segment is equal in both fingerprints while the
segment after it (in a circle) differs in at most one bit.  The equal segment
goes into the key as it is.  The other is read as a word of the binary Golay
code (23 bits, where each word decodes to the one codeword within three bits),
and gives a key for every codeword to which the word or one with a single
flipped bit decodes: one to six.  The codeword of the other fingerprint's
segment is always among them, so linked fingerprints share a key.

**Hot groups.**  Equal fingerprints are merged first.  In a bucket of equal
keys, a search from fingerprint to fingerprint returns links that connect what
is connected, not all pairs.  Buckets above ``block`` fingerprints are split,
and each pair of parts is compared by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestats.llm.common import checkpointed, components, stored

SEED = 42
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code.
GENERATOR = 0b101011100011


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word after division by the generator."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def _error_patterns() -> np.ndarray:
    """By syndrome, the only pattern of at most three flipped bits that has it."""
    flips = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    found = np.zeros(2048, dtype=np.int64)
    found[_syndromes(flips)] = flips
    return found


_ERRORS = _error_patterns()
#: By 16-bit segment, the index (12 bits) of the codeword it decodes to.
_CODEWORDS = np.arange(1 << 16)
_CODEWORDS = ((_CODEWORDS ^ _ERRORS[_syndromes(_CODEWORDS)]) >> 11).astype(np.int64)


def codeword_keys(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, codeword index) for every codeword near each 16-bit segment."""
    flips = np.concatenate([[0], 1 << np.arange(16)])
    near = np.sort(_CODEWORDS[segments[:, None] ^ flips], axis=1)
    fresh = np.ones(near.shape, dtype=bool)
    fresh[:, 1:] = near[:, 1:] != near[:, :-1]
    return np.nonzero(fresh)[0], near[fresh]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: each bit is one if over half the shingle hashes set it.

    ASCII letters count as lower case and repeated shingles count again.  A
    text with fewer words than a shingle is hashed whole; one without words
    has the fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())),
        np.uint64,
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):  # bounds the unpacked bits of a very long text
        part = hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, text_id, bits``: each document's fingerprint as a signed 64-bit number, and the hash of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(bits.view(np.int64))], ["doc_id", "text_id", "bits"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text, F.xxhash64(text)).mapInArrow(run, "doc_id long, text_id long, bits long")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        bits = b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        parts = [(bits >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
        for i in range(4):
            row, word = codeword_keys(parts[(i + 1) % 4])
            key = (i << 28) | (parts[i][row] << 12) | word
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(bits[row].view(np.int64))], ["key", "bits"])


def connect(bits: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints joined by steps of at most ``distance`` bits.

    Each found fingerprint is compared with those not reached so far, which in
    a dense group are soon none.
    """
    links, rest = [], np.unique(bits)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            if near.any():
                links += [(at, x) for x in rest[near]]
                queue += list(rest[near])
                rest = rest[~near]
    return links


def _linker(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = None, []

        def links(runs):
            found = [x for r in runs for x in connect(r, distance)]
            a = np.array([x for x, _ in found], dtype=np.uint64).view(np.int64)
            b = np.array([x for _, x in found], dtype=np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            bits = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
            full = []
            if keys[0] != held_key:
                full, held = ([np.concatenate(held)] if sum(map(len, held)) > 1 else []), []
            if len(starts) > 1:  # the first run ends here and may have begun in an earlier batch
                first = np.concatenate([*held, bits[: ends[0]]])
                full += [first] if len(first) > 1 else []
                full += [bits[s:e] for s, e in zip(starts[1:-1], ends[1:-1]) if e - s > 1]
                held = []
            held_key = keys[-1]
            held.append(bits[starts[-1] :].copy())
            if full:
                yield links(full)
        if sum(map(len, held)) > 1:
            yield links([np.concatenate(held)])

    return run


def fingerprint_links(nodes: DataFrame, distance: int = 3, block: int = 50_000) -> DataFrame:
    """``a, b``: links that connect the distinct ``bits`` of ``nodes``."""
    if not 0 <= distance <= 3:
        raise ValueError("the keys find fingerprints that differ in at most three bits")
    keys = nodes.select("bits").mapInArrow(_keys, "key long, bits long")
    crowded = keys.groupBy("key").count().where(F.col("count") > block)
    crowded = checkpointed(crowded.select("key", F.ceil(F.col("count") / block).cast("int").alias("parts")))
    usual = keys.select(F.col("key").alias("bucket"), "bits")
    if not crowded.isEmpty():
        part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
        pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.xxhash64("key", F.least(j, part), F.greatest(j, part)))
        split = keys.join(crowded, "key").select(F.explode(pairs).alias("bucket"), "bits")
        usual = keys.join(crowded, "key", "left_anti").select(F.col("key").alias("bucket"), "bits").union(split)
    return usual.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_linker(distance), "a long, b long").distinct()


def grouped(marked: DataFrame, first: Column, distance: int) -> DataFrame:
    """``bits, first, component`` for every different fingerprint of ``marked``, with the least ``first`` of its rows."""
    nodes = checkpointed(marked.groupBy("bits").agg(F.min(first).alias("first")))
    groups = components(fingerprint_links(nodes, distance)).withColumnRenamed("node", "bits")
    return checkpointed(nodes.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits")))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach.  A null or
    empty text has the fingerprint 0 and is linked like any other.  Repeated
    rows are returned as often as they came; a row without ``doc_id`` belongs
    to its group, which it names only if no row there has an id.  An empty
    table gives an empty result, and other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    placed = grouped(marked, F.col("doc_id"), distance)
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = checkpointed(placed.join(names, "component").select("bits", "component_id"))
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest ``doc_id``.

    Rows without ``doc_id`` come after all others, and among rows that share
    one the hash of the text decides.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    placed = grouped(fingerprints(docs, shingle), row, distance)
    first = placed.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.doc_id").alias("_doc"), F.col("first.text_id").alias("_text"))
    marked = docs.withColumns({"_own_doc": F.col("doc_id").cast("long"), "_own_text": F.xxhash64(F.col("text").cast("string"))})
    kept = marked.join(first, F.col("_own_doc").eqNullSafe(F.col("_doc")) & (F.col("_own_text") == F.col("_text")), "left_semi")
    return kept.dropDuplicates(["_own_doc", "_own_text"]).drop("_own_doc", "_own_text")
