"""Exact token counts of whole documents without shuffling their words.

A text is cut at spaces where the tokenizer always begins a new pre-token, so
the counts of the parts add up to the count of the text.  The lengths of
frequent parts come from a small table sent to every executor, the others from
a bounded cache that each worker fills with the tokenizer itself.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestats.llm.vocabulary import PieceCache, load_tokenizer

#: A space after a character that is no white space: a new pre-token begins there.
CUT = re.compile(r"(?<=\S) ")


def parts(text: str) -> list[str]:
    """The text in parts; all but the first have lost the space that they begin with."""
    return CUT.split(text)


def frequent_parts(docs: DataFrame, sample_docs: int, size: int) -> list[str]:
    """The ``size`` most frequent parts of about ``sample_docs`` documents drawn at random.

    They decide only how fast counting goes, never a count.  The parts are counted
    where the documents are read, so no text is sent anywhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(p for t in batch.column(0) for p in parts(t.as_py() or "")[1:] if len(p) < 40)
            top = seen.most_common(size)
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["part", "n"])

    drawn = docs.select(F.col("text").cast("string")).sample(min(1.0, sample_docs / max(docs.count(), 1)), seed=1)
    counted = drawn.mapInArrow(run, "part string, n long")
    rows = counted.groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(size).collect()
    return [r.part for r in rows]


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024, sample_docs: int = 5000, table_size: int = 50_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null text counts as empty: no bytes and no tokens.  Special strings
    inside a text count as the tokenizer reads them.  Repeated rows are
    returned as often as they came, an empty table gives an empty result, and
    other columns are ignored.  ``tokenizer`` is the path of a tokenizer file,
    by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.  ``table_size``
    bounds what is sent to the executors.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    common = frequent_parts(docs, sample_docs, table_size)
    encoder = load_tokenizer(tokenizer)
    lengths = np.array([len(e.ids) for e in encoder.encode_batch_fast([" " + p for p in common], add_special_tokens=False)], np.uint16)
    sent = docs.sparkSession.sparkContext.broadcast((common, lengths.tobytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)

        def lengths_of(words: list[str]) -> list[int]:
            return [len(e.ids) for e in encoder.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]

        words, sizes = sent.value
        known = PieceCache(lengths_of, dict(zip(words, np.frombuffer(sizes, np.uint16).tolist())))
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                first, *rest = parts(text)
                n_bytes.append(len(text.encode("utf-8", "surrogatepass")))
                n_tokens.append(len(encoder.encode(first, add_special_tokens=False).ids) + sum(known.of(rest)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array([n > limit for n in n_tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
