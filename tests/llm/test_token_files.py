"""Token files: exact round trips, order, checkpoints and checksums."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from pricestats.llm import token_files
from pricestats.llm.vocabulary import load_tokenizer

# Texts made up for the test: odd white space, special strings, scripts and lengths.
TEXTS = [
    "", None, " ", "a", "  two  spaces   three\n\n x", "<|endoftext|> in <|endoftext|>text", "é à b   c　 d", "語 の 文 章",
    "tab\t then \x1f unit", "it's we'll  'tis", "word " * 3000, "x" * 5000, "🙂 🙂🙂  🙂", "\u0085 a\u0085 b", " lead", "trail  ",
]


def expected_ids(texts):
    encoder = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [encoder.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


@pytest.mark.parametrize("small", [True, False])
def test_files_give_back_all_ids_in_order(spark, tmp_path, monkeypatch, small):
    if small:  # documents then cross checkpoints and blocks
        monkeypatch.setattr(token_files, "SEGMENT", 512)
        monkeypatch.setattr(token_files, "BLOCK", 2048)
    rows = [(i * 7 % 16, t, "other") for i, t in enumerate(TEXTS)] + [(3, "again", "x"), (3, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    path = str(tmp_path / "files")
    token_files.write_token_files(docs, path)
    pieces = token_files.read_token_files(spark, path)
    found = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.start, r.piece_start)):
        found.setdefault((r.start, r.doc_id, r.n_tokens), bytearray()).extend(r.ids)
    order = [doc for _, doc, _ in found]
    assert order == sorted(order, key=lambda d: -1 if d is None else d)
    at = 0
    for (start, _, n), ids in found.items():
        assert start == at and len(ids) == 4 * n
        at += n
    want = sorted((r[0] if r[0] is not None else -1, ids) for r, ids in zip(rows, expected_ids([r[1] for r in rows])))
    assert sorted((-1 if doc is None else doc, np.frombuffer(ids, "<u4").tolist()) for (_, doc, _), ids in found.items()) == want
    sums = {(r.start, r.doc_id): r.ids_crc32 for r in token_files.document_checksums(pieces).collect()}
    assert sums == {(start, doc): zlib.crc32(ids) for (start, doc, _), ids in found.items()}


def test_empty_table_and_one_kind_of_id(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    token_files.write_token_files(spark.createDataFrame([(1, None), (2, "")], docs.schema), str(tmp_path / "ends"))
    assert [r.n_tokens for r in token_files.read_token_files(spark, str(tmp_path / "ends")).collect()] == [1, 1]


def test_coding_is_close_to_the_entropy():
    ids = np.random.default_rng(1).zipf(1.3, 300_000) % 40_000
    values, counts = np.unique(ids, return_counts=True)
    table = token_files.Table.counted(dict(zip(values.tolist(), counts.tolist())))
    words, marks = table.encode(ids)
    bits = -(counts * np.log2(counts / counts.sum())).sum()
    assert 32 * len(words) < 1.02 * bits
    ends = [*[(w, at) for _, w, at in marks[1:]], (len(words), len(ids))]
    for (states, word, at), (last, end) in zip(marks, ends):
        assert (table.decode(states, words[word:last], end - at) == ids[at:end]).all()
