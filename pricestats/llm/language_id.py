"""Language identification by words first, and by shorter and shorter n-grams.

A known word scores its log frequency in every language.  A word that the
training texts lack is scored by its longest known character n-grams instead:
four characters, then three, two and one.  The language with the highest sum
wins.  Its score is its share among all languages for an average word of the
text, so a long text in an unknown language does not look certain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricestats.llm.common import checkpointed
from pricestats.llm.vocabulary import PieceCache

UNKNOWN = "und"
#: Rows that every language gives to the training at least, if it has them.
LEAST_DOCS = 200
WORD = re.compile(r"[^\W\d_]+")
GRAMS = (4, 3, 2, 1)


def words_of(text: str | None) -> list[str]:
    """The lower-case words of a text; none if it has no letter."""
    words = WORD.findall((text or "").lower())
    return words if any(c.isalpha() for w in words for c in w) else []


def grams_of(word: str, n: int) -> list[str]:
    """The n-grams of a word with its two ends marked; single letters are unmarked."""
    word = f"^{word}$" if n > 1 else word
    return [word[i : i + n] for i in range(len(word) - n + 1)]


@dataclass
class Model:
    """Log frequencies by language, one row of ``logs`` for each known word or n-gram.

    ``tables[0]`` has the rows of words, ``tables[n]`` those of n-grams.
    """

    languages: list[str]
    tables: dict[int, dict[str, int]]
    logs: np.ndarray

    def word_scores(self, word: str) -> np.ndarray:
        row = self.tables[0].get(word)
        if row is not None:
            return self.logs[row]
        for n in GRAMS:
            table = self.tables[n]
            known = [table[g] for g in grams_of(word, n) if g in table]
            if known:
                return self.logs[known].sum(axis=0) / len(known)
        return np.zeros(len(self.languages), np.float32)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for word, n in Counter(words_of(text.as_py())).items():
                if len(word) <= 40:
                    seen[lang, 0, word] += n
                    for size in GRAMS:
                        for gram in grams_of(word, size):
                            seen[lang, size, gram] += n
        rows = list(zip(*[(*k, n) for k, n in seen.items()])) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(rows, (pa.string(), pa.int32(), pa.string(), pa.int64()))], ["lang", "kind", "gram", "n"])


def train(docs: DataFrame, sample_docs: int = 4000, table_size: int = 30_000) -> Model:
    """A model from ``text`` and ``lang`` of about ``sample_docs`` rows.

    Languages take part by their number of rows, but each with ``LEAST_DOCS``
    or all it has, so that rare ones are learned from tables of any size.  The
    rows are drawn by a hash of ``doc_id`` and text.  ``table_size`` bounds the
    words and the n-grams of each length.  They are taken by their best rank in any
    language, so a large language leaves room for the words of small ones.  Rows
    without a language teach nothing.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = checkpointed(labelled.groupBy(F.col("lang").cast("string").alias("_lang")).agg(F.count(F.lit(1)).alias("_n")))
    total = sizes.agg(F.sum("_n")).first()[0] or 1
    share = F.greatest(F.lit(sample_docs / total), LEAST_DOCS / F.col("_n"))
    drawn = labelled.join(F.broadcast(sizes), F.col("lang").cast("string") == F.col("_lang"))
    drawn = drawn.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < share * (1 << 40))
    counts = drawn.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(_counted, "lang string, kind int, gram string, n long")
    counts = counts.groupBy("kind", "gram", "lang").agg(F.sum("n").alias("n"))
    own_rank = F.row_number().over(Window.partitionBy("kind", "lang").orderBy(F.desc("n"), "gram"))
    grams = counts.withColumn("rank", own_rank).groupBy("kind", "gram").agg(
        F.sum("n").alias("total"), F.min("rank").alias("rank"), F.collect_list(F.struct("lang", "n")).alias("by")
    )
    grams = checkpointed(grams.where("total > 1"))
    languages = [r.lang for r in grams.select(F.explode("by.lang").alias("lang")).distinct().orderBy("lang").collect()]
    by = F.map_from_entries("by")
    counts_by_language = F.array(*[F.coalesce(F.try_element_at(by, F.lit(lang)), F.lit(0)) for lang in languages]) if languages else F.array()
    tables: dict[int, dict[str, int]] = {}
    logs, size = [np.zeros((0, len(languages)), np.float32)], 0
    for kind in (0, *GRAMS):
        own = grams.where(F.col("kind") == kind).orderBy("rank", "gram").limit(table_size)
        own = own.select("gram", counts_by_language.cast("array<double>").alias("n")).toArrow()
        tables[kind] = {gram: size + i for i, gram in enumerate(own["gram"].to_pylist())}
        if len(own):
            n = own["n"].combine_chunks().flatten().to_numpy().reshape(len(own), -1)
            # What a language lacks is as unlikely in all, however few rows it was learned from.
            sums = np.maximum(n.sum(axis=0), 1)
            logs.append(np.log(n / sums + 0.5 / sums.max()).astype(np.float32))
        size += len(own)
    return Model(languages, tables, np.concatenate(logs))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), which replace columns of these names.

    A null text, one without letters, or any text under a model without
    languages is ``und`` with score 0.  Repeated rows get the same answer, an
    empty table gives an empty result, and only ``text`` is read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = sent.value
        known = PieceCache(lambda words: [model.word_scores(w) for w in words], room=4_000_000)
        for batch in texts:
            answers = []
            for text in batch:
                words = words_of(text) if model.languages else []
                if not words:
                    answers.append((UNKNOWN, 0.0))
                    continue
                times = Counter(words)
                total = np.array(list(times.values()), np.float64) @ np.stack(list(known.of(list(times))))
                share = np.exp((total - total.max()) / sum(times.values()))
                best = int(share.argmax())
                answers.append((model.languages[best], float(share[best] / share.sum())))
            yield pd.DataFrame(answers, columns=["lang", "score"])

    predict = predict.asNondeterministic()  # else the planner may run it once for each column
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, predict(F.col("text").cast("string")).alias("_answer")).select(
        *kept, F.col("_answer.lang").alias("lang_pred"), F.col("_answer.score").alias("score")
    )


def held_out() -> F.Column:
    """Whether a row is kept from training, to measure accuracy: a quarter, by ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
