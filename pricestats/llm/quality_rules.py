"""Quality rules as a cascade that runs the best rule first.

Rules differ in cost and in how many documents they reject.  Both are measured
on a sample, and the rules run in the order of documents rejected per second.
A document that one rule rejects skips the others.  The order changes only the
cost: a document is kept if it breaks no rule.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestats.llm.common import BLANKS, checkpointed, let

WINDOW = 8
#: How often the rules are run on each document of the sample, so that their own cost outweighs that of a job.
REPEATS = 20


def covered_words(windows: Column) -> Column:
    """How many words lie in windows (given by their hashes, in order) that occur twice or more."""

    def covered(found: Column) -> Column:
        # Neighbours with equal hashes are repeats; their places are then added up without overlaps.
        repeats = F.filter(
            F.transform(found, lambda w, i: F.when((w["h"] == F.get(found, i - 1)["h"]) | (w["h"] == F.get(found, i + 1)["h"]), w["at"])),
            lambda at: at.isNotNull(),
        )
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        step = lambda acc, at: F.struct((acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"), at.alias("last"))
        return F.aggregate(F.array_sort(repeats), start, step, lambda acc: acc["n"])

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    # Most texts repeat nothing, which a set of the hashes tells at little cost.
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(F.array_sort(placed), covered)).otherwise(0)


def repeated_words(words: Column) -> Column:
    """How many words lie in 8-word windows that occur at least twice in the array."""
    # Single elements are read from the array, since a slice would copy all of it for every window.
    window = lambda hashes, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
    windows = lambda hashes: F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: window(hashes, i))
    return F.when(F.size(words) > WINDOW, let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), covered_words)).otherwise(0)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every text that the rules read."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        F.array_remove(F.split(text, BLANKS), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    return split.select(
        "doc_id",
        "text",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def default_rules() -> dict[str, Column]:
    """Name and condition of rejection of each rule, over the columns of :func:`measured`."""
    n = F.col("n_words")
    return {
        "word length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
        "symbols": F.col("n_symbols") > 0.3 * n,
        "repeated lines": F.col("n_dup_lines") > 0.5 * F.col("n_lines"),
        "letters": F.length(F.regexp_replace("text", r"[\P{L}]", "")) < 0.6 * F.col("word_chars"),
        # Running text of any language has short words, such as articles; lists of names or terms may have none.
        "no short words": ~F.exists("words", lambda w: w.rlike(r"^\p{L}{1,3}$")),
    }


def cascade_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """The rules by rejected documents per second on ``sample``, best first.

    Each rule runs once to be compiled, and then for its time.  What a rule that
    does nothing takes is the cost of the job and is subtracted.
    """
    repeated = sample.withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def run(rejects: Column) -> tuple[int, float]:
        counted = repeated.agg(F.count_if(rejects))
        counted.collect()
        began = time.perf_counter()
        return counted.first()[0], time.perf_counter() - began

    _, idle = run(F.col("n_words") < 0)
    worth = {}
    for name, rejects in rules.items():
        rejected, seconds = run(rejects)
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: (-worth[name], name))


def judge(docs: DataFrame, rules: dict[str, Column] | None = None, sample_docs: int = 500) -> DataFrame:
    """The measures of every row of ``docs`` (``doc_id``, ``text``) and whether it is kept.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``.  A document fails at the base with
    fewer than 20 words, or with over 30% of its words in repeated passages.
    A null or empty text has no words.  Repeated rows get the same answer, an
    empty table gives an empty result, and other columns are ignored.
    The rules are timed on about ``sample_docs`` rows drawn at random.
    """
    rules = rules or default_rules()
    all_rows = measured(docs)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    drawn = docs.sample(min(1.0, sample_docs / max(docs.count(), 1)), seed=1)
    sample = checkpointed(measured(drawn))
    rejected = F.lit(False)
    for name in reversed(cascade_order(sample, rules)):
        rejected = F.when(rules[name], True).otherwise(rejected)
    return all_rows.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(~rejected).alias("kept"),
    )
