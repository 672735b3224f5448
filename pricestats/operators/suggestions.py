"""The most similar catalog key for every key that a catalog lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within_edits(wanted: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """Pairs ``wanted, known, distance`` of texts at most so many edits apart.

    A known text is cut into one segment more than there are edits, so at least
    one of them is found unchanged in a wanted text.  Where it can start follows
    from both lengths: ``i`` segments to its left take at least one edit each if
    it moved further than ``i``, and likewise to its right.  The join on segments
    replaces a comparison of all pairs; the exact distance is then computed for
    what it finds.
    """
    n = edits + 1
    segment = F.explode(F.sequence(F.lit(0), F.lit(edits)))

    def cut(length: str) -> dict[str, F.Column]:
        """Start and size of a segment; the last ones are longer by one."""
        size, longer = F.floor(F.col(length) / n), F.col(length) % n
        extra = F.greatest(F.col("i") - (n - longer), F.lit(0))
        return {"at": (F.col("i") * size + extra).cast("int"), "size": (size + (F.col("i") >= n - longer).cast("int")).cast("int")}

    held = known.select("known", F.length("known").alias("length"), segment.alias("i")).withColumns(cut("length"))
    held = held.select("known", "length", "i", F.substr("known", F.col("at") + 1, F.col("size")).alias("part"))
    own = F.length("wanted")
    lengths = F.explode(F.sequence(F.greatest(own - edits, F.lit(0)), own + edits))
    asked = wanted.select("wanted", lengths.alias("length")).select("*", segment.alias("i")).withColumns(cut("length"))
    moved = own - F.col("length")
    first = F.greatest(F.col("at") - F.col("i"), F.col("at") + moved - (edits - F.col("i")), F.lit(0))
    last = F.least(F.col("at") + F.col("i"), F.col("at") + moved + (edits - F.col("i")), own - F.col("size"))
    starts = F.when(first <= last, F.sequence(first, last))
    asked = asked.withColumn("start", F.explode(starts)).select("wanted", "length", "i", F.substr("wanted", F.col("start") + 1, F.col("size")).alias("part"))
    found = asked.join(held, ["length", "i", "part"]).select("wanted", "known", F.levenshtein("wanted", "known", edits).alias("distance"))
    return found.filter("distance >= 0")


def key_suggestions(clean: DataFrame, products: DataFrame, edits: int = 4) -> DataFrame:
    """Per module and article key without a product: its quotes and the nearest catalog key.

    Ties go to the smallest key; without a key in reach the suggestion is null.
    """
    lacking = clean.filter("article_key IS NOT NULL").groupBy("module", "article_key").agg(F.count(F.lit(1)).alias("n_quotes"))
    lacking = lacking.join(products.select("article_key"), "article_key", "left_anti")
    near = within_edits(lacking.select(F.col("article_key").alias("wanted")).distinct(), products.select(F.col("article_key").alias("known")), edits)
    best = near.groupBy("wanted").agg(F.min(F.struct("distance", "known")).alias("b")).select(
        F.col("wanted").alias("article_key"), F.col("b.known").alias("suggested_key"), F.col("b.distance").alias("distance")
    )
    names = products.select(F.col("article_key").alias("suggested_key"), "product")
    return lacking.join(best.join(names, "suggested_key"), "article_key", "left").select(
        "module", "article_key", "n_quotes", "suggested_key", "distance", "product"
    )
