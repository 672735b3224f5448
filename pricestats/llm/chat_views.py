"""Training dialogues from each participant's point of view.

A conversation is rendered once for every participant: that speaker becomes the
assistant, the others become users who carry their names, and system turns stay.
Only the assistant's words are to be learned; a mask gives their places in the
rendered text.

A view holds the whole conversation.  Only one too large for a task's memory is
cut into parts, and each part opens with turns from before it, which are not to
be learned again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestats.llm.common import checkpointed, position_within

#: Turns and characters of the largest conversation that is rendered whole.
MOST_TURNS, MOST_CHARS = 5000, 4_000_000
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rendered(turns: Column, speaker: Column) -> Column:
    """Text and mask of an array of turns (``name``, ``content``, ``earlier``) as ``speaker`` sees them."""

    def add(done: Column, turn: Column) -> Column:
        own = turn["name"] == speaker
        head = F.concat(
            F.lit(OPEN),
            F.when(own, "assistant").when(turn["name"] == "system", "system").otherwise(F.concat(F.lit("user name="), turn["name"])),
            F.lit("\n"),
        )
        start = done["size"] + F.length(head)
        end = start + F.length(turn["content"])
        return F.struct(
            F.concat(done["parts"], F.array(F.concat(head, turn["content"], F.lit(CLOSE)))).alias("parts"),
            (end + len(CLOSE)).alias("size"),
            F.when(own & ~turn["earlier"], F.concat(done["mask"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(done["mask"]).alias("mask"),
        )

    empty = F.struct(
        F.array().cast("array<string>").alias("parts"), F.lit(0).alias("size"), F.array().cast("array<struct<start:int,end:int>>").alias("mask")
    )
    return F.aggregate(turns, empty, add, lambda d: F.struct(F.array_join(d["parts"], "").alias("text"), d["mask"].alias("mask")))


def rotate_perspectives(turns: DataFrame, max_turns: int = MOST_TURNS, max_chars: int = MOST_CHARS, repeated: int = 16) -> DataFrame:
    """One row for every conversation, part and participant of ``turns``.

    ``turns`` has ``conv_id, turn, role, text``.  Returns ``conv_id, part,
    speaker, n_turns, n_own_turns, text, mask``; the mask lists start and end
    (code points, end exclusive) of the speaker's words.

    A conversation of more than ``max_turns`` turns or ``max_chars`` characters
    is rendered in parts within these bounds, each for every participant of the
    conversation.  A later part opens with the system turns of the first part
    and the last ``repeated`` turns before it.  These are not in the mask and
    not counted in ``n_turns`` and ``n_own_turns``.

    A null role is the participant ``unknown``, a null text an empty turn.
    Names that hold white space or marks of the chat format are encoded as in web
    addresses, so that no name can open a turn.
    Turns without a number come first; equal numbers are ordered by role and
    text.  Repeated rows are one turn.  A conversation with only system turns
    has no participant and gives no row.  Markers of the chat format inside a text are
    broken up by a space, so that no turn can pose as another.  An empty table
    gives an empty result, and other columns are ignored.
    """
    clean = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"<\|im_(start|end)\|>", "< |im_$1|>")
    name = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    # The encoding is reversible, so different names stay different.
    name = F.when(name.rlike(r"[\s\p{Z}\p{C}%<>|+]"), F.url_encode(name)).otherwise(name)
    rows = turns.select("conv_id", "turn", name.alias("name"), clean.alias("content")).distinct()
    placed = position_within(rows, ["conv_id"], ["turn", "name", "content"])
    sizes = placed.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("content")).alias("chars"), F.max(F.length("content")).alias("longest"))
    large = sizes.where((F.col("n") > max_turns) | (F.col("chars") > max_chars))
    each = F.greatest(F.lit(1), F.least(F.lit(max_turns), F.floor(max_chars / F.col("longest")))).cast("long")
    large = checkpointed(large.select(F.col("conv_id").alias("_conv"), "n", F.when(F.col("longest") > 0, each).otherwise(max_turns).alias("each")))
    turn = F.struct("position", "name", "content", "earlier")
    together = lambda rows: rows.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    names = F.array_distinct(F.filter(F.transform("turns", lambda t: t["name"]), lambda n: n != "system"))
    whole = placed.withColumns({"part": F.lit(0).cast("long"), "earlier": F.lit(False)})
    if large.isEmpty():
        views = together(whole).withColumn("speaker", F.explode(names))
    else:
        same = F.col("conv_id").eqNullSafe(F.col("_conv"))
        views = together(whole.join(large, same, "left_anti")).withColumn("speaker", F.explode(names))
        cut = placed.join(large, same).withColumn("own", F.floor(F.col("position") / F.col("each")))
        last = F.floor((F.col("n") - 1) / F.col("each"))
        # The parts that a turn is in: its own, those it comes shortly before, and all if it is a system turn of the first.
        until = F.when((F.col("name") == "system") & (F.col("own") == 0), last).otherwise(F.least(last, F.floor((F.col("position") + repeated) / F.col("each"))))
        cut = cut.withColumn("part", F.explode(F.sequence("own", until))).withColumn("earlier", F.col("part") > F.col("own"))
        speakers = placed.join(large, same, "left_semi").where("name <> 'system'").select(F.col("conv_id").alias("_conv"), F.col("name").alias("speaker")).distinct()
        views = views.union(together(cut).join(speakers, same).select(*views.columns))
    own = F.size(F.filter("turns", lambda t: ~t["earlier"]))
    return views.withColumn("view", rendered(F.col("turns"), F.col("speaker"))).select(
        "conv_id", "part", "speaker", own.alias("n_turns"), F.size("view.mask").alias("n_own_turns"), "view.text", "view.mask"
    )
