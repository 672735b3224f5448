"""Repair of conversations by the cheapest edits that restore their structure.

A sound conversation has an optional system turn and then user and assistant in
turns: the initials of its roles read ``(s?(ua)+)?``.  Turns are kept, given the
role of user or assistant, deleted, or inserted; blank and repeated turns must
go.  Among the cheapest edits, those whose initials come first in the alphabet
are taken.

This is a shortest path over the four states that a conversation can be in.  A
long conversation is cut into chunks whose costs are computed at the same time,
from the last turn to the first.  Each chunk starts from a guess: the costs at
the end of a conversation.  In the passes that follow, a chunk whose successor
found other costs runs again from those, but only until they differ from the
costs of its earlier run by a constant, since all choices before are then the
same.  When no chunk has to run again, every chunk tells in which state it is
left for each state in which it is entered; joined up, this gives every chunk its
first state, and the edits are read off from there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricestats.llm.common import checkpointed, position_within, stored

#: A character that is no blank.
VISIBLE = r"[^\x20\x09-\x0D]"
#: States by the role of the last turn, ``0`` before the first.
STATES = "0sua"
#: The role that a new or renamed turn gets in each state.
FOLLOWING = {"0": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What is added at the end in each state, and its cost.
ENDING = {"0": "", "s": "IuIa", "u": "Ia", "a": ""}
END_COSTS = ",".join(str(INSERT * len(ENDING[s]) // 2) for s in STATES)
#: The place of turns added after the last one.
AFTER_ALL = 1 << 62


@lru_cache(maxsize=100_000)
def step(code: str, after: str) -> tuple[str, dict[str, tuple[str, str]]]:
    """The costs before a turn from those after it, and by state the best edits and the next state.

    Costs are given up to a constant, as text.  ``code`` is the initial of the
    role, ``o`` for roles of other names, as a capital if the text is truncated.
    Edits are pairs of letters: the edit, and the role that results.
    """
    costs_after = dict(zip(STATES, map(int, after.split(","))))
    own, kept = code.lower(), TRUNCATED if code.isupper() else 0
    before, choices = [], {}
    for state in STATES:
        options, at, inserted, cost = [], state, "", 0
        for _ in range(3):  # more than two turns inserted before another lead back to an earlier state
            then = FOLLOWING[at]
            options.append((cost + DELETE + costs_after[at], inserted + "D-", at))
            options.append((cost + RENAME + kept + costs_after[then], inserted + "R" + then, then))
            if own == then or (own == "s" and at == "0"):
                options.append((cost + kept + costs_after[own], inserted + "K" + own, own))
            inserted, at, cost = inserted + "I" + then, then, cost + INSERT
        best = min(options)
        before.append(best[0])
        choices[state] = best[1:]
    return ",".join(str(c - min(before)) for c in before), choices


def costs_before(codes: str, end: str, other_end: str | None = None, other_start: str | None = None) -> str:
    """The costs before a chunk from those after it.

    If an earlier run led from ``other_end`` to ``other_start``, this one ends
    where the two agree.
    """
    for code in reversed(codes):
        if end == other_end:
            return other_start
        end = step(code, end)[0]
        other_end = other_end and step(code, other_end)[0]
    return end


def choices_of(codes: str, end: str) -> list[dict[str, tuple[str, str]]]:
    """The best edits of every turn of a chunk, by state."""
    found = []
    for code in reversed(codes):
        end, choices = step(code, end)
        found.append(choices)
    return found[::-1]


def leaving(codes: str, end: str) -> str:
    """The states in which a chunk is left, for all states in which it is entered."""
    states = list(STATES)
    for choices in choices_of(codes, end):
        states = [choices[s][1] for s in states]
    return "".join(states)


def edits_from(codes: str, end: str, state: str) -> list[str]:
    edits = []
    for choices in choices_of(codes, end):
        edit, state = choices[state]
        edits.append(edit)
    return edits


# -- on Spark -------------------------------------------------------------------

def with_faults(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, turn, role, text, fault`` for every turn.

    A turn's first fault counts: ``blank`` text, ``duplicate`` of the role and
    text of an earlier turn, or ``truncated`` without a final ``.``, ``!`` or ``?``.
    """
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    turns = stored(position_within(turns, ["conv_id"], ["turn", "role", "text"]), "turns")
    said = F.md5(F.concat("role", F.lit("\0"), "text"))
    repeated = turns.groupBy(F.col("conv_id").alias("_conv"), said.alias("_said")).agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    joined = turns.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (said == F.col("_said")), "left")
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), "blank")
        .when(F.col("position") > F.col("_first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return joined.select("conv_id", "position", "turn", "role", "text", fault.alias("fault"))


def repair(conversations: DataFrame, chunk: int = 4096) -> DataFrame:
    """Every turn with its ``fault`` and the ``edits`` that repair its conversation.

    Returns ``conv_id, position, turn, role, text, fault, edits``.  ``edits``
    are pairs of letters in order: ``K`` keep, ``R`` rename, ``D`` delete and
    ``I`` insert before this turn, each with the initial of the resulting role.
    Turns added at the end have a row of their own with a null role.

    Turns are ordered by ``turn``, nulls first, then by role and text.  Null
    roles and texts count as empty.  A role of another initial than ``s``,
    ``u`` or ``a`` can't be kept.  Rows without ``conv_id`` are one conversation,
    an empty table gives an empty result, and other columns are ignored.
    """
    turns = stored(with_faults(conversations), "faults")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    free = turns.where("fault IS NULL OR fault = 'truncated'")  # the others are deleted whatever the costs
    chunks = free.groupBy("conv_id", F.floor(F.col("position") / chunk).alias("chunk")).agg(F.array_sort(F.collect_list(F.struct("position", code.alias("code")))).alias("turns"))
    chunks = chunks.select("conv_id", "chunk", "turns.position", F.array_join("turns.code", "").alias("codes"))
    kind = dict(turns.dtypes)["conv_id"]
    keys = f"conv_id {kind}, chunk long"

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            again = zip(rows["codes"], rows["wanted"], rows["end"], rows["start"])
            start = [costs_before(codes, wanted, end, start) if wanted != end else start for codes, wanted, end, start in again]
            yield rows.assign(end=rows["wanted"], start=start).drop(columns="wanted")

    schema = f"{keys}, position array<long>, codes string, end string, start string"
    none = F.lit(None).cast("string")
    after = F.lead("start").over(Window.partitionBy("conv_id").orderBy("chunk"))
    state = chunks.select("*", none.alias("end"), none.alias("start"), F.lit(END_COSTS).alias("wanted"))
    while True:
        state = checkpointed(state.mapInPandas(run, schema))
        found = state.select("conv_id", "chunk", F.coalesce(after, F.lit(END_COSTS)).alias("wanted"))
        differ = state.select(F.col("conv_id").alias("_conv"), F.col("chunk").alias("_chunk"), "position", "codes", "end", "start").join(
            found, F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_chunk") == F.col("chunk"))
        )
        if differ.where("wanted <> end").isEmpty():
            break
        state = differ.select("conv_id", "chunk", "position", "codes", "end", "start", "wanted")

    @F.pandas_udf("string")
    def left(codes: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([leaving(c, e) for c, e in zip(codes, end)], dtype=object)

    # One short text for each chunk; the fold gives the state before every chunk and after the last.
    def entered(states: Column, one: Column) -> Column:
        return F.concat(states, F.substring(one["left"], F.instr(F.lit(STATES), F.right(states, F.lit(1))), F.lit(1)))

    exits = state.select("conv_id", "chunk", left("codes", "end").alias("left"))
    paths = checkpointed(
        exits.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "left"))).alias("chunks"))
        .select("conv_id", "chunks.chunk", F.aggregate("chunks", F.lit("0"), entered).alias("states"))
    )
    first = paths.select(F.col("conv_id").alias("_conv"), F.posexplode("chunk").alias("i", "_chunk"), "states").select("_conv", "_chunk", F.substring("states", F.col("i") + 1, F.lit(1)).alias("state"))

    @F.pandas_udf("array<string>")
    def traced(codes: pd.Series, end: pd.Series, state: pd.Series) -> pd.Series:
        return pd.Series([edits_from(*one) for one in zip(codes, end, state)], dtype=object)

    entering = state.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk")))
    edits = entering.select("conv_id", F.explode(F.arrays_zip("position", traced("codes", "end", "state").alias("edits"))).alias("e"))
    edits = edits.select(F.col("conv_id").alias("_conv"), F.col("e.position").alias("_position"), F.col("e.edits").alias("edits"))
    told = turns.join(edits, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") == F.col("_position")), "left")
    told = told.select(*turns.columns, F.coalesce("edits", F.lit("D-")).alias("edits"))
    last = F.right("states", F.lit(1))
    ending = F.when(last == "s", ENDING["s"]).when(last == "u", ENDING["u"])
    added = paths.where(ending.isNotNull()).select("conv_id", F.lit(AFTER_ALL).alias("position"), *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"), ("fault", "string"))], ending.alias("edits"))
    return told.unionByName(added)


def repaired_turns(audited: DataFrame) -> DataFrame:
    """``conv_id, position, part, role, text``: the conversations after the edits of :func:`repair`."""
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.floor(F.length("edits") / 2) - 1), lambda i: F.substring(F.col("edits"), (2 * i + 1).cast("int"), F.lit(2)))
    parts = audited.select("conv_id", "position", "role", "text", F.posexplode(pairs).alias("part", "edit")).where("edit <> 'D-'")
    named = F.when(F.right("edit", F.lit(1)) == "u", ROLES["u"]).otherwise(ROLES["a"])
    role = F.when(F.col("edit").startswith("K"), F.col("role")).otherwise(named)
    return parts.select("conv_id", "position", "part", role.alias("role"), F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"))


def report(audited: DataFrame, bucket: int = 256) -> DataFrame:
    """For each conversation its faults, the cost and initials of its edits, and a checksum of the result.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256`` from the rows of :func:`repair`.  ``gaps`` counts turn
    numbers that are missing, ``illegal`` neighbours whose roles can't follow
    each other.  A checksum needs its text in order, so turns are gathered in
    short lists first, and a task reads the lists of a conversation one by one.
    """
    lists = audited.groupBy("conv_id", F.floor(F.col("position") / bucket).alias("bucket")).agg(
        F.array_sort(F.collect_list(F.struct("position", "turn", "role", "text", "fault", "edits"))).alias("turns")
    )

    def told(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for rows in frames:
            done = []
            for conv, turns in zip(rows["conv_id"].astype(object).where(rows["conv_id"].notna(), None), rows["turns"]):
                if now is None or now.conv != conv:
                    done += [now.row()] if now else []
                    now = Tally(conv)
                for turn in turns:
                    now.add(**{k: turn[k] for k in ("turn", "role", "text", "fault", "edits")})
            yield pd.DataFrame(done, columns=COLUMNS)
        if now:
            yield pd.DataFrame([now.row()], columns=COLUMNS)

    kind = dict(audited.dtypes)["conv_id"]
    numbers = ", ".join(f"{c} long" for c in COLUMNS[1:7])
    return lists.repartition("conv_id").sortWithinPartitions("conv_id", "bucket").mapInPandas(told, f"conv_id {kind}, {numbers}, audit string, repaired_sha256 string")


COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


class Tally:
    """What :func:`report` tells of one conversation, turn by turn in order."""

    def __init__(self, conv):
        self.conv, self.turns, self.last_role, self.illegal, self.cost = conv, None, None, 0, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit, self.checksum, self.lines = [], hashlib.sha256(), 0

    def add(self, turn, role, text, fault, edits) -> None:
        if role is not None:
            if self.last_role is not None and self.last_role[:1] + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.last_role = role
            if turn is not None:
                least, most, different = self.turns or (turn, turn - 1, 0)
                self.turns = least, turn, different + (turn != most)
        if fault:
            self.faults[fault] += 1
        for edit, to in zip(edits[::2], edits[1::2]):
            self.audit.append(edit)
            self.cost += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit]
            if edit != "D":
                self.cost += TRUNCATED if edit != "I" and fault == "truncated" else 0
                line = f"{role if edit == 'K' else ROLES[to]}:{'' if edit == 'I' else text}"
                self.checksum.update((("\n" if self.lines else "") + line).encode())
                self.lines += 1

    def row(self) -> tuple:
        least, most, different = self.turns or (0, 0, 1)
        return (self.conv, most - least + 1 - different, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.checksum.hexdigest())
