"""Near-duplicate lines by a segment-partition join on edit distance.

Two lines are linked if at most two edits (inserted, deleted or replaced
characters) turn one into the other.  The shorter is cut into three segments,
one more than edits, so one segment must stand unchanged in the longer line.
An index holds every line's segments by line length and place.  Each line is
looked up with just those of its substrings that could be such a segment, given
its own length and the edits that fit before and after.  Candidates are verified
by a bit-parallel edit distance in a narrow band, on what is left of them
between their common beginning and end.

Equal lines are merged before the join, so a line on a third of all pages is one
line here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestats.llm.common import checkpointed, components, let, stored


#: Lines are cut as UTF-32, where every character takes four bytes and has a known place.
WIDTH = 4
#: Size of the filter for lines that have candidates.
SLOTS = 1 << 20


def segment_start(length: Column, i: int, edits: int) -> Column:
    """Where segment ``i`` (from 0) of a line begins, from 0; the last ones are longer."""
    short, extra = F.floor(length / (edits + 1)), length % (edits + 1)
    return (i * short + F.greatest(F.lit(0), i - (edits + 1 - extra))).cast("int")


def part(line: Column, start: Column, end: Column) -> Column:
    return F.substring(line, WIDTH * start + 1, WIDTH * (end - start))


def segment_keys(line: Column, length: Column, edits: int) -> tuple[list[Column], list[Column]]:
    """The hashed segments of a line, and its hashed substrings that may be a segment of a line as long or shorter.

    The substrings leave out the line's own segments, and are null where they
    would not fit into the line.
    """
    own, others = [], []
    for less in range(edits + 1):
        other = length - less
        for i in range(edits + 1):
            start, end = segment_start(other, i, edits), segment_start(other, i + 1, edits)
            # Up to i edits before the segment and edits - i after it.
            low, high = max(-i, less - (edits - i)), min(i, less + (edits - i))
            for shift in range(low, high + 1):
                fits = (start + shift >= 0) & (end + shift <= length)
                key = F.when(fits, F.xxhash64(other, F.lit(i), part(line, start + shift, end + shift)))
                (others if less or shift else own).append(key)
    return own, others


def keyed_lines(lines: DataFrame, edits: int) -> DataFrame:
    """``id, own, others``: the keys of every different line, stored once.

    Keys of equal lines are merged as numbers before the shuffle, which the
    texts never enter.
    """
    wide = lines.select("id", F.encode("line", "UTF-32").alias("line")).withColumn("length", (F.octet_length("line") / WIDTH).cast("int"))
    own, others = segment_keys(F.col("line"), F.col("length"), edits)
    names = [f"k{i}" for i in range(len(own) + len(others))]
    hashed = wide.select("id", *[key.alias(name) for key, name in zip(own + others, names)])
    merged = hashed.groupBy("id").agg(*[F.min(name).alias(name) for name in names])
    return stored(merged.select("id", F.array(*names[: len(own)]).alias("own"), F.array(*names[len(own) :]).alias("others")), "line-keys")


def without_common_start(pair: Column) -> Column:
    """A pair of strings (``x``, ``y``) without the characters that both begin with.

    Their number is found by halving steps.
    """
    most = F.least(F.length(pair["x"]), F.length(pair["y"]))
    equal = lambda n, step: F.substring(pair["x"], n + 1, step) == F.substring(pair["y"], n + 1, step)
    steps = F.transform(F.sequence(F.lit(0), F.length(F.bin(most.cast("long"))) - 1), lambda s: F.call_function("shiftleft", F.lit(1), s))
    n = F.aggregate(F.reverse(steps), F.lit(0), lambda n, step: F.when((n + step <= most) & equal(n, step), n + step).otherwise(n))
    return let(n, lambda n: F.struct(*[F.substring(pair[c], n + 1, F.length(pair[c])).alias(c) for c in ("x", "y")]))


def within_edits_of(x: Column, y: Column, edits: int) -> Column:
    """Whether at most ``edits`` edits turn one string into the other."""
    reverse = lambda pair: F.struct(*[F.reverse(pair[c]).alias(c) for c in ("x", "y")])
    rest = let(let(let(F.struct(x.alias("x"), y.alias("y")), without_common_start), reverse), without_common_start)
    return F.when(F.abs(F.length(x) - F.length(y)) > edits, False).otherwise(let(rest, lambda pair: within_edits(pair["x"], pair["y"], edits)))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether the edit distance of two strings, both plain columns or lambda variables, is at most ``edits``.

    Level ``e`` of the state is a set of bits, one for each diagonal of the band
    around the main one: bit ``d`` says that the characters read so far of ``b``
    turn into ``d - edits`` characters more of ``a`` with at most ``e`` edits.
    A character moves all diagonals at once.
    """
    band = 2 * edits + 1
    full = (1 << band) - 1
    size = F.length(b)

    def step(state: Column, j: Column) -> Column:
        char = F.substring(b, j, 1)
        equal = F.lit(0)
        for d in range(band):  # diagonal d compares with character j + d - edits of a
            at = j + (d - edits)
            equal = equal.bitwiseOR(F.when((at >= 1) & (F.substring(a, F.greatest(at, F.lit(1)), 1) == char), 1 << d).otherwise(0))
        levels = []
        for e in range(edits + 1):
            now = F.get(state, F.lit(e)).bitwiseAND(equal)
            if e:
                before = F.get(state, F.lit(e - 1))
                # replaced: same diagonal; inserted in b: one lower; deleted from a: one higher, after this character
                now = now.bitwiseOR(before).bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(levels[e - 1], 1)).bitwiseAND(F.lit(full))
            levels.append(now)
        # Once no diagonal is left, the rest of the string is passed over.
        return F.when(F.get(state, F.lit(edits)) == 0, state).otherwise(F.array(*levels))

    start = [F.lit(((1 << (e + 1)) - 1) << edits & full) for e in range(edits + 1)]
    read = F.get(F.aggregate(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), F.array(*start), step), F.lit(edits))
    last = F.when(size == 0, start[edits]).otherwise(read)
    gap = F.length(a) - size
    return (F.abs(gap) <= edits) & (F.getbit(last, F.greatest(F.lit(0), F.least(F.lit(band - 1), gap + edits))) == 1)


def lines_of(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, with its place and the hash of its text.

    ``text_id`` tells apart rows that share a ``doc_id`` but not a text.
    """
    text = F.col("text").cast("string")
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("id", F.xxhash64("line"))


def letters(line: Column) -> Column:
    """One bit for each kind of character (by its code modulo 63) that a line has an odd number of.

    An inserted or deleted character changes one bit, a replaced one two.
    """
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), (F.ascii(c) % 63).cast("int"))
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(bit(c)))


def line_links(lines: DataFrame, edits: int = 2, crowd: int = 20) -> DataFrame:
    """``a, b``: every pair of different lines (by ``id``) within ``edits`` edits, once.

    A bucket with more than ``crowd`` lines, as many variants of one line make,
    gives no candidate pairs; its lines are compared inside a join.
    """
    keyed = keyed_lines(lines, edits)
    index = keyed.select(F.col("id").alias("a"), F.explode("own").alias("key"))
    probes = keyed.select(F.col("id").alias("b"), F.explode(F.concat("own", "others")).alias("key")).where("key IS NOT NULL")
    crowded = index.groupBy("key").count().where(F.col("count") > crowd).select("key")
    pairs = index.join(crowded, "key", "left_anti").join(probes, "key").where("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(None).cast("long").alias("key"))
    # A line's probes include its own segments.
    members = probes.join(crowded, "key", "left_semi").select("b", F.lit(None).cast("long"), "key")
    matches = checkpointed(pairs.union(members).distinct())

    asked = matches.select(F.explode(F.array("a", "b")).alias("id")).where("id IS NOT NULL").distinct()
    # At most SLOTS numbers are sent out, and spare most lines without a candidate a shuffle.
    slot = lambda: F.pmod(F.col("id"), F.lit(SLOTS)).cast("int")
    slots = F.broadcast(asked.select(slot().alias("slot")).distinct())
    texts = lines.join(slots, slot() == F.col("slot"), "left_semi").groupBy("id").agg(F.first("line").alias("line"))
    found = texts.join(asked, "id")
    found = checkpointed(found.select("id", F.struct("line", letters(F.col("line")).alias("letters"), F.length("line").alias("length")).alias("of")))

    def near(x: Column, y: Column) -> Column:
        # The lengths and letters rule out most pairs at little cost.
        gap = F.abs(x["length"] - y["length"])
        alike = (gap <= edits) & (F.bit_count(x["letters"].bitwiseXOR(y["letters"])) <= 2 * edits - gap)
        return F.when(alike, within_edits_of(x["line"], y["line"], edits)).otherwise(False)

    of = lambda rows, a, x: rows.join(found.select(F.col("id").alias(a), F.col("of").alias(x)), a)
    links = of(of(matches.where("key IS NULL"), "a", "x"), "b", "y").where(near(F.col("x"), F.col("y"))).select("a", "b")
    # In a crowded bucket only links leave the join.
    members = checkpointed(of(matches.where("key IS NOT NULL").select("a", "key"), "a", "x"))
    others = members.select(F.col("key").alias("same"), F.col("a").alias("b"), F.col("x").alias("y"))
    close = members.join(others, (F.col("key") == F.col("same")) & (F.col("a") < F.col("b")) & near(F.col("x"), F.col("y")))
    return links.union(close.select("a", "b")).distinct()


def near_duplicate_lines(docs: DataFrame, edits: int = 2, min_chars: int = 30, crowd: int = 20) -> DataFrame:
    """One row for every line of ``docs`` (``doc_id``, ``text``) that is not blank.

    Returns ``doc_id, text_id, line_no, class_doc_id, class_line_no, n_links,
    first``.  Lines that links join form a class, named by its first line
    (smallest ``doc_id``, then ``line_no``, from 0); equal lines always share
    one.  ``n_links`` counts the different texts within ``edits`` edits of the
    line.  ``first`` marks the line that names its class.

    Lines under ``min_chars`` characters are linked to none, as a few edits
    make another line of them; they share a class only with equal lines.  A null
    or empty text has no lines.  Repeated rows are
    returned as often as they came and are first together.  An empty table
    gives an empty result, and other columns are ignored.
    """
    lines = lines_of(docs)
    links = checkpointed(line_links(lines.where(F.length("line") >= min_chars), edits, crowd))
    places = stored(lines.select("id", "doc_id", "line_no", "text_id"), "lines")
    firsts = places.groupBy("id").agg(F.min(F.struct("doc_id", "line_no", "text_id")).alias("own"))
    groups = components(links).withColumnRenamed("node", "id")
    linked = checkpointed(firsts.join(groups, "id"))
    heads = linked.groupBy("component").agg(F.min("own").alias("head"))
    degree = links.union(links.select("b", "a")).groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("n_links"))
    linked = linked.join(heads, "component").join(degree, "id").select("id", "head", "n_links")
    classes = firsts.join(linked, "id", "left").select(
        "id", F.coalesce("head", "own").alias("head"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    return places.join(checkpointed(classes), "id").select(
        "doc_id", "text_id", "line_no", F.col("head.doc_id").alias("class_doc_id"), F.col("head.line_no").alias("class_line_no"), "n_links",
        F.struct("doc_id", "line_no", "text_id").eqNullSafe(F.col("head")).alias("first"),
    )


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 30) -> DataFrame:
    """``docs`` without the long lines that repeat an earlier one, nearly or exactly.

    Blank lines stay, and so do lines under ``min_chars`` characters: a text may
    need its ``else:`` or a heading although others have it too.  A document goes
    if all its lines with text are repeats, short ones included; one that never
    had any stays as it is.
    """
    marked = near_duplicate_lines(docs, edits, min_chars)
    repeats = (
        marked.groupBy("doc_id", "text_id")
        .agg(F.collect_set(F.when(~F.col("first"), F.col("line_no"))).alias("_repeats"), F.bool_or("first").alias("_any"))
        .where(F.size("_repeats") > 0)
        .select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), "_repeats", "_any")
    )
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_doc")) & (F.xxhash64(F.col("text").cast("string")) == F.col("_text"))
    # Repeats are looked up in a map; a long text may have many.
    kept = F.filter(F.split("text", "\n"), lambda line, i: (F.length(line) < min_chars) | ~F.coalesce(F.element_at(F.col("_gone"), i), F.lit(False)))
    text = F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(repeats, same, "left").where(F.coalesce("_any", F.lit(True)))
    joined = joined.withColumn("_gone", F.map_from_arrays("_repeats", F.transform("_repeats", lambda _: F.lit(True))))
    return joined.select(*[text.alias(c) if c == "text" else c for c in docs.columns])
