"""Text cleaning expressions: Unicode trim, code padding, dot cuts, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.  ``btrim`` removes any
# of them from both ends, which covers tabs and no-break spaces that plain
# ``trim`` leaves in place.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; null stays null."""
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))


# Characters such as 'ß' whose upper case is longer than one character, private
# characters that stand in for them while a text is upper-cased, and what each
# becomes: 'ᾳ' has the one-character capital 'ᾼ', 'ß' has none and stays.
GROWING = "".join(c for c in map(chr, range(0x20000)) if len(c.upper()) > 1)
STAND_INS = "".join(chr(0xF0000 + i) for i in range(len(GROWING)))
CAPITALS = "".join(c.title() if len(c.title()) == 1 else c for c in GROWING)


def upper_one_to_one(c: Column) -> Column:
    """Upper case that keeps every character one character.

    ``c`` appears several times in the result, so pass a plain column where
    many rows are upper-cased.  Only texts that would grow take the slow way.
    """
    grown = F.translate(F.upper(F.translate(c, GROWING, STAND_INS)), STAND_INS, CAPITALS)
    return (
        F.when(F.octet_length(c) == F.char_length(c), F.upper(c))
        .when(F.char_length(F.upper(c)) == F.char_length(c), F.upper(c))
        .otherwise(grown)
    )


def upper_trim(c: str | Column) -> Column:
    """Trimmed and upper-cased text, the normal form of catalog key parts."""
    return upper_one_to_one(utrim(c))


def pad_code(c: str | Column, width: int = 5) -> Column:
    """Trim, then left-pad with zeros only when shorter than ``width``.

    ``lpad`` alone would truncate longer codes, hiding a bad six-digit code
    from the contract check, so longer values are kept as they are.
    """
    t = utrim(c)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def cut_at_dot(c: str | Column) -> Column:
    """Trim and keep the text before the first '.' (drops a spreadsheet '.0')."""
    return F.substring_index(utrim(c), ".", 1)


# Spreadsheet day zero: registry numbers damaged into dates are turned back into
# the serial day count counted from this date.
SPREADSHEET_EPOCH = "1899-12-30"


def repair_registry(c: str | Column) -> Column:
    """A value starting with a valid ``YYYY-MM-DD`` becomes its day count since
    1899-12-30, as text.  Invalid dates and other text pass through."""
    c = col_of(c)
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    serial = F.datediff(day, F.lit(SPREADSHEET_EPOCH).cast("date")).cast("string")
    starts_like_date = c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.when(starts_like_date & day.isNotNull(), serial).otherwise(c)


def clean_registry(c: str | Column) -> Column:
    """Registry as used everywhere downstream: trimmed, cut at the dot, repaired."""
    return repair_registry(cut_at_dot(c))


def blank_to_na(c: Column) -> Column:
    """Key part that is null, empty, 'NAN' or 'NONE' becomes 'NA'."""
    return F.when(c.isNull() | c.isin("", "NAN", "NONE"), F.lit("NA")).otherwise(c)


def last_comma_split(c: str | Column) -> tuple[Column, Column]:
    """Split a published product at its last comma into (name, presentation).

    Both parts are trimmed.  Without a comma the name is the trimmed product and
    the presentation is null.  A decimal comma counts as a comma.
    """
    c = col_of(c)
    has_comma = F.instr(c, ",") > 0
    name = F.regexp_extract(c, r"(?s)^(.*),", 1)
    presentation = F.regexp_extract(c, r",([^,]*)\z", 1)
    return (
        F.when(has_comma, utrim(name)).otherwise(utrim(c)),
        F.when(has_comma, utrim(presentation)),
    )


def collapse_spaces(c: str | Column) -> Column:
    """Trim, lower-case and collapse runs of white space to one space."""
    return F.regexp_replace(F.lower(utrim(c)), r"(?U)\s+", " ")
