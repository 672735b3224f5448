"""Personal data in texts, found at anchors and read by small local parsers.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, plus signs,
digits, schemes (``://``) and words that announce an identifier.  At each
anchor a parser reads outwards to the boundaries of the value and checks it.
No pattern is tried at every character, so a long text costs little.

Kinds: ``email``, ``ip``, ``card`` and ``phone``, and beside them ``login``
(a web address that carries a user name), ``account`` (an IBAN after its name
with right check digits) and ``secret`` (a key or token after its name).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "login", "account", "secret")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])*")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:\"'<>]+(?::[^\s/@\"'<>]*)?@[A-Za-z0-9.-]+[^\s\"'<>]*")
IBAN = re.compile(r"[\s:=#\"']{1,4}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)\b")
SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_+/.=-]{16,})")
#: Words before an identifier, in lower case, and the kind they announce.
CUES = {"iban": "account", "token": "secret", "password": "secret", "secret": "secret", "api_key": "secret", "apikey": "secret"}


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes_iban(value: str) -> bool:
    value = value.replace(" ", "")
    return 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        found.add_word(anchor, anchor)
    for cue, kind in CUES.items():
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, kind)
    found.make_automaton()
    return found


def find(text: str, anchors) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every value, by kind as in ``KINDS`` and then by start."""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    # Up to where each kind has read: a match never begins before the end of the last.
    email = ip = card = phone = login = account = secret = 0
    for at, anchor in anchors.iter(text):
        if anchor in "0123456789":
            if at >= ip:
                match = NUMBERS.match(text, at)
                ip = match.end()
                groups = match[0].split(".")
                start = at
                for i in range(0, len(groups) - 3, 4):
                    four = groups[i : i + 4]
                    end = start + sum(map(len, four)) + 3
                    if all(len(g.lstrip("0")) < 4 and int(g.lstrip("0") or 0) < 256 for g in four):
                        found["ip"].append((start, end))
                    start = end + 1
            if at >= card:
                match = DIGITS.match(text, at)
                card = match.end()
                if card - at >= 16:
                    digits = re.sub(r"[\x20-]", "", match[0])
                    if 16 <= len(digits) <= 19 and passes_luhn(digits):
                        found["card"].append((at, card))
        elif anchor == "@":
            start = at
            while start > email and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (match := DOMAIN.match(text, at + 1)):
                email = match.end()
                found["email"].append((start, email))
        elif anchor == "+":
            if at >= phone and (match := PHONE.match(text, at)):
                phone = match.end()
                if 8 <= sum(c in "0123456789" for c in match[0]) <= 15:
                    found["phone"].append((at, phone))
        elif anchor == "://":
            start = at - 2
            if start >= login and (match := LOGIN.match(text, start)):
                while start > login and text[start - 1].isascii() and text[start - 1].isalpha():
                    start -= 1
                login = match.end()
                found["login"].append((start, login))
        elif anchor == "account":
            if at >= account and (match := IBAN.match(text, at + 1)) and passes_iban(match[1]):
                account = match.end(1)
                found["account"].append(match.span(1))
        elif at >= secret and (match := SECRET.match(text, at + 1)):
            secret = match.end(1)
            found["secret"].append(match.span(1))
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the counts ``n_email, n_ip, n_card, n_phone``, all
    ``spans`` as ``kind:start:end`` joined by commas (code points, end
    exclusive), and ``base_sha256``, the hash of those of the first four kinds.
    A null or empty text has none.  Repeated rows are returned as often as they
    came, an empty table gives an empty result, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = automaton()
        for batch in batches:
            spans = [find(t.as_py() or "", anchors) for t in batch.column(1)]
            said = [[f"{k}:{a}:{b}" for k, a, b in s] for s in spans]
            counts = [[sum(k == kind for k, _, _ in s) for s in spans] for kind in BASE]
            hashes = [hashlib.sha256(",".join(x for x, (k, _, _) in zip(t, s) if k in BASE).encode()).hexdigest() for t, s in zip(said, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in counts], pa.array(hashes, pa.string()), pa.array([",".join(t) for t in said], pa.string())],
                ["doc_id", *[f"n_{k}" for k in BASE], "base_sha256", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )
