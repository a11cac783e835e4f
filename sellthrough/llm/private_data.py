"""Find e-mail addresses, IP addresses, card and phone numbers, disguised ones included.

Plain identifiers are matched in the text as it stands.  A text that may hold disguises is also
normalised: look-alike characters become ASCII, spelled digits become digits, and "(at)", " dot " and
the like become "@" and ".".  The normaliser notes which source characters each normalised character
stands for, so what is found there is reported as a span of the source text.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

# Python workers receive this code with the task and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
ROWS_AT_A_TIME = 256

# Each pattern takes a whole run of characters and then, if it can, the rest of the identifier, so a
# run without one is passed over once instead of being tried from each of its characters.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"([0-9]++)(?:\.([0-9]+)\.([0-9]+)\.([0-9]+))?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_WORDS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve") for digit, word in enumerate(words.split())} | {"oh": "0"}
AT_WORDS, DOT_WORDS = "at|ät|arroba|arobase", "dot|punkt|punto"
# Letters of other scripts that look like the ASCII letter below them.
LOOKALIKES = str.maketrans(
    "АВЕЅІЈКМНОРСТХУавеѕіјкмнорстхуһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορτυχɡⅼ",
    "ABESIJKMHOPCTXYaBesijkMHopcTxyhdqwABEZHIKMNOPTYXaiKvopTuxgl")
# Function words that follow "dot" in a sentence about dots, not in an address.
NOT_A_DOMAIN = set("a an and are as at be by for from had has he her his i in is it its not of on or she so that "
                   "the they this to was we were which who will with you".split())

_digit = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
DISGUISES = re.compile(
    rf"(?P<hidden>[­​-‍⁠﻿]+)"
    rf"|(?P<at>\s?[(\[{{<]\s?(?:{AT_WORDS}|@)\s?[)\]}}>]\s?|(?<=\w)(?:\s|\s?[_-])(?:{AT_WORDS})(?:\s|[_-]\s?)(?=\w))"
    rf"|(?P<dot>\s?[(\[{{<]\s?(?:{DOT_WORDS}|point|\.)\s?[)\]}}>]\s?"
    rf"|(?<=\w)(?:\s|\s?[_-])(?:{DOT_WORDS})(?:\s|[_-]\s?)(?=\w))"
    rf"|(?P<digits>(?<!\w)(?:{_digit})(?:[ -]?(?:{_digit}))*(?!\w))", re.IGNORECASE)
DIGIT = re.compile(_digit, re.IGNORECASE)
# What a text with a disguise holds, in forms that are quick to look for.
BRACKETED = re.compile(rf"[(\[{{<]\s?(?:{AT_WORDS}|{DOT_WORDS}|point|[@.])\s?[)\]}}>]", re.IGNORECASE)
STRANGE = re.compile(r"[＠﹫@­​-‍⁠﻿]|(?![0-9])\d")
WORD_BREAKS = str.maketrans("-+.,()", "      ")


def _ascii(char: str) -> str:
    """The ASCII form of a full-width, styled or foreign digit or letter; other characters stay."""
    digit = unicodedata.digit(char, None)
    if digit is not None and unicodedata.category(char) == "Nd":
        return str(digit)
    plain = unicodedata.normalize("NFKC", char)
    return plain if len(plain) == 1 and plain.isascii() and not plain.isspace() else char


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the identifiers written plainly, by kind and start."""
    spans = []
    if "@" in text:
        spans += [(0, *m.span()) for m in EMAIL.finditer(text) if m[1]]
    for m in IP.finditer(text) if "." in text else ():
        if m[2] and all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m.groups())):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def _may_hide_some(text: str) -> bool:
    """Whether a text holds a sign of a disguise; it is normalised only then."""
    lower = text.lower()
    if any(word in lower for word in DOT_WORDS.split("|")) or BRACKETED.search(text):
        return True
    if not text.isascii() and STRANGE.search(text):
        return True
    words = lower.translate(WORD_BREAKS).split()
    if DIGIT_WORDS.keys().isdisjoint(words):
        return False
    spelled = [k for k, word in enumerate(words) if word in DIGIT_WORDS]
    return any(k + 1 < len(words) and (words[k + 1] in DIGIT_WORDS or words[k + 1][0].isdigit())
               or k and words[k - 1][-1].isdigit() for k in spelled)


class Normalised:
    """A text without disguises, with the way back to the source."""

    def __init__(self, source: str):
        self.pieces: list[str] = []
        self.starts, self.sources = [], []               # of each piece: in the new text; (start, end) in the source
        self.length = at = 0
        if not source.isascii():
            strange = {c for c in set(source) if not c.isascii()}
            source = source.translate({ord(c): _ascii(c) for c in strange} | LOOKALIKES)
        for m in DISGUISES.finditer(source):
            self._add(source[at:m.start()], at, m.start())
            if m["at"]:
                self._add("@", *m.span())
            elif m["dot"]:
                self._add(".", *m.span())
            elif m["digits"]:
                for word in DIGIT.finditer(source, *m.span()):
                    self._add(DIGIT_WORDS[word[0].lower()], *word.span())
            at = m.end()
        self._add(source[at:], at, len(source))
        self.text = "".join(self.pieces)

    def _add(self, piece: str, start: int, end: int) -> None:
        if piece:
            self.pieces.append(piece)
            self.starts.append(self.length)
            self.sources.append((start, end))
            self.length += len(piece)

    def source_of(self, at: int) -> tuple[int, int]:
        """Start and end of the source characters behind one normalised character."""
        k = bisect_right(self.starts, at) - 1
        start, end = self.sources[k]
        if len(self.pieces[k]) == end - start:           # copied as it stands
            start += at - self.starts[k]
            end = start + 1
        return start, end


def _is_address(found: str, source: str) -> bool:
    """Whether a normalised address is one, not a piece of a sentence such as "look at the dot on"."""
    last = found.rsplit(".", 1)[1].lower()
    if len(last) < 2 or last.isdigit():
        return False
    if "@" in source or "＠" in source or "﹫" in source or BRACKETED.search(source):
        return last not in NOT_A_DOMAIN or " " not in source
    return last not in NOT_A_DOMAIN and "." not in source          # "look at example.com" is none


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only the normalised text shows.

    None overlaps a plain one of its kind, unless an address begins earlier than the plain part of it.
    """
    if not _may_hide_some(text):
        return []
    normal, added = Normalised(text), []
    for kind, start, end in plain_spans(normal.text):
        span = normal.source_of(start)[0], normal.source_of(end - 1)[1]
        if kind == 0 and not _is_address(normal.text[start:end], text[slice(*span)]):
            continue
        met = [(s, e) for k, s, e in plain if k == kind and s < span[1] and span[0] < e]
        if not met or kind == 0 and span[0] < met[0][0] and span[1] >= met[-1][1]:
            added.append((kind, *span))
    return added


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("disguised", pa.bool_())]))
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_A_TIME):
            part = batch.slice(first, ROWS_AT_A_TIME)
            found = []
            for value in part.column(1):
                text = value.as_py() or ""
                plain = plain_spans(text)
                spans = [(*s, False) for s in plain] + [(*s, True) for s in disguised_spans(text, plain)]
                found.append([{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for k, s, e, d in sorted(spans)])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, kind)],
                                             names=[batch.schema.names[0], "spans"])


def find_private_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal identifiers in every text.

    Returns the id and spans: kind (email, ip, card, phone), start and end (exclusive) in code points
    of the source text, and disguised, which is true where only the normalised text shows it.  Spans
    are ordered by kind and start.  IP parts are at most 255, cards have 16 to 19 digits that pass the
    Luhn test, phone numbers start with "+" and have 8 to 15 digits.  One row per input row; null and
    empty texts have no spans, and other columns are ignored.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, "
              "spans array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>")
    return rows.mapInArrow(_search, schema).withColumnRenamed("id", id)


def summarise_private_data(found: DataFrame, id: str = "doc_id") -> DataFrame:
    """Counts and a checksum of the plain spans of ``find_private_data``, and all spans as text.

    n_email, n_ip, n_card, n_phone and base_sha256 cover plain spans, n_disguised the others; spans
    lists both as ``kind:start:end``, joined by commas.
    """
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: ~s["disguised"])
    return found.select(
        id, *map(number, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"))
