"""Turn the pieces that a tokenizer splits texts into to token ids, remembering frequent ones."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Regex
from tokenizers.normalizers import Lowercase, Replace

KEPT_PIECES = 1 << 19    # most different pieces in each of the two tables a worker remembers


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return {b: chr(b if b in plain else next(rest)) for b in range(256)}


# Every character that may be a letter, a number or a capital: private and unassigned planes are left out.
CHARACTERS = "".join(map(chr, [*range(0xd800), *range(0xf900, 0x34000)]))


@lru_cache(maxsize=8)
def _members(kind: str) -> tuple[tuple[int, int], ...]:
    """Ranges of the characters of a Unicode class, as the tokenizers library knows it.

    Its tables are of another version than Python's, so some letters are letters to one of them only.
    """
    left = frozenset(Replace(Regex(rf"\p{{{kind}}}+"), "").normalize_str(CHARACTERS))
    codes = np.array([ord(c) for c in CHARACTERS if c not in left])
    gaps = np.flatnonzero(np.diff(codes) > 1)
    return tuple(zip(codes[np.r_[0, gaps + 1]].tolist(), codes[np.r_[gaps, -1]].tolist()))


def _spelled_out(pattern: str, below: int) -> str:
    for kind in "LN":
        ranges = "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in _members(kind) if a < below)
        pattern = pattern.replace(rf"\p{{{kind}}}", ranges)
    return pattern


@lru_cache(maxsize=1)
def other_capitals() -> dict[int, str]:
    """Characters that the library puts in lower case and Python does not, for ``str.translate``."""
    ours = [c for c in CHARACTERS if c.lower() == c]
    theirs = Lowercase().normalize_str("".join(ours))
    return {ord(c): low for c, low in zip(ours, theirs, strict=True) if c != low}


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """All matches of a pattern whose letter and number classes stand within brackets.

    The standard library's engine is twice as fast.  Texts with characters beyond the first plane, or
    with those it would treat otherwise, go to the other engine.
    """
    fast = re.compile(_spelled_out(pattern, 0x10000)).findall
    exact = regex.compile(_spelled_out(pattern, 0x110000)).findall
    rare = re.compile("[\x1c-\x1f\U00010000-\U0010ffff]").search
    return lambda text: exact(text) if rare(text) else fast(text)


class PieceIds(dict):
    """Packed token ids by piece, computed when first asked for.

    A full table is set aside for a new one, and what is asked for again moves over, so frequent
    pieces stay.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int = KEPT_PIECES):
        super().__init__()
        self.encode, self.most = encode, most
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self.encode(piece)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


def around_specials(text: str, specials: dict[str, int]) -> Iterator[str | int]:
    """The parts of a text between special tokens, and the ids of those tokens, in order."""
    if not any(s in text for s in specials):
        yield text
        return
    for part in regex.split("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")", text):
        if part:
            yield specials.get(part, part)
