"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space: ASCII blanks, no-break and typographic spaces, line separators and the
# full-width ideographic space that CJK exports pad cells with.
_WHITESPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"
WHITESPACE_CLASS = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def strip_ws(col: Column | str) -> Column:
    """Remove white space of any kind at both ends (``trim`` only removes ASCII spaces)."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(_WHITESPACE))


def clean_text(col: Column | str) -> Column:
    """Null becomes '' and outer white space is removed."""
    return strip_ws(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")))


def match_key(col: Column | str) -> Column:
    """Join key for SKU texts and header labels.

    Outer white space removed, lower-cased, then line feeds, spaces, '_' and '-' removed, so
    'SKU-001', ' sku 001' and 'sku_001' share a key.  Other inner characters stay.
    """
    return F.translate(F.lower(strip_ws(col)), "\n _-", "")


def py_match_key(value: str) -> str:
    """The same key computed in Python, used once on configured vocabulary."""
    return "".join(ch for ch in value.strip().lower() if ch not in "\n _-")
