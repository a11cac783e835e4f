"""Personal identifiers, plain and disguised.  All names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from sellthrough.llm.private_data import KINDS, disguised_spans, find_private_data, plain_spans, summarise_private_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
CARD = "4111 1111 1111 1111"


def luhn(digits):
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def brute_spans(text):
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(part) <= 255 for part in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 8 <= len(digits) <= 15):
                spans.append((kind, *m.span()))
    return spans


def test_plain_spans_equal_the_patterns():
    rng = random.Random(2)
    for _ in range(20_000):
        letters = rng.choice(("a@.b-_", "0123.", "01 -+().5", "0 4-1", "a@. +0-9"))
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(40)))
        assert plain_spans(text) == brute_spans(text), text


@pytest.mark.parametrize("found, around", [
    ("jane (at) example (dot) com", "write to {}!"), ("joe AT mail DOT example DOT org", "mail {}"),
    ("ivan＠example．com", "адрес {} есть"), ("mаriа@example.com", "{}"), ("a​b@exa­mple.com", "to {} now"),
    ("+four nine 171 555 0199", "call {}."), ("+１ ５５５ ０１０ ９９９９", "tel {}"),
    ("192 dot 168 dot one dot 20", "host {} is up"), ("4111 1111 1111 one one one one", "card {}, thanks")])
def test_disguised_identifiers_keep_their_place(found, around):
    text = "Fünf 𝒳 " + around.format(found)
    assert [text[start:end] for _, start, end in disguised_spans(text, plain_spans(text))] == [found]


@pytest.mark.parametrize("text", [
    "Look at the dot on the map.", "Look at example.com for one or two more.", "We met at noon. Dot left at 5.",
    "Version 1.2.3 at one point", "one two three", "x (at) y", f"{CARD} one", "me@example.com at home"])
def test_clean_text_gains_nothing(text):
    assert disguised_spans(text, plain_spans(text)) == []


def test_private_data_of_documents(spark):
    texts = [None, "", "1" * 200_000, "a" * 200_000 + "@", f"é {CARD} ann@example.com 10.0.0.1 +1 (555) 010-9999 bob at example dot com"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = find_private_data(docs).collect()
    assert [len(r["spans"]) for r in rows] == [0, 0, 0, 0, 5]
    assert [texts[4][s["start"]:s["end"]] for s in rows[4]["spans"]] == [
        "ann@example.com", "bob at example dot com", "10.0.0.1", CARD, "+1 (555) 010-9999"]
    last = summarise_private_data(find_private_data(docs)).collect()[4]
    assert [last[f"n_{kind}"] for kind in KINDS] + [last["n_disguised"]] == [1, 1, 1, 1, 1]
    assert last["spans"].startswith("email:22:37,email:") and find_private_data(docs.limit(0)).count() == 0
