"""Conversation repair against an exhaustive search.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from sellthrough.llm import dialogue
from sellthrough.llm.dialogue import FOLLOWS, repair_conversations, report_repairs


def brute_edits(roles, faults):
    """The cheapest edits, then the first in letter order, by trying all in that order."""
    queue, done = [(0, "", 0, 0)], set()
    while queue:
        cost, edits, at, state = heapq.heappop(queue)
        if at == len(roles) and state in (0, 3):
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        wanted = "a" if state == 2 else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", at, FOLLOWS[wanted, state]))
        if at < len(roles):
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, state))
            if faults[at] in ".t":
                extra = 5 * (faults[at] == "t")
                heapq.heappush(queue, (cost + extra + 1, edits + "R", at + 1, FOLLOWS[wanted, state]))
                if (roles[at], state) in FOLLOWS:
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, FOLLOWS[roles[at], state]))


@pytest.mark.parametrize("at_once, piece, block", [(32, 6, 1024), (0, 3, 7), (0, 1, 1), (0, 2, 1024)])
def test_edits_equal_exhaustive_search(monkeypatch, at_once, piece, block):
    monkeypatch.setattr(dialogue, "AT_ONCE", at_once)
    monkeypatch.setattr(dialogue, "PIECE", piece)
    rng = random.Random(3)
    for _ in range(800):
        size, order = rng.randrange(1, 14), rng.random()
        roles = "".join("ua"[k % 2] if rng.random() < order else rng.choice("suax") for k in range(size))
        faults = "".join(rng.choice("....tbd") for _ in range(size))
        cuts = range(0, size, block)
        blocks = [{"part": 0, "row": k, "roles": roles[k:k + block], "routes": dialogue.routes_of(
            roles[k:k + block], faults[k:k + block], k == 0, k == cuts[-1])} for k in cuts]
        plan = dialogue.plan_of(blocks)
        assert (plan["cost"], plan["audit"]) == brute_edits(roles, faults), (roles, faults)


SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def chat(spark, *rows):
    return spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)


def repaired(df):
    rows = sorted(repair_conversations(df).messages.collect(), key=lambda r: (r["part"], r["row"], r["step"]))
    return [(r["edit"], r["role"], r["text"]) for r in rows]


def test_faults_are_mended(spark):
    df = chat(spark, (1, 3, "assistant", "Yes."), (1, 0, "user", "Hi?"), (1, 0, "user", "Hi?"), (1, 1, "user", "Hello."),
              (1, 5, "user", " \n"), (1, 6, "user", "And you?"))
    row = repair_conversations(df).conversations.first()
    assert (row["gaps"], row["blank"], row["duplicate"], row["truncated"], row["illegal"]) == (2, 1, 1, 0, 3)
    assert (row["cost"], row["audit"]) == brute_edits("uuuauu", ".d..b.")


def test_inserted_and_renamed_messages(spark):
    df = chat(spark, (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "user", "Hello."))
    assert repaired(df) == [("K", "system", "Be kind."), ("K", "user", "Hi?"), ("R", "assistant", "Hello.")]


def test_long_conversation_spreads_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(dialogue, "BLOCK", 16)
    rows = [(7, k, "ua"[k % 2] if k % 11 else "user", f"Turn {k}" + "." * (k % 13 > 0)) for k in range(300)]
    plan = repair_conversations(chat(spark, *rows)).conversations.first()
    roles, faults = "".join(r[2][0] for r in rows), "".join("t." [r[3].endswith(".")] for r in rows)
    assert (plan["cost"], plan["audit"]) == brute_edits(roles, faults)


def test_odd_rows_and_missing_conversations(spark):
    df = chat(spark, (None, None, None, None), (None, 2, "user", "So?"), (2, None, "tool", "x."), (3, 1, "user", ""))
    ids = chat(spark, *[(i, 0, None, None) for i in (None, 2, 3, 4)])
    rows = {r["conv_id"]: r for r in report_repairs(df, ids).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert set(rows) == {None, 2, 3, 4}
    assert (rows[None]["blank"], rows[None]["audit"], rows[None]["gaps"]) == (1, "DD", 0)
    assert (rows[2]["audit"], rows[2]["gaps"], rows[3]["cost"]) == ("D", 0, 2)
    assert all(r["repaired_sha256"] == empty for r in rows.values()) and rows[4]["audit"] == ""
    assert report_repairs(df.limit(0), ids.limit(0)).count() == 0
