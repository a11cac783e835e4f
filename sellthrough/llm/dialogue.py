"""Repair the order of roles in conversations with the cheapest edits.

A conversation should be an optional system message followed by question and answer in turn.  Where
messages are missing, blank, repeated, cut off or under the wrong role, the cheapest list of edits that
restores this form is found by iterative-deepening A*: a depth-first search that tries edits in the
order of their letters and gives up where the cost so far, plus the least that the faults ahead must
cost, passes a bound.  The bound rises to the next possible cost until a search succeeds, so the first
list found is the cheapest and, of equal ones, the first in letter order.  States that failed are not
searched again with the same or less to spend.

A long conversation is cut into pieces.  Each piece is searched once for every role state it may begin
and end in, and the cheapest chain of pieces is taken.  All lists for a piece cover the same messages and
end with an edit of one, so none is the beginning of another and the first in order stays the first.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from sellthrough.llm.common import in_order, saved

# Python workers receive this code with the task and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START, SYSTEM, ASKED, ANSWERED = range(4)      # the role of the last message kept
WHOLE = (START, ANSWERED)                      # a conversation may end here
FOLLOWS = {("s", START): SYSTEM, ("u", START): ASKED, ("u", SYSTEM): ASKED, ("u", ANSWERED): ASKED,
           ("a", ASKED): ANSWERED}
DELETE, RENAME, INSERT, CUT_OFF = 2, 1, 5, 5   # costs; keeping a whole message costs nothing
AT_ONCE = 32                                   # messages of a conversation that is searched as a whole
PIECE, BLOCK = 6, 1024                         # messages of a longer one's pieces, and of one Spark row
SPACES = " \t\n\x0b\f\r"
FOREVER = float("inf")


def search(roles: str, faults: str, entry: int, exits: tuple[int, ...], last: bool) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from one role state to one of ``exits``.

    ``roles`` holds each message's initial and ``faults`` '.' (none), 't' (cut off) or a letter for
    messages that must go.  Letters: D delete, I insert, K keep, R give the other role.  Messages are
    inserted after the last one only if ``last``.
    """
    size = len(roles)
    ahead = [0] * (size + 1)                   # each fault costs a deletion at least
    for i in reversed(range(size)):
        ahead[i] = ahead[i + 1] + (faults[i] != ".") * DELETE

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        wanted = "a" if state == ASKED else "u"
        if i < size:
            yield "D", i + 1, state, DELETE
        if i < size or last:
            yield "I", i, FOLLOWS[wanted, state], INSERT
        if i < size and faults[i] in ".t":
            extra = (faults[i] == "t") * CUT_OFF
            if (roles[i], state) in FOLLOWS:
                yield "K", i + 1, FOLLOWS[roles[i], state], extra
            if roles[i] != wanted:
                yield "R", i + 1, FOLLOWS[wanted, state], RENAME + extra

    bound = ahead[0]
    while bound < FOREVER:
        least, failed, letters = FOREVER, {}, []
        trail = [(0, entry, 0, edits(0, entry))]
        while trail:
            at, state, spent, options = trail[-1]
            for letter, i, new, cost in options:
                total = spent + cost
                if total + ahead[i] > bound:
                    least = min(least, total + ahead[i])
                elif i == size and new in exits:
                    return total, "".join(letters) + letter
                elif failed.get((i, new), -1) < bound - total:
                    letters.append(letter)
                    trail.append((i, new, total, edits(i, new)))
                    break
            else:
                failed[at, state] = bound - spent
                trail.pop()
                if letters:
                    letters.pop()
        bound = least
    return None


def _can_reach(roles: str, faults: str, entry: int, exit: int) -> bool:
    return exit in (ASKED, ANSWERED, entry) or (entry, exit) == (START, SYSTEM) and any(
        r == "s" and f in ".t" for r, f in zip(roles, faults))


def cheapest(pieces: list[list[tuple]], entry: int, exits: tuple[int, ...]) -> tuple[int, list[tuple]] | None:
    """Cost and choice of one route (entry, exit, cost, letters) for each piece, from ``entry`` to ``exits``."""
    to_go = [dict.fromkeys(exits, 0)]
    for routes in reversed(pieces):
        after, here = to_go[-1], {}
        for begin, end, cost, _ in routes:
            if end in after:
                here[begin] = min(here.get(begin, FOREVER), cost + after[end])
        to_go.append(here)
    to_go.reverse()
    if entry not in to_go[0]:
        return None
    chosen, state = [], entry
    for routes, after in zip(pieces, to_go[1:]):
        _, _, best = min((cost + after[end], letters, (begin, end, cost, letters))
                         for begin, end, cost, letters in routes if begin == state and end in after)
        chosen.append(best)
        state = best[1]
    return to_go[0][entry], chosen


def routes_of(roles: str, faults: str, first: bool, last: bool) -> list[tuple[int, int, int, str]]:
    """The cheapest edits of a block for each state in which it may begin and end.

    The first block of a conversation begins at START, and the last one ends a whole conversation.
    """
    if first and last and len(roles) <= AT_ONCE:
        cost, letters = search(roles, faults, START, WHOLE, True)
        return [(START, ANSWERED, cost, letters)]
    pieces = []
    for at in range(0, len(roles), PIECE):
        part, flaws = roles[at:at + PIECE], faults[at:at + PIECE]
        ends = last and at + PIECE >= len(roles)
        begins = (START,) if first and not at else range(4)
        pieces.append([(a, b, *search(part, flaws, a, (b,), ends)) for a in begins
                       for b in (WHOLE if ends else range(4)) if _can_reach(part, flaws, a, b)])
    found = []
    for a in (START,) if first else range(4):
        for b in WHOLE if last else range(4):
            if best := cheapest(pieces, a, (b,)):
                found.append((a, b, best[0], "".join(letters for *_, letters in best[1])))
    return found


def plan_of(blocks: list) -> dict:
    """Total cost, edits and illegal neighbours of a conversation, and the edits of each block."""
    roles = "".join(b["roles"] for b in blocks)
    cost, chosen = cheapest([[tuple(r) for r in b["routes"]] for b in blocks], START, WHOLE)
    return {"illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "cost": cost,
            "audit": "".join(letters for *_, letters in chosen),
            "blocks": [{"part": b["part"], "row": b["row"], "roles": b["roles"], "entry": begin, "edits": letters}
                       for b, (begin, _, _, letters) in zip(blocks, chosen)]}


def steps_of(roles: str, entry: int, letters: str) -> list[list[dict]]:
    """For each message of a block, the edits that end with its own, with the resulting role."""
    rows, step, state, at = [], [], entry, 0
    for letter in letters:
        role = None
        if letter in "IR":
            role = "assistant" if state == ASKED else "user"
        if letter != "D":
            state = FOLLOWS[role[0] if role else roles[at], state]
        step.append({"edit": letter, "role": role})
        if letter != "I":
            rows.append(step)
            step, at = [], at + 1
    if step:                                   # inserted after the last message
        rows[-1].extend(step)
    return rows


ROUTES = "array<struct<entry:int,exit:int,cost:bigint,edits:string>>"
PLAN = ("struct<illegal:bigint,cost:bigint,audit:string,"
        "blocks:array<struct<part:bigint,row:bigint,roles:string,entry:int,edits:string>>>")
STEPS = "array<array<struct<edit:string,role:string>>>"


class Repair(NamedTuple):
    conversations: DataFrame
    messages: DataFrame


def repair_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> Repair:
    """Find the faults of every conversation and the cheapest edits that mend it.

    Messages are taken by turn, those without one first; messages of equal turn by role and text.
    Blank messages and repeats of an earlier role and text must be deleted.  Null roles and texts count
    as one space, and all messages without a conversation id as one conversation.

    ``conversations`` has one row per conversation: its id, gaps (missing turn numbers between the
    first and the last), blank, duplicate, truncated (messages by their first fault), illegal
    (neighbours whose roles may not follow each other), cost and audit (the edits' letters in order).
    ``messages`` holds the repaired conversations: id, part, row and step, which order the messages,
    edit, role and text.  Other columns are ignored, and an empty table gives two empty ones.
    """
    rows = messages.select(F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"),
                           F.coalesce(F.col(role), F.lit(" ")).alias("role"),
                           F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    rows = saved(rows.select("*", F.monotonically_increasing_id().alias("copy"),
                             F.sha2(F.to_json(F.struct("conv", "role", "text")), 256).alias("content")), "messages")
    order = F.struct(F.col("turn").isNotNull().alias("dated"), "turn", "copy")
    repeated = (rows.groupBy("content").agg(F.count(F.lit(1)).alias("n"), F.min(order)["copy"].alias("original"))
                .where("n > 1").drop("n"))
    trimmed = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    checked = rows.join(repeated, "content", "left").select(
        "conv", "turn", "role", "text", "copy", F.substring("text", 1, 64).alias("head"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(trimmed == "", "b").when(F.col("copy") != F.col("original"), "d")
        .when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t").alias("fault"))
    # A long conversation spreads over many partitions, and so do copies of one message.
    ordered = in_order(checked, "conv", "turn", "role", "head", "copy")

    listed = F.sort_array(F.collect_list(F.struct("row", "initial", "fault")))
    blocks = (ordered.groupBy("conv", "part", F.expr(f"row div {BLOCK}").alias("block"))
              .agg(F.min("row").alias("row"), listed.alias("listed"))
              .select("conv", "part", "row", F.array_join("listed.initial", "").alias("roles"),
                      F.array_join("listed.fault", "").alias("faults")))
    around = "over (partition by conv order by part, row)"
    routes = F.udf(routes_of, ROUTES, useArrow=True)
    searched = (blocks.withColumn("first", F.expr(f"lag(1) {around} is null"))
                .withColumn("last", F.expr(f"lead(1) {around} is null"))
                .withColumn("routes", routes("roles", "faults", "first", "last")))
    plans = saved(searched.groupBy("conv")
                  .agg(F.sort_array(F.collect_list(F.struct("part", "row", "roles", "routes"))).alias("blocks"))
                  .select("conv", F.udf(plan_of, PLAN, useArrow=True)("blocks").alias("plan"))
                  .select("conv", "plan.*"), "plans")

    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = ordered.groupBy(F.col("conv").alias("id")).agg(
        F.coalesce(turns, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == letter).alias(name)
          for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))])
    conversations = faults.join(plans, F.col("id").eqNullSafe(F.col("conv"))).select(
        F.col("id").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    steps = F.udf(steps_of, STEPS, useArrow=True)
    edits = (plans.select(F.explode("blocks").alias("b"))
             .select("b.part", F.col("b.row").alias("from"), F.posexplode(steps("b.roles", "b.entry", "b.edits")))
             .select("part", (F.col("from") + F.col("pos")).alias("row"), F.col("col").alias("steps")))
    repaired = (ordered.select("conv", "part", "row", "role", "text").join(edits, ["part", "row"])
                .select("conv", "part", "row", F.col("role").alias("was"), "text", F.posexplode("steps"))
                .where("col.edit <> 'D'")
                .select(F.col("conv").alias(conversation), "part", "row", F.col("pos").alias("step"), "col.edit",
                        F.coalesce("col.role", "was").alias("role"),
                        F.when(F.col("col.edit") == "I", "").otherwise(F.col("text")).alias("text")))
    return Repair(conversations, repaired)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which arrive together and in order."""
    current, digest, kind = None, None, None

    def done():
        return pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])],
                                          names=["conv", "repaired_sha256"])

    for batch in batches:
        kind, finished = batch.schema.types[0], []
        for conv, line in zip(batch.column(0).to_pylist(), batch.column(1)):
            if digest is None or conv != current:
                if digest is not None:
                    finished.append(done())
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_py().encode())
        if finished:
            yield pa.Table.from_batches(finished).combine_chunks().to_batches()[0]
    if digest is not None:
        yield done()


def report_repairs(messages: DataFrame, ids: DataFrame, conversation: str = "conv_id", **columns: str) -> DataFrame:
    """Faults, edits and a checksum of the repaired text for every conversation in ``ids``.

    Returns the columns of ``repair_conversations`` and repaired_sha256, of the repaired messages as
    ``role:text`` joined by line breaks.  ``ids`` has the column ``conversation``; conversations without
    messages have zeros, no edits and the checksum of an empty text.  The checksum needs a conversation's
    messages one after another, so one task streams through them and keeps none.
    """
    repair = repair_conversations(messages, conversation, **columns)
    lines = (repair.messages.select(F.col(conversation).alias("conv"), "part", "row", "step",
                                    F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition("conv").sortWithinPartitions("conv", "part", "row", "step"))
    kind = lines.schema["conv"].dataType.simpleString()
    digests = lines.select("conv", "line").mapInArrow(_digests, f"conv {kind}, repaired_sha256 string")
    wanted = ids.select(F.col(conversation).alias("wanted")).distinct()
    found = repair.conversations
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (wanted.join(found, F.col("wanted").eqNullSafe(F.col(conversation)), "left")
            .join(digests, F.col("wanted").eqNullSafe(F.col("conv")), "left")
            .select(F.col("wanted").alias(conversation), *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
