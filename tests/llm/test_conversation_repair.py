"""Conversation repair against a search through all edits, on made-up conversations."""

import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from cratedigger.llm.conversation_repair import cheapest_repair, repair_conversations

WANTED = re.compile(r"(s?(ua)+)?")
ROLES = ["system", "user", "assistant", "tool", "", None, "user", "assistant"]
TEXTS = ["Hello.", "Hello.", "Cut of", " \t\n", "", None, "Why?  \n", "Yes!", "No. Yes", "\x00", "\xa0"]


def faults_of(rows: list) -> list:
    """First fault of each (role, text)."""
    found = []
    for i, (role, text) in enumerate(rows):
        solid = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not solid else "duplicate" if (role, text) in rows[:i] else
                     "truncated" if solid[-1] not in ".!?" else "")
    return found


def search(rows: list) -> tuple:
    """Cheapest (cost, audit, repaired rows) by a uniform-cost search over all edits."""
    faults = faults_of(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, initials, turns = heapq.heappop(queue)
        if at == len(rows) and WANTED.fullmatch(initials):
            return cost, audit, [tuple(t) for t in turns]
        # Only the last initial, and whether there is one, decides what may follow.
        state = at, initials[-1:]
        if state in done:
            continue
        done.add(state)
        steps = [(2, "I", 0, (role, "")) for role in ("user", "assistant")]
        if at < len(rows):
            steps.append((3, "D", 1, None))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                steps += [(2 + extra, "R", 1, (role, rows[at][1])) for role in ("user", "assistant")]
                if rows[at][0]:
                    steps.append((0 + extra, "K", 1, rows[at]))
        for price, edit, moved, turn in steps:
            after = initials + (turn[0][0] if turn else "")
            if re.fullmatch(r"s?(ua)*u?", after):
                heapq.heappush(queue, (cost + price, audit + edit, at + moved, after, turns + ((turn,) if turn else ())))


def test_repairs_cost_the_least(spark):
    rnd = random.Random(11)
    conversations = {c: [(t if rnd.random() < 0.9 else None, rnd.choice(ROLES), rnd.choice(TEXTS)) for t in range(rnd.randrange(1, 9))]
                     for c in range(250)}
    conversations[None] = [(1, "user", "Hi."), (1, "user", "Hi."), (7, "assistant", "Ho.")]
    rows = [(c, *row) for c, all_rows in conversations.items() for row in all_rows]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("n", F.lit("clash"))
    got = {r.conv_id: r for r in repair_conversations(turns.repartition(4)).collect()}
    assert got.keys() == conversations.keys()
    for conv, given in conversations.items():
        given = sorted(((t is not None, t or 0, role or "", text or "") for t, role, text in given))
        pairs, r = [(role, text) for *_, role, text in given], got[conv]
        faults, initials = faults_of(pairs), [role[:1] for role, _ in pairs]
        numbers = {t for there, t, *_ in given if there}
        assert (r.cost, r.audit, [tuple(t) for t in r.turns]) == search(pairs)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    assert repair_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("symbols, cost, audit", [
    ("", 0, ""), ("s", 3, "D"), ("-", 3, "D"), ("suaua", 0, "KKKKK"), ("ua" * 20_000, 0, "K" * 40_000), ("u" * 10_000, 10_000, "KR" * 5_000)])
def test_known_repairs(symbols, cost, audit):
    assert cheapest_repair(symbols) == (cost, audit)
