"""Repairs of made-up conversations against a search of all edits by cost and audit."""

import hashlib
import random
from collections import defaultdict
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from parcelwise.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
WHITE = " \t\n\x0b\x0c\r"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
SPEAKERS = {"u": "user", "a": "assistant"}


def in_order(turn):
    _, number, role, text, _ = turn
    role, text = role or "", text or ""
    return number is not None, number or 0, role, hashlib.sha256(f"{len(role)}:{role}:{text}".encode()).digest()


def search(turns):
    """Faults, cost, audit and repaired turns by Dijkstra's method over whole audits."""
    turns = [(t[1], t[2] or "", t[3] or "") for t in sorted(turns, key=in_order)]
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, result = heappop(heap)
        if at == len(turns) and state in ("", "a"):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        follows = FOLLOWS[state]
        heappush(heap, (cost + 5, audit + "I", at, follows, (*result, (SPEAKERS[follows], ""))))
        if at == len(turns):
            continue
        heappush(heap, (cost + 2, audit + "D", at + 1, state, result))
        _, role, text = turns[at]
        if faults[at] in ("", "truncated"):
            cost += 5 * bool(faults[at])
            heappush(heap, (cost + 1, audit + "R", at + 1, follows, (*result, (SPEAKERS[follows], text))))
            if role[:1] == follows or (role[:1] == "s" and not state):
                heappush(heap, (cost, audit + "K", at + 1, role[:1], (*result, (role, text))))
    numbers = {t[0] for t in turns} - {None}
    initials = [t[1][:1] for t in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest()), result


def made_up_turns(seed, conversation_count, most):
    rng = random.Random(seed)
    return [(c, rng.choice([None, *range(most)]), rng.choice(["system", "user", "user", "assistant", "tool", "", None]),
             rng.choice(["Yes.", "No?", "Well", " ", None, f"Hello {rng.random()}.", "Über \n"]), "x")
            for c in range(conversation_count) for _ in range(rng.randrange(1, most))]


@pytest.mark.parametrize("block", [1, 4, 512])
def test_repairs_are_cheapest_and_first(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)  # short blocks: conversations reach over several of them
    rows = made_up_turns(block, 60, 14)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    expected = {name: search(group) for name, group in groups.items()}
    got = {row[0]: tuple(row[1:]) for row in conversations.repair_reports(turns).collect()}
    assert got == {name: found for name, (found, _) in expected.items()}

    repaired = defaultdict(list)
    for row in conversations.repair_conversations(turns).orderBy("conv_id", "place").collect():
        repaired[row.conv_id].append((row.role, row.text))
    assert repaired == {name: list(result) for name, (_, result) in expected.items() if result}


def test_one_long_conversation_of_equal_turns(spark):
    # made up: 3,000 copies of one turn, which no task has to compare at once
    turns = spark.range(3000).select(F.lit(7).alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"),
                                     F.lit("Hi.").alias("text"))
    row = conversations.repair_reports(turns).first()
    assert (row.duplicate, row.illegal, row.cost) == (2999, 2999, 2999 * 2 + 2)
    assert row.audit == "D" * 3000


def test_no_turns(spark):
    assert conversations.repair_reports(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert conversations.repair_reports(spark.createDataFrame([(None, 1, "user", "Hi.", "x")], SCHEMA)).isEmpty()
