"""Repairs of broken conversations at the least cost.

A sound conversation is empty, or has an optional system turn followed by pairs of a
user and an assistant turn. Faulty turns are kept, given another role or deleted, and
missing ones are inserted, so that the costs are lowest. Among equally cheap repairs, the
one whose audit (the initials of its edits: D, I, K, R) is first in the alphabet is taken.

No step holds a whole conversation. Turns are ordered by range, a conversation is dealt
into blocks of neighbouring turns, and a short record per block carries the costs from
one block to the one before it. Texts travel once, and pass through in order.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.common import WORD, arrow_schema, bounded_batches, stored, whole_text

# Turns of a block: a power of two.
BLOCK = 512
DELETE, INSERT, KEEP, REROLE = range(4)
EDITS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
IMPOSSIBLE = 1 << 40

# What a repaired conversation ends with so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = "sua"  # role initials; a turn's code holds the place in this text, 3 for any other role
SPEAKERS = {USER: "user", ASSISTANT: "assistant"}
# Pairs of neighbouring initials that may follow each other, as 4 * first + second.
LEGAL_PAIRS = [4 * ROLES.index(a) + ROLES.index(b) for a, b in ("su", "ua", "au")]
# The only turn that can be inserted, or be made of another one, in each state.
NEXT = np.array([USER, USER, ASSISTANT, USER])
# Where a kept turn leads, by state and role initial; -1 where it cannot stand.
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
# What it costs to end a conversation in each state, by inserting turns.
END_COST = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with the place in order, and a code of role and fault: `4 * fault + initial`.

    Equal turns of one conversation get their number from the order of their rows, so
    however many there are, they can be dealt to several tasks.
    """
    texts = turns.select("conv_id", "turn", whole_text("role").alias("role"), whole_text("text").alias("text"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    short = texts.select(
        "conv_id", "turn", "role", _digest().alias("digest"),
        F.when(~F.col("text").rlike(WORD), BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
        .alias("fault"), F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest", "row"]
    placed = stored(short.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "turns")
    first = placed.groupBy("conv_id", "digest").agg(F.min("place").alias("first"), F.count("*").alias("copies")) \
        .where("copies > 1").drop("copies")
    fault = F.when((F.col("fault") != BLANK) & (F.col("place") > F.col("first")), DUPLICATE).otherwise(F.col("fault"))
    initial = F.instr(F.lit(ROLES), F.substring("role", 1, 1))
    initial = F.when((F.length("role") > 0) & (initial > 0), initial - 1).otherwise(3)
    return placed.join(first, ["conv_id", "digest"], "left").select(
        "conv_id", "turn", "role", "digest", "place", (4 * fault + initial).cast("tinyint").alias("code"))


def _digest() -> Column:
    """Tells turns of different role or text apart."""
    return F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))


def _blocks(marked: DataFrame) -> DataFrame:
    """One row per conversation and block, with its codes in order and the sort key of its first turn."""
    gathered = F.sort_array(F.collect_list(F.struct("place", "code")))
    return marked.groupBy("conv_id", F.shiftright("place", BLOCK.bit_length() - 1).alias("block")).agg(
        F.transform(gathered, lambda t: t["code"]).alias("codes"),
        F.min_by(F.struct("turn", "role", "digest"), "place").alias("start"))


def _edit_costs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs of keeping and of rerolling each turn, and where each state leads when it is kept."""
    fault, initial = codes >> 2, codes & 3
    edit = np.where(fault == TRUNCATED, TRUNCATED_COST, 0) + np.where((fault == BLANK) | (fault == DUPLICATE),
                                                                      IMPOSSIBLE, 0)
    leads = KEPT[:, initial].T
    keep = np.where(leads < 0, IMPOSSIBLE, edit[:, None])
    return keep, edit + REROLE_COST, np.maximum(leads, 0)


def _costs_to_go(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost from every turn and state to the end of its block.

    `ends` holds, per block, the cost that each state has at the end; it may have further
    axes. The result has one row more per block than turns: block b starts at `starts[b] + b`.
    """
    keep, rerole, leads = _edit_costs(codes)
    extra = (1,) * (ends.ndim - 2)
    costs = np.empty((len(codes) + len(lengths), *ends.shape[1:]), dtype=np.int64)
    base = starts + np.arange(len(starts))
    costs[base + lengths] = ends
    longest_first = np.argsort(-lengths, kind="stable")
    for step in range(1, int(lengths.max(initial=0)) + 1):
        live = longest_first[:np.searchsorted(-lengths[longest_first], -step, side="right")]
        turn, at = starts[live] + lengths[live] - step, base[live] + lengths[live] - step
        after = costs[at + 1]
        kept = np.take_along_axis(after, leads[turn].reshape(-1, 4, *extra), 1) + keep[turn].reshape(-1, 4, *extra)
        best = np.minimum(np.minimum(after + DELETE_COST, kept), after[:, NEXT] + rerole[turn].reshape(-1, 1, *extra))
        for _ in range(3):  # a user and an assistant turn before this one, at most
            best = np.minimum(best, best[:, NEXT] + INSERT_COST)
        costs[at] = best
    return costs


def _least_audits(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                  costs: np.ndarray) -> tuple[list[list[str]], np.ndarray]:
    """For each block and entry state, the first in the alphabet of the cheapest audits, and the state it ends in.

    The nodes ranked are the edits that lie on a cheapest path. A rank compares the next 1,
    2, 4, ... letters of their audits: the ranks for twice the letters come from the pair of an
    edit's rank and that of the edit reached after the first half.
    """
    keep, rerole, leads = _edit_costs(codes)
    block = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(codes)) + block
    states = np.arange(4)
    here, after = costs[place], costs[place + 1]
    change = np.stack([after + DELETE_COST, here[:, NEXT] + INSERT_COST,
                       np.take_along_axis(after, leads, 1) + keep, after[:, NEXT] + rerole[:, None]], axis=2)
    turn, state, letter = np.nonzero(change == here[:, :, None])  # in order of node, then letter
    following = np.where(letter == INSERT, 0, 1) + place[turn]
    target = np.select([letter == DELETE, letter == KEEP], [state, leads[turn, state]], NEXT[state])
    node, goal = place[turn] * 4 + state, following * 4 + target
    last = len(node)  # stands for the end of a block
    first_edit = np.full(len(costs) * 4, last)
    first_edit[node[::-1]] = np.arange(last)[::-1]  # the least letter of each node
    jumps = [np.append(first_edit[goal], last)]
    ranks, edits = np.append(letter + 1, 0), np.append(np.ones(last, int), 0)
    while (jumps[-1] != last).any():
        _, ranks = np.unique(ranks * (last + 2) + ranks[jumps[-1]], return_inverse=True)
        edits = edits + edits[jumps[-1]]
        jumps.append(jumps[-1][jumps[-1]])
    # each entry starts with the edit of the least rank, and the doubled pointers lead on from there
    order = np.lexsort((ranks[:last], node))[::-1]
    entries = np.full(len(costs) * 4, last)
    entries[node[order]] = order
    entry = entries[((starts + np.arange(len(starts))) * 4)[:, None] + states].ravel()
    ends = np.cumsum(edits[entry])
    step = np.arange(ends[-1]) - np.repeat(ends - edits[entry], edits[entry])
    path = np.repeat(entry, edits[entry])
    for power, jump in enumerate(jumps):
        path = np.where(step >> power & 1, jump[path], path)
    letters = np.frombuffer(EDITS.encode(), np.uint8)[letter[path]].tobytes().decode()
    audits = [letters[a:b] for a, b in zip(ends - edits[entry], ends)]
    return [audits[i:i + 4] for i in range(0, len(audits), 4)], (goal[path[ends - 1]] & 3).reshape(-1, 4)


PLANS = ("conv_id {id}, start struct<turn {turn}, role string, digest binary>, block long, audits array<string>, "
         "exits array<int>, cost long, faults array<long>, illegal long")


def _plan_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan the repair of every block. The blocks of a conversation arrive last first.

    A plan has one audit per state in which the block before it may end.
    """
    conversation, to_go, first_initial = None, None, 3
    unit = np.where(np.eye(4, dtype=bool), 0, IMPOSSIBLE)
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK):  # bounds the memory, however full the blocks are
            batch = whole.slice(at, BLOCK)
            codes = batch.column("codes").flatten().to_numpy().astype(np.int64)
            lengths = batch.column("codes").value_lengths().to_numpy().astype(np.int64)
            starts = np.cumsum(lengths) - lengths
            through = _costs_to_go(codes, starts, lengths, np.tile(unit, (len(lengths), 1, 1)))
            through = through[starts + np.arange(len(starts))]
            ends, costs, followers = np.empty((len(lengths), 4), np.int64), [], np.append(codes[1:] & 3, 0)
            last_pair = np.zeros(len(codes), bool)
            for b, name in enumerate(batch.column("conv_id").to_pylist()):
                final = starts[b] + lengths[b] - 1
                if name != conversation:
                    conversation, to_go = name, END_COST
                    last_pair[final] = True
                else:
                    followers[final] = first_initial
                ends[b], to_go = to_go, (through[b] + to_go).min(axis=1)
                first_initial = codes[starts[b]] & 3
                costs.append(int(to_go[NOTHING]))
            audits, exits = _least_audits(codes, starts, lengths, _costs_to_go(codes, starts, lengths, ends))
            pair = (codes & 3) * 4 + followers
            illegal = ~np.isin(pair, LEGAL_PAIRS) & ~last_pair
            count = [np.add.reduceat((codes >> 2 == f).astype(np.int64), starts) for f in (BLANK, DUPLICATE, TRUNCATED)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("start"), batch.column("block"), pa.array(audits),
                 pa.array(exits.tolist(), pa.list_(pa.int32())), pa.array(costs, pa.int64()),
                 pa.array(np.stack(count, axis=1).tolist(), pa.list_(pa.int64())),
                 pa.array(np.add.reduceat(illegal.astype(np.int64), starts))],
                ["conv_id", "start", "block", "audits", "exits", "cost", "faults", "illegal"])


def _repair(turns: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Hand each conversation's turns and block plans to `use`, in order and one by one."""
    bounded_batches(turns.sparkSession)
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null")
    kind = {"id": turns.schema["conv_id"].dataType.simpleString(), "turn": turns.schema["turn"].dataType.simpleString()}
    plans = _blocks(_marked(turns)).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block")) \
        .mapInArrow(_plan_repairs, PLANS.format(**kind))
    texts = turns.withColumns({"role": whole_text("role"), "text": whole_text("text")})
    start = F.struct("turn", "role", _digest().alias("digest"))
    records = texts.select("conv_id", start.alias("start"), "text") \
        .unionByName(plans, allowMissingColumns=True)
    # a plan sorts before the turns of its block; equal turns can follow it early, which does no harm
    records = records.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("start.turn"), "start.role", "start.digest", F.asc_nulls_last("block"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (result for name, group in groupby(rows, itemgetter("conv_id")) for result in use(name, group))
        while chunk := list(islice(results, 1000)):
            yield pa.RecordBatch.from_pylist(chunk, columns)

    columns = arrow_schema(schema.format(**kind))
    return records.mapInArrow(each, schema.format(**kind))


def _follow(rows: Iterator[dict], report: dict) -> Iterator[dict]:
    """The repaired turns of one conversation; `report` gathers what was found and done."""
    state, edits = NOTHING, deque()
    report.update(audit=[], cost=None, faults=[0, 0, 0], illegal=0, turns=0, least=None, most=None)
    planned = NOTHING

    def inserted() -> dict:
        nonlocal state
        state = int(NEXT[state])
        return {"turn": None, "role": SPEAKERS[state], "text": "", "edit": "I"}

    for row in rows:
        if row["block"] is not None:
            audit, planned = row["audits"][planned], row["exits"][planned]
            edits.extend(audit)
            report["audit"].append(audit)
            report["cost"] = row["cost"] if report["cost"] is None else report["cost"]
            report["faults"] = [a + b for a, b in zip(report["faults"], row["faults"])]
            report["illegal"] += row["illegal"]
            continue
        turn, role = row["start"]["turn"], row["start"]["role"]
        if turn is not None and turn != report["most"]:
            report.update(turns=report["turns"] + 1, most=turn,
                          least=turn if report["least"] is None else report["least"])
        while (edit := edits.popleft()) == "I":
            yield inserted()
        if edit == "D":
            continue
        if edit == "R":
            state = int(NEXT[state])
            role = SPEAKERS[state]
        else:
            state = int(KEPT[state][ROLES.index(role[0])])
        yield {"turn": turn, "role": role, "text": row["text"], "edit": edit}
    while END_COST[state]:
        report["audit"].append("I")
        yield inserted()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: conv_id, place from 1, turn, role, text and edit (K, R or I).

    `turns` has conv_id, turn, role and text; other columns are not read. Turns are taken
    by `turn`, nulls first, then by role; null roles and texts are empty. Turns without
    a conv_id are left out. A conversation of which nothing is left has no rows.
    """
    def repaired(name: object, rows: Iterator[dict]) -> Iterator[dict]:
        for place, turn in enumerate(_follow(rows, {}), 1):
            yield {"conv_id": name, "place": place} | turn

    return _repair(turns, repaired, "conv_id {id}, place long, turn {turn}, role string, text string, edit string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the cheapest repair, and a digest of its result.

    `gaps` counts the missing numbers between the least and the greatest turn; `blank`,
    `duplicate` and `truncated` count turns by their first fault, and `illegal` the
    neighbours whose roles do not follow each other. `repaired_sha256` is over the repaired
    turns as `role:text` lines, hashed as they pass. Rows are as in `repair_conversations`.
    """
    def reported(name: object, rows: Iterator[dict]) -> Iterator[dict]:
        report, digest, between = {}, hashlib.sha256(), ""
        for turn in _follow(rows, report):
            digest.update(f"{between}{turn['role']}:{turn['text']}".encode())
            between = "\n"
        gaps = report["most"] - report["least"] + 1 - report["turns"] if report["turns"] else 0
        blank, duplicate, truncated = report["faults"]
        yield {"conv_id": name, "gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated,
               "illegal": report["illegal"], "cost": report["cost"], "audit": "".join(report["audit"]),
               "repaired_sha256": digest.hexdigest()}

    return _repair(turns, reported, "conv_id {id}, gaps long, blank long, duplicate long, truncated long, "
                                    "illegal long, cost long, audit string, repaired_sha256 string")
