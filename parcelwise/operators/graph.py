"""Walking parent pointers to the root of each chain, with cycles stopped before a revisit.

Each node has at most one parent. The walk from a node steps to its parent until
there is none or the next node was already visited on this walk. It is computed
by pointer doubling: every round, each unfinished node jumps to the current
target of its current target, so a chain of length ``d`` resolves in about
``log2(d)`` rounds of one join each. Nodes still unfinished after enough rounds
to cover any chain (``2^rounds`` beyond the node count) lead into a cycle; those
are resolved from the cycle's length and the entry point of each walk.

Each round's state is checkpointed to the shared folder, so lineage stays short
and a lost executor recomputes at most one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.session import shared_root


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _double(state: DataFrame, rounds_left: int) -> tuple[DataFrame, int]:
    """Pointer doubling until every node is done or ``rounds_left`` runs out.

    ``state``: ``node, target, steps, done`` where ``target`` is ``steps`` hops ahead
    and ``done`` says ``target`` has no further hop. Only unfinished nodes are moved and
    written again; finished ones are just looked up, so a popular root gathers no tree.
    """
    finished, moving = state.where("done"), state.where("not done")
    active = moving.count()
    while active and rounds_left > 0:
        ahead = finished.unionByName(moving).select(
            F.col("node").alias("t_node"), F.col("target").alias("t_target"), F.col("steps").alias("t_steps"),
            F.col("done").alias("t_done"))
        moved = _checkpoint(moving.join(ahead, F.col("target") == F.col("t_node")).select(
            "node", F.col("t_target").alias("target"), (F.col("steps") + F.col("t_steps")).alias("steps"),
            F.col("t_done").alias("done")))
        finished, moving = finished.unionByName(moved.where("done")), moved.where("not done")
        active = moving.count()
        rounds_left -= 1
    return finished.unionByName(moving), active


def walk_to_root(edges: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """For each node, the last node of its walk (``root``) and the steps taken (``depth``).

    ``edges`` has one row per node; ``parent`` is NULL for none. A parent that is not
    itself a node, or the node itself, counts as no parent.
    """
    shared_root(edges.sparkSession)  # checkpoints go to the shared folder
    nodes = edges.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    known = nodes.select(F.col("node").alias("p_node"))
    linked = nodes.join(known, nodes["parent"] == known["p_node"], "left").select(
        "node", F.when(F.col("p_node").isNotNull() & (F.col("parent") != F.col("node")), F.col("parent"))
        .alias("parent"))
    linked = _checkpoint(linked)
    n = linked.count()
    max_rounds = max(1, math.ceil(math.log2(n + 1)) + 1)

    # a node without a usable parent is a finished walk of length 0
    roots = linked.select(F.col("node").alias("r"), F.col("parent").isNull().alias("is_root"))
    start = linked.join(roots, linked["parent"] == roots["r"], "left").select(
        "node",
        F.coalesce(F.col("parent"), F.col("node")).alias("target"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("steps"),
        (F.col("parent").isNull() | F.coalesce(F.col("is_root"), F.lit(False))).alias("done"))
    state, active = _double(_checkpoint(start), max_rounds)
    if not active:
        return state.select(F.col("node").alias(node), F.col("target").alias("root_id"),
                            F.col("steps").cast("int").alias("depth"))
    return _with_cycles(linked, state, max_rounds, node)


def _with_cycles(linked: DataFrame, state: DataFrame, max_rounds: int, node: str) -> DataFrame:
    """Finish walks that lead into a cycle.

    After ``max_rounds`` doublings an unfinished node's target lies on the cycle it
    leads into, and every cycle node is such a target. A walk entering a cycle at
    ``e`` after ``t`` steps visits the whole cycle and stops at the cycle node just
    before ``e``, after ``t + L - 1`` steps for a cycle of length ``L``.
    """
    open_walks = state.where(~F.col("done"))
    cycle_nodes = _checkpoint(open_walks.select(F.col("target").alias("c")).distinct())
    # cycle length and label: doubling over the cycle nodes with a running minimum
    on_cycle = linked.join(cycle_nodes, linked["node"] == cycle_nodes["c"], "inner").select(
        "node", F.col("parent").alias("target"), F.lit(1).cast("long").alias("steps"), F.col("node").alias("label"))
    label_state = _checkpoint(on_cycle)
    for _ in range(max_rounds):
        ahead = label_state.select(F.col("node").alias("a_node"), F.col("target").alias("a_target"),
                                   F.col("steps").alias("a_steps"), F.col("label").alias("a_label"))
        label_state = _checkpoint(label_state.join(ahead, label_state["target"] == ahead["a_node"]).select(
            "node", F.col("a_target").alias("target"), (F.col("steps") + F.col("a_steps")).alias("steps"),
            F.least("label", "a_label").alias("label")))
    lengths = label_state.groupBy("label").agg(F.count(F.lit(1)).alias("cycle_len"))
    # predecessor of each cycle node along the cycle
    pred = linked.join(cycle_nodes, linked["node"] == cycle_nodes["c"], "inner").select(
        F.col("parent").alias("succ"), F.col("node").alias("pred"))
    cycle_info = (label_state.select("node", "label").join(lengths, "label")
                  .join(pred, F.col("node") == F.col("succ")).select(
                      F.col("node").alias("entry"), "cycle_len", "pred"))
    # walks with cycle nodes treated as ends give each open node's entry point
    cut = linked.join(cycle_nodes, linked["node"] == cycle_nodes["c"], "left").select(
        "node", F.when(F.col("c").isNull(), F.col("parent")).alias("parent"))
    tails = walk_to_root_acyclic(_checkpoint(cut), max_rounds)
    resolved = (open_walks.select("node")
                .join(tails, "node")
                .join(cycle_info, F.col("root_id") == F.col("entry"))
                .select("node", F.col("pred").alias("root_id"),
                        (F.col("depth") + F.col("cycle_len") - 1).cast("int").alias("depth")))
    finished = state.where(F.col("done")).select(
        "node", F.col("target").alias("root_id"), F.col("steps").cast("int").alias("depth"))
    return finished.unionByName(resolved).withColumnRenamed("node", node)


def walk_to_root_acyclic(linked: DataFrame, max_rounds: int) -> DataFrame:
    """``walk_to_root`` for a graph known to have no cycles (``node, parent`` usable parents)."""
    roots = linked.select(F.col("node").alias("r"), F.col("parent").isNull().alias("is_root"))
    start = linked.join(roots, linked["parent"] == roots["r"], "left").select(
        "node", F.coalesce(F.col("parent"), F.col("node")).alias("target"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("steps"),
        (F.col("parent").isNull() | F.coalesce(F.col("is_root"), F.lit(False))).alias("done"))
    state, _ = _double(_checkpoint(start), max_rounds)
    return state.select("node", F.col("target").alias("root_id"), F.col("steps").cast("int").alias("depth"))
