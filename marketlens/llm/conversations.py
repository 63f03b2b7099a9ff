"""Repair of conversations whose turns are broken, with as few edits as possible.

A sound conversation may start with a system turn, then user and assistant take turns, and the
assistant has the last word. The faults of a turn are: blank (white space only), duplicate (same
role and text as an earlier turn) and truncated (no final punctuation mark). Edits are D, delete
the turn; I, insert an empty one; K, keep it; R, give it another role. Blank and duplicate turns
must go. An audit is the string of edits; of the cheapest ones, the first in the alphabet is taken.

A conversation's signature has one character per turn for role and fault. What follows a turn
decides the cheapest repair from there on, so signatures are read from the end: each suffix is a
node of an automaton that holds the cost to go and the next edit for every state of the grammar.
Suffixes with the same costs, up to a constant, are one node, whatever conversation they end.
The automaton stays small, and each of its steps is computed once in a task. Equal signatures are
repaired once.

Turns are ordered by turn (NULL first), then role and text. NULL roles and texts count as one
space, so such turns are blank or have a role that needs an edit. NULL is a conversation id like
any other. Repeated rows are duplicates. Very long texts are never gathered, only signatures are.
An empty table gives empty results. Columns other than conv_id, turn, role and text are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored
from marketlens.operators.ranking import global_rank

DELETE, INSERT, RELABEL, TRUNCATED = 4, 3, 3, 3
#: Rows of a conversation whose part of the signature is gathered at once.
BLOCK = 4096
ROLES = ("system", "user", "assistant")
FAULTS = ("", "blank", "duplicate", "truncated")
#: One character for each pair of role and fault; roles are told by their first letter.
SIGNS = {chr(ord("a") + i): (role, fault) for i, (role, fault) in enumerate(
    (role, fault) for role in ("s", "u", "a", "") for fault in FAULTS)}
#: The grammar's state is the last role so far. What may follow, a role that edits can make first.
START = ""
FOLLOWERS = {START: "us", "s": "u", "u": "a", "a": "u"}
STATES = tuple(FOLLOWERS)


class Node(NamedTuple):
    """Per grammar state, the cost to repair what follows and the next edit ('' at a sound end)."""

    costs: tuple[int, ...]
    edits: tuple[str, ...]


def with_inserts(options: dict[str, dict[str, int]]) -> Node:
    """The node with the given costs per state and edit, where turns may also be inserted first."""
    costs = {state: min(edits.values(), default=1 << 30) for state, edits in options.items()}
    for _ in STATES:
        costs = {state: min(cost, INSERT + costs[FOLLOWERS[state][0]]) for state, cost in costs.items()}
    edits = []
    for state, cost in costs.items():
        inserted = {"I": INSERT + costs[FOLLOWERS[state][0]]}
        edits.append(min(edit for edit, total in (options[state] | inserted).items() if total == cost))
    return Node(tuple(costs.values()), tuple(edits))


END = with_inserts({START: {"": 0}, "s": {}, "u": {}, "a": {"": 0}})


@cache
def node_before(sign: str, after: Node) -> tuple[int, Node]:
    """The node of a suffix that is longer by one turn, less the cost that all its states share."""
    role, fault = SIGNS[sign]
    to_go = dict(zip(STATES, after.costs))
    options = {}
    for state, followers in FOLLOWERS.items():
        options[state] = {"D": DELETE + to_go[state]}
        if fault not in ("blank", "duplicate"):
            kept = TRUNCATED if fault else 0
            options[state]["R"] = RELABEL + kept + to_go[followers[0]]
            if role and role in followers:
                options[state]["K"] = kept + to_go[role]
    node = with_inserts(options)
    shared = min(node.costs)
    return shared, Node(tuple(cost - shared for cost in node.costs), node.edits)


def cheapest_audit(signature: str) -> tuple[int, str, list[tuple[int | None, str, str | None]]]:
    """Cost, audit and steps: the turn's place (None if inserted), the edit and the new role, if any."""
    cost, node, path = 0, END, [END]
    for sign in reversed(signature):
        shared, node = node_before(sign, node)
        cost += shared
        path.append(node)
    cost += node.costs[STATES.index(START)]
    state, at, steps = START, 0, []
    while edit := path[len(signature) - at].edits[STATES.index(state)]:
        made = FOLLOWERS[state][0]
        role = next(name for name in ROLES if name[0] == made) if edit in "IR" else None
        steps.append((None if edit == "I" else at, edit, role))
        if edit != "D":
            state = SIGNS[signature[at]][0] if edit == "K" else made
        at += edit != "I"
    return cost, "".join(edit for _, edit, _ in steps), steps


def ranked_turns(rows: DataFrame) -> DataFrame:
    """conv, turn, role, text, sign and rank, the row's place among all turns of all conversations."""
    turns = rows.select(
        F.struct("conv_id").alias("conv"), "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")],
        F.monotonically_increasing_id().alias("copy"))
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("copy")]
    ranked = stored(global_rank(turns, order).drop("copy", "total_rows")
                    .withColumn("content", F.md5(F.to_json(F.struct("role", "text")))))
    firsts = ranked.groupBy("conv", "content").agg(F.min("rank").alias("first"))
    ends = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(ends == "", "blank").when(F.col("rank") > F.col("first"), "duplicate")
             .when(~ends.isin(".", "!", "?"), "truncated").otherwise(""))
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("")
    signs = F.create_map(*[F.lit(part) for sign, pair in SIGNS.items() for part in (":".join(pair), sign)])
    return stored(ranked.join(firsts, ["conv", "content"]).select(
        "conv", "turn", "role", "text", signs[F.concat_ws(":", role, fault)].alias("sign"), "rank"))


def signatures(turns: DataFrame) -> DataFrame:
    """conv, signature, first_rank and gaps: how many turn numbers are missing between the others."""
    signs = lambda name: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", name))),
                                                  lambda part: part[name]), "")
    blocks = turns.groupBy("conv", F.floor(F.col("rank") / BLOCK)).agg(F.min("rank").alias("rank"), signs("sign").alias("signs"))
    joined = blocks.groupBy("conv").agg(signs("signs").alias("signature"), F.min("rank").alias("first_rank"))
    numbers = turns.select("conv", "turn").distinct().groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    return joined.join(numbers, "conv")


def audits(distinct_signatures: DataFrame) -> DataFrame:
    """Per signature: turns by fault, illegal neighbours, the cheapest audit, its cost and steps."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for signature in frame["signature"]:
                pairs = [SIGNS[sign] for sign in signature]
                faults = [fault for _, fault in pairs]
                illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(pairs, pairs[1:]))
                rows.append((signature, *map(faults.count, FAULTS[1:]), illegal, *cheapest_audit(signature)))
            yield pd.DataFrame(rows, columns=["signature", *FAULTS[1:], "illegal", "cost", "audit", "steps"])

    return distinct_signatures.mapInPandas(
        run, "signature string, blank long, duplicate long, truncated long, illegal long, cost long, "
             "audit string, steps array<struct<place: long, edit: string, role: string>>")


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audit of each conversation, and the turns of the repaired conversations.

    Audits have conv_id, gaps, blank, duplicate, truncated, illegal (neighbours whose roles do not
    follow each other), cost and audit. Turns have conv_id, position, edit, turn, role and text.
    """
    turns = ranked_turns(rows)
    signed = stored(signatures(turns))
    judged = stored(signed.join(audits(signed.select("signature").distinct()), "signature"))
    steps = judged.select("conv", "first_rank", F.posexplode("steps").alias("position", "step")).select(
        "conv", "position", (F.col("first_rank") + F.col("step.place")).alias("at"), "step.edit",
        F.col("step.role").alias("new_role")).filter("edit <> 'D'")
    old = turns.select("rank", "turn", "role", "text")
    repaired = steps.join(old, F.col("at") == F.col("rank"), "left").select(
        "conv.conv_id", "position", "edit", "turn", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return judged.select("conv.conv_id", "gaps", *FAULTS[1:], "illegal", "cost", "audit"), repaired
