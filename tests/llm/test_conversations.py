"""Conversation repair against a search through all edits. The chat turns are made up for these tests."""

import random
import re
from functools import cache

import pytest

from marketlens.llm.conversations import cheapest_audit, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, rank int, conv string"
BLANK = re.compile(r"[\x20\x09-\x0D]*")


def faults_of(turns):
    """role, text and first fault of each turn."""
    out = []
    for i, (role, text) in enumerate(turns):
        last = text.strip(" \t\n\v\f\r")[-1:]
        fault = ("blank" if not last else "duplicate" if (role, text) in turns[:i]
                 else "" if last in ".!?" else "truncated")
        out.append((role, text, fault))
    return out


def best_repair(turns):
    """Cheapest (cost, audit, roles and texts), tried edit by edit."""
    turns = faults_of(turns)

    @cache
    def best(at, last, inserts):
        options = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        made = "assistant" if last == "u" else "user"
        if inserts < 3:
            cost, audit, rest = best(at, made[0], inserts + 1)
            options.append((cost + 3, "I" + audit, ((made, ""), *rest)))
        if at < len(turns):
            role, text, fault = turns[at]
            cost, audit, rest = best(at + 1, last, 0)
            options.append((cost + 4, "D" + audit, rest))
            if fault in ("", "truncated"):
                extra = 3 * (fault != "")
                cost, audit, rest = best(at + 1, made[0], 0)
                options.append((cost + extra + 3, "R" + audit, ((made, text), *rest)))
                if role[:1] == made[0] or (role[:1] == "s" and last == ""):
                    cost, audit, rest = best(at + 1, role[0], 0)
                    options.append((cost + extra, "K" + audit, ((role, text), *rest)))
        return min(options, default=(10**6, "", ()))

    return best(0, "", 0)


def random_turns(draws, n):
    texts = ["Fine.", "Is it?", "It goes on and", " \n", "", "Stop!\n", "Right. "] + [f"Number {i}." for i in range(9)]
    roles = ["user", "assistant"] * 5 + ["system", "tool", "", "User", "u"]
    return [(draws.choice(roles), draws.choice(texts)) for _ in range(n)]


def check(spark, conversations, extra=()):
    """Each conversation is a list of (role, text); all are repaired at once."""
    rows = [(conv, turn, role, text, 1, "clash") for conv, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    audits, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    audits = {row.conv_id: row for row in audits.collect()}
    repaired = {}
    for row in sorted(turns.collect(), key=lambda row: row.position):
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    assert audits.keys() == conversations.keys()
    for conv, given in conversations.items():
        cost, audit, expected = best_repair(given)
        faults = [fault for _, _, fault in faults_of(given)]
        initials = [role[:1] for role, _ in given]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        row = audits[conv]
        assert (row.cost, row.audit) == (cost, audit)
        assert (row.blank, row.duplicate, row.truncated, row.illegal, row.gaps) == (
            faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, 0)
        assert tuple(repaired.get(conv, [])) == expected


def test_repairs_equal_a_full_search(spark):
    draws = random.Random(7)
    check(spark, {conv: random_turns(draws, draws.randint(1, 9)) for conv in range(400)})


def test_long_conversation_spans_blocks(spark):
    sound = [(role, f"{role} {i}.") for i in range(5000) for role in ("user", "assistant")]
    rows = [(None if i % 2 else 3, i // 2, role, text, 1, "") for i, (role, text) in enumerate(
        turn for turn in sound for _ in range(2))]
    audits, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert {(row.conv_id, row.cost, row.audit) for row in audits.collect()} == {(3, 0, "K" * 10_000), (None, 0, "K" * 10_000)}
    assert [(row.role, row.text) for row in turns.filter("conv_id = 3").orderBy("position").collect()] == sound


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 5, "user", "Yes. " * 100_000), (1, 2, "assistant", "No."), (1, 2, "assistant", "No."),
            (2, None, "user", None), (3, 7, "system", "Rules.")]
    audits, turns = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {row.conv_id: (row.gaps, row.blank, row.duplicate, row.cost, row.audit) for row in audits.collect()}
    assert found == {1: (2, 1, 1, 14, "DIKDKI"), 2: (0, 1, 0, 4, "D"), 3: (0, 0, 0, 4, "D")}
    assert {row.conv_id for row in turns.collect()} == {1}


def test_empty_table(spark):
    audits, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert audits.count() == turns.count() == 0


@pytest.mark.parametrize("signature,expected", [("", (0, "", [])), ("e", (3, "KI", [(0, "K", None), (None, "I", "assistant")]))])
def test_short_signatures(signature, expected):
    assert cheapest_audit(signature) == expected
