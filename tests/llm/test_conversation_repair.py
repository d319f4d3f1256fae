"""Repairs against a search over all edits. The turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from duewatch.llm.conversation_repair import repair_report, repaired_turns

TEXTS = ["Yes.", "No!", "cut off", "", " \n", "Why?", None]
SCHEMA = "conv_id long, turn long, role string, text string, `first` string"


def cheapest(turns):
    """Least (cost, audit, repaired turns) over all edits of (role, text, fault)."""

    @lru_cache(maxsize=None)
    def best(at, state, inserted=0):
        """From a turn on, after a role's initial (none at the start)."""
        role = "assistant" if state == "u" else "user"
        options = [(0, "", ())] if at == len(turns) and state in ("", "a") else []

        def edit(letter, cost, later, *made):
            options.append((cost + later[0], letter + later[1], made + later[2]))

        if inserted < 3:
            edit("I", 2, best(at, role[0], inserted + 1), (role, ""))
        if at < len(turns):
            own, text, fault = turns[at]
            edit("D", 3, best(at + 1, state))
            if fault not in ("blank", "duplicate"):
                edit("R", 2 + (fault == "truncated"), best(at + 1, role[0]), (role, text))
                if own[:1] == role[0] or own[:1] == "s" and not state:
                    edit("K", fault == "truncated", best(at + 1, own[:1]), (own, text))
        return min(options, default=(10**6, "", ()))

    return best(0, "")


def expected(rows):
    """rows: (turn, role, text) in order."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    turns, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, made = cheapest(tuple(turns))
    faults = [sum(turn[2] == fault for turn in turns) for fault in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()), made


@pytest.fixture(scope="module")
def conversations():
    """Random short conversations with turns missing, repeated, blank and without number."""
    draw, found = random.Random(11), {}
    for conv_id in range(400):
        number, rows = draw.choice([None, 0, 3]), []
        for _ in range(draw.randint(1, 7)):
            rows.append((number, draw.choice(["user", "assistant", "user", "assistant", "system", "", "tool", None]), draw.choice(TEXTS)))
            number = draw.randint(0, 2) if number is None else number + draw.choice([1, 1, 3])
        found[conv_id] = rows
    return found


@pytest.mark.parametrize("in_memory", [1 << 20, 2])
def test_repairs_equal_a_search_over_all_edits(spark, conversations, in_memory):
    table = spark.createDataFrame([(c, *row, "x") for c, rows in conversations.items() for row in rows], SCHEMA).repartition(5)
    got = {row.conv_id: tuple(row)[1:] for row in repair_report(table, in_memory).collect()}
    assert got == {c: expected(rows)[0] for c, rows in conversations.items()}


def test_repaired_turns(spark, conversations):
    table = spark.createDataFrame([(c, *row, "x") for c, rows in conversations.items() for row in rows], SCHEMA)
    got = {}
    for row in sorted(repaired_turns(table).collect(), key=lambda row: row[:2]):
        got.setdefault(row.conv_id, []).append((row.role, row.text))
    assert got == {c: list(made) for c, rows in conversations.items() if (made := expected(rows)[1])}


def test_giant_conversation_and_repeated_rows(spark):
    """A conversation of many Arrow batches: pairs of turns, one in a thousand doubled."""
    rows = [(1, turn, "user" if turn % 2 == 0 else "assistant", f"Turn {turn}.", "") for turn in range(60_000)]
    rows += [row for row in rows if row[1] % 1000 == 0] + [(None, 1, "user", "Alone.", "")]
    one, other = sorted(repair_report(spark.createDataFrame(rows, SCHEMA).repartition(7), 1000).collect(), key=lambda row: row.conv_id or 0)
    assert (one.conv_id, one.audit, one.cost) == (None, "KI", 2)
    assert (other.gaps, other.duplicate, other.cost, other.illegal, len(other.audit)) == (0, 60, 180, 60, 60_060)


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == repaired_turns(spark.createDataFrame([], SCHEMA)).count() == 0
