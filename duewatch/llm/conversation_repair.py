"""Repair of the turn structure of conversations at the least cost.

A sound conversation may open with a system turn and goes on with pairs of a user
and an assistant turn. Turns that are blank or repeat an earlier one have to go;
others can be kept, given the other role or deleted, and empty turns can be
inserted. Each edit has its cost, and the cheapest edits are found by dynamic
programming over the turns.

Conversations are dealt by their id and sorted by turn, and stream through the
task that has them in Arrow batches. First come short marks of all turns, one byte
each, from which the best edit for every turn and state is chosen from the end
backwards. Then come the texts, which follow these choices and are passed on at
once. So a task never holds the texts of a conversation, and the marks and choices
of a giant one are spilled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
# What is wrong with a turn; the first that applies counts. A repeated turn comes
# after the one it repeats.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
DELETE, INSERT, KEEP, REROLE = range(4)  # in the order in which equal costs are settled
EDITS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
# States: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after the user or assistant turn that a state can go on with.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Cost of the turns that have to be inserted at the end.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
LETTERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Turns of a conversation whose marks stay in memory.
TURNS_IN_MEMORY = 1 << 24


@lru_cache(maxsize=1 << 16)
def choose(mark: int, later: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The best edit in each state before a turn, two bits each, and its cost,
    given the costs of what follows in each state after it."""
    letter, fault = divmod(mark, 4)
    options = []
    for state in range(4):
        costs = {DELETE: later[state] + DELETE_COST}
        if fault < BLANK:
            extra = TRUNCATED_COST * (fault == TRUNCATED)
            costs[REROLE] = later[NEXT[state]] + REROLE_COST + extra
            if letter and letter in (NEXT[state], SYSTEM if state == START else NEXT[state]):
                costs[KEEP] = later[letter] + extra
        options.append(costs)
    least = [min(costs.values()) for costs in options]
    for _ in range(3):  # inserted turns lead from one state to another before this turn
        least = [min(cost, least[NEXT[state]] + INSERT_COST) for state, cost in enumerate(least)]
    choices = 0
    for state, costs in enumerate(options):
        costs[INSERT] = least[NEXT[state]] + INSERT_COST
        choices |= min(edit for edit, cost in costs.items() if cost == least[state]) << 2 * state
    return choices, tuple(least)


def backwards(file, block: int = 1 << 20) -> Iterator[int]:
    """The bytes of a file from its end."""
    at = file.seek(0, 2)
    while at:
        size = min(block, at)
        at -= size
        file.seek(at)
        yield from reversed(file.read(size))


@dataclass
class Conversation:
    """What is known of one conversation: first its marks, then its repaired turns."""

    conv_id: int | None
    in_memory: int = TURNS_IN_MEMORY
    faults: list[int] = field(default_factory=lambda: [0] * 4)
    illegal: int = 0
    first_turn: int | None = None
    last_turn: int | None = None
    turns: int = 0
    cost: int = 0
    last_role: str | None = None
    state: int = START

    def __post_init__(self) -> None:
        self.marks, self.choices = SpooledTemporaryFile(self.in_memory), None
        self.edits = bytearray()

    def mark(self, turn: int | None, role: str, fault: int) -> None:
        """Takes in the next turn's place, role and fault."""
        self.faults[fault] += 1
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if self.last_role is not None:
            self.illegal += self.last_role + role[:1] not in ("su", "ua", "au")
        self.last_role = role[:1]
        self.marks.write(bytes([LETTERS.get(role[:1], 0) * 4 + fault]))

    def plan(self) -> None:
        """Chooses the edits, from the last turn to the first."""
        spilled, later, base, block = SpooledTemporaryFile(self.in_memory), AT_END, 0, bytearray()
        for mark in backwards(self.marks):
            choices, costs = choose(mark, later)
            block.append(choices)
            if len(block) == 1 << 20:
                spilled.write(block)
                block.clear()
            least = min(costs)
            later, base = tuple(cost - least for cost in costs), base + least
        spilled.write(block)
        self.marks.close()
        self.cost, self.choices, self._spilled = base + later[START], backwards(spilled), spilled

    def step(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """The repaired turns, with their edits, that the next turn brings."""
        choices = next(self.choices)
        while (edit := choices >> 2 * self.state & 3) == INSERT:
            yield self._insert()
        self.edits += EDITS[edit].encode()
        if edit == DELETE:
            return
        self.state = LETTERS[role[:1]] if edit == KEEP else NEXT[self.state]
        yield turn, role if edit == KEEP else ROLES[self.state], text, EDITS[edit]

    def end(self) -> Iterator[tuple]:
        while self.state in (SYSTEM, USER):
            yield self._insert()
        self._spilled.close()

    def _insert(self) -> tuple:
        self.edits += b"I"
        self.state = NEXT[self.state]
        return None, ROLES[self.state], "", "I"

    @property
    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0


def _marked(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, digest of the text, and the turn's fault."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    rows = turns.select("conv_id", "turn", "role", _digest().alias("digest"), last.alias("_last"))
    # A conversation's turns spread over many tasks here, however many it has.
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(F.col("_last") == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
    return rows.select("conv_id", "turn", "role", "digest", fault.when(F.col("_last").isin(".", "!", "?"), SOUND).otherwise(TRUNCATED).alias("fault"))


def _digest():
    return F.unhex(F.sha2("text", 256))


def _streamed(conversations: DataFrame) -> DataFrame:
    """Marks, then texts, of each conversation in the order of its turns."""
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    )
    marks = _marked(turns).select("conv_id", "turn", "role", F.lit(None).cast("string").alias("text"), "fault", "digest")
    texts = turns.select("conv_id", "turn", "role", "text", F.lit(None).cast("int").alias("fault"), _digest().alias("digest"))
    order = ["conv_id", F.col("text").isNotNull(), F.col("turn").asc_nulls_first(), "role", "digest", "fault"]
    return marks.union(texts).repartition("conv_id").sortWithinPartitions(*order).drop("digest")


def _conversations(batches, in_memory: int) -> Iterator[tuple[Conversation, Iterator[tuple]]]:
    """Each conversation of sorted rows with its repaired turns, which have to be
    used up before the next conversation."""
    rows = (row for batch in batches for at in range(0, batch.num_rows, 1000)
            for row in zip(*(column.to_pylist() for column in batch.slice(at, 1000).columns), strict=True))
    row = next(rows, None)

    def repaired(conversation: Conversation) -> Iterator[tuple]:
        nonlocal row
        while row is not None and row[0] == conversation.conv_id and row[3] is not None:
            yield from conversation.step(*row[1:4])
            row = next(rows, None)
        yield from conversation.end()

    while row is not None:
        conversation = Conversation(row[0], in_memory)
        while row[3] is None:  # as many marks as texts, so texts follow
            conversation.mark(row[1], row[2], row[4])
            row = next(rows)
        conversation.plan()
        yield conversation, repaired(conversation)


def _batches(rows: Iterator[tuple], schema: pa.Schema, characters: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows, each about as many characters long."""
    part, size = [], 0
    for row in chain(rows, [None]):
        if row is not None:
            part.append(row)
            size += 50 + sum(len(value) for value in row if isinstance(value, str))
        if part and (row is None or size >= characters):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part, strict=True), schema.types, strict=True)], schema=schema)
            part, size = [], 0


def repaired_turns(conversations: DataFrame, in_memory: int = TURNS_IN_MEMORY) -> DataFrame:
    """The turns of the repaired conversations (conv_id, turn, role, text).

    Returns conv_id, position (from 0), turn (null if inserted), role, text and
    edit: K for kept, R for another role, I for inserted. Turns are taken in their
    order, those without a number first, and those of one number by role. Null
    roles and texts count as one space. Conversations of which nothing is left
    have no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def run(batches):
        found = _conversations(batches, in_memory)
        yield from _batches(((own.conv_id, at, *turn) for own, turns in found for at, turn in enumerate(turns)), schema)

    return _streamed(conversations).mapInArrow(run, "conv_id long, position long, turn long, role string, text string, edit string")


def repair_report(conversations: DataFrame, in_memory: int = TURNS_IN_MEMORY) -> DataFrame:
    """One row per conversation: what was wrong with it and how it was repaired.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    the turns with that fault, each turn by its first one; ``illegal`` neighbours
    whose roles can't follow each other; ``cost`` is that of all edits and of the
    truncated turns that stay; ``audit`` has the letter of every edit in order, D
    for deleted turns, of equally cheap ones the least in ASCII order; and
    ``repaired_sha256`` is the digest of the repaired conversation, a line of
    ``role:text`` for each turn.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in names), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def rows(batches):
        for own, turns in _conversations(batches, in_memory):
            digest = hashlib.sha256()
            for at, (_, role, text, _) in enumerate(turns):
                digest.update(f"{'\n' if at else ''}{role}:{text}".encode())
            faults = (own.faults[fault] for fault in (BLANK, DUPLICATE, TRUNCATED))
            yield own.conv_id, own.gaps, *faults, own.illegal, own.cost, own.edits.decode(), digest.hexdigest()

    def run(batches):
        yield from _batches(rows(batches), schema)

    return _streamed(conversations).mapInArrow(run, f"conv_id long, {', '.join(f'{name} long' for name in names)}, audit string, repaired_sha256 string")
