"""Repair of conversations whose turns are out of order, cut off or repeated.

A conversation is sound when its roles read: perhaps a system turn, then user and
assistant by turns, the assistant last; or when it is empty.  The cheapest edits
that make it sound are found by dynamic programming over its turns.  For each
role that may have come last, the best edits so far are kept as the last node of
a linked list, so lists share their beginnings.  Of equally cheap lists the first
in alphabetical order wins: nodes know their ancestors 1, 2, 4, ... steps up and
a hash of all letters so far, so where two lists part is found by search.

What all lists share is settled and given out.  So a task holds the last few turns
of one conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# What a truncated turn costs unless it is deleted.
TRUNCATED_COST = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# What the sound turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn whose role starts with this letter.
KEPT = {"u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "s": {NOTHING: SYSTEM}}
TURNED = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLE = {USER: "user", ASSISTANT: "assistant"}

PRIME = (1 << 61) - 1
# From how many turns held back on the shared ones are given out.
SETTLE = 64


class Edits:
    """One edit, and through ``up`` all those before it."""

    __slots__ = ("letter", "depth", "code", "up")

    def __init__(self, parent: Edits | None = None, letter: str = ""):
        self.letter = letter
        self.up: list[Edits] = []
        self.depth, self.code = 0, 1
        if parent is not None:
            self.depth = parent.depth + 1
            self.code = (parent.code * 1_000_003 + ord(letter)) % PRIME
            step, up = parent, self.up
            while step is not None:  # ancestors 1, 2, 4, ... steps up
                up.append(step)
                step = step.up[len(up) - 1] if len(step.up) >= len(up) else None

    def ancestor(self, depth: int) -> Edits:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def letters(self) -> str:
        """All letters up to this edit."""
        out, node = [], self
        while node.depth:
            out.append(node.letter)
            node = node.up[0]
        return "".join(reversed(out))


def same(a: Edits, b: Edits) -> bool:
    """Whether two lists of equal length have equal letters; equal hashes are verified."""
    if a is b or a.code != b.code:
        return a is b
    while a is not b and a.letter == b.letter:
        a, b = a.up[0], b.up[0]
    return a is b


def parting(a: Edits, b: Edits) -> tuple[Edits, Edits]:
    """The first edits in which two lists of equal length differ; the lists' ends if they don't."""
    if same(a, b):
        return a, b
    for k in reversed(range(len(a.up))):
        if k < len(a.up) and not same(a.up[k], b.up[k]):
            a, b = a.up[k], b.up[k]
    return a, b


def before(a: Edits, b: Edits) -> bool:
    """Whether the letters of ``a`` come first in alphabetical order."""
    depth = min(a.depth, b.depth)
    x, y = parting(a.ancestor(depth), b.ancestor(depth))
    return a.depth < b.depth if x.letter == y.letter else x.letter < y.letter


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self):
        self.best = self._with_inserts({NOTHING: (0, Edits())})

    @staticmethod
    def _offer(best: dict, state: int, cost: int, parent: Edits, letter: str) -> bool:
        held = best.get(state)
        if held is not None and held[0] < cost:
            return False
        node = Edits(parent, letter)
        if held is not None and held[0] == cost and not before(node, held[1]):
            return False
        best[state] = (cost, node)
        return True

    def _with_inserts(self, best: dict) -> dict:
        open_states = list(best)
        while open_states:
            state = open_states.pop(0)
            cost, node = best[state]
            if self._offer(best, TURNED[state], cost + COST[INSERT], node, INSERT):
                open_states.append(TURNED[state])
        # From an assistant's turn on, whatever may follow another state costs at most a deletion more.
        most = best[ASSISTANT][0] + COST[DELETE]
        return {s: b for s, b in best.items() if b[0] <= most}

    def add(self, initial: str, fault: str | None) -> None:
        """Take up the next turn."""
        after: dict = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, node) in self.best.items():
            self._offer(after, state, cost + COST[DELETE], node, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            self._offer(after, TURNED[state], cost + COST[REROLE] + extra, node, REROLE)
            if state in KEPT.get(initial, ()):
                self._offer(after, KEPT[initial][state], cost + extra, node, KEEP)
        self.best = self._with_inserts(after)

    def settle(self) -> str:
        """Give out the letters that all lists begin with; they are forgotten here."""
        nodes = [n for _, n in self.best.values()]
        depth = min(n.depth for n in nodes)
        shared = nodes[0].ancestor(depth)
        for n in nodes[1:]:
            a, b = parting(shared, n.ancestor(shared.depth))
            if a.letter != b.letter:
                shared = a.up[0]
        out = shared.letters()
        copies = {shared: Edits()}

        def moved(node: Edits) -> Edits:
            path = []
            while node not in copies and node.depth > shared.depth:
                path.append(node)
                node = node.up[0]
            copy = copies.get(node, copies[shared])
            for old in reversed(path):
                copy = copies[old] = Edits(copy, old.letter)
            return copy

        self.best = {s: (cost, moved(n)) for s, (cost, n) in self.best.items()}
        return out

    def finish(self) -> tuple[int, str]:
        """The cost of all edits, and the letters not given out yet."""
        ends = [self.best[s] for s in (NOTHING, ASSISTANT) if s in self.best]
        best = ends[0]
        for end in ends[1:]:
            if end[0] < best[0] or (end[0] == best[0] and before(end[1], best[1])):
                best = end
        return best[0], best[1].letters()


class Conversation:
    """Edits of one conversation's turns as they stream by."""

    def __init__(self, key: int):
        self.key = key
        self.repair = Repair()
        self.waiting: list[tuple] = []
        self.state = NOTHING
        self.steps = 0

    def add(self, turn: tuple) -> Iterator[tuple]:
        """Take up ``(turn, role, text, fault)``; gives the edits settled by now."""
        self.waiting.append(turn)
        self.repair.add((turn[1] or " ")[:1], turn[3])
        if len(self.waiting) % SETTLE == 0:
            yield from self._edited(self.repair.settle())

    def finish(self) -> Iterator[tuple]:
        yield from self._edited(self.repair.finish()[1])

    def _edited(self, letters: str) -> Iterator[tuple]:
        taken = 0
        for letter in letters:
            turn, role, text, fault = (None, None, "", None) if letter == INSERT else self.waiting[taken]
            taken += letter != INSERT
            new_role = None
            if letter == KEEP:
                self.state, new_role = KEPT[role[:1]][self.state], role
            elif letter != DELETE:
                self.state = TURNED[self.state]
                new_role = ROLE[self.state]
            yield self.key, self.steps, letter, turn, role, new_role, text, fault
            self.steps += 1
        del self.waiting[:taken]


EDIT = "conv_id long, step long, edit string, turn long, role string, new_role string, text string, fault string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
ARROW = {"long": pa.int64(), "string": pa.string()}


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _edited(batches) -> Iterator[list[tuple]]:
    """The edits of all conversations, as they are settled."""
    now = None
    for b in batches:
        rows: list[tuple] = []
        for key, *turn in zip(*(c.to_pylist() for c in b.columns)):
            if now is None or key != now.key:
                rows.extend(now.finish() if now else ())
                now = Conversation(key)
            rows.extend(now.add(tuple(turn)))
        yield rows
    if now:
        yield list(now.finish())


class Report:
    """Counts and digests of one conversation's edits."""

    def __init__(self, key: int):
        self.key = key
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.letters: list[str] = []
        self.joint = ""
        self.text = hashlib.sha256()

    def add(self, edit: tuple) -> None:
        _, _, letter, turn, role, new_role, text, fault = edit
        if letter != INSERT:
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.turns += 1
            self.illegal += self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
            self.role = role
        self.cost += COST[letter] + (TRUNCATED_COST if fault == TRUNCATED and letter != DELETE else 0)
        if letter != DELETE:
            self.text.update(f"{self.joint}{new_role}:{text}".encode())
            self.joint = "\n"
        self.letters.append(letter)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.text.hexdigest())


def _repaired(batches) -> Iterator[pa.RecordBatch]:
    for rows in _edited(batches):
        yield _table(rows, EDIT)


def _reported(batches) -> Iterator[pa.RecordBatch]:
    now = None
    for rows in _edited(batches):
        done = []
        for edit in rows:
            if now is None or edit[0] != now.key:
                done += [now.row()] if now else []
                now = Report(edit[0])
            now.add(edit)
        yield _table(done, REPORT)
    if now:
        yield _table([now.row()], REPORT)


def turn_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``fault``, the first that a turn has:

    * ``blank``: no character but white space;
    * ``duplicate``: an earlier turn of the conversation has the same role and text;
    * ``truncated``: the last such character ends no sentence (``.``, ``!`` or ``?``).

    Null roles and texts count as one blank.
    """
    blank = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), blank("role"), blank("text"))
    content = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(F.asc_nulls_first("turn"))
    again = F.row_number().over(content) > 1
    solid = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    fault = F.when(solid == "", BLANK).when(again, DUPLICATE).when(~F.substring(solid, -1, 1).isin(".", "!", "?"), TRUNCATED)
    return rows.withColumn("fault", fault)


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations in one task each, turn by turn; turns with equal numbers by role and text."""
    rows = turn_faults(turns).repartition("conv_id")
    again = F.coalesce(F.col("fault") == DUPLICATE, F.lit(False))
    return rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", again)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """All edits of all conversations: ``conv_id``, ``step`` (from 0), ``edit`` (K keep, R new
    role, D delete, I insert), the turn's ``turn``, ``role``, ``text`` and ``fault``, and
    ``new_role``, its role from now on; null for deleted turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows without a
    ``conv_id`` are left out.  Blank and duplicate turns are always deleted.
    """
    return _in_order(turns).mapInArrow(_repaired, EDIT)


def conversation_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``gaps`` (turn numbers missing between the first and the
    last), how many turns are ``blank``, ``duplicate`` and ``truncated``, ``illegal`` pairs of
    neighbouring roles, the ``cost`` of the repair, its letters (``audit``) and the digest of
    the repaired ``role:text`` lines.

    Each ``conv_id`` of ``conversations`` gets a row, also one without turns.
    """
    reports = _in_order(turns).mapInArrow(_reported, REPORT)
    if conversations is None:
        return reports
    known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("_id")).distinct()
    rows = known.join(reports, F.col("_id") == F.col("conv_id"), "left")
    empty = {"string": F.lit("")} | {"bigint": F.lit(0).cast("long")}
    columns = [F.coalesce(c, F.sha2(F.lit(""), 256) if c == "repaired_sha256" else empty[t]).alias(c) for c, t in reports.dtypes if c != "conv_id"]
    return rows.select(F.col("_id").alias("conv_id"), *columns)
