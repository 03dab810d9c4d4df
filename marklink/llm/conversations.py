"""Repair the structure of conversations with the cheapest edits.

A sound conversation has at most one system turn, at its start, and then pairs of a
user and an assistant turn. Turns are kept, given another role or deleted, and empty
ones are inserted. The search follows the best way into each state of that grammar,
turn by turn. The ways are leaves of one tree of back pointers with reference counts:
as soon as all of them share their first edits, these are final and leave memory, so
a conversation of any length streams through its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What it costs besides to leave a truncated turn in place.
TRUNCATED_COST = 5

BLANK = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
SOUND_PAIRS = {"su", "ua", "au"}

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEW_ROLES = {state: (role, to) for role in ("user", "assistant") for (state, initial), to in NEXT.items() if initial == role[0]}
#: A way into the first state is of no use if it costs more than one into the second, by more than the third.
HOPELESS = ((SYSTEM, START, 0), (SYSTEM, ASSISTANT, 0), (START, ASSISTANT, COST[DELETE]), (ASSISTANT, START, 0))

TOTALS = ("struct<gaps:bigint,blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,"
          "edits:string,sha256:string>")
REPAIRED = f"conv_id bigint, step bigint, edit string, turn bigint, role string, text string, totals {TOTALS}"


class Edit:
    """A node of the tree of back pointers: one edit, the one before it, and how many edits and ways build on it."""

    __slots__ = ("before", "refs", "edit", "turn", "role", "text")

    def __init__(self, before: Edit | None, edit: str = "", turn: int | None = None, role: str = "", text: str = ""):
        self.before, self.refs, self.edit, self.turn, self.role, self.text = before, 0, edit, turn, role, text
        if before:
            before.refs += 1


def _release(node: Edit | None) -> None:
    """Give up one reference to a node, and the nodes that only it kept."""
    while node:
        node.refs -= 1
        if node.refs:
            return
        node.before, node = None, node.before


class Repair:
    """The search for one conversation; ``add`` and ``finish`` yield edits that are final.

    A way is ``(cost, order, node)``. Ways of equal cost are compared by the initials of all their edits. ``order``
    stands for them: a rank among the ways of the previous turn, and the initials since. Where one way's initials
    begin with all of another's, both have the same rank, so comparing ``order`` compares the complete initials.
    """

    def __init__(self):
        self.root = Edit(None)
        self.root.refs = 2  # one for the way that starts there, one to hold it
        self.ways = {START: (0, (0, ""), self.root)}
        self._insert()
        self.pending = self.wait = 0

    def _offer(self, ways: dict, state: int, cost: int, order: tuple, before: Edit, *edit) -> bool:
        now = ways.get(state)
        if now and now[:2] <= (cost, order):
            return False
        node = Edit(before, *edit)
        node.refs = 1
        ways[state] = (cost, order, node)
        if now:
            _release(now[2])
        return True

    def _insert(self) -> None:
        """Let every way go on with inserted turns where that is the best way into a state, then drop hopeless ways."""
        ways, again = self.ways, True
        while again:
            again = False
            for state in list(ways):
                cost, (rank, since), node = ways[state]
                role, to = NEW_ROLES[state]
                again |= self._offer(ways, to, cost + COST[INSERT], (rank, since + "I"), node, INSERT, None, role)
        for state, other, more in HOPELESS:
            if state in ways and other in ways and ways[state][0] > ways[other][0] + more:
                _release(ways.pop(state)[2])
        ranks, head = -1, None
        for state, (cost, order, node) in sorted(ways.items(), key=lambda way: way[1][1]):
            if head is None or order[0] != head[0] or not order[1].startswith(head[1]):
                ranks, head = ranks + 1, order
            ways[state] = (cost, (ranks, order[1][len(head[1]):]), node)

    def add(self, turn: int | None, role: str, text: str, drop: bool, truncated: bool) -> Iterator[Edit]:
        """Take the next turn; ``drop`` demands that it is deleted."""
        ways: dict = {}
        for state, (cost, (rank, since), node) in self.ways.items():
            self._offer(ways, state, cost + COST[DELETE], (rank, since + "D"), node, DELETE, turn, role, text)
            if drop:
                continue
            cost += TRUNCATED_COST * truncated
            to = NEXT.get((state, role[:1]))
            if to is not None:
                self._offer(ways, to, cost + COST[KEEP], (rank, since + "K"), node, KEEP, turn, role, text)
            new, to = NEW_ROLES[state]
            self._offer(ways, to, cost + COST[REROLE], (rank, since + "R"), node, REROLE, turn, new, text)
        old, self.ways = self.ways, ways
        for _, _, node in old.values():
            _release(node)
        self._insert()
        self.pending += 1
        if self.pending > self.wait:
            yield from self._final()
            self.wait = 2 * self.pending  # looking back costs as much as what is pending

    def _final(self) -> Iterator[Edit]:
        """The edits that all ways share, which thereby leave the tree."""
        node = next(iter(self.ways.values()))[2]
        way = []
        while node is not self.root:
            way.append(node)
            node = node.before
        leaves = {id(node) for _, _, node in self.ways.values()}
        while way and self.root.refs == 2 and id(self.root) not in leaves:
            self.root = way.pop()
            self.root.before = None
            self.root.refs += 1
            yield self.root
        self.pending = len(way)

    def finish(self) -> tuple[int, list[Edit]]:
        """The cost of the cheapest sound conversation, and its edits that weren't final yet."""
        cost, _, node = min(self.ways[state] for state in (START, ASSISTANT) if state in self.ways)
        way = []
        while node is not self.root:
            way.append(node)
            node = node.before
        return cost, way[::-1]


class Conversation:
    """One conversation: its faults are counted as its turns arrive, in order, and its repair is written out."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.search, self.steps = conv_id, Repair(), 0
        self.count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.turn = None
        self.turns, self.initial, self.last = 0, None, None
        self.edits: list[str] = []
        self.hash, self.joint = sha256(), b""

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> Iterator[tuple]:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        if self.initial is not None:
            self.count["illegal"] += self.initial + role[:1] not in SOUND_PAIRS
        said = text.strip(BLANK)
        fault = "blank" if not said else "duplicate" if seen or self.last == (turn, role, text) else \
            "truncated" if said[-1] not in SENTENCE_ENDS else None
        if fault:
            self.count[fault] += 1
        self.initial, self.last = role[:1], (turn, role, text)
        for edit in self.search.add(turn, role, text, fault in ("blank", "duplicate"), fault == "truncated"):
            yield self._row(edit)

    def _row(self, edit: Edit, totals: dict | None = None) -> tuple:
        self.edits.append(edit.edit[0])
        if edit.edit != DELETE:
            self.hash.update(self.joint + f"{edit.role}:{edit.text}".encode())
            self.joint = b"\n"
        self.steps += 1
        return self.conv_id, self.steps, edit.edit, edit.turn, edit.role, edit.text, totals

    def finish(self) -> Iterator[tuple]:
        cost, rest = self.search.finish()
        rows = [self._row(edit) for edit in rest]
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        totals = self.count | {"gaps": gaps, "cost": cost, "edits": "".join(self.edits), "sha256": self.hash.hexdigest()}
        yield from rows
        yield self.conv_id, self.steps + 1, None, None, None, None, totals


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = pa.struct([(k, pa.int64()) for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                      + [("edits", pa.string()), ("sha256", pa.string())])
    kinds = {"conv_id": pa.int64(), "step": pa.int64(), "edit": pa.string(), "turn": pa.int64(), "role": pa.string(),
             "text": pa.string(), "totals": total}

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    now, ready = None, []
    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now.conv_id != conv_id:
                ready += now.finish() if now else ()
                now = Conversation(conv_id)
            ready += now.add(*turn)
            if len(ready) >= 1000:
                yield table(ready)
                ready = []
    yield table([*ready, *(now.finish() if now else ())])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make each conversation sound at the least cost, and one last row with its totals.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored. A conversation's turns are sorted by
    ``turn`` (null first), then role and text; a null role or text counts as one blank. Turns without a
    visible character and repeats of an earlier turn's role and text must go; those that don't end a sentence cost more to leave.
    Among equally cheap repairs the one with the smallest initials of edits is taken. Roles are told by their
    first character.

    Returns ``conv_id, step`` (from 1), ``edit`` (Keep, Rerole, Delete or Insert), ``turn`` (null if inserted), ``role``
    (the new one), ``text`` and ``totals``. Only a conversation's last row has ``totals``, and nothing else: missing turn
    numbers, turns by their first fault, neighbours in the wrong order, the cost, the initials of all edits and the
    SHA-256 of the repaired turns (``role:text`` in lines). Turns with a null ``conv_id`` are one conversation.
    """
    known = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text")) \
        .withColumn("key", F.md5(F.concat_ws("\0", "role", "text")))
    repeated = known.groupBy(F.col("conv_id").alias("_conv"), F.col("key").alias("_key")).agg(
        F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    seen = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    marked = known.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("key") == F.col("_key")), "left") \
        .select("conv_id", "turn", "role", "text", seen.alias("seen"))
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair, REPAIRED)
