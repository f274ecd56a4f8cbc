"""Repair of damaged conversations with the fewest and cheapest edits.

A repaired conversation is empty or one optional system turn followed by user and assistant turns in alternation.
The cheapest edits are a shortest path through four states, found from the end backwards. Long conversations are
cut into chunks that start from a guess of the costs behind them. Fix-up passes rerun a chunk from its successor's
real costs, until the vectors of old and new run differ by a constant only: from there on all decisions agree.
The edits are then read off forwards, the first in alphabet among equally cheap ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.session import Scratch

# Costs of the edits, and of leaving a turn that breaks off.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
SPACES = " \t\n\x0b\x0c\r"
# Initials of the roles; any other role can only be changed or deleted.
INITIALS = "sua"
ROLES = {"u": "user", "a": "assistant"}
LEGAL = ("su", "ua", "au")
# What may follow: nothing yet (0), a system turn (1), a user turn (2), an assistant turn (3).
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The costs of ending in each state: a missing answer or a missing exchange has to be inserted.
END = (0, 2 * INSERT, INSERT, 0)
FAULTS = (None, "truncated", "blank", "duplicate")
# Turns of one chunk, as a power of two.
CHUNK_BITS = 16

Costs = tuple[int, ...]


def _choices(state: int, kind: int) -> Iterator[tuple[str, int, int, str]]:
    """Edits of a turn in a state: letter, cost, next state and initial of the new role ("" if deleted)."""
    fault, initial = divmod(kind, len(INITIALS) + 1)
    yield "D", DELETE, state, ""
    if FAULTS[fault] in (None, "truncated"):
        extra = TRUNCATED * fault
        for role, after in FOLLOWS[state].items():
            if role == INITIALS[initial:initial + 1]:
                yield "K", extra, after, role
            elif role in ROLES:
                yield "R", REROLE + extra, after, role


def _insertion(state: int) -> tuple[int, str]:
    role = next(role for role in FOLLOWS[state] if role in ROLES)
    return FOLLOWS[state][role], role


@lru_cache(maxsize=None)
def _before(costs: Costs, kind: int) -> tuple[Costs, int]:
    """The costs before a turn from those after it, less their minimum, and that minimum."""
    best = [min(cost + costs[after] for _, cost, after, _ in _choices(state, kind)) for state in range(4)]
    for _ in range(3):
        best = [min(best[state], INSERT + best[_insertion(state)[0]]) for state in range(4)]
    return tuple(x - min(best) for x in best), min(best)


@lru_cache(maxsize=None)
def _step(costs: Costs, kind: int, state: int) -> tuple[tuple[tuple[str, str], ...], int]:
    """The edits up to and including one turn, from the costs after it, and the state that they lead to."""
    here, less = _before(costs, kind)
    edits: list[tuple[str, str]] = []
    while True:
        left = here[state] + less
        found = {letter: (after, role) for letter, cost, after, role in _choices(state, kind) if cost + costs[after] == left}
        after, role = _insertion(state)
        if INSERT + here[after] == here[state]:
            found["I"] = after, role
        letter = min(found)
        state, role = found[letter]
        edits.append((letter, role))
        if letter != "I":
            return tuple(edits), state


def _costs(kinds: bytes, tail: Costs) -> list[Costs]:
    """The costs before each turn of a chunk and, last, behind it."""
    out = [tail]
    for kind in reversed(kinds):
        out.append(_before(out[-1], kind)[0])
    return out[::-1]


def _head(kinds: bytes, tail: Costs, old_tail: Costs | None, old_head: Costs | None) -> Costs:
    """The costs before a chunk; its earlier run ends the new one as soon as both agree."""
    for kind in reversed(kinds):
        if tail == old_tail:
            return old_head
        tail = _before(tail, kind)[0]
        old_tail = old_tail and _before(old_tail, kind)[0]
    return tail


def _run_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads = [list(_head(kinds, tuple(new), old and tuple(old), head and tuple(head))) for kinds, new, old, head in zip(
            *(batch.column(name).to_pylist() for name in ("kinds", "next", "tail", "head")), strict=True)]
        columns = [batch.column(name) for name in ("id", "first", "kinds", "next")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(heads, pa.list_(pa.int32()))], ["id", "first", "kinds", "tail", "head"])


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each state before a chunk the state behind it."""
    for batch in batches:
        exits = []
        for kinds, tail in zip(batch.column("kinds").to_pylist(), batch.column("tail").to_pylist(), strict=True):
            states, costs = [0, 1, 2, 3], _costs(kinds, tuple(tail))
            for kind, after in zip(kinds, costs[1:], strict=True):
                states = [_step(after, kind, state)[1] for state in states]
            exits.append(states)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("first"), pa.array(exits, pa.list_(pa.int32()))], ["id", "first", "exits"])


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each chunk in order; ``step`` tells those apart that belong to one turn."""
    for batch in batches:
        owner, rows, steps, faults, edits, roles = [], [], [], [], [], []

        def add(row: int, step: int, fault: str | None, edit: str, role: str) -> None:
            for column, value in zip((owner, rows, steps, faults, edits, roles), (i, row, step, fault, edit, ROLES.get(role, role)), strict=True):
                column.append(value)

        columns = (batch.column(name).to_pylist() for name in ("kinds", "tail", "entry", "first", "final"))
        for i, (kinds, tail, state, first, final) in enumerate(zip(*columns, strict=True)):
            for row, (kind, after) in enumerate(zip(kinds, _costs(kinds, tuple(tail))[1:], strict=True), first):
                made, state = _step(after, kind, state)
                for step, (letter, role) in enumerate(made, 1 - len(made)):
                    add(row, step, None if letter == "I" else FAULTS[kind // (len(INITIALS) + 1)], letter, role)
            for step in range(1, 1 + END[state] // INSERT if final else 1):
                state, role = _insertion(state)
                add(first + len(kinds) - 1, step, None, "I", role)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(owner, pa.int32())), pa.array(rows, pa.int64()), pa.array(steps, pa.int32()),
             *(pa.array(x, pa.string()) for x in (faults, edits, roles))], ["id", "row", "step", "fault", "edit", "new_role"])


def _kind(first: Column) -> Column:
    """A turn's fault and its role's initial as one number; ``first`` is null for a repeated turn."""
    bare = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    names = F.when(bare == "", "blank").when(first.isNull(), "duplicate").when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated")
    fault = F.coalesce(F.array_position(F.array(*map(F.lit, FAULTS[1:])), names), F.lit(0))
    initial = F.array_position(F.array(*map(F.lit, INITIALS)), F.substring("role", 1, 1))
    return fault * (len(INITIALS) + 1) + F.when(initial > 0, initial - 1).otherwise(len(INITIALS))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """The edits that repair each conversation: ``id, row, step, turn, role, text, fault, edit, new_role``.

    Sorted by ``row, step`` the edits of a conversation are in order. ``edit`` is K (keep, cost 0), R (new role,
    1), D (delete, 2) or I (insert an empty turn, 5). A blank turn, or one that repeats role and text of an earlier
    one, is deleted; a turn that breaks off without a closing mark costs 5 more unless it is deleted. ``new_role``
    is null for deleted turns; inserted ones have neither ``turn`` nor ``text``.

    Turns are taken by number, null first; equal numbers by role, then text. A null text is blank, a null or unknown
    role can't be kept, a null id is a conversation of its own. An empty table gives no rows, and other columns are
    not read.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    rows = turns.select(turns[id_col].alias("id"), turns[turn].alias("turn"), turns[role].alias("role"), turns[text].alias("text"))
    # Ranges reach into a conversation, so that a huge one lies in many files. Only their order needs the whole text.
    ordered = scratch.write(rows.repartitionByRange("id", "turn", "role", F.substring("text", 1, 50)).sortWithinPartitions(
        "id", "turn", "role", "text").withColumn("row", F.monotonically_increasing_id()))
    firsts = ordered.groupBy("id", "role", F.md5("text")).agg(F.min("row").alias("row")).select("row", F.lit(True).alias("is_first"))
    kinds = ordered.join(firsts, "row", "left").select("id", "row", _kind(F.col("is_first")).alias("kind"))
    listed = F.transform(F.array_sort(F.collect_list(F.struct("row", "kind"))), lambda x: F.lpad(F.hex(x["kind"]), 2, "0"))
    # A chunk is known by its first row.
    chunks = kinds.groupBy("id", F.shiftright("row", chunk_bits)).agg(
        F.min("row").alias("first"), F.unhex(F.array_join(listed, "")).alias("kinds")).select("id", "first", "kinds")

    key = f"id {rows.schema['id'].dataType.simpleString()}, first long"
    schema = f"{key}, kinds binary, tail array<int>, head array<int>"
    of_id = Window.partitionBy("id").orderBy("first")
    end, unknown = F.array(*map(F.lit, END)), F.lit(None).cast("array<int>")
    run = scratch.write(chunks.select("*", end.alias("next"), unknown.alias("tail"), unknown.alias("head")).mapInArrow(_run_chunks, schema))
    while True:
        behind = run.withColumn("next", F.coalesce(F.lead("head").over(of_id), end))
        if behind.where(F.col("next") != F.col("tail")).isEmpty():
            break
        run = scratch.write(behind.mapInArrow(_run_chunks, schema))

    # One small row per chunk: walking through their exits gives the state before each.
    exits = F.array_sort(F.collect_list(F.struct("first", "exits")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:bigint,entry:int>>").alias("entries"))
    walked = F.aggregate("chunks", begin, lambda state, chunk: F.struct(
        F.get(chunk["exits"], state["at"]).alias("at"),
        F.array_append(state["entries"], F.struct(chunk["first"].alias("first"), state["at"].alias("entry"))).alias("entries")))
    entries = run.mapInArrow(_exits, f"{key}, exits array<int>").groupBy("id").agg(exits.alias("chunks")).select(F.inline(walked["entries"]))
    final = F.lead("first").over(of_id).isNull().alias("final")
    edits = run.select("*", final).join(entries, "first").mapInArrow(
        _trace, f"{key.split(',')[0]}, row long, step int, fault string, edit string, new_role string")
    own = lambda name: F.when(F.col("edit") != "I", F.col(name)).alias(name)
    return scratch.finish(edits.join(ordered.drop("id"), "row").select(
        F.col("id").alias(id_col), "row", "step", own("turn"), own("role"), own("text"), "fault", "edit",
        F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") != "D", F.col("new_role")).alias("new_role")))


class _Summary:
    """What the edits of one conversation say, taken in order; only their letters are held."""

    def __init__(self, key: pa.Array):
        self.key, self.faults, self.illegal, self.cost, self.gaps = key, dict.fromkeys(FAULTS, 0), 0, 0, 0
        self.audit, self.digest, self.repaired = bytearray(), hashlib.sha256(), 0
        self.initial: str | None = None
        self.turn: int | None = None

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edit: str, new_role: str | None) -> None:
        self.faults[fault] += 1
        self.cost += COSTS[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        self.audit += edit.encode()
        if edit != "I":
            initial = (role or "")[:1]
            self.illegal += self.initial is not None and self.initial + initial not in LEGAL
            self.initial = initial
            if turn is not None:
                self.gaps += max(0, turn - self.turn - 1) if self.turn is not None else 0
                self.turn = turn
        if edit != "D":
            self.digest.update(f"{chr(10) if self.repaired else ''}{new_role}:{text or ''}".encode())
            self.repaired += 1

    def row(self) -> pa.RecordBatch:
        values = [self.gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal, self.cost,
                  self.audit.decode(), self.digest.hexdigest()]
        return pa.RecordBatch.from_arrays([self.key, *(pa.array([x]) for x in values)], [
            "id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        keys = batch.column("id")
        columns = (batch.column(x).to_pylist() for x in ("id", "turn", "role", "text", "fault", "edit", "new_role"))
        for i, (key, *edit) in enumerate(zip(*columns, strict=True)):
            if current is None or key != current.key[0].as_py():
                if current:
                    yield current.row()
                current = _Summary(keys.slice(i, 1))
            current.add(*edit)
    if current:
        yield current.row()


def repair_report(edits: DataFrame, conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What was wrong with each of ``conversations`` (any rows with their ids) and what its repair takes.

    ``gaps`` counts turn numbers missing between the first and the last, ``blank``, ``duplicate`` and ``truncated``
    the turns with that fault, ``illegal`` neighbours whose roles don't follow each other. ``audit`` has the
    letters of the edits in order, ``cost`` what they cost, ``repaired_sha256`` the digest of the repaired turns as
    ``role:text`` lines. A conversation without edits has zeros and the digest of an empty text.
    """
    ordered = edits.withColumnRenamed(id_col, "id").repartition("id").sortWithinPartitions("id", "row", "step")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = edits.schema[id_col].dataType.simpleString()
    found = ordered.mapInArrow(_summaries, f"id {kind}, {', '.join(f'{x} long' for x in counts)}, audit string, repaired_sha256 string")
    ids = conversations.select(id_col).distinct()
    return ids.join(found, ids[id_col].eqNullSafe(found["id"]), "left").select(
        id_col, *(F.coalesce(x, F.lit(0)).alias(x) for x in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
