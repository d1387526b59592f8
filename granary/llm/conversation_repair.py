"""Repairs the turns of conversations with as few and as cheap edits as possible.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. A turn is kept (K), given the role that is due (R)
or deleted (D), and an empty turn may be inserted anywhere (I). Turns without
text and repeated ones must go; keeping one that breaks off costs extra.

The least costs of all that follows a turn form a vector, one cost for each role
that may come before it. Less their minimum, few different vectors exist, so the
step over every block of ``BLOCK`` turns is worked out once, for all vectors.
Conversations are then passed from the last block to the first by lookup. For the
edits themselves, each block is opened again, from its end backward.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# What was added last. The role that is due next follows from it.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
NAMES = ("", "system", "user", "assistant")
# A turn that must go is symbol 0; others count by role, then by whether they break off.
SYMBOLS = 9
BLOCK = 4
BLANKS = " \t\n\x0b\x0c\r"
ROWS_OUT = 1_000
CHARS_OUT = 4_000_000


def edits_before(after: tuple[int, ...], symbol: int) -> tuple[list[int], list[tuple[str, int]]]:
    """Costs from a turn on for each state before it, and the edits that reach them.

    ``after`` holds the costs from the next turn on. Of equally cheap edits the
    one with the smallest letter is taken.
    """
    role, extra = (symbol - 1) // 2, TRUNCATED * ((symbol - 1) % 2)
    options = []
    for state in range(4):
        found = [(DELETE + after[state], "D", state)]
        if symbol:
            found.append((REROLE + extra + after[DUE[state]], "R", DUE[state]))
            if role == DUE[state] or (role, state) == (SYSTEM, START):
                found.append((extra + after[role], "K", role))
        options.append(min(found))
    costs = [cost for cost, _, _ in options]
    for _ in range(4):
        costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
    moves = []
    for state in range(4):
        letters = ""
        while options[state][0] > costs[state] or (options[state][1] > "I" and INSERT + costs[DUE[state]] == costs[state]):
            letters, state = letters + "I", DUE[state]
        moves.append((letters + options[state][1], options[state][2]))
    return costs, moves


class BlockTables:
    """Steps between cost vectors, for single turns and for blocks of them."""

    def __init__(self) -> None:
        self.vectors = [(0, 2 * INSERT, INSERT, 0)]  # at the end of a conversation
        known = {self.vectors[0]: 0}
        steps: list[list[int]] = []
        added: list[list[int]] = []
        self._moves = []
        for vector in self.vectors:  # grows while new vectors turn up
            rows = [edits_before(vector, symbol) for symbol in range(SYMBOLS)]
            steps.append([])
            added.append([min(costs) for costs, _ in rows])
            self._moves.append([moves for _, moves in rows])
            for costs, _ in rows:
                less = tuple(cost - min(costs) for cost in costs)
                if less not in known:
                    known[less] = len(self.vectors)
                    self.vectors.append(less)
                steps[-1].append(known[less])
        self._step, self._added = steps, added
        one, cost = np.array(steps), np.array(added)
        to, total = one, cost
        for _ in range(BLOCK - 1):  # one more turn before the block
            total = (total[:, None, :] + cost[to].transpose(0, 2, 1)).reshape(len(one), -1)
            to = one[to].transpose(0, 2, 1).reshape(len(one), -1)
        self._block_step, self._block_added = to.tolist(), total.tolist()
        self._opened = functools.lru_cache(maxsize=50_000)(self._open)

    def _open(self, turns: bytes, end: int, state: int) -> tuple[str, int]:
        """Edits of a few turns and the state after them, given the vector at their end."""
        ends = [end]
        for symbol in reversed(turns[1:]):
            ends.append(self._step[ends[-1]][symbol])
        letters = ""
        for symbol in turns:
            edit, state = self._moves[ends.pop()][symbol][state]
            letters += edit
        return letters, state

    def repair(self, turns: bytes) -> tuple[int, str]:
        """Least cost and the edits for a conversation, given as one symbol for each turn."""
        whole = len(turns) // BLOCK * BLOCK
        codes = np.frombuffer(turns, np.uint8, whole).reshape(-1, BLOCK) @ (SYMBOLS ** np.arange(BLOCK)[::-1])
        vector, cost = 0, 0
        for symbol in reversed(turns[whole:]):
            cost += self._added[vector][symbol]
            vector = self._step[vector][symbol]
        ends = []
        for code in reversed(codes.tolist()):
            ends.append(vector)
            cost += self._block_added[vector][code]
            vector = self._block_step[vector][code]
        cost += self.vectors[vector][START]
        edits, state = [], START
        for at in range(0, whole, BLOCK):
            letters, state = self._opened(turns[at : at + BLOCK], ends.pop(), state)
            edits.append(letters)
        if turns[whole:]:
            letters, state = self._open(turns[whole:], 0, state)
            edits.append(letters)
        while state in (SYSTEM, USER):
            edits.append("I")
            state = DUE[state]
        return cost, "".join(edits)


@functools.cache
def block_tables() -> BlockTables:
    return BlockTables()


def audit_turns(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text. Rows count in the order of turn
    (nulls first), then role and a digest of the text; a null role or text counts
    as a blank. The first fault of a row counts: blank, duplicate (role and text
    came before) or truncated (the last character that isn't white space is none
    of ``.!?``). ``gaps`` are turn numbers missing between the first and the last,
    ``illegal`` neighbours whose roles may not follow each other, and ``audit``
    holds the edits' letters. Rows without a conv_id are one conversation.

    Only digests of the texts are shuffled. A conversation's rows pass through
    one task, which keeps one byte for each.
    """
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), F.lit(1))
    initial = F.left(F.coalesce("role", F.lit(" ")), F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), text_digest(), end.alias("end"), role.alias("kind")).repartition("conv_id")
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")))
    fault = F.when(F.col("end") == "", 1).when(F.col("nth") > 1, 2).when(~F.col("end").isin(".", "!", "?"), 3).otherwise(0)
    rows = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "digest", "nth").select("conv_id", "turn", "kind", "fault")

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = block_tables()
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        done: list[tuple] = []
        first = last = None
        kinds, faults, distinct = bytearray(), bytearray(), 0

        def closed() -> tuple:
            kind, fault = np.frombuffer(bytes(kinds), np.uint8), np.frombuffer(bytes(faults), np.uint8)
            legal = ((kind[1:] == USER) & (kind[:-1] != USER) & (kind[:-1] != START)) | ((kind[1:] == ASSISTANT) & (kind[:-1] == USER))
            symbols = np.where((fault == 1) | (fault == 2), 0, 1 + 2 * kind + (fault == 3)).astype(np.uint8)
            gaps = last - first + 1 - distinct if distinct else 0
            return conv_id, gaps, *(int((fault == f).sum()) for f in (1, 2, 3)), int((~legal).sum()), *tables.repair(symbols.tobytes())

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds_out = [id_type, *[pa.int64()] * 6, pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds_out)], names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for row_id, turn, kind, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if kinds and row_id != conv_id:
                    done.append(closed())
                    first = last = None
                    kinds, faults, distinct = bytearray(), bytearray(), 0
                conv_id = row_id
                kinds.append(kind)
                faults.append(fault)
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            if len(done) >= ROWS_OUT:
                yield batch_of(done)
                done = []
        if kinds:
            done.append(closed())
            yield batch_of(done)

    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(audited, f"conv_id {conv_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def text_digest() -> F.Column:
    return F.md5(F.coalesce("text", F.lit(" "))).alias("digest")


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role and text.

    ``audits`` comes from ``audit_turns`` over the same rows. Each conversation's
    rows stand in order within one partition. They are streamed, never held.
    """
    edits = audits.select("conv_id", F.lit(0).alias("row"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("digest"))
    rows = turns.select("conv_id", F.lit(1).alias("row"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"), text_digest())
    rows = edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "row", "turn", "role", "digest").select("conv_id", "row", "role", "text")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place, conv_id = "", 0, START, 0, None
        out: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal state, place
            out.append((conv_id, place, role, text))
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            place += 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                add(NAMES[DUE[state]], "")
                at += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [id_type, pa.int64(), pa.string(), pa.string()])], ["conv_id", "place", "role", "text"])

        size = 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for row_id, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not is_turn:  # the edits come before the conversation's turns
                    insert()  # at the end of the conversation before
                    audit, at, state, place, conv_id = text, 0, START, 0, row_id
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit != "D":
                    add(role if edit == "K" else NAMES[DUE[state]], text)
                    size += len(text)
                if len(out) >= ROWS_OUT or size > CHARS_OUT:
                    yield batch_of(out)
                    out, size = [], 0
        insert()
        if out:
            yield batch_of(out)

    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(repaired, f"conv_id {conv_type}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation of ``repair_turns``, its turns written as lines ``role:text``.

    Reads the rows as that function left them, so nothing is shuffled or held.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, digest = None, None
        for batch in batches:
            done = []
            for row_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        done.append((conv_id, digest.hexdigest()))
                    conv_id, digest = row_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            kind = batch.schema.field(0).type
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return repaired.mapInArrow(digested, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
