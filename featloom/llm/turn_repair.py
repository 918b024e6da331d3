"""Cheapest repair of the turn structure of conversations.

A sound conversation is empty or holds pairs of user and assistant turns, after at
most one system turn.  Turns can be kept, given the other role or deleted, and
empty turns can be inserted; each edit has a cost.  The cheapest edits are found by
a depth-first branch and bound with an explicit stack: a lower bound of the turns
still to come and the best repair so far cut branches, and a table of the best way
to reach each node cuts every worse prefix.

Edits are planned on short descriptions of the turns and then applied to the texts
in a second pass.  Both passes take the turns of a conversation as a sorted stream,
in blocks, so of a conversation with millions of turns a task holds one letter a
turn for each of four states, and never the texts.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.session import configure

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
BLOCK_TURNS = 16
BATCH_ROWS = 500
SPACES = " \t\n\v\f\r"
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
AFTER_KEEP = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}


def _due(state: int) -> int:
    """The state after a turn of the role that is due in this state."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: tuple, ways: tuple = ((NOTHING, 0, 0, ""),), last: bool = True) -> dict:
    """{state: (cost, rank, edits)}: the best way into each state behind the turns.

    turns are (role initial, fault).  ways are (state, cost, rank, edits) before
    them; rank orders what lies further back.  Of equal costs the edits that come
    first in ASCII order win.  With last, only the best sound end is returned.
    """
    n = len(turns)
    rest = [0] * (n + 1)
    for k in range(n - 1, -1, -1):
        rest[k] = rest[k + 1] + (DELETE_COST if turns[k][1] else 0)
    best = [{} for _ in range(n + 1)]
    incumbent, end = None, None
    stack = [(cost, rank, edits, 0, state) for state, cost, rank, edits in ways]
    while stack:
        cost, rank, edits, k, state = stack.pop()
        if incumbent and (cost + rest[k], rank, edits) >= incumbent:
            continue
        known = best[k].get(state)
        if known and known <= (cost, rank, edits):
            continue
        best[k][state] = (cost, rank, edits)
        if last and k == n and state in (NOTHING, ASSISTANT):
            incumbent, end = (cost, rank, edits), state
            continue
        due = _due(state)
        after = [(cost + INSERT_COST, rank, edits + INSERT, k, due)]
        if k < n:
            initial, fault = turns[k]
            after.append((cost + DELETE_COST, rank, edits + DELETE, k + 1, state))
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault else 0
                after.append((cost + REROLE_COST + extra, rank, edits + REROLE, k + 1, due))
                if (state, initial) in AFTER_KEEP:
                    after.append((cost + extra, rank, edits + KEEP, k + 1, AFTER_KEEP[state, initial]))
        stack.extend(sorted(after, reverse=True))  # the cheapest edit is tried first
    return {end: incumbent} if last else best[n]


class Plan:
    """The cheapest edits of one conversation, whose turns are added one by one."""

    def __init__(self):
        self.ways = ((NOTHING, 0, 0, ""),)
        self.block = []
        self.past = []  # for each block and rank: (rank before it, edits)

    def add(self, initial: str, fault: str | None) -> None:
        if len(self.block) == BLOCK_TURNS:
            found = {s: (cost, rank, edits, edits.rstrip(INSERT))
                     for s, (cost, rank, edits) in cheapest_edits(tuple(self.block), self.ways, False).items()}
            self.past.append(sorted({(rank, head) for _, rank, _, head in found.values()}))
            order = {way: k for k, way in enumerate(self.past[-1])}
            # Insertions at the end stay open: they may sort before or after edits to come.
            self.ways = tuple((s, cost, order[rank, head], edits[len(head):]) for s, (cost, rank, edits, head) in found.items())
            self.block = []
        self.block.append((initial, fault))

    def end(self) -> tuple[int, str]:
        """(cost, edits) of the whole conversation."""
        (cost, rank, edits), = cheapest_edits(tuple(self.block), self.ways).values()
        parts = [edits]
        for block in reversed(self.past):
            rank, edits = block[rank]
            parts.append(edits)
        return cost, "".join(reversed(parts))


def repaired(turns, edits: str):
    """(role, text, edit) of the turns that are left of (role, text) after the edits."""
    state, turns = NOTHING, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == KEEP:
            state = AFTER_KEEP[state, role[:1]]
            yield role, text, edit
        elif edit != DELETE:
            state = _due(state)
            yield ROLES[state], text, edit


def _described(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them: number, role, text.  Null roles and
    texts become one space."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), F.left(text, F.lit(64)).alias("start"),
                        F.sha2(text, 256).alias("digest"))


def _in_order(rows: DataFrame) -> DataFrame:
    """Each conversation in one partition: first the row without a role, then its turns."""
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("role").isNotNull(), "turn", "role", "start", "digest")


def _streams(batches):
    """(first row, iterator over the other rows) of each conversation, rows as tuples."""
    rows = (row for batch in batches for at in range(0, len(batch), BATCH_ROWS)
            for row in zip(*(c.to_pylist() for c in batch.slice(at, BATCH_ROWS).columns)))
    row = next(rows, None)

    def own(conv_id):
        nonlocal row
        while (row := next(rows, None)) and row[0] == conv_id:
            yield row

    while row:
        first = row
        turns = own(first[0])
        yield first, turns
        for _ in turns:
            pass


def _to_batches(rows, schema: pa.Schema):
    done = []
    for row in rows:
        done.append(row)
        if len(done) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema.names)
            done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema.names)


COUNTS = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal"]
PLAN_TYPE = "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", cost long, audit string"
PLAN_SCHEMA = pa.schema([(c, pa.int64()) for c in ["conv_id", *COUNTS, "cost"]] + [("audit", pa.string())])


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of turns (conv_id, turn, role, text): its faults and
    the cost and letters of its cheapest edits.

    gaps counts turn numbers missing between the first and the last.  blank,
    duplicate (role and text stood earlier) and truncated (no final stop) count each
    turn once, by the first that holds; illegal counts neighbours whose roles cannot
    follow each other.  audit has K, R, D or I for each turn kept, given the other
    role, deleted or inserted.  Null roles and texts count as one space; turns
    without a number come first, turns of equal number by role and text.  The rows
    without a conv_id are one conversation.  conversations (conv_id) adds those that
    have no turns, with zeros.
    """
    configure(turns.sparkSession)
    rows = _described(turns)
    rows = rows.select("conv_id", "turn", "role", "start", "digest",
                       F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1)).alias("ending"))
    repeats = rows.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    rows = rows.join(repeats, same, "left").select(
        "conv_id", "turn", "role", "start", "digest", "ending",
        F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("again"))
    heads = (turns if conversations is None else turns.select("conv_id").union(conversations.select("conv_id")))
    heads = heads.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select(
        "conv_id", *[F.lit(None).alias(c) for c in rows.columns[1:]])

    def plan(batches):
        def results():
            for (conv_id, *_), own in _streams(batches):
                found, counts = Plan(), dict.fromkeys(COUNTS, 0)
                number, before = None, None
                for _, turn, role, _, digest, ending, again in own:
                    if turn is not None:
                        counts["gaps"] += max(turn - number - 1, 0) if number is not None else 0
                        number = turn
                    fault = BLANK if not ending else DUPLICATE if again or before == (role, digest) else \
                        None if ending in ".!?" else TRUNCATED
                    if fault:
                        counts[fault] += 1
                    if before and before[0][:1] + role[:1] not in ("su", "ua", "au"):
                        counts["illegal"] += 1
                    before = (role, digest)
                    found.add(role[:1], fault)
                yield conv_id, *counts.values(), *found.end()
        return _to_batches(results(), PLAN_SCHEMA)

    return _in_order(rows.union(heads)).mapInArrow(plan, PLAN_TYPE)


def _apply(turns: DataFrame, plans: DataFrame, columns: list[str]) -> DataFrame:
    """The turns in order, each conversation led by the row of its plan."""
    rows = _described(turns).select("*", *[F.lit(None).alias(c) for c in columns])
    heads = plans.select("conv_id", *[F.lit(None).alias(c) for c in ("turn", "role", "text", "start", "digest")], *columns)
    return _in_order(rows.union(heads)).select("conv_id", "role", "text", *columns)


def repair_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text, edit): the turns of all conversations after
    repair, in order from 0.  Takes odd rows as plan_repairs does; conversations that
    lose every turn have no row."""
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64())] + [(c, pa.string()) for c in ("role", "text", "edit")])

    def apply(batches):
        return _to_batches(((head[0], k, *turn) for head, own in _streams(batches)
                            for k, turn in enumerate(repaired((r[1:3] for r in own), head[3]))), schema)

    return _apply(turns, plan_repairs(turns), ["audit"]).mapInArrow(
        apply, "conv_id long, position long, role string, text string, edit string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The rows of plan_repairs with repaired_sha256, the digest of the repaired
    turns as lines `role:text`.  A digest is made in one go, so the texts of a
    conversation pass through one task, as a stream."""
    schema = PLAN_SCHEMA.append(pa.field("repaired_sha256", pa.string()))

    def digests(batches):
        def results():
            for head, own in _streams(batches):
                sha = hashlib.sha256()
                for k, (role, text, _) in enumerate(repaired((r[1:3] for r in own), head[-1])):
                    sha.update(("\n" * (k > 0) + f"{role}:{text}").encode())
                yield head[0], *head[3:], sha.hexdigest()
        return _to_batches(results(), schema)

    columns = [*COUNTS, "cost", "audit"]
    return _apply(turns, plan_repairs(turns, conversations), columns).mapInArrow(digests, f"{PLAN_TYPE}, repaired_sha256 string")
