"""Repair of damaged conversations by the cheapest edits.

A usable conversation is a system turn or none, then user and assistant turns in alternation,
ending with the assistant.  ``plan_repairs`` finds for every conversation the cheapest edits that
give this shape, and ``repaired_turns`` carries them out.

Edits are written as letters, one per turn and one per added turn: K keeps a turn, R gives it the
role that fits, D deletes it, and I adds a turn without text.  Every path through a conversation has
one integer as its weight: the high digits are its cost, and the low digits are its letters by
position, padded with zeros at the end.  The smallest integer is therefore the cheapest path, and
among equally cheap ones the first in ASCII order.

Turns are read in order of ``turn`` (nulls first), then role and text digest, so repeated rows stay
side by side.  Null roles and texts count as one space.  A conversation is sorted by Spark and streamed through one
task, which holds one byte per turn but never its texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.session import shared_dir

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
"""Costs of the edits; a truncated turn that stays costs one more."""
TRUNCATED = 1
BLOCK_TURNS = 64
"""Turns per integer; longer conversations are solved block by block, from the end."""
BLANK = r"^[ \t-\r]*$"

_LETTERS = "?DIKR"
_D, _I, _K, _R = 1, 2, 3, 4
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
"""The state after an added or renamed turn: what may follow is always a fixed role."""
_INITIALS = "sua"
_ROLES = ("", "system", "user", "assistant")
_KEPT = {(_START, 0): _SYSTEM} | {(state, following - 1): following for state, following in enumerate(_NEXT)}
"""The state after keeping a turn, by state and role number; other turns can't be kept there."""
_ENDS = ((0, 0), (2 * INSERT, 2), (INSERT, 1), (0, 0))
"""Cost of the turns missing after the last one, and the rank of their letters, by state."""


@lru_cache(maxsize=1 << 14)
def _solve(turns: bytes, ends: tuple[tuple[int, int], ...]) -> tuple[tuple[int, ...], int]:
    """Smallest weights of the edits of some turns, by the state before them, and the letters' bits.

    ``ends`` has the cost of what follows in every state, and its rank in ASCII order.  A path
    always ends with its last turn's letter, so this rank decides between equal letters only.
    """
    top = 3 * 3 * len(turns)
    bits = top + 3
    letters = (1 << bits) - 1

    def before(letter: int, cost: int, rest: int) -> int:
        return ((rest >> bits) + cost << bits) | (letter << top) | ((rest & letters) >> 3)

    after = [(cost << bits) | (rank + 1 << top) for cost, rank in ends]
    for turn in reversed(turns):
        role, fault = turn & 3, turn >> 2
        edited = []
        for state in range(4):
            paths = [before(_D, DELETE, after[state])]
            if fault < 2:
                paths.append(before(_R, REROLE + fault * TRUNCATED, after[_NEXT[state]]))
                if (state, role) in _KEPT:
                    paths.append(before(_K, KEEP + fault * TRUNCATED, after[_KEPT[state, role]]))
            edited.append(min(paths))
        once = [min(edited[s], before(_I, INSERT, edited[_NEXT[s]])) for s in range(4)]
        after = [min(edited[s], before(_I, INSERT, once[_NEXT[s]])) for s in range(4)]
    return tuple(after), bits


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair.

    Every turn is one byte: its role (0 system, 1 user, 2 assistant, 3 other) plus 4 if it's
    truncated or 8 if it must go.
    """
    if not turns:
        return 0, ""
    ends, solved = _ENDS, []
    for low in range((len(turns) - 1) // BLOCK_TURNS * BLOCK_TURNS, -1, -BLOCK_TURNS):
        weights, bits = _solve(turns[low:low + BLOCK_TURNS], ends)
        solved.append((low, weights, bits))
        ranks = {w: i for i, w in enumerate(sorted({w & (1 << bits) - 1 for w in weights}))}
        ends = tuple((w >> bits, ranks[w & (1 << bits) - 1]) for w in weights)
    state, audit = _START, []
    for low, weights, bits in reversed(solved):
        weight, at, place = weights[state], low, bits
        while at < min(low + BLOCK_TURNS, len(turns)):
            place -= 3
            letter = weight >> place & 7
            audit.append(_LETTERS[letter])
            if letter == _K:
                state = _KEPT[state, turns[at] & 3]
            elif letter != _D:
                state = _NEXT[state]
            at += letter != _I
    return ends[_START][0], "".join(audit) + "I" * _ENDS[state][1]


def _ordered_turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.md5(text).alias("digest"))


def _code() -> Column:
    """A turn's role and faults as one number: 4 for a truncated text, 16 for a blank one."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    ending = F.substring(F.regexp_replace("text", r"[ \t-\r]+$", ""), -1, 1)
    fault = F.when(F.col("text").rlike(BLANK), 16).when(~ending.isin(".", "!", "?"), 4).otherwise(0)
    return F.when(F.col("role").isNotNull(), role + fault)


def _plan(conversation: object, turns: list[int | None], codes: bytes) -> tuple:
    """The plan of one conversation from its first, last and number of turns, and every turn's code."""
    first, last, distinct = turns
    roles, faults = [c & 3 for c in codes], Counter(c >> 2 for c in codes)
    illegal = sum(pair not in {(0, 1), (1, 2), (2, 1)} for pair in zip(roles, roles[1:], strict=False))
    edits = cheapest_edits(bytes(c & 3 | 8 if c >= 8 else c for c in codes))
    return (conversation, last - first + 1 - distinct if distinct else 0, faults[4], faults[2], faults[1], illegal, *edits)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types, conversation, started, codes, turns = [], None, False, bytearray(), [None, None, 0]
    for batch in batches:
        types = [batch.schema.field("conv_id").type] + [pa.int64()] * 6 + [pa.string()]
        done = []
        for conv, turn, code in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "code")), strict=True):
            if started and conv != conversation:
                done.append(_plan(conversation, turns, codes))
            if not started or conv != conversation:
                conversation, started, codes, turns = conv, True, bytearray(), [None, None, 0]
            if code is not None:
                codes.append(code)
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
        if done:
            yield _batch(done, names, types)
    if started:
        yield _batch([_plan(conversation, turns, codes)], names, types)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults and the cheapest edits of every conversation (columns conv_id, turn, role, text).

    Returns conv_id, gaps (turn numbers missing between the first and the last), the turns that
    are blank, duplicate (role and text seen earlier) or truncated (no full stop, exclamation or
    question mark at the end), by their first fault, illegal (neighbours whose roles can't follow each other), cost
    and audit, the edits' letters.  Roles are told apart by their first letter.
    ``conversations`` may name further conv_ids, which appear with zeros and an empty audit if
    they have no turns.  A null conv_id is a conversation like others.
    """
    rows = _ordered_turns(turns)
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    code = F.col("code")
    marks = rows.select("conv_id", "turn", "role", "digest", _code().alias("code")).repartition("conv_id").withColumn(
        "code", F.when((F.row_number().over(seen) > 1) & (code < 16), code % 4 + 8).otherwise(code))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return marks.sortWithinPartitions("conv_id", "turn", "role", "digest").mapInArrow(
        _plans, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "position", "role", "text"]
    audit, last, at, state, position = "", 0, 0, _START, 0
    for batch in batches:
        rows = []
        for conversation, edits, role, text in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if edits is not None:
                audit, last, at, state, position = edits, len(edits.rstrip("I")), 0, _START, 0
                continue
            end = at + 1
            while audit[end - 1] == "I":
                end += 1
            if end == last:
                end = len(audit)
            for letter in audit[at:end]:
                if letter == "D":
                    continue
                state = _KEPT[state, _INITIALS.index(role[0])] if letter == "K" else _NEXT[state]
                rows.append((conversation, position, role if letter == "K" else _ROLES[state],
                             "" if letter == "I" else text))
                position += 1
            at = end
        if rows:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield _batch(rows, names, types)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the planned edits: conv_id, position (from 0), role and text.

    A conversation's turns come one after another, in order, within one partition.
    """
    rows = _ordered_turns(turns).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "role", "digest").mapInArrow(
        _repair, f"conv_id {kind}, position long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types, conversation, digest = ["conv_id", "repaired_sha256"], [], None, None
    for batch in batches:
        types, done = [batch.schema.field("conv_id").type, pa.string()], []
        for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if position == 0:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if done:
            yield _batch(done, names, types)
    if digest:
        yield _batch([(conversation, digest.hexdigest())], names, types)


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``plan_repairs`` with the SHA-256 of every repaired conversation, as ``role:text`` lines."""
    shared_dir(turns.sparkSession)
    plans = plan_repairs(turns, conversations).checkpoint()
    digests = repaired_turns(turns, plans).mapInArrow(
        _digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    plan, found = plans.alias("p"), digests.alias("d")
    return plan.join(found, F.col("p.conv_id").eqNullSafe(F.col("d.conv_id")), "left").select(
        "p.*", F.coalesce("d.repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
