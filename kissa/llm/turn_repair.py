"""Conversation structure repair: the cheapest edits that make turns alternate.

A sound conversation has an optional system turn, then pairs of a user and an assistant
turn, or nothing at all. Edits keep a turn, give it the role that fits, delete it or insert
an empty one, each at a cost. Blank and repeated turns must go; a turn that breaks off costs
extra where it stays.

What an edit may do depends only on a turn's symbol (the initial of its role, and its fault)
and on the role before. So equal symbols in a row are taken as one run: its costs between all
pairs of roles are a matrix whose powers of two are kept, with minimum for sum and sum for
product, and a run of n turns needs log n products. The edits are then unrolled from the
front by halving the blocks, taking the least initial among equally cheap edits.

Odd input: null roles and texts are empty; a turn without a role can't be kept as it is.
Turns are ordered by number (null first), then role and text; a repeated row is a turn of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kissa.llm.columns import quoted, whole_groups

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; the last comes on top where such a turn stays
LEGAL = {"su", "ua", "au"}

# The last role written: none yet, system, user or assistant. A conversation may end at the first or the last.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
WRITTEN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # by an insertion or a new role
ROLES = {USER: "user", ASSISTANT: "assistant"}
FAR = 1 << 60  # the cost of what cannot be

Costs = tuple[int, ...]
_SPACES = " \t\n\v\f\r"

REPAIRED = pa.struct([
    *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
_REPAIRED_TYPE = ("struct<gaps:bigint,blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,"
                  "audit:string,turns:array<struct<role:string,text:string>>>")


def symbol(role: str, fault: str) -> str:
    """Turns with equal symbols allow the same edits. Those that must go are all alike."""
    return "-" if fault in ("blank", "duplicate") else (role[:1] if role[:1] in "sua" else "") + ("!" if fault else "")


def _edits(sign: str, state: int) -> Iterator[tuple[str, int, int, bool]]:
    """(initial, cost, next state, whether the turn is used up) of the edits open at a turn, by initial."""
    yield "D", DELETE, state, True
    yield "I", INSERT, WRITTEN[state], False
    if sign != "-":
        extra = TRUNCATED if sign.endswith("!") else 0
        if sign[:1] in FOLLOWS[state]:
            yield "K", KEEP + extra, FOLLOWS[state][sign[:1]], True
        yield "R", REROLE + extra, WRITTEN[state], True


def _inserting(ahead: Costs) -> Costs:
    """Costs to go when turns may be inserted first; more than one for each state never pays."""
    for _ in STATES:
        ahead = tuple(min(ahead[s], INSERT + ahead[WRITTEN[s]]) for s in STATES)
    return ahead


END = _inserting((0, FAR, FAR, 0))


@lru_cache(maxsize=None)
def power(sign: str, k: int) -> tuple[Costs, ...]:
    """Least costs of 2**k turns with this symbol, from each state to each state."""
    if k:
        half = power(sign, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in STATES) for b in STATES) for a in STATES)
    columns = []
    for end in STATES:
        columns.append(_inserting(tuple(min([cost for _, cost, to, done in _edits(sign, s) if done and to == end],
                                            default=FAR) for s in STATES)))
    return tuple(zip(*columns))


def _before(sign: str, k: int, ahead: Costs) -> Costs:
    """Costs to go in front of 2**k turns, from those behind them."""
    return tuple(min(FAR, min(cost + rest for cost, rest in zip(row, ahead))) for row in power(sign, k))


@lru_cache(maxsize=1 << 16)
def _unroll(sign: str, k: int, state: int, ahead: Costs) -> tuple[str, int]:
    """Initials of the cheapest edits of 2**k turns, the least among equals, and the state behind them."""
    if k:
        left, state = _unrolled(sign, k - 1, state, _before(sign, k - 1, ahead))
        right, state = _unrolled(sign, k - 1, state, ahead)
        return left + right, state
    here, written, done = _before(sign, 0, ahead), "", False
    while not done:
        initial, state, done = next((initial, to, used) for initial, cost, to, used in _edits(sign, state)
                                    if cost + (ahead if used else here)[to] == here[state])
        written += initial
    return written, state


def _unrolled(sign: str, k: int, state: int, ahead: Costs) -> tuple[str, int]:
    """The same for any level of costs, since only their differences decide."""
    least = min(ahead)
    return _unroll(sign, k, state, tuple(FAR if cost >= FAR else cost - least for cost in ahead))


def cheapest_edits(signs: Iterable[str]) -> tuple[int, str]:
    """Cost and initials of the edits: Delete, Insert, Keep, Rerole."""
    blocks = []
    for sign, run in groupby(signs):
        length = sum(1 for _ in run)
        blocks += [(sign, k) for k in range(length.bit_length()) if length >> k & 1]
    ahead = [END]
    for sign, k in reversed(blocks):
        ahead.append(_before(sign, k, ahead[-1]))
    cost, state, written = ahead[-1][START], START, []
    for sign, k in blocks:
        ahead.pop()
        initials, state = _unrolled(sign, k, state, ahead[-1])
        written.append(initials)
    while state not in (START, ASSISTANT):
        written.append("I")
        state = WRITTEN[state]
    return cost, "".join(written)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits."""
    out, state, rest = [], START, iter(turns)
    for initial in audit:
        role, text = next(rest) if initial != "I" else ("", "")
        if initial == "K":
            state = FOLLOWS[state][role[0]]
        elif initial != "D":
            state = WRITTEN[state]
            role = ROLES[state]
        if initial != "D":
            out.append((role, text))
    return out


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """Each turn's first fault: blank, duplicate, truncated or none."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(_SPACES)
        out.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Counts of what is wrong with ordered turns, the edits, and the repaired turns."""
    faults, known = faults_of(turns), {n for n in numbers if n is not None}
    cost, audit = cheapest_edits(symbol(role, fault) for (role, _), fault in zip(turns, faults))
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[:1] + b[:1] not in LEGAL for (a, _), (b, _) in zip(turns, turns[1:])),
            "cost": cost, "audit": audit, "turns": [{"role": r, "text": t} for r, t in apply_edits(turns, audit)]}


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", into: str = "repaired") -> DataFrame:
    """(conversation, ``into``): a row per conversation with its faults, edits and repaired turns.

    into: ``gaps`` (turn numbers missing between the first and the last), the number of ``blank``,
    ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours, the edits' ``cost`` and
    initials (``audit``), and the repaired ``turns``. A conversation's turns are held at once.
    """
    empty = F.lit("")
    said = turns.select(quoted(conversation).alias("id"), quoted(turn).cast("bigint").alias("turn"),
                        F.coalesce(quoted(role), empty).alias("role"), F.coalesce(quoted(text), empty).alias("text"))
    key = F.coalesce(F.concat(F.lit("="), F.col("id").cast("string")), empty)
    ordered = said.withColumn("key", key).repartition("key").sortWithinPartitions("key", "turn", "role", "text")

    def mend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            numbers, pairs = table["turn"].to_pylist(), list(zip(table["role"].to_pylist(), table["text"].to_pylist()))
            keys, at, firsts, found = table["key"].to_pylist(), 0, [], []
            for _, group in groupby(keys):
                end = at + sum(1 for _ in group)
                firsts.append(at)
                found.append(repair(numbers[at:end], pairs[at:end]))
                at = end
            yield pa.RecordBatch.from_arrays([table["id"].take(firsts).combine_chunks(), pa.array(found, REPAIRED)],
                                             ["id", "repaired"])

    kind = said.schema["id"].dataType.simpleString()
    return (ordered.mapInArrow(mend, f"id {kind}, repaired {_REPAIRED_TYPE}")
            .select(F.col("id").alias(conversation), F.col("repaired").alias(into)))
