"""Turn repair against a search over all edits."""

from __future__ import annotations

import heapq
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from kissa.llm.jobs import repair_digests
from kissa.llm.turn_repair import apply_edits, cheapest_edits, faults_of, repair_conversations, symbol
from tests.llm.plain import sha

SOUND = re.compile("(s?(ua)+)?")


def edits_by_search(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits, the least text of initials among them: tries all edits, cheapest first."""
    faults = faults_of(turns)
    heap = [(0, "", "", 0)]
    while heap:
        cost, audit, roles, at = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        for role in "ua":
            if len(roles) < 2 * len(turns) + 2:
                heapq.heappush(heap, (cost + 5, audit + "I", roles + role, at))
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", roles, at + 1))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + (5 if faults[at] else 0)
                heapq.heappush(heap, (more, audit + "K", roles + (turns[at][0][:1] or "-"), at + 1))
                for role in "ua":
                    heapq.heappush(heap, (more + 1, audit + "R", roles + role, at + 1))
        heap = [x for x in heap if re.fullmatch("s?(ua)*u?", x[2])]
        heapq.heapify(heap)


# Made-up turns, some of them broken on purpose.
TURNS = st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "tool", ""]),
                           st.sampled_from(["Yes.", "No!", "Why?", "Well. ", "cut o", "", " \n"])), max_size=6)


@settings(max_examples=400, deadline=None)
@given(TURNS)
def test_edits_are_the_cheapest_and_least(turns):
    got = cheapest_edits(symbol(role, fault) for (role, _), fault in zip(turns, faults_of(turns)))
    assert got == edits_by_search(turns)
    assert SOUND.fullmatch("".join(role[:1] for role, _ in apply_edits(turns, got[1])))


@settings(max_examples=50, deadline=None)
@given(TURNS, st.integers(1, 300))
def test_long_runs_cost_what_single_turns_cost(turns, times):
    """The same costs from one step for each turn, without powers."""
    signs = [symbol(r, f) for (r, _), f in zip(turns, faults_of(turns)) for _ in range(times)]
    cost, audit = cheapest_edits(signs)
    extra = sum(5 for sign, edit in zip(signs, audit.replace("I", "")) if edit in "KR" and sign.endswith("!"))
    assert len(audit.replace("I", "")) == len(signs)
    assert cost == extra + sum({"K": 0, "R": 1, "D": 2, "I": 5}[edit] for edit in audit)


def test_conversations(spark):
    # Made-up chats: a sound one, one with faults of every kind, one of null values, and one that has no turns left.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 4, "assistant", "Yes."), (2, 1, "user", "Is it?"), (2, 1, "user", "Is it?"), (2, 6, "user", "and th"),
            (None, None, None, None), (None, 2, "user", "Me?")]
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame(rows, schema)
    got = {r.conv_id: r.repaired for r in repair_conversations(turns).collect()}
    assert (got[1].audit, got[1].cost, got[1].gaps, got[1].illegal) == ("KKK", 0, 0, 0)
    assert (got[2].audit, got[2].cost, got[2].gaps) == ("KDKD", 4, 3)
    assert (got[2].blank, got[2].duplicate, got[2].truncated, got[2].illegal) == (0, 1, 1, 1)
    assert [tuple(t) for t in got[2].turns] == [("user", "Is it?"), ("assistant", "Yes.")]
    assert (got[None].audit, got[None].blank, got[None].turns) == ("DD", 1, [])

    ids = spark.createDataFrame([(1,), (1,), (3,), (None,)], "conv_id long")
    digests = {r.conv_id: r for r in repair_digests(turns, ids).collect()}
    assert set(digests) == {1, 3, None}
    assert digests[1].repaired_sha256 == sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")
    assert (digests[3].cost, digests[3].audit, digests[3].repaired_sha256) == (0, "", sha(""))
    assert repair_digests(turns.limit(0), ids.limit(0)).count() == 0
