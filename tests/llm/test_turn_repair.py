"""Turn repair against a priority-queue search; all turns are made up."""

import hashlib
import heapq
import random
import re

import pytest

from featloom.llm import turn_repair

SOUND_SO_FAR = re.compile("s?(ua)*u?")


def plain_search(turns):
    """(cost, audit, roles) of the cheapest edits; the queue hands out whole repairs in order."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, k, roles = heapq.heappop(queue)
        if k == len(turns) and roles[-1:] in ("", "a"):
            return cost, audit, roles
        if (k, roles[-1:]) in seen:
            continue
        seen.add((k, roles[-1:]))
        after = [(5, "I", k, "u"), (5, "I", k, "a")]
        if k < len(turns):
            initial, fault = turns[k]
            after.append((2, "D", k + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                after += [(extra, "K", k + 1, initial), (1 + extra, "R", k + 1, "u"), (1 + extra, "R", k + 1, "a")]
        for more, edit, then, role in after:
            if SOUND_SO_FAR.fullmatch(roles + role):
                heapq.heappush(queue, (cost + more, audit + edit, then, roles + role))


@pytest.mark.parametrize("roles", ["uuuaaas x", "u", "ua", "sssu"])
def test_edits_are_the_cheapest(roles):
    draw = random.Random(roles)
    for _ in range(500):
        share = draw.choice([0, 0.1, 0.5, 0.9])
        faults = [draw.choice(["blank", "duplicate", "truncated"]) if draw.random() < share else None
                  for _ in range(draw.choice([0, 1, 2, 3, 4, 6, 9, 20, 70]))]
        turns = [(draw.choice(roles), fault) for fault in faults]
        plan = turn_repair.Plan()
        for turn in turns:
            plan.add(*turn)
        cost, audit, left = plain_search(turns)
        assert plan.end() == (cost, audit)
        kept = list(turn_repair.repaired(((i, str(k)) for k, (i, _) in enumerate(turns)), audit))
        assert "".join(role[:1] for role, *_ in kept) == left
        assert [t for _, t, e in kept if e != "I"] == [str(k) for k, e in enumerate(audit.replace("I", "")) if e != "D"]


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 9, "user", "Two."),
    (3, None, None, None), (3, None, "user", "\n"), (None, 1, "assistant", "Cut off"), (None, 2, "user", "Well."),
]
SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def test_report_of_odd_conversations(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], SCHEMA).repartition(4)
    found = turn_repair.repair_report(turns, spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in found} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello?\nassistant:Hi.")),
        (2, 3, 0, 1, 0, 2, 3, "KDR", digest("user:One.\nassistant:Two.")),
        (3, 0, 2, 0, 0, 1, 4, "DD", digest("")), (4, 0, 0, 0, 0, 0, 0, "", digest("")),
        (None, 0, 0, 0, 1, 0, 4, "DD", digest(""))}
    rows = turn_repair.repair_turns(turns).collect()
    assert {tuple(r) for r in rows if r.conv_id == 2} == {(2, 0, "user", "One.", "K"), (2, 1, "assistant", "Two.", "R")}
    assert len(rows) == 5
    assert turn_repair.repair_report(turns.limit(0)).count() == turn_repair.repair_turns(turns.limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    """One conversation with long texts and repeated turns, spread over many input files."""
    turns = spark.range(20_000).selectExpr(
        "7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
        "if(id % 1000 = 999, 'again.', concat(id, repeat(' long text', 50), '.')) as text")
    report, = turn_repair.repair_report(turns).collect()
    assert (report.gaps, report.duplicate, report.truncated) == (0, 19, 0)
    assert turn_repair.repair_turns(turns).where("edit <> 'I'").count() == 20_000 - report.audit.count("D")
