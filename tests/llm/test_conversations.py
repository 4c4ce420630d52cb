import random
from itertools import product

import pytest

from cabmeter.llm import conversations
from cabmeter.llm.conversations import cheapest_edits, conversation_repairs, plan_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def test_edits_are_the_first_of_the_cheapest():
    """Against every string of edits that gives a usable conversation."""
    follows = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    def priced(turns, edits):
        last, cost, at = "", 0, 0
        for edit in edits:
            added = "a" if last == "u" else "u"
            if edit == "I":
                last, cost = added, cost + 2
                continue
            if at == len(turns):
                return None
            role, fault, at = "sua?"[turns[at] & 3], turns[at] >> 2, at + 1
            if edit == "D":
                cost += 3
            elif fault == 2 or edit == "K" and role not in follows[last]:
                return None
            else:
                last, cost = (role, cost + fault) if edit == "K" else (added, cost + 2 + fault)
        return (cost, "".join(edits)) if at == len(turns) and last in ("", "a") else None

    strings = [e for n in range(7) for e in product("DIKR", repeat=n)]
    for turns in [t for n in range(4) for t in product((0, 1, 2, 3, 5, 6, 8), repeat=n)]:
        possible = (priced(turns, edits) for edits in strings if len(edits) >= len(turns))
        assert cheapest_edits(bytes(turns)) == min(filter(None, possible))


def test_blocks_change_nothing(monkeypatch):
    draw = random.Random(3)
    cases = [bytes(draw.choices((0, 1, 2, 3, 4, 5, 6, 8), k=k)) for k in range(1, 60)]
    whole = [cheapest_edits(c) for c in cases]
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 5)
    assert [cheapest_edits(c) for c in cases] == whole
    assert cheapest_edits(bytes([1, 2]) * 50_000) == (0, "K" * 100_000)


def test_odd_rows(spark):
    # Invented turns, damaged for the test.
    rows = [(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Yes.", "x"),
            (2, 0, "user", "Hi", "x"), (2, None, None, None, "x"), (2, 3, "user", "Hi", "x"),
            (None, 4, "tool", "Done!\n", "x"), (3, 7, "assistant", "a" * 200_000 + ".", "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(frame, spark.createDataFrame([(9,), (1,)], "conv_id long"))
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 1, 2, 9, "DDD"), 3: (0, 0, 0, 0, 0, 2, "IK"),
                     9: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 3, "D")}
    turns = sorted((r for r in map(tuple, repaired_turns(frame, plans).collect())), key=lambda r: (r[0], r[1]))
    assert turns == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (3, 0, "user", ""),
                     (3, 1, "assistant", "a" * 200_000 + ".")]
    assert conversation_repairs(frame.limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 6])
def test_result_does_not_depend_on_partitions(spark, partitions):
    rows = [(i % 4, i // 4 % 5, "usa"[i % 3], f"t{i % 7}" + "." * (i % 2), "") for i in range(80)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert sorted(conversation_repairs(frame.repartition(partitions)).collect()) == sorted(
        conversation_repairs(frame.orderBy("text")).collect())


def test_conversations_without_turns_meet_the_others_in_many_partitions(spark):
    rows = [(i // 5, i % 5, "usa"[i % 3], random.Random(i).randbytes(300).hex(), "") for i in range(20_000)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(16)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "300k")
    try:
        found = conversation_repairs(frame, frame.select("conv_id").union(spark.range(4_000, 4_100).toDF("conv_id"))).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert sorted(r["conv_id"] for r in found) == list(range(4_100))
