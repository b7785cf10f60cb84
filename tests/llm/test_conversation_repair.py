"""Conversation repair against a search of all edits by rising cost; all turns are made up for these tests."""

import heapq
import random

import pytest

from marketlens.llm.conversation_repair import (AFTER, ASSISTANT, ENDS, START, Turn, cheapest_edits, conversation_digests,
                                                edits_from, repair_conversations)

SCHEMA = "conv_id long, turn long, role string, text string, run string, said int"


def by_rising_cost(turns):
    """The cheapest edits, the first in ASCII order, from a queue of all beginnings."""
    queue, done = [(0, "", 0, START)], set()
    while True:
        cost, edits, i, at = heapq.heappop(queue)
        if i == len(turns) and at in ENDS:
            return cost, edits
        if (i, at) not in done:
            done.add((i, at))
            for edit, price, j, then in edits_from(turns, i, at):
                heapq.heappush(queue, (cost + price, edits + edit, j, then))


def test_the_search_finds_the_cheapest_and_first_edits():
    draw = random.Random(3)
    for _ in range(300):
        turns = [Turn(draw.choice("suuaaax"), draw.random() < 0.2, draw.random() < 0.2) for _ in range(draw.randrange(9))]
        assert cheapest_edits(turns) == by_rising_cost(turns)


def test_what_cannot_be_reached_is_none():
    assert cheapest_edits([Turn("u", False, False)], ASSISTANT, (START,)) is None
    assert cheapest_edits([Turn("u", False, False)], START, (1,)) is None


def report_of(spark, rows):
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    turns = {}
    for r in repaired.orderBy("conv_id", "run", "place").collect():
        turns.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    return {r.conv_id: r for r in report.collect()}, turns, {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}


def test_faults_are_counted_and_repaired(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, "user", "And"), (1, 5, "user", " "),
            (2, None, None, None), (2, 7, "assistant", "Yes."), (None, 3, "user", "Who?"), (3, 0, "system", "Be kind.")]
    found, turns, digests = report_of(spark, [(*r, "x", 0) for r in rows])
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 1, 2, 12, "KKDDD")
    assert found[2].audit == "DIK" and turns[2] == [("I", "user", ""), ("K", "assistant", "Yes.")]
    assert turns[None] == [("K", "user", "Who?"), ("I", "assistant", "")]
    assert found[3].audit == "D" and 3 not in turns and set(digests) == {1, 2, None}


@pytest.mark.parametrize("parts", [1, 7])
def test_a_long_conversation_is_repaired_as_a_whole(spark, parts):
    draw = random.Random(parts)
    rows = [(5, i, draw.choice(["user", "assistant"]) if draw.random() < 0.2 else ["user", "assistant"][i % 2],
             draw.choice(["", "Same."]) if draw.random() < 0.1 else f"Text {i}" + "." * (draw.random() < 0.9)) for i in range(300)]
    seen, turns = set(), []
    for _, _, role, text in rows:
        turns.append(Turn(role[0], not text or (role, text) in seen, not text.endswith(".")))
        seen.add((role, text))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        found, _, _ = report_of(spark, [(*r, "x", 0) for r in rows])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (found[5].cost, found[5].audit) == by_rising_cost(turns)


def test_an_empty_table_gives_empty_tables(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and repaired.count() == 0 and conversation_digests(repaired).count() == 0
