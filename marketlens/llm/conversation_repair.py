"""Repair the structure of conversations with the fewest and cheapest edits.

A sound conversation is a system turn that may be missing, then user and assistant turns in pairs. Turns can
be kept, given another role, deleted, and inserted without text. Blank and repeated turns must go; a turn
without a closing mark at its end costs extra if it stays.

The edits are found by iterative-deepening A*: a depth-first search tries them in ASCII order under a rising
bound on the cost, so the first path that ends well is the cheapest and, of equally cheap ones, the first in
ASCII order. A table of what is known to be too dear from each place and role keeps it from failing twice.

Conversations are searched in runs of a few turns, wherever the sorted turns lie. Where the search
cannot see a conversation's start or end, it finds the cheapest edits from each role to each role, and a
second step chains these. So one long conversation is spread over many tasks; only its chain of edits, not
its texts, passes through one.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import SPACE_CHARS, saved, text_of

#: Turns that are searched together.
RUN = 32
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Where a conversation stands: at its start, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that an inserted or renamed turn gets there.
WANTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
ENDS = (START, ASSISTANT)


@dataclass(frozen=True)
class Turn:
    """``times`` equal turns in a row; more than one only where all of them must go."""

    initial: str
    faulty: bool
    truncated: bool
    times: int = 1


def edits_from(turns: list[Turn], i: int, at: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits possible before turn ``i`` when the conversation stands at ``at``: edit, cost, next turn, next place."""
    turn = turns[i] if i < len(turns) else None
    if turn:
        yield "D" * turn.times, DELETE * turn.times, i + 1, at
    yield "I", INSERT, i, WANTED[at]
    if turn and not turn.faulty:
        extra = TRUNCATED * turn.truncated
        if (at, turn.initial) in AFTER:
            yield "K", extra, i + 1, AFTER[at, turn.initial]
        yield "R", REROLE + extra, i + 1, WANTED[at]


def cheapest_edits(turns: list[Turn], start: int = START, ends: tuple[int, ...] = ENDS) -> tuple[int, str] | None:
    """Cost and edits that lead from ``start`` to one of ``ends``; None if nothing does."""
    if start > max(ends) and max(ends) < USER or (start, ends) == (START, (SYSTEM,)) and not any(t.initial == "s" and not t.faulty for t in turns):
        return None
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE * turn.times if turn.faulty else TRUNCATED * turn.truncated))
    least.reverse()
    too_dear: dict[tuple[int, int], float] = {}
    path: list[str] = []

    def search(i: int, at: int, budget: float) -> float:
        """What the rest costs at least, or 0 if ``path`` now ends well within the budget."""
        if i == len(turns) and at in ends:
            return 0
        lowest = float("inf")
        for edit, cost, j, then in edits_from(turns, i, at):
            if min(then, USER) > max(ends):
                continue
            needed = cost + too_dear.get((j, then), least[j])
            if needed <= budget:
                path.append(edit)
                rest = search(j, then, budget - cost)
                if not rest:
                    return 0
                path.pop()
                needed = cost + rest
            lowest = min(lowest, needed)
        too_dear[i, at] = lowest
        return lowest

    bound = least[0]
    while rest := search(0, start, bound):
        bound = rest
    return bound, "".join(path)


RUNS = ("conv_id {id}, run long, head string, tail string, illegal long, "
        "turns array<struct<key:long,role:string,faulty:boolean,times:long>>, "
        "paths array<struct<start:int,end:int,cost:long,edits:string>>")
LEGAL = ("su", "ua", "au")


def _searched(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Cuts one partition's sorted turns into runs and searches each."""
    numbers = iter(range(TaskContext.get().partitionId() << 33, 1 << 62))

    def result(rows: list[dict], opens: bool, closes: bool) -> dict:
        turns, kept, illegal = [], [], 0
        for row in rows:
            initial, times = row["role"][:1], row["copies"]
            faulty = row["blank"] or row["repeated"]
            # Of equal turns only the first can stay.
            for bad, n in ((True, times),) if faulty else ((False, 1), (True, times - 1)):
                if n:
                    turns.append(Turn(initial, bad, row["truncated"], n))
                    kept.append({"key": row["key"], "role": row["role"], "faulty": bad, "times": n})
            illegal += times - 1
        initials = [row["role"][:1] for row in rows]
        illegal += sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        found = [(s, e[-1], cheapest_edits(turns, s, e)) for s in ((START,) if opens else range(4))
                 for e in ((ENDS,) if closes else ((e,) for e in range(4)))]
        return {"conv_id": rows[0]["conv_id"], "run": next(numbers), "head": initials[0], "tail": initials[-1], "illegal": illegal, "turns": kept,
                "paths": [{"start": s, "end": e, "cost": f[0], "edits": f[1]} for s, e, f in found if f]}

    rows, opens, first = [], False, True
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            closes = bool(rows) and row["conv_id"] != rows[-1]["conv_id"]
            if closes or len(rows) == RUN:
                out.append(result(rows, opens, closes))
                rows, opens, first = [], closes, False
            rows.append(row)
        yield pa.RecordBatch.from_pylist(out, schema)
    # The next partition may go on with the last conversation, as this one may have with the first.
    if rows:
        yield pa.RecordBatch.from_pylist([result(rows, opens, False)], schema)


def _chained(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Chains the runs of each conversation; returns the edits of each run, and cost and illegal neighbours on the last."""
    best: dict[int, tuple] = {}
    conversation, tail, illegal = None, "", 0

    def finished() -> list[dict]:
        cost, _, trail = min((best[e] for e in ENDS if e in best), key=lambda b: b[:2])
        out = []
        while trail:
            trail, run, start, edits = trail
            out.append({"conv_id": conversation, "run": run, "start": start, "edits": edits, "cost": 0, "illegal": 0})
        out[0] |= {"cost": cost, "illegal": illegal}
        return out

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if best and row["conv_id"] != conversation:
                out += finished()
                best = {}
            if not best:
                best, conversation, tail, illegal = {START: (0, "", None)}, row["conv_id"], "", 0
            illegal += row["illegal"] + bool(tail and tail + row["head"] not in LEGAL)
            tail = row["tail"]
            now: dict[int, tuple] = {}
            for path in row["paths"]:
                if path["start"] in best:
                    cost, edits, trail = best[path["start"]]
                    new = (cost + path["cost"], edits + path["edits"], (trail, row["run"], path["start"], path["edits"]))
                    if path["end"] not in now or new[:2] < now[path["end"]][:2]:
                        now[path["end"]] = new
            # Edits that all open paths begin with no longer decide between them.
            common = len(os.path.commonprefix([edits for _, edits, _ in now.values()]))
            best = {end: (cost, edits[common:], trail) for end, (cost, edits, trail) in now.items()}
        yield pa.RecordBatch.from_pylist(out, schema)
    if best:
        yield pa.RecordBatch.from_pylist(finished(), schema)


def _applied(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The turns that each run's edits leave."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            turns = iter([t for t in row["turns"] for _ in range(1 if not t["faulty"] else t["times"])])
            at = row["start"]
            for place, edit in enumerate(row["edits"]):
                turn = None if edit == "I" else next(turns)
                if edit == "D":
                    continue
                at = AFTER[at, turn["role"][:1]] if edit == "K" else WANTED[at]
                out.append({"conv_id": row["conv_id"], "run": row["run"], "place": place, "edit": edit,
                            "role": turn["role"] if edit == "K" else NAMES[at], "key": turn and turn["key"]})
        yield pa.RecordBatch.from_pylist(out, schema)


def _mapped(frame: DataFrame, step, columns: str) -> DataFrame:
    """``frame`` through ``step``, which gets the result's schema; ``{id}`` stands for the type of ``conv_id``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    result = StructType.fromDDL(columns.format(id=frame.schema["conv_id"].dataType.simpleString()))
    schema = to_arrow_schema(result)
    return frame.mapInArrow(lambda batches: step(batches, schema), result)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in the order of ``turn``, nulls first; equal
    numbers in the order of their role, then of a hash. Null roles and texts are empty. Rows without a ``conv_id`` form one
    conversation. Other columns are ignored, and an empty table gives empty tables.

    The report has ``gaps`` (missing turn numbers), the turns that are ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated``, each counted for its first fault, ``illegal`` neighbours, ``cost``, and ``audit``, the edits' initials in
    order (Delete, Insert, Keep, Rerole). The turns have ``conv_id``, ``run`` and ``place`` (their order), ``edit``, ``role`` and ``text``.
    """
    role, text = text_of("role"), text_of("text")
    end = F.rtrim(text, F.lit(SPACE_CHARS))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"), F.xxhash64(F.isnull("conv_id"), "conv_id", role, F.lit(0), text).alias("said"))
    rows = rows.withColumn("key", F.xxhash64(F.isnull("turn"), "turn", "said"))
    one = ["conv_id", "turn", "role", "said", "key", "blank", "truncated"]
    counted = saved(rows.groupBy(*one).agg(F.count("*").alias("copies")), "counted_turns")
    when = F.struct(F.isnotnull("turn"), "turn")
    earlier = counted.groupBy("said").agg(F.min(when).alias("first"), F.count("*").alias("n")).filter("n > 1").select("said", "first")
    marked = saved(counted.join(earlier, "said", "left").withColumn("repeated", F.coalesce(when > F.col("first"), F.lit(False))).drop("first"), "marked_turns")

    order = ["conv_id", "turn", "role", "said"]
    runs = saved(_mapped(marked.repartitionByRange(*order).sortWithinPartitions(*order), _searched, RUNS), "searched_runs")
    chained = saved(_mapped(runs.drop("turns").repartition("conv_id").sortWithinPartitions("conv_id", "run"), _chained,
                            "conv_id {id}, run long, start int, edits string, cost long, illegal long"), "chained_runs")
    left = _mapped(runs.select("run", "turns").join(chained, "run"), _applied,
                   "conv_id {id}, run long, place int, edit string, role string, key long")
    repaired = left.join(rows.select("key", "text").dropDuplicates(["key"]), "key", "left").select(
        "conv_id", "run", "place", "edit", "role", text_of("text").alias("text"))

    blank, copies = F.col("blank"), F.col("copies")
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(blank, copies).otherwise(0)).alias("blank"),
        F.sum(F.when(blank, 0).otherwise(F.when(F.col("repeated"), copies).otherwise(copies - 1))).alias("duplicate"),
        F.count_if(~blank & ~F.col("repeated") & F.col("truncated")).alias("truncated"))
    ordered = F.array_sort(F.collect_list(F.struct("run", "edits")))
    edits = chained.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(ordered["edits"], "").alias("audit"))
    report = faults.join(edits.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    return report, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation's ``role:text`` lines; texts are hashed as they stream by."""
    import hashlib

    def hashed(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if digest is None or row["conv_id"] != now:
                    if digest is not None:
                        out.append({"conv_id": now, "sha256": digest.hexdigest()})
                    now, digest = row["conv_id"], hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{row['role']}:{row['text']}".encode())
            yield pa.RecordBatch.from_pylist(out, schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, "sha256": digest.hexdigest()}], schema)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "run", "place")
    return _mapped(ordered.select("conv_id", "role", "text"), hashed, "conv_id {id}, sha256 string")
