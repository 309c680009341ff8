"""Repair of conversations whose turns are lost, repeated, cut off or given to the wrong role.

A sound conversation is empty, or an optional system turn and then turns of user and
assistant in alternation. Turns may be kept, given another role or deleted, and empty turns
may be inserted; each edit has a cost. Depth-first branch-and-bound finds the cheapest edits:
an explicit stack of prefixes, a lower bound for what is left, the best whole solution so
far, and for every place the best prefix that reached it, which rules out all worse ones.

Long conversations are cut into segments of bounded length. Each is solved for every state
in which it may begin and end, by any task, and the solutions are then joined in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.frames import arrow_schema, map_columns, stored

SEGMENT = 256  # turns solved at once
SPACES = "\t\n\x0b\x0c\r "
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; a cut-off turn that stays costs CUT_OFF more

# What stands before the next turn: nothing, or a turn of a role.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
LEGAL = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}


def _steps(state: int, role: str, fault: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at a turn in the order of their letters: letter, cost, turns used, next state."""
    due = "a" if state == USER else "u"
    yield "D", DELETE, 1, state
    yield "I", INSERT, 0, AFTER[state, due]
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF if fault == TRUNCATED else 0
        if (state, role) in AFTER:
            yield "K", extra, 1, AFTER[state, role]
        if role != due:
            yield "R", RETYPE + extra, 1, AFTER[state, due]


def _bounds(roles: str, faults: str) -> list[list[int]]:
    """The least that the turns from each place on cost after each state, whatever the end state."""
    bounds = [[0] * 4]
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        rest = bounds[-1]
        own = [min(cost + rest[after] for _, cost, used, after in _steps(s, role, int(fault)) if used) for s in range(4)]
        for _ in range(2):
            own = [min(own[s], INSERT + own[AFTER[s, "a" if s == USER else "u"]]) for s in range(4)]
        bounds.append(own)
    return bounds[::-1]


def best_edits(roles: str, faults: str, start: int = START, ends: tuple[int, ...] = ENDS) -> tuple[int, str] | None:
    """The cheapest edits of turns, as their cost and letters; of equal costs the first in ASCII order.

    ``roles`` has the first letter of each turn's role and ``faults`` a digit for its fault. None
    if no edits lead from the state ``start`` to one of ``ends``.
    """
    bounds, last = _bounds(roles, faults), len(roles)
    best: tuple[float, str] = (float("inf"), "")
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    if max(ends) >= USER:  # a first solution: always the edit that looks cheapest
        at, state, cost, letters = stack[0]
        while at < last or state not in ends:
            steps = _steps(state, roles[at], int(faults[at])) if at < last else [_insertion(state)]
            letter, more, used, state = min(steps, key=lambda s: (s[1] + bounds[at + s[2]][s[3]], -s[2], s[0]))
            at, cost, letters = at + used, cost + more, letters + letter
        best = cost, letters
    while stack:
        at, state, cost, letters = stack.pop()
        least = cost + bounds[at][state]
        if min(state, USER) > max(ends) or least > best[0] or least == best[0] and letters > best[1][:len(letters)]:
            continue
        if reached.get((at, state), (float("inf"), "")) <= (cost, letters):
            continue
        reached[at, state] = cost, letters
        if at == last and state in ends:
            best = min(best, (cost, letters))
            continue
        steps = _steps(state, roles[at], int(faults[at])) if at < last else [_insertion(state)]
        # The last one pushed is looked at first, so prefixes come in the order of their letters.
        stack += [(at + used, after, cost + more, letters + letter) for letter, more, used, after in [*steps][::-1]]
    return best if best[0] < float("inf") else None


def _insertion(state: int) -> tuple[str, int, int, int]:
    return "I", INSERT, 0, AFTER[state, "a" if state == USER else "u"]


def ordered_turns(turns: DataFrame, segment_turns: int = SEGMENT) -> DataFrame:
    """The turns ``(conv_id, turn, role, text)`` in order, with their faults.

    Adds ``segment`` (ascending in a conversation), ``place`` in it, and ``fault``: blank, a repeat of an
    earlier turn's role and text, or cut off before a full stop. Turns are ordered by ``turn``,
    nulls first, and equal ones by a hash of their content. A null role or text is an
    empty one. Rows are dealt out by range, so a long conversation is shared by several tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    conversation = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    body = F.rtrim(text, F.lit(SPACES))
    own = F.when(body == "", BLANK).when(F.right(body, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        text.alias("text"), own.alias("fault"),
        F.sha2(F.concat_ws("\n", conversation, F.length(role).cast("string"), role, text), 256).alias("content"))
    at = F.struct(F.col("turn").isNotNull(), "turn")
    repeated = rows.groupBy("content").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(repeated.select("content", "first"), "content", "left").withColumn("seen", F.coalesce(F.col("first") < at, F.lit(False)))
    schema = "conv_id long, segment long, place int, turn long, role string, text string, fault int"
    out, order = arrow_schema(schema), ["conv_id", "turn", "content"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, place, last = TaskContext.get().partitionId() << 33, -1, None
        for batch in batches:
            segments, places, faults = [], [], []
            for conv, content, fault, seen in zip(*(batch[c].to_pylist() for c in ("conv_id", "content", "fault", "seen")), strict=True):
                place += 1
                if last is None or last[0] != conv or place == segment_turns:
                    segment, place = segment + 1, 0
                repeat = seen or last == (conv, content)  # equal turns follow each other
                last = conv, content
                segments.append(segment)
                places.append(place)
                faults.append(DUPLICATE if repeat and fault != BLANK else fault)
            made = {"segment": segments, "place": places, "fault": faults}
            yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) if f.name in made else batch[f.name].cast(f.type)
                                              for f in out], schema=out)

    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(dealt.select("conv_id", "turn", "role", "text", "fault", "content", "seen").mapInArrow(number, schema), "conversations")


def plan_repairs(rows: DataFrame) -> DataFrame:
    """The cheapest edits for each segment of ``ordered_turns``.

    Returns ``conv_id``, ``segment``, ``cost``, ``letters`` (K, R, D, I for keep, new role, delete,
    insert), ``illegal`` (turns whose role may not follow that of the turn before) and ``edits``: for each place the letters with the role of each
    turn that is new or changed. The letters of a conversation are held in memory by one task.
    """
    turn = F.struct("place", F.rpad(F.left("role", F.lit(1)), 1, " ").alias("role"), F.col("fault").cast("string").alias("fault"))
    segments = rows.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", "segment", F.array_join("turns.role", "").alias("roles"), F.array_join("turns.fault", "").alias("faults"),
        (F.count("*").over(Window.partitionBy("conv_id")) == 1).alias("whole"))

    def solve(columns: dict) -> dict:
        found = []
        for roles, faults, whole in zip(columns["roles"], columns["faults"], columns["whole"], strict=True):
            cases = [(START, ASSISTANT, ENDS)] if whole else [(a, b, (b,)) for a in range(4) for b in range(4)]
            solved = [(a, b, best_edits(roles, faults, a, ends)) for a, b, ends in cases]
            found.append([{"start": a, "end": b, "cost": s[0], "letters": s[1]} for a, b, s in solved if s])
        return {k: columns[k] for k in ("conv_id", "segment", "roles", "faults")} | {"found": found}

    solved = map_columns(segments, solve, "conv_id long, segment long, roles string, faults string, "
                                          'found array<struct<start:int,end:int,cost:int,letters:string>>')
    schema = ("conv_id long, segment long, cost long, letters string, illegal long, "
              "edits array<array<struct<letter:string,role:string>>>")
    out = arrow_schema(schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if held and held[0]["conv_id"] != row["conv_id"]:
                    done += _joined(held)
                    held = []
                held.append(row)
            yield pa.RecordBatch.from_pylist(done, schema=out)
        yield pa.RecordBatch.from_pylist(_joined(held) if held else [], schema=out)

    return stored(solved.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(join, schema), "conversations")


def _joined(segments: list[dict]) -> list[dict]:
    """Choose one solution of each segment so that they fit together, and list the edits."""
    sure, best = [], {START: (0, "")}
    for segment in segments:
        ways: dict[int, tuple[int, str]] = {}
        for way in segment.pop("found"):
            if way["start"] in best:
                cost, letters = best[way["start"]]
                new = cost + way["cost"], letters + way["letters"]
                ways[way["end"]] = min(ways.get(way["end"], new), new)
        common = commonprefix([letters for _, letters in ways.values()])
        sure.append(common)
        best = {end: (cost, letters[len(common):]) for end, (cost, letters) in ways.items()}
    letters = iter("".join(sure) + min(best[end] for end in ENDS if end in best)[1])
    state, before = START, ""
    for number, segment in enumerate(segments):
        edits, costs = [], 0
        roles, faults = segment.pop("roles"), segment.pop("faults")
        for place, (role, fault) in enumerate(zip(roles, faults, strict=True)):
            own: list[dict] = []
            ends = number == len(segments) - 1 and place == len(roles) - 1
            for letter in letters:
                made = None
                if letter != "D":
                    due = role if letter == "K" else "a" if state == USER else "u"
                    state, made = AFTER[state, due], ROLES[due] if letter != "K" else None
                own.append({"letter": letter, "role": made})
                costs += {"D": DELETE, "I": INSERT, "R": RETYPE, "K": 0}[letter]
                costs += CUT_OFF if letter in "KR" and int(fault) == TRUNCATED else 0
                if letter != "I" and not ends:
                    break
            edits.append(own)
        pairs = [a + b for a, b in zip(before + roles, (before + roles)[1:])]
        segment |= {"cost": costs, "letters": "".join(e["letter"] for own in edits for e in own),
                    "illegal": sum(pair not in LEGAL for pair in pairs), "edits": edits}
        before = roles[-1]
    return segments


def repaired_turns(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of all conversations after their repair.

    Returns ``conv_id``, ``position`` (a struct in whose order the turns of a conversation
    follow each other), ``letter`` (K, R or I), ``role`` and ``text``.
    """
    edits = rows.join(plan.select("segment", "edits"), "segment").select(
        "conv_id", "segment", "place", F.col("role").alias("old"), "text", F.posexplode(F.get("edits", "place")).alias("step", "edit"))
    return edits.where("edit.letter <> 'D'").select(
        "conv_id", F.struct("segment", "place", "step").alias("position"), "edit.letter",
        F.coalesce("edit.role", "old").alias("role"), F.when(F.col("edit.letter") == "I", "").otherwise(F.col("text")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of ``role:text`` of each conversation's turns, joined by newlines.

    A hash of a whole conversation can only be taken in order. Its turns stream through one
    task, which holds none of them.
    """
    schema = "conv_id long, digest string"
    out = arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if running is None or conv != last:
                    if running:
                        done.append({"conv_id": last, "digest": running.hexdigest()})
                    last, running = conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_pylist(done, schema=out)
        if running:
            yield pa.RecordBatch.from_pylist([{"conv_id": last, "digest": running.hexdigest()}], schema=out)

    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return in_order.select("conv_id", "role", "text").mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame, segment_turns: int = SEGMENT) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: its faults, and its repair.

    Returns ``conv_id``, ``gaps`` (numbers missing between its first and last turn), ``blank``,
    ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit`` (the letters of all edits) and
    ``repaired_sha256``. A conversation without turns has zeros, no edits and the hash of an
    empty text. Other columns are not read.
    """
    rows = ordered_turns(turns, segment_turns)
    plan = plan_repairs(rows)
    faults = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(name) for fault, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))])
    edits = plan.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("segment", "letters"))), lambda s: s["letters"]), "").alias("audit"))
    report = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    for part in (faults, edits, conversation_digests(repaired_turns(rows, plan))):
        report = report.join(part.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
