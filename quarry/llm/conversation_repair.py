"""Repair the structure of conversations at the least cost.

A repaired conversation may open with a system turn; user and assistant turns then alternate
and the assistant has the last word. Rows can be kept, given another role, deleted, or
preceded by new empty turns. Each such edit is a deduction: from "the first i rows are
repaired and the last role is q" and a priced edit follows an item further on. Knuth's agenda
finalises items in order of cost and then of their edits' initials. An edit never makes either
smaller, so an item's first way is its best, and the search ends with the goal.

Long conversations are cut into pieces that are solved apart, for each role that may come
before them; deductions over whole pieces then join them.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import map_batches
from quarry.session import checkpoint_dir

PIECE_BITS = 12
DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
_WHITE = " \t\n\x0b\x0c\r"
# Where a turn leads: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_DUE = "uuau"
_COMPLETE = (0, 3)
_LEGAL = {"su", "ua", "au"}


def _structs(**fields: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(list(fields.items())))


_N, _S = pa.int64(), pa.string()
_WAYS = _structs(before=_N, after=_N, cost=_N, edits=_S)
_PIECES = _structs(piece=_N, first=_N, marks=_S, state=_N, edits=_S)
_TURNS = _structs(row=_N, edit=_S, new_role=_S)

Item = tuple[int, int]
Deduction = tuple[int, str, Item]
Way = tuple[int, int, int, str]


def lightest(start: Item, deduce: Callable[[Item], Iterable[Deduction]], goals: Iterable[Item]) -> dict[Item, tuple[int, str, Item]]:
    """Cost, edits and premise of each item, finalised in that order until no goal is open.
    ``deduce`` gives what follows from an item: price, edits and conclusion."""
    agenda, final, wanted = [(0, "", start, start)], {}, set(goals)
    while agenda and wanted:
        cost, edits, item, premise = heapq.heappop(agenda)
        if item not in final:
            final[item] = cost, edits, premise
            wanted.discard(item)
            for price, more, then in deduce(item):
                if then not in final:
                    heapq.heappush(agenda, (cost + price, edits + more, then, item))
    return final


@lru_cache(1 << 14)
def piece_ways(marks: str) -> list[Way]:
    """``(state before, state after, cost, edits)`` of the cheapest repairs of some rows.

    A row's mark is its role's initial, ``o`` for another role, in upper case if its text is
    unfinished; ``x`` is a row that has to go.
    """
    def deduce(item: Item) -> Iterator[Deduction]:
        i, state = item
        due = _NEXT[state, _DUE[state]]
        yield INSERT, "I", (i, due)
        if i < len(marks):
            yield DELETE, "D", (i + 1, state)
            if marks[i] != "x":
                extra, role = UNFINISHED * marks[i].isupper(), marks[i].lower()
                yield REROLE + extra, "R", (i + 1, due)
                if (state, role) in _NEXT:
                    yield extra, "K", (i + 1, _NEXT[state, role])

    ways = []
    for before in range(4):
        ends = [(len(marks), s) for s in range(4) if s in (before, 2, 3) or before == 0 and "s" in marks.lower()]
        final = lightest((0, before), deduce, ends)
        ways += [(before, end[1], *final[end][:2]) for end in ends if end in final]
    return ways


def join_pieces(pieces: list[list[Way]]) -> tuple[int, str, list[tuple[int, str]]]:
    """Cost and edits of a whole conversation, and for each piece the state before it and
    its own edits."""
    goal = (len(pieces) + 1, 0)

    def deduce(item: Item) -> Iterator[Deduction]:
        i, state = item
        if i < len(pieces):
            yield from ((cost, edits, (i + 1, after)) for before, after, cost, edits in pieces[i] if before == state)
        elif state in _COMPLETE:
            yield 0, "", goal

    final = lightest((0, 0), deduce, [goal])
    cost, edits, at = final[goal]  # its premise: the end of the last piece
    parts = []
    while at[0]:
        before = final[at][2]
        parts.append((before[1], final[at][1][len(final[before][1]):]))
        at = before
    return cost, edits, parts[::-1]


def repaired_turns(marks: str, state: int, edits: str) -> list[dict]:
    """The turns that ``edits`` leave of a piece: the row each comes from, none for a new one,
    and its new role, none if kept."""
    turns, row = [], 0
    for edit in edits:
        if edit != "D":
            due = marks[row].lower() if edit == "K" else _DUE[state]
            turns.append({"row": None if edit == "I" else row, "edit": edit,
                          "new_role": None if edit == "K" else {"u": "user", "a": "assistant"}[due]})
            state = _NEXT[state, due]
        row += edit != "I"
    return turns


def _in_order(rows: DataFrame) -> DataFrame:
    """The rows numbered by conversation and turn. A conversation's numbers have no gap
    except between partitions."""
    checkpoint_dir(rows.sparkSession)
    order = ["conv_id", "turn", "role", "digest"]
    return (rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
            .withColumn("digest", F.md5("text")).repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("at", F.monotonically_increasing_id()).checkpoint())


def _marked(ordered: DataFrame) -> DataFrame:
    """Each row's initial, first fault and mark."""
    first = ordered.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    initial, last = F.substring("role", 1, 1), F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    rows = ordered.select("conv_id", "turn", "at", last.alias("last"), F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    mark = F.when(F.col("fault").isNull(), F.col("initial")).when(F.col("fault") == "truncated", F.upper("initial")).otherwise("x")
    return rows.join(first, "at", "left").withColumn("fault", fault).withColumn("mark", mark)


def _plans(marked: DataFrame) -> DataFrame:
    """Cost, edits and pieces of each conversation's repair."""
    way = "array<struct<before long, after long, cost long, edits string>>"
    letters = lambda field: F.array_join(F.transform("rows", lambda r: r[field]), "")
    pieces = (marked.groupBy("conv_id", F.shiftright("at", PIECE_BITS).alias("piece"))
              .agg(F.sort_array(F.collect_list(F.struct("at", "mark", "initial"))).alias("rows"))
              .select("conv_id", "piece", F.col("rows")[0]["at"].alias("first"), letters("mark").alias("marks"), letters("initial").alias("initials")))

    names = pieces.columns

    def solve(batch):
        ways = [[dict(zip(("before", "after", "cost", "edits"), w)) for w in piece_ways(m)] for m in batch.column("marks").to_pylist()]
        return {c: batch.column(c) for c in names} | {"ways": pa.array(ways, _WAYS)}

    def join(batch):
        out = {"conv_id": batch.column("conv_id"), "illegal": [], "cost": [], "audit": [], "pieces": []}
        for parts in batch.column("parts").to_pylist():
            cost, audit, chosen = join_pieces([[tuple(w.values()) for w in p["ways"]] for p in parts])
            initials = "".join(p["initials"] for p in parts)
            out["illegal"].append(sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])))
            out["cost"].append(cost)
            out["audit"].append(audit)
            out["pieces"].append([{"piece": p["piece"], "first": p["first"], "marks": p["marks"], "state": s, "edits": e}
                                  for p, (s, e) in zip(parts, chosen)])
        return out | {"pieces": pa.array(out["pieces"], _PIECES)}

    solved = map_batches(pieces, solve, f"conv_id long, piece long, first long, marks string, initials string, ways {way}")
    whole = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*solved.columns[1:]))).alias("parts"))
    return map_batches(whole, join, "conv_id long, illegal long, cost long, audit string, "
                                    "pieces array<struct<piece long, first long, marks string, state long, edits string>>")


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as rows of ``conv_id, turn, role, text``.

    Returns a report and the repaired turns. The report has a row for each conversation:
    missing turn numbers (``gaps``), rows whose first fault is ``blank``, ``duplicate`` or
    ``truncated``, ``illegal`` neighbours, the ``cost`` of the repair and the initials of its
    edits in order (``audit``). The turns are ``conv_id, piece, place, edit, role, text``, in
    order of ``piece`` and ``place``.

    Rows are taken by turn, null first, then by role. A null role or text counts as one space,
    and rows with a null conv_id form one conversation. Blank rows and those that repeat an
    earlier role and text always go. Other columns are ignored. An empty table gives two
    empty results.
    """
    ordered = _in_order(rows)
    marked = _marked(ordered)
    plans = _plans(marked).checkpoint()
    faults = marked.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    report = plans.join(faults, F.equal_null("conv_id", "_conv")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    def replay(batch):
        turns = [repaired_turns(*p) for p in zip(*(batch.column(c).to_pylist() for c in ("marks", "state", "edits")))]
        return {c: batch.column(c) for c in ("conv_id", "piece", "first")} | {"turns": pa.array(turns, _TURNS)}

    chosen = map_batches(plans.select("conv_id", F.inline("pieces")), replay,
                         "conv_id long, piece long, first long, turns array<struct<row long, edit string, new_role string>>")
    turns = (chosen.select("conv_id", "piece", "first", F.posexplode("turns").alias("place", "turn"))
             .select("conv_id", "piece", "place", (F.col("first") + F.col("turn.row")).alias("at"), "turn.edit", "turn.new_role")
             .join(ordered.select("at", "role", "text"), "at", "left")
             .select("conv_id", "piece", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return report, turns


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` turns joined by line breaks. Turns stream
    through, so a conversation of any length takes little memory."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return pa.RecordBatch.from_pydict({"conv_id": pa.array([now], pa.int64()), "sha256": [running.hexdigest()]})

        now, running = None, None
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if running is None or conv != now:
                    if running:
                        yield row()
                    now, running = conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
        if running:
            yield row()

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place").select("conv_id", "role", "text")
            .mapInArrow(digest, "conv_id long, sha256 string"))
