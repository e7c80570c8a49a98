import hashlib
import itertools
import random
import re

import pytest

from quarry.llm import conversation_repair as cr

WHOLE = re.compile(r"(s?(ua)+)?")


def brute(rows):
    """Report and repaired turns of one conversation's (turn, role, text), by trying every
    sequence of edits with up to a few insertions."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    best = None
    steps = [[("D", 4, None)] + ([] if f in ("blank", "duplicate") else [
        ("K", 3 * (f is not None), (r, x)), ("R", 3 + 3 * (f is not None), ("user", x)), ("R", 3 + 3 * (f is not None), ("assistant", x))])
        for (_, r, x), f in zip(rows, faults)]
    new = [("I", 3, ("user", "")), ("I", 3, ("assistant", ""))]
    gap = [()] + [(a,) for a in new] + [(a, b) for a in new for b in new]
    for choice in itertools.product(*[x for s in steps for x in (gap, [(e,) for e in s])], gap):
        edits = [e for c in choice for e in c]
        turns = [e[2] for e in edits if e[2]]
        if WHOLE.fullmatch("".join(r[:1] or "?" for r, _ in turns)):
            found = (sum(e[1] for e in edits), "".join(e[0] for e in edits), turns)
            best = min(best or found, found)
    turns = {t for t, _, _ in rows if t is not None}
    roles = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), best[0], best[1],
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in best[2]).encode()).hexdigest())


def conversations():
    """Made-up turns with every kind of fault."""
    rng = random.Random(4)
    texts = ["Hello.", "Why?", "cut short", "", " \n", None, "Yes! ", "No"]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    out = {None: [(1, "user", "Hi."), (2, "assistant", "Hi.")]}
    for conv in range(40):
        out[conv] = [(None if rng.random() < 0.05 else t * rng.choice([1, 1, 2]), rng.choice(roles), rng.choice(texts)) for t in range(rng.randint(1, 3))]
    return out


@pytest.mark.parametrize("bits", [12, 1])
def test_matches_trying_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(cr, "PIECE_BITS", bits)
    given = conversations()
    rows = [(c, *r, 1) for c, turns in given.items() for r in turns]
    report, turns = cr.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece int"))
    digests = {r.conv_id: r.sha256 for r in cr.conversation_digests(turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, empty)) for r in report.collect()}
    # Rows of one turn and role may come in either order, so only other conversations can be compared.
    clear = {c: t for c, t in given.items() if len({(a, b or " ") for a, b, _ in t}) == len(t)}
    assert len(clear) > 30 and got.keys() == given.keys()
    assert {c: got[c] for c in clear} == {c: brute(t) for c, t in clear.items()}


def test_pieces_agree_with_the_whole():
    rng = random.Random(9)
    for _ in range(300):
        marks = "".join(rng.choice("suaSUAox") for _ in range(rng.randint(1, 12)))
        at = rng.randint(0, len(marks))
        whole = cr.join_pieces([cr.piece_ways(marks)])
        cut = cr.join_pieces([cr.piece_ways(marks[:at]), cr.piece_ways(marks[at:])])
        assert whole[:2] == cut[:2]


def test_one_long_conversation(spark):
    """Half of the rows belong to one conversation, which spreads over many tasks."""
    rows = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, -7, id) as conv_id", "id as turn", "if(id % 4 < 2, 'user', 'assistant') as role", "concat('Row ', id, '.') as text")
    report, turns = cr.repair_conversations(rows)
    assert [tuple(r) for r in report.where("conv_id = -7").collect()] == [(-7, 29_999, 0, 0, 0, 0, 0, "K" * 30_000)]
    assert turns.where("conv_id = -7").count() == 30_000


def test_empty_table(spark):
    report, turns = cr.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and turns.count() == 0 and cr.conversation_digests(turns).count() == 0
