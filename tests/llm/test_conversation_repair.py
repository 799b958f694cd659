"""Repairs against a search of all edits, with conversations that span many chunks."""

import hashlib
import heapq
import random
from itertools import count

import pytest

from civicload.llm import conversation_repair

SPACE = " \t\n\x0b\x0c\r"


def _faults(rows):
    seen, out = set(), []
    for role, text in rows:
        last = text.rstrip(SPACE)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _cheapest(rows, faults):
    """The cheapest edits, the least audit first, by trying all from the cheapest on."""
    number = count()
    waiting, done = [(0, "", next(number), 0, "", [])], set()
    while True:
        cost, audit, _, i, before, out = heapq.heappop(waiting)
        if i == len(rows) and before in ("", "a"):
            return cost, audit, out
        if (i, before) in done:
            continue
        done.add((i, before))
        follows = {"": "u", "s": "u", "u": "a", "a": "u"}[before]
        role = {"u": "user", "a": "assistant"}[follows]
        heapq.heappush(waiting, (cost + 2, audit + "I", next(number), i, follows, out + [role + ":"]))
        if i < len(rows):
            own, text = rows[i]
            heapq.heappush(waiting, (cost + 3, audit + "D", next(number), i + 1, before, out))
            if faults[i] not in ("blank", "duplicate"):
                more = cost + (faults[i] == "truncated")
                if own[:1] == follows or (own[:1] == "s" and not before):
                    heapq.heappush(waiting, (more, audit + "K", next(number), i + 1, own[:1], out + [f"{own}:{text}"]))
                heapq.heappush(waiting, (more + 2, audit + "R", next(number), i + 1, follows, out + [f"{role}:{text}"]))


def _expected(turns):
    turns = [(n, " " if role is None else role, " " if text is None else text) for n, role, text in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    rows = [t[1:] for t in turns]
    faults = _faults(rows)
    cost, audit, out = _cheapest(rows, faults)
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("chunk", [3, 40, 200_000])
def test_repairs_equal_trying_all_edits(spark, monkeypatch, chunk):
    """Turns made up for this test."""
    monkeypatch.setattr(conversation_repair, "CHUNK", chunk)
    pick = random.Random(8)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    talks = {}
    for name in range(60 if chunk > 3 else 12):
        turns = []
        for n in range(pick.choice([0, 1, 2, 5, 9]) if name else 90 if chunk > 3 else 25):
            role = pick.choice(roles) if pick.random() < 0.4 else ["user", "assistant"][n % 2]
            text = pick.choice([f"Line {n}.", f"line {n}", "Yes!", "", " \n", None, f"No? {n} \t"])
            turns += [(None if pick.random() < 0.05 else n * pick.choice([1, 1, 2]), role, text)] * pick.choice([1, 1, 1, 2])
        talks[name] = turns
    rows = [(name, *t, 0) for name, turns in talks.items() for t in turns]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chunk int")
    got = conversation_repair.repair_report(table, spark.createDataFrame([(n,) for n in talks], "conv_id long")).collect()
    want = {n: _expected(t) for n, t in talks.items()}
    for r in got:
        assert tuple(r[1:]) == want[r[0]], talks[r[0]]


def test_no_turns(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    got = conversation_repair.repair_report(table, spark.createDataFrame([(5,), (None,)], "conv_id long")).collect()
    assert {tuple(r) for r in got} == {(n, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()) for n in (5, None)}
