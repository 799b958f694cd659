"""Cheapest repair of conversations whose turns were lost, repeated, cut off or mislabelled.

A good conversation may open with a system turn, and then user and assistant turns
alternate, the assistant having the last word. Turns are kept, deleted or given another
role, and empty turns inserted, each at a price; the cheapest way is a Viterbi path over
what the last turn was.

Turns are put in order once, and cut into chunks of about equal size. A conversation
may go on over many of them, so its path is found in parallel by rank convergence:

1. Each chunk works back from its last turn, guessing that its conversation ends there.
   It keeps the costs of going on from each state at its first turn.
2. Where the conversation goes on, the guess is replaced by the next chunk's costs and
   the work repeated, but only until costs differ from the guessed ones by a constant:
   from there on every choice is the same. This is repeated until no chunk changes.
3. With all costs known, chunks find where their paths lead from each state. Stitched
   together, these tell every chunk its state at the start, and it writes out the edits.

Of equally cheap repairs that with the first audit string in ASCII order counts. It has
a letter for each edit: K keep, R another role, D delete, I insert.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicload.sources.publish import written

# Turns in a chunk.
CHUNK = 200_000
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

# States: no turn yet, or the last one was of the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FINISHING = ("", "II", "I", "")  # turns missing at the end
Costs = tuple[int, ...]
END: Costs = tuple(INSERT * len(f) for f in FINISHING)

_SPACE = " \t\n\x0b\x0c\r"
_OUTCOME = pa.list_(pa.struct([("role", pa.string()), ("own", pa.bool_())]))


@cache
def _turn(initial: str, fault: str | None, after: Costs) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """Costs before a turn from those after it, both less their minimum, and the edits and next state for each state."""
    extra = TRUNCATED if fault == "truncated" else 0

    def choices(state: int) -> Iterator[tuple[str, int, int]]:
        yield "D", DELETE + after[state], state
        if fault not in ("blank", "duplicate"):
            follows = FOLLOWING[state]
            if initial == "s" and state == NOTHING:
                yield "K", extra + after[SYSTEM], SYSTEM
            elif initial == ROLES[follows][0]:
                yield "K", extra + after[follows], follows
            yield "R", REROLE + extra + after[follows], follows

    before = [min(cost for _, cost, _ in choices(state)) for state in range(4)]
    for _ in range(3):
        before = [min(before[s], INSERT + before[FOLLOWING[s]]) for s in range(4)]
    paths = []
    for state in range(4):
        edits = ""
        while not edits or edits[-1] == "I":
            found = [(edit, to) for edit, cost, to in choices(state) if cost == before[state]]
            if INSERT + before[FOLLOWING[state]] == before[state]:
                found.append(("I", FOLLOWING[state]))
            edit, state = min(found)
            edits += edit
        paths.append((edits, state))
    return tuple(b - min(before) for b in before), tuple(paths)


@cache
def _outcome(edits: str, state: int, initial: str) -> list[dict]:
    """Turns that edits leave: their role (None: as it was), and whether they have the text of the turn."""
    out = []
    for edit in edits:
        if edit != "D":
            state = SYSTEM if edit == "K" and initial == "s" else FOLLOWING[state]
            out.append({"role": None if edit == "K" else ROLES[state], "own": edit != "I"})
    return out


class _Chunk:
    """The turns of one chunk, in order."""

    def __init__(self, turns: pa.Table):
        self.turns = turns.sort_by("place")
        self.of, self.initials, self.faults = (self.turns.column(c).to_pylist() for c in ("conv_id", "initial", "fault"))
        self.number = self.turns.column("chunk")[0].as_py()

    def starts(self) -> list[int]:
        """Places of the first turns of conversations or their parts."""
        return [i for i in range(len(self.of)) if i == 0 or self.of[i] != self.of[i - 1]]

    def costs(self, first: int, end: int, after: Costs) -> list[Costs]:
        """Costs after each turn from ``first`` to ``end``, led by those before all."""
        out = [after]
        for i in range(end - 1, first - 1, -1):
            out.append(_turn(self.initials[i], self.faults[i], out[-1])[0])
        return out[::-1]

    def path(self, first: int, costs: list[Costs], state: int) -> tuple[list[str], list[int]]:
        """Edits of each turn, and the states before each and after the last."""
        edits, states = [], [state]
        for i, after in enumerate(costs[1:], first):
            edit, state = _turn(self.initials[i], self.faults[i], after)[1][state]
            edits.append(edit)
            states.append(state)
        return edits, states


def _by_chunk(marked: DataFrame, work: Callable[[_Chunk], pa.Table], schema: str) -> DataFrame:
    return marked.groupBy("chunk").applyInArrow(lambda turns: work(_Chunk(turns)), schema)


def order_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) written in order, with their ``place`` in it, ``chunk`` and ``fault``.

    Turns without a number come first; those that share one are ordered by role and
    text. NULL roles and texts are one space. The first fault that holds counts:
    blank (no visible character), duplicate (role and text were there before in the
    conversation) or truncated (no full stop, exclamation or question mark at the end).
    """
    chunks = turns.count() // CHUNK + 1
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    # The row number lets a range end between equal turns.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 64), F.xxhash64("text"), "row"]
    placed = written(
        rows.repartitionByRange(chunks, *order).sortWithinPartitions(*order)
        .select("conv_id", "turn", "role", "text", F.spark_partition_id().alias("chunk"), F.monotonically_increasing_id().alias("place")), "turns")
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    first = placed.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return placed.join(first, "place", "left").withColumn("fault", fault).drop("new")


def _stitch(marked: DataFrame) -> dict[int, tuple[Costs, int, str | None]]:
    """For each chunk the costs after its last turn, its state at the start, and the initial before it if its conversation began earlier.

    One small row per chunk comes to the driver.
    """
    def guess(chunk: _Chunk) -> pa.Table:
        starts = chunk.starts()
        before = chunk.costs(0, [*starts, len(chunk.of)][1], END)[0]
        return pa.table({"chunk": pa.array([chunk.number], "int32"), "first": chunk.turns.column("conv_id").slice(0, 1),
                         "last": chunk.turns.column("conv_id").slice(len(chunk.of) - 1), "one": [len(starts) == 1],
                         "initial": [chunk.initials[-1]], "before": pa.array([before], pa.list_(pa.int32()))})

    kind = marked.schema["conv_id"].dataType.simpleString()
    about = sorted(_by_chunk(marked, guess, f"chunk int, first {kind}, last {kind}, one boolean, initial string, before array<int>").collect())
    goes_on = [a.last == b.first for a, b in zip(about, about[1:])] + [False]
    before = [tuple(a.before) for a in about]
    assumed = [END] * len(about)

    def after(i: int) -> Costs:
        return before[i + 1] if goes_on[i] else END

    # Only where one conversation fills a chunk does what follows it matter to what precedes it.
    while stale := {about[i].chunk: (assumed[i], after(i)) for i in range(len(about)) if about[i].one and after(i) != assumed[i]}:
        def fix(chunk: _Chunk, stale=stale) -> pa.Table:
            old, new = stale[chunk.number]
            i = len(chunk.of)
            while i and old != new:
                i -= 1
                old, new = (_turn(chunk.initials[i], chunk.faults[i], costs)[0] for costs in (old, new))
            changed = None if old == new else list(new)
            return pa.table({"chunk": pa.array([chunk.number], "int32"), "before": pa.array([changed], pa.list_(pa.int32()))})

        found = dict(_by_chunk(marked.where(F.col("chunk").isin(list(stale))), fix, "chunk int, before array<int>").collect())
        for i, a in enumerate(about):
            if a.chunk in stale:
                assumed[i] = stale[a.chunk][1]
                before[i] = tuple(found[a.chunk] or before[i])

    known = {a.chunk: after(i) for i, a in enumerate(about)}

    def lead(chunk: _Chunk) -> pa.Table:
        first = chunk.starts()[-1]
        costs = chunk.costs(first, len(chunk.of), known[chunk.number])
        ends = [chunk.path(first, costs, state)[1][-1] for state in (range(4) if first == 0 else [NOTHING] * 4)]
        return pa.table({"chunk": pa.array([chunk.number], "int32"), "ends": pa.array([ends], pa.list_(pa.int32()))})

    open_ended = [a.chunk for a, more in zip(about, goes_on) if more]
    ends = dict(_by_chunk(marked.where(F.col("chunk").isin(open_ended)), lead, "chunk int, ends array<int>").collect()) if open_ended else {}
    out, state, initial = {}, NOTHING, None
    for a, more in zip(about, goes_on):
        out[a.chunk] = known[a.chunk], state, initial
        state, initial = (ends[a.chunk][state], a.initial) if more else (NOTHING, None)
    return out


def plan_repair(ordered: DataFrame) -> DataFrame:
    """The edits of each turn that ``order_turns`` returned.

    Returns conv_id, place, edits (of this turn, and of turns inserted around it), cost,
    illegal (whether its role can't follow the one before), turns (what the edits leave:
    role, NULL if unchanged, and whether it has the turn's own text), and audit: at the
    first turn that a chunk has of a conversation, the edits of all it has.
    """
    marked = written(ordered.select("conv_id", "chunk", "place", F.substring("role", 1, 1).alias("initial"), "fault"), "turns")
    stitched = _stitch(marked)
    last = max(stitched, default=0)

    def edit(chunk: _Chunk) -> pa.Table:
        after, state, previous = stitched[chunk.number]
        starts = chunk.starts()
        more = chunk.number != last and stitched[min(c for c in stitched if c > chunk.number)][2] is not None
        edits, audits, illegal, patterns, which = [], [], [], {}, []
        for first, end in zip(starts, [*starts[1:], len(chunk.of)]):
            ends_here = end < len(chunk.of) or not more
            own, states = chunk.path(first, chunk.costs(first, end, END if ends_here else after), NOTHING if first else state)
            if ends_here:
                own[-1] += FINISHING[states[-1]]
            edits += own
            audits += ["".join(own)] + [None] * (end - first - 1)
            for i, e, s in zip(range(first, end), own, states):
                before = chunk.initials[i - 1] if i > first else None if first else previous
                illegal.append(before is not None and before + chunk.initials[i] not in ("su", "ua", "au"))
                which.append(patterns.setdefault((e, s, chunk.initials[i]), len(patterns)))
        price = {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}
        cost = [sum(map(price.get, e)) + TRUNCATED * (f == "truncated" and "D" not in e) for e, f in zip(edits, chunk.faults)]
        return pa.table({
            "conv_id": chunk.turns.column("conv_id"), "place": chunk.turns.column("place"), "edits": edits, "cost": pa.array(cost, "int64"),
            "illegal": illegal, "turns": pa.array([_outcome(*p) for p in patterns], _OUTCOME).take(pa.array(which, "int64")),
            "audit": pa.array(audits, "string")})

    kind = marked.schema["conv_id"].dataType.simpleString()
    return _by_chunk(marked, edit, f"conv_id {kind}, place bigint, edits string, cost bigint, illegal boolean, "
                                   "turns array<struct<role string, own boolean>>, audit string")


def repaired_turns(ordered: DataFrame, plan: DataFrame) -> DataFrame:
    """The conversations after repair: conv_id, place and part (their order), role and text."""
    return (
        ordered.select("place", F.col("role").alias("was"), "text").join(plan.select("conv_id", "place", "turns"), "place")
        .select("conv_id", "place", "was", "text", F.posexplode("turns").alias("part", "turn"))
        .select("conv_id", "place", "part", F.coalesce("turn.role", "was").alias("role"), F.when(F.col("turn.own"), F.col("text")).otherwise("").alias("text")))


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines. A conversation is one stream, but never in memory as a whole."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, found, current = [], [], None
        for batch in batches:
            for name, line in zip(batch.column("conv_id"), batch.column("line").to_pylist()):
                if current is None or name != names[-1]:
                    if current:
                        found.append(current.hexdigest())
                    names.append(name)
                    current = hashlib.sha256(line.encode())
                else:
                    current.update(b"\n" + line.encode())
            if len(found) > 10_000:
                yield pa.record_batch({"conv_id": pa.array([n.as_py() for n in names[:-1]], batch.schema.field("conv_id").type), "sha256": found})
                names, found = names[-1:], []
        if current:
            found.append(current.hexdigest())
            yield pa.record_batch({"conv_id": pa.array([n.as_py() for n in names], names[0].type), "sha256": found})

    kind = repaired.schema["conv_id"].dataType.simpleString()
    lines = repaired.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").mapInArrow(digest, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; ``conversations`` the conv_ids to report,
    also those that have lost all turns. Returns conv_id, gaps (numbers missing between
    turns), blank, duplicate and truncated (turns by first fault), illegal (turns whose
    role can't follow the one before), cost, audit and repaired_sha256 (of the repaired
    ``role:text`` lines). Without turns all is 0 or empty. Turns without a conv_id are
    repaired as one conversation, and reported if asked for.
    """
    ordered = order_turns(turns)
    ordered = written(ordered, "turns")
    plan = written(plan_repair(ordered), "repair")
    kinds = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    found = ordered.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"), *kinds)
    audits = F.array_sort(F.collect_list(F.when(F.col("audit").isNotNull(), F.struct("place", "audit"))))
    edited = plan.groupBy("conv_id").agg(
        F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(audits["audit"], "").alias("audit"))
    out = conversations.select("conv_id").distinct()
    for part in (found, edited, _digests(repaired_turns(ordered, plan))):
        part = part.withColumnRenamed("conv_id", "name")
        out = out.join(part, out["conv_id"].eqNullSafe(part["name"]), "left").drop("name")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                      F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
