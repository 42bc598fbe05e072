"""Find the cheapest edits that give conversations a sound order of turns.

A sound conversation is empty, or has an optional system turn and then pairs
of a user's and an assistant's turn.  The cheapest edits are a shortest path
through the turns, with what the last kept turn was as its state: a Viterbi
search.  It runs backwards, so that afterwards the path can be followed from
the start and the alphabetically least of equally cheap ones taken.

Long conversations are cut into parts that are searched at the same time.
Each part starts from a guess of what the turns behind it cost, as a vector
over the states.  Fix-up passes rerun parts whose guess was wrong, until no
part's vector changes by more than a constant; constants don't change the
path.  As few different vectors occur, each step of the search is a lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentsignal.llm.batches import saved, text_slices

SPACE = " \t\n\v\f\r"
TRUNCATED, DUPLICATE, BLANK = 1, 2, 3  # a turn's fault; it is stored with the role's number times four
ROLES = "sua"
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}

# States: nothing kept yet, after the system turn, after a user's, after an assistant's.
AFTER_ROLE = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
NEXT = (2, 2, 3, 2)  # state after a turn of whichever role fits
FITTING = ("user", "user", "assistant", "user")
DELETE, REROLE, INSERT, KEEP_TRUNCATED = 2, 1, 5, 5
NEVER = 1 << 20

COSTS = pa.list_(pa.int32())
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

Vector = tuple[int, ...]
#: From a state past one turn: edits, the state after them and what they cost.
Move = tuple[str, int, int]


def with_inserts(costs: list[int], moves: list[Move]) -> tuple[Vector, tuple[Move, ...]]:
    """Allow new turns before each move.  Of equal costs, the least first letter wins: D, I, K, R."""
    for _ in range(2):
        for state, then in enumerate(NEXT):
            more = INSERT + costs[then]
            letters, after, cost = moves[then]
            if more < costs[state] or more == costs[state] and "I" + letters < moves[state][0]:
                costs[state], moves[state] = more, ("I" + letters, after, INSERT + cost)
    least = min(costs)
    return tuple(c - least for c in costs), tuple(moves)


#: What is left to pay at the end of a conversation, and the turns to add there.
END, LAST_MOVES = with_inserts([0, NEVER, NEVER, 0], [("", state, 0) for state in range(4)])


@cache
def step(behind: Vector, kind: int) -> tuple[Vector, tuple[Move, ...]]:
    """The vector before a turn from that behind it, and the best move from each state."""
    role, fault = ROLES[kind >> 2 : (kind >> 2) + 1], kind & 3
    costs, moves = [], []
    for state in range(4):
        ways = [(DELETE + behind[state], "D", state, DELETE)]
        if fault < DUPLICATE:
            extra = KEEP_TRUNCATED * (fault == TRUNCATED)
            if (role, state) in AFTER_ROLE:
                after = AFTER_ROLE[role, state]
                ways.append((extra + behind[after], "K", after, extra))
            ways.append((REROLE + extra + behind[NEXT[state]], "R", NEXT[state], REROLE + extra))
        cost, letter, after, own = min(ways)
        costs.append(cost)
        moves.append((letter, after, own))
    return with_inserts(costs, moves)


def search_back(kinds: bytes, behind: Vector) -> tuple[Vector, list[tuple[Move, ...]]]:
    """The vector before all turns, and the moves at each of them, the last turn's first."""
    path = []
    for kind in reversed(kinds):
        behind, moves = step(behind, kind)
        path.append(moves)
    return behind, path


def exits(kinds: bytes, behind: Vector) -> list[int]:
    """The state after the turns for each state before them."""
    states = [0, 1, 2, 3]
    for moves in reversed(search_back(kinds, behind)[1]):
        states = [moves[s][1] for s in states]
    return states


def kind_of(role: str, text: str, seen: set[tuple[str, str]]) -> int:
    bare = text.rstrip(SPACE)
    fault = BLANK if not bare else DUPLICATE if (role, text) in seen else TRUNCATED if bare[-1] not in ".!?" else 0
    seen.add((role, text))
    return ROLES.find(role[:1] or "?") % 4 << 2 | fault


def ddl(schema: pa.Schema) -> str:
    """The same columns for Spark."""
    names = {pa.int64(): "bigint", pa.int32(): "int", COSTS: "array<int>", TURNS: "array<struct<role: string, text: string>>", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {names.get(f.type, f.type)}" for f in schema)


def records(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def cut_into_parts(turns: DataFrame, part_rows: int, part_bytes: int) -> DataFrame:
    """(conv_id, part, turns, kinds): conversations in order, cut where a part is full or a task ends.

    Parts are numbered in their order.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("turns", TURNS), ("kinds", pa.binary())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        done: list[tuple] = []
        key, turns, kinds, seen, held = None, [], bytearray(), set(), 0

        for batch in text_slices(batches):
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if turns and (conv != key or len(turns) >= part_rows or held >= part_bytes):
                    done.append((key, number, turns, bytes(kinds)))
                    number, turns, kinds, seen, held = number + 1, [], bytearray(), set(), 0
                key = conv
                kinds.append(kind_of(role, text, seen))
                turns.append((role, text))
                held += len(text)
            if done:
                yield records(done, schema)
                done = []
        if turns:
            yield records([(key, number, turns, bytes(kinds))], schema)

    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    rows = turns.select(F.col("conv_id").cast("bigint"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text").mapInArrow(cut, ddl(schema))


def repeats_of_earlier_parts(parts: DataFrame) -> DataFrame:
    """(part, repeats): places of turns that an earlier part of their conversation has already."""
    turns = parts.select("conv_id", "part", F.posexplode("turns").alias("place", "turn"))
    # A part's own repeats are marked already, so each turn counts once a part.
    turns = turns.groupBy("conv_id", "part", F.sha2(F.concat_ws("\0", "turn.role", "turn.text"), 256).alias("turn")).agg(F.min("place").alias("place"))
    first = F.min("part").over(Window.partitionBy("conv_id", "turn"))
    return turns.withColumn("first", first).where("part > first").groupBy("part").agg(F.collect_list("place").alias("repeats"))


def stitch(parts: DataFrame) -> DataFrame:
    """(part, kinds, behind, entry, before, last) of the parts of conversations that have several.

    ``behind`` is what the turns behind the part cost, ``entry`` the state before it,
    ``before`` the kind of the turn before it and ``last`` whether no part follows.
    """
    swept_as = pa.schema([("part", pa.int64()), ("kinds", pa.binary()), ("behind", COSTS), ("start", COSTS)])
    entered = pa.schema([("part", pa.int64()), ("kinds", pa.binary()), ("behind", COSTS), ("entry", pa.int32()), ("before", pa.int32()), ("last", pa.bool_())])

    def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, start = None, None
        for batch in batches:
            rows = []
            for follower, part, kinds, repeats, behind in zip(*(c.to_pylist() for c in batch.columns)):
                if repeats:
                    marked = bytearray(kinds)
                    for place in repeats:
                        if marked[place] & 3 != BLANK:
                            marked[place] = marked[place] & ~3 | DUPLICATE
                    kinds = bytes(marked)
                if follower is not None and follower == last:  # already searched in this pass
                    behind = start
                start = search_back(kinds, tuple(behind))[0]
                last = part
                rows.append((part, kinds, behind, start))
            yield records(rows, swept_as)

    several = parts.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conv_id").alias("id"))
    parts = parts.join(several, parts["conv_id"].eqNullSafe(several["id"])).drop("id")
    in_order = Window.partitionBy("conv_id").orderBy("part")
    places = saved(parts.select("conv_id", "part", "kinds", F.lead("part").over(in_order).alias("follower")).join(repeats_of_earlier_parts(parts), "part", "left"), "conversation-parts")
    end = F.array(*map(F.lit, END)).cast("array<int>")
    found = places.withColumn("behind", end)
    while True:
        back = found.repartitionByRange(F.desc("part")).sortWithinPartitions(F.desc("part"))
        swept = saved(back.select("follower", "part", "kinds", "repeats", "behind").mapInArrow(sweep, ddl(swept_as)), "conversation-costs")
        starts = swept.select(F.col("part").alias("follower"), F.col("start").alias("true_behind"))
        found = places.select("conv_id", "part", "follower", "repeats").join(swept, "part").join(starts, "follower", "left").withColumn("true_behind", F.coalesce("true_behind", end))
        if found.where("behind != true_behind").isEmpty():
            break
        found = found.withColumn("behind", F.col("true_behind"))

    def enter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, before = (), 0, None
        for batch in batches:
            rows = []
            for conv, part, kinds, behind, follower in zip(*(c.to_pylist() for c in batch.columns)):
                if last != (conv,):
                    last, state, before = (conv,), 0, None
                rows.append((part, kinds, behind, state, before, follower is None))
                state, before = exits(kinds, tuple(behind))[state], kinds[-1]
            yield records(rows, entered)

    forward = found.select("conv_id", "part", "kinds", "behind", "follower").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return saved(forward.mapInArrow(enter, ddl(entered)), "conversation-entries")


def repair_conversations(turns: DataFrame, part_rows: int = 10_000, part_bytes: int = 4_000_000) -> DataFrame:
    """The repaired turns and edits of every conversation, in parts that follow each other by number.

    One row per part: conv_id, part, several (whether the conversation has more
    parts), repaired (its turns), audit (a letter per edit: Keep, Rerole, Delete,
    Insert), cost, and how many turns are blank, duplicate or truncated and how many
    neighbours illegal.  Needs columns conv_id, turn, role and text.  A null text is
    blank and a null role fits nowhere; null turns come first, and equal ones in order
    of role and text.  Rows with a null conv_id are one conversation.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("part", pa.int64()), ("several", pa.bool_()), ("repaired", TURNS), ("audit", pa.string()),
        *((c, pa.int64()) for c in ("cost", "blank", "duplicate", "truncated", "illegal")),
    ])

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, part, own, kinds, stitched, behind, state, before, last in zip(*(c.to_pylist() for c in batch.columns)):
                kinds = stitched or kinds
                audit, repaired, cost = [], [], 0
                path = search_back(kinds, tuple(behind or END))[1][::-1]
                for turn, moves in zip([*own, None], [*path, LAST_MOVES] if last else path):
                    letters, after, more = moves[state]
                    for letter in letters:
                        if letter == "K":
                            repaired.append(turn)
                        elif letter != "D":
                            repaired.append({"role": FITTING[state], "text": turn["text"] if letter == "R" else ""})
                        if letter == "I":
                            state = NEXT[state]
                    audit.append(letters)
                    state, cost = after, cost + more
                faults = [k & 3 for k in kinds]
                initials = [(ROLES + "?")[k >> 2] for k in (kinds if before is None else [before, *kinds])]
                illegal = sum(pair not in LEGAL for pair in zip(initials, initials[1:]))
                rows.append((conv, part, stitched is not None, repaired, "".join(audit), cost, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal))
            yield records(rows, schema)

    parts = saved(cut_into_parts(turns, part_rows, part_bytes), "conversations")
    stitched = stitch(parts)
    last = F.coalesce("last", F.lit(True)).alias("last")
    rows = parts.join(stitched.withColumnRenamed("kinds", "stitched"), "part", "left")
    return rows.select("conv_id", "part", "turns", "kinds", "stitched", "behind", F.coalesce("entry", F.lit(0)), "before", last).mapInArrow(edit, ddl(schema))


def turn_gaps(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps): turn numbers missing between a conversation's first and last."""
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.coalesce(gaps, F.lit(0)).alias("gaps"))


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its counts, cost, audit and repaired_sha256.

    The digest is over the repaired turns as ``role:text``, joined by newlines.
    """
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    text = F.array_join(F.transform("repaired", lambda t: F.concat_ws(":", t["role"], t["text"])), "\n")
    rows = repaired.withColumn("text", text)
    whole = rows.where("not several").select("conv_id", *counts, "audit", F.sha2("text", 256).alias("repaired_sha256"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A conversation's text passes through its digest part by part and is never held whole."""
        rows = (row for batch in text_slices(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv, parts in groupby(rows, key=lambda row: row[0]):
            state, begun = hashlib.sha256(), False
            for _, turns, text in parts:
                if turns:
                    state.update((("\n" if begun else "") + text).encode())
                    begun = True
            yield pa.RecordBatch.from_pydict({"id": pa.array([conv], pa.int64()), "repaired_sha256": pa.array([state.hexdigest()])})

    several = rows.where("several")
    digests = several.select("conv_id", "part", F.size("repaired").alias("turns"), "text").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    digests = digests.select("conv_id", "turns", "text").mapInArrow(digest, "id bigint, repaired_sha256 string")
    audit = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "audit"))), lambda p: p["audit"]), "")
    sums = several.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in counts), audit.alias("audit"))
    return whole.union(sums.join(digests, sums["conv_id"].eqNullSafe(digests["id"])).select(whole.columns))
