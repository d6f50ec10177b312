"""Repair of broken dialogues by the cheapest edits.

A sound dialogue has an optional system turn, then turns of user and assistant by
turns, ending with the assistant. Turns may be kept, given another role, deleted, or
put in empty. The edits of a dialogue are arcs of a lattice: a node says how many
turns are settled and what was said last, and a path to the end is a repair.

The shortest path is found by auction: a path grows along the arcs that its nodes'
prices call for, and draws back where a price was too low, which raises it. At the end
every shortest path consists of arcs whose cost is the difference of two prices.
Of those paths, the one whose edits come first in the alphabet is taken.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: What was said last: nothing, the system turn, a user's turn, an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Where a dialogue may go on from each of them, by the first letter of the next role.
_AFTER = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Dialogues are solved from the end in blocks of so many turns; equal blocks are solved once.
BLOCK_TURNS = 8

Arc = tuple[str, int, int]  # edit, cost, next node


def _arcs(turns: str, last: bool) -> list[list[Arc]]:
    """The arcs of a block's lattice. Node 4 * i + s: i turns are settled and s was said last.

    A turn is the first letter of its role, in capitals if the turn is truncated, or "-" if it
    has to go. The nodes after the last turn have no arcs, except at the dialogue's end.
    """
    arcs: list[list[Arc]] = []
    for i, turn in enumerate(turns + " " * last):
        for said, after in enumerate(_AFTER):
            spoken = next(s for s in after.values() if s in _ROLES)
            node = [(INSERT, INSERT_COST, 4 * i + spoken)]
            if turn != " ":
                extra = TRUNCATED_COST * turn.isupper()
                node.append((DELETE, DELETE_COST, 4 * i + 4 + said))
                if turn != "-":
                    node.append((REROLE, REROLE_COST + extra, 4 * i + 4 + spoken))
                if turn.lower() in after:
                    node.append((KEEP, extra, 4 * i + 4 + after[turn.lower()]))
            elif said in (NOTHING, ASSISTANT):
                node.append(("", 0, 4 * i + 4))
            arcs.append(node)
    return arcs


def _auction(arcs: list[list[Arc]], prices: list[int], origin: int) -> None:
    """Raises the prices until that of ``origin`` is its distance from the end.

    Nodes without arcs keep their price. No price may exceed an arc's cost plus the
    price at its other end, which stays true throughout.
    """
    path = [origin]
    while path[-1] < len(arcs):
        node = path[-1]
        best, nearest = min((cost + prices[other], other) for _, cost, other in arcs[node])
        if prices[node] < best:
            prices[node] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(nearest)


@lru_cache(maxsize=50_000)
def _solved(turns: str, ends: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """A block's distances from each of its first four nodes, and the best edits with what is said last then.

    ``ends`` holds the distances after the block; empty at the end of the dialogue.
    """
    arcs = _arcs(turns, not ends)
    prices = [min(ends, default=0)] * len(arcs) + list(ends or [0])
    for origin in range(4):
        _auction(arcs, prices, origin)
    # Edits from each node to the block's end along tight arcs; nodes whose price is too low have none.
    edits: dict[int, tuple[str, int]] = {len(arcs) + k: ("", k) for k in range(len(ends) or 1)}
    for i in range(len(arcs) - 4, -1, -4):
        for node in sorted(range(i, i + 4), key=prices.__getitem__):
            tight = [(edit, other) for edit, cost, other in arcs[node] if other in edits and prices[node] == cost + prices[other]]
            if tight:
                edit, other = min(tight)  # a node has one arc for each kind of edit
                edits[node] = (edit + edits[other][0], edits[other][1])
    return tuple(prices[:4]), tuple(edits[k] for k in range(4))


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost of a dialogue's repair, and its edits as letters, for turns written as in ``_arcs``."""
    blocks, ends, cost = [], (), 0
    whole = len(turns) // BLOCK_TURNS * BLOCK_TURNS
    for start in range(whole, -1, -BLOCK_TURNS):
        ends, edits = _solved(turns[start:start + BLOCK_TURNS], ends)
        cost, ends = cost + min(ends), tuple(x - min(ends) for x in ends)
        blocks.append(edits)
    audit, said = [], NOTHING
    for edits in reversed(blocks):
        letters, said = edits[said]
        audit.append(letters)
    return cost + ends[NOTHING], "".join(audit)


def _spoken(audit: str, turns: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn of the repaired dialogue, its place before (None: put in) and its new role (None: as before)."""
    places, roles, place, said = [], [], 0, NOTHING
    for edit in audit:
        place += edit != INSERT
        if edit == DELETE:
            continue
        said = _AFTER[said][turns[place - 1].lower()] if edit == KEEP else next(s for s in _AFTER[said].values() if s in _ROLES)
        places.append(None if edit == INSERT else place)
        roles.append(None if edit == KEEP else _ROLES[said])
    return places, roles


def examined(turns: DataFrame) -> DataFrame:
    """All ``turns`` (conv_id, turn, role, text) in order, with the first fault of each.

    Returns dialogue (a struct of conv_id, which unlike it is never null), place (from 1),
    turn, role, text, and fault: "blank" for a text of white space, "duplicate" if the
    dialogue had the same role and text before, "truncated" if it doesn't end a sentence.

    Turns without a number come first; equal numbers are ordered by role and text. A null
    role or text is empty. A dialogue is ordered by one task, as a stream.
    """
    rows = turns.select(F.struct("conv_id").alias("dialogue"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("dialogue")
    order = [F.col("turn").asc_nulls_first(), "role", "text", "again"]
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    again = F.row_number().over(Window.partitionBy("dialogue", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(said == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.withColumn("again", again).withColumn("place", F.row_number().over(Window.partitionBy("dialogue").orderBy(*order)))
            .select("dialogue", "place", "turn", "role", "text", fault.alias("fault")))


def _symbol(role: Column, fault: Column) -> Column:
    letter = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(letter)).otherwise(letter)


def audited(rows: DataFrame) -> DataFrame:
    """One row for each dialogue of ``examined`` turns: what is wrong with it, and its cheapest repair.

    gaps counts missing turn numbers, illegal the neighbouring turns whose roles may not
    follow each other, blank, duplicate and truncated the faulty turns. cost and audit
    describe the edits: K(eep), R(ole changed), D(elete), I(nsert). ``turns`` holds a letter
    for each turn, so a dialogue takes a few bytes a turn in memory.
    """
    before = Window.partitionBy("dialogue").orderBy("place")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(before), initial)
    number = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(before))
    letters = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    found = rows.select("dialogue", "place", "turn", "fault", _symbol(F.col("role"), F.col("fault")).alias("symbol"),
                        (~pair.isin("su", "ua", "au")).alias("clash"), number.alias("number")).groupBy("dialogue").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("number"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("clash").alias("illegal"), F.array_join(F.transform(letters, lambda x: x["symbol"]), "").alias("turns"))

    def solve(turns: pa.Array) -> pa.Array:
        found = [cheapest_edits(x) for x in turns.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())],
                                          ["cost", "audit"])

    return found.withColumn("edits", F.arrow_udf(solve, "cost long, audit string")("turns")).select(
        "dialogue", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit", "turns")


def repaired(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired dialogues: conv_id, place, role, text. Turns that were put in have an empty text."""
    def spoken(audit: pa.Array, turns: pa.Array) -> pa.Array:
        found = [_spoken(a, t) for a, t in zip(audit.to_pylist(), turns.to_pylist())]
        return pa.array([[{"source": s, "spoken_by": r} for s, r in zip(*x)] for x in found],
                        pa.list_(pa.struct([("source", pa.int32()), ("spoken_by", pa.string())])))

    plan = audits.select("dialogue", F.posexplode(
        F.arrow_udf(spoken, "array<struct<source int, spoken_by string>>")("audit", "turns")).alias("at", "edit")).select(
        "dialogue", (F.col("at") + 1).alias("place"), "edit.*")
    texts = rows.select("dialogue", F.col("place").alias("source"), "role", "text")
    return plan.join(texts, ["dialogue", "source"], "left").select(
        "dialogue.conv_id", "place", F.coalesce("spoken_by", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
