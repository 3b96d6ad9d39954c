"""Repairing the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Roles are told apart by their first letter.
Turns may be kept, given the other role, deleted, or inserted.  States of a
partly repaired conversation and the edits between them form a lattice with
four states per turn; its shortest path is searched from both ends at once.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
SPACES = " \t\n\x0b\x0c\r"

# What a repaired conversation ends with so far: nothing, or a turn of this role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
COMPLETE = (NOTHING, ASSISTANT)
# The state after one more user or assistant turn, whichever may come next.
NEXT_TURN = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
FAR = 2**62

# A turn is read as its role (0 for any other role), plus these marks.
TRUNCATED, UNUSABLE = 4, 8
Arc = tuple[str, int, int]


def turn_arcs(code: int, state: int) -> list[Arc]:
    """Edits that use up a turn in this state, as (edit, next state, cost), by edit letter."""
    arcs = [(DELETE, state, DELETE_COST)]
    if code & UNUSABLE:
        return arcs
    role, extra = code & 3, TRUNCATED_COST if code & TRUNCATED else 0
    if role and (role == NEXT_TURN[state] or (role == SYSTEM and state == NOTHING)):
        arcs.append((KEEP, role, extra))
    return [*arcs, (REROLE, NEXT_TURN[state], REROLE_COST + extra)]


ARCS = [[turn_arcs(code, state) for state in range(STATES)] for code in range(16)]
ARCS_BACK = [[[(edit, start, cost) for start in range(STATES) for edit, end, cost in ARCS[code][start] if end == state] for state in range(STATES)] for code in range(16)]
INSERTS_BACK = [[start for start in range(STATES) if NEXT_TURN[start] == state] for state in range(STATES)]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Least cost of a repair, and the edits of the first such repair in letter order.

    A node of the lattice is 4 x turns used up + state.  The search from the
    start and the one from the end take turns, the nearer one first, until no
    unseen path can be as cheap as the best one; so every cheapest path has a
    node that both have reached at its true distance.  The letters are then
    chosen one by one among edges of cheapest paths.  Memory and time grow in
    proportion to the turns, apart from the heaps' logarithm.
    """
    turns = len(codes)
    last = STATES * turns

    def leaving(node: int) -> Iterator[Arc]:
        state = node % STATES
        insert = (INSERT, node - state + NEXT_TURN[state], INSERT_COST)
        if node >= last:
            return iter((insert,))
        delete, *others = ((edit, node - state + STATES + end, cost) for edit, end, cost in ARCS[codes[node // STATES]][state])
        return iter((delete, insert, *others))

    def entering(node: int) -> Iterator[Arc]:
        state = node % STATES
        for start in INSERTS_BACK[state]:
            yield INSERT, node - state + start, INSERT_COST
        if node >= STATES:
            for edit, start, cost in ARCS_BACK[codes[node // STATES - 1]][state]:
                yield edit, node - state - STATES + start, cost

    ahead, behind = array("q", [FAR]) * (last + STATES), array("q", [FAR]) * (last + STATES)
    ahead[0] = 0
    for state in COMPLETE:
        behind[last + state] = 0
    sides = [([(0, 0)], ahead, behind, leaving), ([(0, last + state) for state in COMPLETE], behind, ahead, entering)]
    best = ahead[0] + behind[0]
    while sides[0][0] and sides[1][0] and sides[0][0][0][0] + sides[1][0][0][0] <= best:
        heap, reached, other, arcs = min(sides, key=lambda side: side[0][0][0])
        distance, node = heapq.heappop(heap)
        if distance > reached[node]:
            continue
        for _, neighbour, cost in arcs(node):
            if distance + cost < reached[neighbour]:
                reached[neighbour] = distance + cost
                heapq.heappush(heap, (distance + cost, neighbour))
                best = min(best, distance + cost + other[neighbour])

    # Nodes met by both searches on a cheapest path, and those before them on one.
    leads = bytearray(len(ahead))
    open_nodes = [node for node in range(len(ahead)) if ahead[node] + behind[node] == best]
    for node in open_nodes:
        leads[node] = 1
    while open_nodes:
        node = open_nodes.pop()
        for _, before, cost in entering(node):
            if not leads[before] and ahead[before] + cost == ahead[node]:
                leads[before] = 1
                open_nodes.append(before)

    edits, node, spent = [], 0, 0
    while node < last or node - last not in COMPLETE or spent < best:
        edit, node, cost = next(
            arc for arc in leaving(node)
            if (leads[arc[1]] and spent + arc[2] == ahead[arc[1]]) or spent + arc[2] + behind[arc[1]] == best
        )
        edits.append(edit)
        spent += cost
    return best, "".join(edits)


@dataclass
class Findings:
    """What is wrong with one conversation, and the edits that repair it."""

    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0
    audit: str = ""


def examine(outline: Iterator[tuple]) -> Findings:
    """Count the faults of a conversation from (turn, role number, blank, ended, digest) of its turns, and plan its repair."""
    found, codes, seen = Findings(), bytearray(), set()
    first = last = before = None
    numbers = 0
    for turn, role, blank, ended, digest in outline:
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        if before is not None and (before, role) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)):
            found.illegal += 1
        before = role
        if blank:
            found.blank += 1
            codes.append(role | UNUSABLE)
        elif digest in seen:
            found.duplicate += 1
            codes.append(role | UNUSABLE)
        elif not ended:
            found.truncated += 1
            codes.append(role | TRUNCATED)
        else:
            codes.append(role)
        seen.add(digest)
    if numbers:
        found.gaps = last - first + 1 - numbers
    found.cost, found.audit = cheapest_edits(bytes(codes))
    return found


def apply_edits(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """The repaired turns as (edit, role, text), from the edits and the original (role, text)."""
    state = NOTHING
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit == KEEP:
            state = role_number(role)
        else:
            state = NEXT_TURN[state]
            role = ROLE_NAMES[state]
        yield edit, role, text


def role_number(role: str) -> int:
    return "?sua".find(role[:1]) if role else 0


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns twice in a row: first their outline without texts, then the texts.

    So a task can plan a repair and then carry it out while it holds a few
    bytes per turn, however long the texts are.
    """
    text, role = F.coalesce(F.col("text"), F.lit("")), F.coalesce(F.col("role"), F.lit(""))
    trimmed = F.rtrim(text, F.lit(SPACES))
    nothing = F.lit(None).cast("string")
    number: Column = F.instr(F.lit("sua"), F.substring(role, 1, 1))
    own = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.when(role == "", 0).otherwise(number).cast("int").alias("number"),
        (trimmed == "").alias("blank"), F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("ended"),
        F.substring(text, 1, 32).alias("opening"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
    )
    rest = ["number", "blank", "ended", "opening", "digest"]
    both = own.select("conv_id", F.lit(0).alias("pass"), "turn", "role", nothing.alias("text"), *rest).unionAll(
        own.select("conv_id", F.lit(1).alias("pass"), "turn", "role", "text", *rest)
    )
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "pass", F.col("turn").asc_nulls_first(), "role", "opening", "digest")


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Findings, Iterator[tuple[str, str, str]]]]:
    """(conv_id, findings, repaired turns) of each conversation; read its turns before taking the next one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, own in itertools.groupby(rows, key=itemgetter(0)):
        passes = itertools.groupby(own, key=itemgetter(1))
        found = examine((turn, number, blank, ended, digest) for _, _, turn, _, _, number, blank, ended, _, digest in next(passes)[1])
        yield conv_id, found, apply_edits(found.audit, ((row[3], row[4]) for row in next(passes)[1]))


def _batched(schema: pa.Schema, rows: Iterator[tuple], size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Record batches of at most 10,000 rows or about 8 MB."""
    held, held_size = [], 0
    for row in rows:
        held.append(row)
        held_size += size(row)
        if len(held) == 10_000 or held_size > 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, held_size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _map_repairs(turns: DataFrame, columns: str, rows_of: Callable[..., Iterator[tuple]], size: Callable[[tuple], int]) -> DataFrame:
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = {"string": pa.string(), "long": pa.int64()}
        fields = [("conv_id", first.schema.field(0).type)] + [(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))]
        found = (row for repair in _repairs(itertools.chain([first], batches)) for row in rows_of(*repair))
        yield from _batched(pa.schema(fields), found, size)

    return _ordered_turns(turns).mapInArrow(run, f"conv_id {id_type}, {columns}")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: conv_id, place (from 1), edit, role, text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are taken in order of turn, nulls first; ties go by role, then by the
    text's first 32 characters, then by a digest.  Null roles and texts are
    empty.  A text without anything but spaces is blank; one whose role and
    text came earlier is a duplicate; one that doesn't end in ``.``, ``!`` or
    ``?`` is truncated.  Blank and duplicate turns go.  Keeping a turn is free,
    another role costs 1, deleting 2, inserting an empty turn 5, and a
    truncated turn that stays 5 more.  Of equally cheap repairs, the one whose
    edit letters (K, R, D, I) sort first is taken.
    """

    def rows_of(conv_id, found, repaired):
        for place, (edit, role, text) in enumerate(repaired, 1):
            yield conv_id, place, edit, role, text

    return _map_repairs(turns, "place long, edit string, role string, text string", rows_of, lambda row: len(row[4]))


def report_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the repair's cost and edits, and a digest of the repaired turns.

    Faults and edits are those of :func:`repair_turns`.  ``gaps`` counts turn
    numbers missing between the first and the last, ``illegal`` the neighbours
    whose roles may not follow each other, and ``repaired_sha256`` digests the
    repaired turns as ``role:text`` lines.  ``conversations`` (conv_id) may
    list conversations that have lost all turns; they need no repair.
    """

    def rows_of(conv_id, found, repaired):
        digest = hashlib.sha256()
        for number, (_, role, text) in enumerate(repaired):
            digest.update(f"{chr(10) if number else ''}{role}:{text}".encode())
        yield conv_id, found.gaps, found.blank, found.duplicate, found.truncated, found.illegal, found.cost, found.audit, digest.hexdigest()

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = ", ".join(f"{name} long" for name in counts) + ", audit string, repaired_sha256 string"
    report = _map_repairs(turns, columns, rows_of, lambda row: len(row[7]))
    if conversations is None:
        return report
    nothing = {name: 0 for name in counts} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    listed = conversations.select(F.col("conv_id").alias("listed_id")).distinct()
    return listed.join(report, F.col("listed_id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("listed_id", "conv_id").fillna(nothing)
