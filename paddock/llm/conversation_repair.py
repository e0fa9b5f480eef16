"""Repair of damaged conversations by the cheapest edits that give a legal order of roles.

A legal conversation is empty, or may begin with a system turn and goes on with pairs of a user and an assistant turn. Rows can be kept,
given another role, or deleted, and empty turns can be inserted. The edits are searched depth-first by branch and bound.

Texts don't take part in the search: it sees one small number a row. They stream past the edits afterwards, so a task's memory
grows with the number of turns of its longest conversation but not with their texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = b"KRDI"
#: Costs of the edits, and what a truncated text adds unless it is deleted.
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# A row's number is its role plus four times its fault.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)

# After nothing, a system, a user and an assistant turn: which role may follow, and what it leads to. Of user and assistant,
# it is always one.
_START, _AFTER = 0, {SYSTEM: 1, USER: 2, ASSISTANT: 3}
_NEXT = (USER, USER, ASSISTANT, USER)
_COMPLETE = (True, False, False, True)
_FAR = 1 << 60


def _edits(row: int | None, state: int) -> list[tuple[int, int, int, int]]:
    """(letter, cost, rows taken, next state) of all edits, in the order of their letters. ``row`` is None after the last one."""
    after = _AFTER[_NEXT[state]]
    if row is None:
        return [(INSERT, COST[INSERT], 0, after)]
    fault, role = divmod(row, 4)
    found = [(DELETE, COST[DELETE], 1, state), (INSERT, COST[INSERT], 0, after)]
    if fault <= TRUNCATED:
        extra = TRUNCATED_COST * fault
        if role == _NEXT[state] or (role == SYSTEM and state == _START):
            found.append((KEEP, COST[KEEP] + extra, 1, _AFTER[role]))
        found.append((REROLE, COST[REROLE] + extra, 1, after))
    return found


_ROW_EDITS = {(row, state): _edits(row, state) for row in [*range(16), None] for state in range(4)}


def _suffix_bounds(rows: Sequence[int]) -> list[list[int]]:
    """For each place and state, the least cost at which the rows from there on can be completed."""
    bounds = [[0 if done else _FAR for done in _COMPLETE]]
    for row in [None, *reversed(rows)]:
        later = bounds[-1]
        here = [0 if row is None and done else _FAR for done in _COMPLETE]
        for _ in range(3):  # insertions lead on within a place, at most twice before they repeat
            for state in range(4):
                for _, cost, taken, after in _ROW_EDITS[row, state]:
                    here[state] = min(here[state], cost + (later if taken else here)[after])
        bounds.append(here)
    return bounds[:0:-1]


def cheapest_edits(rows: Sequence[int]) -> tuple[int, str]:
    """The least cost and the letters of its edits; of equally cheap ones, the least in ASCII order.

    A stack holds the branches still open, the next letter on top, so branches are met in the order of their letters. A branch is cut if its
    cost and the bound of what follows don't beat the incumbent, or if an earlier branch came to the same place and state at no
    greater cost: that one is cheaper, or as cheap and less in order, whatever follows. As the bounds are exact, the first branch that ends is
    the best one, and all others are cut at once.
    """
    bounds = _suffix_bounds(rows)
    best, audit = bounds[0][_START] + 1, b""
    reached = [[_FAR] * 4 for _ in bounds]
    path, stack = bytearray(), [(0, _START, 0, 0, KEEP)]
    while stack:
        place, state, cost, depth, letter = stack.pop()
        if cost + bounds[place][state] >= best or cost >= reached[place][state]:
            continue
        reached[place][state] = cost
        path[depth:] = bytes([letter])
        if place == len(rows) and _COMPLETE[state]:
            best, audit = cost, bytes(path[1:])
            continue
        row = rows[place] if place < len(rows) else None
        for letter, more, taken, after in reversed(_ROW_EDITS[row, state]):
            stack.append((place + taken, after, cost + more, depth + 1, letter))
    return best, audit.decode()


def _solid_end(text: Column) -> Column:
    """The last character that isn't white space; '' without any."""
    return F.right(F.rtrim(F.translate(text, "\t\n\x0b\x0c\r", "     ")), F.lit(1))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``conv_id, turn, row`` and ``order``, with each row's role and first fault as one number."""
    others = [c for c in order if c != "turn"]
    digest, end = F.sha2("text", 256).alias("digest"), _solid_end(F.col("text")).alias("end")
    turns = rows.select("conv_id", "turn", *others, "role", digest, end).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    initial, end = F.left("role", F.lit(1)), F.col("end")
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    fault = F.when(end == "", BLANK).when(F.row_number().over(copies) > 1, DUPLICATE)
    fault = fault.when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    return turns.select("conv_id", "turn", *others, (fault * 4 + role).cast("int").alias("row"))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bool, tuple]]:
    """Rows of sorted batches as (conversation, whether it is a new one, other values)."""
    last = object()
    for batch in batches:
        for conversation, *values in zip(*[column.to_pylist() for column in batch.columns]):
            yield conversation, conversation != last, values
            last = conversation


_REPAIRS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def find_repairs(rows: DataFrame, order: Sequence[str] = ("turn",)) -> DataFrame:
    """One row for each conversation of ``rows`` (``conv_id, turn, role, text``): its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault: no text, a role and text
    seen earlier, an end without ``.``, ``!`` or ``?``. ``illegal`` counts neighbours whose roles can't follow each other. ``audit`` has
    a letter for each edit. Rows are taken by ``order``, nulls first; ties should be broken there. Null roles and texts count as
    empty; other columns are ignored.
    """
    rows = rows.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))})
    places = ["conv_id", *[F.col(c).asc_nulls_first() for c in order]]
    numbered = _numbered(rows, order).sortWithinPartitions(*places).select("conv_id", "turn", "row")

    def solve(conversation: int | None, turns: list[int], found: bytearray) -> tuple:
        roles = [row % 4 for row in found]
        legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        faults = [sum(row // 4 == fault for row in found) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        illegal = sum(pair not in legal for pair in zip(roles, roles[1:]))
        return (conversation, gaps, *faults, illegal, *cheapest_edits(found))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _REPAIRS.split(", ")]
        types = [pa.int64()] * 7 + [pa.string()]
        done, current, turns, found = [], None, [], bytearray()

        def batch() -> pa.RecordBatch:
            columns = zip(*done) if done else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for conversation, new, (turn, row) in _by_conversation(batches):
            if new:
                if found:
                    done.append(solve(current, turns, found))
                if len(done) >= 1000:
                    yield batch()
                    done = []
                current, turns, found = conversation, [], bytearray()
            found.append(row)
            if turn is not None:  # first, last and number of different turns; they come in order
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
        if found:
            done.append(solve(current, turns, found))
        yield batch()

    return numbered.mapInArrow(repair, _REPAIRS)


_NAMES = {USER: "user", ASSISTANT: "assistant"}


def apply_repairs(rows: DataFrame, repairs: DataFrame, order: Sequence[str] = ("turn",)) -> DataFrame:
    """The repaired turns as ``conv_id, place, role, text``, sorted within partitions, a conversation in one partition.

    ``repairs`` is what ``find_repairs`` returned for the same rows and ``order``. Rows of a conversation without a repair are left out.
    """
    # A conversation's edits come as its first row.
    kinds = {f.name: f.dataType for f in rows.schema.fields}
    edits = repairs.select(
        "conv_id", F.lit(0).alias("kind"), *[F.lit(None).cast(kinds[c]).alias(c) for c in order], F.lit("").alias("role"), F.col("audit").alias("text")
    )
    turns = rows.select(
        "conv_id", F.lit(1).alias("kind"), *order, F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    places = [F.col(c).asc_nulls_first() for c in ("conv_id", "kind", *order)]
    both = edits.union(turns).repartition("conv_id").sortWithinPartitions(*places).select("conv_id", "kind", "role", "text")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        conversation, audit, at, state, place = None, "", 0, _START, 0

        def emit(role: str, text: str, after: int) -> None:
            nonlocal state, place
            out.append((conversation, place, role, text))
            state, place = after, place + 1

        def insert() -> None:
            nonlocal at
            while at < len(audit) and audit[at] == "I":
                at += 1
                emit(_NAMES[_NEXT[state]], "", _AFTER[_NEXT[state]])

        def batch() -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "place", "role", "text"])

        for source in batches:
            for new, kind, role, text in zip(*[column.to_pylist() for column in source.columns]):
                if kind == 0:
                    insert()
                    conversation, audit, at, state, place = new, text, 0, _START, 0
                    continue
                insert()
                letter, at = audit[at], at + 1
                if letter == "K":
                    emit(role, text, _AFTER[SYSTEM] if state == _START and role[:1] == "s" else _AFTER[_NEXT[state]])
                elif letter == "R":
                    emit(_NAMES[_NEXT[state]], text, _AFTER[_NEXT[state]])
            yield batch()
            out.clear()
        insert()
        yield batch()

    return both.mapInArrow(edit, "conv_id long, place long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: each repaired conversation's ``role:text`` lines, joined by line breaks, as a checksum.

    ``repaired`` comes straight from ``apply_repairs``, whose order is used.
    """
    import hashlib

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, current, state = [], None, None

        def batch() -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * 2
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string()))], ["conv_id", "repaired_sha256"]
            )

        for conversation, new, (role, text) in _by_conversation(batches):
            if new:
                if state:
                    out.append((current, state.hexdigest()))
                if len(out) >= 10_000:
                    yield batch()
                    out.clear()
                current, state = conversation, hashlib.sha256(f"{role}:{text}".encode())
            else:
                state.update(f"\n{role}:{text}".encode())
        if state:
            out.append((current, state.hexdigest()))
        yield batch()

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")
