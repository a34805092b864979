"""Repair the roles of conversations at least cost, then render them for training.

A legal conversation may open with one system message and then alternates between user and assistant, the user first. For each
message a dynamic program weighs keeping its role, giving it another, merging it with the message before,
and inserting an empty message ahead of it. Long conversations are cut into parts: each part first reports its
least cost between any two states, a second pass picks the states between parts, and a third repairs each part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = (None, "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1, 2, 3
PART = 256  # turns
FAR = 1 << 40

Step = tuple[int, tuple[int, ...], bool]  # cost, roles inserted before, whether merged


@cache
def steps(role: str | None) -> dict[tuple[int, int], Step]:
    """The cheapest way for a message of ``role`` to lead from one state to another."""
    found: dict[tuple[int, int], Step] = {}
    for state in range(4):
        if state != START:
            found[state, state] = (MERGE + RELABEL * (ROLES[state] != role), (), True)
        for length in range(3):
            for inserted in product((SYSTEM, USER, ASSISTANT), repeat=length):
                path = (state, *inserted)
                if all(b in NEXT[a] for a, b in zip(path, path[1:])):
                    for to in NEXT[path[-1]]:
                        option = (INSERT * length + RELABEL * (ROLES[to] != role), inserted, False)
                        found[state, to] = min(found.get((state, to), (FAR, (), False)), option)
    return found


def least_costs(roles: list[str | None], start: int) -> list[list[tuple[int, int]]]:
    """Per message, the least cost of each state after it and the state before it on that path."""
    costs, table = [0 if s == start else FAR for s in range(4)], []
    for role in roles:
        row = [min((costs[a] + steps(role)[a, b][0], a) for a in range(4) if (a, b) in steps(role)) if b else (FAR, 0) for b in range(4)]
        table.append(row)
        costs = [c for c, _ in row]
    return table


def repair(roles: list[str | None], start: int, end: int) -> list[tuple[int, Step]]:
    """The state after each message and the step that led there, on the cheapest path from ``start`` to ``end``."""
    table, path, state = least_costs(roles, start), [], end
    for role, row in zip(reversed(roles), reversed(table)):
        before = row[state][1]
        path.append((state, steps(role)[before, state]))
        state = before
    return path[::-1]


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    rows = (row for batch in batches for at in range(0, batch.num_rows, 1024) for row in batch.slice(at, 1024).to_pylist())
    for key, group in groupby(rows, key=lambda r: (r["conv"], r["part"])):
        yield key, list(group)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", opening: str = "<|{role}|>\n", closing: str = "<|end|>\n") -> DataFrame:
    """Repair and render every conversation: (id, part, cost, changed, n_messages, roles, rendered), a row per part.

    ``part`` numbers stretches of 256 turns, so all but very long conversations have one row; their renderings in
    order make up the whole. ``cost`` sums merges (1), changed roles (2) and inserted empty messages (3). A merged message follows the
    one before after a newline. Exact copies of a row count once. Messages with the same turn follow each other
    by role and text, those without a turn come last, and an unknown role must change. Null text is empty.
    """
    named = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.lower(F.trim(role_col)).alias("role"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text")).distinct().withColumn(
        "part", F.coalesce(F.expr(f"turn div {PART}"), F.lit((1 << 62))))
    kind = turns.schema[id_col].dataType.simpleString()
    order = ["conv", "part", F.col("turn").asc_nulls_last(), "role", "text"]

    def costs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, part), rows in _parts(batches):
            roles = [r["role"] for r in rows]
            found = [[c for c, _ in least_costs(roles, s)[-1]] for s in range(4)]
            yield pa.RecordBatch.from_pylist([{"conv": conv, "part": part, "costs": found}], costs_schema)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        for conv, group in groupby(rows, key=lambda r: r["conv"]):
            group, total, back = list(group), [0, FAR, FAR, FAR], []
            for r in group:
                best = [min((total[a] + r["costs"][a][b], a) for a in range(4)) for b in range(4)]
                total, back = [c for c, _ in best], [*back, [a for _, a in best]]
            end, found = min((USER, ASSISTANT), key=lambda s: (total[s], -s)), []
            for r, before in zip(reversed(group), reversed(back)):
                found.append({"conv": conv, "part": r["part"], "first": before[end], "last": end})
                end = before[end]
            yield pa.RecordBatch.from_pylist(found, states_schema)

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, part), rows in _parts(batches):
            path = repair([r["role"] for r in rows], rows[0]["first"], rows[0]["last"])
            roles, pieces, cost = [], [], 0
            for r, (state, (price, inserted, merged)) in zip(rows, path):
                cost += price
                for role in (*inserted, *(() if merged else (state,))):
                    pieces += [closing] if roles or rows[0]["first"] else []
                    pieces.append(opening.format(role=ROLES[role]))
                    roles.append(ROLES[role])
                pieces += ["\n" + r["text"]] if merged else [r["text"]]
            pieces += [closing] if rows[0]["ends"] else []
            yield pa.RecordBatch.from_pylist([{"conv": conv, "part": part, "cost": cost, "changed": cost > 0, "n_messages": len(roles),
                                               "roles": roles, "rendered": "".join(pieces)}], out_schema)

    id_type = named.limit(0).select("conv").toArrow().schema.field("conv").type
    costs_schema = pa.schema([("conv", id_type), ("part", pa.int64()), ("costs", pa.list_(pa.list_(pa.int64())))])
    states_schema = pa.schema([("conv", id_type), ("part", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
    out_schema = pa.schema([("conv", id_type), ("part", pa.int64()), ("cost", pa.int64()), ("changed", pa.bool_()), ("n_messages", pa.int64()),
                            ("roles", pa.list_(pa.string())), ("rendered", pa.string())])
    priced = named.repartition("conv", "part").sortWithinPartitions(*order).select("conv", "part", "role").mapInArrow(
        costs, f"conv {kind}, part long, costs array<array<bigint>>")
    states = priced.repartition("conv").sortWithinPartitions("conv", "part").mapInArrow(choose, f"conv {kind}, part long, first int, last int")
    numbered = Window.partitionBy("conv").orderBy("part")
    states = states.withColumns({"number": F.row_number().over(numbered) - 1, "ends": F.lead("part").over(numbered).isNull()})
    joined = named.alias("t").join(states.alias("s"), F.expr("t.conv <=> s.conv and t.part = s.part")).select(
        "t.conv", F.col("number").cast("long").alias("part"), "turn", "role", "text", "first", "last", "ends")
    return joined.repartition("conv", "part").sortWithinPartitions(*order).mapInArrow(
        render, f"conv {kind}, part long, cost long, changed boolean, n_messages long, roles array<string>, rendered string"
    ).withColumnRenamed("conv", id_col)
