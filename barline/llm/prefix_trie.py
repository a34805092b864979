"""A trie of conversations that begin alike, built from double-array tries of neighbouring conversations.

Conversations are sorted by their turns and cut into shards of bounded size, so those that begin alike lie together however many they
are. Each shard is packed into BASE and CHECK arrays over dense turn numbers and traversed for its nodes. Upper nodes that several shards
share are merged by a hash of their path. Sums over subtrees are then made shard by shard, each node counting in one shard only.
A very long conversation is cut into stretches, each a trie of its own below the node where it begins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.llm.text import saved

WORD = r"[^\x20\x09-\x0D]+"
STRETCH = 1024  # turns
SHARD = 100_000  # turns
NODE = ["h1", "h2", "depth"]  # a hash of the path, in two halves, and its length
FREE, TOP = -1, -2


class DoubleArray:
    """A trie in two arrays: the child of ``state`` by symbol c is ``base[state] + c``, and its ``check`` is ``state``."""

    def __init__(self) -> None:
        self.base, self.check, self.low = np.zeros(1024, np.int64), np.full(1024, FREE, np.int64), 1
        self.check[0] = TOP

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE, np.int64)])

    def _free(self, start: int, count: int) -> np.ndarray:
        """The first ``count`` free slots from ``start`` on."""
        found = np.flatnonzero(self.check[start:] == FREE)[:count] + start
        if len(found) < count:
            self._reach(len(self.check) + count)
            return self._free(start, count)
        return found

    def add(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Give states their children; the pairs are distinct, sorted, and complete for each parent."""
        cuts = np.flatnonzero(np.diff(parents, prepend=-1))
        size = np.diff(cuts, append=len(parents))
        for i in np.flatnonzero(size > 1)[np.argsort(-size[size > 1], kind="stable")]:
            steps, start = symbols[cuts[i]:cuts[i] + size[i]] - symbols[cuts[i]], self.low
            fits = np.zeros(0, bool)
            while not fits.any():
                slots = self._free(start, max(1, (1 << 15) // len(steps)))
                self._reach(slots[-1] + steps[-1] + 1)
                fits, start = (self.check[slots[:, None] + steps] == FREE).all(axis=1), slots[-1] + 1
            first = slots[fits.argmax()]
            self.base[parents[cuts[i]]] = first - symbols[cuts[i]]
            self.check[first + steps] = parents[cuts[i]]
        only = cuts[size == 1]
        if len(only):
            slots = self._free(self.low, len(only))
            self.base[parents[only]], self.check[slots], self.low = slots - symbols[only], parents[only], slots[-1] + 1

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The child of each state by a symbol that it has."""
        return self.base[states] + symbols


class Trie(NamedTuple):
    """``nodes`` of the trie, and for each conversation the node where it ``ends``."""

    nodes: DataFrame
    ends: DataFrame


def _runs(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """All rows with the same value of ``column``, which come one after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        at = 0
        for end in pc.run_end_encode(batch.column(column)).run_ends.to_pylist():
            if held and held[0].column(column)[0] != batch.column(column)[at]:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(at, end - at))
            at = end
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``pos``, the place of each turn in its conversation from 0, however long that is.

    Turns are sorted over all partitions and numbered within each; only a conversation that goes on from one partition into
    the next needs the number reached there.
    """
    order = ["id", F.col("turn").asc_nulls_first(), "role", "k1", "k2"]

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, reached = None, 0
        for batch in batches:
            if batch.num_rows:
                runs = pc.run_end_encode(batch.column("id"))
                ends = runs.run_ends.to_numpy().astype(np.int64)
                starts = np.append(0, ends[:-1])
                starts[0] -= reached if runs.values[0].as_py() == last else 0
                last, reached = runs.values[-1].as_py(), int(ends[-1] - starts[-1])
                place = np.arange(batch.num_rows) - np.repeat(starts, np.diff(ends, prepend=0))
                yield pa.RecordBatch.from_arrays([*batch.select(["id", "k1", "k2", "words", "part"]).columns, pa.array(place)],
                                                 ["id", "k1", "k2", "words", "part", "place"])

    kind = turns.schema["id"].dataType.simpleString()
    placed = saved(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).mapInArrow(
        number, f"id {kind}, k1 long, k2 long, words long, part int, place long"), "placed-turns")
    edges = placed.groupBy("part").agg(F.min("id"), F.max("id"), F.max_by("place", F.struct("id", "place")) + 1).orderBy("part").collect()
    before, last, reached = [], None, 0
    for part, low, high, count in edges:
        if low == last:
            before.append((part, low, reached))
        last, reached = high, count + (reached if low == last == high else 0)
    if not before:
        return placed.withColumnRenamed("place", "pos").drop("part")
    carried = turns.sparkSession.createDataFrame(before, f"part int, id {kind}, carried long")
    return placed.join(F.broadcast(carried), ["part", "id"], "left").withColumn(
        "pos", F.col("place") + F.coalesce("carried", F.lit(0))).drop("part", "place", "carried")


def _shard_nodes(rows: pa.RecordBatch, stretch: int) -> dict[str, pa.Array]:
    """Pack the paths of a shard into a double array and traverse it for the nodes."""
    turns, sizes = rows.column("path").flatten(), pc.list_value_length(rows.column("path")).to_numpy().astype(np.int64) + 1
    starts = np.cumsum(sizes) - sizes  # each path is led by the node where its stretch begins
    inner = np.ones(sizes.sum(), bool)
    inner[starts] = False
    symbol = np.zeros((3, len(inner)), np.int64)  # both halves of the hash, and the words
    for row, first, name in zip(symbol, ("s1", "s2", None), ("m1", "m2", "words")):
        row[inner] = turns.field(name).to_numpy()
        row[starts] = rows.column(first).to_numpy() if first else 0
    order = np.lexsort(symbol[:2])
    dense = np.empty(len(order), np.int64)
    dense[order] = np.cumsum(np.append(True, np.any(np.diff(symbol[:2, order]) != 0, axis=0))[:len(order)]) - 1
    rank, by_id = np.empty(len(sizes), np.int64), pc.sort_indices(rows.column("conv")).to_numpy()
    rank[by_id] = np.arange(len(sizes))
    weight, stretches = rows.column("n").to_numpy(), rows.column("seg").to_numpy().astype(np.int64)

    trie, states, found = DoubleArray(), np.zeros(len(sizes), np.int64), []
    hashes = np.zeros((2, len(sizes)), np.int64)
    for depth in range(sizes.max()):
        on = np.flatnonzero(sizes > depth)
        at = starts[on] + depth
        pairs, one, of = np.unique(np.stack([states[on], dense[at]]), axis=1, return_index=True, return_inverse=True)
        parents = pairs[0]
        trie.add(*pairs)
        states[on] = trie.step(states[on], dense[at])
        before, hashes[:, on] = hashes[:, on], hashes[:, on] ^ symbol[:2, at]
        n, least = np.zeros(len(one), np.int64), np.full(len(one), len(sizes))
        np.add.at(n, of, weight[on])
        np.minimum.at(least, of, rank[on])
        top = (stretches[on[one]] > 0) & (depth == 0)
        found.append((states[on[one]], parents, *hashes[:, on[one]], *before[:, one], stretches[on[one]] * stretch + depth,
                      np.where(top, 0, n), by_id[least], symbol[2, at[one]], top, np.full(len(one), depth)))
    columns = [np.concatenate(c) for c in zip(*found)]
    out = dict(zip(["state", "up", "h1", "h2", "p1", "p2", "depth", "n", "conv", "words", "top", "level"], map(pa.array, columns)))
    return out | {"conv": rows.column("conv").take(out["conv"])}


def build_trie(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
               ids: DataFrame | None = None, stretch: int = STRETCH, shard: int = SHARD) -> Trie:
    """The trie of all conversations by role and text of their turns, from a root without text.

    ``nodes``: (id, depth, parent id, n_convs, n_children, n_leaves, saved_tokens). A node goes by the smallest id among the
    conversations that begin with its ``depth`` turns, its members. ``n_leaves`` counts childless nodes in its subtree, itself included.
    ``saved_tokens`` sums over the subtree the words of each node's last text for every member but one: what sharing the prefix saves.
    ``ends``: (member, id, depth), the node that is the whole of conversation ``member``.

    Turns without a number come first; equal numbers are ordered by role, then by a hash of the text. Repeated rows are repeated turns.
    Null roles and texts are empty, and turns without an id belong to no conversation. ``ids`` may name conversations that have no turn;
    they end at the root. Other columns are ignored; without conversations there is no node.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    keyed = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("k1"),
        F.xxhash64(F.lit(1), text, role).alias("k2"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    kind = keyed.schema["id"].dataType.simpleString()
    placed = number_turns(keyed).select("id", "pos", F.xxhash64("pos", "k1").alias("m1"), F.xxhash64("k2", "pos").alias("m2"), "words",
                                        F.expr(f"cast(pos div {stretch} as int)").alias("seg"))
    is_long = (placed.agg(F.max("seg")).first()[0] or 0) > 0
    cut = placed.groupBy("id", "seg").agg(F.bit_xor("m1").alias("x1"), F.bit_xor("m2").alias("x2"),
                                          F.sort_array(F.collect_list(F.struct("pos", "m1", "m2", "words"))).alias("path"))
    start = {"s1": F.lit(0).cast("long"), "s2": F.lit(0).cast("long")}
    if is_long:
        earlier = Window.partitionBy("id").orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
        start = {f"s{i}": F.coalesce(F.bit_xor(f"x{i}").over(earlier), F.lit(0)) for i in (1, 2)}
        begun = placed.groupBy("id", "seg").agg(F.bit_xor("m1").alias("x1"), F.bit_xor("m2").alias("x2")).withColumns(start)
        begun = saved(begun.select("id", "seg", "s1", "s2", F.expr("s1 ^ x1").alias("e1"), F.expr("s2 ^ x2").alias("e2")), "stretches")
        cut = cut.join(begun, ["id", "seg"])
    else:
        cut = cut.withColumns(start).withColumns({"e1": F.col("x1"), "e2": F.col("x2")})
    # Copies of a stretch become one path before anything is sorted by path.
    paths = cut.groupBy("seg", "s1", "s2", "e1", "e2").agg(F.count("*").alias("n"), F.min("id").alias("conv"), F.any_value("path").alias("path"))
    order = ["seg", "s1", "s2", "path"]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = pc.list_value_length(batch.column("path")).to_numpy()
            part = (np.cumsum(size) - size) // shard
            for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(part)) + 1):
                if len(rows):
                    nodes = _shard_nodes(batch.slice(rows[0], len(rows)), stretch)
                    yield pa.RecordBatch.from_pydict({"shard": pa.array(np.full(len(nodes["state"]), number)), **nodes})
                    number += 1

    local = saved(paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, f"shard long, state long, up long, h1 long, h2 long, p1 long, p2 long, depth long, n long, conv {kind}, words long, "
              "top boolean, level long"), "shard-nodes")

    convs = placed.groupBy("id").agg(F.bit_xor("m1").alias("h1"), F.bit_xor("m2").alias("h2"), F.count("*").alias("depth"))
    parts = local.select(*NODE, "n", "conv", "words", F.when(F.col("depth") > 0, F.struct("p1", "p2")).alias("parent"),
                         F.when(~F.col("top"), F.col("shard")).alias("shard"), "top")
    if ids is not None:
        silent = ids.select(F.col(id_col).alias("id")).dropna().distinct().join(convs, "id", "left_anti").select(
            "id", *(F.lit(0).cast("long").alias(c) for c in NODE))
        convs = convs.unionByName(silent)
        parts = parts.unionByName(silent.select(*NODE, F.lit(1).cast("long").alias("n"), F.col("id").alias("conv"), F.lit(0).alias("words"),
                                                F.lit(False).alias("top")), allowMissingColumns=True)
    merged = parts.groupBy(*NODE).agg(
        F.sum("n").alias("n_convs"), F.min("conv").alias("conv"), F.max("words").alias("words"), F.min("shard").alias("owner"),
        F.max(F.when(~F.col("top"), F.col("parent"))).alias("parent"))
    merged = saved(merged, "nodes")
    children = merged.filter("depth > 0").groupBy(F.col("parent.p1").alias("h1"), F.col("parent.p2").alias("h2"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = saved(merged.join(children, NODE, "left").fillna(0, ["n_children"]).withColumns(
        {"leaf": (F.col("n_children") == 0).cast("long"), "save": (F.col("n_convs") - 1) * F.col("words")}).drop("words", "parent"), "nodes")
    values = nodes.select(*NODE, F.col("conv").alias("first"), "owner", "leaf", "save")
    if is_long:
        # What lies below the end of a stretch counts there, once for each node: through its first conversation.
        below = nodes.filter(F.col("depth") > stretch).groupBy(F.col("conv").alias("id"), F.expr(f"cast((depth - 1) div {stretch} as int)").alias("seg")).agg(
            F.sum("leaf").alias("leaf"), F.sum("save").alias("save"))
        later = Window.partitionBy("id").orderBy(F.desc("seg")).rowsBetween(Window.unboundedPreceding, -1)
        below = begun.join(below, ["id", "seg"], "left").select("e1", "e2", "seg", F.sum("leaf").over(later).alias("leaf"), F.sum("save").over(later).alias("save"))
        below = below.dropna(subset=["leaf"]).select(F.col("e1").alias("h1"), F.col("e2").alias("h2"), ((F.col("seg") + 1) * stretch).cast("long").alias("depth"), "leaf", "save")
        more = below.groupBy(*NODE).agg(F.sum("leaf").alias("more_leaf"), F.sum("save").alias("more_save"))
        values = values.join(more, NODE, "left").fillna(0, ["more_leaf", "more_save"]).select(
            *NODE, "first", "owner", (F.col("leaf") + F.col("more_leaf")).alias("leaf"), (F.col("save") + F.col("more_save")).alias("save"))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "shard"):
            state, up, level = (rows.column(c).to_numpy() for c in ("state", "up", "level"))
            order = np.argsort(state)
            parent = order[np.minimum(np.searchsorted(state, up, sorter=order), len(order) - 1)]
            sums = np.stack([rows.column(c).to_numpy() for c in ("leaf", "save")])
            for depth in range(level.max(), 0, -1):
                on = np.flatnonzero(level == depth)
                for total in sums:
                    np.add.at(total, parent[on], total[on])
            above = rows.column("first").take(pa.array(parent, mask=level == 0))
            out = pa.table([*rows.select(NODE).columns, above, *map(pa.array, sums)], [*NODE, "parent", "n_leaves", "saved_tokens"])
            yield from out.filter(pc.invert(rows.column("top"))).combine_chunks().to_batches()

    own = F.col("shard") == F.col("owner")
    summed = local.select("shard", "state", "up", "level", "top", *NODE).join(values, NODE).select(
        "shard", "state", "up", "level", "top", *NODE, "first",
        *(F.when(own & ~F.col("top"), F.col(c)).otherwise(0).alias(c) for c in ("leaf", "save")))
    summed = summed.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        add_up, f"h1 long, h2 long, depth long, parent {kind}, n_leaves long, saved_tokens long").groupBy(*NODE).agg(
        F.min("parent").alias("parent"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    whole = nodes.join(summed, NODE, "left").select(
        F.col("conv").alias(id_col), "depth", F.col("parent").alias(f"parent_{id_col}"), "n_convs", "n_children",
        F.coalesce("n_leaves", "leaf").alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))
    ends = convs.join(nodes.select(*NODE, "conv"), NODE).select(F.col("id").alias("member"), F.col("conv").alias(id_col), "depth")
    return Trie(whole, ends)
