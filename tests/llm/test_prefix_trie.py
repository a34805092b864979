"""The conversation trie against nested dictionaries of prefixes, on turns made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from barline.llm.prefix_trie import DoubleArray, build_trie, number_turns

DDL = "conv_id long, turn long, role string, text string, depth int"


def expected(talks: dict[int, list[tuple[str, str]]]) -> tuple[list[tuple], list[tuple]]:
    members = defaultdict(list)
    for i, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children, leaves, savings = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        saved = (len(ids) - 1) * len(path[-1][1].split()) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            savings[path[:depth]] += saved
    nodes = [(min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], leaves[path], savings[path])
             for path, ids in members.items()]
    return sorted(nodes, key=repr), sorted((i, min(members[tuple(t)]), len(t)) for i, t in talks.items())


def made_up(seed: int, silent: bool) -> dict[int, list[tuple[str, str]]]:
    rnd = random.Random(seed)
    said = [(role, text) for role in ("user", "assistant", "") for text in ("", "yes", "É no\tno", "one two three " * 4)]
    talks: dict[int, list[tuple[str, str]]] = {}
    for i in rnd.sample(range(1000), 120):
        opening = talks[rnd.choice(sorted(talks))] if talks and rnd.random() < 0.7 else []
        talks[i] = opening[:rnd.randint(0, len(opening))] + rnd.choices(said, k=rnd.randint(0 if silent else 1, 5))
    talks[1001] = rnd.choices(said, k=700)  # a third of all turns
    return talks | {i: talks[1001][:i % 50 * 14 + 1] for i in range(1002, 1010)}


@pytest.mark.parametrize("stretch, shard, silent", [(1024, 100_000, False), (3, 40, True), (64, 7, True)])
def test_nodes_and_ends_match_plain_prefixes(spark, stretch, shard, silent):
    talks = made_up(stretch, silent)
    rows = [(i, None if at == 0 else at, role or None, text or None, 9) for i, turns in talks.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 9)], DDL).repartition(5)
    trie = build_trie(turns, ids=spark.createDataFrame([(i,) for i in talks], "conv_id long") if silent else None, stretch=stretch, shard=shard)
    nodes, ends = expected(talks)
    assert trie.nodes.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert sorted(map(tuple, trie.nodes.collect()), key=repr) == nodes
    assert sorted(map(tuple, trie.ends.collect())) == ends


def test_equal_and_missing_turn_numbers_are_all_kept(spark):
    turns = spark.createDataFrame([(1, 5, "b", "x", 0), (1, 5, "a", "x", 0), (1, 5, "a", "x", 0), (1, None, "c", "x", 0)], DDL)
    found = build_trie(turns).nodes.orderBy("depth").collect()
    assert [(r.depth, r.n_convs, r.n_children) for r in found] == [(0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 0)]


def test_no_conversations_have_no_nodes(spark):
    trie = build_trie(spark.createDataFrame([], DDL))
    assert trie.nodes.collect() == [] and trie.ends.collect() == []
    alone = build_trie(spark.createDataFrame([], DDL), ids=spark.createDataFrame([(4,), (3,)], "conv_id long")).nodes.collect()
    assert [tuple(r) for r in alone] == [(3, 0, None, 2, 0, 1, 0)]


def test_a_conversation_over_many_partitions_is_numbered_through(spark):
    turns = spark.range(3000).selectExpr("id div 2900 as id", "id as turn", "'' as role", "id as k1", "id as k2", "0L as words")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        placed = number_turns(turns).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert all(r.pos == r.k1 % 2900 for r in placed) and len(placed) == 3000


def test_double_array_leads_to_every_child():
    rnd, trie, states, paths = np.random.default_rng(3), DoubleArray(), {(): 0}, [()]
    for _ in range(4):
        pairs = sorted((states[p], int(c), p) for p in paths for c in rnd.choice(300, rnd.integers(0, 9), replace=False))
        trie.add(np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs]))
        found = trie.step(np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs]))
        assert all(trie.check[f] == p[0] for f, p in zip(found, pairs))
        paths = [(*p, c) for _, c, p in pairs]
        states |= dict(zip(paths, found.tolist()))
    assert len(set(states.values())) == len(states)
