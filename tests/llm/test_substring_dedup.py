"""Removal of repeated passages against a plain search, on documents made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from barline.llm.substring_dedup import remove_repeated_passages

ODD = [None, "", " \n\t ", "one", "É́ ß 日本\x1c😀 İΣ " * 9, "a" * 3000]


def expected(rows: list[tuple[int | None, str | None]], size: int) -> list[tuple]:
    first, out = defaultdict(lambda: float("inf")), []
    split = [(float("inf") if i is None else i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for at in range(len(words) - size + 1):
            key = tuple(words[at:at + size])
            first[key] = min(first[key], i)
    for i, words in split:
        gone = {at + j for at in range(len(words) - size + 1) if first[tuple(words[at:at + size])] < i for j in range(size)}
        out.append((None if i == float("inf") else i, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    return sorted(out, key=repr)


def made_up(seed: int) -> list[tuple[int | None, str | None]]:
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(40)]
    passages = [" ".join(rnd.choices(words, k=rnd.randint(4, 30))) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(ODD)]
    for i in range(80):
        text = " ".join(rnd.choice([rnd.choice(passages), rnd.choice(words), rnd.choice(words) + "\n"]) for _ in range(rnd.randint(1, 12)))
        rows.append((rnd.choice([i + 100, i + 100, 50, None]), text))
    # Copies of whole rows, and one document as long as a third of all text.
    return [*rows, *rows[-6:], (7, " ".join(rnd.choices(passages + words, k=400)))]


@pytest.mark.parametrize("size, cell_bits, common", [(5, 28, 1 << 16), (13, 20, 500), (13, 6, 100)])
def test_words_of_earlier_passages_go_and_no_others(spark, size, cell_bits, common):
    rows = made_up(size)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, kept string, hash int").repartition(5)
    found = [tuple(r) for r in remove_repeated_passages(docs, size=size, cell_bits=cell_bits, common=common).collect()]
    assert sorted(found, key=repr) == expected(rows, size)
    assert sum(r[2] for r in found) > 0


def test_an_empty_table_gives_an_empty_one(spark):
    none = remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string"))
    assert none.collect() == [] and none.columns == ["doc_id", "n_words", "n_removed", "kept"]


@pytest.mark.parametrize("at_once, range_bytes", [(40, 200), (1 << 20, 100), (300, 8 << 20)])
def test_parts_and_ranges_of_any_size_find_the_same_passages(spark, at_once, range_bytes):
    rows = made_up(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = [tuple(r) for r in remove_repeated_passages(docs, size=6, at_once=at_once, range_bytes=range_bytes).collect()]
    assert sorted(found, key=repr) == expected(rows, 6)
