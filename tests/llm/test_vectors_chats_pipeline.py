"""Vector search, conversation repair and the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barline.llm import chat_format, top_k


def test_top_k_matches_all_products(spark):
    rnd = np.random.default_rng(4)
    rows = [(i, rnd.integers(-4, 5, 6).astype(float).tolist()) for i in range(700)]  # small numbers, so many ties
    rows += [(700, None), (750, []), (800, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (850, [float("nan")] * 6), (900, [1.0, 2.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.top_k(table, table.filter("vec_id % 50 = 0")).collect()}
    full = np.array([v for _, v in rows[:700]])
    expected = {}
    for q in range(0, 700, 50):
        score = full @ full[q]
        best = [i for i in np.lexsort((np.arange(700), -score)) if i != q][:5]
        expected |= {(q, k): (i, score[i]) for k, i in enumerate(best, 1)}
    assert found == expected
    assert top_k.top_k(table.filter("false"), table.filter("false")).count() == 0


def test_a_query_delivered_twice_is_answered_once(spark):
    table = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(60)], "vec_id long, embedding array<double>")
    query = table.filter("vec_id = 50")
    assert sorted(top_k.top_k(table, query.union(query)).collect()) == sorted(top_k.top_k(table, query).collect())


def least_cost(roles: list[str | None]) -> int:
    """The least cost over every choice of kept, changed, merged and inserted messages."""
    costs = {chat_format.START: 0}
    for role in roles:
        after: dict[int, int] = {}
        for state, cost in costs.items():
            for length in range(3):
                for path in product((1, 2, 3), repeat=length + 1):
                    if all(b in chat_format.NEXT[a] for a, b in zip((state, *path), path)):
                        price = cost + 3 * length + 2 * (chat_format.ROLES[path[-1]] != role)
                        after[path[-1]] = min(after.get(path[-1], 99), price)
            if state:
                after[state] = min(after.get(state, 99), cost + 1 + 2 * (chat_format.ROLES[state] != role))
        costs = after
    return min(costs.get(s, 99) for s in (chat_format.USER, chat_format.ASSISTANT))


def test_conversations_become_legal_at_least_cost(spark):
    rnd, rows, roles = random.Random(1), [], {}
    for conv in range(150):  # roles in random order, made up for the test
        roles[conv] = [rnd.choice(["user", "assistant", "system", "tool", None]) for _ in range(rnd.randint(1, 6))]
        rows += [(conv, i, r, f"t{i}") for i, r in enumerate(roles[conv])]
    table = spark.createDataFrame([*rows, *rows[:40]], "conv_id long, turn int, role string, text string")
    found = chat_format.format_conversations(table).collect()
    assert len(found) == 150
    for r in found:
        assert r.cost == least_cost(roles[r.conv_id])
        rest = r.roles[1:] if r.roles[0] == "system" else r.roles
        assert rest and rest == [("user", "assistant")[i % 2] for i in range(len(rest))]
        assert all(f"t{i}" in r.rendered for i in range(len(roles[r.conv_id])))
    assert chat_format.format_conversations(table.filter("false")).count() == 0


def test_long_conversations_are_rendered_in_parts(spark):
    rows = [(1, i, ("user", "assistant")[i % 2] if i != 300 else "tool", str(i)) for i in range(600)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    parts = chat_format.format_conversations(table).orderBy("part").collect()
    assert [p.part for p in parts] == [0, 1, 2] and sum(p.cost for p in parts) == 2
    expected = "".join(f"<|{('user', 'assistant')[i % 2]}|>\n{i}<|end|>\n" for i in range(600))
    assert "".join(p.rendered for p in parts) == expected


def test_pipeline_keeps_one_of_each_group_of_clean_documents(spark, sf_small, tmp_path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    clean = docs.filter("length(text) > 800 and text not like '%&&&%'")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    assert docs.select("text").distinct().count() == docs.count()
    assert docs.join(clean, "text", "left_semi").count() > 0.7 * clean.select("text").distinct().count()
    pieces = corpus_pipeline.run(spark, sf_small)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_keep_rows_apart_whose_ids_are_null_or_repeated(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    same_id = docs.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, 7))  # one repeated id and nulls, made up for the test
    for name, stage in corpus_pipeline.STAGES[:-1]:
        expected = Counter(r.text for r in stage(spark, docs, sf_small).collect())
        found = Counter(r.text for r in stage(spark, same_id, sf_small).collect())
        assert found.total() == expected.total(), name
        if name != "near duplicates":
            assert found == expected, name
    copies = docs.filter("doc_id = 1").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(3)))).drop("copy")
    assert corpus_pipeline.drop_near_copies(spark, copies, sf_small).count() == 1


def test_stages_keep_extra_columns_whatever_their_names(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    names = ["row_key", "lang_pred", "id", "row", "doc", "copy", "kept", "n", "score"]
    more = docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, more, sf_small)
        assert kept.columns == more.columns, name
        assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in stage(spark, docs, sf_small).collect()), name
        assert kept.filter(" or ".join(f"{n} <> concat('{n}', doc_id)" for n in names)).count() == 0, name
    assert corpus_pipeline.pack_sequences(spark, more, sf_small).count() > 0


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, sf_small, stage):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").filter("false")
    assert stage(spark, docs, sf_small).count() == 0
