"""The text operators against plain Python on small made-up documents, odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barline.llm import (
    byte_bpe, context_mixing, language_id, license_scan, lm_scoring, ngram_model, packing, quality_classifier, quality_rules, simhash)
from barline.llm.text import find_words, remainder, saved

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "x", "Same text here.", "Same text here.", "É́ ß 日本\x1c😀 İΣ", "a" * 3000, "one two three " * 900,
       "line\nline\n\nline\n # $%", "Don't 12,345 'll"]


def made_up(n: int, seed: int = 5) -> list[str]:
    """Random sentences invented for the test, some of them copies with a changed word."""
    rnd = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "an", "sou", "bri", "en"]
    vocabulary = ["".join(rnd.choices(syllables, k=rnd.randint(1, 3))) for _ in range(300)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(5, 400))).capitalize() + "." for _ in range(n)]
    for i in range(0, n, 4):
        copy = texts[i].split(" ")
        copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
        texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate([*ODD, *made_up(60)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "de" if i % 3 else None, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fp string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.filter("false")


def test_byte_bpe_matches_tiktoken_and_round_trips(docs, none, texts):
    tokens = byte_bpe.read_tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    expected = tiktoken.Encoding("bpe", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == expected.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.encode(none, tokens).count() == 0


def test_golay_words_two_bits_apart_share_a_codeword():
    words = simhash.codeword_offsets()[1][:, 0]  # one word of each class that behaves alike
    keys = [set(k) for k in simhash.near_codewords(words).tolist()]
    for weight in (1, 2):
        for places in combinations(range(23), weight):
            other = simhash.near_codewords(words ^ sum(1 << i for i in places)).tolist()
            assert all(a & set(b) for a, b in zip(keys, other))


def components(fingerprints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in fingerprints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(fingerprints), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in fingerprints}


def test_simhash_groups_match_all_pairs(docs, none, texts):
    expected = {}
    for i, text in texts.items():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    groups = components(expected)
    found = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{fp:016x}", groups[i]) for i, fp in expected.items()}
    assert len(found) == len(texts) and simhash.near_duplicates(none).count() == 0


def test_crowded_keys_keep_every_link(spark):
    rnd = random.Random(2)
    base, crowd = rnd.getrandbits(64), set()
    while len(crowd) < 400:  # many fingerprints that share two of three parts
        crowd.add(base ^ sum(1 << b for b in rnd.sample(range(12), rnd.randint(0, 5))))
    expected = components(dict(enumerate(sorted(crowd))))
    order = sorted(crowd)
    rows = [((fp - (1 << 64)) if fp >> 63 else fp,) for fp in order]
    links = simhash.components(simhash.close_links(spark.createDataFrame(rows, "fp long"))).collect()
    root = {r.node & (1 << 64) - 1: r.root for r in links}
    groups, wanted = defaultdict(set), defaultdict(set)
    for i, fp in enumerate(order):
        groups[root.get(fp, fp)].add(fp)
        wanted[expected[i]].add(fp)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_packing_places_every_token_once(docs, none, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    tokenizer = Tokenizer.from_str(model)
    for length in (256, 4096):
        pieces = packing.pack(saved(packing.tokenize(docs, model, end_id=2), "test-tokens"), length).collect()
        by_doc, by_sequence = defaultdict(list), defaultdict(list)
        for p in pieces:
            by_doc[p.id].append(p)
            by_sequence[p.sequence_id].append((p.offset, p.length))
        for i, text in texts.items():
            found = sorted(by_doc[i], key=lambda p: p.start)
            assert [t for p in found for t in p.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            assert [p.start for p in found] == [sum(q.length for q in found[:k]) for k in range(len(found))]
        for places in by_sequence.values():
            end = 0
            for offset, size in sorted(places):
                assert offset == end
                end += size
            assert end == length or end < length and end & (end - 1) == 0
        assert packing.pack(saved(packing.tokenize(none, model, end_id=2), "test-tokens"), length).count() == 0


def test_cutting_patterns_reach_the_least_number_of_sequences():
    # Sizes 3, 5 and 8 in room 16: 40 of 8 fill 20 sequences, and 30 pairs of 5 with 3 and 3 fill 30 more.
    patterns, use = packing.cutting_patterns(np.array([3, 5, 8]), np.array([60.0, 60.0, 40.0]), 16)
    assert (patterns.T @ np.array([3, 5, 8]) <= 16).all()
    np.testing.assert_allclose(patterns @ use, [60, 60, 40])
    assert use.sum() == pytest.approx(50)


def test_quality_measures_match_plain_counts(docs, none, texts):
    for row in quality_rules.quality_rules(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORDS.findall(text)
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality_rules.quality_rules(none).count() == 0


def test_random_letters_are_rejected_in_any_alphabet_and_at_any_size(spark):
    rnd = random.Random(8)
    syllables = {"ru": ["ка", "ло", "ми", "тер", "ан", "соу", "бри", "ен"], "el": ["κα", "λο", "μι", "τερ", "αν", "σου", "βρι", "εν"]}
    rows = []
    for lang, parts in syllables.items():  # sentences and noise made up for the test
        words = ["".join(rnd.choices(parts, k=rnd.randint(1, 3))) for _ in range(300)]
        rows += [(len(rows) + i, " ".join(rnd.choices(words, k=200)), lang) for i in range(150)]
        letters = "".join(parts)
        rows += [(-len(rows) - i, " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 8))) for _ in range(200)), lang) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    more = docs.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(9)))).withColumn("text", F.expr("concat(text, ' ', substr(text, 1 + copy, 4))"))
    for table in (docs, more):
        found = quality_rules.quality_rules(table).collect()
        assert not any(r.kept for r in found if r.doc_id < 0)
        assert sum(r.kept for r in found if r.doc_id >= 0) > 0.98 * sum(r.doc_id >= 0 for r in found)


def test_kneser_ney_chances_sum_to_one():
    rnd = np.random.default_rng(1)
    bits, top = ngram_model.BITS, 1 << ngram_model.BITS * ngram_model.ORDER
    gram = np.unique(rnd.integers(0, top, 500) & sum(7 << bits * i for i in range(ngram_model.ORDER)))
    levels = ngram_model.fit(gram, rnd.integers(1, 9, len(gram)))
    for context in (*(gram[:5] >> bits), 31 << 2 * bits):
        following = (context << bits) + np.arange(1 << bits) & top - 1
        assert ngram_model.probabilities(levels, following).sum() == pytest.approx(1)


def test_mixed_chances_sum_to_one_over_first_bytes():
    words = find_words(pa.array(made_up(20)))
    counts = np.zeros(2 * context_mixing.PREDICTORS * context_mixing.SLOTS, np.int32)
    context_mixing.count_bits(counts, words)
    mixer = context_mixing.untrained()._replace(odds=context_mixing.log_odds(counts))
    mixer = mixer._replace(weights=context_mixing.learn_weights(mixer, words))
    mixer = mixer._replace(refined=context_mixing.refine(context_mixing.count_outcomes(mixer, words)))
    data = np.array([[b, 0x20, 0x0A] for b in range(256)], np.uint8).ravel()
    chances = context_mixing.byte_chances(mixer, context_mixing.cases(data, np.arange(0, len(data) + 1, 3), merged=False))
    assert np.exp(chances[::3]).sum() == pytest.approx(1, abs=1e-4)


def test_frequent_bytes_take_few_decisions_and_their_chances_sum_to_one():
    words = find_words(pa.array(made_up(20)))
    tree = context_mixing.huffman_tree(np.bincount(words.data, minlength=256))
    assert tree.size[words.data].mean() < 5 and (0.5 ** tree.size.astype(float)).sum() == 1
    counts = np.zeros(2 * context_mixing.PREDICTORS * context_mixing.SLOTS, np.int32)
    context_mixing.count_bits(counts, words, tree)
    mixer = context_mixing.untrained(tree)._replace(odds=context_mixing.log_odds(counts))
    data = np.array([[b, 0x20, 0x0A] for b in range(256)], np.uint8).ravel()
    chances = context_mixing.byte_chances(mixer, context_mixing.cases(data, np.arange(0, len(data) + 1, 3), merged=False))
    assert np.exp(chances[::3]).sum() == pytest.approx(1, abs=1e-4)


def test_equal_words_after_equal_text_are_mixed_once_with_the_same_result():
    words = find_words(pa.array([*ODD, *made_up(20), *made_up(20)]))
    spelt = context_mixing.spelled(words)
    once, each = context_mixing.cases(*spelt), context_mixing.cases(*spelt, merged=False)
    assert len(once.data) < 0.6 * len(each.data) == 0.6 * len(spelt[0]) and once.count.sum() == len(once.which) == len(each.size)
    mixer = context_mixing.untrained()._replace(odds=np.random.default_rng(0).normal(size=context_mixing.PREDICTORS * context_mixing.SLOTS).astype("f4"))
    apart = np.add.reduceat(context_mixing.byte_chances(mixer, each), np.cumsum(each.size) - each.size)
    np.testing.assert_allclose(context_mixing.log_chance(mixer, words), apart, atol=1e-6)


def test_counts_beyond_32_bits_give_finite_log_odds():
    most = np.full(4, 2**31 - 1)
    table = pa.table({"block": [0] * 3, "counts": [lm_scoring._pack(most)] * 3})
    total = lm_scoring._unpack(lm_scoring.add_blocks((pa.scalar(0),), table)["counts"][0].as_py(), "<f4")
    assert total.tolist() == pytest.approx([3 * (2**31 - 1)] * 4)
    np.testing.assert_allclose(context_mixing.log_odds(total + total), 0)


def test_words_are_listed_by_ranges_and_counted_over_all_chunks():
    words = [f"w{i}" for i in range(5_000)]
    texts = pa.record_batch({"text": [" ".join(words), "w1 w1 w2 W3"], "id": [1, None], "held_out": [False, False], "group": [0, 2]})
    chunks = [pa.Table.from_batches(lm_scoring._read([texts], context_mixing.untrained())) for _ in range(2)]
    assert all(c.num_rows <= 1 + 1024 for c in chunks)  # not a row for each word
    listed = pa.concat_tables(chunks).filter(pc.field("range").is_valid())
    answers = [lm_scoring.add_words(listed.filter(pc.field("range") == i)).to_pylist() for i in set(listed["range"].to_pylist())]
    totals = sum(np.frombuffer(r["totals"], "<i8") for rows in answers for r in rows if r["totals"]).reshape(5, -1)
    assert totals[:, :4].tolist() == [[10_012, 10_002, 0, 10], [5_001, 5_001, 0, 4], [0, 0, 0, 0], [4_997, 5_001, 0, 3], [4, 2, 0, 2]]
    key = chunks[0]["chunk"][0].as_py()
    found = np.concatenate([lm_scoring._unpack(r["counts"], "<i8").reshape(-1, 7) for rows in answers for r in rows if r["of_chunk"] == key])
    assert sorted(found[:, 0]) == list(range(5_001)) and found[found[:, 0] == 0, 1:].tolist() == [[2, 0, 4, 0, 0, 0]]  # w1 is the most frequent


def test_language_model_heeds_the_order_of_words(spark):
    rnd, sentence = random.Random(3), "the old mill by the river grinds corn for every village".split()
    texts = [" ".join(sentence[rnd.randrange(5):] + sentence) for _ in range(200)]
    texts += [" ".join(sentence), " ".join(rnd.sample(sentence, len(sentence)))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    score = {r.doc_id: r.score for r in lm_scoring.score_documents(table, F.col("doc_id") >= 200).filter("held_out").collect()}
    assert score[200] > score[201] + 3


def test_language_model_base_and_score(docs, none, texts):
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    tokens = {i: [*re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()).split(), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = sum(counts.values())
    found = lm_scoring.score_documents(docs, remainder("doc_id", 5) == 1).collect()
    assert len(found) == len(texts)
    for r in found:
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words))
        assert r.score < 0
    assert lm_scoring.score_documents(none, F.lit(False)).count() == 0
    assert lm_scoring.score_documents(docs.limit(3), F.lit(True)).count() == 3  # nothing to learn from


def test_license_statements_with_changes_are_found(spark):
    mit, gpl = license_scan.TEMPLATES["MIT"], license_scan.TEMPLATES["GPL-3.0"]
    rows = [(1, "Intro é.\n" + mit.upper() + " tail"), (2, gpl.replace("redistribute it and/or", "share it or")), (3, None), (4, ""),
            (5, "All rights are not reserved here."), (6, "Released under the MIT License. More. Released under the MIT license.")]
    found = defaultdict(list)
    for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r.doc_id].append(r)
        assert dict(rows)[r.doc_id][r.start:r.end] == r.statement
    assert {i: [r.license for r in rs] for i, rs in found.items()} == {1: ["MIT"], 2: ["GPL-3.0"], 6: ["MIT-notice"] * 2}
    assert found[1][0].coverage == 1 and 0.7 <= found[2][0].coverage < 1


def test_license_relatives_and_whole_texts_are_told_apart(spark):
    whole = {n: t for n, t in license_scan.TEMPLATES.items() if n.endswith("-text")}
    expected = {"This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0-notice"],
                "This work is licensed under the GNU General Public License, version 7.": [],
                "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0-notice"],
                "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0-notice"], "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0-notice"],
                whole["MIT-text"] + "\nAnd again:\n" + whole["MIT-text"]: ["MIT-text"] * 2} | {"Some words. " + t: [n] for n, t in whole.items()}
    texts, found = list(expected), defaultdict(list)
    for r in license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r.doc_id].append(r.license)
    assert {t[:80]: found[i] for i, t in enumerate(texts)} == {t[:80]: n for t, n in expected.items()}


def test_licenses_named_in_short_and_reworded_clauses(spark):
    bsd = license_scan.TEMPLATES["BSD-3-Clause-text"]
    start = bsd.index("Neither the name of")
    author = bsd[:start] + "The name of the author may not" + bsd[bsd.index(" be used to endorse", start):]
    expected = {author: "BSD-3-Clause", bsd.replace("Neither the name of", "Neither the names of"): "BSD-3-Clause", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
                "SPDX-License-Identifier: LGPL-3.0-only": "LGPL-3.0", "Licensed under GPLv2.": "GPL-2.0", "Released under the Apache 2.0 license.": "Apache-2.0",
                "All rights reserved.": None}
    texts = list(expected)
    found = {r.doc_id: r.license for r in license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        assert found.get(i, "").startswith(expected[text] or "") and (i in found) == (expected[text] is not None), text[-80:]


def test_texts_without_letters_have_no_language(spark):
    english, german = "the mill by the river grinds corn for every village ", "die muehle am fluss mahlt das korn fuer jedes dorf "
    texts = ["½ 12", "²", "Ⅷ ٣", english * 9]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [r for r in language_id.identify(table, {"en": english.encode(), "de": german.encode()}).orderBy("doc_id").collect()]
    assert [r.lang_pred for r in found] == ["und"] * 3 + ["en"] and [r.accepted for r in found] == [False] * 3 + [True]


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held = remainder("doc_id", 4) == 2
    langs = language_id.identify(docs, language_id.learn_dictionaries(docs.filter(~held)))
    right = langs.join(docs.filter(held & F.col("lang").isNotNull()), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.93
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    held = remainder("doc_id", 3) == 1
    weights = quality_classifier.learn_weights(docs.filter(~held).join(labels, "doc_id"))
    right = quality_classifier.score(docs.filter(held), weights).join(labels, "doc_id").agg(
        F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.85


def test_classifiers_take_odd_rows(docs, none):
    found = {r.doc_id: r for r in language_id.identify(docs, {"en": b"same text here one two three"}).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "en"]
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}
    assert language_id.learn_dictionaries(none) == {}
    weights = quality_classifier.learn_weights(none.withColumn("quality", F.lit(1)))
    assert {r.score for r in quality_classifier.score(docs, weights).collect()} == {0.5}
    assert language_id.identify(none, {}).count() == 0 and quality_classifier.score(none, weights).count() == 0
    assert hashlib.sha256(weights.tobytes()).hexdigest() == hashlib.sha256(np.zeros(len(weights)).tobytes()).hexdigest()
