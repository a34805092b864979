"""The phrase miner against a plain count of all phrases, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from barline.llm.collocations import collocations

CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows: list[tuple[str | None, str | None]], top: int, least: int, longest: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p, c in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] <= c}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up(seed: int) -> list[tuple[str | None, str | None]]:
    rnd = random.Random(seed)
    words = [f"{c}{i}" for i in range(25) for c in ("w", "É", "日")]
    fixed = [" ".join(rnd.choices(words, k=rnd.randint(2, 7))) for _ in range(15)]
    rows: list[tuple[str | None, str | None]] = [(None, "en"), ("", "en"), (" .\t", None), ("one", "xx"), ("a " * 500, "en"), ("A b. A b\nA B, a\tb", None)]
    for _ in range(150):
        parts = [rnd.choice([rnd.choice(fixed), words[min(int(rnd.expovariate(0.1)), 74)]]) + rnd.choice([" ", " ", " ", "\t", ". ", ",", "\n"]) for _ in range(40)]
        rows.append(("".join(parts), rnd.choice(["en", "en", "en", "de", None])))
    return rows


@pytest.mark.parametrize("top, least, longest, first_share", [(2000, 4, 5, 50), (12, 4, 5, 40), (5, 10, 3, 1), (12, 3, 5, 10_000)])
def test_the_first_phrases_match_a_plain_count(spark, top, least, longest, first_share):
    rows = made_up(top)
    docs = spark.createDataFrame([(t, lang, "clash", 1) for t, lang in rows], "text string, lang string, phrase string, n int").repartition(4)
    found = collocations(docs, top=top, least=least, longest=longest, first_share=first_share)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, top, least, longest)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
