"""Collocations against a plain count of phrases, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starloom.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase long, f string, rank int"


def counted(texts, longest):
    counts, total = Counter(), Counter()
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            counts.update((lang or "und", tuple(w[i : i + n])) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    return counts, total


def expected(texts, longest=3, least=10, top=2000, percent=50):
    counts, total = counted(texts, longest)
    often = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    rows = []
    for (lang, p), a in often.items():
        if any(k[0] == lang and len(k[1]) > len(p) and 100 * b >= percent * a and any(k[1][i : i + len(p)] == p for i in range(len(k[1])))
               for k, b in often.items()):
            continue
        score, _, left, right = min((1_000_000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]])
                                    for k in range(1, len(p)))
        rows.append((lang, -score, -a, " ".join(p), left, right))
    out, rank = [], Counter()
    for lang, score, a, p, left, right in sorted(rows, key=lambda r: (*r[:3], r[3].encode())):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], p, -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    vocabulary = ["new", "york", "New", "of", "the", "é", "日本", "a", "b", "c-d", "x"]
    make = lambda: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randint(1, 120)))
    copied = make()
    out = [(make(), rng.choice(["en", "de", None])) for _ in range(60)]
    return [*out, *[(copied, "en")] * 30, (None, "en"), ("", None), (" .\n", "xx"), ("lone", "yy"), ("again " * 5000, "en"), ("york", "en")]


@pytest.mark.parametrize("longest, top", [(3, 2000), (3, 5), (2, 2000), (4, 2000)])
def test_collocations(spark, texts, longest, top):
    docs = spark.createDataFrame([(i, t, lang, 1, "f", 2) for i, (t, lang) in enumerate(texts)], DOCS).repartition(4)
    got = phrases.collocations(docs, top=top, longest=longest)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == expected(texts, longest, top=top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a, left, right = 3_000_000_019, 3_000_000_037, 3_000_000_077
    rows = [("x", "p q", 2, a), ("x", "p", 1, left), ("x", "q", 1, right)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n_words int, f long")
    total = spark.createDataFrame([("x", 7)], "lang string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (counts, total))
    got = phrases.collocations(counts).collect()
    assert [r.score for r in got] == [1_000_000 * a * a // (left * right)]
