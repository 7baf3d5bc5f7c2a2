"""Removal of common lines against a plain count, on small invented texts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from starloom.llm.common_lines import drop_common_lines

DOCS = "doc_id long, text string, hash string, line int, n_dropped string"
SPACE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def expected(texts: list[tuple[int | None, str | None]], least: int, keep_first: bool, chars: int) -> list[tuple]:
    owners, first = defaultdict(set), {}
    for i, text in sorted((r for r in texts if r[0] is not None), key=lambda r: r[0]):
        for n, line in enumerate((text or "").split("\n")):
            owners[key(line)].add(i)
            first.setdefault(key(line), (i, n))
    out = []
    for i, text in texts:
        lines = (text or "").split("\n")
        gone = [i is not None and len(key(x)) >= chars and len(owners[key(x)]) >= least and not (keep_first and first[key(x)] == (i, n))
                for n, x in enumerate(lines)]
        out.append((i, None if text is None else "\n".join(x for x, g in zip(lines, gone) if not g), sum(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("least, keep_first, chars", [(10, False, 1), (2, True, 1), (3, False, 4), (1, False, 1)])
def test_common_lines(spark, least, keep_first, chars):
    rng = random.Random(least)
    pool = ["Share this", " share THIS\t", "É", "é", "a", "\x0b", "", "long line " * 50, *(f"line {i}" for i in range(60))]
    texts = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 12)))) for i in range(150)]
    # One line in every text, so that it spans several ranges.
    texts = [(i, f"{t}\nHot line") for i, t in texts] + [(200, None), (201, ""), (202, "\n\n"), (None, "Hot line"), (203, "x\n" * 5000 + "a")]
    texts += [(300 + i, f"Hot line\nown {i}") for i in range(5)]
    docs = spark.createDataFrame([(i, t, "h", 1, "n") for i, t in texts], DOCS).repartition(5)
    got = drop_common_lines(docs, least_docs=least, keep_first=keep_first, least_chars=chars)
    assert got.columns == ["doc_id", "text", "hash", "line", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_dropped) for r in got.collect()), key=str) == expected(texts, least, keep_first, chars)


def test_rows_of_one_key_keep_their_own_lines(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "c\nb\nd"), (2, "b")]
    got = drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string"), least_docs=2).collect()
    assert sorted(tuple(r) for r in got) == [(1, "a", 1), (1, "a", 1), (1, "c\nd", 1), (2, "", 1)]
    assert drop_common_lines(spark.createDataFrame([], DOCS)).count() == 0
