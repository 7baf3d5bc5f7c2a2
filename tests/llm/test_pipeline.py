"""The corpus pipeline's stages on a small invented corpus, each against a plain version."""

from __future__ import annotations

import random

import corpus_pipeline



def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)).capitalize() + "."


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    passage, item = prose(rng, 60), prose(rng, 40)
    good = {i: f"{prose(rng, 80)} {passage if i in (3, 5) else ''} {prose(rng, 40)}" for i in range(40)}
    good[6] = good[2].replace("a", "b", 1)
    good[9] = f"{prose(rng, 50)} {item} {prose(rng, 50)}"
    bad = {i: prose(rng, 60).upper().replace(" ", "!! ") for i in range(100, 130)}
    docs = {**good, **bad}
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write([(i, t, "en", "web", len(t)) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, int(i < 100), 0) for i in docs if i % 2], "doc_id long, quality int, toxic int", "labels")
    write([(1, item)], "item_id long, text string", "benchmark")

    rows, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = rows.columns
        rows = stage(spark, rows, str(tmp_path))
        kept[name] = {r.doc_id: r for r in rows.collect()}
        assert name == "pieces" or rows.columns == columns
    assert set(kept["quality"]) == set(good)
    assert set(kept["near copies"]) == set(good) - {6}
    texts = {i: r.text for i, r in kept["repeated text"].items()}
    assert passage in texts[3] and passage not in texts[5]
    assert all(t == good[i] for i, t in texts.items() if i != 5)
    assert set(kept["benchmark passages"]) == set(good) - {6, 9}
    ids = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert ids == {i: r.ids for i, r in kept["pieces"].items()} and all(ids.values())
