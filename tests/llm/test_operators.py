"""The language-model operators against brute force, on small invented rows."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import components as components_module
from starloom.llm import decontamination, host_reputation, language, near_copies, pieces, quality, repeated_text, sharding, token_store
from starloom.llm.components import connected_components
from starloom.llm.fingerprints import changed_paragraphs, changed_sections, fingerprint, likeness, root
from starloom.llm.textbuf import slices

DOCS = "doc_id long, text string, node long, key string, count int, spans string, shard int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: null, empty, tiny, very long, equal, nearly equal and sharing a passage."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 30)
    out = {0: None, 1: "", 2: " \n ", 3: "one", 4: "one", 5: "ONE two", 6: base, 7: base, 9: base + " end",
           10: base.replace("a", "b", 3), 11: sentence(rng, 20_000), 12: "a " * 400, 13: "▁ x  y\t<|endoftext|> z. 日本"}
    for i in range(20, 40):
        out[i] = f"{sentence(rng, rng.randint(1, 60))} {passage} {sentence(rng, rng.randint(1, 60))}"
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "k", 2, "s", 9) for i, t in texts.items()], DOCS).repartition(3)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_slices_hold_every_text():
    column = pa.array(["ab", None, "c" * 50, "", "d"])
    got = [(i, j, bytes(d), o.tolist()) for i, j, d, o in slices(column, 10)]
    assert b"".join(d for _, _, d, _ in got) == b"ab" + b"c" * 50 + b"d"
    assert [i for i, *_ in got] == [0, *[j for _, j, *_ in got][:-1]] and got[-1][1] == 5


def shingles(text: str | None) -> set:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_copies(spark, docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = {r[0]: (r[1], r[2]) for r in near_copies.near_copies(docs).collect()}
    assert got == {i: (len(s), least[i]) for i, s in sets.items()}
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if least[i] == i}
    assert near_copies.near_copies(empty(spark)).count() == 0


def components(sets: dict[int, set]) -> dict[int, int]:
    """Smallest key that each set reaches by links, from comparing all pairs."""
    least = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


@pytest.fixture
def compared(monkeypatch):
    """How many sets each call brings into tiles, which are small for the test."""
    sizes, original = [], near_copies._compared

    def counted(tiles):
        sizes.append(tiles.count())
        return original(tiles)

    monkeypatch.setattr(near_copies, "TILE", 16)
    monkeypatch.setattr(near_copies, "PIVOTS", 4)
    monkeypatch.setattr(near_copies, "_compared", counted)
    return sizes


def test_large_groups_of_near_copies(spark, compared):
    rng = random.Random(8)
    base = sentence(rng, 150).split()
    texts = {}
    for i in range(160):
        copy = base[: rng.choice([150, 150, 135, 120, 100, 85])]
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = f"w{i}"
        texts[i] = " ".join(copy)
    got = near_copies.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4))
    want = components({i: shingles(t) for i, t in texts.items()})
    assert len(set(want.values())) > 1
    assert {r.doc_id: r.component_id for r in got.collect()} == want
    assert len(compared) == 2


def test_a_phrase_in_every_text_does_not_pair_them_all(spark, compared):
    rng = random.Random(4)
    phrase = sentence(rng, 24)
    texts = {i: f"{phrase} {sentence(rng, 14)}" for i in range(600)}
    texts |= {600 + i: f"{texts[i]} more" for i in range(0, 600, 50)}
    got = near_copies.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i % 600 if i >= 600 else i for i in texts}
    assert len(compared) == 2 and sum(compared) < 200


def test_rare_keys_come_from_one_join_however_common_a_key_is(spark):
    rows = spark.range(3000).selectExpr("id div 3 AS node", "IF(id % 3 = 0, 0, id % 3 * 10000 + id div 6) AS key")
    often = rows.groupBy(F.col("key").alias("of")).agg(F.count("*").alias("often")).where("often > 1")
    rare = near_copies._rarest(rows, often, F.lit(2))
    assert rare._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    # All 1,000 nodes have key 0; each shares two keys with one other node.
    got = {tuple(r) for r in rare.select("node", "key").collect()}
    assert got == {(i, k * 10000 + (3 * i + k) // 6) for i in range(1000) for k in (1, 2)}


def test_tile_links_connect_what_brute_force_connects():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(200) < 0.93], rng.integers(0, 1 << 63, 5, dtype=np.uint64)])) for _ in range(60)]
    want = [(i, j) for i in range(60) for j in range(i) if 180 * len(np.intersect1d(sets[i], sets[j])) >= 80 * (len(sets[i]) + len(sets[j]))]
    got = near_copies._tile_links(np.zeros(60), np.arange(60), sets)

    def parts(links):
        root = list(range(60))
        for _ in root:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert parts(got) == parts(want)


def test_connected_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    got = {tuple(r) for r in connected_components(edges).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(100, 90), (95, 90)}


def test_connected_components_of_a_random_graph(spark, monkeypatch):
    monkeypatch.setattr(components_module, "HELD_EDGES", 300)
    edges = np.random.default_rng(5).integers(0, 3000, (2500, 2)).tolist()
    root = list(range(3000))
    for a, b in edges:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    got = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(8)).collect()
    assert sorted(map(tuple, got)) == [(i, r) for i, r in enumerate(root) if i != r]


def test_connected_components_take_few_jobs(spark):
    """The driver keeps the plan and the tasks of every job."""
    edges = [(i, i + 1) for i in range(300)] + [(999, i) for i in range(400, 900)]
    frame = spark.createDataFrame(edges, "a long, b long").repartition(4)
    spark.sparkContext.setJobGroup("components", "connected components")
    try:
        connected_components(frame)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("components"))
    assert jobs <= 40


def test_repeated_text(spark, docs, texts):
    owner: dict[bytes, int] = {}
    want = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if owner.setdefault(data[p : p + 50], i) < i:
                gone[p : p + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        want[i] = (len(data), kept, int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()))
    got = {r[0]: (r[1], bytes(r[2]), r[3], r[4]) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == want
    cut = repeated_text.without_repeats(docs)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect() if not want[r.doc_id][2]} == {i: t for i, t in texts.items() if not want[i][2]}
    assert repeated_text.remove_repeats(empty(spark)).count() == 0


def test_equal_runs_sorts_by_all_bytes():
    rows = np.array([list(b"abcdefgh12"), list(b"abcdefgh13"), list(b"abcdefgh12"), list(b"zbcdefgh12")], np.uint8)
    found, run = repeated_text.equal_runs(rows)
    assert sorted(found.tolist()) == [0, 2] and len(set(run.tolist())) == 1


def test_benchmark_overlaps(spark):
    rng = random.Random(8)
    item, other = sentence(rng, 40), sentence(rng, 40)
    capitals = "".join(c if c == "ß" else c.upper() for c in item)
    changed = item.split()
    changed[7] = changed[19] = changed[30] = "replaced"
    rows = [(1, f"{other} {capitals}. {other}"), (2, f"x {' '.join(changed)}"), (3, other), (4, None), (5, ""), (6, " ".join(item.split()[:6])), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (10, "too short"), (11, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start_word, r.n_words, r.n_equal) for r in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert got == {(1, 9): (40, 40, 40), (2, 9): (1, 40, 37)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {3, 4, 5, 6, None}
    assert decontamination.benchmark_overlaps(docs, bench.limit(0)).count() == 0


def test_short_items_are_found_with_every_replacement_allowed(spark):
    # Invented items of 1 to 12 words; each text holds one of them with as many words replaced as may differ, or one more.
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in range(1, 13)}
    rows, want = [], set()
    for n, item in items.items():
        differ = n // 5
        for out in [*itertools.combinations(range(n), differ), tuple(range(differ + 1))]:
            text = ["x" if k in out else w for k, w in enumerate(item)]
            if len(out) == differ:
                want.add((len(rows), n, 2, n, n - differ))
            rows.append((len(rows), " ".join(["before", "it", *text, "after"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(i)) for n, i in items.items()], "item_id long, text string")
    assert {tuple(r) for r in decontamination.benchmark_overlaps(docs, bench).collect()} == want


def test_any_two_of_thirteen_words_may_differ():
    words = np.arange(1, 14, dtype=np.uint64)
    for out in itertools.combinations(range(13), 2):
        changed = words.copy()
        changed[list(out)] = 99
        assert any((decontamination.seeds(words, m) == decontamination.seeds(changed, m)).any() for m in decontamination.MASKS), out


def test_chance_words_contaminate_nothing(spark):
    docs = spark.createDataFrame([(1, "the end"), (2, "so the five words are here")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "the"), (2, "the five words are here")], "item_id long, text string")
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()] == [1]


def test_token_file(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        token_store.write_tokens(docs, str(tmp_path / "ids"), f.read())
    start, want = 0, {}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        want[i] = (start, len(ids), ids)
        start += len(ids)
    got = {r.key: (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in token_store.read_tokens(spark, str(tmp_path / "ids")).collect()}
    assert got == want


def test_any_token_is_found_alone():
    ids = np.random.default_rng(1).choice(np.array([0, 5, 255, 256, 65_535, 65_536, 2**24], np.uint32), 3000)
    segment = token_store.Segment(*token_store.pack(ids).values())
    assert [segment.token(i) for i in range(3000)] == ids.tolist()
    assert segment.tokens(511, 1030).tolist() == ids[511:1030].tolist()


def test_pieces(spark, docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = pieces.read_model(path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = docs.select("doc_id", pieces.piece_ids(model, "text").alias("ids"))
    got = {r[0]: (r[1], r[2]) for r in rows.select("doc_id", "ids", pieces.piece_text(model, "ids")).collect()}
    want = {i: library.encode(t or "") for i, t in texts.items()}
    assert got == {i: (ids, library.decode(ids)) for i, ids in want.items()}
    # Ids that no text gives: half a character, control ids, a text that starts with blanks.
    odd = [[3 + 0xC3], [1, 300, 2], [0], [3 + 0xA9, 300], [28705, 28705, 300], []]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate([*odd, None])], "i int, ids array<int>")
    got = [r[0] for r in rows.orderBy("i").select(pieces.piece_text(model, "ids")).collect()]
    assert got == [*(library.decode(x) for x in odd), ""]


def test_urls(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("block", "net", "/n/")]
    urls = {1: "http://A.Bad.com/x/1?q", 2: "https://good.com#a://b", 3: "no address", 4: None, 5: "http://notbad.com/x/",
            6: "http://s.net/n/", 7: "http://s.net/other", 8: "http://com/", 9: "http://q.org/"}
    rows = [(i, u, "own") for i, u in urls.items()] + [(100 + i, "http://s.net/n/", "own") for i in range(30)]
    got = {r.id: r for r in host_reputation.judge_urls(spark.createDataFrame(rows, "id int, url string, host string"), rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.bad.com", "/x/1", "bad.com/x/", "block")
    assert (got[2].host, got[2].path, got[2].rule) == ("good.com", "", None)
    assert (got[3].host, got[3].path) == (got[4].host, got[4].path) == ("", "")
    assert (got[5].rule, got[8].rule) == ("com/", "com/")
    assert (got[7].rule, got[7].verdict) == (None, "block")
    assert all(r.verdict in ("allow", "block") for r in got.values())


def test_pages_beside_a_blocked_folder_are_allowed(spark):
    rules = [("block", "net", "/n/")]
    rows = [(i, f"http://h{i % 5}.net/{'n' if i % 2 else 'other'}/{i}") for i in range(200)]
    got = host_reputation.judge_urls(spark.createDataFrame(rows, "id int, url string"), rules).collect()
    assert all(r.verdict == ("block" if r.id % 2 else "allow") for r in got)


def test_labelled_outcomes_decide_and_the_first_of_equal_rules_wins(spark):
    # Invented hosts: of 40 known pages each, 36 were blocked on a.test, 4 on b.test.
    known = [(f"{h}.test", int(i < bad)) for h, bad in (("a", 36), ("b", 4)) for i in range(40)]
    outcomes = spark.createDataFrame([*known, ("a.test", None)], "host string, bad int")
    pages = spark.createDataFrame([(h, f"http://{h}/x") for h in ("a.test", "b.test", "www.a.test", "r.org")], "id string, url string")
    rules = [("allow", "r.org", "/"), ("block", "r.org", "/")]
    got = {r.id: r for r in host_reputation.judge_urls(pages, rules, outcomes=outcomes).collect()}
    assert {i: r.verdict for i, r in got.items()} == {"a.test": "block", "b.test": "allow", "www.a.test": "block", "r.org": "allow"}

    def shrunk(children, prior):
        """Posterior means and weights by hand: children are (n, bad), priors their parents' means."""
        spread = sum((b - n * m) ** 2 / n for (n, b), m in zip(children, prior))
        chance = sum(m * (1 - m) for m in prior)
        most = sum(n * m * (1 - m) for (n, _), m in zip(children, prior))
        w = 1 / min(max((spread - chance) / (most - chance), 0.01), 0.9) - 1
        return [((b + w * m) / (n + w), n + w) for (n, b), m in zip(children, prior)]

    (top, _), = shrunk([(80, 40)], [41 / 82])
    domains = shrunk([(40, 36), (40, 4)], [top, top])
    for host, (mean, weight) in zip(("a.test", "b.test"), shrunk([(40, 36), (40, 4)], [m for m, _ in domains])):
        assert got[host].block_bound == pytest.approx(max(0, mean - 1.64 * (mean * (1 - mean) / (weight + 1)) ** 0.5))


def test_heavy_groups_are_evened_out_by_all_others(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RUN", 500)
    # Made-up sizes: one group holds a third of all bytes, another a tenth.
    sizes = [400_000, 120_000, *np.random.default_rng(4).integers(50, 250, 4500).tolist()]
    rows = spark.createDataFrame([(i, i if i else None, s) for i, s in enumerate(sizes)], "id long, group long, size long")
    got = sharding.balanced_shards(rows, 5).collect()
    loads = np.bincount([r.shard for r in got], [r["size"] for r in got], 5)
    assert len(got) == len(sizes) and loads.max() == 400_000
    assert np.ptp(np.sort(loads)[:4]) < 100
    assert sharding.balanced_shards(rows.limit(0), 5).count() == 0


def test_shards(spark, docs, texts):
    rows = docs.select("doc_id", "shard", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("size"), F.md5(F.coalesce("text", F.lit(""))).alias("group"))
    got = sharding.balanced_shards(rows, 4).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    assert len({(r.group, r.shard) for r in got}) == len({r.group for r in got})
    for s in range(4):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    sizes = np.zeros((500, 4), np.int64)
    sizes[:, 0] = np.random.default_rng(2).integers(1, 10_000, 500)
    loads = np.bincount(sharding.combine(sizes)[:, 0], sizes[:, 0], 4)
    assert loads.max() - loads.min() <= 2


def test_fingerprints(spark):
    # Invented texts; the second differs from the first in its last section.
    a, b = "One. Two.\nThree. Four. Five.\nSix.", "One. Two.\nThree. Four. Five.\nSeven."
    rows = spark.createDataFrame([(a, a), (a, b), (None, ""), (a, "")], "a string, b string")
    f, g = fingerprint("a"), fingerprint("b")
    got = rows.select(f == g, root(f) == root(g), likeness(f, g), changed_sections(f, g)).collect()
    assert [tuple(r) for r in got] == [(True, True, 1.0, []), (False, False, 7 / 9, [2]), (True, True, 1.0, []), (False, False, 0.0, [0, 1, 2])]


def test_fingerprints_of_long_sentences(spark):
    # Invented texts without sentence ends: words, one repeated word, symbols, no blanks. The second half is replaced.
    rng = random.Random(3)
    texts = [sentence(rng, 64), "again " * 64, "x1; " * 64, sentence(rng, 200).replace(" ", "")]
    rows = [(t, t[: len(t) // 2] + "other words " * (len(t) // 24)) for t in texts]
    f, g = fingerprint("a"), fingerprint("b")
    got = spark.createDataFrame(rows, "a string, b string").select(likeness(f, g), changed_paragraphs(f, g)).collect()
    assert all(0.25 < r[0] < 0.6 for r in got), got
    assert got[0][1] in ([4, 5, 6, 7], [3, 4, 5, 6, 7])
    one = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(one, one.replace("w17", "new"))], "a string, b string")
    assert [tuple(r) for r in rows.select(changed_sections(f, g), changed_paragraphs(f, g)).collect()] == [([0], [2])]


def test_languages(spark):
    rng = random.Random(4)
    words = {"x": ["the", "and", "thing", "with"], "y": ["der", "und", "schön", "auch"]}
    rows = [(lang, " ".join(rng.choices(w, k=30))) for lang, w in words.items() for _ in range(20)]
    profiles = language.fit_languages(spark.createDataFrame([*rows, (None, "zzz"), ("x", None)], "lang string, text string"))
    asked = spark.createDataFrame([("AND THE THING",), ("auch schön",), (None,), ("",), ("12 !",)], "text string")
    got = [tuple(r[0]) for r in asked.select(language.language_of(profiles, "text")).collect()]
    assert [g[0] for g in got] == ["x", "y", "und", "und", "und"] and all(0 <= g[1] <= 1 for g in got)
    assert asked.select(language.language_of({}, "text").lang).distinct().collect()[0][0] == "und"


def test_quality(spark):
    rng = random.Random(6)
    good = [(i, sentence(rng, 60).capitalize() + ".", 1) for i in range(0, 60, 2)]
    bad = [(i, sentence(rng, 60).upper().replace(" ", "!! "), 0) for i in range(1, 61, 2)]
    rows = spark.createDataFrame([*good, *bad, (90, None, None), (91, "", None)], "doc_id long, text string, label int")
    labels = rows.where("doc_id < 40").select("doc_id", F.col("label").alias("quality"))
    model = quality.fit_quality(rows, labels)
    got = {r[0]: r[1] for r in rows.select("doc_id", quality.quality_score(model, "text")).collect()}
    assert all((got[i] >= 0.3) == (i % 2 == 0) for i in range(60)) and 0 <= got[90] == got[91] <= 1
    assert quality.keep_good(rows, labels).columns == rows.columns
    blind = quality.fit_quality(rows, labels.limit(0))
    assert rows.select(quality.quality_score(blind, "text")).distinct().collect()[0][0] == 0.5
