"""Key, path and member-name column functions on edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.functions import (
    base_name,
    continent_adjective,
    date_key,
    extension,
    place_key,
    slug,
    stem,
    version_number,
    version_token,
)
from starloom.sources.members import is_kept_member, member_table


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_place_key_edge_cases(spark):
    rows = [("St. John's", "Canada"), ("İzmir", "Turkey"), ("北京", "China"), (None, "X"), ("  Moneth ", "Nis")]
    got = one(spark, place_key("a", "b"), rows, "a string, b string")
    assert got == ["st_johns_canada", "izmir_turkey", "北京_china", None, "__moneth__nis"]


def test_slug_keeps_letters_numbers_spaces_and_controls(spark):
    nbsp, tab = " ", "\t"
    rows = [("a  b-c/d",), ("m²½",), (f"x{tab}y",), (f"x{nbsp}y",), ("café",), ("são",), (None,)]
    got = one(spark, slug("a"), rows, "a string")
    assert got == ["a__b-cd", "m²½", f"x{tab}y", f"x{nbsp}y", "cafe", "são", None]


def test_slug_is_idempotent_and_has_no_space(spark):
    # Invented names with punctuation, accents and symbols.
    rows = [("Zürich Open 2024!",), ("A. B. (C) & D",), ("Ærø — Cup",)]
    once = one(spark, slug("a"), rows, "a string")
    twice = one(spark, slug(slug("a")), rows, "a string")
    assert once == twice
    assert all(" " not in s for s in once)


def test_date_key_and_adjective(spark):
    assert one(spark, date_key("d", "m", "y"), [(30, 2, 2023), (3, 6, 2023), (None, 1, 2020)], "d int, m int, y int") == [
        "30_2_2023", "3_6_2023", None,
    ]
    names = [("Europe",), ("Multiple Continents",), ("multiple continents",), (None,)]
    assert one(spark, continent_adjective("a"), names, "a string") == [
        "Europen", "Multiple", "multiple continentsn", None,
    ]


def test_path_parts(spark):
    rows = [("landing/s/EXP_export171_20260413T180007Z.tsv.zip",), ("README.md",), ("a/.hidden",), ("noext",)]
    df = spark.createDataFrame(rows, "p string")
    got = df.select(base_name("p"), stem("p"), extension("p"), version_token("p")).collect()
    assert [tuple(r) for r in got] == [
        ("EXP_export171_20260413T180007Z.tsv.zip", "EXP_export171_20260413T180007Z.tsv", ".zip",
         "EXP_export171_20260413T180007Z"),
        ("README.md", "README", ".md", "README"),
        (".hidden", ".hidden", "", ""),
        ("noext", "noext", "", "noext"),
    ]
    assert one(spark, version_number("p"), [("EXP_export171_x",), ("latest",)], "p string") == [171, None]


def test_member_selection(spark):
    rows = [("x_Results.tsv",), ("x_OldResults.tsv",), ("x_Scrambles.tsv",), ("README.md",), ("Results",)]
    df = spark.createDataFrame(rows, "m string")
    got = df.select(member_table("m"), is_kept_member("m")).collect()
    assert [tuple(r) for r in got] == [
        ("Results", True), ("Results", True), (None, False), (None, True), (None, True),
    ]


def test_null_names_order(spark):
    from starloom.functions import null_names

    df = spark.createDataFrame([(None, "e", None), ("c", "e", "p")], "a string, b string, c string")
    assert [r[0] for r in df.select(null_names(["a", "b", "c"])).collect()] == [["a", "c"], []]


def test_url_origin(spark):
    from starloom.functions import url_origin

    got = one(spark, F.concat(url_origin("u"), F.lit("/f")), [("https://h.example.org/x/y.html",)], "u string")
    assert got == ["https://h.example.org/f"]


def test_enrich_null_keys(spark):
    from starloom.operators.joins import enrich

    left = spark.createDataFrame([("a",), (None,)], "k string")
    right = spark.createDataFrame([("a", 1), (None, 2)], "rk string, v int")
    plain = {(r["k"], r["v"]) for r in enrich(left, right, "k", "rk").collect()}
    safe = {(r["k"], r["v"]) for r in enrich(left, right, "k", "rk", null_safe=True).collect()}
    assert plain == {("a", 1), (None, None)}
    assert safe == {("a", 1), (None, 2)}


def test_hot_key_join_matches_plain_join(spark):
    from starloom.operators.joins import join_lines_to_lookup

    # Invented rows: key "h" holds most lines, one line has a NULL key, and
    # one key has no lookup row.
    lines = spark.createDataFrame(
        [(i, "h") for i in range(40)] + [(100, "c1"), (101, "c2"), (102, None), (103, "miss")], "n int, k string"
    )
    lookup = spark.createDataFrame([("h", 1), ("c1", 2), ("c2", 3), (None, 4)], "lk string, v int")
    for how in ("left", "inner"):
        for null_safe in (False, True):
            split = join_lines_to_lookup(
                lines, lookup, ["k"], ["lk"], how, null_safe=null_safe, share=0.2, max_broadcast_rows=0
            )
            cond = lines.k.eqNullSafe(lookup.lk) if null_safe else lines.k == lookup.lk
            plain = lines.join(lookup, cond, how)
            assert sorted(map(tuple, split.select("n", "v").collect()), key=str) == sorted(
                map(tuple, plain.select("n", "v").collect()), key=str
            )


def test_group_size_with_hot_groups(spark):
    from starloom.operators.aggregates import with_group_size

    df = spark.createDataFrame([(i, "a" if i < 30 else None) for i in range(33)], "n int, k string")
    for max_rows in (0, 100):
        rows = with_group_size(df, ["k"], share=0.5, max_broadcast_rows=max_rows).collect()
        assert {r["n"]: r["group_size"] for r in rows} == {i: (30 if i < 30 else 3) for i in range(33)}
