"""Approximate reports stay within their stated error of brute-force answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom import jobs
from tests.conftest import table_dir


def test_distinct_competitors_within_five_percent(spark):
    root = table_dir("sf0.01")
    exact = {r[0]: r[1] for r in jobs.competitors_per_country(spark, root).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_competitors_per_country(spark, root).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_size_quantiles_within_one_percent_of_rank(spark):
    root = table_dir("sf0.01")
    rr, comp = spark.read.parquet(f"{root}/round_results.parquet"), spark.read.parquet(f"{root}/competitions.parquet")
    sizes = rr.groupBy("competitionId").count().join(comp, rr.competitionId == comp.id).groupBy("year").agg(
        F.sort_array(F.collect_list("count")).alias("s")
    )
    by_year = {r["year"]: r["s"] for r in sizes.collect()}
    for r in jobs.approx_competition_size_quantiles(spark, root).collect():
        s = by_year[r["year"]]
        assert r["n_competitions"] == len(s)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = max(1, -(-int(q * len(s) * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(s) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(s))


def test_frequent_competitors_bounds(spark):
    root = table_dir("sf0.01")
    rr = spark.read.parquet(f"{root}/round_results.parquet").where("personId IS NOT NULL")
    total = rr.count()
    exact = {r[0]: r[1] for r in rr.groupBy("personId").count().collect()}
    got = {r[0]: r[1] for r in jobs.frequent_competitors(spark, root).collect()}
    assert {p for p, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(exact[p] >= 0.0009 * total and abs(n - exact[p]) <= 0.0001 * total for p, n in got.items())
