"""City spelling clusters on invented spellings, and the attendance forecast
against a mean baseline on held-out competitions."""

from __future__ import annotations

from starloom import jobs
from starloom.plans.forecast import forecast_attendance, held_out_error
from starloom.plans.places import city_alias_clusters
from tests.conftest import table_dir

SCHEMA = "id string, cityName string, countryId string"


def test_spellings_of_one_place_share_a_cluster(spark):
    # Invented spellings: accents, case, punctuation, stray and no-break spaces.
    rows = [
        ("c1", "São Paulo", "BR"), ("c2", "Sao Paulo", "BR"), ("c3", " SAO  PAULO ", "BR"),
        ("c4", "St. Ives, Harrowmark", "HM"), ("c5", "St Ives Harrowmark", "HM"), ("c6", "St Ives Harrowmark", "HM"),
        ("c7", "Sao Paulo", "PT"), ("c8", "Rio", "BR"), ("c9", None, "BR"),
    ]
    got = city_alias_clusters(spark.createDataFrame(rows, SCHEMA)).collect()
    clusters = {(r["countryId"], tuple(r["spellings"])): (r["cluster"], r["n_competitions"], len(r["place_keys"])) for r in got}
    assert clusters[("BR", (" SAO  PAULO ", "Sao Paulo", "São Paulo"))][1:] == (3, 3)
    assert clusters[("HM", ("St Ives Harrowmark", "St. Ives, Harrowmark"))] == ("St Ives Harrowmark", 3, 1)
    assert ("PT", ("Sao Paulo",)) in clusters and ("BR", ("Rio",)) in clusters
    assert sum(r["n_competitions"] for r in got) == 8


def test_clusters_cover_every_competition_once(spark):
    root = table_dir("sf0.01")
    comp = spark.read.parquet(f"{root}/competitions.parquet")
    total = comp.where("cityName IS NOT NULL AND countryId IS NOT NULL").count()
    got = jobs.city_alias_clusters(spark, root).collect()
    assert sum(r["n_competitions"] for r in got) == total
    spellings = [(r["countryId"], s) for r in got for s in r["spellings"]]
    assert len(spellings) == len(set(spellings))


def test_forecast_beats_mean_on_held_out(spark):
    root = table_dir("sf0.1")
    fc = forecast_attendance(
        spark.read.parquet(f"{root}/round_results.parquet"), spark.read.parquet(f"{root}/competitions.parquet")
    )
    err = held_out_error(fc.predictions).first()
    assert err["mae_model"] < err["mae_mean"]
    assert fc.predictions.count() == spark.read.parquet(f"{root}/competitions.parquet").count()
