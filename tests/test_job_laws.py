"""Properties the jobs without a fixed SQL answer must keep, on the sf0.01 tables."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastats.plans import district_reports as d
from areastats.plans import forecasting, modelling, panel
from areastats.plans import side_reports as s
from areastats.plans.city import SIDE_POPULATION


def test_side_rates_recover_whole_counts(spark, sf001):
    for r in s.side_rate_report(spark, sf001).collect():
        for side, col in (("south", "south_per_capita_perc"), ("north", "north_per_capita_perc")):
            count = r[col] * SIDE_POPULATION[side]
            assert abs(count - round(count)) < 1e-6


def test_rounded_shares_sum_near_one(spark, sf001):
    shares = s.race_share_rounded(spark, sf001).groupBy("grp").agg(
        F.sum("pop_perc").alias("t"), F.count("*").alias("n")).collect()
    assert {r["grp"] for r in shares} == {"north", "south", "officers"}
    for r in shares:
        assert abs(r["t"] - 1) <= 0.00005 * r["n"] + 1e-12


def test_unit_shares_sum_to_one(spark, sf001):
    for r in d.officer_share_by_unit(spark, sf001).groupBy("last_unit_id") \
            .agg(F.sum("share").alias("t")).collect():
        assert math.isclose(r["t"], 1.0, rel_tol=1e-12)


def test_outlines_are_rounded_geojson(spark, sf001):
    maps = d.district_map(spark, sf001).collect()
    assert maps
    areas = {r["id"]: r["polygon"] for r in
             spark.read.parquet(f"{sf001}/area.parquet").select("id", "polygon").collect()}
    for r in maps:
        g = json.loads(r["polygon"])
        assert g["type"] == "Polygon"
        want = [[[float(np.round(v + 0.0, 4)) for v in p] for p in ring] for ring in areas[r["area_id"]]]
        got = g["coordinates"]
        assert len(got) == len(want)
        for ring_g, ring_w in zip(got, want):
            for pg, pw in zip(ring_g, ring_w):
                assert all(abs(a - b) < 1e-9 for a, b in zip(pg, pw))


def test_composition_shares_are_fractions(spark, sf001):
    rows = d.district_composition_pct(spark, sf001).collect()
    assert rows
    assert all(0 < r["officer_pct"] <= 1 and 0 <= r["community_pct"] <= 1 for r in rows)
    counts = d.district_composition_counts(spark, sf001).collect()
    assert all(r["officer_cnt"] > 0 for r in counts)


def test_approximate_answers_stay_within_bounds(spark, sf001):
    exact = {r["race"]: r["complaints"] for r in d.complainant_distribution(spark, sf001).collect()}
    approx = {r["race"]: r["complaints"] for r in
              d.complainant_distribution_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    em = s.side_median_income(spark, sf001).first()
    am = s.median_by_side_approx(spark, sf001).first()
    assert em == am


def test_panel_survives_csv_exactly(spark, sf001):
    a = panel.modelling_panel(spark, sf001)
    b = panel.panel_csv_roundtrip(spark, sf001)
    assert a.schema == b.schema
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scaled_features_have_unit_variance(spark, sf001):
    stats = modelling.standard_scale(spark, sf001).groupBy("feature").agg(
        F.avg("scaled").alias("m"), F.var_pop("scaled").alias("v")).collect()
    assert len(stats) == 5
    for r in stats:
        assert abs(r["m"]) < 1e-9 and abs(r["v"] - 1) < 1e-9


def test_value_shares_sum_to_one(spark, sf001):
    for r in modelling.value_shares(spark, sf001).groupBy("column").agg(
            F.sum("share").alias("t")).collect():
        assert math.isclose(r["t"], 1.0, rel_tol=1e-12)


def test_split_sizes(spark, sf001):
    split = modelling.hash_split(spark, sf001)
    n = split.count()
    assert split.filter("split = 'test'").count() == math.ceil(0.2 * n)
    folds = modelling.kfold_assign(spark, sf001).groupBy("fold").count().collect()
    sizes = [r["count"] for r in folds]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_models_are_consistent(spark, sf001):
    ols = {r["term"]: r["coef"] for r in modelling.ols_fit(spark, sf001).collect()}
    ridge = {r["term"]: r["coef"] for r in modelling.ridge_fit(spark, sf001).collect()}
    assert ols.keys() == ridge.keys() and "intercept" in ols
    ranks = modelling.rfe_select(spark, sf001).collect()
    p = len(ranks)
    assert sum(r["selected"] for r in ranks) == p // 2
    assert sorted(r["rank"] for r in ranks if not r["selected"]) == list(range(2, p - p // 2 + 2))
    curve = modelling.ridge_cv(spark, sf001).collect()
    assert len(curve) == 11 and sum(r["best"] for r in curve) == 1
    best = max(curve, key=lambda r: (r["mean_test_score"], -r["alpha"]))
    assert best["best"]
    top = modelling.top_coefficients(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 12))
    assert all(a["abs_coef"] >= b["abs_coef"] for a, b in zip(top, top[1:]))


def test_residual_histogram_counts_test_rows(spark, sf001):
    metrics = {r["split"]: r for r in modelling.regression_metrics(spark, sf001).collect()}
    hist = modelling.residual_histogram(spark, sf001).collect()
    assert len(hist) == 20
    assert sum(r["count"] for r in hist) == metrics["test"]["n"]


def test_boxcox_values_follow_the_formula(spark, sf001):
    lam = {r["feature"]: r["lambda"] for r in modelling.boxcox_lambda(spark, sf001).collect()}
    assert lam
    vals = modelling.boxcox_apply(spark, sf001)
    base = panel.build_panel(spark, sf001)
    for feature, value in lam.items():
        if value is None:
            continue
        joined = vals.filter(F.col("feature") == feature).join(base, ["years", "area_id", "race"])
        for r in joined.limit(20).collect():
            x = float(r[feature])
            want = math.log(x) if value == 0 else (x ** value - 1) / value
            assert math.isclose(r["value"], want, rel_tol=1e-9, abs_tol=1e-9)


def test_forecasts_cover_four_steps(spark, sf001):
    lin = forecasting.forecast_linear(spark, sf001).collect()
    assert sorted({r["step"] for r in lin}) == [1, 2, 3, 4]
    rf = forecasting.forecast_rf(spark, sf001).collect()
    assert {(r["series_id"], r["step"]) for r in rf} == {(r["series_id"], r["step"]) for r in lin}
    mse = forecasting.forecast_mse(spark, sf001).collect()
    assert all(r["n"] > 0 and r["mse"] >= 0 for r in mse)


@pytest.mark.parametrize("job", [modelling.table_profile, modelling.null_profile,
                                 modelling.dedupe_rows, modelling.column_skew,
                                 modelling.dominant_categories])
def test_profiles_run(spark, sf001, job):
    assert job(spark, sf001).count() > 0
