"""Operators on small hand-made rows, checked against brute-force Python."""

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastats.functions import polygon_geojson, round_half_even
from areastats.operators import districts, intervals, prep, profile, series, tagging

GROUPS = [("north", ["Ash", "Birch"]), ("south", ["Cedar", "Peñasco Grove"])]


@pytest.fixture(scope="module")
def areas(spark):
    rows = [(1, "Ash", "community"), (2, "Cedar", "community"), (3, "Elm", "community"),
            (4, "Cedar", "ward"), (5, "1st", "police-districts"), (6, "22nd", "police-districts"),
            (7, "Airport", "police-districts"), (8, "Peñasco Grove", "community")]
    return spark.createDataFrame(rows, "id long, name string, area_type string")


def test_later_tag_wins_and_untagged_stay_null(spark, areas):
    incidents = spark.createDataFrame(
        [("c1",), ("c2",), ("c3",), ("c4",), ("c5",), ("c6",)], "crid string")
    bridge = spark.createDataFrame(
        [("c1", 1), ("c1", 1), ("c2", 2), ("c3", 1), ("c3", 2), ("c4", 3), ("c4", 4),
         ("c6", 8), ("zz", 2)], "allegation_id string, area_id long")
    got = {r["crid"]: r["city_side"] for r in
           tagging.tag_by_area(incidents, bridge, areas, GROUPS).collect()}
    assert got == {"c1": "north", "c2": "south", "c3": "south", "c4": None, "c5": None,
                   "c6": "south"}
    only = {r["crid"]: r["side"] for r in
            tagging.incident_tags(incidents, bridge, areas, GROUPS).collect()}
    assert only == {"c1": "north", "c2": "south", "c3": "south", "c6": "south"}


def test_unmatched_names(spark, areas):
    got = {(r["side"], r["name"]) for r in tagging.unmatched_names(areas, GROUPS).collect()}
    assert got == {("north", "Birch")}


def test_repeat_weighted_counts(spark, areas):
    incidents = spark.createDataFrame([("c1",), ("c2",)], "crid string")
    bridge = spark.createDataFrame(
        [("c1", 5), ("c1", 5), ("c1", 6), ("c1", 1), ("c2", 6), ("orphan", 5)],
        "allegation_id string, area_id long")
    got = {r["area_id"]: r["cnt"] for r in
           districts.repeat_weighted_counts(incidents, bridge, areas).collect()}
    assert got == {5: 2 * 3, 6: 1 * 3 + 1 * 1}


def test_district_unit_map_skips_unreadable_names(spark, areas):
    units = spark.createDataFrame([(10, "001", "District 001"), (11, "022", "District 022"),
                                   (12, "UNK", None)], "id long, unit_name string, description string")
    areas_poly = areas.withColumn("polygon", F.array(F.array(F.array(F.lit(1.0), F.lit(2.0)))))
    got = {(r["area_id"], r["unit_id"], r["district_name"]) for r in
           districts.district_unit_map(areas_poly, units).collect()}
    assert got == {(5, 10, "1ST"), (6, 11, "22ND")}


def test_geojson_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([([[[-87.123456, 41.00005], [1.5, -2.00005]]],), (None,)],
                               "polygon array<array<array<double>>>")
    out = [r[0] for r in df.select(polygon_geojson(F.col("polygon"))).collect()]
    parsed = json.loads(out[0])
    assert parsed["type"] == "Polygon"
    assert parsed["coordinates"] == [[[-87.1235, 41.0001], [1.5, -2.0001]]]
    assert out[1] is None


def test_round_half_even_matches_numpy(spark):
    values = [0.00015, 0.00025, 0.12345, 1.23455, -0.00015, 2.5e-05]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 4)).collect()]
    assert got == [float(np.round(v, 4)) for v in values]


def test_active_years_matches_the_yearly_predicate(spark):
    def ts(y, m, d, h=0):
        return dt.datetime(y, m, d, h)
    rows = [(1, ts(2001, 5, 1), None), (2, ts(2003, 12, 31, 0), ts(2005, 1, 1)),
            (3, ts(2003, 12, 31, 9), None), (4, None, None), (5, ts(2006, 1, 1), ts(2004, 1, 1))]
    df = spark.createDataFrame(rows, "id int, a timestamp_ntz, r timestamp_ntz")
    got = {(r["id"], r["year"]) for r in intervals.active_years(df, "a", "r", 2000, 2007).collect()}
    want = set()
    for i, a, r in rows:
        for y in range(2000, 2008):
            if a is not None and a <= dt.datetime(y, 12, 31) and (r is None or r >= dt.datetime(y, 1, 1)):
                want.add((i, y))
    assert got == want


def test_row_index_is_stable_and_complete(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("g"))
    a = {r["k"]: r["_idx"] for r in prep.stable_row_index(df, ["k", "g"]).collect()}
    b = {r["k"]: r["_idx"] for r in prep.stable_row_index(df.repartition(13), ["k", "g"]).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1000))


def test_split_and_fold_sizes(spark):
    df = spark.range(101).select(F.col("id").alias("k"))
    split = prep.hash_split(df, ["k"], 0.2)
    assert split.filter("split = 'test'").count() == math.ceil(0.2 * 101)
    sizes = [r["count"] for r in prep.kfold_assign(df, ["k"], 5).groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 101


@pytest.fixture(scope="module")
def regression_rows(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 4))
    x[:, 3] = x[:, 0] * 0.5 + rng.normal(scale=0.1, size=200)
    y = 3 + x @ np.array([1.0, -2.0, 0.0, 0.5]) + rng.normal(scale=0.3, size=200)
    fold = np.arange(200) % 5
    rows = [tuple(map(float, r)) + (float(t), int(f)) for r, t, f in zip(x, y, fold)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y double, fold int")
    return df.repartition(7), x, y, fold


def test_boxcox_matches_dense_search(spark):
    rng = np.random.default_rng(3)
    vals = rng.lognormal(mean=1.0, sigma=0.6, size=300)
    df = spark.createDataFrame([(float(v), -1.0 if i == 0 else 1.0) for i, v in enumerate(vals)],
                               "x double, neg double")
    fitted = prep.boxcox_fit(df, ["x", "neg"])
    assert fitted["neg"] is None

    def llf(lam):
        y = np.log(vals) if lam == 0 else (vals ** lam - 1) / lam
        return (lam - 1) * np.log(vals).sum() - len(vals) / 2 * np.log(y.var())
    grid = np.linspace(-5, 5, 200001)
    best = grid[np.argmax([llf(v) for v in grid])]
    assert abs(fitted["x"] - best) < 1e-4


def test_skew_and_quartiles_match_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 10.0, None, 4.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    v = np.array([a for a in vals if a is not None])
    n = len(v)
    m2, m3 = ((v - v.mean()) ** 2).mean(), ((v - v.mean()) ** 3).mean()
    want = m3 / m2 ** 1.5 * math.sqrt(n * (n - 1)) / (n - 2)
    row = profile.column_skew(df, ["x"]).first()
    assert row["n"] == n and math.isclose(row["skew"], want, rel_tol=1e-9)
    d = profile.describe_columns(df, ["x"]).first()
    assert [d["p25"], d["p50"], d["p75"]] == list(np.percentile(v, [25, 50, 75]))
    assert math.isclose(d["std"], v.std(ddof=1))


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10, 10]], "x double")
    bins = profile.equal_width_histogram(df, "x", 5).collect()
    assert [b["count"] for b in bins] == [2, 2, 0, 0, 2]
    assert math.isclose(sum(b["density"] * (b["hi"] - b["lo"]) for b in bins), 1.0)


def test_expanding_folds_match_enumeration(spark):
    rows = [("s", dt.date(2000 + i, 1, 1)) for i in range(13)] + [("t", dt.date(2000, 1, 1))]
    df = spark.createDataFrame(rows, "series_id string, ts date")
    got = {(r["series_id"], r["fold"], r["ts"], r["role"])
           for r in series.expanding_folds(df, 10).collect()}
    want = set()
    for f in range(1, 4):
        for i in range(1, 10 + f):
            want.add(("s", f, dt.date(1999 + i, 1, 1), "train"))
        want.add(("s", f, dt.date(2009 + f, 1, 1), "test"))
    assert got == want


def test_linear_forecast_matches_numpy(spark):
    y = [1.0, 2.0, 1.5, 3.0, 2.5, 4.0, None, 3.5, 5.0]
    rows = [("s", dt.date(2000 + i, 1, 1), v) for i, v in enumerate(y)] + \
        [("short", dt.date(2000, 1, 1), 1.0)]
    df = spark.createDataFrame(rows, "series_id string, ts date, value double")
    got = series.forecast_linear_ar(df, 3, 4).orderBy("series_id", "step").collect()
    v = np.array([a for a in y if a is not None])
    xs = np.array([[1.0, v[t - 1], v[t - 2], v[t - 3]] for t in range(3, len(v))])
    coef = np.linalg.lstsq(xs, v[3:], rcond=None)[0]
    hist = list(v)
    for step, r in enumerate(got, start=1):
        pred = coef @ np.array([1.0, hist[-1], hist[-2], hist[-3]])
        hist.append(pred)
        assert r["series_id"] == "s" and r["step"] == step
        assert r["ts"] == dt.date(2008 + step, 1, 1)
        assert math.isclose(r["prediction"], pred, rel_tol=1e-9)
    assert len(got) == 4
