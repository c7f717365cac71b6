import random
import time

import numpy as np
import pandas as pd
import pytest

from areastats.operators import effects
from areastats.plans import complaint_models


def dense(rows, y, factors, absorbed, penalty):
    """The same fit with one column for each level, solved at once."""
    names = [(f, level) for f in [*factors, absorbed] for level in sorted({r[f] for r in rows}, key=str)]
    x = np.array([[float(r[f] == level) for f, level in names] for r in rows])
    weights = np.diag([{**factors, absorbed: penalty}[f] for f, _ in names])
    found = np.linalg.solve(x.T @ x + weights, x.T @ np.array([r[y] for r in rows], float))
    return {name: value for name, value in zip(names, found) if name[0] != absorbed}


def test_effects_equal_a_dense_fit(spark):
    chance = random.Random(2)
    rows = [{"who": chance.randrange(40), "year": 2000 + chance.randrange(6), "unit": chance.choice(["a", "b", "c", None]),
             "y": chance.randrange(9)} for _ in range(300)]
    table = spark.createDataFrame(rows, "who long, year int, unit string, y int")
    found = effects.fit_effects(table, "y", {"year": 0.0, "unit": 2.0}, "who", 1.0).collect()
    want = dense(rows, "y", {"year": 0.0, "unit": 2.0}, "who", 1.0)
    assert {(r.factor, r.level): r.effect for r in found} == pytest.approx(
        {(f, None if level is None else str(level)): v for (f, level), v in want.items()}, abs=1e-8)


def test_many_levels(spark):
    """20,000 levels, whose square wouldn't fit in memory."""
    rows = spark.range(200_000).selectExpr("id % 70000 AS who", "xxhash64(id) % 10000 AS part", "pmod(xxhash64(id, 1), 10) AS y")
    start = time.monotonic()
    found = effects.fit_effects(rows, "y", {"part": 1.0}, "who", 1.0)
    assert found.count() > 19_000 and time.monotonic() - start < 120


def test_no_rows(spark):
    assert effects.fit_effects(spark.createDataFrame([], "a long, b long, y long"), "y", {"b": 1.0}, "a", 1.0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unit_complaint_effect(spark, data_root, folder):
    read = {name: pd.read_parquet(f"{data_root}/{folder}/{name}.parquet") for name in ("allegation", "officer_allegation", "officer_history")}
    years = {(c, d.year) for c, d in read["allegation"][["crid", "incident_date"]].dropna().itertuples(index=False)}
    dated = {}
    for crid, year in years:
        dated.setdefault(crid, set()).add(year)
    accused = {}
    for crid, officer in read["officer_allegation"][["allegation_id", "officer_id"]].dropna().itertuples(index=False):
        for year in dated.get(crid, ()):
            accused.setdefault((int(officer), year), set()).add(crid)
    best = {}
    for r in read["officer_history"].dropna(subset=["officer_id", "effective_date"]).itertuples():
        for year in range(2000, 2019):
            day = pd.Timestamp(year, 7, 1)
            if r.effective_date.normalize() <= day and (pd.isna(r.end_date) or r.end_date.normalize() >= day):
                key = int(r.officer_id), year
                best[key] = max(best.get(key, (pd.Timestamp.min, -1, -1)), (r.effective_date, r.id, r.unit_id))
    rows = [{"who": who, "year": year, "unit": int(unit), "y": len(accused.get((who, year), ()))} for (who, year), (_, _, unit) in best.items()]
    want = {level: v for (f, level), v in dense(rows, "y", {"year": 0.0, "unit": 1.0}, "who", 1.0).items() if f == "unit"}
    found = complaint_models.unit_complaint_effect(spark, f"{data_root}/{folder}").collect()
    assert {r.unit_id: r.unit_effect for r in found} == pytest.approx(want, abs=1e-7)
    assert sum(r.complaints for r in found) == sum(r["y"] for r in rows) and sum(r.officer_years for r in found) == len(rows)
