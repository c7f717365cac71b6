"""Exact percentiles against NumPy, with ranges so small that several passes are needed."""

import numpy as np
import pandas as pd
import pytest

from areastats.operators import percentiles

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.9, 0.999, 1]


@pytest.mark.parametrize("listed", [percentiles.LISTED, 1_200])
def test_percentiles_equal_numpy(spark, monkeypatch, listed):
    monkeypatch.setattr(percentiles, "LISTED", listed)
    draw = np.random.default_rng(5)
    groups = {
        "spread": draw.lognormal(0, 4, 400_000),
        "one frequent value": np.where(draw.random(60_000) < 0.4, 3.0, draw.normal(3, 1, 60_000)),
        "few values": draw.integers(0, 4, 30_000).astype(float),
        "one row": np.array([7.5]),
        None: draw.normal(0, 1, 999),
    }
    frame = pd.concat([pd.DataFrame({"kind": k, "x": v}) for k, v in groups.items()])
    rows = spark.createDataFrame(frame, "kind string, x double").unionByName(
        spark.createDataFrame([("spread", None), ("only nulls", None)], "kind string, x double"))
    found = {r["kind"]: r for r in percentiles.exact_percentiles(rows, ["kind"], "x", PROBABILITIES).collect()}
    assert found.keys() == groups.keys()
    for kind, values in groups.items():
        assert found[kind]["count"] == len(values)
        np.testing.assert_allclose(found[kind]["percentiles"], np.quantile(values, PROBABILITIES), rtol=1e-12, atol=1e-12)


def test_percentiles_of_a_whole_column_and_of_none(spark):
    rows = spark.range(101).selectExpr("CAST(id AS double) AS x")
    assert percentiles.exact_percentiles(rows, [], "x", [0.5, 0.255]).first()["percentiles"] == [50.0, 25.5]
    assert percentiles.exact_percentiles(rows.filter("x < 0"), [], "x", [0.5]).isEmpty()
