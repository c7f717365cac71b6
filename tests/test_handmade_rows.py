"""Jobs on a few hand-made rows with the results worked out by hand."""

import datetime as dt

import pytest

from areastats.operators import profile
from areastats.plans import district_reports
from areastats.sources.tables import SCHEMAS


def test_table_profile(spark):
    table = spark.createDataFrame([(1, "a", None), (2, None, 0.5), (None, "", None)], "n long, name string, part double")
    assert [tuple(r) for r in profile.table_profile(table).collect()] == [
        ("n", "bigint", "numeric", 3, 1), ("name", "string", "categorical", 3, 1), ("part", "double", "numeric", 3, 2)]


def test_dominant_values(spark):
    table = spark.createDataFrame([("x", None)] * 19 + [("y", "z")], "most string, missing string")
    found = {r.column: (r.top_share, r.dominant) for r in profile.dominant_values(table, ["most", "missing"], 0.9).collect()}
    assert found == {"most": (0.95, True), "missing": (0.95, True)}
    assert not profile.dominant_values(table, ["most"], 0.95).first().dominant


@pytest.fixture
def district(spark, tmp_path):
    """One district with two serving officers, a former one, and ten residents."""
    square = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]
    tables = {
        "area": [(1, "2nd", "police-districts", None, square), (2, "Airport", "police-districts", None, square)],
        "police_unit": [(50, "002", "District 002"), (51, "UNK", None)],
        "race_population": [(1, 1, "White", 4), (2, 1, "Black", 6), (3, 2, "White", 9)],
        "officer": [(k, "A", "B", None, race, None, None, left, 50, None, None) for k, (race, left) in enumerate(
            [("White", None), ("Black", None), ("White", dt.datetime(2001, 1, 1))])],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_district_composition(spark, district):
    shares = district_reports.district_composition_pct(spark, district).orderBy("race").collect()
    assert [(r.area_id, r.unit_name, r.race) for r in shares] == [(1, "002", "Black"), (1, "002", "White")]
    assert [r.officer_pct for r in shares] == pytest.approx([1 / 3, 2 / 3])
    assert [r.community_pct for r in shares] == pytest.approx([0.6, 0.4])
    counts = district_reports.district_composition_counts(spark, district).orderBy("race").collect()
    assert [tuple(r)[:4] for r in counts] == [("2ND", "Black", 1, 6), ("2ND", "White", 1, 4)]
    assert all("Polygon" in r.polygon for r in counts)
