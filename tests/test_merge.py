"""Merging into a stored table: winners, unchanged rows, repeats and compaction."""

from areastats.plans import modelling
from areastats.session import new_run_dir
from areastats.sources import ingest, merge
from areastats.sources.versions import Versions, current_table, table_path

SCHEMA = "k string, note string, at long"


def test_merge_writes_only_rows_that_win(spark):
    path = f"{new_run_dir(spark, 'merge_test')}/table"
    old = [(str(i), "old", 5) for i in range(500)] + [(None, "old", 5), ("0", "older", 4), ("undated", "old", None)]
    assert merge.upsert(spark, path, spark.createDataFrame(old, SCHEMA), "k", "at") == 502
    batch = [(str(i), "new", 6) for i in range(100)] + [("200", "tie", 5), ("201", "stale", 4), ("202", "undated", None),
                                                        (None, "new", 7), ("undated", "new", 1), ("added", "a", 1), ("added", "b", 2)]
    changes = spark.createDataFrame(batch, SCHEMA)
    assert merge.upsert(spark, path, changes, "k", "at") == 103
    assert merge.upsert(spark, path, changes, "k", "at") == 0
    versions = Versions(spark, path)
    assert versions.numbers() == [1, 2]
    assert spark.read.parquet(versions.folder(2)).filter("note = 'old'").isEmpty()
    want = {r[0]: r[1:] for r in old[:501]} | {r[0]: r[1:] for r in batch[:100]} | {None: ("new", 7), "undated": ("new", 1), "added": ("b", 2)}
    for _ in range(2):
        rows = merge.read_table(spark, path, "k").collect()
        assert {r.k: (r.note, r.at) for r in rows} == want and len(rows) == len(want)
        merge.compact(spark, path, "k")


def test_ingest_keeps_the_latest_row_and_names_reasons(spark):
    raw = spark.sql("""SELECT crid, CAST(day AS timestamp_ntz) AS incident_date, version AS updated_at FROM VALUES
        ('a', '2001-01-01', 1), ('a', '2002-01-01', 2), ('b', NULL, 1), (' ', '2001-01-01', 1),
        (NULL, '2001-01-01', 1), ('c', '1950-01-01', 1) AS t(crid, day, version)""")
    kept, rejected = ingest.ingest_complaints(raw)
    assert sorted((r.crid, r.updated_at) for r in kept.collect()) == [("a", 2), ("b", 1)]
    assert sorted(r.reason for r in rejected.collect()) == ["incident_date out of range", "missing crid", "missing crid"]
    links = spark.createDataFrame([("a", 1), ("a", 1), ("x", 1), ("a", 9), ("x", 9)], "allegation_id string, area_id long")
    checked = ingest.check_links(links, spark.createDataFrame([(1,)], "id long"), raw).collect()
    assert {(r.allegation_id, r.area_id): r.reason for r in checked} == {
        ("a", 1): None, ("x", 1): "unknown complaint", ("a", 9): "unknown area", ("x", 9): "unknown area and complaint"}
    assert len(checked) == 4


def test_models_use_only_the_kept_features(spark, sf001):
    found = modelling.selected_feature_predictions(spark, sf001).toPandas()
    ranks = current_table(spark, table_path(spark, "selected_features")).toPandas()
    assert (ranks["rank"] == 1).sum() == len(ranks) // 2
    scores = current_table(spark, table_path(spark, "selected_feature_scores")).toPandas().set_index(["model", "split"])
    for (model, split), rows in found.groupby(["model", "split"]):
        assert rows["alpha"].nunique() == 1 and len(rows) == scores.loc[(model, split), "n"]
        error = ((rows["actual"] - rows["prediction"]) ** 2).mean() ** 0.5
        assert abs(error - scores.loc[(model, split), "rmse"]) < 1e-6 * (1 + error) + 1e-4
        if split == "train":
            assert abs(rows["actual"].mean() - rows["prediction"].mean()) < 1e-6
