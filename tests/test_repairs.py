"""Splits, elimination, stored tables and reports on cases that once went wrong."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastats.operators import prep
from areastats.plans import district_reports, side_reports
from areastats.sources import versions


def test_row_numbers_do_not_depend_on_the_number_of_buckets(spark):
    rows = spark.range(500).withColumn("k", F.col("id") % 400)
    few, many = ({r.id: r._idx for r in prep.stable_row_index(rows, ["k", "id"], bucket_bits=bits).collect()} for bits in (1, 12))
    assert few == many and sorted(few.values()) == list(range(500))


def test_box_cox_without_anything_to_transform(spark):
    rows = spark.createDataFrame([(1, -1.0)], "id long, x double")
    assert prep.boxcox_fit(rows, []) == {}
    for lambdas in ({}, {"x": None}):
        found = prep.boxcox_long(rows, ["id"], lambdas)
        assert found.columns == ["id", "feature", "value"] and found.collect() == []


def test_a_table_is_replaced_and_a_stopped_run_leaves_the_old_one(spark):
    path = versions.table_path(spark, "replaced_in_test")
    with pytest.raises(FileNotFoundError):
        versions.current_table(spark, path)
    for size in (3, 5):
        assert versions.replace_table(spark.range(size), path).count() == size
    spark.range(9).write.parquet(versions.Versions(spark, path).new_folder())  # stopped before it became current
    assert versions.current_table(spark, path).count() == 5


def test_jobs_leave_one_current_table(spark, sf001):
    tagged = [side_reports.tag_side(spark, sf001).count() for _ in range(2)]
    stored = versions.current_table(spark, versions.table_path(spark, "tagged_complaints"))
    assert [stored.count()] * 2 == tagged
    rows = district_reports.district_composition_export(spark, sf001)
    folder = versions.Versions(spark, versions.table_path(spark, "district_composition_export")).latest()[1]
    for name in ("officers", "civilians"):
        assert spark.read.option("header", True).csv(f"{folder}/{name}").count() == rows.count()


def test_sides_by_police_district(spark, tmp_path):
    stamp = "timestamp_ntz'2001-05-01 00:00:00'"
    tables = {
        "area": "SELECT * FROM VALUES (1L, '14th', 'police-districts'), (2L, '2nd', 'police-districts'), (3L, '2nd', 'ward') AS t(id, name, area_type)",
        "allegation": f"SELECT * FROM VALUES ('a', {stamp}), ('b', {stamp}), ('c', {stamp}), ('d', NULL) AS t(crid, incident_date)",
        "allegation_area": "SELECT * FROM VALUES ('a', 1L), ('a', 1L), ('b', 1L), ('b', 2L), ('c', 3L), ('d', 1L) AS t(allegation_id, area_id)"}
    for name, query in tables.items():
        spark.sql(query).write.parquet(f"{tmp_path}/{name}.parquet")
    found = side_reports.side_rate_report_by_layer(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [(2001, pytest.approx(1 / 4453195), pytest.approx(1 / 1039581))]
