"""District counts over arriving complaints."""

from datetime import datetime

from areastats.sources.tables import SCHEMAS
from areastats.streaming import jobs


def _complaints(spark, rows):
    filled = [(crid, date, *[None] * (len(SCHEMAS["allegation"]) - 2)) for crid, date in rows]
    return spark.createDataFrame(filled, SCHEMAS["allegation"]).coalesce(1)


def test_batches_read_the_district_links_alone(spark, tmp_path, capsys):
    src, sink, checkpoint = (f"{tmp_path}/{name}" for name in ("complaints", "sink", "checkpoint"))
    spark.createDataFrame([(1, "1st", "police-districts"), (2, "2nd", "police-districts"), (3, "Oakton", "community"),
                           (None, "3rd", "police-districts")], "id long, name string, area_type string").write.parquet(f"{tmp_path}/areas")
    # Complaint a has a repeated link, c and d have no district, x never arrives.
    spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("a", 3), ("b", 2), ("c", 3), ("d", None), (None, 1), ("x", 1)],
                          SCHEMAS["allegation_area"]).write.parquet(f"{tmp_path}/bridge")
    bridge, areas = spark.read.parquet(f"{tmp_path}/bridge"), spark.read.parquet(f"{tmp_path}/areas")
    arrivals = [[("a", datetime(2001, 5, 1)), ("c", datetime(2001, 5, 1)), (None, datetime(2001, 5, 1))],
                [("b", datetime(2001, 7, 1)), ("b", None), ("d", datetime(2002, 1, 1)), ("b", datetime(1999, 1, 1))]]
    for rows in arrivals:  # the stream stops in between and goes on from its checkpoint
        _complaints(spark, rows).write.mode("append").parquet(src)
        stream = spark.readStream.schema(SCHEMAS["allegation"]).parquet(src)
        query = jobs.district_counts_stream(stream, bridge, areas, sink, checkpoint)
        query.awaitTermination()
        query.explain()
        plan = capsys.readouterr().out
        assert "district_links" in plan and f"{tmp_path}/bridge" not in plan and "area_type" not in plan
    found = sorted(tuple(r) for r in jobs.current_counts(spark, sink).collect())
    assert found == [(1999, 2, 1), (2001, 1, 2), (2001, 2, 2)]
