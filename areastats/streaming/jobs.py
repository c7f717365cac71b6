"""Streaming district counts and side tags.

Both jobs keep their state in the checkpoint folder and write through
``foreachBatch`` with the micro-batch id attached.  A restarted query resumes
from its last committed batch; a batch replayed after a failure writes the same
rows again under the same id, and readers ignore such repeats, so no row is
ever counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from areastats.operators import districts, tagging
from areastats.session import new_run_dir
from areastats.sources.files import write_parquet


def _append_with_batch_id(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)
    return write


def district_counts_stream(complaints: DataFrame, bridge: DataFrame, areas: DataFrame,
                           sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of district links per (incident year, district) over a complaint stream.

    Each arriving complaint is joined to its district links.  Spark reads static tables
    again for every batch, so these links are picked from the bridge and stored once,
    when the stream starts.  The grouped count is a stateful aggregation without a
    watermark, so a complaint that arrives years late still lands in its own year.  The
    whole (small) count table is written each batch; the newest batch is the current table.
    """
    links = write_parquet(districts.district_links(bridge, areas).select("allegation_id", "area_id"),
                          new_run_dir(bridge.sparkSession, "district_links"))
    dated = complaints.filter(F.col("incident_date").isNotNull()).select(
        F.col("crid").alias("allegation_id"), F.year("incident_date").cast("int").alias("years"))
    counts = dated.join(links, "allegation_id").groupBy("years", "area_id") \
        .agg(F.count(F.lit(1)).alias("count"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_append_with_batch_id(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The count table of the newest committed batch."""
    snaps = spark.read.parquet(sink)
    newest = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(newest, "batch_id").select("years", "area_id", "count").distinct()


def side_tag_stream(links: DataFrame, areas: DataFrame, groups: tagging.TagGroups, sink: str,
                    checkpoint: str, layer: str = "community",
                    available_now: bool = True) -> StreamingQuery:
    """Highest group priority per complaint over a stream of bridge rows.

    Links to areas outside every group still register the complaint (with no
    priority).  Only complaints whose priority changed in a batch are written
    (update mode); since the priority only grows, the current tag is the
    maximum over everything written.
    """
    marked = tagging.tagged_areas(areas, groups, layer)
    prio = links.select("allegation_id", "area_id").join(F.broadcast(marked), "area_id", "left")
    best = prio.groupBy("allegation_id").agg(F.max("priority").alias("priority"))
    writer = (best.writeStream.outputMode("update").foreachBatch(_append_with_batch_id(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_tags(spark: SparkSession, sink: str, groups: tagging.TagGroups) -> DataFrame:
    """``allegation_id, city_side`` for every complaint seen on the stream."""
    best = spark.read.parquet(sink).groupBy("allegation_id").agg(F.max("priority").alias("p"))
    return best.select("allegation_id", tagging.priority_to_tag(F.col("p"), groups)
                       .alias("city_side"))
