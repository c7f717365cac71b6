"""Merging batches of new or changed rows into a stored table by key.

A merge writes only the rows that win over the stored ones, as a part of their own, and
never rewrites a stored row.  A part holds each key once, so a key's current row is the
one in its newest part.  A batch that changes nothing adds no part, so repeating a batch
is harmless.  ``compact`` writes the current rows as one new part, from which readers
start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.sources.files import write_parquet
from areastats.sources.ingest import latest_per_key
from areastats.sources.versions import Versions

PART = "_part"
WHOLE = "whole-"


def read_table(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Current rows of the table at ``path``, one per key (NULL is a key)."""
    versions = Versions(spark, path)
    folders: list[str] = []
    for number in reversed(versions.numbers()):
        folders.append(versions.folder(number))
        if f"/{WHOLE}" in folders[-1]:
            break
    rows = spark.read.parquet(*folders)
    if len(folders) > 1:
        newest = rows.groupBy(F.col(key).alias("_key")).agg(F.max(PART).alias("_newest"))
        rows = rows.join(newest, rows[key].eqNullSafe(newest["_key"]) & (rows[PART] == newest["_newest"]), "left_semi")
    return rows.drop(PART)


def upsert(spark: SparkSession, path: str, batch: DataFrame, key: str, order_col: str) -> int:
    """Merge ``batch`` into the table at ``path`` and return the number of rows written.

    The row with the greatest ``order_col`` wins (NULL is the least); on equal values the
    stored row stays.  The first batch creates the table.
    """
    versions = Versions(spark, path)
    while True:
        number, _ = versions.latest()
        changed = latest_per_key(batch, key, order_col)
        if number:
            stored = read_table(spark, path, key).select(F.col(key).alias("_key"), F.col(order_col).alias("_order"))
            not_newer = changed[order_col].isNull() | (stored["_order"] >= changed[order_col])
            changed = changed.join(stored, changed[key].eqNullSafe(stored["_key"]) & not_newer, "left_anti")
        folder = versions.new_folder("" if number else WHOLE)
        written = write_parquet(changed.withColumn(PART, F.lit(number + 1)), folder).count()
        if (number and not written) or versions.publish(number + 1, folder):
            return written


def compact(spark: SparkSession, path: str, key: str) -> None:
    """Store the current rows as one part, so that readers skip the older ones."""
    versions = Versions(spark, path)
    while True:
        number, folder = versions.latest()[0] + 1, versions.new_folder(WHOLE)
        write_parquet(read_table(spark, path, key).withColumn(PART, F.lit(number)), folder)
        if versions.publish(number, folder):
            return
