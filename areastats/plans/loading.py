"""Loading jobs: typed complaint table and complaint-area bridge, with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areastats.session import new_run_dir
from areastats.sources import extracts, ingest, merge
from areastats.sources.files import write_parquet
from areastats.sources.tables import SCHEMAS, Tables
from areastats.sources.versions import replace_table, table_path


def allegation_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read complaints with the declared schema, keep the latest version of each crid and set
    invalid rows aside with a reason.  The tables complaints and complaints_quarantine are
    replaced, so a rerun leaves the same ones."""
    kept, quarantine = ingest.ingest_complaints(Tables(spark, base_dir).allegation)
    replace_table(quarantine, table_path(spark, "complaints_quarantine"))
    return replace_table(kept, table_path(spark, "complaints")).select("crid", "incident_date", "beat_id", "updated_at")


def bridge_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct complaint-area links whose area and complaint exist.  The tables
    complaint_areas and complaint_areas_quarantine (other links, with the reason) are replaced."""
    t = Tables(spark, base_dir)
    checked = write_parquet(ingest.check_links(t.allegation_area, t.area, t.allegation), f"{new_run_dir(spark, 'bridge_ingest')}/checked")
    replace_table(checked.filter("reason IS NOT NULL"), table_path(spark, "complaint_areas_quarantine"))
    return replace_table(checked.filter("reason IS NULL").drop("reason"), table_path(spark, "complaint_areas"))


def load_complaint_files(spark: SparkSession, path: str) -> DataFrame:
    """Sound complaints of the CSV extract at ``path``.  The tables extracted_complaints and
    extracted_complaints_quarantine (broken records with the reason) are replaced."""
    sound, broken = extracts.load_extract(spark, path, SCHEMAS["allegation"])
    replace_table(broken, table_path(spark, "extracted_complaints_quarantine"))
    return replace_table(sound, table_path(spark, "extracted_complaints"))


def merge_complaints(spark: SparkSession, existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Store ``existing`` as the complaint table of a new run, merge ``batch`` into it by
    crid (latest ``updated_at`` wins, ties keep the stored row) and return the result."""
    path = f"{new_run_dir(spark, 'allegation_upsert')}/allegation"
    for rows in (existing, batch):
        merge.upsert(spark, path, rows, "crid", "updated_at")
    return merge.read_table(spark, path, "crid")


ALLEGATION_INGEST_SQL = """
WITH valid AS (
  SELECT * FROM allegation
  WHERE crid IS NOT NULL AND trim(crid) <> ''
    AND (incident_date IS NULL OR CAST(incident_date AS DATE) BETWEEN DATE '1988-01-01' AND DATE '2018-12-31'))
SELECT crid, arg_max(incident_date, updated_at) AS incident_date, arg_max(beat_id, updated_at) AS beat_id,
       max(updated_at) AS updated_at
FROM valid GROUP BY crid"""

BRIDGE_INGEST_SQL = """
SELECT DISTINCT allegation_id, area_id FROM allegation_area
WHERE area_id IN (SELECT id FROM area) AND allegation_id IN (SELECT crid FROM allegation)"""
