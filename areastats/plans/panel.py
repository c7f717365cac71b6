"""The district-year-race modelling panel and its CSV round trip.

One row per (year, district area, race): serving officers of the district's
unit by race and their share, residents of that race and their share, the
district's complaints per resident that year and the unit's serving headcount
(the modelling target).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastats.operators.districts import DISTRICT_LABELS
from areastats.plans import district_reports
from areastats.plans.city import sql_values
from areastats.session import new_run_dir
from areastats.sources.files import read_csv, write_csv, write_parquet
from areastats.sources.tables import Tables

PANEL_SCHEMA = T.StructType([
    T.StructField("years", T.IntegerType()), T.StructField("area_id", T.LongType()),
    T.StructField("unit_name", T.StringType()), T.StructField("race", T.StringType()),
    T.StructField("officer_cnt", T.LongType()), T.StructField("officer_pct", T.DoubleType()),
    T.StructField("civilian_cnt", T.LongType()), T.StructField("community_pct", T.DoubleType()),
    T.StructField("allegations_pc_val", T.DoubleType()),
    T.StructField("total_num_officers", T.LongType()),
])
PANEL_COLUMNS = [f.name for f in PANEL_SCHEMA.fields]


def panel_rows(t: Tables) -> DataFrame:
    """Distinct panel rows (lazy)."""
    export = district_reports.composition_export_rows(t)
    yearly = district_reports.district_year_rates(t.spark, t.base_dir).drop("name")
    joined = export.join(yearly, "area_id").withColumnRenamed("unit_total", "total_num_officers")
    return joined.select(*PANEL_COLUMNS).distinct()


def build_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute the panel, write it as Parquet for the modelling jobs, read it back."""
    rows = panel_rows(Tables(spark, base_dir))
    return write_parquet(rows, new_run_dir(spark, "modelling_panel"))


def modelling_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored panel in year, unit order."""
    return build_panel(spark, base_dir).orderBy("years", "unit_name", "area_id", "race")


def panel_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the panel as CSV with a header line and read it back with its declared schema."""
    rows = panel_rows(Tables(spark, base_dir))
    path = f"{new_run_dir(spark, 'modelling_panel_csv')}/csv"
    write_csv(rows, path)
    return read_csv(spark, path, PANEL_SCHEMA)


MODELLING_PANEL_SQL = """
WITH dmap AS (
  SELECT a.id AS area_id, u.id AS unit_id, u.unit_name FROM area a JOIN police_unit u
    ON TRY_CAST(left(a.name, -2) AS BIGINT) = TRY_CAST(u.unit_name AS BIGINT)
  WHERE a.area_type = 'police-districts'),
oc AS (SELECT race, last_unit_id, count(*) AS officer_cnt FROM officer
       WHERE resignation_date IS NULL GROUP BY 1, 2),
op AS (SELECT *, officer_cnt / sum(officer_cnt) OVER (PARTITION BY last_unit_id)::DOUBLE AS officer_pct,
              sum(officer_cnt) OVER (PARTITION BY last_unit_id) AS unit_total FROM oc),
cp AS (SELECT area_id, race, count AS civilian_cnt,
              count / sum(count) OVER (PARTITION BY area_id)::DOUBLE AS community_pct
       FROM race_population),
labels(code, label) AS (VALUES __LABELS__),
comp AS (
  SELECT m.area_id, l.label AS unit_name, op.race, CAST(op.officer_cnt AS BIGINT) AS officer_cnt,
         op.officer_pct, cp.civilian_cnt, cp.community_pct, CAST(op.unit_total AS BIGINT) AS total_num_officers
  FROM dmap m JOIN op ON op.last_unit_id = m.unit_id
  JOIN cp ON cp.area_id = m.area_id AND cp.race = op.race
  LEFT JOIN labels l ON l.code = m.unit_name),
pop AS (SELECT area_id, sum(count) AS population FROM race_population GROUP BY area_id),
yr AS (
  SELECT CAST(extract(year FROM al.incident_date) AS INT) AS years, a.id AS area_id,
         count(*) / any_value(p.population)::DOUBLE AS allegations_pc_val
  FROM allegation al JOIN allegation_area b ON b.allegation_id = al.crid
  JOIN area a ON a.id = b.area_id AND a.area_type = 'police-districts'
  JOIN pop p ON p.area_id = a.id
  WHERE al.incident_date IS NOT NULL AND extract(year FROM al.incident_date) >= 2000
  GROUP BY 1, 2)
SELECT DISTINCT yr.years, c.area_id, c.unit_name, c.race, c.officer_cnt, c.officer_pct,
       c.civilian_cnt, c.community_pct, yr.allegations_pc_val, c.total_num_officers
FROM comp c JOIN yr ON yr.area_id = c.area_id""".replace(
    "__LABELS__", sql_values(DISTRICT_LABELS.items()))
