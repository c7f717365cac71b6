"""Jobs per police district: complaint counts and rates, officer and resident
make-up, unit code recoding, outlines as GeoJSON and headcounts over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions import polygon_geojson, text_to_int
from areastats.operators import composition, distribution, districts, intervals, rates
from areastats.plans import side_reports
from areastats.plans.city import (
    FIRST_REPORT_YEAR, LAST_DATA_YEAR, NORTH_UNITS, SOUTH_UNITS, sql_list, sql_values,
)
from areastats.session import new_run_dir
from areastats.sources.files import read_csv, write_csv
from areastats.sources.tables import Tables
from areastats.sources.versions import Versions, table_path


def district_allegation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints per district, each weighted by its number of district links."""
    t = Tables(spark, base_dir)
    return districts.repeat_weighted_counts(t.allegation, t.allegation_area, t.area) \
        .select("name", "area_id", "cnt")


def district_per_capita(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted complaint count per resident for districts with census rows."""
    t = Tables(spark, base_dir)
    counts = districts.repeat_weighted_counts(t.allegation, t.allegation_area, t.area)
    pop = rates.population_by_area(t.race_population)
    return counts.join(pop, "area_id").select(
        "name", "area_id", (F.col("cnt") / F.col("population").cast("double")).alias("pc_val"))


def district_year_counts(t: Tables, min_year: int | None = FIRST_REPORT_YEAR) -> DataFrame:
    """``years, area_id, name, count``: district links of dated complaints per year."""
    dated = (t.allegation.filter(rates.from_year("incident_date", min_year))
             .select(F.col("crid").alias("allegation_id"),
                     F.year("incident_date").cast("int").alias("years")))
    links = districts.district_links(t.allegation_area, t.area)
    return (links.join(dated, "allegation_id")
            .groupBy("years", "area_id", "name").agg(F.count(F.lit(1)).alias("count")))


def district_year_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints per resident per district and year, from 2000 on."""
    t = Tables(spark, base_dir)
    pop = rates.population_by_area(t.race_population)
    return district_year_counts(t).join(pop, "area_id").select(
        "years", "name", "area_id",
        (F.col("count") / F.col("population").cast("double")).alias("allegations_pc_val"))


def district_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """District areas paired with their police units, outline as GeoJSON."""
    t = Tables(spark, base_dir)
    return districts.district_unit_map(t.area, t.police_unit).select(
        "area_id", "unit_id", "district_name", "polygon")


def recode_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit codes with their ordinal district names (NULL when unknown)."""
    return districts.recode_units(Tables(spark, base_dir).police_unit)


def polygon_geojson_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every area's outline as GeoJSON text with four decimals."""
    a = Tables(spark, base_dir).area
    return a.select("id", polygon_geojson(F.col("polygon")).alias("geojson"))


def officer_share_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each race among the officers of each last unit (NULLs as groups)."""
    o = Tables(spark, base_dir).officer
    counts = composition.group_counts(o, ["last_unit_id", "race"])
    return composition.share_of_total(counts, ["last_unit_id"], "cnt", "unit_total", "share")


def officer_unit_shares(officers: DataFrame, serving_only: bool) -> DataFrame:
    """``last_unit_id, race, officer_cnt, unit_total, officer_pct`` over all (or serving)
    officers; groups with NULL unit or race stay in their unit's total."""
    if serving_only:
        officers = officers.filter(F.col("resignation_date").isNull())
    counts = composition.group_counts(officers, ["last_unit_id", "race"], "officer_cnt")
    return composition.share_of_total(counts, ["last_unit_id"], "officer_cnt", "unit_total",
                                      "officer_pct")


def resident_shares(population: DataFrame) -> DataFrame:
    """``area_id, race, civilian_cnt, community_pct`` per census row."""
    rows = population.select("area_id", "race", F.col("count").alias("civilian_cnt"))
    return composition.share_of_total(rows, ["area_id"], "civilian_cnt", "_area_total",
                                      "community_pct").drop("_area_total")


def district_composition(t: Tables, serving_only: bool) -> DataFrame:
    """Matched (district area, unit, race) rows with officer and resident counts and shares."""
    mapping = districts.district_unit_map(t.area, t.police_unit, with_polygon=False)
    officers = officer_unit_shares(t.officer, serving_only).filter(F.col("race").isNotNull())
    joined = (mapping.join(officers, mapping["unit_id"] == officers["last_unit_id"])
              .join(resident_shares(t.race_population), ["area_id", "race"]))
    return joined.select("area_id", "unit_id", "unit_name", "district_name", "race",
                         "officer_cnt", "officer_pct", "unit_total", "civilian_cnt",
                         "community_pct")


def with_outline(df: DataFrame, t: Tables) -> DataFrame:
    """Attach each district's outline (GeoJSON) by area id, after all aggregation."""
    outlines = t.area.select(F.col("id").alias("area_id"),
                             polygon_geojson(F.col("polygon")).alias("polygon"))
    return df.join(outlines, "area_id")


def district_composition_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Officer share versus resident share per district and race."""
    t = Tables(spark, base_dir)
    rows = district_composition(t, serving_only=False)
    return with_outline(rows, t).select("area_id", "unit_name", "race", "officer_pct",
                                        "community_pct", "polygon")


def district_composition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving officer count versus resident count per district and race."""
    t = Tables(spark, base_dir)
    rows = district_composition(t, serving_only=True)
    return with_outline(rows, t).select("district_name", "race", "officer_cnt",
                                        "civilian_cnt", "polygon")


def composition_export_rows(t: Tables) -> DataFrame:
    """Serving-officer composition rows with recoded unit names and unrounded shares."""
    rows = district_composition(t, serving_only=True)
    return rows.select("area_id", districts.recode(F.col("unit_name"), districts.DISTRICT_LABELS)
                       .alias("unit_name"), "race", "officer_cnt", "officer_pct",
                       "civilian_cnt", "community_pct", "unit_total")


def district_composition_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Officer and resident make-up per district in percent, written as two CSV files
    (``unit_name, race, cnt, pct`` each) that replace those of the run before."""
    t = Tables(spark, base_dir)
    rows = composition_export_rows(t).select(
        "area_id", "unit_name", "race", "officer_cnt",
        F.round(F.col("officer_pct") * 100, 2).alias("officer_pct"), "civilian_cnt",
        F.round(F.col("community_pct") * 100, 2).alias("community_pct")).persist()
    versions = Versions(spark, table_path(spark, "district_composition_export"))
    out = versions.new_folder()
    write_csv(rows.select("unit_name", "race", F.col("officer_cnt").alias("cnt"),
                          F.col("officer_pct").alias("pct")).coalesce(1), f"{out}/officers")
    write_csv(rows.select("unit_name", "race", F.col("civilian_cnt").alias("cnt"),
                          F.col("community_pct").alias("pct")).coalesce(1), f"{out}/civilians")
    versions.make_current(out)
    return rows


def serving_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving officers per district name, in text order of the name."""
    t = Tables(spark, base_dir)
    serving = (t.officer.filter(F.col("resignation_date").isNull())
               .groupBy("last_unit_id").agg(F.count(F.lit(1)).alias("n")))
    mapping = districts.district_unit_map(t.area, t.police_unit, with_polygon=False)
    joined = serving.join(mapping, serving["last_unit_id"] == mapping["unit_id"])
    return (joined.groupBy("district_name").agg(F.sum("n").alias("count"))
            .orderBy("district_name"))


def civilian_mix_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resident count and share per race for every mapped district area."""
    t = Tables(spark, base_dir)
    mapped = districts.district_unit_map(t.area, t.police_unit, with_polygon=False) \
        .select("area_id").distinct()
    shares = resident_shares(t.race_population).join(mapped, "area_id", "left_semi")
    return shares.select("area_id", "race", "civilian_cnt",
                         F.col("community_pct").alias("pct_community"))


def complainant_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints per complainant race label, each complaint once per label."""
    c = Tables(spark, base_dir).complainant
    return distribution.distinct_ids_per_label(c, "allegation_id", "race")


def complainant_distribution_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """As complainant_distribution with a fixed-memory distinct-count sketch per label."""
    c = Tables(spark, base_dir).complainant
    return distribution.distinct_ids_per_label(c, "allegation_id", "race", approx_rsd=0.01)


def category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints per allegation category, largest first."""
    t = Tables(spark, base_dir)
    return distribution.category_distribution(t.officer_allegation, t.allegation_category,
                                              ["category"], "category")


def subcategory_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints per (category code, category, allegation name)."""
    t = Tables(spark, base_dir)
    return distribution.category_distribution(
        t.officer_allegation, t.allegation_category,
        ["category_code", "category", "allegation_name"], "category_code")


def history_active_2017(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit assignments overlapping 2017 (open-ended ones not counted)."""
    h = Tables(spark, base_dir).officer_history
    return intervals.active_between(h, "effective_date", "end_date", "2017-01-01",
                                    "2017-12-31", open_end_active=False) \
        .agg(F.count(F.lit(1)).alias("count"))


def active_open_ended(spark: SparkSession, base_dir: str, year: int = 2018) -> DataFrame:
    """Active officers per last unit in ``year``; open-ended service counts as active."""
    o = Tables(spark, base_dir).officer
    active = intervals.active_between(o, "appointed_date", "resignation_date",
                                      f"{year}-01-01", f"{year}-12-31", open_end_active=True)
    return active.groupBy("last_unit_id").agg(F.count(F.lit(1)).alias("num"))


def side_unit_headcounts(t: Tables, first_year: int, last_year: int) -> DataFrame:
    """``year, north, south``: active officers per year in north and south district units.

    Officers are paired with units by unit *number*: ``last_unit_id`` equals the
    unit name read as an integer, for units described as ``District ...``.
    """
    per_unit = (intervals.active_years(t.officer, "appointed_date", "resignation_date",
                                       first_year, last_year)
                .groupBy("year", "last_unit_id").agg(F.count(F.lit(1)).alias("n")))
    units = (
        t.police_unit.filter(F.col("description").startswith("District"))
        .select("unit_name", text_to_int(F.col("unit_name")).alias("last_unit_id"))
        .filter(F.col("last_unit_id").isNotNull()))
    joined = per_unit.join(units, "last_unit_id")
    return joined.groupBy("year").agg(
        F.sum(F.when(F.col("unit_name").isin(NORTH_UNITS), F.col("n"))).alias("north"),
        F.sum(F.when(F.col("unit_name").isin(SOUTH_UNITS), F.col("n"))).alias("south"))


def headcount_north_south(spark: SparkSession, base_dir: str, year: int = 2018) -> DataFrame:
    """Officers active during ``year`` in north and in south district units (one row)."""
    t = Tables(spark, base_dir)
    counts = side_unit_headcounts(t, year, year)
    one = spark.range(1).select(F.lit(year).alias("year"))
    return one.join(counts, "year", "left").select("north", "south")


def rate_headcount_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report year: both sides' complaint rates and district headcounts, written as
    CSV with a header for the forecasting job and read back from there."""
    t = Tables(spark, base_dir)
    report = side_reports.side_rate_report(spark, base_dir).checkpoint()
    span = report.agg(F.min("year"), F.max("year")).first()
    first, last = (span[0], span[1]) if span[0] is not None else (FIRST_REPORT_YEAR,
                                                                   LAST_DATA_YEAR)
    heads = side_unit_headcounts(t, first, last)
    series = report.join(heads, "year", "left").select(
        "year", F.col("south_per_capita_perc").alias("south_cr_per_capita"),
        F.col("north_per_capita_perc").alias("north_cr_per_capita"),
        F.col("north").alias("north_police_count"), F.col("south").alias("south_police_count"))
    path = f"{new_run_dir(spark, 'rate_series')}/csv"
    write_csv(series.orderBy("year").coalesce(1), path)
    return read_csv(spark, path, series.schema)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_DISTRICT_MAP = """
dmap AS (
  SELECT a.id AS area_id, u.id AS unit_id, u.unit_name, upper(a.name) AS district_name
  FROM area a JOIN police_unit u
    ON TRY_CAST(left(a.name, -2) AS BIGINT) = TRY_CAST(u.unit_name AS BIGINT)
  WHERE a.area_type = 'police-districts')"""

_POP = """
pop AS (SELECT area_id, sum(count) AS population FROM race_population GROUP BY area_id)"""

_WEIGHTED = """
links AS (
  SELECT b.allegation_id, b.area_id, a.name FROM allegation_area b
  JOIN area a ON a.id = b.area_id AND a.area_type = 'police-districts'
  WHERE b.allegation_id IN (SELECT crid FROM allegation)),
kcd AS (SELECT allegation_id, area_id, name, count(*) AS k_cd FROM links GROUP BY 1, 2, 3),
kc AS (SELECT allegation_id, count(*) AS k_c FROM links GROUP BY 1),
weighted AS (
  SELECT name, area_id, CAST(sum(k_cd * k_c) AS BIGINT) AS cnt
  FROM kcd JOIN kc USING (allegation_id) GROUP BY name, area_id)"""

DISTRICT_ALLEGATION_COUNTS_SQL = "WITH" + _WEIGHTED + " SELECT name, area_id, cnt FROM weighted"

DISTRICT_PER_CAPITA_SQL = "WITH" + _WEIGHTED + "," + _POP + """
SELECT w.name, w.area_id, w.cnt / p.population::DOUBLE AS pc_val
FROM weighted w JOIN pop p ON p.area_id = w.area_id"""

DISTRICT_YEAR_RATES_SQL = "WITH" + _POP + f"""
SELECT CAST(extract(year FROM al.incident_date) AS INT) AS years, a.name, a.id AS area_id,
       count(*) / any_value(p.population)::DOUBLE AS allegations_pc_val
FROM allegation al JOIN allegation_area b ON b.allegation_id = al.crid
JOIN area a ON a.id = b.area_id AND a.area_type = 'police-districts'
JOIN pop p ON p.area_id = a.id
WHERE al.incident_date IS NOT NULL AND extract(year FROM al.incident_date) >= {FIRST_REPORT_YEAR}
GROUP BY 1, 2, 3"""

RECODE_UNITS_SQL = f"""
WITH m(unit_name, district_label) AS (VALUES {sql_values(districts.DISTRICT_LABELS.items())})
SELECT u.id, u.unit_name, m.district_label
FROM police_unit u LEFT JOIN m ON m.unit_name = u.unit_name WHERE u.unit_name IS NOT NULL"""

OFFICER_SHARE_BY_UNIT_SQL = """
WITH c AS (SELECT last_unit_id, race, count(*) AS cnt FROM officer GROUP BY 1, 2)
SELECT last_unit_id, race, CAST(cnt AS BIGINT) AS cnt,
       CAST(sum(cnt) OVER (PARTITION BY last_unit_id) AS BIGINT) AS unit_total,
       cnt / sum(cnt) OVER (PARTITION BY last_unit_id)::DOUBLE AS share
FROM c"""

_COMPOSITION = "WITH" + _DISTRICT_MAP + """,
oc AS (SELECT race, last_unit_id, count(*) AS officer_cnt FROM officer __SERVING__ GROUP BY 1, 2),
op AS (SELECT *, officer_cnt / sum(officer_cnt) OVER (PARTITION BY last_unit_id)::DOUBLE AS officer_pct,
              sum(officer_cnt) OVER (PARTITION BY last_unit_id) AS unit_total FROM oc),
cp AS (SELECT area_id, race, count AS civilian_cnt,
              count / sum(count) OVER (PARTITION BY area_id)::DOUBLE AS community_pct
       FROM race_population),
comp AS (
  SELECT m.area_id, m.unit_name, m.district_name, op.race, CAST(op.officer_cnt AS BIGINT) AS officer_cnt,
         op.officer_pct, op.unit_total, cp.civilian_cnt, cp.community_pct
  FROM dmap m JOIN op ON op.last_unit_id = m.unit_id
  JOIN cp ON cp.area_id = m.area_id AND cp.race = op.race)"""

DISTRICT_COMPOSITION_PCT_SQL = _COMPOSITION.replace("__SERVING__", "") + """
SELECT area_id, unit_name, race, officer_pct, community_pct FROM comp"""

DISTRICT_COMPOSITION_COUNTS_SQL = _COMPOSITION.replace(
    "__SERVING__", "WHERE resignation_date IS NULL") + """
SELECT district_name, race, officer_cnt, civilian_cnt FROM comp"""

DISTRICT_COMPOSITION_EXPORT_SQL = _COMPOSITION.replace(
    "__SERVING__", "WHERE resignation_date IS NULL") + f""",
m(code, label) AS (VALUES {sql_values(districts.DISTRICT_LABELS.items())})
SELECT area_id, m.label AS unit_name, race, officer_cnt, round(100 * officer_pct, 2) AS officer_pct,
       civilian_cnt, round(100 * community_pct, 2) AS community_pct
FROM comp LEFT JOIN m ON m.code = comp.unit_name"""

SERVING_BY_DISTRICT_SQL = "WITH" + _DISTRICT_MAP + """
SELECT m.district_name, CAST(count(*) AS BIGINT) AS count
FROM officer o JOIN dmap m ON m.unit_id = o.last_unit_id
WHERE o.resignation_date IS NULL GROUP BY 1"""

CIVILIAN_MIX_BY_DISTRICT_SQL = "WITH" + _DISTRICT_MAP + """
SELECT area_id, race, count AS civilian_cnt,
       count / sum(count) OVER (PARTITION BY area_id)::DOUBLE AS pct_community
FROM race_population WHERE area_id IN (SELECT area_id FROM dmap)"""

COMPLAINANT_DISTRIBUTION_SQL = """
SELECT race, CAST(count(DISTINCT allegation_id) AS BIGINT) AS complaints
FROM complainant WHERE race IS NOT NULL AND race <> '' GROUP BY race"""

CATEGORY_DISTRIBUTION_SQL = """
SELECT c.category, CAST(count(c.category) AS BIGINT) AS count
FROM (SELECT DISTINCT allegation_id, allegation_category_id FROM officer_allegation) p
JOIN allegation_category c ON c.id = p.allegation_category_id GROUP BY c.category"""

SUBCATEGORY_DISTRIBUTION_SQL = """
SELECT c.category_code, c.category, c.allegation_name, CAST(count(c.category_code) AS BIGINT) AS count
FROM (SELECT DISTINCT allegation_id, allegation_category_id FROM officer_allegation) p
JOIN allegation_category c ON c.id = p.allegation_category_id
GROUP BY c.category_code, c.category, c.allegation_name"""

HISTORY_ACTIVE_2017_SQL = """
SELECT CAST(count(*) AS BIGINT) AS count FROM officer_history
WHERE effective_date <= TIMESTAMP '2017-12-31 00:00:00' AND end_date >= TIMESTAMP '2017-01-01 00:00:00'"""

ACTIVE_OPEN_ENDED_SQL = """
SELECT last_unit_id, CAST(count(*) AS BIGINT) AS num FROM officer
WHERE appointed_date <= TIMESTAMP '2018-12-31 00:00:00'
  AND (resignation_date >= TIMESTAMP '2018-01-01 00:00:00' OR resignation_date IS NULL)
GROUP BY last_unit_id"""

_HEADCOUNT = f"""
act AS (
  SELECT last_unit_id, count(*) AS n FROM officer
  WHERE appointed_date <= TIMESTAMP '__Y__-12-31 00:00:00'
    AND (resignation_date >= TIMESTAMP '__Y__-01-01 00:00:00' OR resignation_date IS NULL)
  GROUP BY 1),
hc AS (
  SELECT CAST(sum(CASE WHEN u.unit_name IN ({sql_list(NORTH_UNITS)}) THEN a.n END) AS BIGINT) AS north,
         CAST(sum(CASE WHEN u.unit_name IN ({sql_list(SOUTH_UNITS)}) THEN a.n END) AS BIGINT) AS south
  FROM act a JOIN police_unit u ON TRY_CAST(u.unit_name AS BIGINT) = a.last_unit_id
  WHERE u.description LIKE 'District%')"""

HEADCOUNT_NORTH_SOUTH_SQL = "WITH" + _HEADCOUNT.replace("__Y__", "2018") + \
    " SELECT north, south FROM hc"

POLYGON_GEOJSON_SQL = """
SELECT id, CASE WHEN polygon IS NOT NULL THEN
  '{"type":"Polygon","coordinates":' ||
  to_json([[[round(v, 4) FOR v IN pt] FOR pt IN ring] FOR ring IN polygon])::VARCHAR || '}' END AS geojson
FROM area"""

RATE_HEADCOUNT_SERIES_SQL = "WITH" + side_reports._ANNUAL + f""",
report AS (
  SELECT s.year, s.complaints / 4453195.0::DOUBLE AS south_cr_per_capita,
         n.complaints / 1039581.0::DOUBLE AS north_cr_per_capita
  FROM annual s JOIN annual n ON s.year = n.year AND s.side = 'south' AND n.side = 'north'),
act AS (
  SELECT r.year, o.last_unit_id, count(*) AS n FROM report r JOIN officer o
    ON o.appointed_date <= make_timestamp(r.year, 12, 31, 0, 0, 0)
   AND (o.resignation_date >= make_timestamp(r.year, 1, 1, 0, 0, 0) OR o.resignation_date IS NULL)
  GROUP BY 1, 2),
hc AS (
  SELECT a.year,
         CAST(sum(CASE WHEN u.unit_name IN ({sql_list(NORTH_UNITS)}) THEN a.n END) AS BIGINT) AS north,
         CAST(sum(CASE WHEN u.unit_name IN ({sql_list(SOUTH_UNITS)}) THEN a.n END) AS BIGINT) AS south
  FROM act a JOIN police_unit u ON TRY_CAST(u.unit_name AS BIGINT) = a.last_unit_id
  WHERE u.description LIKE 'District%' GROUP BY a.year)
SELECT r.year, r.south_cr_per_capita, r.north_cr_per_capita,
       hc.north AS north_police_count, hc.south AS south_police_count
FROM report r LEFT JOIN hc ON hc.year = r.year"""
