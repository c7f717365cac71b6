"""Reports on complaints and the officers they accuse: complaints per serving officer, how
accusations end and how fast, complaints about weapons, the load of each police unit, and
how often accused colleagues were accused elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.operators import districts, intervals, rates
from areastats.operators.percentiles import exact_percentiles
from areastats.plans import district_reports, side_reports
from areastats.plans.city import FIRST_REPORT_YEAR, LAST_DATA_YEAR
from areastats.sources.tables import Tables


def incident_days(t: Tables) -> DataFrame:
    """``allegation_id, day`` of the complaints with a known incident date, one row each."""
    return t.allegation.filter("incident_date IS NOT NULL").groupBy(F.col("crid").alias("allegation_id")).agg(
        F.min(F.to_date("incident_date")).alias("day"))


def officer_complaint_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints per serving officer for each police district and year from 2000 on.

    Officers are counted once per unit as changes of its headcount (one more in the first
    year of service, one less after the last), so no officer is repeated for every year.
    """
    t = Tables(spark, base_dir)
    units = districts.district_unit_map(t.area, t.police_unit, with_polygon=False).select("area_id", "unit_id").distinct()
    dated = t.allegation.filter(rates.from_year("incident_date", FIRST_REPORT_YEAR)).select(
        F.col("crid").alias("allegation_id"), F.year("incident_date").alias("years"))
    complaints = (districts.district_links(t.allegation_area, t.area).distinct()
                  .join(dated.distinct(), "allegation_id")
                  .groupBy("years", "area_id", "name").agg(F.count(F.lit(1)).alias("complaints"))
                  .join(units.select("area_id").distinct(), "area_id"))
    served = t.officer.select(F.col("last_unit_id").alias("unit_id"),
                              intervals.first_year_served("appointed_date").alias("first"),
                              F.year("resignation_date").alias("last")).filter(
        "first IS NOT NULL AND (last IS NULL OR last >= first)")
    changes = served.select("unit_id", F.inline(F.array(
        F.struct(F.col("first").alias("since"), F.lit(1).alias("change")),
        F.struct((F.col("last") + 1).alias("since"), F.lit(-1).alias("change")))))
    per_district = changes.filter("since IS NOT NULL").groupBy("unit_id", "since").agg(F.sum("change").alias("change")) \
        .join(units, "unit_id").groupBy(F.col("area_id").alias("_area"), "since").agg(F.sum("change").alias("change"))
    counted = complaints.join(per_district, (F.col("area_id") == F.col("_area")) & (F.col("since") <= F.col("years")), "left") \
        .groupBy("years", "area_id", "name", "complaints").agg(F.coalesce(F.sum("change"), F.lit(0)).alias("officers"))
    return counted.withColumn("complaints_per_officer", F.when(
        F.col("officers") > 0, F.col("complaints") / F.col("officers"))).select(
        "years", "area_id", "name", "complaints", "officers", "complaints_per_officer")


def side_outcome_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How accusations end on each side per year: sustained, disciplined, and the median
    length of investigations in days.

    Accusations are counted per complaint and length before they meet the sides, so a
    complaint with very many accused officers is a few rows in the join.
    """
    t = Tables(spark, base_dir)
    per_length = t.officer_allegation.groupBy("allegation_id", F.datediff("end_date", "start_date").alias("days")).agg(
        F.count(F.lit(1)).alias("accusations"),
        F.count("final_finding").alias("decided"),
        F.count_if(F.col("final_finding") == "SU").alias("sustained"),
        F.count_if("disciplined").alias("disciplined"))
    sides = side_reports.complaint_sides(t).withColumnRenamed("crid", "allegation_id")
    return (per_length.join(incident_days(t), "allegation_id").join(sides, "allegation_id")
            .groupBy("side", F.year("day").alias("year"))
            .agg(*[F.sum(name).alias(name) for name in ("accusations", "decided", "sustained", "disciplined")],
                 F.percentile("days", 0.5, F.col("accusations")).alias("median_days"))
            .select("side", "year", "accusations", "decided", "sustained",
                    F.when(F.col("decided") > 0, F.col("sustained") / F.col("decided")).alias("sustained_share"),
                    "disciplined", "median_days"))


def side_weapon_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints per category on each side, and how many of them are about weapons."""
    t = Tables(spark, base_dir)
    name = F.lower("allegation_name")
    armed = F.coalesce(name.contains("weapon") | name.contains("firearm"), F.lit(False))
    kinds = t.allegation_category.select(F.col("id").alias("allegation_category_id"), "category", armed.alias("armed"))
    links = t.officer_allegation.select(F.col("allegation_id").alias("crid"), "allegation_category_id").distinct()
    complaints = links.join(kinds, "allegation_category_id").groupBy("crid", "category").agg(F.max("armed").alias("armed"))
    counts = complaints.join(side_reports.complaint_sides(t), "crid").groupBy("side", "category").agg(
        F.count(F.lit(1)).alias("complaints"), F.count_if("armed").alias("weapon_complaints"))
    return counts.withColumn("weapon_share", F.col("weapon_complaints") / F.col("complaints"))


def unit_complaint_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accusations, complaints and accused officers per year and the unit in which the
    officer served on the day of the incident (NULL if none is known).

    Assignments are looked up once per officer and day; of several, the latest one counts.
    """
    t = Tables(spark, base_dir)
    accusations = t.officer_allegation.filter("officer_id IS NOT NULL").select("allegation_id", "officer_id").join(
        incident_days(t), "allegation_id")
    spells = t.officer_history.select("officer_id", "unit_id", "id", "effective_date", "end_date")
    covers = "to_date(effective_date) <= day AND (end_date IS NULL OR to_date(end_date) >= day)"
    units = accusations.select("officer_id", "day").distinct().join(spells, "officer_id").filter(covers) \
        .groupBy("officer_id", "day").agg(F.max(F.struct("effective_date", "id", "unit_id"))["unit_id"].alias("unit_id"))
    return accusations.join(units, ["officer_id", "day"], "left").groupBy(F.year("day").alias("years"), "unit_id").agg(
        F.count(F.lit(1)).alias("accusations"), F.count_distinct("allegation_id").alias("complaints"),
        F.count_distinct("officer_id").alias("officers"))


def complaint_update_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from an incident to the last change of its complaint record, per year of the
    incident: median, 90th and 99th percentile.  They tell how far back a load must look
    for changed complaints."""
    delay = F.timestamp_diff("MICROSECOND", F.col("incident_date"), F.col("updated_at")) / 86_400e6
    delays = Tables(spark, base_dir).allegation.filter("incident_date IS NOT NULL").select(
        F.year("incident_date").alias("years"), delay.alias("days"))
    found = exact_percentiles(delays, ["years"], "days", [0.5, 0.9, 0.99])
    return found.select("years", F.col("count").alias("complaints"), *[
        F.col("percentiles")[k].alias(name) for k, name in enumerate(("median_days", "p90_days", "p99_days"))])


def investigation_duration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of investigations still open after so many days, per side, with unfinished ones
    counted for as long as they were watched (a Kaplan-Meier curve).

    Investigations are counted per side and length first, so the running sums see at most one
    row a day.
    """
    t = Tables(spark, base_dir)
    last_day = F.lit(f"{LAST_DATA_YEAR}-12-31").cast("date")
    started = t.officer_allegation.filter("start_date IS NOT NULL").select(
        F.col("allegation_id").alias("crid"), F.to_date("start_date").alias("start"),
        F.when(F.to_date("end_date") <= last_day, F.to_date("end_date")).alias("end"))
    lengths = (started.join(side_reports.complaint_sides(t), "crid")
               .groupBy("side", F.datediff(F.coalesce("end", last_day), "start").alias("days"))
               .agg(F.count("*").alias("watched"), F.count("end").alias("ended")).filter("days >= 0"))
    by_length = Window.partitionBy("side").orderBy("days")
    at_risk = F.sum("watched").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    return lengths.withColumn("at_risk", at_risk).filter("ended > 0").select(
        "side", "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length).alias("still_open"))


def officer_peer_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the colleagues accused together with an officer were accused in other complaints.

    Columns: officer_id, complaints, meetings (complaints times colleagues accused there),
    peer_complaints (mean over the meetings, NULL without any).  Sums per complaint stand in
    for its pairs of officers, so a complaint against very many stays one row each.
    """
    accused = Tables(spark, base_dir).officer_allegation.filter("officer_id IS NOT NULL").select("officer_id", "allegation_id").distinct()
    complaints = accused.groupBy("officer_id").agg(F.count("*").alias("complaints"))
    counted = accused.join(complaints, "officer_id")
    together = counted.groupBy("allegation_id").agg(F.count("*").alias("officers"), F.sum(F.col("complaints") - 1).alias("others"))
    return (counted.join(together, "allegation_id").groupBy("officer_id", "complaints")
            .agg(F.sum(F.col("officers") - 1).alias("meetings"), F.sum(F.col("others") - F.col("complaints") + 1).alias("_sum"))
            .select("officer_id", "complaints", "meetings", F.when(F.col("meetings") > 0, F.col("_sum") / F.col("meetings")).alias("peer_complaints")))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
OFFICER_COMPLAINT_RATE_SQL = "WITH" + district_reports._DISTRICT_MAP + f""",
linked AS (
  SELECT DISTINCT CAST(extract(year FROM a.incident_date) AS INT) AS years, x.id AS area_id, x.name, a.crid
  FROM allegation a JOIN allegation_area b ON b.allegation_id = a.crid JOIN area x ON x.id = b.area_id
  WHERE x.area_type = 'police-districts' AND x.id IN (SELECT area_id FROM dmap)
    AND extract(year FROM a.incident_date) >= {FIRST_REPORT_YEAR}),
counts AS (SELECT years, area_id, name, count(*) AS complaints FROM linked GROUP BY ALL),
serving AS (
  SELECT c.years, c.area_id, count(*) AS officers
  FROM (SELECT DISTINCT years, area_id FROM counts) c
  JOIN (SELECT DISTINCT area_id, unit_id FROM dmap) m ON m.area_id = c.area_id
  JOIN officer o ON o.last_unit_id = m.unit_id
   AND o.appointed_date <= make_timestamp(c.years, 12, 31, 0, 0, 0)
   AND (o.resignation_date >= make_timestamp(c.years, 1, 1, 0, 0, 0) OR o.resignation_date IS NULL)
  GROUP BY 1, 2)
SELECT c.years, c.area_id, c.name, c.complaints, coalesce(s.officers, 0) AS officers,
       c.complaints / s.officers::DOUBLE AS complaints_per_officer
FROM counts c LEFT JOIN serving s ON s.years = c.years AND s.area_id = c.area_id"""

_TAGGED_DAYS = "WITH" + side_reports._SIDE_TAGS + """,
tagged AS (
  SELECT crid, any_value(city_side) AS side, CAST(min(incident_date) AS DATE) AS day
  FROM tags WHERE city_side IS NOT NULL GROUP BY crid)"""

SIDE_OUTCOME_REPORT_SQL = _TAGGED_DAYS + """
SELECT t.side, CAST(extract(year FROM t.day) AS INT) AS year, count(*) AS accusations,
       count(o.final_finding) AS decided, count(*) FILTER (o.final_finding = 'SU') AS sustained,
       CASE WHEN count(o.final_finding) > 0
            THEN count(*) FILTER (o.final_finding = 'SU') / count(o.final_finding)::DOUBLE END AS sustained_share,
       count(*) FILTER (o.disciplined) AS disciplined,
       quantile_cont(CAST(o.end_date AS DATE) - CAST(o.start_date AS DATE), 0.5)::DOUBLE AS median_days
FROM tagged t JOIN officer_allegation o ON o.allegation_id = t.crid
WHERE t.day IS NOT NULL GROUP BY 1, 2"""

SIDE_WEAPON_REPORT_SQL = _TAGGED_DAYS + """,
kinds AS (
  SELECT t.side, c.category, t.crid, bool_or(coalesce(regexp_matches(c.allegation_name, 'weapon|firearm', 'i'), false)) AS armed
  FROM tagged t JOIN officer_allegation o ON o.allegation_id = t.crid
  JOIN allegation_category c ON c.id = o.allegation_category_id GROUP BY ALL)
SELECT side, category, count(*) AS complaints, count(*) FILTER (armed) AS weapon_complaints,
       count(*) FILTER (armed) / count(*)::DOUBLE AS weapon_share
FROM kinds GROUP BY side, category"""

UNIT_COMPLAINT_LOAD_SQL = """
WITH days AS (
  SELECT crid, CAST(min(incident_date) AS DATE) AS day FROM allegation WHERE incident_date IS NOT NULL GROUP BY crid),
accused AS (
  SELECT row_number() OVER () AS n, o.officer_id, d.crid, d.day
  FROM officer_allegation o JOIN days d ON d.crid = o.allegation_id WHERE o.officer_id IS NOT NULL),
placed AS (
  SELECT a.*, h.unit_id FROM accused a LEFT JOIN officer_history h
    ON h.officer_id = a.officer_id AND CAST(h.effective_date AS DATE) <= a.day
   AND (h.end_date IS NULL OR CAST(h.end_date AS DATE) >= a.day)
  QUALIFY row_number() OVER (PARTITION BY a.n ORDER BY h.effective_date DESC NULLS LAST, h.id DESC) = 1)
SELECT CAST(extract(year FROM day) AS INT) AS years, unit_id, count(*) AS accusations,
       count(DISTINCT crid) AS complaints, count(DISTINCT officer_id) AS officers
FROM placed GROUP BY 1, 2"""

COMPLAINT_UPDATE_DELAYS_SQL = """
WITH delays AS (
  SELECT CAST(extract(year FROM incident_date) AS INT) AS years,
         date_diff('microsecond', incident_date, updated_at) / 86400e6::DOUBLE AS days
  FROM allegation WHERE incident_date IS NOT NULL AND updated_at IS NOT NULL)
SELECT years, count(*) AS complaints, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.9) AS p90_days, quantile_cont(days, 0.99) AS p99_days
FROM delays GROUP BY years"""

INVESTIGATION_DURATION_CURVE_SQL = "WITH" + side_reports._SIDE_TAGS + """,
watched AS (
  SELECT t.city_side AS side, CAST(o.end_date AS DATE) <= DATE '2018-12-31' AND o.end_date IS NOT NULL AS over,
         datediff('day', CAST(o.start_date AS DATE),
                  CASE WHEN CAST(o.end_date AS DATE) <= DATE '2018-12-31' THEN CAST(o.end_date AS DATE) ELSE DATE '2018-12-31' END) AS days
  FROM officer_allegation o JOIN (SELECT DISTINCT crid, city_side FROM tags) t ON t.crid = o.allegation_id
  WHERE o.start_date IS NOT NULL AND t.city_side IS NOT NULL),
ends AS (
  SELECT side, days, count(*) AS ended,
         (SELECT count(*) FROM watched w WHERE w.side = e.side AND w.days >= e.days) AS at_risk
  FROM watched e WHERE days >= 0 AND over GROUP BY side, days)
SELECT side, CAST(days AS INT) AS days, at_risk, ended,
       product(1 - ended / at_risk::DOUBLE) OVER (PARTITION BY side ORDER BY days) AS still_open
FROM ends"""

OFFICER_PEER_EXPOSURE_SQL = """
WITH accused AS (SELECT DISTINCT officer_id, allegation_id FROM officer_allegation WHERE officer_id IS NOT NULL),
n AS (SELECT officer_id, count(*) AS complaints FROM accused GROUP BY officer_id),
met AS (
  SELECT a.officer_id, count(*) AS meetings, avg(n.complaints - 1.0) AS peer_complaints
  FROM accused a JOIN accused b ON b.allegation_id = a.allegation_id AND b.officer_id <> a.officer_id
  JOIN n ON n.officer_id = b.officer_id GROUP BY a.officer_id)
SELECT n.officer_id, n.complaints, coalesce(met.meetings, 0) AS meetings, met.peer_complaints::DOUBLE AS peer_complaints
FROM n LEFT JOIN met ON met.officer_id = n.officer_id"""
