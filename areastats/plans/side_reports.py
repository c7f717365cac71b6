"""Jobs comparing the north and south sides of the city.

Complaints are tagged by the community areas they link to (south wins over
north), then counted per year and turned into per-capita rates, broken down by
complainant race and allegation category, and compared with the census make-up
and median incomes of the areas involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions import money_to_int
from areastats.operators import composition, distribution, rates, tagging
from areastats.plans.city import (
    DISTRICT_SIDES, FIRST_REPORT_YEAR, NORTH_COMMUNITIES, SIDES, SIDE_POPULATION,
    SOUTH_COMMUNITIES, sql_list,
)
from areastats.session import new_run_dir
from areastats.sources.files import write_parquet
from areastats.sources.tables import Tables
from areastats.sources.versions import current_table, replace_table, table_path


def complaint_sides(t: Tables) -> DataFrame:
    """Tagged complaints only: ``crid, side``."""
    return tagging.incident_tags(t.allegation, t.allegation_area, t.area, SIDES)


def side_links(t: Tables) -> DataFrame:
    """Bridge rows from tagged complaints to community areas: ``side, name, area_id, crid``."""
    return tagging.area_links(complaint_sides(t), t.allegation_area, t.area)


def side_areas(t: Tables) -> DataFrame:
    """Distinct ``side, area_id`` of the community areas each side's complaints touch."""
    return side_links(t).select("side", "area_id").distinct()


def side_yearly_counts(t: Tables, min_year: int | None = FIRST_REPORT_YEAR,
                       groups: tagging.TagGroups = SIDES, layer: str = "community") -> DataFrame:
    """``side, year, complaints`` of tagged complaints with a known incident date."""
    dated = t.allegation.filter(rates.from_year("incident_date", min_year)) \
        .select("crid", "incident_date")
    # The join with the complaint table already keeps only known complaints, so the
    # per-complaint priorities are joined directly (one join instead of two).
    best = tagging.link_priority(t.allegation_area, t.area, groups, layer)
    sides = dated.join(best, dated["crid"] == best["allegation_id"]).select(
        "incident_date", tagging.priority_to_tag(F.col("priority"), groups).alias("side"))
    return rates.yearly_counts(sides, "incident_date", ["side"], min_year)


def tag_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complaint with ``city_side`` north, south or NULL; the tagged table is
    written for later jobs, replacing the one before, and read back from there."""
    t = Tables(spark, base_dir)
    tagged = tagging.tag_by_area(t.allegation, t.allegation_area, t.area, SIDES)
    stored = replace_table(tagged, table_path(spark, "tagged_complaints"))
    return stored.select("crid", "incident_date", "city_side")


def annual_rate_by_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """``side, year, complaints, rate`` from 2000 on, rate over the side's population."""
    counts = side_yearly_counts(Tables(spark, base_dir))
    out = rates.with_constant_denominator(counts, "side", SIDE_POPULATION, "complaints")
    return out.select("side", F.col("year").cast("int"), "complaints", "rate")


def side_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly complaints per capita, south and north side by side, years on both sides."""
    return _side_by_side(annual_rate_by_side(spark, base_dir))


def side_rate_report_by_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same report with sides made of police districts instead of community areas."""
    counts = side_yearly_counts(Tables(spark, base_dir), groups=DISTRICT_SIDES, layer="police-districts")
    return _side_by_side(rates.with_constant_denominator(counts, "side", SIDE_POPULATION, "complaints"))


def _side_by_side(long_rates: DataFrame) -> DataFrame:
    return rates.side_by_side(long_rates, "year", "side", "rate",
                              [("south", "south_per_capita_perc"),
                               ("north", "north_per_capita_perc")])


def side_area_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tagged complaint with each community area it links to (a multiset)."""
    return side_links(Tables(spark, base_dir))


def area_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Community areas named in the north list: ``id, name``."""
    return tagging.area_members(Tables(spark, base_dir).area, "community", NORTH_COMMUNITIES)


def unmatched_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side-list names with no community area of exactly that name."""
    return tagging.unmatched_names(Tables(spark, base_dir).area, SIDES)


def side_population_by_race(t: Tables) -> DataFrame:
    """``side, race, population`` summed over each side's areas."""
    pop = t.race_population.select("area_id", "race", "count")
    return (side_areas(t).join(pop, "area_id")
            .groupBy("side", "race").agg(F.sum("count").alias("population")))


def side_race_mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census population by race against complaints by complainant race, per side."""
    t = Tables(spark, base_dir)
    population = side_population_by_race(t)
    people = t.complainant.select(F.col("allegation_id").alias("crid"), "race")
    complainants = distribution.distinct_ids_per_label(
        people.join(complaint_sides(t), "crid"), "crid", "race", ["side"], "complainants")
    return composition.compare_distributions(population, complainants, ["side", "race"])


def side_category_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints per allegation category on each side, largest first."""
    t = Tables(spark, base_dir)
    links = t.officer_allegation.select(F.col("allegation_id").alias("crid"),
                                        "allegation_category_id")
    return distribution.category_distribution(
        links.distinct().join(complaint_sides(t), "crid"), t.allegation_category, ["category"],
        "category", by=["side"], id_col="crid")


def side_subcategory_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints per (code, category, allegation name) on each side."""
    t = Tables(spark, base_dir)
    links = t.officer_allegation.select(F.col("allegation_id").alias("crid"),
                                        "allegation_category_id")
    return distribution.category_distribution(
        links.distinct().join(complaint_sides(t), "crid"), t.allegation_category,
        ["category_code", "category", "allegation_name"], "category_code", by=["side"],
        id_col="crid")


def side_incomes(t: Tables) -> DataFrame:
    """``side, income`` of the distinct community areas each side touches."""
    areas = t.area.select(F.col("id").alias("area_id"), "median_income")
    pairs = side_links(t).select("side", "name", "area_id").distinct()
    return distribution.income_values(pairs.join(areas, "area_id"), "median_income")


def side_median_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact continuous median of area median incomes per side, in one row."""
    incomes = side_incomes(Tables(spark, base_dir))
    return distribution.median_per_side(incomes, "side", "income", ["north", "south"],
                                        exact=True)


def median_by_side_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median income per side within a rank error of one percent.  Each side has one income
    for each of its areas, so few that the exact median costs no more."""
    return side_median_income(spark, base_dir)


def computed_denominator_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly side rates with the side population summed from census rows."""
    t = Tables(spark, base_dir)
    population = (side_population_by_race(t).groupBy("side")
                  .agg(F.sum("population").alias("population")))
    counts = side_yearly_counts(t)
    joined = counts.join(F.broadcast(population), "side", "left")
    return joined.select("side", F.col("year").cast("int"), "complaints", "population",
                         rates.rate_over(F.col("complaints"), F.col("population"))
                         .alias("rate"))


def race_share_groups(t: Tables) -> DataFrame:
    """``grp, race, part``: side populations by race and all officers by race."""
    sides = side_population_by_race(t).select(F.col("side").alias("grp"), "race",
                                              F.col("population").alias("part"))
    officers = (t.officer.filter(F.col("race").isNotNull()).groupBy("race")
                .agg(F.count(F.lit(1)).alias("part"))
                .select(F.lit("officers").alias("grp"), "race", "part"))
    return sides.unionByName(officers)


def race_share_rounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race shares of each side's residents and of all officers, to four places."""
    parts = race_share_groups(Tables(spark, base_dir))
    return composition.rounded_share(parts, "grp", "race", "part", 4, "pop_perc")


def rounded_share_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the rounded shares per group (near one)."""
    shares = race_share_rounded(spark, base_dir)
    return shares.groupBy("grp").agg(F.sum("pop_perc").alias("total"))


def incident_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints per calendar year of the incident, NULL year for undated ones."""
    a = Tables(spark, base_dir).allegation
    return (a.groupBy(F.year("incident_date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("complaints")))


def side_tables_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the seven tables of the side study, replacing those of earlier runs, and return
    ``table_name, row_count`` as a reader finds them."""
    t = Tables(spark, base_dir)
    work = new_run_dir(spark, "side_tables")
    links = write_parquet(side_links(t), f"{work}/links")
    annual = write_parquet(annual_rate_by_side(spark, base_dir), f"{work}/annual")
    incomes = links.select("side", "name", "area_id").distinct().join(
        t.area.select(F.col("id").alias("area_id"), money_to_int(F.col("median_income")).alias("median_income")), "area_id")
    tables = {"allegation_by_city_side": tagging.tag_by_area(t.allegation, t.allegation_area, t.area, SIDES)
              .select("crid", "incident_date", "city_side")}
    for side, _ in SIDES:
        on_side = F.col("side") == side
        tables[f"{side}_side_area_codes"] = links.filter(on_side)
        tables[f"annual_reports_{side}"] = annual.filter(on_side)
        tables[f"median_incomes_{side}_areas"] = incomes.filter(on_side).select("name", "median_income").distinct()
    for name, rows in tables.items():
        replace_table(rows, table_path(spark, name))
    counts = [(name, current_table(spark, table_path(spark, name)).count()) for name in tables]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Reference SQL (DuckDB) stating what the jobs above return, over views named
# after the tables.  Tags follow the rule directly: south if any link reaches a
# listed south community, else north if one reaches a north community.
_SIDE_TAGS = f"""
tags AS (
  SELECT a.crid, a.incident_date,
    CASE WHEN EXISTS (SELECT 1 FROM allegation_area b JOIN area x ON x.id = b.area_id
                      WHERE b.allegation_id = a.crid AND x.area_type = 'community'
                        AND x.name IN ({sql_list(SOUTH_COMMUNITIES)})) THEN 'south'
         WHEN EXISTS (SELECT 1 FROM allegation_area b JOIN area x ON x.id = b.area_id
                      WHERE b.allegation_id = a.crid AND x.area_type = 'community'
                        AND x.name IN ({sql_list(NORTH_COMMUNITIES)})) THEN 'north'
    END AS city_side
  FROM allegation a)"""

_SIDE_LINKS = _SIDE_TAGS + """,
links AS (
  SELECT t.city_side AS side, x.name, x.id AS area_id, t.crid
  FROM tags t JOIN allegation_area b ON b.allegation_id = t.crid
  JOIN area x ON x.id = b.area_id AND x.area_type = 'community'
  WHERE t.city_side IS NOT NULL),
side_pop AS (
  SELECT s.side, p.race, CAST(sum(p.count) AS BIGINT) AS population
  FROM (SELECT DISTINCT side, area_id FROM links) s JOIN race_population p ON p.area_id = s.area_id
  GROUP BY s.side, p.race)"""

_ANNUAL = _SIDE_TAGS + f""",
annual AS (
  SELECT city_side AS side, CAST(extract(year FROM incident_date) AS INT) AS year,
         CAST(count(*) AS BIGINT) AS complaints
  FROM tags WHERE city_side IS NOT NULL AND incident_date IS NOT NULL
    AND extract(year FROM incident_date) >= {FIRST_REPORT_YEAR}
  GROUP BY 1, 2)"""

TAG_SIDE_SQL = "WITH" + _SIDE_TAGS + " SELECT crid, incident_date, city_side FROM tags"

ANNUAL_RATE_BY_SIDE_SQL = "WITH" + _ANNUAL + """
SELECT side, year, complaints,
       complaints / CASE side WHEN 'north' THEN 1039581.0::DOUBLE ELSE 4453195.0::DOUBLE END AS rate
FROM annual"""

SIDE_RATE_REPORT_SQL = "WITH" + _ANNUAL + """
SELECT s.year, s.complaints / 4453195.0::DOUBLE AS south_per_capita_perc,
       n.complaints / 1039581.0::DOUBLE AS north_per_capita_perc
FROM annual s JOIN annual n ON s.year = n.year AND s.side = 'south' AND n.side = 'north'"""

SIDE_AREA_CODES_SQL = "WITH" + _SIDE_LINKS + " SELECT side, name, area_id, crid FROM links"

AREA_MEMBERS_SQL = f"""
SELECT id, name FROM area
WHERE area_type = 'community' AND name IN ({sql_list(NORTH_COMMUNITIES)})"""

UNMATCHED_NAMES_SQL = f"""
SELECT DISTINCT side, name FROM (
  SELECT 'north' AS side, unnest([{sql_list(NORTH_COMMUNITIES)}]) AS name
  UNION ALL SELECT 'south', unnest([{sql_list(SOUTH_COMMUNITIES)}])) l
WHERE NOT EXISTS (SELECT 1 FROM area a WHERE a.area_type = 'community' AND a.name = l.name)"""

SIDE_RACE_MIX_REPORT_SQL = "WITH" + _SIDE_LINKS + """,
comp AS (
  SELECT t.city_side AS side, c.race, CAST(count(DISTINCT c.allegation_id) AS BIGINT) AS complainants
  FROM complainant c JOIN tags t ON t.crid = c.allegation_id
  WHERE t.city_side IS NOT NULL AND c.race IS NOT NULL AND c.race <> ''
  GROUP BY 1, 2)
SELECT coalesce(p.side, c.side) AS side, coalesce(p.race, c.race) AS race,
       p.population, c.complainants
FROM side_pop p FULL OUTER JOIN comp c ON p.side = c.side AND p.race = c.race"""

_SIDE_PAIRS = _SIDE_TAGS + """,
pairs AS (
  SELECT DISTINCT t.city_side AS side, o.allegation_id, o.allegation_category_id
  FROM officer_allegation o JOIN tags t ON t.crid = o.allegation_id
  WHERE t.city_side IS NOT NULL)"""

SIDE_CATEGORY_REPORT_SQL = "WITH" + _SIDE_PAIRS + """
SELECT p.side, c.category, CAST(count(c.category) AS BIGINT) AS count
FROM pairs p JOIN allegation_category c ON c.id = p.allegation_category_id
GROUP BY p.side, c.category"""

SIDE_SUBCATEGORY_REPORT_SQL = "WITH" + _SIDE_PAIRS + """
SELECT p.side, c.category_code, c.category, c.allegation_name,
       CAST(count(c.category_code) AS BIGINT) AS count
FROM pairs p JOIN allegation_category c ON c.id = p.allegation_category_id
GROUP BY p.side, c.category_code, c.category, c.allegation_name"""

SIDE_MEDIAN_INCOME_SQL = "WITH" + _SIDE_LINKS + """,
inc AS (
  SELECT l.side, TRY_CAST(translate(a.median_income, '$,', '') AS BIGINT) AS income
  FROM (SELECT DISTINCT side, name, area_id FROM links) l JOIN area a ON a.id = l.area_id)
SELECT (SELECT quantile_cont(income, 0.5) FROM inc WHERE side = 'north')::DOUBLE AS north_median_income,
       (SELECT quantile_cont(income, 0.5) FROM inc WHERE side = 'south')::DOUBLE AS south_median_income"""

COMPUTED_DENOMINATOR_RATE_SQL = "WITH" + _SIDE_LINKS + f""",
annual AS (
  SELECT city_side AS side, CAST(extract(year FROM incident_date) AS INT) AS year,
         CAST(count(*) AS BIGINT) AS complaints
  FROM tags WHERE city_side IS NOT NULL AND incident_date IS NOT NULL
    AND extract(year FROM incident_date) >= {FIRST_REPORT_YEAR}
  GROUP BY 1, 2),
pop AS (SELECT side, CAST(sum(population) AS BIGINT) AS population FROM side_pop GROUP BY side)
SELECT a.side, a.year, a.complaints, p.population,
       CASE WHEN p.population <> 0 THEN a.complaints / p.population::DOUBLE END AS rate
FROM annual a LEFT JOIN pop p ON p.side = a.side"""

_RACE_SHARES = _SIDE_LINKS + """,
parts AS (
  SELECT side AS grp, race, population AS part FROM side_pop
  UNION ALL SELECT 'officers', race, count(*) FROM officer WHERE race IS NOT NULL GROUP BY race),
shares AS (
  SELECT grp, race, round(part / sum(part) OVER (PARTITION BY grp), 4)::DOUBLE AS pop_perc
  FROM parts)"""

RACE_SHARE_ROUNDED_SQL = "WITH" + _RACE_SHARES + " SELECT grp, race, pop_perc FROM shares"

ROUNDED_SHARE_CHECK_SQL = ("WITH" + _RACE_SHARES
                           + " SELECT grp, sum(pop_perc) AS total FROM shares GROUP BY grp")

INCIDENT_YEARS_SQL = """
SELECT CAST(extract(year FROM incident_date) AS INT) AS year, CAST(count(*) AS BIGINT) AS complaints
FROM allegation GROUP BY 1"""

SIDE_TABLES_REBUILD_SQL = "WITH" + _SIDE_LINKS + "," + _ANNUAL.split(_SIDE_TAGS + ",")[-1] + """,
incomes AS (
  SELECT DISTINCT l.side, l.name, TRY_CAST(translate(a.median_income, '$,', '') AS BIGINT) AS income
  FROM links l JOIN area a ON a.id = l.area_id)
SELECT 'allegation_by_city_side' AS table_name, count(*) AS row_count FROM tags
""" + "".join(f"""UNION ALL SELECT '{side}_side_area_codes', count(*) FROM links WHERE side = '{side}'
UNION ALL SELECT 'annual_reports_{side}', count(*) FROM annual WHERE side = '{side}'
UNION ALL SELECT 'median_incomes_{side}_areas', count(*) FROM incomes WHERE side = '{side}'
""" for side, _ in SIDES)
