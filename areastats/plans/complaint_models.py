"""Models of how many complaints officers draw: a forecast for each officer, and the share
that their police unit has in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators import effects, pooled_forest
from areastats.plans.city import FIRST_REPORT_YEAR, LAST_DATA_YEAR
from areastats.sources.tables import Tables
from areastats.sources.versions import replace_table, table_path

LAST_TRAINING_YEAR = 2014
LAGS = 6


def officer_year_complaints(t: Tables) -> DataFrame:
    """``officer_id, year, complaints``: complaints of a year that accuse the officer."""
    dated = t.allegation.filter("incident_date IS NOT NULL").select(
        F.col("crid").alias("allegation_id"), F.year("incident_date").alias("year")).distinct()
    accused = t.officer_allegation.filter("officer_id IS NOT NULL").select("allegation_id", "officer_id").distinct()
    return accused.join(dated, "allegation_id").groupBy("officer_id", "year").agg(F.count("*").alias("complaints"))


def officer_complaint_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints that each officer serving at the end of 2014 will draw in the four years
    after, next to the true numbers.

    One forest learns from the yearly counts of all officers.  The table
    officer_complaint_forecast_error (mean squared error by year) is replaced.
    """
    t = Tables(spark, base_dir)
    counts = officer_year_complaints(t).filter(F.col("year").between(FIRST_REPORT_YEAR, LAST_DATA_YEAR)).groupBy("officer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "complaints"))).alias("by_year"))
    last_day = F.lit(f"{LAST_TRAINING_YEAR}-12-31").cast("date")
    serving = (F.to_date("appointed_date") <= last_day) & (F.col("resignation_date").isNull() | (F.to_date("resignation_date") > last_day))
    officers = t.officer.groupBy(F.col("id").alias("officer_id")).agg(F.max(F.coalesce(serving, F.lit(False))).alias("serving"))

    def yearly(first: int, last: int):
        return F.transform(F.sequence(F.lit(first), F.lit(last)), lambda year: F.coalesce(
            F.try_element_at("by_year", year), F.lit(0)))

    series = officers.join(counts, "officer_id", "left").select(
        F.col("officer_id").alias("series_id"), "serving", yearly(FIRST_REPORT_YEAR, LAST_TRAINING_YEAR).cast("array<double>").alias("values"),
        yearly(LAST_TRAINING_YEAR + 1, LAST_DATA_YEAR).alias("later")).checkpoint()
    model = pooled_forest.fit(series, LAGS)
    predicted = pooled_forest.forecast(model, series.filter("serving"), LAGS, LAST_DATA_YEAR - LAST_TRAINING_YEAR)
    found = series.select("series_id", "later").join(predicted, "series_id").select(
        F.col("series_id").alias("officer_id"), (F.col("step") + LAST_TRAINING_YEAR).alias("year"),
        F.element_at("later", F.col("step")).cast("long").alias("actual"), "prediction").checkpoint()
    replace_table(found.groupBy("year").agg(F.count("*").alias("n"), F.avg(F.pow(F.col("actual") - F.col("prediction"), 2)).alias("mse")),
                  table_path(spark, "officer_complaint_forecast_error"))
    return found


def officer_year_units(t: Tables, first: int, last: int) -> DataFrame:
    """``officer_id, year, unit_id``: the unit where an officer served on July 1; of several, the
    one with the latest start."""
    def years_from(day: str, after: str):
        """The year of a date, or the next one if July 1 has passed by then."""
        return F.year(day) + F.when(F.expr(f"date_format({day}, 'MMdd') {after} '0701'"), 1).otherwise(0)

    since = F.greatest(years_from("effective_date", ">"), F.lit(first))
    until = F.least(F.coalesce(years_from("end_date", ">=") - 1, F.lit(last)), F.lit(last))
    spells = t.officer_history.withColumns({"_since": since, "_until": until}).filter("_since <= _until")
    return (spells.select("officer_id", "unit_id", "id", "effective_date", F.explode(F.sequence("_since", "_until")).alias("year"))
            .groupBy("officer_id", "year").agg(F.max(F.struct("effective_date", "id", "unit_id"))["unit_id"].alias("unit_id")))


def unit_complaint_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints a year that an officer draws in each unit beyond what the officer and the year
    explain.

    Columns: unit_id, officer_years, complaints, unit_effect.  Officer and unit effects are
    drawn towards zero, so units with few officers show little.
    """
    t = Tables(spark, base_dir)
    rows = (officer_year_units(t, FIRST_REPORT_YEAR, LAST_DATA_YEAR)
            .join(officer_year_complaints(t), ["officer_id", "year"], "left").na.fill(0, ["complaints"]).checkpoint())
    found = effects.fit_effects(rows, "complaints", {"year": 0.0, "unit_id": 1.0}, "officer_id", 1.0)
    units = found.filter("factor = 'unit_id'").select(F.col("level").cast("long").alias("unit_id"), F.col("effect").alias("unit_effect"))
    return (rows.groupBy("unit_id").agg(F.count("*").alias("officer_years"), F.sum("complaints").alias("complaints"))
            .join(F.broadcast(units), "unit_id").select("unit_id", "officer_years", "complaints", "unit_effect"))
