"""Loading raw extracts into typed tables, with rejected rows kept aside.

Rows that fail validation are never dropped silently: they go to a quarantine
table with the reason, and the kept rows go to the clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order_col`` (ties: the greatest
    whole row, so reruns pick the same one).  Spark drops rows that cannot come first
    before it shuffles, so a key with very many versions does not fill one task."""
    others = [c for c in df.columns if c not in (key, order_col)]
    newest_first = Window.partitionBy(key).orderBy(F.desc(order_col), *map(F.desc, others))
    return df.withColumn("_rank", F.row_number().over(newest_first)).filter("_rank = 1").drop("_rank")


def complaint_rejections(df: DataFrame, first_day: str, last_day: str) -> F.Column:
    """Reason a raw complaint row is rejected, NULL when valid."""
    day = F.to_date("incident_date")
    return (F.when(F.col("crid").isNull() | (F.trim(F.col("crid")) == F.lit("")),
                   F.lit("missing crid"))
            .when(F.col("incident_date").isNotNull()
                  & ((day < F.lit(first_day).cast("date")) | (day > F.lit(last_day).cast("date"))),
                  F.lit("incident_date out of range")))


def ingest_complaints(raw: DataFrame, first_day: str = "1988-01-01",
                      last_day: str = "2018-12-31") -> tuple[DataFrame, DataFrame]:
    """``(kept, quarantine)``: valid rows reduced to the latest version per crid, and the
    rejected rows with a ``reason`` column."""
    reason = complaint_rejections(raw, first_day, last_day)
    flagged = raw.withColumn("reason", reason)
    quarantine = flagged.filter(F.col("reason").isNotNull())
    kept = latest_per_key(flagged.filter(F.col("reason").isNull()).drop("reason"),
                          "crid", "updated_at")
    return kept, quarantine


def check_links(bridge: DataFrame, areas: DataFrame, incidents: DataFrame,
                link_id: str = "allegation_id", id_col: str = "crid") -> DataFrame:
    """Distinct bridge pairs with the ``reason`` why one is rejected (unknown area or
    incident), NULL for good ones.

    Pairs are deduplicated first (map-side), the area check is a join with few areas, and
    the incident check one shuffle join on the incident key.
    """
    pairs = bridge.select(link_id, "area_id").distinct()
    area_ids = areas.select(F.col("id").alias("area_id"), F.lit(True).alias("_area_ok")).distinct()
    known = incidents.select(F.col(id_col).alias(link_id), F.lit(True).alias("_inc_ok")).distinct()
    checked = pairs.join(area_ids, "area_id", "left").join(known, link_id, "left")
    reason = (F.when(F.col("_area_ok").isNull() & F.col("_inc_ok").isNull(),
                     F.lit("unknown area and complaint"))
              .when(F.col("_area_ok").isNull(), F.lit("unknown area"))
              .when(F.col("_inc_ok").isNull(), F.lit("unknown complaint")))
    return checked.select(link_id, "area_id", reason.alias("reason"))
