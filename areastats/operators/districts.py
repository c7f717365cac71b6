"""Police districts: area-to-unit mapping, unit code recoding and district counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.functions import drop_last_chars, polygon_geojson, text_to_int

DISTRICT_LAYER = "police-districts"

# Zero-padded district unit codes and the ordinal district names they stand for
# (22 pairs; codes 013, 021 and 023 have no name).
DISTRICT_LABELS: dict[str, str] = {
    "001": "1ST", "002": "2ND", "003": "3RD", "004": "4TH", "005": "5TH", "006": "6TH",
    "007": "7TH", "008": "8TH", "009": "9TH", "010": "10TH", "011": "11TH", "012": "12TH",
    "014": "14TH", "015": "15TH", "016": "16TH", "017": "17TH", "018": "18TH", "019": "19TH",
    "020": "20TH", "022": "22ND", "024": "24TH", "025": "25TH",
}


def recode(col: F.Column, mapping: Mapping[str, str]) -> F.Column:
    """Exact-text lookup of ``col`` in ``mapping``; NULL when absent."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return lookup[col]


def recode_units(units: DataFrame, mapping: Mapping[str, str] = DISTRICT_LABELS) -> DataFrame:
    """``id, unit_name, district_label`` for every unit with a unit name."""
    return (units.filter(F.col("unit_name").isNotNull())
            .select("id", "unit_name", recode(F.col("unit_name"), mapping)
                    .alias("district_label")))


def district_unit_map(areas: DataFrame, units: DataFrame, layer: str = DISTRICT_LAYER,
                      with_polygon: bool = True) -> DataFrame:
    """Pair district areas with police units by number.

    The area name without its ordinal suffix (last two characters, ``22nd`` ->
    ``22``) read as an integer must equal the unit name read as an integer.
    Unreadable values pair with nothing.  Returns ``area_id, unit_id,
    unit_name, district_name`` (+ ``polygon`` GeoJSON text).
    """
    districts = (areas.filter(F.col("area_type") == F.lit(layer))
                 .select(F.col("id").alias("area_id"),
                         F.upper("name").alias("district_name"),
                         text_to_int(drop_last_chars(F.col("name"), 2)).alias("_num"),
                         *(["polygon"] if with_polygon else [])))
    unit_nums = units.select(F.col("id").alias("unit_id"), "unit_name",
                             text_to_int(F.col("unit_name")).alias("_num"))
    paired = (districts.filter(F.col("_num").isNotNull())
              .join(unit_nums.filter(F.col("_num").isNotNull()), "_num"))
    cols = ["area_id", "unit_id", "unit_name", "district_name"]
    if with_polygon:
        cols.append(polygon_geojson(F.col("polygon")).alias("polygon"))
    return paired.select(*cols)


def district_links(bridge: DataFrame, areas: DataFrame, layer: str = DISTRICT_LAYER,
                   link_id: str = "allegation_id") -> DataFrame:
    """Bridge rows to district areas: ``link_id, area_id, name`` (repeats kept)."""
    districts = (areas.filter(F.col("area_type") == F.lit(layer))
                 .select(F.col("id").alias("area_id"), "name"))
    return bridge.select(link_id, "area_id").join(districts, "area_id")


def repeat_weighted_counts(incidents: DataFrame, bridge: DataFrame, areas: DataFrame,
                           layer: str = DISTRICT_LAYER, id_col: str = "crid",
                           link_id: str = "allegation_id") -> DataFrame:
    """Per district d: ``sum over incidents c of k(c, d) * k(c)``.

    k(c, d) counts c's bridge rows to d and k(c) its bridge rows to any district
    (repeats included): the weighting a complaint gets when its per-district
    rows are joined back to the bridge.  The semi join partitions the links by
    incident once; the per-(incident, district) count and the per-incident
    window reuse that partitioning, and only small per-incident rows reach the
    final shuffle by district.
    """
    links = district_links(bridge, areas, layer, link_id)
    known = incidents.select(F.col(id_col).alias(link_id))
    per_pair = (links.join(known, link_id, "left_semi")
                .groupBy(link_id, "area_id", "name")
                .agg(F.count(F.lit(1)).alias("k_cd")))
    per_incident = per_pair.withColumn(
        "k_c", F.sum("k_cd").over(Window.partitionBy(link_id)))
    return (per_incident.groupBy("name", "area_id")
            .agg(F.sum(F.col("k_cd") * F.col("k_c")).alias("cnt")))
