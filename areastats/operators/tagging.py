"""Area membership and priority tagging of incidents through an area bridge.

An incident (complaint) links to any number of areas through a many-to-many
bridge.  Groups of areas (for example the north and the south side of the city)
are given by name; an incident takes the tag of the *last* listed group it
touches, so a complaint linked to both a north and a south area ends as south.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TagGroups = Sequence[tuple[str, Sequence[str]]]


def area_members(areas: DataFrame, layer: str = "community",
                 names: Sequence[str] | None = None) -> DataFrame:
    """Areas of one layer (``area_type``), optionally only those with a listed name.

    Names match exactly (case, blanks and accents count); repeated list entries
    add nothing.  Returns ``id, name``.
    """
    out = areas.filter(F.col("area_type") == F.lit(layer))
    if names is not None:
        out = out.filter(F.col("name").isin(list(dict.fromkeys(names))))
    return out.select("id", "name")


def group_table(spark, groups: TagGroups) -> DataFrame:
    """The listed names as a small table ``tag, priority, name`` (priority = list position)."""
    rows = [(tag, i, name) for i, (tag, names) in enumerate(groups)
            for name in dict.fromkeys(names)]
    return spark.createDataFrame(rows, "tag string, priority int, name string")


def unmatched_names(areas: DataFrame, groups: TagGroups, layer: str = "community") -> DataFrame:
    """Distinct ``(side, name)`` list entries that name no area of ``layer``."""
    listed = group_table(areas.sparkSession, groups).select(F.col("tag").alias("side"), "name")
    layer_names = areas.filter(F.col("area_type") == F.lit(layer)).select("name")
    return listed.distinct().join(layer_names, "name", "left_anti").select("side", "name")


def tagged_areas(areas: DataFrame, groups: TagGroups, layer: str = "community") -> DataFrame:
    """``area_id, priority`` for every area of ``layer`` whose name is listed in a group; an
    area listed in several groups has the priority of the last one."""
    priority = F.coalesce(*[F.when(F.col("name").isin(list(names)), F.lit(i))
                            for i, (_, names) in reversed(list(enumerate(groups))) if names],
                          F.lit(None).cast("int"))
    return (areas.filter(F.col("area_type") == F.lit(layer))
            .select(F.col("id").alias("area_id"), priority.alias("priority")).filter("priority IS NOT NULL"))


def link_priority(bridge: DataFrame, areas: DataFrame, groups: TagGroups,
                  layer: str = "community", link_id: str = "allegation_id") -> DataFrame:
    """Highest group priority reached by each linked incident: ``link_id, priority``.

    The tagged areas come from the area table by an expression on its names, so Spark knows
    how small they are and sends them to the bridge, which stays where it is.  The maximum
    of each incident is taken before the one shuffle on the incident key, so repeated bridge
    rows cost nothing extra and a popular area does not concentrate work in one task.
    """
    marked = tagged_areas(areas, groups, layer)
    return (bridge.select(link_id, "area_id")
            .join(marked, "area_id")
            .groupBy(link_id)
            .agg(F.max("priority").alias("priority")))


def priority_to_tag(priority: F.Column, groups: TagGroups) -> F.Column:
    """Map a priority index back to its tag name (NULL stays NULL)."""
    tags = F.array(*[F.lit(tag) for tag, _ in groups])
    return F.when(priority.isNotNull(), F.element_at(tags, priority + F.lit(1)))


def tag_by_area(incidents: DataFrame, bridge: DataFrame, areas: DataFrame, groups: TagGroups,
                layer: str = "community", id_col: str = "crid",
                link_id: str = "allegation_id", out_col: str = "city_side") -> DataFrame:
    """Every incident row with ``out_col`` = tag of the last group it touches, else NULL."""
    best = link_priority(bridge, areas, groups, layer, link_id)
    joined = incidents.join(best, incidents[id_col] == best[link_id], "left")
    return joined.select(*[incidents[c] for c in incidents.columns],
                         priority_to_tag(best["priority"], groups).alias(out_col))


def incident_tags(incidents: DataFrame, bridge: DataFrame, areas: DataFrame, groups: TagGroups,
                  layer: str = "community", id_col: str = "crid",
                  link_id: str = "allegation_id", out_col: str = "side") -> DataFrame:
    """Only the tagged incidents as ``id_col, out_col`` (a semi join on the incident table
    keeps bridge rows of unknown incidents out)."""
    best = link_priority(bridge, areas, groups, layer, link_id)
    known = incidents.select(F.col(id_col).alias(link_id))
    return (best.join(known, link_id, "left_semi")
            .select(F.col(link_id).alias(id_col), priority_to_tag(F.col("priority"), groups)
                    .alias(out_col)))


def area_links(tags: DataFrame, bridge: DataFrame, areas: DataFrame, layer: str = "community",
               id_col: str = "crid", side_col: str = "side",
               link_id: str = "allegation_id") -> DataFrame:
    """One row per bridge row joining a tagged incident to an area of ``layer``:
    ``side, name, area_id, crid``.  Repeated bridge rows repeat (a multiset)."""
    layer_areas = (areas.filter(F.col("area_type") == F.lit(layer))
                   .select(F.col("id").alias("area_id"), "name"))
    links = bridge.select(F.col(link_id).alias(id_col), "area_id").join(layer_areas, "area_id")
    return links.join(tags, id_col).select(side_col, "name", "area_id", id_col)
