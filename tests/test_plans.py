"""Plans of jobs whose large tables must stay where they are."""

import re

import pytest

from areastats.operators import tagging
from areastats.plans import side_reports
from areastats.plans.city import SIDES
from areastats.sources.tables import Tables


@pytest.fixture
def small_broadcasts(spark):
    """A broadcast limit below the size of the bridge and above that of the areas."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "300kb")
    yield
    spark.conf.set(name, before)


def test_tagging_does_not_shuffle_the_bridge_by_area(spark, data_root, small_broadcasts):
    t = Tables(spark, f"{data_root}/sf0.1")
    tagged = tagging.tag_by_area(t.allegation, t.allegation_area, t.area, SIDES)
    for job in (tagged, side_reports.side_rate_report(spark, t.base_dir)):
        job.collect()
        plan = job._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(area_id", plan)
        assert "BroadcastHashJoin [area_id" in plan
