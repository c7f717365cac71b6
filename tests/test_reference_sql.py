"""Each job against the SQL that states what it returns, on the sf0.01 tables and on
the small copy with NULLs, repeated rows and repeated keys."""

import pytest

from areastats.plans import complaint_reports as c
from areastats.plans import district_reports as d
from areastats.plans import loading, panel
from areastats.plans import side_reports as s
from tests.frames import assert_same, duck

CASES = [
    (s.tag_side, s.TAG_SIDE_SQL),
    (s.side_rate_report, s.SIDE_RATE_REPORT_SQL),
    (s.annual_rate_by_side, s.ANNUAL_RATE_BY_SIDE_SQL),
    (s.side_area_codes, s.SIDE_AREA_CODES_SQL),
    (s.area_members, s.AREA_MEMBERS_SQL),
    (s.unmatched_names, s.UNMATCHED_NAMES_SQL),
    (s.side_race_mix_report, s.SIDE_RACE_MIX_REPORT_SQL),
    (s.side_category_report, s.SIDE_CATEGORY_REPORT_SQL),
    (s.side_subcategory_report, s.SIDE_SUBCATEGORY_REPORT_SQL),
    (s.side_median_income, s.SIDE_MEDIAN_INCOME_SQL),
    (s.computed_denominator_rate, s.COMPUTED_DENOMINATOR_RATE_SQL),
    (s.race_share_rounded, s.RACE_SHARE_ROUNDED_SQL),
    (s.rounded_share_check, s.ROUNDED_SHARE_CHECK_SQL),
    (s.incident_years, s.INCIDENT_YEARS_SQL),
    (d.district_allegation_counts, d.DISTRICT_ALLEGATION_COUNTS_SQL),
    (d.district_per_capita, d.DISTRICT_PER_CAPITA_SQL),
    (d.district_year_rates, d.DISTRICT_YEAR_RATES_SQL),
    (d.recode_units, d.RECODE_UNITS_SQL),
    (d.officer_share_by_unit, d.OFFICER_SHARE_BY_UNIT_SQL),
    (d.district_composition_export, d.DISTRICT_COMPOSITION_EXPORT_SQL),
    (d.serving_by_district, d.SERVING_BY_DISTRICT_SQL),
    (d.civilian_mix_by_district, d.CIVILIAN_MIX_BY_DISTRICT_SQL),
    (d.complainant_distribution, d.COMPLAINANT_DISTRIBUTION_SQL),
    (d.category_distribution, d.CATEGORY_DISTRIBUTION_SQL),
    (d.subcategory_distribution, d.SUBCATEGORY_DISTRIBUTION_SQL),
    (d.history_active_2017, d.HISTORY_ACTIVE_2017_SQL),
    (d.active_open_ended, d.ACTIVE_OPEN_ENDED_SQL),
    (d.headcount_north_south, d.HEADCOUNT_NORTH_SOUTH_SQL),
    (d.rate_headcount_series, d.RATE_HEADCOUNT_SERIES_SQL),
    (c.officer_complaint_rate, c.OFFICER_COMPLAINT_RATE_SQL),
    (c.side_outcome_report, c.SIDE_OUTCOME_REPORT_SQL),
    (c.side_weapon_report, c.SIDE_WEAPON_REPORT_SQL),
    (c.unit_complaint_load, c.UNIT_COMPLAINT_LOAD_SQL),
    (c.complaint_update_delays, c.COMPLAINT_UPDATE_DELAYS_SQL),
    (c.investigation_duration_curve, c.INVESTIGATION_DURATION_CURVE_SQL),
    (c.officer_peer_exposure, c.OFFICER_PEER_EXPOSURE_SQL),
    (s.side_tables_rebuild, s.SIDE_TABLES_REBUILD_SQL),
    (panel.modelling_panel, panel.MODELLING_PANEL_SQL),
    (panel.panel_csv_roundtrip, panel.MODELLING_PANEL_SQL),
    (loading.allegation_ingest, loading.ALLEGATION_INGEST_SQL),
    (loading.bridge_ingest, loading.BRIDGE_INGEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    got = job(spark, base).toPandas()
    want = duck(base, sql)
    assert_same(got, want[list(got.columns)])
    assert list(want.columns) == list(got.columns)
