"""Each job against its SQL statement, run by DuckDB over the same raw tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from roadtally.operators import cleaning
from roadtally.plans import audits, breakdowns, jobs, joined, layers, patterns, profiles, reports, risks, summary
from roadtally.sources import delimited

CASES = {
    "clean_accidents": (jobs.clean_accidents, cleaning.CLEAN_ACCIDENTS_SQL),
    "clean_places": (jobs.clean_places, cleaning.CLEAN_PLACES_SQL),
    "clean_vehicles": (jobs.clean_vehicles, cleaning.CLEAN_VEHICLES_SQL),
    "clean_persons": (jobs.clean_persons, cleaning.CLEAN_PERSONS_SQL),
    "places_one_per_accident_id": (jobs.places_one_per_accident_id, profiles.PLACES_ONE_PER_ACCIDENT_ID_SQL),
    "vehicles_one_per_key": (jobs.vehicles_one_per_key, profiles.VEHICLES_ONE_PER_KEY_SQL),
    "casualties_by_trip_purpose": (jobs.casualties_by_trip_purpose, breakdowns.CASUALTIES_BY_TRIP_PURPOSE_SQL),
    "obstacle_profile": (jobs.obstacle_profile, breakdowns.OBSTACLE_PROFILE_SQL),
    "severity_by_weather": (jobs.severity_by_weather, reports.SEVERITY_BY_WEATHER_SQL),
    "mean_severity_by_weather": (jobs.mean_severity_by_weather, reports.MEAN_SEVERITY_BY_WEATHER_SQL),
    "mean_severity_by_lighting": (jobs.mean_severity_by_lighting, reports.MEAN_SEVERITY_BY_LIGHTING_SQL),
    "fatalities_by_road_light": (jobs.fatalities_by_road_light, reports.FATALITIES_BY_ROAD_LIGHT_SQL),
    "fatalities_per_person": (jobs.fatalities_by_road_light_per_person, reports.FATALITIES_BY_ROAD_LIGHT_PER_PERSON_SQL),
    "department_ranking": (jobs.department_ranking, reports.DEPARTMENT_RANKING_SQL),
    "department_ranking_top": (jobs.department_ranking_top, reports.DEPARTMENT_RANKING_TOP_SQL),
    "deaths_by_department": (jobs.deaths_by_department, reports.DEATHS_BY_DEPARTMENT_SQL),
    "accidents_with_persons": (jobs.accidents_with_persons_by_department, reports.ACCIDENTS_WITH_PERSONS_BY_DEPARTMENT_SQL),
    "department_profile": (jobs.department_profile, reports.DEPARTMENT_PROFILE_SQL),
    "department_accident_rank": (jobs.department_accident_rank, reports.DEPARTMENT_ACCIDENT_RANK_SQL),
    "accidents_by_department_road": (jobs.accidents_by_department_road, reports.ACCIDENTS_BY_DEPARTMENT_ROAD_SQL),
    "segment_counts": (jobs.segment_counts, reports.SEGMENT_COUNTS_SQL),
    "casualties_by_department_month": (jobs.casualties_by_department_month, reports.CASUALTIES_BY_DEPARTMENT_MONTH_SQL),
    "death_rate": (jobs.death_rate_by_department_month, reports.DEATH_RATE_BY_DEPARTMENT_MONTH_SQL),
    "casualties_by_hour": (jobs.casualties_by_hour, reports.CASUALTIES_BY_HOUR_SQL),
    "vehicle_categories": (jobs.vehicle_categories, reports.VEHICLE_CATEGORIES_SQL),
    "accidents_by_id": (jobs.accidents_by_id, cleaning.CLEAN_ACCIDENTS_SQL + ' ORDER BY "Num_Acc"'),
    "busiest_accidents": (jobs.busiest_accidents, reports.BUSIEST_ACCIDENTS_SQL),
    "death_totals": (jobs.death_totals_reconciliation, reports.DEATH_TOTALS_RECONCILIATION_SQL),
    "time_text_pieces": (jobs.time_text_pieces, profiles.TIME_TEXT_PIECES_SQL),
    "hour_texts": (jobs.hour_texts, profiles.HOUR_TEXTS_SQL),
    "hours": (jobs.hours, profiles.HOURS_SQL),
    "milestone_numbers": (jobs.milestone_numbers, profiles.MILESTONE_NUMBERS_SQL),
    "accidents_with_hour": (jobs.accidents_with_hour, profiles.ACCIDENTS_WITH_HOUR_SQL),
    "vehicles_with_accident": (jobs.vehicles_with_accident, profiles.VEHICLES_WITH_ACCIDENT_SQL),
    "accidents_in_calendar_range": (jobs.accidents_in_calendar_range, profiles.ACCIDENTS_IN_CALENDAR_RANGE_SQL),
    "persons_killed": (jobs.persons_killed, profiles.PERSONS_KILLED_SQL),
    "killed_flags": (jobs.killed_flags, profiles.KILLED_FLAGS_SQL),
    "injury_code_counts": (jobs.injury_code_counts, profiles.INJURY_CODE_COUNTS_SQL),
    "table_row_counts": (jobs.table_row_counts, profiles.TABLE_ROW_COUNTS_SQL),
    "row_count_audit": (jobs.row_count_audit, audits.ROW_COUNT_AUDIT_SQL),
    "cleaning_rejects": (jobs.cleaning_rejects, audits.CLEANING_REJECTS_SQL),
    "duplicate_conflicts": (jobs.duplicate_conflicts, audits.DUPLICATE_CONFLICTS_SQL),
    "orphan_rows": (jobs.orphan_rows, audits.ORPHAN_ROWS_SQL),
    "silver_partition_profile": (jobs.silver_partition_profile, audits.SILVER_PARTITION_PROFILE_SQL),
    "accidents_persons": (jobs.accidents_persons, joined.ACCIDENTS_PERSONS_SQL),
    "accidents_places_broadcast": (jobs.accidents_places_broadcast, joined.ACCIDENTS_PLACES_SQL),
    "accidents_places_merge": (jobs.accidents_places_merge, joined.ACCIDENTS_PLACES_SQL),
    "vehicle_person_combinations": (jobs.vehicle_person_combinations, joined.VEHICLE_PERSON_COMBINATIONS_SQL),
    "reused_join_counts": (jobs.reused_join_counts, reports.SEGMENT_COUNTS_SQL),
    "places_written_twice": (jobs.places_written_twice, cleaning.CLEAN_PLACES_SQL),
    "persons_by_injury_folder": (jobs.persons_by_injury_folder, cleaning.CLEAN_PERSONS_SQL),
    "accidents_by_month_folder": (jobs.accidents_by_month_folder, cleaning.CLEAN_ACCIDENTS_SQL),
    "build_silver": (jobs.build_silver, audits.ROW_COUNT_AUDIT_SQL),
    "build_gold": (jobs.build_gold, layers.GOLD_ROW_COUNTS_SQL),
    "run_all_layers": (jobs.run_all_layers, layers.LAYER_ROW_COUNTS_SQL),
    "typed_ingest": (jobs.typed_ingest, delimited.TYPED_ROW_COUNTS_SQL),
    "accident_summary": (jobs.accident_summary, summary.ACCIDENT_SUMMARY_SQL),
    "accident_hotspots": (jobs.accident_hotspots, patterns.ACCIDENT_HOTSPOTS_SQL),
    "unusual_department_months": (jobs.unusual_department_months, patterns.UNUSUAL_DEPARTMENT_MONTHS_SQL),
    "collision_matrix": (jobs.collision_matrix, risks.COLLISION_MATRIX_SQL),
    "severity_by_road_user": (jobs.severity_by_road_user, breakdowns.SEVERITY_BY_ROAD_USER_SQL),
    "late_records": (jobs.late_records, audits.LATE_RECORDS_SQL),
    "speed_limit_profile": (jobs.speed_limit_profile, profiles.SPEED_LIMIT_PROFILE_SQL),
    "casualties_by_age_band": (jobs.casualties_by_age_band, breakdowns.CASUALTIES_BY_AGE_BAND_SQL),
    "pedestrian_profile": (jobs.pedestrian_profile, breakdowns.PEDESTRIAN_PROFILE_SQL),
    "casualties_by_safety_equipment": (jobs.casualties_by_safety_equipment, breakdowns.CASUALTIES_BY_SAFETY_EQUIPMENT_SQL),
    "casualties_by_vehicle_category": (jobs.casualties_by_vehicle_category, breakdowns.CASUALTIES_BY_VEHICLE_CATEGORY_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(data_dir):
    con = duckdb.connect()
    for t in ("accidents", "places", "vehicles", "persons", "csv_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _folders(data_root):
    folders = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    job, sql = CASES[name]
    for folder in _folders(data_root):
        got_rows = [tuple(r) for r in job(spark, folder).collect()]
        want_rows = _duck(folder).execute(sql).fetchall()
        got = [_norm(r) for r in got_rows]
        want = [_norm(r) for r in want_rows]
        assert Counter(got) == Counter(want), f"{name} differs on {folder}"
        if "ORDER BY" in sql.rsplit(")", 1)[-1]:
            assert got == want, f"{name} is out of order on {folder}"
