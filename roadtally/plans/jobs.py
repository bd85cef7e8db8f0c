"""Job entry points: each takes a session and a data folder and returns a DataFrame.

A data folder holds the raw register tables as ``<dir>/<table>.parquet``
(accidents, places, vehicles, persons, and csv_lines, the delivered text
lines).  Each job reads what it needs, cleans it with the Silver rules, and
returns its result lazily; jobs that write tables do so under a new folder of
the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators import cleaning
from roadtally.plans import audits, breakdowns, deliveries, joined, layers, patterns, profiles, reports, risks, summary
from roadtally.session import new_work_dir, read_lines, read_raw, read_raw_tables
from roadtally.sources import delimited
from roadtally.sources.parquet import balanced, read_table, write_table
from roadtally.tables import ACCIDENTS, PERSONS, PLACES, SPECS, TABLE_ORDER


def _clean(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """A cleaned table; with ``columns``, only its key and these."""
    return cleaning.clean(read_raw(spark, data_dir, name), SPECS[name], columns or None)


def _clean_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _clean(spark, data_dir, name) for name in TABLE_ORDER}


def _ap(spark: SparkSession, data_dir: str, accident: str, *person: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned accidents with the columns named in ``accident``, and persons with ``grav`` and ``person``."""
    return _clean(spark, data_dir, "accidents", *accident.split()), _clean(spark, data_dir, "persons", "grav", *person)


def _road_light_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four cleaned tables with the columns that tell where, in what light and how badly people were hurt."""
    columns = {"accidents": ["mois", "lum", "dep", "atm"], "places": ["catr"], "vehicles": ["id_vehicule"], "persons": ["grav"]}
    return {name: _clean(spark, data_dir, name, *columns[name]) for name in TABLE_ORDER}


# ---- cleaning ------------------------------------------------------------


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accidents: valid month and day, one row per accident id, with the derived hour."""
    return _clean(spark, data_dir, "accidents")


def clean_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned places: one road segment per accident id (the first in column order)."""
    return _clean(spark, data_dir, "places")


def clean_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned vehicles: one row per (accident id, vehicle id), missing vehicle ids as one value."""
    return _clean(spark, data_dir, "vehicles")


def clean_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned persons: injury code 1-4, one row per (accident id, person id)."""
    return _clean(spark, data_dir, "persons")


def places_one_per_accident_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw places deduplicated on the accident id alone, no validation (NULL id is one value)."""
    return profiles.places_one_per_accident_id(read_raw(spark, data_dir, "places"))


def vehicles_one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw vehicles deduplicated on (accident id, vehicle id), no validation."""
    return profiles.vehicles_one_per_key(read_raw(spark, data_dir, "vehicles"))


# ---- reports -------------------------------------------------------------


def severity_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons involved, mean injury code and deaths per weather code."""
    return reports.severity_by_weather(*_ap(spark, data_dir, "atm"))


def mean_severity_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean injury code per weather code."""
    return reports.mean_severity_by_weather(*_ap(spark, data_dir, "atm"))


def mean_severity_by_lighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean injury code per lighting code, rounded half up."""
    return reports.mean_severity_by_lighting(*_ap(spark, data_dir, "lum"))


def fatalities_by_road_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per road category and lighting, counted once per vehicle of the accident."""
    c = _road_light_tables(spark, data_dir)
    return reports.fatalities_by_road_light(c["accidents"], c["places"], c["vehicles"], c["persons"])


def fatalities_by_road_light_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per road category and lighting, each death counted once."""
    c = _road_light_tables(spark, data_dir)
    return reports.fatalities_by_road_light(c["accidents"], c["places"], c["vehicles"], c["persons"], per_person=True)


def department_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments ranked by accidents with persons, with deaths and deaths per 100 accidents."""
    return reports.department_ranking(*_ap(spark, data_dir, "dep"))


def department_ranking_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 15 rows of the department ranking."""
    return reports.department_ranking_top(*_ap(spark, data_dir, "dep"), k=15)


def department_ranking_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department ranking on an approximate distinct accident count, for very large inputs."""
    return reports.department_ranking_approx(*_ap(spark, data_dir, "dep"))


def deaths_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per department (0 where a department has persons but no death)."""
    return reports.deaths_by_department(*_ap(spark, data_dir, "dep"))


def accidents_with_persons_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accidents with at least one person, per department."""
    return reports.accidents_with_persons_by_department(*_ap(spark, data_dir, "dep"))


def department_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons, distinct accidents, deaths and mean injury code per department, in one aggregation."""
    return reports.department_profile(*_ap(spark, data_dir, "dep"))


def department_accident_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accidents per department, ranked over all departments."""
    return reports.department_accident_rank(_clean(spark, data_dir, "accidents", "dep"))


def accidents_by_department_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per department and road category (accidents joined to their place)."""
    return reports.accidents_by_department_road(
        _clean(spark, data_dir, "accidents", "dep"), _clean(spark, data_dir, "places", "catr")
    )


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: accident-person pairs, deaths, and persons in normal weather."""
    return reports.segment_counts(*_ap(spark, data_dir, "atm"))


def casualties_by_department_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons involved and deaths per department and month."""
    return reports.casualties_by_department_month(*_ap(spark, data_dir, "dep mois"))


def death_rate_by_department_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per 100 persons involved per department and month."""
    return reports.death_rate_by_department_month(*_ap(spark, data_dir, "dep mois"))


def casualties_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons involved and deaths per derived hour of the accident."""
    return reports.casualties_by_hour(*_ap(spark, data_dir, "heure"))


def vehicle_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned vehicles per vehicle category, most frequent first."""
    return reports.vehicle_categories(_clean(spark, data_dir, "vehicles", "catv"))


def accidents_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaned accidents table in ascending accident id order (a range-partitioned sort)."""
    return _clean(spark, data_dir, "accidents").orderBy(F.asc("Num_Acc"))


def busiest_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten accidents with most cleaned persons, with their vehicle counts (a skew check)."""
    return reports.busiest_accidents(_clean(spark, data_dir, "vehicles"), _clean(spark, data_dir, "persons"))


def death_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row comparing total deaths as each report counts them."""
    c = _road_light_tables(spark, data_dir)
    return reports.death_totals_reconciliation(c["accidents"], c["places"], c["vehicles"], c["persons"])


def accident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored row per accident: its circumstances, vehicles, and persons by injury."""
    columns = {"accidents": [*summary.CIRCUMSTANCES], "places": ["catr"], "vehicles": ["id_vehicule"], "persons": ["grav"]}
    silver = {name: _clean(spark, data_dir, name, *columns[name]) for name in TABLE_ORDER}
    return layers.write_summary(silver, new_work_dir(spark, "summary")).drop("lieu")


def severity_by_road_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons involved, mean injury code and deaths per road-user category."""
    return breakdowns.severity_by_road_user(*_ap(spark, data_dir, "mois", "catu"))


def casualties_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons involved and deaths per ten-year band of age at the accident."""
    return breakdowns.casualties_by_age_band(*_ap(spark, data_dir, "an", "an_nais"))


def pedestrian_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pedestrians involved and killed per pedestrian location and action."""
    return breakdowns.pedestrian_profile(*_ap(spark, data_dir, "mois", "catu", "locp", "actp"))


def casualties_by_safety_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons involved and killed per safety-equipment code and road-user category."""
    return breakdowns.casualties_by_safety_equipment(*_ap(spark, data_dir, "mois", "catu", "secu1", "secu2", "secu3"))


def casualties_by_vehicle_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons involved and deaths per category of the person's own vehicle."""
    accidents, persons = _ap(spark, data_dir, "mois", "id_vehicule", "catu")
    return breakdowns.casualties_by_vehicle_category(accidents, _clean(spark, data_dir, "vehicles", "catv"), persons)


def casualties_by_trip_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons involved and killed per trip purpose and road-user category."""
    return breakdowns.casualties_by_trip_purpose(*_ap(spark, data_dir, "mois", "trajet", "catu"))


def obstacle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per fixed and moving obstacle hit, with the deaths in their accidents."""
    accidents, persons = _ap(spark, data_dir, "mois")
    return breakdowns.obstacle_profile(accidents, _clean(spark, data_dir, "vehicles", "obs", "obsm"), persons)


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per square of 0.1 degree, and how far they cluster beyond chance."""
    return patterns.accident_hotspots(_clean(spark, data_dir, "accidents", "lat", "long"))


def unusual_department_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per department and month against those expected, unusual months marked."""
    return patterns.unusual_department_months(_clean(spark, data_dir, "accidents", "dep", "mois"))


def deadly_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of circumstances common among deadly accidents, and how much deadlier than average each is."""
    accidents = _clean(spark, data_dir, "accidents", *patterns.ACCIDENT_CONDITIONS)
    return patterns.deadly_combinations(accidents, _clean(spark, data_dir, "places", *patterns.PLACE_CONDITIONS), _clean(spark, data_dir, "persons", "grav"))


def collision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons and deaths by the category of their own vehicle and of the other one."""
    accidents, persons = _ap(spark, data_dir, "mois", "id_vehicule", "catu")
    return risks.collision_matrix(accidents, _clean(spark, data_dir, "vehicles", "catv"), persons)


def death_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds of death per level of weather, lighting, road and road-user category, the others held equal."""
    accidents, persons = _ap(spark, data_dir, "atm lum", "catu")
    return risks.death_risk_factors(accidents, _clean(spark, data_dir, "places", "catr"), persons)


def serious_injury_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a serious injury for everyone involved from October on, learned from the months before."""
    accidents, persons = _ap(spark, data_dir, "mois agg lum col", "catu")
    cases = risks.injury_cases(accidents, _clean(spark, data_dir, "places", "catr"), persons)
    return risks.serious_injury_prediction(cases, F.col("mois") <= 9).select("Num_Acc", "id_usager", "serious", "probability")


# ---- raw-table views and profiles ----------------------------------------


def time_text_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw time text split at ':'."""
    return profiles.time_text_pieces(read_raw(spark, data_dir, "accidents"))


def hour_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw time text with the text before its first ':'."""
    return profiles.hour_texts(read_raw(spark, data_dir, "accidents"))


def hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw time text with the hour it gives."""
    return profiles.hours(read_raw(spark, data_dir, "accidents"))


def milestone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw milestone text with the whole number it denotes, else NULL."""
    return profiles.milestone_numbers(read_raw(spark, data_dir, "places"))


def accidents_with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw accident row with the derived hour appended."""
    return profiles.accidents_with_hour(read_raw(spark, data_dir, "accidents"))


def vehicles_with_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw vehicle rows whose accident id is present."""
    return profiles.vehicles_with_accident(read_raw(spark, data_dir, "vehicles"))


def accidents_in_calendar_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw accident rows with month 1-12 and day 1-31."""
    return profiles.accidents_in_calendar_range(read_raw(spark, data_dir, "accidents"))


def persons_killed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned persons who were killed (injury code 2)."""
    return profiles.persons_killed(_clean(spark, data_dir, "persons"))


def speed_limit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned places per speed-limit value, classed as ok, not stated, implausible or missing."""
    return profiles.speed_limit_profile(_clean(spark, data_dir, "places", "vma"))


def killed_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw person row flagged 1 if killed, else 0."""
    return profiles.killed_flags(read_raw(spark, data_dir, "persons"))


def injury_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw person rows per injury code, invalid and missing codes included."""
    return profiles.injury_code_counts(read_raw(spark, data_dir, "persons"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each delivered table, as given."""
    tables = dict(read_raw_tables(spark, data_dir))
    tables["csv_lines"] = read_lines(spark, data_dir)
    return profiles.table_row_counts(tables)


# ---- audits --------------------------------------------------------------


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table before and after cleaning."""
    raw = read_raw_tables(spark, data_dir)
    return audits.row_count_audit(raw, {n: cleaning.CLEANERS[n](raw[n]) for n in TABLE_ORDER})


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows removed by cleaning, per table and reason."""
    raw = read_raw_tables(spark, data_dir)
    return audits.cleaning_rejects(raw, {n: cleaning.CLEANERS[n](raw[n]) for n in TABLE_ORDER})


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose valid raw rows disagree, where the survivor choice matters."""
    return audits.duplicate_conflicts(read_raw_tables(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned places, vehicles and persons whose accident is not a cleaned accident."""
    return audits.orphan_rows(_clean_all(spark, data_dir))


def silver_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month of cleaned accidents and per injury code of cleaned persons."""
    return audits.silver_partition_profile({"accidents": _clean(spark, data_dir, "accidents", "mois"), "persons": _clean(spark, data_dir, "persons", "grav")})


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accidents whose recorded year differs from the year of their id, per department."""
    return audits.late_records({"accidents": _clean(spark, data_dir, "accidents", "an", "dep")})


def raw_key_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accident ids per raw table."""
    return audits.raw_key_cardinality_approx(read_raw_tables(spark, data_dir))


# ---- joins ---------------------------------------------------------------


def accidents_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accidents joined to their cleaned persons, heavy accident ids salted."""
    return joined.accidents_persons(_clean(spark, data_dir, "accidents"), _clean(spark, data_dir, "persons"))


def accidents_places_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents enriched with their place, the place side broadcast after a size check."""
    return joined.accidents_places(_clean(spark, data_dir, "accidents"), _clean(spark, data_dir, "places"), "broadcast")


def accidents_places_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents enriched with their place by a sort-merge join (no side broadcast)."""
    return joined.accidents_places(_clean(spark, data_dir, "accidents"), _clean(spark, data_dir, "places"), "merge")


def vehicle_person_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle-person combination of each accident that has a place."""
    c = _road_light_tables(spark, data_dir)
    return joined.vehicle_person_combinations(c["accidents"], c["places"], c["vehicles"], c["persons"])


def reused_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three counts from one materialised accidents-persons join, released afterwards."""
    return joined.reused_join_counts(*_ap(spark, data_dir, "atm"))


# ---- delivered text files -------------------------------------------------


def accident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident files (``caract-``) parsed under the declared schema."""
    return delimited.parse_delimited_lines(read_lines(spark, data_dir), ACCIDENTS)


def person_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person files (``usagers-``) parsed permissively: no line rejected."""
    return delimited.parse_delimited_lines(read_lines(spark, data_dir), PERSONS)


def typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each of the four typed tables parsed from the delivered lines."""
    return delimited.typed_row_counts(delimited.parse_all_kinds(read_lines(spark, data_dir)))


def field_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file kind and numeric column, non-empty fields and those the parse turned into NULL."""
    return delimited.field_loss_audit(read_lines(spark, data_dir))


# ---- Parquet layers --------------------------------------------------------


def places_written_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned places written twice to one folder; the folder holds one copy."""
    path = new_work_dir(spark, "places")
    places = _clean(spark, data_dir, "places")
    write_table(places, path)
    write_table(places, path)
    return read_table(spark, path, PLACES.clean_schema)


def persons_by_injury_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned persons written with one folder per injury code, then read back."""
    path = new_work_dir(spark, "persons")
    write_table(balanced(_clean(spark, data_dir, "persons"), PERSONS.partition_column), path, PERSONS.partition_column)
    return read_table(spark, path, PERSONS.clean_schema)


def accidents_by_month_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accidents written with one folder per month, then read back."""
    path = new_work_dir(spark, "accidents")
    write_table(balanced(_clean(spark, data_dir, "accidents"), ACCIDENTS.partition_column), path, ACCIDENTS.partition_column)
    return read_table(spark, path, ACCIDENTS.clean_schema)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw tables and write Silver; rows before and after cleaning."""
    return layers.build_silver(read_raw_tables(spark, data_dir), new_work_dir(spark, "silver"))


def build_silver_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered lines, clean them and write Silver; rows before and after cleaning."""
    return layers.build_silver_from_lines(read_lines(spark, data_dir), new_work_dir(spark, "silver"))


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, then the five Gold report tables from it; rows per Gold table."""
    silver_dir = new_work_dir(spark, "silver")
    layers.write_silver(read_raw_tables(spark, data_dir), silver_dir)
    return layers.build_gold(layers.read_silver(spark, silver_dir), new_work_dir(spark, "gold"), f"{silver_dir}/{layers.SUMMARY}")


def run_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables to Silver to Gold in one run; rows per written dataset."""
    root = new_work_dir(spark, "layers")
    return layers.run_all_layers(read_raw_tables(spark, data_dir), f"{root}/silver", f"{root}/gold")


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, then take the delivered lines into it twice; rows that each run replaces, per table."""
    root = new_work_dir(spark, "layers")
    layers.write_silver(read_raw_tables(spark, data_dir), f"{root}/silver")
    delivered = delimited.parse_all_kinds(read_lines(spark, data_dir))
    runs = [deliveries.apply_delivery(delivered, f"{root}/silver", f"{root}/gold", f"run {run}").select(F.lit(run).alias("run"), "*") for run in (1, 2)]
    return runs[0].unionByName(runs[1])


def lines_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines to Silver to Gold in one run; rows per written dataset."""
    root = new_work_dir(spark, "layers")
    return layers.lines_to_gold(read_lines(spark, data_dir), f"{root}/silver", f"{root}/gold")
