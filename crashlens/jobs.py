"""Every analysis as a job over a folder of extracts: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the six extracts as ``units.parquet``, ``primary_person.parquet``,
``charges.parquet``, ``damages.parquet``, ``endorsements.parquet`` and ``restrictions.parquet``
(any Spark file source works through :class:`~crashlens.sources.catalog.TableCatalog`). Each job
loads what it needs, runs the analysis lazily and returns the result DataFrame; nothing is
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import distinct_rows
from crashlens.plans import analyses, approximate, breakdowns, case_records, insights, quality, risk, variants
from crashlens.plans.charge_families import charge_text_families as _charge_text_families
from crashlens.plans.risk_tree import fatality_risk_tree as _fatality_risk_tree
from crashlens.plans.vehicle_links import crashes_linked_by_vehicle as _crashes_linked_by_vehicle
from crashlens.plans.zip_rates import steady_zip_rates as _steady_zip_rates
from crashlens.schema import UNIT_KEY
from crashlens.sources.catalog import TableCatalog, scan_named_tables
from crashlens.sources.validation import validate_input_columns as _validate


def _cat(spark: SparkSession, tables_dir: str) -> TableCatalog:
    return TableCatalog.from_folder(spark, tables_dir)


def _units(spark, d):
    return _cat(spark, d).load("Units")


def _person(spark, d):
    return _cat(spark, d).load("Primary_Person")


def _charges(spark, d):
    return _cat(spark, d).load("Charges")


def _damages(spark, d):
    return _cat(spark, d).load("Damages")


# The ten report analyses.


def male_fatality_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.male_fatality_crashes(_person(spark, tables_dir))


def two_wheeler_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.two_wheeler_count(_units(spark, tables_dir))


def airbag_fatality_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.airbag_fatality_makes(_units(spark, tables_dir), _person(spark, tables_dir))


def licensed_hit_and_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.licensed_hit_and_run(_units(spark, tables_dir), _person(spark, tables_dir))


def non_female_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.non_female_by_state(_person(spark, tables_dir))


def casualty_rank_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.casualty_rank_band(_units(spark, tables_dir))


def top_ethnicity_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.top_ethnicity_by_body_style(_units(spark, tables_dir), _person(spark, tables_dir))


def alcohol_zip_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.alcohol_zip_codes(_units(spark, tables_dir), _person(spark, tables_dir))


def insured_severe_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.insured_severe_damage(_units(spark, tables_dir), _damages(spark, tables_dir))


def speeding_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.speeding_makes(
        _units(spark, tables_dir), _person(spark, tables_dir), _charges(spark, tables_dir)
    )


# The top lists the speeding analysis filters by.


def top_plate_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.top_plate_states(_units(spark, tables_dir))


def top_vehicle_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.top_vehicle_colours(_units(spark, tables_dir))


# Questions as the analyses state them.


def male_fatality_crash_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.male_fatality_crash_count(_person(spark, tables_dir))


def airbag_fatality_car_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.airbag_fatality_car_makes(_units(spark, tables_dir), _person(spark, tables_dir))


def top_state_without_females(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.top_state_without_females(_person(spark, tables_dir))


def alcohol_zip_car_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.alcohol_zip_car_crashes(_units(spark, tables_dir), _person(spark, tables_dir))


def severe_damage_no_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.severe_damage_no_property(_units(spark, tables_dir), _damages(spark, tables_dir))


def speeding_makes_offence_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.speeding_makes_offence_states(
        _units(spark, tables_dir), _person(spark, tables_dir), _charges(spark, tables_dir)
    )


def offence_state_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.offence_state_ranking(_units(spark, tables_dir), _charges(spark, tables_dir))


# Full breakdowns.


def casualties_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.casualties_by_make(_units(spark, tables_dir))


def ethnicity_counts_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.ethnicity_counts_by_body_style(_units(spark, tables_dir), _person(spark, tables_dir))


def alcohol_zip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.alcohol_zip_counts(_units(spark, tables_dir), _person(spark, tables_dir))


def crash_unit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.crash_unit_summary(_units(spark, tables_dir), _person(spark, tables_dir))


def hit_and_run_by_licence_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.hit_and_run_by_licence_type(_units(spark, tables_dir), _person(spark, tables_dir))


def killed_drivers_by_airbag_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.killed_drivers_by_airbag_status(_units(spark, tables_dir), _person(spark, tables_dir))


def injury_totals_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.injury_totals_by_body_style(_units(spark, tables_dir))


def charge_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.charge_label_counts(_charges(spark, tables_dir))


def damaged_property_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.damaged_property_crashes(_damages(spark, tables_dir))


def licence_endorsement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.licence_endorsement_counts(_cat(spark, tables_dir).load("Endorse"))


def licence_restriction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.licence_restriction_counts(_cat(spark, tables_dir).load("Restrict"))


# Further questions.


def fatalities_by_death_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.fatalities_by_death_month(_person(spark, tables_dir))


def helmet_use_of_killed_motorcyclists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.helmet_use_of_killed_motorcyclists(_units(spark, tables_dir), _person(spark, tables_dir))


def unlicensed_driver_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.unlicensed_driver_charges(_person(spark, tables_dir), _charges(spark, tables_dir))


def contributing_factor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.contributing_factor_counts(_units(spark, tables_dir))


def endorsement_speeding_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.endorsement_speeding_charges(_cat(spark, tables_dir).load("Endorse"), _charges(spark, tables_dir))


def speeding_repeaters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.speeding_repeaters(_charges(spark, tables_dir))


def killed_per_thousand_units_by_plate_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.killed_per_thousand_units_by_plate_state(_units(spark, tables_dir), _person(spark, tables_dir))


# Data quality.


def distinct_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_rows(_units(spark, tables_dir), UNIT_KEY)


def distinct_damages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _damages(spark, tables_dir).select("CRASH_ID", "DAMAGED_PROPERTY").distinct()


def orphan_unit_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    others = {
        "primary_person": cat.load("Primary_Person"),
        "charges": cat.load("Charges"),
        "endorsements": cat.load("Endorse"),
        "restrictions": cat.load("Restrict"),
    }
    return quality.orphan_unit_keys(cat.load("Units"), others)


def conflicting_unit_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_unit_copies(_units(spark, tables_dir))


def units_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile(_units(spark, tables_dir))


def plate_state_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.plate_state_codes(_units(spark, tables_dir))


# Estimates.


def approx_distinct_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_crashes(_units(spark, tables_dir))


def approx_distinct_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_vins(_units(spark, tables_dir))


def approx_alcohol_zip_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_alcohol_zip_crashes(_units(spark, tables_dir), _person(spark, tables_dir))


def approx_top_plate_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_top_plate_states(_units(spark, tables_dir))


# Sources.


def scan_named_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_named_tables(_cat(spark, tables_dir))


def validate_input_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return _validate(
        spark,
        {
            "units": cat.load("Units"),
            "primary_person": cat.load("Primary_Person"),
            "charges": cat.load("Charges"),
            "damages": cat.load("Damages"),
        },
    )


def injury_severity_by_restraint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.injury_severity_by_restraint(_person(spark, tables_dir))


def ejection_deaths_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.ejection_deaths_by_body_style(_units(spark, tables_dir), _person(spark, tables_dir))


def casualty_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.casualty_tables(_units(spark, tables_dir), _person(spark, tables_dir))


def contributing_factor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.contributing_factor_pairs(_units(spark, tables_dir))


def fatality_odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.fatality_odds_ratios(_person(spark, tables_dir))


def unit_case_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return case_records.unit_case_records(
        {
            "vehicles": cat.load("Units"),
            "persons": cat.load("Primary_Person"),
            "charges": cat.load("Charges"),
            "endorsements": cat.load("Endorse"),
            "restrictions": cat.load("Restrict"),
        }
    )


def crashes_linked_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _crashes_linked_by_vehicle(_units(spark, tables_dir))


def charge_text_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _charge_text_families(_charges(spark, tables_dir))


def fatality_risk_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fatality_risk_tree(_person(spark, tables_dir))


def steady_zip_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _steady_zip_rates(_person(spark, tables_dir))
