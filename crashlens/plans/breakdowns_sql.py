"""The full breakdowns as plain SQL over the raw tables (DuckDB dialect)."""

from __future__ import annotations

from crashlens.plans.analyses_sql import DISTINCT_UNITS

CASUALTIES_BY_MAKE_SQL = f"""
SELECT VEH_MAKE_ID, Number_of_Injuries_Deaths,
       CAST(rank() OVER (ORDER BY Number_of_Injuries_Deaths DESC NULLS LAST) AS INTEGER) AS position
FROM (SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS Number_of_Injuries_Deaths
      FROM {DISTINCT_UNITS} WHERE VEH_MAKE_ID <> 'NA' GROUP BY 1) t
"""

ETHNICITY_COUNTS_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, person_count,
       CAST(rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY person_count DESC) AS INTEGER) AS style_rank
FROM (SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS person_count
      FROM {DISTINCT_UNITS} u JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
      WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
        AND PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
      GROUP BY 1, 2) t
"""

ALCOHOL_ZIP_COUNTS_SQL = f"""
SELECT DRVR_ZIP, count(*) AS Number_of_Alcohol_Crashes, count(DISTINCT CRASH_ID) AS alcohol_crashes
FROM {DISTINCT_UNITS} u JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
WHERE DRVR_ZIP IS NOT NULL
  AND (contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'))
GROUP BY 1
"""

CRASH_UNIT_SUMMARY_SQL = f"""
WITH u AS (
  SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS units,
         sum(DEATH_CNT) AS deaths, sum(TOT_INJRY_CNT) AS injuries
  FROM {DISTINCT_UNITS} GROUP BY 1),
k AS (
  SELECT CRASH_ID, count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS persons_killed
  FROM primary_person GROUP BY 1)
SELECT coalesce(u.CRASH_ID, k.CRASH_ID) AS CRASH_ID,
       CAST(coalesce(units, 0) AS BIGINT) AS units,
       CAST(coalesce(deaths, 0) AS BIGINT) AS deaths,
       CAST(coalesce(injuries, 0) AS BIGINT) AS injuries,
       CAST(coalesce(persons_killed, 0) AS BIGINT) AS persons_killed
FROM u FULL OUTER JOIN k ON u.CRASH_ID = k.CRASH_ID
"""

HIT_AND_RUN_BY_LICENCE_TYPE_SQL = f"""
SELECT DRVR_LIC_TYPE_ID, count(*) AS hit_and_run_rows
FROM {DISTINCT_UNITS} u JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
WHERE VEH_HNR_FL = 'Y'
GROUP BY 1
"""

KILLED_DRIVERS_BY_AIRBAG_STATUS_SQL = f"""
SELECT VEH_MAKE_ID, PRSN_AIRBAG_ID, count(*) AS killed_drivers
FROM {DISTINCT_UNITS} u JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY 1, 2
"""

INJURY_TOTALS_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, count(*) AS unit_rows,
       CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS injuries, CAST(sum(DEATH_CNT) AS BIGINT) AS deaths
FROM {DISTINCT_UNITS}
GROUP BY 1
"""

CHARGE_LABEL_COUNTS_SQL = """
SELECT CHARGE, count(*) AS charge_rows, contains(CHARGE, 'SPEED') AS is_speeding
FROM charges GROUP BY 1
"""

DAMAGED_PROPERTY_CRASHES_SQL = """
SELECT DAMAGED_PROPERTY, count(DISTINCT CRASH_ID) AS crashes, count(*) AS entry_rows
FROM damages GROUP BY 1
"""


def _drivers_per_label_sql(table: str, label: str) -> str:
    return f"""
SELECT {label}, count(*) AS drivers, CAST(sum(n) AS BIGINT) AS entry_rows
FROM (SELECT {label}, CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS n FROM {table} GROUP BY ALL) t
GROUP BY 1
"""


LICENCE_ENDORSEMENT_COUNTS_SQL = _drivers_per_label_sql("endorsements", "DRVR_LIC_ENDORS_ID")
LICENCE_RESTRICTION_COUNTS_SQL = _drivers_per_label_sql("restrictions", "DRVR_LIC_RESTRIC_ID")
