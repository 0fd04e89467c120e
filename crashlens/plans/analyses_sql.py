"""The ten analyses and their companion lists stated as plain SQL over the raw tables.

Views ``units``, ``primary_person``, ``charges`` and ``damages`` name the raw extracts. The text
is written for DuckDB and serves as an independent statement of what each analysis returns; the
tests run it next to the Spark plans and compare. Ties are broken by key, ascending, NULL last,
exactly as the Spark plans do.
"""

from __future__ import annotations

from crashlens.functions.predicates import numeric_code_sql

DISTINCT_UNITS = "(SELECT DISTINCT * FROM units)"
VALID_LICENCES = "('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')"
SEVERE_SCALES = "('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')"
IS_CAR = "(contains(VEH_BODY_STYL_ID, 'CAR') OR VEH_BODY_STYL_ID = 'SPORT UTILITY VEHICLE')"
NON_NUMERIC_STATE = f"NOT coalesce({numeric_code_sql('VEH_LIC_STATE_ID')}, false)"

MALE_FATALITY_CRASHES_SQL = """
SELECT CRASH_ID, count(*) AS Number_of_Males_Killed
FROM primary_person
WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY CRASH_ID
HAVING count(*) > 2
"""

TWO_WHEELER_COUNT_SQL = f"""
SELECT count(*) AS Number_of_Crashed_TwoWheelers
FROM {DISTINCT_UNITS}
WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
"""

AIRBAG_FATALITY_MAKES_SQL = f"""
SELECT VEH_MAKE_ID, count(*) AS Number_of_Undeployed_Airbag
FROM {DISTINCT_UNITS} u JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED'
  AND PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND VEH_MAKE_ID <> 'NA'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""

LICENSED_HIT_AND_RUN_SQL = f"""
SELECT count(*) AS Number_of_ValidLicense_HitAndRun
FROM {DISTINCT_UNITS} u JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
WHERE VEH_HNR_FL = 'Y' AND DRVR_LIC_TYPE_ID IN {VALID_LICENCES}
"""

NON_FEMALE_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS Number_of_Accidents_No_Females
FROM primary_person
WHERE PRSN_GNDR_ID <> 'FEMALE' AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other')
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST
"""

CASUALTY_RANK_BAND_SQL = f"""
SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS Number_of_Injuries_Deaths
FROM {DISTINCT_UNITS}
WHERE VEH_MAKE_ID <> 'NA'
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST LIMIT 3 OFFSET 2
"""

TOP_ETHNICITY_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID,
         rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC) AS r
  FROM {DISTINCT_UNITS} u JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
  WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID) t
WHERE r = 1
"""

ALCOHOL_ZIP_CODES_SQL = f"""
SELECT DRVR_ZIP, count(*) AS Number_of_Alcohol_Crashes
FROM {DISTINCT_UNITS} u JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
WHERE DRVR_ZIP IS NOT NULL
  AND (contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'))
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""

INSURED_SEVERE_DAMAGE_SQL = f"""
SELECT count(DISTINCT CRASH_ID) AS Count_HighDamage_NoPropDamage_Insured FROM units
WHERE CRASH_ID IN (SELECT CRASH_ID FROM damages WHERE DAMAGED_PROPERTY = 'NONE')
  AND (VEH_DMAG_SCL_1_ID IN {SEVERE_SCALES} OR VEH_DMAG_SCL_2_ID IN {SEVERE_SCALES})
  AND {IS_CAR}
  AND FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
"""

TOP_PLATE_STATES_SQL = f"""
SELECT VEH_LIC_STATE_ID, count(*) AS unit_count
FROM {DISTINCT_UNITS}
WHERE {NON_NUMERIC_STATE}
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 25
"""

TOP_VEHICLE_COLORS_SQL = f"""
SELECT VEH_COLOR_ID, count(*) AS unit_count
FROM {DISTINCT_UNITS}
WHERE VEH_COLOR_ID <> 'NA'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
"""

_TOP_COLOURS = f"""
    SELECT VEH_COLOR_ID FROM {DISTINCT_UNITS} WHERE VEH_COLOR_ID <> 'NA'
    GROUP BY 1 ORDER BY count(*) DESC, 1 ASC NULLS LAST LIMIT 10"""

_SPEEDING_TAIL = f"""
WHERE contains(CHARGE, 'SPEED') AND DRVR_LIC_TYPE_ID IN {VALID_LICENCES}
  AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM top_states)
  AND VEH_COLOR_ID IN ({_TOP_COLOURS})
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""

SPEEDING_MAKES_SQL = f"""
WITH top_states AS (
  SELECT VEH_LIC_STATE_ID FROM {DISTINCT_UNITS} WHERE {NON_NUMERIC_STATE}
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC NULLS LAST LIMIT 25)
SELECT VEH_MAKE_ID, count(VEH_MAKE_ID) AS Number_of_Speeding_Offences
FROM charges c JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
  JOIN {DISTINCT_UNITS} u USING (CRASH_ID, UNIT_NBR)
{_SPEEDING_TAIL}"""

SPEEDING_MAKES_OFFENCE_STATES_SQL = f"""
WITH top_states AS (
  SELECT VEH_LIC_STATE_ID
  FROM charges c JOIN {DISTINCT_UNITS} u USING (CRASH_ID, UNIT_NBR)
  WHERE {NON_NUMERIC_STATE}
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC NULLS LAST LIMIT 25)
SELECT VEH_MAKE_ID, count(VEH_MAKE_ID) AS Number_of_Speeding_Offences
FROM charges c JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
  JOIN {DISTINCT_UNITS} u USING (CRASH_ID, UNIT_NBR)
{_SPEEDING_TAIL}"""
