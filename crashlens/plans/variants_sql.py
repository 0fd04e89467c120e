"""The stated-question analyses as plain SQL over the raw tables (DuckDB dialect)."""

from __future__ import annotations

from crashlens.plans.analyses_sql import (
    AIRBAG_FATALITY_MAKES_SQL,
    DISTINCT_UNITS,
    IS_CAR,
    MALE_FATALITY_CRASHES_SQL,
    NON_NUMERIC_STATE,
    SEVERE_SCALES,
)

MALE_FATALITY_CRASH_COUNT_SQL = f"SELECT count(*) AS Number_of_Crashes FROM ({MALE_FATALITY_CRASHES_SQL}) q"

AIRBAG_FATALITY_CAR_MAKES_SQL = AIRBAG_FATALITY_MAKES_SQL.replace(
    "AND VEH_MAKE_ID <> 'NA'", f"AND VEH_MAKE_ID <> 'NA' AND {IS_CAR}"
)

TOP_STATE_WITHOUT_FEMALES_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS Number_of_Crashes
FROM primary_person p
WHERE NOT EXISTS (SELECT 1 FROM primary_person f
                  WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
  AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other')
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1
"""

ALCOHOL_ZIP_CAR_CRASHES_SQL = f"""
SELECT DRVR_ZIP, count(DISTINCT CRASH_ID) AS Number_of_Crashes
FROM units u JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
WHERE DRVR_ZIP IS NOT NULL AND {IS_CAR}
  AND (contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'))
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""

SEVERE_DAMAGE_NO_PROPERTY_SQL = f"""
SELECT count(DISTINCT CRASH_ID) AS Count_HighDamage_NoPropDamage_Insured FROM units u
WHERE NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID
                  AND d.DAMAGED_PROPERTY IS NOT NULL AND d.DAMAGED_PROPERTY <> 'NONE')
  AND (VEH_DMAG_SCL_1_ID IN {SEVERE_SCALES} OR VEH_DMAG_SCL_2_ID IN {SEVERE_SCALES})
  AND {IS_CAR}
  AND FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
"""

OFFENCE_STATE_RANKING_SQL = f"""
SELECT VEH_LIC_STATE_ID, charge_rows,
       CAST(rank() OVER (ORDER BY charge_rows DESC) AS INTEGER) AS position
FROM (SELECT VEH_LIC_STATE_ID, count(*) AS charge_rows
      FROM charges c JOIN {DISTINCT_UNITS} u USING (CRASH_ID, UNIT_NBR)
      WHERE {NON_NUMERIC_STATE}
      GROUP BY 1) t
"""
