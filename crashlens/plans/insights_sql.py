"""The further questions as plain SQL over the raw tables (DuckDB dialect, UTC session)."""

from __future__ import annotations

from crashlens.plans.analyses_sql import DISTINCT_UNITS, NON_NUMERIC_STATE

FATALITIES_BY_DEATH_MONTH_SQL = """
SELECT CAST(date_trunc('month', PRSN_DEATH_TIME) AS DATE) AS death_month, count(*) AS killed_persons
FROM primary_person
WHERE PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY 1
"""

HELMET_USE_OF_KILLED_MOTORCYCLISTS_SQL = f"""
SELECT PRSN_HELMET_ID, count(*) AS killed_persons
FROM {DISTINCT_UNITS} u JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE') AND PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY 1
"""

UNLICENSED_DRIVER_CHARGES_SQL = """
SELECT CHARGE, count(*) AS charge_rows
FROM charges c JOIN primary_person p USING (CRASH_ID, UNIT_NBR, PRSN_NBR)
WHERE DRVR_LIC_TYPE_ID = 'UNLICENSED'
GROUP BY 1
"""

CONTRIBUTING_FACTOR_COUNTS_SQL = f"""
SELECT factor, count(*) AS unit_rows
FROM (SELECT DISTINCT u.rowid_all, f.factor
      FROM (SELECT row_number() OVER () AS rowid_all, * FROM {DISTINCT_UNITS}) u,
           (SELECT unnest([CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID]) AS factor) f) t
WHERE factor IS NOT NULL
GROUP BY 1
"""

ENDORSEMENT_SPEEDING_CHARGES_SQL = """
SELECT DRVR_LIC_ENDORS_ID, count(*) AS speeding_charge_rows
FROM endorsements e JOIN charges c USING (CRASH_ID, UNIT_NBR, PRSN_NBR)
WHERE contains(CHARGE, 'SPEED')
GROUP BY 1
"""

SPEEDING_REPEATERS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS speeding_charge_rows
FROM charges
WHERE contains(CHARGE, 'SPEED')
GROUP BY 1, 2, 3
HAVING count(*) > 1
"""

KILLED_PER_THOUSAND_UNITS_BY_PLATE_STATE_SQL = f"""
WITH u AS (SELECT * FROM {DISTINCT_UNITS} WHERE {NON_NUMERIC_STATE}),
k AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS killed FROM primary_person
      WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY 1, 2),
s AS (SELECT VEH_LIC_STATE_ID, count(*) AS unit_rows, CAST(coalesce(sum(killed), 0) AS BIGINT) AS killed_persons
      FROM u LEFT JOIN k USING (CRASH_ID, UNIT_NBR) GROUP BY 1)
SELECT VEH_LIC_STATE_ID, unit_rows, killed_persons,
       killed_persons * 1000.0 / unit_rows AS killed_per_thousand_units
FROM s
"""
