"""Casualty tables, factor pairs and unit records as SQL over the raw tables (DuckDB dialect)."""

from __future__ import annotations

CASUALTY_TABLES_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_TYPE_ID, PRSN_GNDR_ID,
  grouping(VEH_BODY_STYL_ID) = 1 AS all_body_styles, grouping(PRSN_TYPE_ID) = 1 AS all_person_types,
  grouping(PRSN_GNDR_ID) = 1 AS all_genders, count(*) AS person_rows,
  count(*) FILTER (PRSN_INJRY_SEV_ID = 'KILLED') AS killed_rows, count(DISTINCT CRASH_ID) AS crashes
FROM (SELECT DISTINCT * FROM units) u JOIN primary_person p USING (CRASH_ID, UNIT_NBR)
GROUP BY CUBE (VEH_BODY_STYL_ID, PRSN_TYPE_ID, PRSN_GNDR_ID)
HAVING count(*) > 0
"""

CONTRIBUTING_FACTOR_PAIRS_SQL = """
WITH named AS (
  SELECT DISTINCT CRASH_ID, factor
  FROM (SELECT CRASH_ID, unnest([CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID]) AS factor FROM units)
  WHERE factor <> 'NA'),
single AS (SELECT factor, count(*) AS n FROM named GROUP BY factor),
pairs AS (
  SELECT x.factor AS factor_a, y.factor AS factor_b, count(*) AS crashes
  FROM named x JOIN named y ON x.CRASH_ID = y.CRASH_ID AND x.factor < y.factor
  GROUP BY ALL)
SELECT factor_a, factor_b, crashes,
  crashes::DOUBLE * (SELECT count(DISTINCT CRASH_ID) FROM units) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.factor = factor_a JOIN single b ON b.factor = factor_b
"""
