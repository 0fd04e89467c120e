"""The quality checks and plain table views as SQL over the raw tables (DuckDB dialect)."""

from __future__ import annotations

from crashlens.functions.predicates import numeric_code_sql
from crashlens.plans.analyses_sql import DISTINCT_UNITS

DISTINCT_UNITS_SQL = "SELECT DISTINCT * FROM units"

DISTINCT_DAMAGES_SQL = "SELECT DISTINCT CRASH_ID, DAMAGED_PROPERTY FROM damages"

ORPHAN_UNIT_KEYS_SQL = """
WITH src AS (
  SELECT 'primary_person' AS source_table, CRASH_ID, UNIT_NBR FROM primary_person
  UNION ALL SELECT 'charges', CRASH_ID, UNIT_NBR FROM charges
  UNION ALL SELECT 'endorsements', CRASH_ID, UNIT_NBR FROM endorsements
  UNION ALL SELECT 'restrictions', CRASH_ID, UNIT_NBR FROM restrictions)
SELECT source_table, CRASH_ID, UNIT_NBR, count(*) AS row_count
FROM src s
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = s.CRASH_ID AND u.UNIT_NBR = s.UNIT_NBR)
GROUP BY 1, 2, 3
"""

CONFLICTING_UNIT_COPIES_SQL = """
SELECT CRASH_ID, UNIT_NBR, count(*) AS versions, CAST(sum(n) AS BIGINT) AS total_rows
FROM (SELECT *, count(*) AS n FROM units GROUP BY ALL) v
GROUP BY 1, 2
HAVING count(*) >= 2
"""

UNITS_COLUMN_PROFILE_SQL = """
WITH texts AS (SELECT COLUMNS(*)::VARCHAR FROM units),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE value = 'NA') AS na_count,
       count(DISTINCT value) AS distinct_values
FROM cells GROUP BY 1
"""

PLATE_STATE_CODES_SQL = f"""
SELECT VEH_LIC_STATE_ID, {numeric_code_sql('VEH_LIC_STATE_ID')} AS is_numeric, count(*) AS unit_count
FROM {DISTINCT_UNITS}
GROUP BY 1
"""
