"""One nested record per crash unit, so that later work needs no joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema

# The lists of a record and the fields of their entries.
RECORD_FIELDS = {
    "vehicles": ("VIN", "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_MOD_YEAR", "VEH_BODY_STYL_ID", "VEH_COLOR_ID"),
    "persons": ("PRSN_NBR", "PRSN_TYPE_ID", "PRSN_AGE", "PRSN_GNDR_ID", "PRSN_INJRY_SEV_ID", "DRVR_LIC_TYPE_ID"),
    "charges": ("PRSN_NBR", "CHARGE", "CITATION_NBR"),
    "endorsements": ("PRSN_NBR", "DRVR_LIC_ENDORS_ID"),
    "restrictions": ("PRSN_NBR", "DRVR_LIC_RESTRIC_ID"),
}


def unit_case_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per unit key found in any table: its different vehicle, person, charge, endorsement and restriction entries.

    ``tables`` maps each list of :data:`RECORD_FIELDS` to its table. Copies vanish before a key's entries are
    brought together, so a row sent a million times weighs no more than one. Entries are sorted by their fields,
    NULL first; a list without entries is empty.
    """
    entries = None
    for name, fields in RECORD_FIELDS.items():
        distinct = tables[name].select(*schema.UNIT_KEY, F.struct(*fields).alias(name)).distinct()
        entries = distinct if entries is None else entries.unionByName(distinct, allowMissingColumns=True)
    return entries.groupBy(*schema.UNIT_KEY).agg(*[F.sort_array(F.collect_list(n)).alias(n) for n in RECORD_FIELDS])
