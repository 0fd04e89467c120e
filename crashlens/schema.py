"""Column definitions and label sets of the crash extracts.

Labels are plain text in the extracts and every test on them is exact: case and white space
matter, and sentinels such as ``NA`` or ``Unknown`` are ordinary strings, never NULL.
"""

from __future__ import annotations

# Logical table names and the file stem each one has in a folder of extracts.
TABLE_FILES = {
    "Charges": "charges",
    "Damages": "damages",
    "Endorse": "endorsements",
    "Primary_Person": "primary_person",
    "Units": "units",
    "Restrict": "restrictions",
}

# A unit is named by its crash and its number within the crash.
UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
# A person is named by the unit key and its person number.
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")

# Person labels.
MALE = "MALE"
FEMALE = "FEMALE"
KILLED = "KILLED"
DRIVER = "DRIVER"
AIRBAG_NOT_DEPLOYED = "NOT DEPLOYED"

# Unit labels.
NOT_AVAILABLE = "NA"
HIT_AND_RUN = "Y"
TWO_WHEELER_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")
LIABILITY_INSURANCE = "PROOF OF LIABILITY INSURANCE"
# Damage scale labels counted as severe damage.
SEVERE_DAMAGE_SCALES = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")
# A body style counts as a car when it contains CAR_TEXT or equals SUV_STYLE.
CAR_TEXT = "CAR"
SUV_STYLE = "SPORT UTILITY VEHICLE"
ALCOHOL_TEXT = "ALCOHOL"

# Licence types that count as a valid driver licence.
VALID_LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
# Licence-state sentinels that name no state.
STATE_SENTINELS = ("NA", "Unknown", "Other")
# Body-style sentinels; the last one has two spaces before the bracket.
BODY_STYLE_SENTINELS = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")
# Ethnicity sentinels.
ETHNICITY_SENTINELS = ("NA", "UNKNOWN")

# Charge text that marks a speeding charge.
SPEED_TEXT = "SPEED"
# The damaged-property entry that reports no damaged property.
NO_PROPERTY = "NONE"

# Columns each analysis of the report reads, per table.
REQUIRED_COLUMNS = {
    "units": (
        "CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID",
        "VEH_LIC_STATE_ID", "VEH_HNR_FL", "TOT_INJRY_CNT", "DEATH_CNT", "CONTRIB_FACTR_1_ID",
        "CONTRIB_FACTR_2_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID",
    ),
    "primary_person": (
        "CRASH_ID", "UNIT_NBR", "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_INJRY_SEV_ID",
        "PRSN_AIRBAG_ID", "PRSN_ETHNICITY_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP",
    ),
    "charges": ("CRASH_ID", "UNIT_NBR", "CHARGE"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
}

# Types given to known columns when raw text extracts are converted; all others stay text.
TYPED_COLUMNS = {
    "CRASH_ID": "bigint",
    "UNIT_NBR": "int",
    "PRSN_NBR": "int",
    "VEH_MOD_YEAR": "int",
    "PRSN_AGE": "int",
    "PRSN_BAC_TEST_RSLT": "double",
    "PRSN_DEATH_TIME": "timestamp",
}
# Every count column (suffix _CNT) is an int.
COUNT_SUFFIX = "_CNT"


def column_type(name: str) -> str:
    """The type a raw text column of this name is converted to."""
    if name in TYPED_COLUMNS:
        return TYPED_COLUMNS[name]
    if name.endswith(COUNT_SUFFIX):
        return "int"
    return "string"
