"""A small hand-built set of crash tables whose answers are worked out by hand.

All values are made up for the tests. The rows cover exact copies, rows differing only in a
column no analysis reads, NULL labels and counts, sentinel labels, odd case, leading zeros and
a unit without a person.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

UNITS_SCHEMA = (
    "CRASH_ID bigint, UNIT_NBR int, VEH_BODY_STYL_ID string, VEH_MAKE_ID string, VEH_COLOR_ID string, "
    "VEH_LIC_STATE_ID string, VEH_HNR_FL string, TOT_INJRY_CNT int, DEATH_CNT int, CONTRIB_FACTR_1_ID string, "
    "CONTRIB_FACTR_2_ID string, VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string, FIN_RESP_TYPE_ID string, "
    "EXTRA string"
)
PLI = "PROOF OF LIABILITY INSURANCE"
UNITS = [
    (1, 1, "PASSENGER CAR, 4-DOOR", "FORD", "RED", "TX", "Y", 4, 1, "ALCOHOL", "NA", "DAMAGED 5", "NA", PLI, "a"),
    (1, 1, "PASSENGER CAR, 4-DOOR", "FORD", "RED", "TX", "Y", 4, 1, "ALCOHOL", "NA", "DAMAGED 5", "NA", PLI, "a"),
    (1, 2, "SPORT UTILITY VEHICLE", "FORD", "RED", "NA", "N", 3, 1, "NA", "IMPAIRED - ALCOHOL", "NA",
     "DAMAGED 7 HIGHEST", PLI, "a"),
    (1, 3, "MOTORCYCLE", "HONDA", "BLK", "98", "Y", 2, 1, "NA", "NA", "DAMAGED 6", "NA", PLI, "a"),
    (1, 3, "MOTORCYCLE", "HONDA", "BLK", "98", "Y", 2, 1, "NA", "NA", "DAMAGED 6", "NA", PLI, "a"),
    (2, 1, "POLICE MOTORCYCLE", "NA", "BLK", "TX", "Y", 9, 1, None, "ALCOHOL", "NA", "NA", "NA", "a"),
    (2, 2, "PICKUP", "DODGE", "NA", "TX", "N", 5, 1, "alcohol", "NA", "DAMAGED 6", "NA", PLI, "a"),
    (2, 3, "PICKUP", "KIA", "RED", None, "Y", 3, 0, "ALCOHOL", "NA", "NA", "NA", "NA", "a"),
    (3, 1, "OTHER  (EXPLAIN IN NARRATIVE)", "AUDI", "RED", "TX", "N", None, 7, "NA", "NA", "NA", "NA", "NA", "a"),
    (4, 1, "POLICE CAR/TRUCK", "JEEP", "RED", "TX", "Y", 1, 0, "NA", "NA", "DAMAGED 5", "NA", PLI, "a"),
    (5, 1, "PASSENGER CAR, 2-DOOR", None, "RED", "TX", "N", 0, 0, "NA", "NA", "DAMAGED 6", "NA", PLI, "a"),
    (6, 1, "MOTORCYCLE", "NA", "NA", "TX", "N", 0, 0, "NA", "NA", "NA", "NA", "NA", "a"),
    (6, 1, "MOTORCYCLE", "NA", "NA", "TX", "N", 0, 0, "NA", "NA", "NA", "NA", "NA", "b"),
]

PERSON_SCHEMA = (
    "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string, PRSN_GNDR_ID string, "
    "PRSN_INJRY_SEV_ID string, PRSN_AIRBAG_ID string, PRSN_ETHNICITY_ID string, DRVR_LIC_TYPE_ID string, "
    "DRVR_LIC_STATE_ID string, DRVR_ZIP string"
)
PERSON = [
    (1, 1, 1, "DRIVER", "MALE", "KILLED", "NOT DEPLOYED", "WHITE", "DRIVER LICENSE", "Texas", "07030"),
    (1, 2, 1, "DRIVER", "MALE", "KILLED", "NOT DEPLOYED", "BLACK", "COMMERCIAL DRIVER LIC.", "Texas", "07030"),
    (1, 3, 1, "MOTORCYCLE DRIVER", "MALE", "KILLED", "NOT DEPLOYED", "UNKNOWN", "DRIVER LICENSE", "Unknown", "76010"),
    (2, 1, 1, "DRIVER", "MALE", "KILLED", "NOT DEPLOYED", "WHITE", "DRIVER LICENSE", "Ohio", "76010"),
    (2, 2, 1, "DRIVER", "MALE", "KILLED", "NOT DEPLOYED", "WHITE", "DRIVER LICENSE", "Texas", "78521"),
    (2, 3, 1, "DRIVER", "FEMALE", "NOT INJURED", "DEPLOYED", "BLACK", "UNLICENSED", "Texas", None),
    (3, 1, 1, "DRIVER", None, "KILLED", "DEPLOYED", "WHITE", "DRIVER LICENSE", "Texas", "75067"),
    (5, 1, 1, "DRIVER", "UNKNOWN", "NOT INJURED", "NOT DEPLOYED", "NA", "DRIVER LICENSE", "Ohio", "75067"),
]

CHARGES_SCHEMA = "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, CHARGE string"
CHARGES = [
    (1, 1, 1, "SPEEDING"),
    (1, 1, 1, "SPEEDING"),
    (1, 1, 1, "NO INSURANCE"),
    (1, 2, 1, "UNSAFE SPEED"),
    (1, 3, 1, "SPEEDING"),
    (2, 1, 1, "SPEEDING"),
    (2, 2, 1, "SPEEDING"),
    (2, 3, 1, "SPEEDING"),
    (5, 1, 1, "SPEEDING"),
]

DAMAGES_SCHEMA = "CRASH_ID bigint, DAMAGED_PROPERTY string"
DAMAGES = [(1, "NONE"), (1, "NONE"), (2, "NONE"), (3, "FENCE"), (4, "NONE")]


def fixture_tables(spark: SparkSession):
    """(units, person, charges, damages) as DataFrames."""
    return (
        spark.createDataFrame(UNITS, UNITS_SCHEMA),
        spark.createDataFrame(PERSON, PERSON_SCHEMA),
        spark.createDataFrame(CHARGES, CHARGES_SCHEMA),
        spark.createDataFrame(DAMAGES, DAMAGES_SCHEMA),
    )
