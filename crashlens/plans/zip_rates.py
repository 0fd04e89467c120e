"""Death rates per driver ZIP code that can be compared, however few persons a ZIP code has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema


def steady_zip_rates(person: DataFrame) -> DataFrame:
    """Persons, killed persons and a smoothed share of killed ones for each driver ZIP code, as written.

    The raw share of a ZIP code with few persons says little, so it is drawn towards the overall share: the more, the
    fewer persons there are, and the less ZIP codes differ beyond chance. When they don't, all get the overall share.
    """
    killed = F.count_if(F.col("PRSN_INJRY_SEV_ID") == schema.KILLED)
    zips = person.where("DRVR_ZIP is not null").groupBy("DRVR_ZIP").agg(
        F.count("*").alias("person_rows"), killed.alias("killed_rows")
    )
    n, share = F.col("person_rows"), F.col("killed_rows") / F.col("person_rows")
    overall = zips.agg(F.sum("killed_rows") / F.sum("person_rows")).scalar()
    by_chance = overall * F.count("*") / F.sum("person_rows")
    spread = zips.agg(F.sum(n * (share - overall) ** 2) / F.sum(n) - by_chance).scalar()
    steady = overall + (share - overall) * spread / (spread + overall / n)
    return zips.select(
        "DRVR_ZIP", "person_rows", "killed_rows", F.when(spread > 0, steady).otherwise(overall).alias("steady_rate")
    )
