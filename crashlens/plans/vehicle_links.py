"""Crashes that belong together because the same vehicles were in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_groups, join_per_key
from crashlens.operators.ranking import materialize

# Only complete vehicle identification numbers name a vehicle; shorter texts are sentinels.
VIN_LENGTH = 17


def crashes_linked_by_vehicle(units: DataFrame) -> DataFrame:
    """Clusters of crashes connected through vehicles that were in more than one of them.

    Every crash of a shared vehicle is linked to the vehicle's first crash, so a number that stands in very many
    crashes costs one link for each, not one for each pair. One row per crash of a cluster: ``cluster_id`` (its
    smallest crash), ``cluster_crashes`` and ``shared_vehicles``. Crashes without a shared vehicle are left out.
    """
    seen = units.where(F.length("VIN") == VIN_LENGTH).select("VIN", "CRASH_ID").distinct()
    crash = F.col("CRASH_ID")
    shared = seen.groupBy("VIN").agg(F.min(crash).alias("first"), F.max(crash).alias("last"), F.count("*").alias("n"))
    shared = materialize(shared.where("first < last").drop("last"))
    total = shared.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    links = join_per_key(seen, shared, "VIN", "n", total).select(F.col("first").alias("a"), crash.alias("b"))

    groups = materialize(connected_groups(links).toDF("CRASH_ID", "cluster_id"))
    vehicles = shared.groupBy(F.col("first").alias("CRASH_ID")).agg(F.count("*").alias("vehicles"))
    clusters = (
        groups.join(vehicles, "CRASH_ID", "left")
        .groupBy("cluster_id")
        .agg(F.count("*").alias("cluster_crashes"), F.sum("vehicles").alias("shared_vehicles"))
    )
    members = join_per_key(groups, clusters, "cluster_id", "cluster_crashes", groups.count())
    return members.select("CRASH_ID", "cluster_id", "cluster_crashes", "shared_vehicles")
