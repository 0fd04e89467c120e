"""A small decision tree that tells killed persons from survivors, grown from counts.

Persons are counted once per combination of labels and age. Each level of the tree then takes one pass over these
counts: it adds up the persons that pass each possible test in each open node, and only the best tests of the level
reach the driver.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.plans.risk import UNKNOWN_SEVERITIES

AGE = "PRSN_AGE"
LABELS = (
    "PRSN_TYPE_ID", "PRSN_REST_ID", "PRSN_EJCT_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "PRSN_GNDR_ID",
)


def _impurity(rows: Column, killed: Column) -> Column:
    return killed * (1 - killed / rows)


def _exact_impurity(rows: int, killed: int) -> Fraction:
    return Fraction(killed * (rows - killed), rows)


def _tests(cells: DataFrame, node: Column) -> DataFrame:
    """Per open node and possible test: the persons that pass it, and the killed among them."""
    placed = cells.withColumn("node", node).where("node is not null")
    sums = [F.sum("rows").alias("rows"), F.sum("killed").alias("killed")]
    ages = placed.where(F.col(AGE).isNotNull()).groupBy("node", AGE).agg(*sums)
    up_to = Window.partitionBy("node").orderBy(AGE)
    ages = ages.select(
        "node", F.lit(0).alias("place"), F.col(AGE).alias("age"), F.lit(None).cast("string").alias("label"),
        F.sum("rows").over(up_to).alias("rows"), F.sum("killed").over(up_to).alias("killed"),
    )
    label = F.inline(F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).alias("label")) for i, c in enumerate(LABELS, 1)]))
    labels = placed.select("node", "rows", "killed", label).where("label is not null").groupBy("node", "place", "label").agg(*sums)
    return ages.unionByName(labels.withColumn("age", F.lit(None).cast("int")))


def fatality_risk_tree(person: DataFrame, fewest: int = 100, levels: int = 4) -> DataFrame:
    """One row per node: its test (NULL in leaves), its persons and the killed among them.

    Node 1 holds all persons of known injury, repeats included. Persons of node n that pass its test are in node 2n, all
    others in 2n + 1. A test asks for an age of at most a value, or for one label. Each node of the first ``levels``
    levels takes the test that leaves both children the least impure together, among those that give each at least
    ``fewest`` persons; ties go to the age, then to the first column, then to the smaller value.
    """
    severity = F.col("PRSN_INJRY_SEV_ID")
    known = person.where(severity.isNotNull() & ~severity.isin(*UNKNOWN_SEVERITIES))
    cells = known.groupBy(AGE, *LABELS).agg(F.count("*").alias("rows"), F.count_if(severity == schema.KILLED).alias("killed"))
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = cells.agg(F.sum("rows").alias("rows"), F.sum("killed").alias("killed")).first()
        sizes = {1: (total.rows, total.killed)} if total.rows else {}
        members = {1: F.lit(True)}
        splits: dict[int, tuple[str, object]] = {}
        for level in range(levels):
            open_nodes = [n for n in sizes if n >> level]
            if not open_nodes:
                break
            for n, best in _best_tests(cells, {n: (members[n], *sizes[n]) for n in open_nodes}, fewest).items():
                column = (AGE, *LABELS)[best.place]
                value = best.age if best.place == 0 else best.label
                splits[n] = column, value
                passed = F.coalesce(F.col(column) <= value if best.place == 0 else F.col(column) == value, F.lit(False))
                members[2 * n], members[2 * n + 1] = members[n] & passed, members[n] & ~passed
                sizes[2 * n] = best.rows, best.killed
                sizes[2 * n + 1] = sizes[n][0] - best.rows, sizes[n][1] - best.killed
    finally:
        cells.unpersist()
    rows = [(n, column, None if value is None else str(value), *sizes[n])
            for n in sorted(sizes) for column, value in [splits.get(n, (None, None))]]
    return person.sparkSession.createDataFrame(
        rows, "node int, split_column string, split_value string, person_rows bigint, killed_rows bigint"
    )


def _best_tests(cells: DataFrame, nodes: dict[int, tuple[Column, int, int]], fewest: int) -> dict:
    """The best test of each node that has one. ``nodes`` gives each node's condition, persons and killed."""

    def of_node(values: dict[int, object]) -> Column:
        return F.coalesce(*[F.when(F.col("node") == n, F.lit(v)) for n, v in values.items()])

    tests = _tests(cells, F.coalesce(*[F.when(inside, n) for n, (inside, _, _) in nodes.items()]))
    other_rows = of_node({n: rows for n, (_, rows, _) in nodes.items()}) - F.col("rows")
    other_killed = of_node({n: killed for n, (_, _, killed) in nodes.items()}) - F.col("killed")
    score = _impurity(F.col("rows"), F.col("killed")) + _impurity(other_rows, other_killed)
    tests = tests.where((F.col("rows") >= fewest) & (other_rows >= fewest)).withColumn("score", score).persist()
    try:
        least = {r.node: r.score for r in tests.groupBy("node").agg(F.min("score").alias("score")).collect()}
        if not least:
            return {}
        # Scores that differ by rounding only are compared exactly.
        near = of_node({n: s * (1 + 1e-9) + 1e-9 for n, s in least.items()})
        closest = tests.where(F.col("score") <= near).collect()
    finally:
        tests.unpersist()

    best: dict = {}
    for test in closest:
        _, rows, killed = nodes[test.node]
        exact = _exact_impurity(test.rows, test.killed) + _exact_impurity(rows - test.rows, killed - test.killed)
        rank = exact, test.place, test.age if test.place == 0 else test.label
        if exact < _exact_impurity(rows, killed) and (test.node not in best or rank < best[test.node][0]):
            best[test.node] = rank, test
    return {n: test for n, (_, test) in best.items()}
