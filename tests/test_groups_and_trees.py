"""Linked crashes, charge families, the risk tree and steady ZIP rates against plain Python."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from crashlens import jobs
from crashlens.operators import components
from crashlens.plans.charge_families import charge_text_families
from crashlens.plans.risk_tree import AGE, LABELS, fatality_risk_tree
from crashlens.plans.vehicle_links import crashes_linked_by_vehicle
from crashlens.plans.zip_rates import steady_zip_rates
from tests.conftest import as_bag, data_dir


def smallest_in_group(items, links):
    """Each item's smallest connected item."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    root = {}
    for start in sorted(items):
        waiting = [] if start in root else [start]
        while waiting:
            item = waiting.pop()
            if item not in root:
                root[item] = start
                waiting.extend(near[item])
    return root


@pytest.mark.parametrize("share", [1 / 1000, 1 / 20])
def test_connected_groups(spark, monkeypatch, share):
    monkeypatch.setattr(components, "FREQUENT_SHARE", share)
    rng = np.random.default_rng(1)
    chain = [(i, i + 1) for i in range(1000, 1100)]
    star = [(500, i) for i in range(2000, 2300)]
    loose = [tuple(map(int, x)) for x in rng.integers(0, 400, (250, 2))]
    links = chain + star + loose + [(7, 7), *loose[:5]]
    found = components.connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert len(found) == len(linked)
    assert {r.item: r.smallest for r in found} == smallest_in_group(linked, links)


def test_crashes_linked_by_vehicle(spark):
    # Made-up vehicle numbers: V0 and V1 chain crashes 5, 9 and 3; V2 stays in one crash.
    vin = [f"{c}" * 17 for c in "ABCDE"]
    rows = [(5, vin[0]), (9, vin[0]), (9, vin[1]), (3, vin[1]), (3, vin[1]), (4, vin[2]), (4, vin[2]), (5, None), (4, None)]
    rows += [(6, "UNKNOWN"), (7, "UNKNOWN"), (6, vin[3].lower()), (7, vin[3]), (8, vin[4][:16]), (10, vin[4][:16])]
    rows += [(i, "Z" * 17) for i in range(100, 150)] + [(120, "Y" * 17), (121, "Y" * 17)]
    units = spark.createDataFrame(rows, "CRASH_ID long, VIN string")
    want = [(c, 3, 3, 2) for c in (3, 5, 9)] + [(c, 100, 50, 2) for c in range(100, 150)]
    assert as_bag(crashes_linked_by_vehicle(units).collect()) == want
    assert as_bag(crashes_linked_by_vehicle(units.union(units)).collect()) == want
    assert crashes_linked_by_vehicle(units.limit(0)).collect() == []


def families(charges):
    """Every pair of forms compared."""
    upper = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
    form = {c: re.sub("[^A-Z]+", " ", c.translate(upper)).strip(" ") for c in charges if c is not None}
    rows = Counter()
    for c, n in charges.items():
        if c is not None and form[c]:
            rows[form[c]] += n
    parts = {f: {f[i : i + 3] for i in range(max(len(f) - 2, 1))} for f in rows}
    names = sorted(parts)
    links = [
        (a, b) for i, a in enumerate(names) for b in names[i + 1 :]
        if 10 * len(parts[a] & parts[b]) >= 8 * len(parts[a] | parts[b])
    ]
    root = smallest_in_group(names, links)
    members = defaultdict(list)
    for f in names:
        members[root[f]].append(f)
    name = {r: min(m, key=lambda f: (-rows[f], f)) for r, m in members.items()}
    return as_bag(
        (c, name[root[f]], charges[c], sum(rows[g] for g in members[root[f]])) for c, f in form.items() if f
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_charge_families_of_the_samples(spark, scale):
    charges = Counter(r.CHARGE for r in spark.read.parquet(f"{data_dir(scale)}/charges.parquet").select("CHARGE").collect())
    assert as_bag(jobs.charge_text_families(spark, data_dir(scale)).collect()) == families(charges)


def test_charge_families_of_short_and_odd_texts(spark):
    texts = ["A", "a", "AB", "AAA", "aaaa", "AAAAAA", "ABCD", "ABCDE", "ABCDEF", "ABCDEFG", None, "", "12", "é", "STRAßE", "STRA E"]
    texts += ["SPEEDING 71/55", "Speeding", "SPEDING", "FAIL TO CONTROL SPEED", "FAIL TO CONTROL SPED", "fail to control speed 2"]
    texts += ["SPEEDING"] * 3
    charges = spark.createDataFrame([(t,) for t in texts], "CHARGE string")
    assert as_bag(charge_text_families(charges).collect()) == families(Counter(texts))
    assert charge_text_families(charges.limit(0)).collect() == []


def tree(people, fewest, levels):
    """Every test of every node tried, with exact fractions."""
    def impurity(rows):
        k = sum(p["killed"] for p in rows)
        return Fraction(k * (len(rows) - k), len(rows))

    nodes, out = {1: people} if people else {}, []
    for n in range(1, 1 << (levels + 1)):
        if n not in nodes:
            continue
        rows, best = nodes[n], None
        for place, column in enumerate((AGE, *LABELS)) if n < 1 << levels else ():
            for value in {p[column] for p in rows} - {None}:
                passed = [p for p in rows if p[column] is not None and (p[column] <= value if place == 0 else p[column] == value)]
                if fewest <= len(passed) <= len(rows) - fewest:
                    others = [p for p in rows if not (p[column] is not None and (p[column] <= value if place == 0 else p[column] == value))]
                    rank = impurity(passed) + impurity(others), place, value
                    if rank[0] < impurity(rows) and (best is None or rank < best[0]):
                        best = rank, column, passed, others
        if best:
            nodes[2 * n], nodes[2 * n + 1] = best[2], best[3]
        split = (best[1], str(best[0][2])) if best else (None, None)
        out.append((n, *split, len(rows), sum(p["killed"] for p in rows)))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_risk_tree_of_the_samples(spark, scale):
    person = spark.read.parquet(f"{data_dir(scale)}/primary_person.parquet")
    known = person.where("PRSN_INJRY_SEV_ID not in ('NA', 'UNKNOWN')")
    people = [r.asDict() for r in known.selectExpr(AGE, *LABELS, "PRSN_INJRY_SEV_ID = 'KILLED' killed").collect()]
    assert [tuple(r) for r in jobs.fatality_risk_tree(spark, data_dir(scale)).collect()] == tree(people, 100, 4)


def test_risk_tree_breaks_ties_and_stops(spark):
    rows = [(30 if i % 2 else None, *["A" if i % 2 else "B"] * 7, "KILLED" if i % 2 else "NOT INJURED") for i in range(40)]
    rows += [(30, *["A"] * 7, s) for s in (None, "NA", "UNKNOWN")]
    person = spark.createDataFrame(rows, ", ".join([f"{AGE} int", *[f"{c} string" for c in LABELS], "PRSN_INJRY_SEV_ID string"]))
    want = [(1, AGE, "30", 40, 20), (2, None, None, 20, 20), (3, None, None, 20, 0)]
    assert [tuple(r) for r in fatality_risk_tree(person, fewest=5).collect()] == want
    assert fatality_risk_tree(person).collect() == [(1, None, None, 40, 20)]
    assert fatality_risk_tree(person.limit(0)).collect() == []


def test_steady_rates_lie_between_the_raw_and_the_overall_share(spark):
    rows = [("a", i < 30) for i in range(100)] + [("b", i < 3) for i in range(10)] + [(" b", False)] * 90 + [(None, True)] * 50
    person = spark.createDataFrame([(z, "KILLED" if k else "killed") for z, k in rows], "DRVR_ZIP string, PRSN_INJRY_SEV_ID string")
    found = {r.DRVR_ZIP: r for r in steady_zip_rates(person).collect()}
    m = 33 / 200
    v = (110 * (0.3 - m) ** 2 + 90 * m**2) / 200 - m * 3 / 200
    for name, n, k in (("a", 100, 30), ("b", 10, 3), (" b", 90, 0)):
        assert tuple(found[name])[1:] == (n, k, pytest.approx(m + (k / n - m) * v / (v + m / n)))
    alike = spark.createDataFrame([("a", "KILLED"), ("a", ""), ("b", "KILLED"), ("b", None)], person.schema)
    assert {r.steady_rate for r in steady_zip_rates(alike).collect()} == {0.5}
    assert steady_zip_rates(person.limit(0)).collect() == []
