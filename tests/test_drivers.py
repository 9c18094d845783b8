"""Change drivers against full enumeration, on made-up groups of four dimensions."""

from __future__ import annotations

import random
from itertools import combinations, product

from daymark.plans.drivers import SAME_MOVEMENT, change_drivers, kpi_change_drivers

DIMENSIONS = ["channel", "country", "entity", "flag"]


def enumerated(rows, least_share, largest):
    total = sum(abs(after - before) for *_, before, after in rows)
    moved = {}
    for size in range(1, largest + 1):
        for places in combinations(range(len(DIMENSIONS)), size):
            for values in {tuple(row[p] for p in places) for row in rows}:
                inside = [row for row in rows if tuple(row[p] for p in places) == values and row[-1] != row[-2]]
                conditions = tuple(zip(places, values))
                moved[conditions] = [sum(r[-2] for r in inside), sum(r[-1] for r in inside), sum(abs(r[-1] - r[-2]) for r in inside)]
    kept = {c: m for c, m in moved.items() if m[2] >= least_share * total}
    return {
        tuple((DIMENSIONS[p], v) for p, v in c): m
        for c, m in kept.items()
        if not any(len(c) > 1 and m[2] >= SAME_MOVEMENT * moved[c[:i] + c[i + 1 :]][2] for i in range(len(c)))
    }


def test_drivers_equal_full_enumeration(spark):
    random.seed(5)
    values = [["web", "app", None], ["DE", "FR", "US"], ["a", "b"], ["Y", "N"]]
    rows = []
    for combination in product(*values):
        before = random.randrange(50)
        jump = 400 if combination[0] == "web" and combination[1] == "FR" else random.randrange(-9, 9)
        rows.append((*combination, before, max(0, before + jump)))
    frame = spark.createDataFrame(rows, "channel string, country string, entity string, flag string, before long, after long")
    found = change_drivers(frame, DIMENSIONS, least_share=0.15).collect()
    got = {tuple(map(tuple, row["conditions"])): [row["before"], row["after"], row["movement"]] for row in found}
    assert got == enumerated(rows, 0.15, 3)
    assert (("channel", "web"),) in got and (("country", "FR"),) in got
    assert change_drivers(frame.limit(0), DIMENSIONS).count() == 0


def test_a_days_drivers(spark, sf001):
    rows = kpi_change_drivers(spark, sf001).collect()
    assert rows and all(0.25 <= row["share"] <= 1 for row in rows)
