"""Hazard ratios against a plain computation of the likelihood's slope, on rows made up here."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from drivewise.operators import hazards

FEATURES = ["wear", "heat", "fixed"]


def made_up_days(seed: int) -> list[tuple]:
    """Invented drives whose risk grows with wear; days are missing, readings null, some go on after failing."""
    rng, rows = random.Random(seed), []
    for drive in range(60):
        wear = rng.random() * 4
        for day in range(25):
            if rng.random() < 0.1:
                continue
            wear += rng.random()
            fails = int(rng.random() < 0.002 * math.exp(wear / 6))
            rows.append((f"d{drive}", datetime.date(2026, 1, 1) + datetime.timedelta(day), fails, int(10 * wear) if rng.random() > 0.05 else None, rng.randint(20, 50), 7))
            if fails and rng.random() < 0.7:
                break
    return rows


def plain_risk(rows: list[tuple]) -> dict[datetime.date, list[tuple[bool, list[float]]]]:
    found: dict = {}
    for drive in {x[0] for x in rows}:
        own = sorted(x for x in rows if x[0] == drive)
        failed = min((x[1] for x in own if x[2] == 1), default=datetime.date.max)
        for before, now in zip(own, own[1:]):
            if now[1] <= failed and None not in before[3:]:
                found.setdefault(now[1], []).append((now[1] == failed, list(map(float, before[3:]))))
    every = [x for day in found.values() for _, x in day]
    means = [sum(c) / len(every) for c in zip(*every)]
    spread = [math.sqrt(sum((v - m) ** 2 for v in c) / len(every)) or 1 for c, m in zip(zip(*every), means)]
    return {day: [(f, [(v - m) / s for v, m, s in zip(x, means, spread)]) for f, x in at] for day, at in found.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_coefficients_are_where_the_likelihood_is_level(spark, seed):
    rows = made_up_days(seed)
    days = spark.createDataFrame(rows, "serial_number string, date date, failure long, wear long, heat long, fixed long").repartition(5)
    w = hazards.fit(hazards.standardised(hazards.risk_rows(days, FEATURES), FEATURES), FEATURES)
    slope = list(map(float, w))
    for at in plain_risk(rows).values():
        scale = [math.exp(sum(a * b for a, b in zip(w, x))) for _, x in at]
        for fails, lost in at:
            if fails:
                for k in range(3):
                    slope[k] += sum(s * x[k] for s, (_, x) in zip(scale, at)) / sum(scale) - lost[k]
    assert max(map(abs, slope)) < 1e-6
    assert w[0] > 0.2 and w[2] == 0


def test_no_failures_and_no_rows_give_zero(spark):
    calm = [(*x[:2], 0, *x[3:]) for x in made_up_days(3)]
    schema = "serial_number string, date date, failure long, wear long, heat long, fixed long"
    for rows in (calm, []):
        risk = hazards.risk_rows(spark.createDataFrame(rows, schema), FEATURES)
        got = hazards.hazard_table(spark, FEATURES, hazards.fit(hazards.standardised(risk, FEATURES), FEATURES)).collect()
        assert [tuple(x) for x in got] == [(c, 0.0, 1.0) for c in FEATURES]
