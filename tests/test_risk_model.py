"""The site's own clot risk: learned from past plans only, never from the rated patient's."""

from __future__ import annotations

import random

import pytest

from clotwatch import queries
from clotwatch.plans.risk_model import PREDICTORS, with_risks

SCHEMA = "treatment_plan_key long, upcoming int, patient_durable_key long, clot int, " + ", ".join(f"{c} int" for c in PREDICTORS)


def _plans(n_past: int, n_coming: int, share: float = 0.1) -> list[tuple]:
    """Plans made up for the test: exactly those with an earlier clot get one."""
    rng, rows = random.Random(3), []
    for key in range(n_past + n_coming):
        earlier = int(rng.random() < share)
        others = [rng.choice([0, 0, 1, 99, None]) for _ in PREDICTORS[1:]]
        rows.append((key, int(key >= n_past), key // 2, earlier if key < n_past else None, earlier, *others))
    return rows


def test_earlier_clots_stand_out_where_they_decide(spark):
    found = with_risks(spark.createDataFrame(_plans(400, 200), SCHEMA)).collect()
    earlier = {r[0]: r[4] for r in _plans(400, 200)}
    coming = [(earlier[r.treatment_plan_key], r.risk) for r in found if r.upcoming]
    assert min(risk for e, risk in coming if e) > max(risk for e, risk in coming if not e)
    past = [r for r in found if not r.upcoming]
    clots = sum(r.clot for r in past)
    assert len(past) == 400 and abs(sum(r.risk for r in past) - clots) <= max(2, clots / 5)


def test_a_patients_outcome_does_not_move_their_own_past_risk(spark):
    rows = _plans(200, 20)
    changed = [(*r[:3], 1 - r[3], *r[4:]) if r[2] == 7 else r for r in rows]
    before, after = ({r.treatment_plan_key: r for r in with_risks(spark.createDataFrame(x, SCHEMA)).collect()} for x in (rows, changed))
    assert all(before[k].risk == pytest.approx(after[k].risk, abs=1e-12) for k in (14, 15))
    assert any(abs(before[k].risk - after[k].risk) > 1e-6 for k in before)


def test_risks_without_past_plans_or_clots(spark):
    alone = with_risks(spark.createDataFrame(_plans(0, 5), SCHEMA)).collect()
    assert [r.risk for r in alone] == [0.5] * 5
    calm = with_risks(spark.createDataFrame(_plans(50, 5, share=0), SCHEMA)).collect()
    assert all(0 < r.risk < 0.1 for r in calm)
    assert with_risks(spark.createDataFrame([], SCHEMA)).count() == 0
