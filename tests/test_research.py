"""Research jobs: statistics and periods against plain Python, features against one run per date."""

from __future__ import annotations

import hmac
import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from clotwatch import queries
from clotwatch.config import ScreeningConfig
from clotwatch.functions.dates import key_of
from clotwatch.operators.statistics import concordance, incidence
from clotwatch.operators.temporal import joined_periods
from clotwatch.plans import demographics, diagnoses, labs, research, staging, visits, vitals
from clotwatch.sources.reader import Sources


def test_joined_periods_cover_the_same_days(spark):
    rng, start = random.Random(2), date(2024, 2, 20)
    rows = []
    for who in range(60):
        for i in range(rng.randrange(1, 9)):
            first = start + timedelta(rng.randrange(40))
            rows.append((who, first, None if rng.random() < 0.04 else first + timedelta(rng.randrange(8)), f"d{i % 3}"))
    frame = spark.createDataFrame(rows, "who int, first date, last date, drug string")
    found = joined_periods(frame, ["who"], "first", "last", F.array_sort(F.collect_set("drug")).alias("drugs")).collect()
    horizon = start + timedelta(100)
    for who in range(60):
        own = [r for r in rows if r[0] == who]
        days = sorted({f + timedelta(i) for _, f, last, _ in own for i in range(((last or horizon) - f).days + 1)})
        runs = [[d for d in days if d - timedelta(1) not in days], [d for d in days if d + timedelta(1) not in days]]
        expected = {
            (a, None if b == horizon else b, tuple(sorted({d for _, f, _, d in own if a <= f <= b})))
            for a, b in zip(*runs, strict=True)
        }
        assert {(r["first"], r["last"], tuple(r.drugs)) for r in found if r.who == who} == expected


def test_concordance_equals_all_pairs(spark):
    rng = random.Random(4)
    rows = [(g, rng.randrange(6) if rng.random() < 0.95 else None, int(rng.random() < 0.3)) for g in "ab" for _ in range(150)]
    rows += [("only", 3, 1), ("only", 4, 1)]
    found = concordance(spark.createDataFrame(rows, "g string, score int, clot int"), ["g"], "score", "clot").collect()
    for r in found:
        own = [(s, c) for g, s, c in rows if g == r.g and s is not None]
        pairs = [(a > b) + (a == b) / 2 for a, hit in own if hit for b, other in own if not other]
        assert r.concordance == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
        assert (r.n_with, r.n_without) == (sum(c for _, c in own), sum(not c for _, c in own))


def test_incidence_follows_its_formula(spark):
    rng = random.Random(6)
    rows = [(g, rng.randrange(12), int(rng.random() < 0.4)) for g in "ab" for _ in range(40)] + [("all", 3, 1), ("all", 3, 1)]
    found = incidence(spark.createDataFrame(rows, "g string, days int, clot int"), ["g"], "days", "clot").collect()
    for g in ("a", "b", "all"):
        own, free, expected = [r[1:] for r in rows if r[0] == g], 1.0, {}
        for day in sorted({0} | {d for d, c in own if c}):
            risk, events = sum(d >= day for d, _ in own), sum(c for d, c in own if d == day)
            free *= 1 - events / risk
            expected[day] = (risk, events, pytest.approx(1 - free))
        assert {r.day: (r.at_risk, r.events, r.incidence) for r in found if r.g == g} == expected


class _KnownBy(Sources):
    """Sources without diagnoses and stages dated after a day."""

    def __init__(self, spark, location, day):
        super().__init__(spark, location)
        self.day = day

    def table(self, name):
        rows = super().table(name)
        if name == "diagnosis_events":
            return rows.where(F.col("start_date_key") <= key_of(self.day))
        if name == "staging":
            time = F.coalesce(F.to_date("stage_edit_instant"), F.try_to_date(F.col("stage_date_key").cast("string"), "yyyyMMdd"))
            return rows.where(time.isNull() | (time <= F.lit(self.day)))
        return rows


def test_plan_start_features_equal_a_run_per_start(spark, data_dir):
    location, cfg = f"{data_dir}/odd", ScreeningConfig()
    found = [r.asDict() for r in queries.plan_start_features(spark, location).collect()]
    assert len(found) == len({r["treatment_plan_key"] for r in found}) > 50
    filled = sorted(found, key=lambda r: (-sum(v is not None for v in r.values()), r["treatment_plan_key"]))
    for day in list(dict.fromkeys(r["treatment_start_date"] for r in filled))[:3]:
        src, then = _KnownBy(spark, location, day), replace(cfg, as_of=day)
        joined = None
        for stage, columns in [
            (demographics.demographic_features, ["age", "sex", "clean_race"]),
            (vitals.latest_vitals_bmi, ["weight_kg", "height_cm", "bmi"]), (staging.stage_features, ["recorded_stage"]),
            (diagnoses.metastasis_features, ["has_metastatic_icd"]), (diagnoses.paralysis_history, ["paralysis_hx_date"]),
            (visits.hospitalization_history, ["hosp_hx_date"]), (diagnoses.primary_cancer_type, ["cancer_type"]),
            (labs.latest_labs, list(research.LAB_NAMES)),
        ]:
            part = stage(src, then).select("patient_durable_key", *columns)
            joined = part if joined is None else joined.join(part, "patient_durable_key", "full")
        by_patient = {r.patient_durable_key: r.asDict() for r in joined.collect()}
        for row in (r for r in found if r["treatment_start_date"] == day):
            want = by_patient.get(row["patient_durable_key"], {})
            for column in want:
                name = research.LAB_NAMES.get(column, column)
                assert row[name] == (want[column] or (0 if name == "has_metastatic_icd" else want[column])), (day, name)


def test_score_validation_counts_judged_plans(spark, data_dir):
    rows = queries.risk_score_validation(spark, f"{data_dir}/sf0.01").collect()
    totals = {n: [sum(r[c] for r in rows if r.score_name == n) for c in ("n_plans", "n_clots")] for n in ("khorana", "ehr_cat")}
    assert totals["khorana"] == totals["ehr_cat"] and totals["khorana"][0] > 0
    for name in totals:
        own = [r for r in rows if r.score_name == name]
        clots = [(r.score, r.n_clots) for r in own]
        clear = [(r.score, r.n_plans - r.n_clots) for r in own]
        won = sum(n * m * ((a > b) + (a == b) / 2) for a, n in clots for b, m in clear)
        share = won / sum(n for _, n in clots) / sum(m for _, m in clear)
        assert all(r.concordance == pytest.approx(share) for r in own)


def test_timeline_keeps_identities_out(spark, data_dir):
    location = f"{data_dir}/odd"
    with pytest.raises(ValueError, match="pseudonym_secret"):
        queries.research_event_timeline(spark, location)
    config = ScreeningConfig(pseudonym_secret="made up for this test")
    assert config.pseudonym_secret not in repr(config)
    events = queries.research_event_timeline(spark, location, config)
    assert events.columns == ["person", "kind", "day", "code", "value", "unit"]
    src = Sources(spark, location)
    treated = src.treatment_plans.where("count = 1 and episode_type = 'ONCOLOGY TREATMENT' and treatment_start_date is not null")
    first = {r[0]: r[1] for r in treated.groupBy("patient_durable_key").agg(F.min("treatment_start_date")).collect()}
    expected = set()
    for r in src.vitals.where("count = 1 and date_key > 19000101 and date_key < 99990101").distinct().collect():
        if r.patient_durable_key in first:
            try:
                day = date(r.date_key // 10000, r.date_key // 100 % 100, r.date_key % 100) - first[r.patient_durable_key]
            except ValueError:  # such as the 31st of February
                continue
            person = hmac.new(b"made up for this test", str(r.patient_durable_key).encode(), "sha256").hexdigest()
            expected.add((person, "vital", day.days, r.value_type.strip().upper(), r.numeric_value, None))
    assert {tuple(r) for r in events.where("kind = 'vital'").collect()} == expected
    assert events.select("kind").distinct().count() == 5
    other = queries.research_event_timeline(spark, location, replace(config, pseudonym_secret="another made-up one"))
    assert not events.select("person").intersect(other.select("person")).count()
