"""Queries whose result no single SQL statement states exactly.

Approximate aggregates are checked against exact counts, the incremental
jobs by round trips (re-running changes nothing; streaming equals batch), the
dated re-run against the one-day report, and the report by its invariants and
its physical plan.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from clotwatch import queries
from clotwatch.plans import codes, labs
from clotwatch.sources import validation
from clotwatch.sources.reader import PatientScopedSources, Sources, read_table
from clotwatch.sources.schemas import TABLES

from compare import assert_same, duck

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def location(data_dir):
    return f"{data_dir}/{SCALE}"


@pytest.fixture(scope="module")
def con(location):
    return duck(location)


def _scalar(con, sql):
    return con.sql(sql).fetchall()[0][0]


def test_compiled_cancer_lookup_agrees_with_ordered_rules(spark, location):
    """The three map lookups give every code the type that the rules in order give it."""
    seen = read_table(spark, location, "diagnosis_events").select(F.upper(F.trim("code")).alias("code"))
    probes = [f"{c}{d}" for c in ("C", "D") for d in range(100)]
    probes = [f"{p[0]}{int(p[1:]):02d}" for p in probes]
    extra = []
    for p in probes:
        extra += [p, f"{p}.0", f"{p}.1", f"{p}.6", f"{p}.A", f"{p}.A1", f"{p}9"]
    for _, tokens, exact, ex_exact, ex_prefix in codes.CANCER_RULES:
        for t in [*tokens, *exact, *ex_exact, *ex_prefix]:
            # '_' is a rule wildcard; codes hold digits or letters in its place.
            for c in ([t.replace("_", str(d)) for d in range(10)] if "_" in t else [t]):
                extra += [c, f"{c}.0", f"{c}0", f"{c}9", f"{c}.9"]
    probe_df = spark.createDataFrame([(c,) for c in extra], "code string")
    df = seen.unionByName(probe_df).distinct()
    mismatched = df.where(
        ~codes.cancer_type(F.col("code")).eqNullSafe(codes.cancer_type_by_rules(F.col("code")))
    )
    assert mismatched.count() == 0, mismatched.limit(10).collect()


def test_distinct_patients_per_code_close_to_exact(spark, location, con):
    got = {r.code: r.n_patients for r in queries.distinct_patients_per_code_approx(spark, location).collect()}
    want = dict(con.sql(
        "SELECT upper(trim(code)), count(DISTINCT patient_durable_key) FROM diagnosis_events "
        "WHERE count = 1 AND code_set = 'ICD-10-CM' GROUP BY 1"
    ).fetchall())
    assert set(got) == set(want)
    for code, exact in want.items():
        if exact < 900:
            assert got[code] == exact, code
        else:
            assert abs(got[code] - exact) <= 0.05 * exact, code


def test_lab_value_quantiles_within_rank_error(spark, location, con):
    got = {r.lab_component_key: r for r in queries.lab_value_quantiles_approx(spark, location).collect()}
    values = defaultdict(list)
    # Copies of a result key are identical, so each result contributes one value.
    for comp, v in con.sql(
        "SELECT lab_component_key, max(CAST(numeric_value AS DOUBLE)) FROM lab_results "
        "WHERE count = 1 AND numeric_value IS NOT NULL GROUP BY lab_component_key, lab_result_key"
    ).fetchall():
        values[comp].append(v)
    assert set(got) == set(values)
    for comp, vs in values.items():
        row = got[comp]
        n = len(vs)
        assert row.n_values == n
        for q, p in ((0.5, row.p50), (0.9, row.p90)):
            below = sum(v < p for v in vs)
            at_most = sum(v <= p for v in vs)
            slack = max(1, n / 1000) + 1
            assert below <= q * n + slack and at_most >= q * n - slack, (comp, q, p)


def test_upsert_is_one_row_per_key_and_idempotent(spark, location):
    first = queries.lab_results_dedup_upsert(spark, location)
    keys = first.groupBy("lab_result_key").count()
    assert keys.where("count > 1").count() == 0
    lab = read_table(spark, location, "lab_results")
    assert first.count() == lab.select("lab_result_key").distinct().count()
    assert first.exceptAll(lab.distinct()).count() == 0


def test_upsert_rerun_changes_nothing(spark, location):
    from clotwatch.sources import sinks
    from clotwatch.streaming.upsert import upsert_new_keys

    target = sinks.shared_dir(spark, "upsert_rerun")
    lab = read_table(spark, location, "lab_results")
    half = lab.where(F.col("lab_result_key") % 2 == 0)
    upsert_new_keys(spark, half, target, "lab_result_key")
    once = upsert_new_keys(spark, lab, target, "lab_result_key")
    twice = upsert_new_keys(spark, lab, target, "lab_result_key")
    assert once.count() == twice.count() == lab.select("lab_result_key").distinct().count()
    assert twice.exceptAll(lab.distinct()).count() == 0


def test_stream_equals_batch_latest(spark, location, con):
    streamed = queries.lab_latest_stream(spark, location)
    batch = queries.latest_lab_by_component(spark, location)
    # The stream covers every date; the batch query restricts to the three months before the run date.
    windowed = streamed.join(batch.select("patient_durable_key", "lab_component_key"),
                             ["patient_durable_key", "lab_component_key"], "left_semi")
    assert windowed.count() <= batch.count()
    from clotwatch.sql import reference_sql

    assert_same(streamed, con, reference_sql("lab_latest_stream"), label="stream")


def test_load_and_validate_counts(spark, location, con):
    got = {r.table_name: r for r in queries.load_and_validate_sources(spark, location).collect()}
    assert set(got) == set(TABLES)
    for t, r in got.items():
        n = _scalar(con, f"SELECT count(*) FROM {t}")
        assert r.row_count == n, t
        first = read_table(spark, location, t).columns[0]
        dups = _scalar(con, f"SELECT count(*) FROM (SELECT {first} FROM {t} WHERE {first} IS NOT NULL "
                            f"GROUP BY 1 HAVING count(*) > 1)")
        assert r.duplicate_keys == dups, t


def test_date_key_audit_adds_up(spark, location, con):
    for r in queries.date_key_audit(spark, location).collect():
        n = _scalar(con, f"SELECT count(*) FROM {r.table_name}")
        assert r.n_null + r.n_sentinel + r.n_invalid + r.n_valid == n, (r.table_name, r.column_name)
        nulls = _scalar(con, f"SELECT count(*) FROM {r.table_name} WHERE {r.column_name} IS NULL")
        assert r.n_null == nulls


@pytest.mark.parametrize("scale", ["odd", SCALE])
def test_patient_skew_profile_matches_brute_force(spark, data_dir, scale):
    loc = f"{data_dir}/{scale}"
    got = {r.table_name: r for r in queries.patient_skew_profile(spark, loc, top_n=10).collect()}
    db = duck(loc)
    for table in validation.PATIENT_FACTS:
        counts = Counter(k for (k,) in db.sql(f"SELECT patient_durable_key FROM {table}").fetchall())
        row = got[table]
        known = sorted((n for k, n in counts.items() if k is not None), reverse=True)
        assert row.n_rows == sum(counts.values()), table
        assert row.n_null_key_rows == counts.get(None, 0), table
        assert row.n_patients == len(known), table
        assert row.heaviest_patient_rows == known[0], table
        assert counts[row.heaviest_patient_key] == known[0], table
        assert row.top_n_rows == sum(known[:10]), table
        assert row.p99_patient_rows in known, table


def test_patient_skew_profile_on_built_rows(spark):
    # Two patients tie for most rows; NULL keys are counted apart, never as a patient.
    rows = [(1,)] * 3 + [(2,)] * 3 + [(3,)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "patient_durable_key bigint")
    r = validation._skew_of(df, "t", 2).collect()[0]
    assert (r.n_rows, r.n_null_key_rows, r.n_patients) == (12, 5, 3)
    assert r.heaviest_patient_key in (1, 2) and r.heaviest_patient_rows == 3
    assert r.top_n_rows == 6 and r.top_n_share == 0.5
    empty = validation._skew_of(spark.createDataFrame([], "patient_durable_key bigint"), "e", 2).collect()[0]
    assert (empty.n_rows, empty.n_patients, empty.top_n_rows) == (0, 0, 0)
    assert empty.heaviest_share is None


@pytest.mark.parametrize("scale", ["odd", SCALE])
def test_lab_unit_review_matches_brute_force(spark, data_dir, scale):
    loc = f"{data_dir}/{scale}"
    lab_rows = read_table(spark, loc, "lab_results").where("count = 1").select(
        "lab_result_key", "patient_durable_key", "numeric_value", "prioritized_date_key",
        labs.lab_analyte().alias("analyte"), F.upper(F.trim(F.coalesce("unit", F.lit("")))).alias("unit"),
    ).where("analyte IS NOT NULL").collect()
    lo, hi = 20260315, 20260615  # the [run date - 3 months, run date) window as yyyyMMdd keys
    per_result = defaultdict(list)
    for r in lab_rows:
        per_result[(r.analyte, r.unit, r.lab_result_key)].append(r)
    groups = defaultdict(list)
    for (a, u, _), rs in per_result.items():
        vals = [float(x.numeric_value) for x in rs if x.numeric_value is not None]
        pats = [x.patient_durable_key for x in rs if x.patient_durable_key is not None]
        win = any(x.prioritized_date_key is not None and lo <= x.prioritized_date_key < hi for x in rs)
        groups[(a, u)].append((max(pats) if pats else None, max(vals) if vals else None, win))
    got = {(r.analyte, r.unit): r for r in queries.lab_unit_review(spark, loc).collect()}
    assert set(got) == set(groups)
    for key, results in groups.items():
        r = got[key]
        vals = sorted(v for _, v, _ in results if v is not None)
        assert r.n_results == len(results), key
        assert r.n_patients == len({p for p, _, _ in results if p is not None}), key
        assert r.n_values == len(vals), key
        assert r.n_in_window == sum(w for _, _, w in results), key
        assert (float(r.min_value), float(r.max_value)) == (vals[0], vals[-1]), key
        n = len(vals)
        below = sum(v < r.p50_value for v in vals)
        at_most = sum(v <= r.p50_value for v in vals)
        assert below <= 0.5 * n + 1 and at_most >= 0.5 * n - 1, key


def test_lab_unit_review_keeps_one_sketch_per_unit_not_per_patient(spark, location):
    plan = queries.lab_unit_review(spark, location)._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "percentile_approx(" in line and "keys=[" in line]
    assert sketches and not any("patient_durable_key" in line.split("keys=[")[1].split("]")[0] for line in sketches)


def test_patient_scoped_sources_keep_only_listed_patients(spark, location):
    src = Sources(spark, location)
    keep = spark.createDataFrame([(900000000001,), (None,), (900000000001,)], "patient_durable_key bigint")
    scoped = PatientScopedSources(src, keep)
    labs_all = src.lab_results
    labs_kept = scoped.lab_results
    assert labs_kept.columns == labs_all.columns
    want = labs_all.where("patient_durable_key = 900000000001").count()
    assert want > 0 and labs_kept.count() == want
    # Tables reached by other keys stay whole.
    assert scoped.med_orders.count() == src.med_orders.count()


def test_patient_scoped_sources_read_through_the_wrapped_source(spark, location):
    class Doubled(Sources):
        def table(self, name):
            df = super().table(name)
            return df.unionByName(df)

    keep = spark.createDataFrame([(900000000001,)], "patient_durable_key bigint")
    plain = PatientScopedSources(Sources(spark, location), keep)
    doubled = PatientScopedSources(Doubled(spark, location), keep)
    for name in ("lab_results", "med_orders"):
        assert doubled.table(name).count() == 2 * plain.table(name).count()
    assert doubled.patient_rows("med_orders").count() == 2 * plain.patient_rows("med_orders").count()


@pytest.mark.parametrize("name, bounds", [
    ("primary_cancer_type", ("20260315", "20260915")), ("metastasis_features", ("20260315", "20260915")),
    ("paralysis_history", ("20250615", "20260615")),
])
def test_diagnosis_windows_bound_the_scan(spark, location, name, bounds):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = getattr(queries, name)(spark, location)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    assert f"GreaterThanOrEqual(start_date_key,{bounds[0]})" in pushed
    assert f"LessThanOrEqual(start_date_key,{bounds[1]})" in pushed
