"""Domain-free operators on small hand-built rows, checked against plain Python.

Rows include NULLs, ties, repeated rows and sentinel date keys.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from clotwatch.functions.dates import decode_date_key, encode_date_key, key_of, shift_months
from clotwatch.functions.scoring import MISSING, category_points, missing_count, threshold_points, total
from clotwatch.functions.text import leading_token, literal_map, map_get, map_lookup, norm, norm_empty
from clotwatch.operators.aggregate import (
    count_by_flag,
    distinct_rows,
    modal_value,
    nearest_dates,
    ordered_name_list,
    pivot_latest,
    top_one_per_group,
)
from clotwatch.operators.rules import classify_first_match, flag, match_codes
from clotwatch.operators.sets import union_tagged
from clotwatch.operators.temporal import active_on, point_in_time, window_join


def _rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is not None, v) for v in row))


def test_top_one_per_group_mixed_order_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, None, 5, "a"), (1, 3, 1, "b"), (1, 3, 2, "c"), (2, None, 1, "d"), (2, None, 4, "e"), (3, 1, 1, None)],
        "g int, t int, k int, v string",
    )
    got = top_one_per_group(df, ["g"], [F.col("t"), F.col("k")], ["v", "t"])
    # Greatest (t, k) with NULL lowest: group 1 -> (3, 2) 'c'; group 2 -> (NULL, 4) 'e'.
    assert _rows(got, "g", "v", "t") == [(1, "c", 3), (2, "e", None), (3, None, 1)]
    least = top_one_per_group(df, ["g"], [F.col("t"), F.col("k")], ["v"], largest=False)
    assert _rows(least, "g", "v") == [(1, "a"), (2, "d"), (3, None)]


def test_top_one_per_group_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    data = [(rnd.randint(0, 5), rnd.choice([None, 1, 2, 3]), i) for i in range(300)]
    df = spark.createDataFrame(data, "g int, t int, k int")
    got = dict(_rows(top_one_per_group(df, ["g"], [F.col("t"), -F.col("k")], ["k"]), "g", "k"))
    want = {}
    for g, t, k in data:
        cur = want.get(g)
        rank = ((t is not None, t or 0), -k)
        if cur is None or rank > cur[0]:
            want[g] = (rank, k)
    assert got == {g: k for g, (_, k) in want.items()}


def test_modal_value_tie_breaks(spark):
    df = spark.createDataFrame(
        [(1, "B", 20200105), (1, "A", 20200110), (1, "B", 20200120), (1, "A", 20200101),
         (2, "Z", 20200101), (2, "Y", 20200101), (3, "Q", 20200101), (3, "Q", 20200101)],
        "p int, code string, d int",
    )
    got = _rows(modal_value(df, ["p"], "code", "d"), "p", "code", "n_rows", "first_time")
    # Patient 1: A and B both twice, A is first seen earlier; patient 2: same date, least code wins.
    assert got == [(1, "A", 2, 20200101), (2, "Y", 1, 20200101), (3, "Q", 2, 20200101)]


def test_ordered_name_list_sorted_distinct_and_null_when_empty(spark):
    df = spark.createDataFrame(
        [(1, "b", True), (1, "a", True), (1, "b", True), (1, "", True), (1, None, True), (1, "z", False),
         (2, "x", False), (2, None, True)],
        "g int, name string, keep boolean",
    )
    got = df.groupBy("g").agg(ordered_name_list(F.col("name"), F.col("keep")).alias("names"))
    assert _rows(got, "g", "names") == [(1, "a,b"), (2, None)]


def test_count_by_flag_counts_copies_and_treats_null_as_false(spark):
    df = spark.createDataFrame([(1, True), (1, True), (1, None), (1, False)], "g int, f boolean")
    got = df.groupBy("g").agg(count_by_flag(F.col("f")).alias("n"))
    assert _rows(got, "g", "n") == [(1, 2)]


def test_pivot_latest_long_to_wide(spark):
    df = spark.createDataFrame([(1, "plt", 300, 5), (1, "wbc", 12, 6), (2, "plt", None, 7)],
                               "p int, kind string, v int, t int")
    got = pivot_latest(df, ["p"], "kind", ["plt", "wbc", "hgb"], {"_value": "v", "_time": "t"})
    assert sorted(got.columns) == sorted(["p", "plt_value", "plt_time", "wbc_value", "wbc_time",
                                          "hgb_value", "hgb_time"])
    assert _rows(got, "p", "plt_value", "wbc_value", "hgb_time") == [(1, 300, 12, None), (2, None, None, None)]


def test_nearest_dates_on_the_anchor_counts_as_past(spark):
    df = spark.createDataFrame([(1, 10), (1, 15), (1, 20), (1, 25), (2, 30)], "p int, d int")
    last, nxt = nearest_dates(F.lit(20), F.col("d"), F.col("d") != 15)
    got = df.groupBy("p").agg(last.alias("last"), nxt.alias("next"))
    assert _rows(got, "p", "last", "next") == [(1, 20, 25), (2, None, 30)]


def test_distinct_rows_null_equals_null(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "k int, v string")
    assert distinct_rows(df).count() == 2
    counted = distinct_rows(df, count_col="n")
    assert _rows(counted, "k", "v", "n") == [(1, None, 2), (2, "a", 1)]


def test_window_join_matches_brute_force(spark):
    spine = [(1, 10, 20), (1, 15, 30), (2, 0, 5), (3, 1, 9)]
    events = [(1, 10), (1, 20), (1, 21), (1, 30), (2, None), (2, 3), (2, 3), (4, 1)]
    s = spark.createDataFrame(spine, "p int, lo int, hi int")
    e = spark.createDataFrame(events, "p int, t int")
    for lo_closed in (True, False):
        for hi_closed in (True, False):
            got = window_join(s, e, ["p"], "t", "lo", "hi", lo_closed=lo_closed, hi_closed=hi_closed)
            want = sorted(
                (p, lo, hi, t)
                for p, lo, hi in spine
                for q, t in events
                if q == p and t is not None
                and (t >= lo if lo_closed else t > lo)
                and (t <= hi if hi_closed else t < hi)
            )
            assert _rows(got, "p", "lo", "hi", "t") == want
            plan = got._jdf.queryExecution().executedPlan().toString()
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_window_join_left_keeps_unmatched_spine_rows(spark):
    s = spark.createDataFrame([(1, 10, 20), (9, 0, 1)], "p int, lo int, hi int")
    e = spark.createDataFrame([(1, 12)], "p int, t int")
    got = window_join(s, e, ["p"], "t", "lo", "hi", how="left")
    assert _rows(got, "p", "t") == [(1, 12), (9, None)]


def test_active_on_with_open_and_sentinel_ends(spark):
    at = 20260615
    df = spark.createDataFrame(
        [(1, 20260101, None, None), (2, 20260101, -1, None), (3, 20260101, 20260614, None),
         (4, 20260101, 20260615, None), (5, 20260616, None, None), (6, None, None, None),
         (7, 20260101, None, 20260601), (8, None, None, 20260701)],
        "id int, start int, end_ int, disc int",
    )
    got = df.where(active_on(["start"], ["end_", "disc"], at)).select("id")
    assert sorted(r.id for r in got.collect()) == [1, 2, 4]


def test_point_in_time_versions(spark):
    dim = spark.createDataFrame(
        [(1, date(2020, 1, 1), date(2026, 6, 14)), (2, date(2026, 6, 15), None), (3, date(2026, 6, 16), None),
         (4, date(2019, 1, 1), date(2026, 6, 15))],
        "v int, s date, e date",
    )
    got = point_in_time(dim, date(2026, 6, 15), "s", "e")
    assert sorted(r.v for r in got.collect()) == [2, 4]


def test_classify_first_match_first_rule_wins_and_null_otherwise(spark):
    df = spark.createDataFrame([("INFUSION ONC",), ("HEM CLINIC",), ("GENERAL",), (None,)], "d string")
    label = classify_first_match([
        ("infusion", F.col("d").contains("INFUSION")),
        ("hemeonc", F.col("d").contains("ONC") | F.col("d").contains("HEM")),
    ])
    got = df.select("d", label.alias("l")).collect()
    assert {r.d: r.l for r in got} == {"INFUSION ONC": "infusion", "HEM CLINIC": "hemeonc", "GENERAL": None,
                                       None: None}


def test_flag_and_match_codes(spark):
    df = spark.createDataFrame([("C78.1",), ("C77.0",), ("G81.9",), ("G83.5",), ("G04.1",), (None,)], "c string")
    pred = match_codes(F.col("c"), exact=["G04.1"], prefixes=["C78", "G81", "G83"], exclude_prefixes=["G83.5"])
    got = {r.c: r.f for r in df.select("c", flag(pred).alias("f")).collect()}
    assert got == {"C78.1": 1, "C77.0": 0, "G81.9": 1, "G83.5": 0, "G04.1": 1, None: 0}


def test_union_tagged_keeps_copies(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,)], "x int")
    got = union_tagged({"EVENT": a, "COND": b})
    assert _rows(got, "x", "kind") == [(1, "COND"), (1, "EVENT"), (1, "EVENT")]


@pytest.mark.parametrize(
    "key, want",
    [(20250228, date(2025, 2, 28)), (20240229, date(2024, 2, 29)), (20250231, None), (2025011, None), (0, None),
     (-1, None), (-3, None), (99991231, date(9999, 12, 31)), (None, None), (202501011, None)],
)
def test_decode_date_key(spark, key, want):
    df = spark.createDataFrame([(key,)], "k int")
    assert df.select(decode_date_key("k").alias("d")).first().d == want


def test_encode_date_key_round_trip(spark):
    days = [date(2019, 1, 1), date(2024, 2, 29), date(2027, 6, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.k for r in df.select(encode_date_key("d").alias("k")).collect()]
    assert got == [key_of(d) for d in days]
    back = df.select(decode_date_key(encode_date_key("d")).alias("d")).collect()
    assert [r.d for r in back] == days


def test_shift_months_clamps_to_month_end():
    assert shift_months(date(2026, 5, 31), -3) == date(2026, 2, 28)
    assert shift_months(date(2024, 5, 31), -3) == date(2024, 2, 29)
    assert shift_months(date(2026, 6, 15), 3) == date(2026, 9, 15)
    assert shift_months(date(2026, 6, 15), -12) == date(2025, 6, 15)
    assert shift_months(date(2026, 1, 31), 1) == date(2026, 2, 28)


def test_scorecard_parts(spark):
    df = spark.createDataFrame([(None, "lung"), (12.0, "gi_pancreas"), (5.0, None), (11.0, "other")],
                               "wbc double, cancer string")
    wbc = threshold_points(F.col("wbc"), F.col("wbc") > 11)
    cancer = category_points(F.col("cancer"), [(2, ["gi_pancreas"]), (1, ["lung"])])
    got = df.select(
        wbc.alias("w"), cancer.alias("c"),
        total([wbc, cancer]).alias("t"), missing_count([wbc, cancer]).alias("m"),
    ).collect()
    assert [(r.w, r.c, r.t, r.m) for r in got] == [
        (MISSING, 1, 1, 1), (1, 2, 3, 0), (0, MISSING, 0, 1), (0, 0, 0, 0),
    ]


def test_text_cleaning(spark):
    df = spark.createDataFrame([("  spanish ",), (None,), ("Heparin-Sodium 5000",), ("/x",)], "s string")
    got = df.select(norm("s").alias("n"), norm_empty("s").alias("e"), leading_token("s").alias("t")).collect()
    assert [(r.n, r.e, r.t) for r in got] == [
        ("SPANISH", "SPANISH", None), (None, "", None), ("HEPARIN-SODIUM 5000", "HEPARIN-SODIUM 5000", "Heparin"),
        ("/X", "/X", None),
    ]


def test_literal_map_lookup_and_none_values(spark):
    m = {"A": "x", "B": None, "C'Q": "y"}
    df = spark.createDataFrame([("A",), ("B",), ("C'Q",), ("D",), (None,)], "k string")
    got = df.select(
        "k",
        map_get(literal_map(m), F.col("k")).alias("v"),
        F.map_contains_key(literal_map(m), F.col("k")).alias("has"),
        map_lookup("k", {"A": "x"}, default="other").alias("d"),
    ).collect()
    assert [(r.k, r.v, r.has, r.d) for r in got] == [
        ("A", "x", True, "x"), ("B", None, True, "other"), ("C'Q", "y", True, "other"),
        ("D", None, False, "other"), (None, None, None, "other"),
    ]
    assert df.select(map_lookup("k", {}).alias("v")).where(F.col("v").isNotNull()).count() == 0


def test_plan_windows_match_calendar_offsets(spark):
    from clotwatch.plans.cohort import WINDOW_MONTHS, plan_windows

    days = [date(2026, 6, 15), date(2026, 5, 31), date(2024, 8, 31), date(2026, 12, 31)]
    df = plan_windows(spark.createDataFrame([(d,) for d in days], "index_date date"))
    for r in df.collect():
        d = r.index_date
        for name, months in WINDOW_MONTHS.items():
            assert r[f"{name}_date"] == shift_months(d, months), (d, name)
            assert r[f"{name}_key"] == key_of(shift_months(d, months))
        assert r.index_key == key_of(d)
        assert (r.day_end - r.day_start).days == 1


def test_split_row_number_equals_window_row_number(spark):
    import random

    from pyspark.sql import Window

    from clotwatch.operators.ranking import split_row_number

    rnd = random.Random(11)
    # One heavy group, several light ones, NULL times, equal times and a NULL key.
    data = [(1, "w", rnd.choice([None, *range(40)]), i) for i in range(400)]
    data += [(rnd.randint(2, 9), rnd.choice(["w", "h"]), rnd.choice([None, *range(40)]), 1000 + i) for i in range(200)]
    data += [(None, "w", 3, 5000), (None, "w", 3, 5001)]
    df = spark.createDataFrame(data, "p int, kind string, t int, k int")
    got = split_row_number(df, ["p", "kind"], ["t", "k"], F.floor(F.col("t") / 7))
    w = Window.partitionBy("p", "kind").orderBy(F.col("t").desc_nulls_last(), F.col("k").desc_nulls_last())
    want = df.withColumn("rank", F.row_number().over(w))
    assert _rows(got, "p", "kind", "t", "k", "rank") == _rows(want, "p", "kind", "t", "k", "rank")


def test_declared_columns_keep_decimal_types_whole():
    from clotwatch.sources.schemas import COLUMNS

    assert ("numeric_value", "decimal(18,4)") in COLUMNS["lab_results"]
    assert all(name.isidentifier() for columns in COLUMNS.values() for name, _ in columns)
