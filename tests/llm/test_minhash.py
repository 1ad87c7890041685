"""Groups of near copies, by MinHash and by parity sketches, against all pairs, on invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clotwatch.llm import groups, jaccard, minhash

SCHEMA = "doc_id long, text string, digest string, n long"


def _words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: groups of edited copies, texts that share half of their words, and odd ones."""
    rng = random.Random(8)
    made = []
    base, shared = _words(rng, 200), _words(rng, 120)
    for _ in range(120):
        words = list(base)
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(999)}"
        made.append(words)
    made += [shared + _words(rng, rng.randrange(20, 120)) for _ in range(60)]
    for _ in range(60):
        words = _words(rng, rng.randrange(1, 90))
        made += [words, [*words, "tail"], ["HEAD", *words]]
    rng.shuffle(made)
    rows = [(i, " ".join(t), "own column", 1) for i, t in enumerate(made)]
    odd = ["", " \n", None, "One two", "one  TWO", "é", " ".join(_words(rng, 30_000))]
    rows += [(1000 + i, t, None, None) for i, t in enumerate(odd)]
    return [*rows, rows[3], rows[3], (None, rows[5][1], None, None), (None, "no id", None, None)]


def _expected(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    sets, ranks = [], [2**63 - 1 if r[0] is None else r[0] for r in rows]
    for _, text, *_ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[top(i)] = top(j)
    lowest: dict = {}
    for i, rank in enumerate(ranks):
        lowest[top(i)] = min(rank, lowest.get(top(i), rank))
    return sorted((rank, len(sets[i]), lowest[top(i)], rank == lowest[top(i)]) for i, rank in enumerate(ranks))


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 2_000_000), (5, 80, 30_000)])
def test_groups_equal_all_pairs(spark, monkeypatch, rows, size, percent, block):
    monkeypatch.setattr(groups, "_BLOCK_SHINGLES", block)  # small blocks, so that groups are split
    found = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    ranked = [tuple(2**63 - 1 if v is None else v for v in r) for r in found]
    assert sorted(ranked) == _expected(rows, size, percent)


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 2_000_000), (5, 80, 30_000)])
def test_parity_sketch_groups_equal_all_pairs(spark, monkeypatch, rows, size, percent, block):
    monkeypatch.setattr(groups, "_BLOCK_SHINGLES", block)
    found = jaccard.linked_documents(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    ranked = [tuple(2**63 - 1 if v is None else v for v in r) for r in found]
    assert sorted(ranked) == [r[:3] for r in _expected(rows, size, percent)]


def test_sets_that_agree_on_a_crowded_band_stay_connected():
    keys = np.array([5] * 9 + [7] * 2, dtype=np.uint64)
    found = jaccard._tied(keys, np.array([*range(9), 1, 20])).to_pylist()
    assert sorted(r["digest"] for r in found if r["tie"] is None) == [1, 20]
    crowded = [r for r in found if r["band"] == 5]
    assert [r["tie"] for r in crowded] == [crowded[0]["digest"]]
    assert {r["digest"] for r in found if r["tie"] == crowded[0]["digest"]} == set(range(9))


def test_no_documents_no_groups(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_miss_probability_bounds():
    """At the threshold, agreeing on no band and being dropped early are both rare."""
    for percent in (80, 85, 95):
        rows = minhash.band_rows(percent, 1e-6)
        assert (1 - (percent / 100) ** rows) ** (minhash.PLACES // rows) <= 1e-6
    assert minhash.least_matches(85, 1e-6) == sorted(minhash.least_matches(85, 1e-6))
    assert minhash.least_matches(85, 0.5)[-1] > minhash.least_matches(85, 1e-6)[-1] > 64
