"""Near-duplicate groups by MinHash with sequential Bayesian verification.

A document's signature holds the smallest of its shingles' hashes under each of
128 hash functions; two signatures agree in a place as often as the shingle
sets are alike. Documents that agree on a whole band of places are candidates.
A pair's places are compared batch by batch. It is dropped as soon as, after the
agreements seen so far, the chance that the sets are alike enough is below the
chosen miss probability. What survives is decided on the full shingle sets.

Bands on which many agree are not paired out: their sets form groups that are
compared as such.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clotwatch.llm.groups import MEMBER, links_within_groups
from clotwatch.llm.jaccard import shingles
from clotwatch.llm.tables import LAST_ID, components, id_rank, join_spread, written
from clotwatch.llm.words import Ranges, mix, signed, word_hashes

PLACES = 128
_BATCH = 32
#: Bands on which at most so many sets agree have all their pairs compared.
_FEW = 6

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, PLACES, dtype=np.uint64)


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-6,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The group of near copies of every document, and whether it is the one to keep.

    A text's set holds its distinct ``shingle_words``-word shingles, A-Z counted
    as a-z; a shorter text is one shingle. Sets are linked from ``percent``
    Jaccard similarity on; a link is overlooked with about the probability
    ``miss`` at most, and never made wrongly. Returns the id, n_shingles,
    component_id (the smallest id reachable by links) and kept (the id is the
    component's). Null and empty texts have no shingles, link with nothing and
    are kept. Rows without an id rank last: such a row has a null component and
    is kept unless it is linked to a row with an id. Repeated rows share their
    component. An empty table gives an empty result.
    """
    keyed = documents.select(
        F.col(id_column).alias("id"), id_rank(id_column).alias("rank"), F.xxhash64(text_column).alias("text_key"),
        F.col(text_column).alias("text"),
    )
    profile = written(
        keyed.mapInArrow(
            lambda it: _profile(it, shingle_words),
            f"id {keyed.schema['id'].dataType.simpleString()}, rank long, text_key long, n long, digest long, signature binary",
        ), "profiles",
    )
    sets = written(
        profile.filter("digest is not null").groupBy("digest").agg(
            F.min("rank").alias("own"), F.count("*").alias("copies"), F.max("n").alias("n"),
            F.min(F.struct("rank", "text_key")).alias("row"), F.any_value("signature").alias("signature"),
        ), "sets",
    )
    groups = components(_candidates(sets, percent, miss))
    members = groups.withColumnRenamed("node", "digest").join(sets.select("digest", "n", "signature", "row.*"), "digest")
    members = keyed.select("rank", "text_key", "text").join(members, ["rank", "text_key"])
    members = written(
        members.select("root", "digest", "n", "signature", "text").mapInArrow(lambda it: _sets(it, shingle_words), MEMBER),
        "members",
    )
    least = least_matches(percent, miss)
    linked = components(links_within_groups(members, percent, lambda *group: _near(*group, least)))

    found = sets.join(linked, sets.digest == linked.node, "left").filter("copies > 1 or root is not null")
    found = written(found.select("digest", "own", F.coalesce("root", "digest").alias("root")), "linked")
    lowest = found.groupBy("root").agg(F.min("own").alias("lowest"))
    found = join_spread(found, lowest, ["root"], "digest").select("digest", "lowest")
    component = F.coalesce("lowest", "rank")
    return join_spread(profile, found, ["digest"], "rank", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(component != LAST_ID, component).alias("component_id"), (component == F.col("rank")).alias("kept"),
    )


def band_rows(percent: int, miss: float) -> int:
    """Places per band: as many as still let a pair at the threshold agree on some band, but for ``miss``."""
    alike = percent / 100
    return max(r for r in range(1, 33) if r == 1 or (1 - alike**r) ** (PLACES // r) <= miss)


def least_matches(percent: int, miss: float) -> list[int]:
    """After each batch, the fewest agreements with which a pair stays in.

    All similarities are held equally likely beforehand. After m agreements in
    n places, the chance of at least t is then that of at most m successes in
    n + 1 trials of probability t.
    """
    alike, least = percent / 100, []
    for n in range(_BATCH, PLACES + 1, _BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * alike**m * (1 - alike) ** (n + 1 - m)
        least.append(m)
    return least


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signatures of non-empty shingle sets, 16 bits a place."""
    together, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((len(sets), PLACES), dtype=np.uint64)
    for place in range(PLACES):
        found[:, place] = np.minimum.reduceat(together * _FACTORS[place] + _SHIFTS[place], starts)
    return mix(found).astype(np.uint16)


def _profile(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(words, size) for words in word_hashes(batch.column("text"), lower=True)]
        marks: list[bytes | None] = [None] * len(found)
        digests: list[int | None] = [None] * len(found)
        waiting, held = [], 0
        for i, own in enumerate(found):
            if len(own):
                digests[i] = int(signed(Ranges(own).hash(np.array([0]), np.array([len(own)])))[0])
                waiting.append(i)
                held += len(own)
            if waiting and (held > 250_000 or i == len(found) - 1):
                for j, mark in zip(waiting, signatures([found[j] for j in waiting]), strict=True):
                    marks[j] = mark.tobytes()
                waiting, held = [], 0
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(map(len, found), pa.int64()), pa.array(digests, pa.int64()), pa.array(marks, pa.binary())],
            names=["id", "rank", "text_key", "n", "digest", "signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(w, size).tobytes() for w in word_hashes(batch.column("text"), lower=True)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], pa.array(found, pa.binary())], names=["root", "digest", "n", "mark", "shingles"]
        )


def _matrix(marks: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(marks.to_pylist()), np.uint16).reshape(len(marks), PLACES)


def _bands(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    number = PLACES // rows
    for batch in batches:
        if batch.num_rows:
            marks = _matrix(batch.column("signature"))[:, : number * rows].reshape(-1, number, rows).astype(np.uint64)
            keys = np.broadcast_to(np.arange(number, dtype=np.uint64), marks.shape[:2])
            for i in range(rows):
                keys = mix(keys * np.uint64(65_537) + marks[:, :, i] + np.uint64(1))
            digests = np.repeat(batch.column("digest").to_numpy(), number)
            yield pa.RecordBatch.from_arrays([pa.array(signed(keys.ravel())), pa.array(digests)], names=["band", "digest"])


def _candidates(sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Pairs (a, b) of sets that connect all that could be linked.

    Crowded bands tie each set to their first one; other bands give pairs, of
    which those stay that pass the comparison of signatures.
    """
    rows = band_rows(percent, miss)
    bands = written(sets.select("digest", "signature").mapInArrow(lambda it: _bands(it, rows), "band long, digest long"), "bands")
    shared = bands.groupBy("band").agg(F.count("*").alias("sets"), F.min("digest").alias("first")).filter("sets > 1")
    # Both sides are read from files, so Spark can split a crowded band's rows over tasks.
    met = written(bands.join(written(shared, "shared_bands"), "band"), "met")
    crowded = met.filter(f"sets > {_FEW} and digest != first").select(F.col("digest").alias("a"), F.col("first").alias("b"))
    few = met.filter(f"sets <= {_FEW}").groupBy("band").agg(F.array_sort(F.collect_list("digest")).alias("all"))
    few = few.select("all", F.explode(F.sequence(F.lit(2), F.size("all"))).alias("i"))
    pairs = few.select(F.element_at("all", F.col("i")).alias("a"), F.explode(F.slice("all", 1, F.col("i") - 1)).alias("b"))
    pairs = pairs.distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("digest").alias(side), F.col("signature").alias(f"mark_{side}")), side)
    least = least_matches(percent, miss)
    alike = pairs.select("a", "b", "mark_a", "mark_b").mapInArrow(lambda it: _alike(it, least), "a long, b long")
    return crowded.distinct().unionByName(alike)


def _alike(batches: Iterator[pa.RecordBatch], least: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = _matrix(batch.column("mark_a")), _matrix(batch.column("mark_b"))
            kept = pa.array(_passed(a, b, np.arange(len(a)), least))
            yield pa.RecordBatch.from_arrays([batch.column(c).take(kept) for c in ("a", "b")], names=["a", "b"])


def _passed(a: np.ndarray, b: np.ndarray, rows: np.ndarray, least: list[int]) -> np.ndarray:
    """Those ``rows`` of ``a`` that stay when held against the rows of ``b`` (or its only one), batch by batch."""
    matches = np.zeros(len(rows), dtype=np.int64)
    for number, fewest in enumerate(least):
        places = slice(number * _BATCH, (number + 1) * _BATCH)
        others = b[rows, places] if len(b) > 1 else b[:, places]
        matches += (a[rows, places] == others).sum(axis=1)
        stay = matches >= fewest
        rows, matches = rows[stay], matches[stay]
    return rows


def _near(marks: np.ndarray, sizes: np.ndarray, one: int, rows: np.ndarray, least: list[int]) -> np.ndarray:
    marks = marks.view(np.uint16)
    return _passed(marks, marks[one : one + 1], rows, least)
