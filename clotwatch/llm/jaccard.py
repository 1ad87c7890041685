"""Documents linked by n-gram Jaccard similarity, found by their rarest shingles.

All sets order their shingles alike, rarest first. Linked sets miss only a few
of each other's shingles, so when each keeps a few more than it may miss, they
have several of those in common (prefix filtering) and meet in a join on them.
How rare a shingle is comes from counts in a table of fixed size: two shingles
may share a count, which changes the order but loses no link. Phrases that many
texts hold come last, so they do not bring unlike texts together, however many
documents there are.

Sets that meet often enough and have similar parity sketches form candidate
groups, which are then compared exactly. Where many sets hold one of those
shingles, the tasks that read them tie them together, so only a few rows per
task go on to meet those of others.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clotwatch.llm.groups import blocks, links_within_groups
from clotwatch.llm.tables import LAST_ID, components, id_rank, join_spread, written
from clotwatch.llm.words import Ranges, mix, signed, word_hashes

_SKETCH_BITS = 2048
#: Shingles that linked sets have in common at least among their rarest ones.
_SHARED = 4
#: Shingles are counted by so many leading bits of their hashes, in parts by the first few.
_COUNT_BITS, _PART_BITS = 21, 4
#: Shingles kept by at most so many sets have all their pairs counted.
_PAIRED = 24
#: Sets that a task ties together when more of those it has gathered keep the same shingle.
_FEW = 6
_SEEN = 1_000_000
#: Rows of kept shingles that a task gathers before it ties their sets together.
_GATHERED = 1_000_000
_SLICED = 100_000


def linked_documents(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The component of every document under links of at least ``percent`` Jaccard similarity.

    A text's set holds its distinct ``shingle_words``-word shingles, A-Z counted
    as a-z; a shorter text is one shingle. Returns the id, n_shingles and
    component_id, the smallest id reachable by links. Null and empty texts have
    no shingles and link with nothing. Rows without an id rank last and have a
    null component unless they are linked to a row with an id; repeated rows
    share their component.
    """
    keyed = documents.select(
        F.col(id_column).alias("id"), id_rank(id_column).alias("rank"), F.xxhash64(text_column).alias("text_key"),
        F.col(text_column).alias("text"),
    )
    profile = written(
        keyed.select("id", "rank", "text_key", "text").mapInArrow(
            lambda it: _profile(it, shingle_words),
            f"id {keyed.schema['id'].dataType.simpleString()}, rank long, text_key long, n long, digest long, sketch binary",
        ), "profiles",
    )
    classes = _Classes(percent, _commonness(keyed.select("text"), shingle_words))
    bands = keyed.select("text").mapInArrow(lambda it: _bands(it, shingle_words, classes), "band long, digest long, tie long")
    groups = components(_met(bands, profile, percent))
    links = _links(keyed, profile, groups, shingle_words, percent)
    linked = components(links)

    copies = profile.filter("digest is not null").groupBy("digest").agg(F.min("rank").alias("own"), F.count("*").alias("n"))
    found = copies.join(linked, copies.digest == linked.node, "left").filter("n > 1 or root is not null")
    found = written(found.select("digest", "own", F.coalesce("root", "digest").alias("root")), "linked")
    lowest = found.groupBy("root").agg(F.min("own").alias("lowest"))
    roots = join_spread(found, lowest, ["root"], "digest").select("digest", "lowest")
    component = F.coalesce("lowest", "rank")
    return join_spread(profile, roots, ["digest"], "rank", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(component != LAST_ID, component).alias("component_id"),
    )


def _commonness(texts: DataFrame, size: int) -> np.ndarray:
    """How common shingles are, by the leading bits of their hashes: a table of fixed size, in steps of about 1 %."""
    counts = texts.mapInArrow(lambda it: _counts(it, size), "part int, counts binary")
    sums = counts.groupBy("part").applyInArrow(_summed, "part int, level binary").collect()
    levels = np.zeros((1 << _PART_BITS, 1 << _COUNT_BITS - _PART_BITS), dtype=np.uint16)
    for part, level in sums:
        levels[part] = np.frombuffer(level, np.uint16)
    return levels.reshape(-1)


def _counts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _COUNT_BITS, dtype=np.uint32)
    for batch in batches:
        for words in word_hashes(batch.column("text"), lower=True):
            counts[_place(shingles(words, size))] += 1
    if counts.any():
        parts = np.minimum(counts, 65535).astype(np.uint16).reshape(1 << _PART_BITS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["part", "counts"]
        )


def _summed(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py(), np.uint16).astype(np.int64) for c in parts["counts"])
    level = np.round(np.log2(1 + total) * 64).astype(np.uint16)
    return pa.table({"part": parts["part"][:1], "level": pa.array([level.tobytes()], pa.binary())})


def _place(found: np.ndarray) -> np.ndarray:
    """Where shingles are counted."""
    return (found >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)


def _met(bands: DataFrame, profile: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set digests that connect all sets which could be linked.

    Where few sets keep a shingle, every pair of them is counted. Pairs that
    meet often enough are held against their sketches' Hamming distance, so
    chance meetings join no groups. Where many sets keep one, each is tied to
    the first.
    """
    inside = Window.partitionBy("band").orderBy("digest")
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = bands.withColumns({
        "first": F.first("digest").over(whole), "rows": F.count("*").over(whole), "ties": F.count("tie").over(whole)
    }).filter("rows > 1 or ties > 0")
    met = met.select(
        "digest", "tie", "first", F.expr(f"rows > {_PAIRED} or ties > 0").alias("sure"),
        F.array(*[F.lag("digest", i).over(inside) for i in range(1, _PAIRED)]).alias("before"),
    )
    others = F.when(F.col("sure"), F.array("first", "tie")).otherwise(F.col("before"))
    pairs = met.select("digest", "sure", F.explode(others).alias("other")).filter("other != digest")
    pairs = pairs.groupBy(F.col("digest").alias("a"), F.col("other").alias("b")).agg(
        F.max("sure").alias("sure"), F.count("*").alias("meetings")
    )
    pairs = written(pairs.filter(f"sure or meetings >= {_SHARED}"), "met")
    sketches = profile.filter("digest is not null").groupBy("digest").agg(F.max("n").alias("n"), F.max("sketch").alias("sketch"))
    chance = pairs.filter("not sure")
    for side in ("a", "b"):
        own = sketches.select(F.col("digest").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        chance = chance.join(own, side)
    near = chance.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(
        lambda it: _near(it, percent), "a long, b long"
    )
    return pairs.filter("sure").select("a", "b").unionByName(near)


def _near(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in (4, 5))
            differ = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            keep = pa.array(differ * (100 + percent) <= sizes * (100 - percent))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], names=["a", "b"])


def _links(keyed: DataFrame, profile: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Enough links (a, b) between set digests to connect every component."""
    holders = profile.filter("digest is not null").groupBy("digest").agg(
        F.min(F.struct("rank", "text_key")).alias("row"), F.max("n").alias("n")
    )
    members = groups.join(holders, groups.node == holders.digest).select("row", "n", "digest", "root")
    sizes = members.groupBy("root").agg((blocks() > 1).alias("large"))
    members = join_spread(members, sizes, ["root"], "digest")
    # Large groups are parted by size: linked sets lie in the same size class or in neighbouring ones.
    own = F.floor(F.log("n") / (math.log(100 / percent) + 1e-9))
    parted = F.array(*[F.xxhash64("root", own + i) for i in (0, 1)])
    members = members.withColumn("roots", F.when(F.col("large"), parted).otherwise(F.array("root")))
    texts = keyed.select("rank", "text_key", "text").join(members.select("row.*", "digest", "roots"), ["rank", "text_key"])
    sets = texts.select("text", "digest", "roots").mapInArrow(
        lambda it: _sets(it, shingle_words), "digest long, roots array<long>, n long, mark binary, shingles binary"
    )
    sets = written(sets.select(F.explode("roots").alias("root"), "digest", "n", "mark", "shingles"), "sets")
    return links_within_groups(sets, percent, lambda *group: _near_one(*group, percent))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text's word hashes."""
    if len(words) == 0:
        return words
    found = np.sort(Ranges(words).windows(min(size, len(words))))
    return found[np.append(True, found[1:] != found[:-1])]


def _digest(found: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _profile(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, sketches = [], [], []
        for words in word_hashes(batch.column("text"), lower=True):
            found = shingles(words, size)
            counts.append(len(found))
            digests.append(_digest(found) if len(found) else None)
            sketches.append(_parity_bits(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(counts, pa.int64()), pa.array(digests, pa.int64()), pa.array(sketches, pa.binary())],
            names=["id", "rank", "text_key", "n", "digest", "sketch"],
        )


class _Classes:
    """Classes of equally common shingles, by which all sets order theirs, and the sizes of linked sets."""

    def __init__(self, percent: int, levels: np.ndarray | None = None):
        self.percent = percent
        self.levels = np.zeros(1 << _COUNT_BITS, dtype=np.uint16) if levels is None else levels

    def partner(self, size: int) -> int:
        """The size of the largest set that one of this size can be linked with."""
        return size * 100 // self.percent

    def shared(self, size: int) -> int:
        """How many shingles a set of this size has in common with any linked one at least."""
        return -(-size * self.percent // 100)

    def rarest(self, found: np.ndarray, number: int) -> np.ndarray:
        return found[np.argsort(self.levels[_place(found)], kind="stable")[:number]]


def band_keys(found: np.ndarray, classes: _Classes) -> np.ndarray:
    """The set's rarest shingles, of which any linked set keeps at least ``_SHARED`` too.

    Sets that share fewer with a linked one keep all their shingles, in so many
    variants. A set that can only be linked with its equals keeps none.
    """
    size, shared = len(found), classes.shared(len(found))
    if shared == size == classes.partner(size):
        return found[:0]
    if shared >= _SHARED:
        return classes.rarest(found, size - shared + _SHARED)
    return np.concatenate([found, *[mix(found + np.uint64(i)) for i in range(1, _SHARED)]])


def _bands(batches: Iterator[pa.RecordBatch], size: int, classes: _Classes) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    keys, digests, gathered = [], [], 0
    for batch in batches:
        for words in word_hashes(batch.column("text"), lower=True):
            found = shingles(words, size)
            if not len(found) or (digest := _digest(found)) in seen:
                continue
            if len(seen) < _SEEN:
                seen.add(digest)
            keys.append(band_keys(found, classes))
            digests.append(np.full(len(keys[-1]), digest))
            gathered += len(keys[-1])
            if gathered > _GATHERED:
                yield from _sliced(_tied(np.concatenate(keys), np.concatenate(digests)))
                keys, digests, gathered = [], [], 0
    if gathered:
        yield from _sliced(_tied(np.concatenate(keys), np.concatenate(digests)))


def _sliced(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, which take Spark little memory to read."""
    for start in range(0, rows.num_rows, _SLICED):
        yield rows.slice(start, _SLICED)


def _tied(keys: np.ndarray, digests: np.ndarray) -> pa.RecordBatch:
    """Rows of bands and sets, but one row only for a band on which many sets agree.

    That row's ``tie`` is its own set, which marks the band as crowded. The
    other sets are tied to it by rows with a band of their own.
    """
    order = np.argsort(keys)
    ranked = keys[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    counts = np.diff(np.append(starts, len(keys)))
    many = counts > _FEW
    places, firsts = order[np.repeat(many, counts)], np.repeat(order[starts[many]], counts[many])
    kept, crowded = np.ones(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    kept[places] = False
    kept[firsts] = crowded[firsts] = True
    tied, first = np.unique(np.stack([digests[places], digests[firsts]])[:, places != firsts], axis=1)
    band = np.concatenate([keys[kept], mix(mix(tied.view(np.uint64)) ^ first.view(np.uint64))])
    digest, tie = np.concatenate([digests[kept], tied]), np.concatenate([digests[kept], first])
    ordinary = np.append(~crowded[kept], np.zeros(len(tied), dtype=bool))
    return pa.RecordBatch.from_arrays(
        [pa.array(signed(band)), pa.array(digest), pa.array(tie, mask=ordinary)], names=["band", "digest", "tie"]
    )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(w, size) for w in word_hashes(batch.column("text"), lower=True)]
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[1:], pa.array(map(len, found), pa.int64()),
                pa.array([_parity_bits(f).tobytes() for f in found], pa.binary()), pa.array([f.tobytes() for f in found], pa.binary()),
            ], names=["digest", "roots", "n", "mark", "shingles"],
        )


def _near_one(marks: np.ndarray, sizes: np.ndarray, one: int, rows: np.ndarray, percent: int) -> np.ndarray:
    """Those ``rows`` whose sketches differ from that of ``one`` in no more bits than linked sets may."""
    sketches = marks.view(np.uint64)
    differ = np.bitwise_count(sketches[rows] ^ sketches[one]).sum(axis=1, dtype=np.int64)
    return rows[differ * (100 + percent) <= (sizes[rows] + sizes[one]) * (100 - percent)]


def _parity_bits(found: np.ndarray) -> np.ndarray:
    """A bit per shingle hash, flipped once for each shingle that falls on it."""
    flips = np.bincount((found >> np.uint64(53)).astype(np.int64), minlength=_SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)
