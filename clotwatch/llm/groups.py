"""Links between similar sets of shingles within candidate groups, however large a group is.

Each set brings a short mark from which most pairs are settled; what its filter
lets pass is decided on the full sets. Small groups are compared whole. In a
large one every set meets a few others first, and only those that stay apart
from the group's bulk meet all the rest, block by block. So a group of copies
costs in proportion to its size, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clotwatch.llm.tables import join_spread, written

#: A set in a group: the group's root, the set's digest and size, its mark and its sorted shingle hashes.
MEMBER = "root long, digest long, n long, mark binary, shingles binary"
#: Given the marks and sizes of all sets, the place of one and those of others: the others that may be similar to it.
Near = Callable[[np.ndarray, np.ndarray, int, np.ndarray], np.ndarray]

#: Shingles that sets compared in one task hold together; each set counts some more for its mark.
_BLOCK_SHINGLES = 2_000_000
_SET_COST = 1000
#: Sets of a large group that all others meet first.
_MET_FIRST = 3


def blocks() -> Column:
    """How many blocks a group's sets fill, an aggregate over their sizes ``n``."""
    return F.ceil(F.sum(F.col("n") + _SET_COST) / _BLOCK_SHINGLES).cast("int")


def links_within_groups(members: DataFrame, percent: int, near: Near) -> DataFrame:
    """Enough links (a, b) of at least ``percent`` Jaccard similarity to connect every component of each group.

    ``members`` has the columns of ``MEMBER`` and is read several times, so it should be a written table.
    """
    groups = written(
        members.groupBy("root").agg(
            blocks().alias("blocks"),
            F.array(*[F.min_by("digest", F.xxhash64("digest", F.lit(i))) for i in range(_MET_FIRST)]).alias("firsts"),
        ), "groups",
    )
    small = members.join(groups.filter("blocks = 1").select("root"), "root", "left_semi")
    small = small.repartition("root").sortWithinPartitions("root").mapInArrow(
        lambda it: _whole_groups(it, percent, near), "root long, a long, b long"
    )

    large = written(join_spread(members, groups.filter("blocks > 1"), ["root"], "digest"), "large_groups")
    large = large.withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    asked = large.filter(F.array_contains("firsts", F.col("digest")))
    found = written(_asked_of_all(large, asked.withColumn("part", F.lit(0)), percent, near), "first_links")
    # The bulk: all sets linked to that one of the first which has most links.
    links = found.groupBy("root", "a").agg(F.count("*").alias("links"))
    centre = links.groupBy("root").agg(F.max_by("a", F.struct("links", "a")).alias("centre"))
    bulk = found.join(centre.withColumnRenamed("centre", "a"), ["root", "a"]).select("root", F.col("b").alias("digest"))
    bulk = bulk.unionByName(centre.withColumnRenamed("centre", "digest")).distinct().withColumn("tied", F.lit(True))
    marked = written(large.join(bulk, ["root", "digest"], "left").fillna(False, ["tied"]), "marked")
    rest = marked.filter("not tied")
    parts = rest.groupBy("root").agg(blocks().alias("parts"))
    rest = join_spread(rest, parts, ["root"], "digest")
    rest = rest.withColumn("part", F.pmod(F.xxhash64("digest", F.lit("part")), F.col("parts")).cast("int"))
    more = _asked_of_all(join_spread(marked, parts, ["root"], "digest"), rest.drop("parts"), percent, near)
    return written(small.unionByName(found).unionByName(more).select("a", "b"), "links")


def _asked_of_all(members: DataFrame, asked: DataFrame, percent: int, near: Near) -> DataFrame:
    """Links between the ``asked`` sets, in parts, and all members of their groups, in blocks."""
    columns = ["root", "digest", "n", "mark", "shingles"]
    parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)) if "parts" in members.columns else F.lit(0)
    tied = F.col("tied") if "tied" in members.columns else F.lit(False)
    own = members.select(*columns, "block", parts.alias("part"), F.lit(False).alias("asks"), tied.alias("tied"))
    asked = asked.select(
        *columns, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "part", F.lit(True).alias("asks"),
        F.lit(False).alias("tied"),
    )
    return own.unionByName(asked).groupBy("root", "block", "part").applyInArrow(
        lambda t: _compare(t, percent, near), "root long, a long, b long"
    )


def _whole_groups(batches: Iterator[pa.RecordBatch], percent: int, near: Near) -> Iterator[pa.RecordBatch]:
    """Links of whole groups, whose rows follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        roots = batch.column("root").to_numpy()
        edges = [0, *(np.flatnonzero(roots[1:] != roots[:-1]) + 1).tolist(), len(roots)]
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            if start == stop:
                continue
            if held and held[-1].column("root")[0].as_py() != roots[start]:
                yield from _compare(pa.Table.from_batches(held), percent, near).to_batches()
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield from _compare(pa.Table.from_batches(held), percent, near).to_batches()


def _compare(group: pa.Table, percent: int, near: Near) -> pa.Table:
    """Links from the sets that ask, or from all, to others; none between sets already connected here."""
    marks = np.frombuffer(b"".join(group["mark"].to_pylist()), np.uint8).reshape(group.num_rows, -1)
    sizes = group["n"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
    digests = group["digest"].to_pylist()
    parent = np.arange(len(digests))
    if "asks" in group.column_names:
        asks = group["asks"].to_numpy()
        asking, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        parent[group["tied"].to_numpy()] = len(digests)
        same = {d: i for i, d in enumerate(digests) if not asks[i]}
        for i in asking:  # a set that also lies in this block is one set
            if (twin := same.get(digests[i])) is not None:
                parent[i] = parent[twin]
    else:
        asking, others = np.arange(len(digests)), None
    links = []
    for i in asking:
        rest = np.arange(i + 1, len(digests)) if others is None else others
        fits = (parent[rest] != parent[i]) & (100 * sizes[rest] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[rest])
        for j in near(marks, sizes, i, rest[fits]):
            if parent[j] == parent[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((digests[i], digests[j]))
                parent[parent == parent[j]] = parent[i]
    root = group["root"][0].as_py()
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"root": pa.array([root] * len(links), pa.int64()), "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
