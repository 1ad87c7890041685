"""Prefix trie of conversations: which of them begin alike, and what sharing their beginnings saves.

Every distinct sequence of first turns is a node. Totals over subtrees come by
time-forward processing: nodes are sorted by falling depth, and each sends its
totals ahead to its parent through a priority queue that spills to disk, so a
task holds neither its nodes nor its messages in memory.

Conversations are dealt to shards in the order of their beginnings, so most
nodes lie within one shard. Those that reach over several are left for the next
pass, which joins ``_JOINED`` shards to one, until all lie within one.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterator
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clotwatch.llm.tables import LAST_ID, id_rank, join_spread, numbered, written

_JOINED = 16
_BLOCK_TURNS = 1024
_QUEUED = 500_000
#: Depths at which beginnings are compared to put conversations in order.
_COMPARED = [1, 2, 4, 8, 16, 32, 64]
_LOW = 0xFFFFFFFF

_KEY = ["depth", "k1", "k2"]
_NODE = "depth long, k1 long, k2 long, conv long, p1 long, p2 long, n_convs long, n_children long, n_leaves long, saved long"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``turns`` holds conv_id, turn, role and text; a conversation's turns are
    taken by ascending turn, null first, ties by a hash of their content. A null
    role or text counts as empty, repeated rows are turns of their own, and other
    columns are ignored. Turns without a conv_id form one conversation, which
    ranks last. ``conversations`` may name further conv_ids that have no turns.

    Nodes: node (its key), depth, conv_id (the smallest member's), parent_conv_id
    (null for the root), n_convs (members), n_children, n_leaves (childless nodes
    in the subtree) and saved_bytes: what the subtree saves when each node's last
    text is kept once, not once per member. Ends: conv_id and node. Without any
    conversation both are empty.
    """
    paths = _paths(turns)
    known = turns if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    known = known.select(id_rank("conv_id").alias("conv")).distinct()
    compared = [F.max(F.when(F.col("depth") == d, F.col("k1"))).alias(f"at_{d}") for d in _COMPARED]
    order = known.join(paths.groupBy("conv").agg(*compared, F.max("depth").alias("turns")), "conv", "left")
    shards = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = order.repartitionByRange(shards, *[f"at_{d}" for d in _COMPARED], "conv")
    order = written(order.select("conv", "turns", F.spark_partition_id().alias("shard")), "shards")

    zero = F.lit(0).cast("long")
    roots = order.select("conv", "shard", *[zero.alias(c) for c in (*_KEY, "p1", "p2", "bytes")])
    members = join_spread(paths, order.select("conv", "shard"), ["conv"], "depth").unionByName(roots)
    nodes = written(
        members.groupBy(*_KEY).agg(
            F.min("conv").alias("conv"), F.min("p1").alias("p1"), F.min("p2").alias("p2"), F.count("*").alias("n_convs"),
            F.min("bytes").alias("bytes"), F.min("shard").alias("low"), F.max("shard").alias("high"),
        ), "nodes",
    )
    totals = _totals(nodes, shards)
    parents = totals.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
                            F.col("conv").alias("parent"))
    found = join_spread(totals, parents, ["depth", "p1", "p2"], "conv", "left")
    ends = order.select("conv", F.coalesce("turns", zero).alias("depth")).join(paths, ["conv", "depth"], "left")
    return found.select(
        _node_key(), "depth", _id("conv").alias("conv_id"), _id("parent").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", F.col("saved").alias("saved_bytes"),
    ), ends.select(_id("conv").alias("conv_id"), _node_key())


def _id(column: str) -> Column:
    return F.when(F.col(column) != LAST_ID, F.col(column))


def _node_key() -> Column:
    return F.struct("depth", *[F.coalesce(k, F.lit(0)).alias(k) for k in ("k1", "k2")]).alias("node")


def _paths(turns: DataFrame) -> DataFrame:
    """Every conversation's beginnings: after each turn, the key of all turns so far and of those before it.

    A key adds up the hashes of the turns with their places, in four lanes of 32
    bits. Sums run within blocks of turns and over the blocks before, so a very
    long conversation is spread over many tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        id_rank("conv_id").alias("conv"), "turn", F.xxhash64(role, text).alias("h1"),
        F.xxhash64(F.lit("second"), role, text).alias("h2"), F.octet_length(text).cast("long").alias("bytes"),
    )
    rows = numbered(rows, "conv", ["turn", "h1", "h2"])
    lanes = {}
    for i, h in enumerate(("h1", "h2")):
        mixed = F.xxhash64(h, "place")
        lanes[f"s{2 * i}"], lanes[f"s{2 * i + 1}"] = F.shiftrightunsigned(mixed, 32), mixed.bitwiseAND(_LOW)
    rows = rows.withColumns(lanes).withColumn("block", F.floor(F.col("place") / _BLOCK_TURNS))
    blocks = rows.groupBy("conv", "block").agg(*[F.sum(s).alias(s) for s in lanes])
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv", "block", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in lanes])
    inside = Window.partitionBy("conv", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    sums = {s: F.sum(s).over(inside) for s in lanes} | {f"{s}_own": F.col(s) for s in lanes}
    rows = rows.withColumns(sums).join(blocks, ["conv", "block"])

    def key(i: int, own: bool) -> Column:
        high, low = (
            F.col(s) + F.col(f"{s}_before") - (F.lit(0) if own else F.col(f"{s}_own")) for s in (f"s{2 * i}", f"s{2 * i + 1}")
        )
        return F.shiftleft(high.bitwiseAND(_LOW), 32).bitwiseOR(low.bitwiseAND(_LOW))

    return written(rows.select(
        "conv", (F.col("place") + 1).alias("depth"), key(0, True).alias("k1"), key(1, True).alias("k2"),
        key(0, False).alias("p1"), key(1, False).alias("p2"), "bytes",
    ), "paths")


def _totals(nodes: DataFrame, shards: int) -> DataFrame:
    """Every node with its children's number and its subtree's leaves and savings."""
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    nodes = nodes.select(*_KEY, "conv", "p1", "p2", "n_convs", *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves")],
                         saved.alias("saved"), "low", "high")
    done, width = None, 1
    while True:
        within = F.floor(F.col("low") / width) == F.floor(F.col("high") / width)
        here = nodes.filter(within).withColumn("shard", F.floor(F.col("low") / width))
        here = here.drop("low", "high").repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "k1", "k2")
        passed = written(here.mapInArrow(_time_forward, _NODE), "totals")
        inner = passed.filter("conv is not null")
        done = inner if done is None else done.unionByName(inner)
        if width >= shards:
            return done
        sent = passed.filter("conv is null").groupBy(*_KEY).agg(
            *[F.sum(c).alias(f"more_{c}") for c in ("n_children", "n_leaves", "saved")]
        )
        nodes = nodes.filter(~within).join(sent, _KEY, "left")
        nodes = written(nodes.withColumns({
            c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("n_children", "n_leaves", "saved")
        }).drop("more_n_children", "more_n_leaves", "more_saved"), "shared")
        width *= _JOINED


class SpillingQueue:
    """A priority queue of tuples of longs that keeps at most ``limit`` in memory and the rest in sorted files."""

    def __init__(self, width: int, limit: int = _QUEUED):
        self._heap: list[tuple] = []
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self._format, self._limit = struct.Struct(f"{width}q"), limit
        self._spilled = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._limit:
            self._heap.sort()
            file = TemporaryFile()
            file.writelines(self._format.pack(*x) for x in self._heap)
            file.seek(0)
            self._heap = []
            self._spilled += 1
            self._next_of(self._spilled, self._read(file))

    def _read(self, file) -> Iterator[tuple]:
        with file:
            while data := file.read(self._format.size):
                yield self._format.unpack(data)

    def _next_of(self, number: int, run: Iterator[tuple]) -> None:
        if (item := next(run, None)) is not None:
            heapq.heappush(self._runs, (item, number, run))

    def first(self) -> tuple | None:
        heads = [q[0] for q in (self._heap,) if q] + [q[0][0] for q in (self._runs,) if q]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if not self._runs or (self._heap and self._heap[0] <= self._runs[0][0]):
            return heapq.heappop(self._heap)
        item, number, run = heapq.heappop(self._runs)
        self._next_of(number, run)
        return item


def _time_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes sorted by shard and falling depth, each with what its children sent.

    Messages whose node is not in the shard come out as rows without a
    conversation. A message's place in the queue is its parent's in the order.
    """
    queue = SpillingQueue(7)
    for batch in batches:
        out: list[tuple] = []
        for depth, k1, k2, conv, p1, p2, n_convs, children, leaves, saved, shard in zip(
            *[c.to_pylist() for c in batch.columns], strict=True
        ):
            place = (shard, -depth, k1, k2)
            while (first := queue.first()) is not None and first[:4] <= place:
                _, up, to1, to2, their_leaves, their_saved, their_children = queue.pop()
                if first[:4] == place:
                    children, leaves, saved = children + their_children, leaves + their_leaves, saved + their_saved
                else:
                    out.append((-up, to1, to2, None, 0, 0, 0, their_children, their_leaves, their_saved))
            leaves = leaves or 1
            out.append((depth, k1, k2, conv, p1, p2, n_convs, children, leaves, saved))
            if depth:
                queue.push((shard, 1 - depth, p1, p2, leaves, saved, 1))
        yield _node_rows(out)
    rest = []
    while queue.first() is not None:
        _, up, to1, to2, leaves, saved, children = queue.pop()
        rest.append((-up, to1, to2, None, 0, 0, 0, children, leaves, saved))
        if len(rest) == 10_000:
            yield _node_rows(rest)
            rest = []
    yield _node_rows(rest)


def _node_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _NODE.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
