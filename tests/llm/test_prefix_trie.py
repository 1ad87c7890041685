"""The conversation trie against plain dictionaries, on invented chat turns."""

from __future__ import annotations

import random
from collections import defaultdict

from clotwatch.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _expected(conversations: dict) -> tuple[set, dict]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items(), key=lambda c: (c[0] is None, c[0] or 0)):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        return [path, *[p for child in children[path] for p in below(child)]]

    nodes = set()
    for path, convs in members.items():
        inner = below(path)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in inner if p)
        parent = members[path[:-1]][0] if path else None
        nodes.add((len(path), convs[0], parent, len(convs), len(children[path]), sum(not children[p] for p in inner), saved))
    return nodes, members


def test_trie_equals_plain_dictionaries(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(150):
        path = ["hello", *rng.choices(["yes", "no é", ""], [5, 2, 1], k=rng.randrange(7))] if conv % 9 else []
        rows += [(conv, t, "user" if t % 2 == 0 else None, text or None, "x") for t, text in enumerate(path)]
    rows += [(3, None, "system", "first", "x"), (4, 1, "user", "again", "x"), (4, 1, "user", "again", "x"), (None, 1, "user", "hello", "x")]
    rows += [(500, t, "user", f"long {t}", "x") for t in range(2100)]
    conversations = defaultdict(list)
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations[conv].append((role or "", text or ""))
    conversations |= {conv: [] for conv in range(0, 150, 9) if conv not in conversations}
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    # Plain recursion reaches only short paths, so the long conversation is checked by its own nodes.
    nodes, ends = prefix_trie(frame, spark.range(0, 150, 9).withColumnRenamed("id", "conv_id"))
    nodes = nodes.collect()
    long = sorted((r for r in nodes if r.conv_id == 500), key=lambda r: r.depth)
    assert [(r.depth, r.n_convs, r.n_leaves, r.saved_bytes) for r in long] == [(d, 1, 1, 0) for d in range(1, 2101)]
    del conversations[500]
    expected, members = _expected(conversations)
    root = next(r for r in nodes if r.depth == 0)
    assert (root.n_convs, root.parent_conv_id) == (len(conversations) + 1, None)
    found = {(r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes)
             for r in nodes if r.depth and r.conv_id != 500}
    assert found == {e for e in expected if e[0]}
    assert len(nodes) == len(expected) + 2100
    by_node = defaultdict(set)
    for r in ends.collect():
        by_node[r.node].add(r.conv_id)
    together = defaultdict(set)
    for conv, turns in conversations.items():
        together[tuple(turns)].add(conv)
    assert {frozenset(c) for c in by_node.values()} == {*map(frozenset, together.values()), frozenset([500])}


def test_empty_table_has_no_nodes(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0


def test_queue_keeps_order_while_spilling():
    rng = random.Random(1)
    queue, plain, out = SpillingQueue(2, limit=10), [], []
    for i in range(500):
        item = (rng.randrange(-50, 50), i)
        queue.push(item)
        plain.append(item)
        if i % 3 == 0:
            plain.sort()
            out.append(queue.pop() == plain.pop(0))
    assert all(out)
    assert [queue.pop() for _ in range(len(plain))] == sorted(plain)
    assert queue.first() is None
