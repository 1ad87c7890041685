"""The hash-tree manifest against a plain recursive tree, on invented rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clotwatch.llm import merkle

SCHEMA = "doc_id long, lang string, text string, root string"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and every leaf's siblings, level by level."""
    paths: list[list[str]] = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, places, strict=True):
            path += nodes[i ^ 1 : (i ^ 1) + 1]
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        places = [i // 2 for i in places]
    return nodes[0], paths


def _expected(rows: list[tuple]) -> list[tuple]:
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups: dict = {}
    for doc_id, lang, text, _ in rows:
        groups.setdefault(lang, []).append(((doc_id is not None, doc_id or 0), _hash(field(doc_id), field(text)), doc_id))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for _, leaf, _ in sorted(groups[g])]) for g in langs}
    root, above = _tree([trees[g][0] for g in langs])
    found = []
    for i, g in enumerate(langs):
        for (_, leaf, doc_id), path in zip(sorted(groups[g]), trees[g][1], strict=True):
            found.append((doc_id is not None, doc_id or 0, leaf, trees[g][0], root, "".join(path + above[i])))
    return sorted(found)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 300, None: 1, "": 2, "é": 5, "B": 17}, {"a": 4, "b": 4}])
def test_manifest_equals_plain_tree(spark, sizes):
    rows = [(3 * i, lang, f"text {i} é" if i % 5 else None, "own") for lang, n in sizes.items() for i in range(n)]
    if len(sizes) > 3:
        rows += [rows[7], rows[7], (None, "a", "no id", None), (None, None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    leaves = frame.withColumn("leaf", merkle.digest_of([F.col("doc_id"), F.col("text")]))
    proofs = merkle.manifest(leaves, "lang", "doc_id", "leaf", every=3).withColumn("led", merkle.folded(F.col("leaf"), F.col("path")))
    found = proofs.withColumn("joined", merkle.siblings(F.col("path"))).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.leaf, r.subroot, r.root, r.joined) for r in found) == _expected(rows)
    assert all(r.led == r.root for r in found)
    other = proofs.select(merkle.folded(F.sha2("leaf", 256), F.col("path")).alias("led"), "root")
    assert not other.filter("led = root").count()


def test_empty_table_has_no_proofs(spark):
    leaves = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("x"))
    assert merkle.manifest(leaves, "lang", "doc_id", "leaf").count() == 0
