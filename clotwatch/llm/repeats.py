"""Substring deduplication: remove passages that an earlier document already holds.

Every window of ``window`` consecutive words has a Rabin-Karp hash. Adjacent
windows that share their smallest ``anchor_words``-word hash form a run. Equal
windows always have equal anchors, so a run whose anchor occurs in one document
only cannot repeat and is settled by a count of anchors. Where all runs of an
anchor are equal, the run repeats as a whole. Only where they differ are single
windows counted, one copy of each distinct run. This gives the exact answer
while moving a small part of all windows between machines. Repeated windows
merge into maximal intervals of removed words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clotwatch.llm.tables import id_rank, join_spread, written
from clotwatch.llm.words import Ranges, joined, signed, word_hashes

_RUNS = "rank long, text_key long, at int, n int, anchor long, span long"
_WINDOWS = "rank long, text_key long, at int, window long, check long"
_WORD = re.compile(rb"[^ \t\n\v\f\r]+")


def repeated_words(docs: DataFrame, window: int = 50, anchor_words: int = 16) -> DataFrame:
    """Per (rank, text_key) of ``docs``, the word intervals that repeat an earlier document.

    ``docs`` holds rank (the order of documents), text_key and text. An
    interval is a struct of its first word ``at`` and its length ``n``; they may
    overlap. A window repeats if a document of smaller rank holds the same words.
    """
    anchor_words = min(anchor_words, window)
    runs = written(docs.mapInArrow(lambda it: _runs(it, window, anchor_words), _RUNS), "runs")
    anchors = runs.groupBy("anchor").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last"),
        (F.min("span") != F.max("span")).alias("differ"),
    ).filter("first < last").drop("last")
    shared = written(join_spread(runs, anchors, ["anchor"], "rank"), "shared_runs")
    differing = shared.filter("differ").drop("first")
    spans = differing.groupBy("anchor", "span").agg(F.min("rank").alias("first"))
    differing = written(join_spread(differing, spans, ["anchor", "span"], "rank"), "differing_runs")
    whole = shared.filter("not differ").select("rank", "text_key", "at", "n", "first").unionByName(
        differing.select("rank", "text_key", "at", "n", "first")
    ).filter("rank > first").drop("first")
    places = differing.filter("rank = first").groupBy("rank", "text_key").agg(
        F.collect_list(F.struct("at", "n")).alias("places")
    )
    single = written(
        docs.join(places, ["rank", "text_key"]).select("rank", "text_key", "text", "places")
        .mapInArrow(lambda it: _windows(it, window), _WINDOWS), "windows",
    )
    known = single.groupBy("window", "check").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    late = join_spread(single, known.filter("first < last").drop("last"), ["window", "check"], "rank")
    late = late.filter("rank > first").select("rank", "text_key", "at", F.lit(1).alias("n"))
    return (
        whole.unionByName(late).withColumn("n", F.col("n") + (window - 1))
        .groupBy("rank", "text_key").agg(F.collect_list(F.struct("at", "n")).alias("cuts"))
    )


def remove_repeats(documents: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without the words of windows that a document with a smaller id already holds.

    Returns every input row with its own columns and two counts, ``_n_words``
    and ``_n_removed``. Passages are cut out of the text as it stands, so the
    rest keeps its line breaks and indentation, and a text that loses nothing
    comes back unchanged, a null text as null. Rows without an id rank last;
    rows with equal ids never repeat each other. Columns named like the counts
    are replaced.
    """
    documents = documents.drop("_n_words", "_n_removed")
    base = documents.select(
        *[F.col(f"`{c}`") for c in documents.columns if c != text_column],
        id_rank(id_column).alias("_rank"), F.xxhash64(text_column).alias("_text_key"),
        F.col(text_column).alias("_text"),
    )
    keyed = documents.select(
        id_rank(id_column).alias("rank"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text")
    )
    cuts = repeated_words(keyed, window).select(
        F.col("rank").alias("_rank"), F.col("text_key").alias("_text_key"), F.col("cuts").alias("_cuts")
    )
    rows = base.join(cuts, ["_rank", "_text_key"], "left").drop("_rank", "_text_key")
    kept = [f for f in rows.schema.fields if f.name not in ("_text", "_cuts")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "_text string, _n_words long, _n_removed long"])
    return rows.mapInArrow(_cut, schema).withColumnRenamed("_text", text_column)


def _runs(batches: Iterator[pa.RecordBatch], window: int, anchor_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rank, key = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("rank", "text_key"))
        for row, at, n, anchor, span in joined(_text_runs(batch.column("text"), window, anchor_words)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (rank[row], key[row], at.astype(np.int32), n.astype(np.int32), signed(anchor), signed(span))],
                names=["rank", "text_key", "at", "n", "anchor", "span"],
            )


def _text_runs(texts: pa.Array, window: int, anchor_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per text with a window: its row, and the runs' first windows, lengths, anchors and hashes."""
    for row, words in enumerate(word_hashes(texts)):
        if len(words) < window:
            continue
        ranges = Ranges(words)
        low = _sliding_min(ranges.windows(anchor_words), window - anchor_words + 1)
        at = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
        stop = np.concatenate([at[1:], [len(low)]])
        yield np.full(len(at), row), at, stop - at, low[at], ranges.hash(at, stop + (window - 1))


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[: len(x) - (size - width)], x[size - width :]) if size > width else x


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rank, key = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("rank", "text_key"))
        for row, at, hashes, check in joined(_text_windows(batch.column("text"), batch.column("places"), window)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (rank[row], key[row], at.astype(np.int32), signed(hashes), signed(check))],
                names=["rank", "text_key", "at", "window", "check"],
            )


def _text_windows(texts: pa.Array, places: pa.Array, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per text, its row and the places of its windows, each with two hashes."""
    for row, (words, runs) in enumerate(zip(word_hashes(texts), places, strict=True)):
        at = np.unique(np.concatenate([np.arange(p["at"], p["at"] + p["n"]) for p in runs.as_py()]))
        check = Ranges(words ^ (words >> np.uint64(17))).hash(at, at + window)
        yield np.full(len(at), row), at, Ranges(words).hash(at, at + window), check


def _without(text: bytes, words: list[tuple[int, int]], gone: np.ndarray) -> bytes:
    """The text without the words marked ``gone``.

    Of the white space before and after a passage, that after it stays, or that
    before it if only this one breaks the line.
    """
    if gone.all():
        return b""
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
    kept, at = [], 0
    for first, stop in zip(edges[::2], edges[1::2], strict=True):
        start = words[first - 1][1] if first else 0
        end = words[stop][0] if stop < len(words) else len(text)
        before, after = text[start : words[first][0]], text[words[stop - 1][1] : end]
        if stop < len(words) and (not first or (b"\n" in before and b"\n" not in after)):
            after = before
        kept += [text[at:start], after]
        at = end
    return b"".join([*kept, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, total, removed = [], [], []
        for text, cuts in zip(batch.column("_text").to_pylist(), batch.column("_cuts").to_pylist(), strict=True):
            data = (text or "").encode()
            n_removed = 0
            if cuts:
                words = [m.span() for m in _WORD.finditer(data)]
                total.append(len(words))
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                for cut in cuts:
                    edges[cut["at"]] += 1
                    edges[cut["at"] + cut["n"]] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                n_removed = int(gone.sum())
                text = _without(data, words, gone).decode()
            else:
                total.append(len(data.split()))
            removed.append(n_removed)
            kept.append(text)
        names = [c for c in batch.schema.names if c not in ("_text", "_cuts")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            names=[*names, "_text", "_n_words", "_n_removed"],
        )
