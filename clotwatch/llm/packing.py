"""Packing token sequences: cutting stock by column generation over a histogram of lengths.

Each document's tokens are cut into full sequences and one shorter tail. How
many pieces have each length is all the planner needs: at most as many numbers
as a sequence has tokens, whatever the size of the corpus. A linear program
chooses patterns (which lengths share a sequence) and how often to use them; a
knapsack over the program's prices finds each new pattern. Rounded patterns
then take the pieces of each length by their rank. Lengths are planned in steps
of a few tokens, rounded up, which keeps the program small.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clotwatch.llm.tables import written

_PIECES = "id {}, start long, length int, steps int, ids_crc32 long, doc_tokens long, part int, place long"
_CACHED_WORDS = 400_000
#: How byte-level vocabularies write the bytes that have no letter or sign of their own.
_BYTES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
_BLANK = chr(_BYTES[32])
#: Characters that all Unicode versions sort alike into letters, digits, white space and others; "_" is left out.
_PLAIN = re.compile("[\\t\\n\\r -^`-~\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u052f\u2010-\u2027\u2030-\u205e]*")
#: How byte-level vocabularies part such characters; no token crosses two parts.
_PARTS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d]+| ?\d+| ?[^\s\w]+|\s+(?!\S)|\s+")
_LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")


class _Remembered(dict):
    """Token ids by text, found when first asked for; once they are too many, those not asked for lately are forgotten."""

    def __init__(self, find: Callable[[str], bytes]):
        self._find = find
        self._older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self._older.get(text) or self._find(text)
        if len(self) >= _CACHED_WORDS:
            self._older = self.copy()
            self.clear()
        self[text] = ids
        return ids


class Encoder:
    """Token ids as little-endian bytes, remembering the words it has seen.

    Byte-level vocabularies split a text at least before every single blank
    between two words, so each word with its blank can be encoded on its own.
    A new word is put together from its parts, such as letters and the full
    stop behind them, most of which are known.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokens = self._tokenizer.model.tokenize
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._parts, self._words = _Remembered(self._part), _Remembered(self._word)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _part(self, part: str) -> bytes:
        return self._packed(part.encode().decode("latin-1").translate(_BYTES))

    def _packed(self, part: str) -> bytes:
        tokens = self._tokens(part)
        return pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _ids(self, text: str) -> bytes:
        if _PLAIN.fullmatch(text):
            return b"".join(map(self._parts.__getitem__, _PARTS.findall(text)))
        return self._whole(text)

    def _word(self, word: str) -> bytes:
        """The ids of a word and the blank before it."""
        if word.isascii() and word.isalpha():
            return self._packed(_BLANK + word)
        if not word or word[0].isspace() or word[-1].isspace():
            raise KeyError(word)  # blanks beside other white space belong together
        if not _PLAIN.fullmatch(word):
            return self._whole(" " + word)
        first, *rest = _PARTS.findall(" " + word)
        if not rest:
            return self._part(first)
        return self._words[first[1:]] + b"".join(map(self._parts.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return self._whole(text)
        first, *rest = text.split(" ")
        try:
            if not first[-1:].isspace():
                return self._ids(first) + b"".join(map(self._words.__getitem__, rest))
        except KeyError:
            pass
        first, *rest = _LONE_BLANK.split(text)
        return self._ids(first) + b"".join([self._ids(" " + word) for word in rest])


class _SharedEncoder:
    """An encoder for the tasks of one job.

    As the value of a broadcast it lives while a worker runs this job's tasks.
    The words it remembers take no memory from the jobs that follow.
    """

    def __init__(self, path: str):
        self._path = path

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self._path)


def pack_documents(
    documents: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, id_column: str = "doc_id",
    text_column: str = "text", step: int = 8,
) -> DataFrame:
    """Pack every document's tokens, each followed by ``end_id``, into sequences of at most ``length``.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    ``step`` is the unit in which lengths are planned; it should divide ``length``.
    Returns one row per piece: the id, start, length, ids_crc32 (of its ids as
    unsigned little-endian 32-bit numbers), doc_tokens, sequence_id and offset.
    Null and empty texts are the end id alone. Rows with null or equal ids are
    packed like any others; an empty table gives an empty result.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(_SharedEncoder(tokenizer))
    pieces = written(
        texts.mapInArrow(lambda it: _cut(it, shared.value.encoder, length, end_id, step), _PIECES.format(kind)), "pieces"
    )
    counts = pieces.groupBy("steps", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("steps").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("steps", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    histogram = {r.steps: r.n for r in counts.groupBy("steps").agg(F.sum("n").alias("n")).collect()}
    # The slots are bounded by the sequence length, not by the corpus.
    slots = F.broadcast(documents.sparkSession.createDataFrame(
        plan_slots(histogram, length // step), "size int, first long, stop long, each long, sequence long, shift int"
    ))
    ranked = pieces.join(starts, ["steps", "part"]).withColumn("rank", F.col("place") + F.col("before"))
    inside = (F.col("steps") == F.col("size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("stop"))
    nth = F.col("rank") - F.col("first")
    packed = ranked.join(slots, inside).withColumns({
        "sequence_id": F.col("sequence") + F.floor(nth / F.col("each")), "slot": F.col("shift") + nth % F.col("each"),
    })
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return packed.select(
        F.col("id").alias(id_column), "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"),
    )


def _cut(batches: Iterator[pa.RecordBatch], encoder: Encoder, length: int, end_id: int, step: int) -> Iterator[pa.RecordBatch]:
    """Full sequences from the start of each document, then its tail; ``place`` counts a task's pieces of one size."""
    part, seen, end = TaskContext.get().partitionId(), Counter(), np.uint32(end_id).tobytes()
    for batch in batches:
        rows = []
        for i, text in enumerate(batch.column("text")):
            ids = encoder.encode(text.as_py() or "") + end
            total = len(ids) // 4
            for start in range(0, total, length):
                piece = ids[4 * start : 4 * (start + length)]
                n = len(piece) // 4
                steps = -(-n // step)
                rows.append((i, start, n, steps, zlib.crc32(piece), total, part, seen[steps]))
                seen[steps] += 1
        if rows:
            row, start, n, steps, crc, total, parts, place = (np.array(c) for c in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), *(pa.array(c.astype(t)) for c, t in (
                    (start, "i8"), (n, "i4"), (steps, "i4"), (crc, "i8"), (total, "i8"), (parts, "i4"), (place, "i8")))],
                names=["id", "start", "length", "steps", "ids_crc32", "doc_tokens", "part", "place"],
            )


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each size go.

    Each row says: pieces of ``size`` ranked from ``first`` to before ``stop``
    fill sequences from number ``sequence`` on, ``each`` to a sequence, after
    ``shift`` other pieces.
    """
    taken: Counter[int] = Counter()
    slots, sequence = [], 0
    for pattern, times in packing_patterns(histogram, capacity):
        shift = 0
        for size, each in sorted(pattern.items(), reverse=True):
            slots.append((size, taken[size], taken[size] + each * times, each, sequence, shift))
            taken[size] += each * times
            shift += each
        sequence += times
    return slots


def packing_patterns(histogram: dict[int, int], capacity: int, gap: float = 0.001) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each length in one sequence) and how often to use each, covering every piece once.

    Stops when the program is within ``gap`` of its bound. Patterns are used as
    often as their rounded-down share; what is left is packed largest first.
    """
    full = histogram.get(capacity, 0)
    sizes = np.array(sorted(s for s, n in histogram.items() if n and s < capacity), dtype=np.int64)
    found = [({capacity: 1}, full)] if full else []
    if not len(sizes):
        return found
    left = np.array([histogram[s] for s in sizes.tolist()], dtype=np.int64)
    for pattern, share in _linear_program(sizes, left.astype(float), capacity, gap):
        used = np.flatnonzero(pattern)
        times = min(int(share + 1e-6), int((left[used] // pattern[used]).min()))
        if times > 0:
            left[used] -= times * pattern[used]
            found.append(({int(sizes[i]): int(pattern[i]) for i in used}, times))
    while left.any():
        room, pattern = capacity, {}
        while (fit := np.flatnonzero(left[: np.searchsorted(sizes, room, "right")])).size:
            i = int(fit[-1])
            n = min(int(left[i]), room // int(sizes[i]))
            pattern[int(sizes[i])] = n
            left[i] -= n
            room -= n * int(sizes[i])
        times = 1 + min((int(left[np.searchsorted(sizes, s)]) // n for s, n in pattern.items()), default=0)
        for s, n in pattern.items():
            left[np.searchsorted(sizes, s)] -= (times - 1) * n
        found.append((pattern, times))
    return found


def _linear_program(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float) -> list[tuple[np.ndarray, float]]:
    """Fewest sequences that meet the demand when patterns may be used in fractions, by revised simplex."""
    most = capacity // sizes
    patterns = [row for row in np.diag(most)]
    inverse, share = np.diag(1.0 / most), demand / most
    while True:
        prices = inverse.sum(axis=0)
        pattern, worth = _best_pattern(sizes, prices, capacity)
        if worth <= 1 + gap:
            return list(zip(patterns, share.tolist(), strict=True))
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, share / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratio))
        share = np.maximum(share - ratio[out] * step, 0)
        share[out] = ratio[out]
        row = inverse[out] / step[out]
        step[out] = 0
        changed = np.flatnonzero(np.abs(step) > 1e-12)
        inverse[changed] -= np.outer(step[changed], row)
        inverse[out] = row
        patterns[out] = pattern


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable set of lengths that fits in one sequence (unbounded knapsack)."""
    useful = np.flatnonzero(prices > 1e-9)
    s, p = sizes[useful], prices[useful]
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    upto = np.searchsorted(s, np.arange(capacity + 1), "right").tolist()
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if k := upto[room]:
            worth = p[:k] + value[room - s[:k]]
            i = int(worth.argmax())
            if worth[i] > value[room]:
                value[room], choice[room] = worth[i], i
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[useful[choice[room]]] += 1
            room -= int(s[choice[room]])
    return pattern, float(value[capacity])
