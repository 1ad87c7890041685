"""An interpolated modified Kneser-Ney model of any order, counted in Spark and looked up in memory-mapped arrays.

Words are numbered by the rank of their hash. A longer gram is one number, the
rank of the gram before its last word times the vocabulary's size plus that
word's rank, so all arrays are sorted and a lookup is a binary search. Every task counts its
own pairs first and ships them sorted, as differences; each part of the key
space is merged by one task and written to the shared folder. Workers map these
files into memory, so the system keeps one copy of what is used per machine and
the model may be larger than a worker's memory. What a task holds besides does
not grow with its input: it ships its counts whenever they are many.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clotwatch.llm.words import mix, signed, word_hashes
from clotwatch.sources.sinks import shared_dir

#: The token after a text's last word. Before its first word stands the rank after the last word's.
END = mix(np.array([0x656E64], dtype=np.uint64))[0]
_TOKENS_AT_ONCE = 500_000
#: A task ships its counts once it holds so many keys.
_KEYS_AT_ONCE = 500_000
#: A part of the longer grams is merged in one task, so a large corpus gets more parts.
_TOKENS_PER_PART = 4_000_000
_PACKED = "part int, keys binary, counts binary"
_WRITTEN = "part int, first long, size long, total long, ones long, twos long, threes long, fours long"
_FEW = ("ones", "twos", "threes", "fours")


@dataclass(frozen=True)
class Part:
    """A stretch of a sorted array: its smallest key, its length and its number in the folder."""

    part: int
    first: int
    size: int


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the totals the formulas need."""

    folder: str
    words: tuple[Part, ...]
    vocabulary: int
    tokens: int
    #: The arrays of pairs, of triples and so on.
    grams: tuple[tuple[Part, ...], ...] = ()
    #: By length of gram, from single words on.
    discounts: tuple[tuple[float, float, float], ...] = ()
    widths: tuple[int, ...] = ()
    word_mass: float = 0.0

    def size(self, length: int) -> int:
        """The number of distinct grams of so many words; as a rank, it stands for the start of a text."""
        return self.vocabulary if length == 1 else sum(p.size for p in self.grams[length - 2])


def local_folder(url: str) -> str:
    """The mounted path of a shared folder; mapping files into memory needs one."""
    scheme, colon, path = url.partition(":")
    if not colon:
        return url
    if scheme != "file":
        raise ValueError(f"spark.checkpoint.dir must be a mounted folder to map a model into memory, not {scheme}:")
    return "/" + path.lstrip("/")


def train(documents: DataFrame, text_column: str = "text", order: int = 3) -> Model:
    """Count the model over every document given; a word is predicted from the ``order`` - 1 before it.

    A text's tokens are its words, A-Z counted as a-z, and one end. Null and
    empty texts are an end alone. Without any document the model knows no
    token and every token is equally unlikely.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = documents.sparkSession
    folder = local_folder(shared_dir(spark, "language_model"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(text_column).alias("text"))

    spread = _spread(1 << 64, parts)
    found = texts.mapInArrow(lambda it: _pack_words(it, spread), _PACKED)
    rows = found.groupBy("part").applyInArrow(lambda t: _write_words(t, folder), _WRITTEN).collect()
    rows.sort(key=lambda r: r.part)
    words = tuple(Part(r.part, r.first, r.size) for r in rows)
    tokens, vocabulary = sum(r.total for r in rows), sum(r.size for r in rows)
    before = dict(zip((r.part for r in rows), np.cumsum([0, *(r.total for r in rows)]).tolist(), strict=False))
    model = Model(folder, words, vocabulary, tokens)
    if not tokens:
        return model
    parts = max(parts, tokens // _TOKENS_PER_PART)

    for length in range(2, order + 1):
        found = texts.mapInArrow(lambda it: _pack_grams(it, model, before, parts), _PACKED)
        rows = found.groupBy("part").applyInArrow(lambda t: _write_grams(t, folder, length), _WRITTEN).collect()
        rows.sort(key=lambda r: r.part)
        model = replace(model, grams=(*model.grams, tuple(Part(r.part, r.first, r.size) for r in rows)))
    few = [sum(r[c] for r in rows) for c in _FEW]
    found_discounts, widths = [discounts(*few)], []

    for length in range(order - 1, 0, -1):
        width = -(-(model.size(length) + 1) // parts)
        longer = [(p.part,) for p in model.grams[length - 1]]
        numbers = spark.createDataFrame(longer, "part int").repartition(len(longer), "part")
        above = widths[0] if widths else 0
        found = numbers.mapInArrow(
            lambda it: _pack_statistics(it, model, length, width, above), "part int, kind int, keys binary, counts binary"
        )
        rows = found.groupBy("part").applyInArrow(lambda t: _write_statistics(t, folder, length, width), _WRITTEN).collect()
        few = [sum(r[c] for r in rows) for c in _FEW]
        found_discounts.insert(0, discounts(*few))
        widths.insert(0, width)
    mass = float(np.dot(found_discounts[0], [few[0], few[1], vocabulary - few[0] - few[1]]))
    return replace(model, discounts=tuple(found_discounts), widths=tuple(widths), word_mass=mass)


def discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """What modified Kneser-Ney takes from counts of one, two, and three or more."""
    if not ones or not twos:
        return 0.5, 0.5, 0.5
    share = ones / (ones + 2 * twos)
    found = (1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes if threes else 1.5)
    return tuple(min(max(d, 0.05), most - 0.05) for d, most in zip(found, (1, 2, 3), strict=True))


def score_documents(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Every document's columns with n_tokens, n_known, base_score and score.

    ``score`` is the text's log10 probability under the model, ``base_score``
    that under single words counted one higher, unseen words together counting
    as one. A text's perplexity is ``10 ** (-score / n_tokens)``. Null and empty
    texts are an end alone, and repeated rows are scored each by itself, with or
    without an id. Columns of these four names are replaced.
    """
    documents = documents.drop("n_tokens", "n_known", "base_score", "score")
    fields = documents.schema.fields
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "n_tokens long, n_known long, base_score double, score double"])
    return documents.mapInArrow(lambda it: _score(it, model, text_column), schema)


def _token_blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their tokens' hashes and the number of tokens of each text."""
    for batch in batches:
        held: list[np.ndarray] = []
        first = count = 0
        for row, words in enumerate(word_hashes(batch.column(batch.schema.names.index(column)), lower=True)):
            held.append(np.append(words, END))
            count += len(words) + 1
            if count >= _TOKENS_AT_ONCE or row == batch.num_rows - 1:
                yield batch.slice(first, row + 1 - first), np.concatenate(held), np.array([len(w) for w in held])
                held, first, count = [], row + 1, 0


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    if not keys:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    key, count = key[order], np.concatenate(counts)[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[first], np.add.reduceat(count, first)


def _planes(values: np.ndarray) -> bytes:
    """The values' bytes, all lowest ones first: runs of zeros that Spark's compression removes."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _pack(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    return _planes(np.diff(keys, prepend=np.uint64(0))), _planes(counts.astype(np.uint64))


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.cumsum(_from_planes(k.as_py()), dtype=np.uint64) for k in table.column("keys")]
    return _merge(keys, [_from_planes(c.as_py()).astype(np.int64) for c in table.column("counts")])


def _spread(span: int, parts: int) -> np.ndarray:
    """The first key of each of ``parts`` equal stretches."""
    return np.array([span * i // parts for i in range(parts)], dtype=np.uint64)


def _counted(blocks: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The blocks' sorted distinct keys with their counts, handed on whenever many are held, so a key may come again."""
    keys, counts, new = [], [], 0
    for block in blocks:
        found = np.unique(block, return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
        new += len(found[0])
        if new >= _KEYS_AT_ONCE:
            merged = _merge(keys, counts)
            keys, counts, new = [merged[0]], [merged[1]], 0
            if len(merged[0]) >= _KEYS_AT_ONCE:
                keys, counts = [], []
                yield merged
    if keys:
        yield _merge(keys, counts)


def _packed(keys: np.ndarray, counts: np.ndarray, part: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per part; ``part`` never falls from key to key."""
    edges = np.flatnonzero(np.diff(part)) + 1
    rows = [(int(part[a]), *_pack(keys[a:b], counts[a:b])) for a, b in zip([0, *edges], [*edges, len(keys)]) if b > a]
    if rows:
        number, key, count = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(number, pa.int32()), pa.array(key, pa.binary()), pa.array(count, pa.binary())],
            names=["part", "keys", "counts"],
        )


def _pack_words(batches: Iterator[pa.RecordBatch], spread: np.ndarray) -> Iterator[pa.RecordBatch]:
    for keys, counts in _counted(tokens for _, tokens, _ in _token_blocks(batches, "text")):
        yield from _packed(keys, counts, np.searchsorted(spread, keys, "right") - 1)


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under a name of this attempt, then rename it, so a repeated task changes nothing."""
    os.makedirs(folder, exist_ok=True)
    own = os.path.join(folder, f"{name}.{os.getpid()}.{os.urandom(4).hex()}")
    values.tofile(own)
    os.replace(own, os.path.join(folder, name))


def _summary(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    few = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()
    first = int(signed(keys[:1])[0]) if len(keys) else 0
    row = [part, first, len(keys), int(counts.sum()), *few]
    names = [c.split()[0] for c in _WRITTEN.split(", ")]
    return pa.table([pa.array([v], pa.int64() if i else pa.int32()) for i, v in enumerate(row)], names=names)


def _write_words(table: pa.Table, folder: str) -> pa.Table:
    part = table.column("part")[0].as_py()
    keys, counts = _unpack(table)
    _save(folder, f"words.{part}", keys)
    _save(folder, f"word_counts.{part}", counts)
    _save(folder, f"word_sums.{part}", np.cumsum(counts) - counts)
    return _summary(part, keys, counts)


def _write_grams(table: pa.Table, folder: str, length: int) -> pa.Table:
    part = table.column("part")[0].as_py()
    keys, counts = _unpack(table)
    _HalfKeys.save(folder, f"grams{length}.{part}", keys)
    _SmallCounts.save(folder, f"gram_counts{length}.{part}", counts)
    return _summary(part, keys, counts)


def _mapped(folder: str, name: str, kind: type) -> np.ndarray:
    path = os.path.join(folder, name)
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, dtype=kind)


class _SmallCounts:
    """Counts of a byte each; the few that need more are listed apart by their place."""

    def __init__(self, folder: str, name: str):
        self._low = _mapped(folder, name, np.uint8)
        self._large = _mapped(folder, f"{name}.large", np.int64).reshape(2, -1)

    @staticmethod
    def save(folder: str, name: str, counts: np.ndarray) -> None:
        large = np.flatnonzero(counts >= 255)
        _save(folder, f"{name}.large", np.stack([large, counts[large].astype(np.int64)]))
        _save(folder, name, np.minimum(counts, 255).astype(np.uint8))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        found = self._low[at].astype(np.int64)
        if (more := found == 255).any():
            found[more] = self._large[1][np.searchsorted(self._large[0], at[more])]
        return found

    def all(self) -> np.ndarray:
        return self[np.arange(len(self._low))]


class _HalfKeys:
    """Sorted keys by their lower 32 bits; where the upper ones change is listed apart."""

    def __init__(self, folder: str, name: str):
        self._low = _mapped(folder, name, np.uint32)
        high = _mapped(folder, f"{name}.high", np.int64).reshape(2, -1)
        self._high, self._starts = high[0].astype(np.uint64), np.append(high[1], len(self._low))

    def __len__(self) -> int:
        return len(self._low)

    @staticmethod
    def save(folder: str, name: str, keys: np.ndarray) -> None:
        high, starts = np.unique(keys >> np.uint64(32), return_index=True)
        _save(folder, f"{name}.high", np.stack([high.astype(np.int64), starts]))
        _save(folder, name, keys.astype(np.uint32))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = self._high[np.searchsorted(self._starts, at, "right") - 1]
        return (high << np.uint64(32)) | self._low[at]

    def all(self) -> np.ndarray:
        return self[np.arange(len(self._low))]

    def searchsorted(self, keys: np.ndarray) -> np.ndarray:
        """Where each of the ``keys`` would stand: all are halved in on at once, among those with the same upper bits."""
        high, low = keys >> np.uint64(32), keys.astype(np.uint32)
        found = self._starts[np.searchsorted(self._high, high)]
        stop = self._starts[np.searchsorted(self._high, high, "right")]
        for _ in range(int((stop - found).max(initial=0)).bit_length()):
            middle = (found + stop) >> 1
            # Where the search has ended, the middle is its result, which may lie behind the last key.
            after = (self._low[np.minimum(middle, len(self._low) - 1)] < low) & (found < stop)
            found, stop = np.where(after, middle + 1, found), np.where(after, stop, middle)
        return found


class _Sorted:
    """Lookups in a sorted array that lies in several files; words keep whole keys and counts, which are hashes and large."""

    def __init__(self, folder: str, name: str, values: str, parts: tuple[Part, ...]):
        self.parts = [p for p in parts if p.size]
        self._firsts = np.array([p.first for p in self.parts], dtype=np.int64).view(np.uint64)
        self.starts = np.cumsum([0, *(p.size for p in self.parts)])
        words = name == "words"
        self.keys = [
            _mapped(folder, f"{name}.{p.part}", np.uint64) if words else _HalfKeys(folder, f"{name}.{p.part}") for p in self.parts
        ]
        self.values = [
            _mapped(folder, f"{values}.{p.part}", np.int64) if words else _SmallCounts(folder, f"{values}.{p.part}")
            for p in self.parts
        ]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank (-1 if missing) and the value (0 if missing) of each of the sorted ``keys``."""
        rank, value = np.full(len(keys), -1, dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        edges = [*np.searchsorted(keys, self._firsts).tolist(), len(keys)]
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            if b > a:
                at = np.minimum(self.keys[i].searchsorted(keys[a:b]), len(self.keys[i]) - 1)
                hit = self.keys[i][at] == keys[a:b]
                rank[a:b] = np.where(hit, at + self.starts[i], -1)
                value[a:b] = np.where(hit, self.values[i][at], 0)
        return rank, value


    def at(self, ranks: np.ndarray) -> np.ndarray:
        """The keys of the sorted ``ranks``."""
        edges = np.searchsorted(ranks, self.starts).tolist()
        return np.concatenate([k[ranks[a:b] - s] for k, s, a, b in zip(self.keys, self.starts, edges, edges[1:])])


def _sorted_grams(model: Model) -> list[_Sorted]:
    return [
        _Sorted(model.folder, f"grams{n}", f"gram_counts{n}", parts) for n, parts in enumerate(model.grams, 2)
    ]


def _find(array: _Sorted, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks and values of keys in any order."""
    distinct, place = np.unique(keys, return_inverse=True)
    rank, value = array.find(distinct)
    return rank[place], value[place]


def _before(ranks: np.ndarray, lengths: np.ndarray, start: int) -> np.ndarray:
    """The rank that stands before each token; ``start`` before a text's first."""
    before = np.empty_like(ranks)
    before[1:] = ranks[:-1]
    before[np.cumsum(lengths) - lengths] = start
    return before


def _keys(before: np.ndarray, last: np.ndarray, vocabulary: int) -> np.ndarray:
    return before.astype(np.uint64) * np.uint64(vocabulary) + last.astype(np.uint64)


def _endings(keys: np.ndarray, length: int, model: Model, grams: list[_Sorted]) -> np.ndarray:
    """The ranks of the grams that remain without their first word."""
    size = np.uint64(model.vocabulary)
    last = keys % size
    if length == 2:
        return last.astype(np.int64)
    before, place = np.unique((keys // size).astype(np.int64), return_inverse=True)
    inner = before[before < model.size(length - 1)]
    ending = np.full(len(before), model.size(length - 2), dtype=np.int64)
    ending[: len(inner)] = _endings(grams[length - 3].at(inner), length - 1, model, grams)
    return _find(grams[length - 3], _keys(ending[place], last, model.vocabulary))[0]


def _pack_grams(batches: Iterator[pa.RecordBatch], model: Model, before: dict[int, int], parts: int) -> Iterator[pa.RecordBatch]:
    """Grams one word longer than the model's longest.

    Pairs are dealt out by how many tokens come before their first word in
    rank, which keeps order and splits common words; longer grams by the rank
    of the gram before their last word.
    """
    words = _Sorted(model.folder, "words", "word_counts", model.words)
    sums = _Sorted(model.folder, "words", "word_sums", model.words).values
    grams = _sorted_grams(model)
    size = np.uint64(model.vocabulary)

    def found() -> Iterator[np.ndarray]:
        for _, tokens, lengths in _token_blocks(batches, "text"):
            last = rank = _find(words, tokens)[0]
            for length, array in enumerate(grams, 1):
                rank = _find(array, _keys(_before(rank, lengths, model.size(length)), last, model.vocabulary))[0]
            yield _keys(_before(rank, lengths, model.size(len(grams) + 1)), last, model.vocabulary)

    for keys, counts in _counted(found()):
        first = (keys // size).astype(np.int64)
        if grams:
            yield from _packed(keys, counts, first * parts // (model.size(len(grams) + 1) + 1))
            continue
        second = (keys % size) / model.vocabulary
        # The starts of texts follow all other pairs and take parts of their own.
        part = parts + np.floor(second * max(1, parts // 500)).astype(np.int64)
        edges = np.searchsorted(first, words.starts)
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            held = first[a:b] - words.starts[i]
            tokens_before = before[words.parts[i].part] + sums[i][held] + second[a:b] * words.values[i][held]
            part[a:b] = np.minimum(tokens_before / model.tokens * parts, parts - 1)
        yield from _packed(keys, counts, part)


def _pack_statistics(batches: Iterator[pa.RecordBatch], model: Model, length: int, width: int, above: int) -> Iterator[pa.RecordBatch]:
    """Per gram, from each stretch of those one word longer: 0 words before it, 1 to 3 followers seen once, twice, more often, 4 all after it.

    Only the longest grams count as often as they occur, others once for each word before them.
    """
    grams, longer = _sorted_grams(model), model.grams[length - 1]
    starts = dict(zip((p.part for p in longer), np.cumsum([0, *(p.size for p in longer)]).tolist(), strict=False))
    for batch in batches:
        for part in batch.column(0).to_pylist():
            array = _HalfKeys(model.folder, f"grams{length + 1}.{part}")
            how_often = _SmallCounts(model.folder, f"gram_counts{length + 1}.{part}")
            for start in range(0, len(array), _KEYS_AT_ONCE):
                at = np.arange(start, min(start + _KEYS_AT_ONCE, len(array)))
                keys = array[at]
                if above:
                    counts = _statistics(model.folder, length + 1, above)(starts[part] + at)[:, 0].astype(np.int64)
                else:
                    counts = how_often[at]
                first = keys // np.uint64(model.vocabulary)
                found = [np.unique(_endings(keys, length + 1, model, grams).astype(np.uint64), return_counts=True)]
                found += [np.unique(first[np.minimum(counts, 3) == n], return_counts=True) for n in (1, 2, 3)]
                found.append(_merge([first], [counts]))
                for kind, (word, n) in enumerate(found):
                    for rows in _packed(word, n, (word // np.uint64(width)).astype(np.int64)):
                        yield pa.RecordBatch.from_arrays(
                            [rows.column(0), pa.array([kind] * rows.num_rows, pa.int32()), *rows.columns[1:]],
                            names=["part", "kind", "keys", "counts"],
                        )


def _write_statistics(table: pa.Table, folder: str, length: int, width: int) -> pa.Table:
    part = table.column("part")[0].as_py()
    values = np.zeros((width, 5), dtype=np.int64)
    kinds = table.column("kind").to_numpy()
    for kind in range(5):
        keys, counts = _unpack(table.filter(pa.array(kinds == kind)))
        values[(keys - np.uint64(part * width)).astype(np.int64), kind] = counts
    _SmallCounts.save(folder, f"statistics{length}.{part}", values.ravel())
    return _summary(part, np.zeros(0, dtype=np.uint64), values[:, 0])


def _score(batches: Iterator[pa.RecordBatch], model: Model, column: str) -> Iterator[pa.RecordBatch]:
    words = _Sorted(model.folder, "words", "word_counts", model.words)
    chances = _chances(model)
    for batch, tokens, lengths in _token_blocks(batches, column):
        distinct, place = np.unique(tokens, return_inverse=True)
        rank, count = (x[place] for x in words.find(distinct))
        base = np.log10((count + 1) / (model.tokens + model.vocabulary + 1))
        chance = chances(rank, lengths)
        starts = np.cumsum(lengths) - lengths
        sums = [lengths, np.add.reduceat((count > 0).astype(np.int64), starts), *(np.add.reduceat(x, starts) for x in (base, np.log10(chance)))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array(x) for x in sums)],
            names=[*batch.schema.names, "n_tokens", "n_known", "base_score", "score"],
        )


def _statistics(folder: str, length: int, width: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function from the ranks of grams to their rows of statistics."""
    held: dict[int, _SmallCounts] = {}

    def get(ranks: np.ndarray) -> np.ndarray:
        rows = np.zeros((len(ranks), 5))
        part = ranks // width
        order = np.argsort(part, kind="stable")
        edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-2))
        for a, b in zip(edges, edges[1:]):
            at = order[a:b]
            p = int(part[at[0]])
            if p not in held:
                held[p] = _SmallCounts(folder, f"statistics{length}.{p}")
            rows[at] = held[p][(ranks[at] - p * width)[:, None] * 5 + np.arange(5)]
        return rows

    return get


def _chances(model: Model) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from word ranks and the texts' lengths to each token's interpolated probability after those before it."""
    even = 1 / (model.vocabulary + 1)
    grams = _sorted_grams(model)
    statistics = [_statistics(model.folder, n, width) for n, width in enumerate(model.widths, 1)]

    def rows_of(length: int, ranks: np.ndarray) -> np.ndarray:
        rows, known = np.zeros((len(ranks), 5)), ranks >= 0
        distinct, place = np.unique(ranks[known], return_inverse=True)
        rows[known] = statistics[length - 1](distinct)[place]
        return rows

    def run(last: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        if not grams:
            return np.full(len(last), even)
        chance = (_discounted(rows_of(1, last)[:, 0], model.discounts[0]) + model.word_mass * even) / model.size(2)
        rank = last
        for length, array in enumerate(grams, 2):
            before = _before(rank, lengths, model.size(length - 1))
            both = np.flatnonzero((last >= 0) & (before >= 0))
            rank, count = np.full(len(last), -1, dtype=np.int64), np.zeros(len(last))
            rank[both], count[both] = _find(array, _keys(before[both], last[both], model.vocabulary))
            if length <= len(grams):
                count = rows_of(length, rank)[:, 0]
            context = rows_of(length - 1, before)
            total, by = context[:, 4], model.discounts[length - 1]
            longer = (_discounted(count, by) + context[:, 1:4] @ np.array(by) * chance) / np.maximum(total, 1)
            chance = np.where(total > 0, longer, chance)
        return chance

    return run


def _discounted(count: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(count - np.array([0.0, *by])[np.minimum(count, 3).astype(np.int64)], 0)
