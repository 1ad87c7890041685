"""Toxicity scores from two Kneser-Ney letter models, one of toxic and one of ordinary documents.

Each model predicts a word's letters from the five before them. Where a class
has seen a context too rarely, both fall back on the same shorter contexts,
counted over both classes, so only what truly differs between them moves a
score; misspelt and inflected insults count by the letters they share. The two
log-likelihoods are compared per word, over the whole text and over every run
of its words, so both toxicity spread thinly over a document and a single toxic
passage count. A long text holds more runs that look telling by chance, which
is taken off.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clotwatch.llm.tables import written
from clotwatch.llm.words import mix

ORDER = 6
_DISCOUNT = 0.75
#: Weight of the shared counts in letters, so that a class must see a rare context often to differ from the other.
_STRENGTH = 10
_CACHED = 100_000
_WORDS_AT_ONCE = 100_000
_BASE = np.uint64(0x9E3779B97F4A7C55)
#: Where the curves of whole texts and of runs lie if no documents are left to place them.
_DEFAULT_MIDDLES = (1.0, 3.0)
_SLOPES = (80.0, 8.0)


def letter_grams(word: str) -> list[str]:
    """Each letter of the word and its end, with up to five letters before it."""
    s = f"\x02{word}\x03"
    return [s[max(0, i - ORDER + 1) : i + 1] for i in range(1, len(s))]


class LetterModels:
    """Log-likelihood ratios of words under the toxic and the ordinary model.

    Each letter gram's ratio is worked out once and kept under its hash in a
    sorted array, so workers hold 16 bytes a gram instead of all counts.
    """

    def __init__(self, counts: dict[str, tuple[int, int]]):
        """``counts``: how often each letter gram occurs in ordinary and in toxic documents."""
        contexts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        for gram, (ordinary, toxic) in counts.items():
            c = contexts[gram[:-1]]
            c[0] += ordinary
            c[1] += toxic
            c[2] += ordinary > 0
            c[3] += toxic > 0
        shared = _SharedCounts(counts)

        def ratio(seen: tuple[int, int], context: list[int], back: float) -> float:
            chances = [
                (max(count - _DISCOUNT, 0) + (_STRENGTH + _DISCOUNT * kinds) * back) / (_STRENGTH + total)
                for count, total, kinds in zip(seen, context[:2], context[2:], strict=True)
            ]
            return math.log(chances[1] / chances[0])

        self._seen = _Table({g: ratio(n, contexts[g[:-1]], shared.chance(g[1:])) for g, n in counts.items()})
        # For a letter that neither class has seen after a context, the shared chance cancels out.
        self._unseen = _Table({c: ratio((0, 0), n, 1.0) for c, n in contexts.items()})
        self._words: dict[str, float] = {}

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text, the mean log P(word | toxic) - log P(word | ordinary) of all words, and that of the most toxic run; 0 without words."""
        found = np.zeros((len(texts), 2))
        held: list[list[str]] = []
        count = 0
        for row, text in enumerate(texts, 1):
            held.append((text.as_py() or "").lower().split())
            count += len(held[-1])
            if count >= _WORDS_AT_ONCE or row == len(texts):
                self._learn(held)
                for at, words in enumerate(held, row - len(held)):
                    if words:
                        ratios = np.fromiter(map(self._words.__getitem__, words), dtype=float, count=len(words))
                        found[at] = ratios.mean(), most_toxic_run(ratios)
                held, count = [], 0
        return found

    def _learn(self, texts: list[list[str]]) -> None:
        """Work out the ratios of all words of the texts that are not known yet."""
        if len(self._words) > _CACHED:
            self._words.clear()
        for words in batched(set().union(*texts).difference(self._words), _WORDS_AT_ONCE):
            self._words.update(zip(words, self._word_ratios(words).tolist(), strict=True))

    def _word_ratios(self, words: Sequence[str]) -> np.ndarray:
        letters, place = _spelt([f"\x02{w}\x03" for w in words])
        ratios = self._seen.get(_hashes(letters, place, ORDER))
        new = np.flatnonzero(np.isnan(ratios) & (place > 0))
        ratios[new] = self._unseen.get(_hashes(letters, place, ORDER - 1)[new - 1])
        starts = np.flatnonzero(place == 0)
        ratios[starts] = 0
        return np.add.reduceat(np.nan_to_num(ratios), starts)


class _SharedCounts:
    """Kneser-Ney chances of letters after shorter contexts, counted over both classes."""

    def __init__(self, grams: Iterable[str]):
        self.letters = 1 + len({g[-1] for g in grams})
        self.shared: Counter[str] = Counter()
        grams = list(grams)
        while grams:
            shorter = Counter(g[1:] for g in grams if len(g) > 1)
            self.shared.update(shorter)
            grams = list(shorter)
        self.followers: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for gram, n in self.shared.items():
            f = self.followers[gram[:-1]]
            f[0] += n
            f[1] += 1
        self.chance = lru_cache(None)(self._chance)

    def _chance(self, gram: str) -> float:
        """The last letter's probability after the others, from the distinct letters before them."""
        back = self.chance(gram[1:]) if len(gram) > 1 else 1 / self.letters
        if not gram or gram[:-1] not in self.followers:
            return back
        total, kinds = self.followers[gram[:-1]]
        return (max(self.shared.get(gram, 0) - _DISCOUNT, 0) + _DISCOUNT * kinds * back) / total


class _Table:
    """Numbers by letter gram, as sorted arrays of hashes and values."""

    def __init__(self, values: dict[str, float]):
        letters, place = _spelt(values)
        keys = _hashes(letters, place, ORDER)[np.append(place[1:] == 0, True)[: len(place)]]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = np.fromiter(values.values(), dtype=float, count=len(values))[order]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of the grams with these hashes, NaN for those without one."""
        if not len(self._keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(self._keys.searchsorted(keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._values[at], np.nan)


def _spelt(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, none of them empty, and each one's place in its word."""
    words = list(words)
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    return letters, np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _hashes(letters: np.ndarray, place: np.ndarray, most: int) -> np.ndarray:
    """For each letter, a hash of it and those before it in its word, ``most`` letters in all."""
    values = letters.astype(np.uint64) + np.uint64(1)
    found = values.copy()
    for back in range(1, most):
        values = values[:-1] * _BASE
        found[back:] += values * (place[back:] >= back)
    return mix(found)


def most_toxic_run(ratios: np.ndarray) -> float:
    """The largest (sum - log n) / (length + 1) of all runs of the ``n`` ratios.

    The logarithm is the price of choosing among n places; the added word keeps
    a run of one word from outweighing longer ones. A run beats a known value if
    its sum less that value per word is larger, so each pass finds a better run
    in linear time, until none is left.
    """
    price = math.log(len(ratios))
    sums, at = np.concatenate([[0.0], np.cumsum(ratios)]), np.arange(len(ratios) + 1)
    best, found = -math.inf, (sums[-1] - price) / (len(ratios) + 1)
    while found > best + 1e-9:
        best = found
        left = sums - best * at
        stop = int(np.argmax(left[1:] - np.minimum.accumulate(left[:-1]))) + 1
        start = int(np.argmin(left[:stop]))
        found = (sums[stop] - sums[start] - price) / (stop - start + 1)
    return float(best)


@dataclass(frozen=True)
class ToxicityModel:
    """Both letter models, and the middles of the logistic curves that turn the evidence of whole texts and of runs into scores."""

    models: LetterModels
    middles: tuple[float, float]


def train(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", documents_per_class: int = 2000,
) -> ToxicityModel:
    """Learn both models from labelled documents.

    At most ``documents_per_class`` toxic and as many ordinary documents are
    used, chosen by a hash of their id, so the model's size does not grow with
    the corpus. Letters are counted on three quarters of them; the rest places
    the scores' curves. Rows with a null id or label are not used. Without
    documents of both classes every score is 0.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
    known = known.filter("id is not null and toxic in (0, 1)")
    order = F.xxhash64("id")
    sample = [known.filter(F.col("toxic") == c).orderBy(order, "id").limit(documents_per_class) for c in (0, 1)]
    chosen = sample[0].unionByName(sample[1]).withColumn("held", F.pmod(F.shiftright(order, 7), F.lit(4)) == 0)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # At most two ids per documents_per_class.
    rows = written(texts.join(F.broadcast(chosen), "id").select("text", "toxic", "held"), "toxicity_sample")
    grams = rows.filter("not held").select("text", "toxic").mapInArrow(
        _count_grams, "gram string, ordinary long, toxic long"
    ).groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    counts = {r.gram: (r.ordinary, r.toxic) for r in grams.toLocalIterator()}
    models = LetterModels(counts)
    held = rows.filter("held").select("text", "toxic").mapInArrow(_evidence(rows, models), "toxic int, whole double, run double")
    found = held.collect()
    ordinary, toxic = ([r for r in found if r.toxic == c] for c in (0, 1))
    if not ordinary or not toxic:
        return ToxicityModel(models, _DEFAULT_MIDDLES if counts else (math.inf, math.inf))
    run = _best_limit([r.run for r in ordinary], [r.run for r in toxic])
    # Whole texts are judged for what no single run gives away.
    whole = _best_limit([r.whole for r in ordinary], [r.whole for r in toxic if r.run < run])
    return ToxicityModel(models, (whole, run))


def _best_limit(ordinary: list[float], toxic: list[float]) -> float:
    """The evidence that parts the classes best, a wrongly accused document counting three times."""
    evidence = np.array(sorted({*ordinary, *toxic}))
    limits = np.concatenate([evidence[:1] - 1, (evidence[1:] + evidence[:-1]) / 2, evidence[-1:] + 1])
    accused = len(ordinary) - np.searchsorted(np.sort(ordinary), limits)
    missed = np.searchsorted(np.sort(toxic), limits)
    cost = 3 * accused + missed
    best = limits[cost == cost.min()]
    return float((best[0] + best[-1]) / 2)


def score_documents(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Every document with its columns and ``toxicity``, a score from 0 to 1 over its whole text.

    Null and empty texts score as texts without toxic words, repeated rows each
    by itself. A column named toxicity is replaced.
    """
    documents = documents.drop("toxicity")
    fields = documents.schema.fields
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "toxicity double"])
    return documents.mapInArrow(_scores(documents, model, text_column), schema)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for batch in batches:
        words: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
            words[toxic.as_py()].update((text.as_py() or "").lower().split())
        for own, seen in zip(counts, words, strict=True):
            for word, n in seen.items():
                for gram in letter_grams(word):
                    own[gram] += n
    grams = list(counts[0] | counts[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(grams, pa.string()), *(pa.array([c[g] for g in grams], pa.int64()) for c in counts)],
        names=["gram", "ordinary", "toxic"],
    )


def _evidence(frame: DataFrame, models: LetterModels):
    sent = frame.sparkSession.sparkContext.broadcast(models)  # as large as the training sample allows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = sent.value
        for batch in batches:
            found = models.evidence(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, found.T.copy())], names=["toxic", "whole", "run"])

    return run


def _scores(frame: DataFrame, model: ToxicityModel, text_column: str):
    sent = frame.sparkSession.sparkContext.broadcast(model.models)  # as large as the training sample allows
    middles = model.middles

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = sent.value
        for batch in batches:
            found = models.evidence(batch.column(batch.schema.names.index(text_column)))
            above = ((found - middles) * _SLOPES).max(axis=1)
            scores = 1 / (1 + np.exp(np.clip(-above, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "toxicity"])

    return run
