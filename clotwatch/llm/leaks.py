"""Benchmark decontamination: BM25 over test items, with every training passage as a query.

Test items are the indexed documents. Weights are divided by the score an item
gets for its own text, so a passage's score is the share of the item it covers
and one threshold holds for all items. The lookup is block-max WAND for all
passages of a text at once: each word's largest weights in small blocks of items
bound what a block can score, and only items of blocks that can reach the
threshold are scored, so every item above it is found. A hit counts only if the
passage also holds most of both the item's question and its answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clotwatch.llm.words import Ranges, word_hashes

_K1, _B = 1.2, 0.75
_ITEMS_PER_BLOCK = 8
_PASSAGES_AT_ONCE = 256
_LEAK = pa.struct([("item_id", pa.string()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
_LEAKS = "array<struct<item_id:string,score:double,question_overlap:double,answer_overlap:double>>"


class Rows:
    """Rows of unequal length, end to end."""

    def __init__(self, row: np.ndarray, count: int):
        self.first = np.searchsorted(row, np.arange(count + 1))

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all entries of the given rows, and for each the place of its row in ``rows``."""
        sizes = self.first[rows + 1] - self.first[rows]
        shift = self.first[rows] - (np.cumsum(sizes) - sizes)
        return np.arange(sizes.sum()) + np.repeat(shift, sizes), np.repeat(np.arange(len(rows)), sizes)


class Statistics:
    """What scores need to know of all items: their number and length, and how many hold each word.

    As large as the benchmark's vocabulary.
    """

    def __init__(self):
        self.items = self.words = self.longest = 0
        self.spread: Counter[int] = Counter()

    def add(self, texts: Iterable[np.ndarray]) -> None:
        for text in texts:
            self.items += 1
            self.words += len(text)
            self.longest = max(self.longest, len(text))
            self.spread.update(np.unique(text).tolist())


class ItemIndex:
    """An inverted index of test items, or of a block of them with the ``statistics`` of all."""

    def __init__(
        self, ids: list, questions: list[str | None], answers: list[str | None], overlap_words: int = 3,
        statistics: Statistics | None = None,
    ):
        question = [w.copy() for w in word_hashes(pa.array(questions, pa.string()), lower=True)]
        answer = [w.copy() for w in word_hashes(pa.array(answers, pa.string()), lower=True)]
        for i, (q, a) in enumerate(zip(question, answer, strict=True)):
            if answers[i] is None:  # one text: its first half asks, its second half answers
                question[i], answer[i] = q[: (len(q) + 1) // 2], q[(len(q) + 1) // 2 :]
        self.ids = ids
        self.parts = [tuple(self._grams(x, overlap_words) for x in pair) for pair in zip(question, answer, strict=True)]
        texts = [np.concatenate(pair) for pair in zip(question, answer, strict=True)]
        if statistics is None:
            statistics = Statistics()
            statistics.add(texts)
        self.passage_words = 2 * max(32, statistics.longest)
        self._index(texts, statistics)

    @staticmethod
    def _grams(words: np.ndarray, size: int) -> tuple[int, np.ndarray]:
        size = min(size, len(words))
        return size, np.unique(Ranges(words).windows(size)) if size else words

    def _index(self, texts: list[np.ndarray], known: Statistics) -> None:
        counts = [Counter(t.tolist()) for t in texts]
        spread, mean = known.spread, known.words / known.items or 1.0
        rows: dict[int, list[tuple[int, float]]] = {}
        for item, (text, count) in enumerate(zip(texts, counts, strict=True)):
            weight = {
                w: np.log1p((known.items - spread[w] + 0.5) / (spread[w] + 0.5))
                * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * len(text) / mean))
                for w, n in count.items()
            }
            whole = sum(weight.values())
            for w, x in weight.items():
                rows.setdefault(w, []).append((item, x / whole))
        self.words = np.array(sorted(rows), dtype=np.uint64)
        postings = [(n, item, weight) for n, w in enumerate(self.words.tolist()) for item, weight in rows[w]]
        word, self.items, self.weights = (np.array(x) for x in zip(*postings, strict=True))
        self.postings = Rows(word, len(self.words))
        self.block_count = len(texts) // _ITEMS_PER_BLOCK + 1
        place = word * self.block_count + self.items // _ITEMS_PER_BLOCK
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        self.block_most = np.maximum.reduceat(self.weights, starts)
        self.block = place[starts] % self.block_count
        self.blocks = Rows(word[starts], len(self.words))

    def search(self, passages: np.ndarray, words: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float]]:
        """Every (passage, item, score) of at least ``threshold``, from the distinct words of each passage."""
        at, row = self.blocks.entries(words)
        bounds = np.bincount(passages[row] * self.block_count + self.block[at], self.block_most[at])
        reaches = bounds >= threshold - 1e-9
        open_passages = np.unique(np.flatnonzero(reaches) // self.block_count)
        inside = np.isin(passages, open_passages)
        passages, words = passages[inside], words[inside]
        at, row = self.postings.entries(words)
        kept = reaches[passages[row] * self.block_count + self.items[at] // _ITEMS_PER_BLOCK]
        at, row = at[kept], row[kept]
        pairs, place = np.unique(passages[row] * len(self.ids) + self.items[at], return_inverse=True)
        scores = np.bincount(place, self.weights[at], minlength=len(pairs))
        for i in np.flatnonzero(scores >= threshold).tolist():
            yield *divmod(int(pairs[i]), len(self.ids)), float(scores[i])

    def leaks(self, words: np.ndarray, threshold: float, overlap: float) -> list[dict]:
        """The items that a text holds, each with its best passage's figures."""
        number = np.searchsorted(self.words, words)
        number[number == len(self.words)] = 0
        place = np.flatnonzero(self.words[number] == words)
        # Passages overlap by half, so a word lies in the passage that begins in its half and in the one before.
        half = self.passage_words // 2
        count = max(1, -(-(len(words) - half) // half))
        passage = np.concatenate([place // half, place // half - 1])
        pairs = (passage * len(self.words) + np.tile(number[place], 2))[(passage >= 0) & (passage < count)]
        passage, number = np.divmod(np.unique(pairs), len(self.words))
        best: dict[int, dict] = {}
        for begin in range(0, count, _PASSAGES_AT_ONCE):
            low, high = np.searchsorted(passage, [begin, begin + _PASSAGES_AT_ONCE])
            if low == high:
                continue
            for found, item, score in self.search(passage[low:high] - begin, number[low:high], threshold):
                if score <= best.get(item, {"score": 0})["score"]:
                    continue
                start = (begin + found) * half
                text = Ranges(words[start : start + self.passage_words])
                shares = [
                    float(np.isin(grams, text.windows(size)).mean()) if len(grams) else 1.0
                    for size, grams in self.parts[item]
                ]
                if min(shares) >= overlap:
                    best[item] = {
                        "item_id": None if self.ids[item] is None else str(self.ids[item]), "score": score,
                        "question_overlap": shares[0], "answer_overlap": shares[1],
                    }
        return list(best.values())


def with_leaks(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.6, text_column: str = "text",
    item_column: str = "item_id", question_column: str = "text", answer_column: str | None = None,
    words_per_index: int = 500_000,
) -> DataFrame:
    """Every document with its columns and ``leaks``, the test items that its text holds.

    A leak is an item whose BM25 score for some passage reaches ``threshold``
    times the item's own, with at least ``overlap`` of the three-word sequences
    of both question and answer in that passage. Without an answer column, an
    item's first half is the question. Items without words leak nowhere; null
    and empty texts hold none. Large benchmarks are indexed in blocks of about
    ``words_per_index`` words, each sent to the workers in turn; scores rest on
    all items and do not depend on the blocks. Repeated rows are judged each by
    itself. A column named leaks is replaced.
    """
    documents = documents.drop("leaks")
    answer = F.col(answer_column) if answer_column else F.lit(None)
    items = benchmark.select(
        F.col(item_column).alias("id"), F.col(question_column).alias("question"), answer.cast("string").alias("answer")
    ).filter(r"coalesce(question, '') rlike '[^\\s]' or coalesce(answer, '') rlike '[^\\s]'")
    size = F.octet_length(F.coalesce("question", F.lit(""))) + F.octet_length(F.coalesce("answer", F.lit("")))
    blocks = (items.agg(F.sum(size)).first()[0] or 0) // (6 * words_per_index) + 1
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields), f"leaks {_LEAKS}"])
    found = documents.withColumn("leaks", F.array().cast(_LEAKS))
    statistics = Statistics()
    for row in items.toLocalIterator():
        words = word_hashes(pa.array([row.question, row.answer], pa.string()), lower=True)
        statistics.add([np.concatenate([w.copy() for w in words])])
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "question"), F.lit(blocks)) == block).collect()
        if rows:
            index = ItemIndex([r.id for r in rows], [r.question for r in rows], [r.answer for r in rows], statistics=statistics)
            sent = documents.sparkSession.sparkContext.broadcast(index)
            found = found.mapInArrow(_search(sent, text_column, threshold, overlap), schema)
    return found


def _search(sent, text_column: str, threshold: float, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        for batch in batches:
            texts = batch.column(batch.schema.names.index(text_column))
            before = batch.column(batch.num_columns - 1).to_pylist()
            found = [
                [*old, *(index.leaks(words, threshold, overlap) if len(words) else [])]
                for old, words in zip(before, word_hashes(texts, lower=True), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(_LEAK))], names=batch.schema.names)

    return run
