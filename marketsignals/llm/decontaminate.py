"""Passages of test items in training documents, by rare words and local alignment.

A benchmark's score means little if its items stood in the training text, perhaps
edited. A passage that scores half of what the whole item would must have half of the item's words, so it has one of
any larger half. Each item's seeds are therefore just so many of its words, those that are rarest in the corpus, and no edit can
hide a passage from them. Where a document has a seed, the passage around it is aligned with the item by the Smith-Waterman
method, which scores the best common stretch and forgives changed, missing and added words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.windows import word_bounds, word_codes

#: Shorter items say too little to tell a leak from chance.
LEAST_WORDS = 3
#: Least score of a leak: 1 is a whole item word for word, and a changed word costs one and a half words.
LEAST_SCORE = 0.5
MATCH, CHANGE, GAP = 2, -1, -1
#: What a word without a match costs at least.
MISS = max(CHANGE, GAP)
#: Test items are sent to all tasks in blocks of about so many bytes.
BLOCK_BYTES = 4_000_000


def words_of(text: str | None) -> np.ndarray:
    """Codes of a text's words; A-Z count as lower case."""
    data = (text or "").encode().lower()
    return word_codes(data, *word_bounds(data))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Score of the best local alignment, and the lengths of item and passage up to its end."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best = np.zeros(len(passage) + 1, np.int64), (0, 0, 0)
    for i, word in enumerate(item):
        new = np.maximum(row + GAP, 0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, CHANGE), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps  # words of the passage that the item lacks
        if row.max() > best[0]:
            best = int(row.max()), i + 1, int(row.argmax())
    return best


def best_sum(gains: np.ndarray) -> int:
    """Largest sum of neighbouring values, or 0."""
    sums = np.r_[0, np.cumsum(gains)]
    return int((sums - np.minimum.accumulate(sums)).max())


def most_score(known: set[int], passage: list[int]) -> int:
    """A bound on the score of any alignment: all words that the item has match, all others cost."""
    best = now = 0
    for word in passage:  # most passages have a few dozen words, too few for NumPy to pay off
        if word in known:
            now += MATCH
            if now > best:
                best = now
        elif now:
            now = now + MISS if now > -MISS else 0
    return best


class Seeds:
    """Words of a block of items, to look up in documents."""

    def __init__(self, items: list[np.ndarray], least_words: int = LEAST_WORDS):
        sizes = [len(x) if len(x) >= least_words else 0 for x in items]
        self.item = np.repeat(np.arange(len(items)), sizes)
        self.place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])
        self._index(np.concatenate([np.zeros(0, np.uint64), *(x[:size] for x, size in zip(items, sizes))]))

    def _index(self, words: np.ndarray) -> None:
        order = np.argsort(words, kind="stable")
        self.item, self.place = self.item[order], self.place[order]
        self.words, self.first = np.unique(words[order], return_index=True)
        self.first = np.r_[self.first, len(words)]
        self.likely = np.zeros(1 << 20, bool)  # most words of a document are ruled out by this alone
        self.likely[self.words >> np.uint64(44)] = True

    def found(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in a document at which a seed stands, and which."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.likely[words >> np.uint64(44)])
        which = np.minimum(np.searchsorted(self.words, words[at]), len(self.words) - 1)
        right = self.words[which] == words[at]
        return at[right], which[right]

    def rarest(self, counts: np.ndarray, least_score: float) -> None:
        """Keep each item's rarest words, given how often the corpus has each: so many
        that the others are too few for ``least_score``."""
        words, often = (np.repeat(x, np.diff(self.first)) for x in (self.words, counts))
        order = np.lexsort((self.place, often, self.item))
        item, sizes = self.item[order], np.bincount(self.item)
        before = np.cumsum(sizes) - sizes
        matches = np.maximum(np.ceil(least_score * sizes - 1e-6), 1)  # that a leak has at least
        kept = order[np.arange(len(order)) - before[item] <= (sizes - matches)[item]]
        self.item, self.place = self.item[kept], self.place[kept]
        # Even if all other words match, a document needs so many of an item's seeds.
        gains = np.full(len(order), MATCH)
        gains[before[self.item] + self.place] = MISS
        others = np.array([best_sum(x) for x in np.split(gains, before[1:])])
        self.enough = np.maximum(np.ceil((MATCH * least_score * sizes - others) / (MATCH - MISS) - 1e-6), 1).astype(np.int64)
        self.slack = (MATCH * np.maximum(1 - least_score, 0) * sizes / -GAP).astype(np.int64) + 1  # more added or missing words would cost too much
        self._index(words[kept])

    def near(self, words: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Items of which a document has enough seeds near each other, and where each would start by the first of them."""
        at, which = self.found(words)
        times = self.first[which + 1] - self.first[which]
        seed = np.repeat(self.first[which] - np.cumsum(times) + times, times) + np.arange(times.sum())
        items, starts = self.item[seed], np.repeat(at, times) - self.place[seed]
        order = np.lexsort((starts, items))
        items, starts = items[order], starts[order]
        # The last of enough seeds, counted from each one, belongs to the same item and isn't far away.
        last = np.arange(len(items)) + self.enough[items] - 1
        inside = np.flatnonzero(last < len(items))
        last = last[inside]
        close = inside[(items[last] == items[inside]) & (starts[last] - starts[inside] <= self.slack[items[inside]])]
        found, first = np.unique(items[close], return_index=True)
        for item, places in zip(found.tolist(), np.split(starts[close], first[1:])):
            yield item, places.tolist()


def _leaks(words: np.ndarray, seeds: Seeds, items: list[np.ndarray], least_score: float) -> Iterator[tuple[int, float, int, int]]:
    """(item, score, first word, end) of each item's best passage in a document."""
    for which, places in seeds.near(words):
        item, best = items[which], None
        known = set(item.tolist())
        whole = MATCH * len(item)
        slack = int(seeds.slack[which])
        reach = len(item) + slack
        cuts = [0, *(k for k in range(1, len(places)) if places[k] - slack > places[k - 1] + reach), len(places)]
        for first, end in zip(cuts, cuts[1:]):
            lo = max(0, places[first] - slack)
            passage = words[lo:places[end - 1] + reach]
            if most_score(known, passage.tolist()) / whole < least_score:
                continue
            score, i, j = align(item, passage)
            share = score / whole
            if share >= least_score and (best is None or share > best[0]):
                back = align(item[:i][::-1], passage[:j][::-1])[2]
                best = share, lo + j - back, lo + j
        if best:
            yield which, *best


def _blocks(docs: DataFrame, items: DataFrame, text_col: str, item_col: str, item_text_col: str, least_score: float, least_words: int) -> Iterator[Broadcast]:
    """Seeds, texts and ids of the items, in blocks that fit into every task."""
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    tests = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    blocks = max(1, math.ceil((tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        words = [words_of(row.text) for row in rows]
        seeds = Seeds(words, least_words)
        seeds.rarest(_counts(texts, seeds), least_score)
        yield docs.sparkSession.sparkContext.broadcast((seeds, words, [row.item_id for row in rows]))


def _counts(texts: DataFrame, seeds: Seeds) -> np.ndarray:
    """How often the corpus has each seed."""
    everywhere = texts.sparkSession.sparkContext.broadcast(seeds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(everywhere.value.words), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(total, everywhere.value.found(words_of(text))[1], 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["seed", "n"])

    counts = np.zeros(len(seeds.words), np.int64)
    for seed, n in texts.mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n")).collect():
        counts[seed] = n
    return counts


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word): the best passage for each
    document and test item that scores ``least_score`` or more.

    Items of fewer than ``least_words`` words, empty and null ones are never found; equal items are each reported. Rows
    that repeat a document are each reported. Ids are integers and may be null. No items or no documents give an empty result.
    """
    texts, found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")), None
    for shared in _blocks(docs, items, text_col, item_col, item_text_col, least_score, least_words):
        part = texts.mapInArrow(_search(shared, least_score), "doc_id long, item_id long, score double, first_word long, end_word long")
        found = part if found is None else found.union(part)
    return found


def _search(shared: Broadcast, least_score: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, items, ids = shared.value
        for batch in batches:
            rows = [(doc, ids[which], *rest) for doc, text in zip(*(c.to_pylist() for c in batch.columns))
                    for which, *rest in _leaks(words_of(text), seeds, items, least_score)]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "item_id", "score", "first_word", "end_word"])
    return search


def without_leaks(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of a test item. Each row is judged by itself, whatever its id; null and empty texts stay."""
    kept = docs
    for shared in _blocks(docs, items, text_col, item_col, item_text_col, least_score, least_words):
        kept = kept.where(_is_clean(shared, least_score)(F.col(text_col).cast("string")))
    return kept


def _is_clean(shared: Broadcast, least_score: float):
    @F.arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        seeds, items, _ = shared.value
        return pa.array([next(_leaks(words_of(text), seeds, items, least_score), None) is None for text in texts.to_pylist()], pa.bool_())
    return is_clean
