"""Stretches of text that occur more than once, found over a whole corpus.

Two rounds, each a Spark sort of (rank, rank, position) rows:

1. Every run of neighbouring windows is ranked by its anchor (see
   :mod:`.windows`) and then by everything the run covers. An anchor that occurs once ends
   the matter for its run. Runs that are equal as a whole are copies of each other.
2. Runs that share an anchor but differ somewhere are taken apart. Each of their windows is ranked by
   its first part and then by the part that follows, at the offset where the first ends.

Before each sort, a task compares the rows of its own texts. It sends one row for
equal ones and merges what it already knows to be repeated. A passage that stands in a third of all
documents thus sends a few rows from each task, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from marketsignals.llm.windows import (anchors, byte_codes, segments, stretch_hashes, word_bounds, word_codes)
from marketsignals.session import settled

#: ``head`` is null where a task already knows the stretch to be repeated; such rows
#: hold merged stretches, the others the starts of their first and last window. ``spot`` packs the start (31 bits), the
#: length (31) and whether the task has seen a copy (1): few columns keep shuffled rows small.
RANKED = "head long, tail long, id long, key long, spot long"

#: Texts are taken up in chunks of about so many bytes, to bound a task's memory.
CHUNK_BYTES = 8_000_000


@dataclass(frozen=True)
class Repeats:
    """What counts as repeated: equal windows of ``window`` symbols.

    ``unit`` is ``byte`` or ``word``. ``gram`` is the length of anchors. With ``keep_first`` the earliest
    occurrence (least id, then least position) is not reported.
    """

    unit: str
    window: int
    gram: int
    keep_first: bool

    def codes(self, text: bytes) -> np.ndarray:
        return byte_codes(text) if self.unit == "byte" else word_codes(text, *word_bounds(text))

    def merged(self, rows: np.ndarray) -> np.ndarray:
        """Stretches that the windows of ``rows`` cover, joined where they touch."""
        rows = rows[:, np.lexsort((rows[4], rows[3], rows[2]))]
        head, tail, id_, key, start, stop, copies = rows
        stop = stop + self.window
        new = np.r_[True, (id_[1:] != id_[:-1]) | (key[1:] != key[:-1]) | (start[1:] > stop[:-1])]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(new)] - 1
        return np.stack([head[first], tail[first], id_[first], key[first], start[first], stop[last], copies[first]])

    def ranked(self, rows: np.ndarray) -> pa.RecordBatch:
        """One row for each kind of run in a chunk, and merged rows for what repeats."""
        rows = rows[:, np.lexsort((rows[4], rows[3], rows[2], rows[1], rows[0]))]
        alike, again = np.zeros((2, rows.shape[1]), bool)
        alike[1:] = (rows[:2, 1:] == rows[:2, :-1]).all(0)
        again[1:] = alike[1:] & (rows[2:5, 1:] == rows[2:5, :-1]).all(0)  # the same row of the table, twice
        rows, alike = rows[:, ~again], alike[~again]
        first = np.flatnonzero(~alike)
        kept = rows[:, first]
        if len(first):
            kept[6] = np.maximum(np.maximum.reduceat(rows[6], first), np.diff(np.r_[first, len(alike)]))
        known = self.merged(rows[:, alike]) if alike.any() else rows[:, :0]
        both = np.concatenate([kept, known], axis=1)
        settled_rows = np.arange(both.shape[1]) >= kept.shape[1]
        both[4] = both[4] << 32 | (both[5] - both[4]) << 1 | (both[6] > 1)
        columns = [pa.array(x, mask=settled_rows if i < 2 else None) for i, x in enumerate(both[:5])]
        return pa.RecordBatch.from_arrays(columns, names=["head", "tail", "id", "key", "spot"])

    def runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """First round: the runs of all windows of (id, key, text) rows."""
        def rows_of(id_: int, key: int, text: bytes) -> Iterator[np.ndarray]:
            for at, sums in segments(self.codes(text), self.window):
                head, tail, first, last = anchors(sums, self.window, self.gram)
                yield _table(head, tail, id_, key, first + at, last + at, 1)
        return self._chunks(batches, rows_of)

    def single_windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Second round: each window of the ``open`` runs of (id, key, text, open) rows."""
        def rows_of(id_: int, key: int, text: bytes, runs: list[dict]) -> Iterator[np.ndarray]:
            codes = self.codes(text)
            runs = sorted((r["start"], r["stop"], r["copies"]) for r in runs)
            first, last, copies = np.array(runs, np.int64).T
            for at, sums in segments(codes, self.window):
                most = len(sums) - 1 - self.window
                lo, hi = np.maximum(first - at, 0), np.minimum(last - at, most)
                size = np.maximum(hi - lo + 1, 0)
                starts = np.repeat(lo - np.cumsum(size) + size, size) + np.arange(size.sum())
                head = stretch_hashes(sums, starts, starts + self.gram)
                tail = stretch_hashes(sums, starts + self.gram, starts + self.window)
                yield _table(head, tail, id_, key, starts + at, starts + at, np.repeat(copies, size))
        return self._chunks(batches, rows_of)

    def _chunks(self, batches, rows_of) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            columns = [c.cast(pa.binary()) if pa.types.is_string(c.type) else c for c in batch.columns]
            for at in range(0, batch.num_rows, 256):
                for row in zip(*(c.slice(at, 256).to_pylist() for c in columns)):
                    held.extend(rows_of(*row))
                    size += len(row[2])
                    if size >= CHUNK_BYTES:
                        yield self.ranked(np.concatenate(held, axis=1))
                        held, size = [], 0
        if held:
            yield self.ranked(np.concatenate(held, axis=1))


def _table(head, tail, id_, key, start, stop, copies) -> np.ndarray:
    rows = np.empty((7, len(head)), np.int64)
    for i, x in enumerate((head.view(np.int64), tail.view(np.int64), id_, key, start, stop, copies)):
        rows[i] = x
    return rows


def _sorted(rows: DataFrame, how: Repeats) -> DataFrame:
    """Compare ranked rows over the corpus: which are repeated, and which need a closer look."""
    place = F.coalesce("head", F.xxhash64("id", "key", "spot"))
    order = W.partitionBy(place).orderBy("tail", "id", "key", "spot")
    whole = order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)

    def like(neighbour) -> Column:
        """Whether the next row has the same ranks and another place in the corpus."""
        elsewhere = [neighbour(c).over(order) != F.col(c) for c in ("id", "key", "spot")]
        return F.coalesce((neighbour("tail").over(order) == F.col("tail")) & reduce(or_, elsewhere), F.lit(False))

    before = like(F.lag)
    twice = F.col("spot").bitwiseAND(F.lit(1)) == 1
    repeated = before if how.keep_first else before | like(F.lead) | twice
    start = F.shiftright("spot", 32)
    length = F.shiftright(F.col("spot").bitwiseAND(F.lit(0xFFFFFFFF)), 1)
    return rows.select("*", before.alias("_before"), (F.col("head").isNull() | repeated).alias("repeated"),
                       (F.first("tail").over(whole) != F.last("tail").over(whole)).alias("_mixed")) \
        .select("id", "key", start.alias("start"), (start + length + F.when(F.col("head").isNull(), 0).otherwise(how.window)).alias("stop"), "repeated",
                # One run of each kind stands for all in the second round.
                (F.col("head").isNotNull() & F.col("_mixed") & ~F.col("_before")).alias("open"))


def identity(id_col: str, text_col: str) -> tuple[Column, Column, Column]:
    """The id, key and text by which a document is known here. Null ids become distinct ones behind all
    others; the short key tells texts with the same id apart. Small numbers keep shuffled rows small."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    checksum = F.xxhash64(text)
    id_ = F.coalesce(F.col(id_col).cast("long"), F.shiftrightunsigned(checksum, 2).bitwiseOR(F.lit(1 << 62)))
    return id_, checksum.bitwiseAND(F.lit(0xFFFF)), text


def repeated_stretches(docs: DataFrame, how: Repeats, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, key, stretches), see :func:`identity`: for each text of ``docs`` with repeated windows, the stretches
    that they cover, as unordered and possibly overlapping (start, stop) pairs.

    Texts shorter than a window, empty ones and nulls have none. Null ids come last in order.
    Rows equal in id and text count as one document. Other columns are not looked at.
    """
    texts = docs.select(*(c.alias(name) for c, name in zip(identity(id_col, text_col), ("id", "key", "text"))))
    pair = F.struct("start", "stop")
    run = F.struct("start", (F.col("stop") - how.window).alias("stop"), F.when(F.col("repeated"), 2).otherwise(1).cast("long").alias("copies"))
    rough = settled(
        _sorted(texts.mapInArrow(how.runs, RANKED), how).where("repeated or open").groupBy("id", "key")
        .agg(F.collect_list(F.when(F.col("repeated"), pair)).alias("stretches"), F.collect_list(F.when(F.col("open"), run)).alias("open")))
    unsure = texts.join(rough.where(F.size("open") > 0).select("id", "key", "open"), ["id", "key"]).select("id", "key", "text", "open")
    fine = _sorted(unsure.mapInArrow(how.single_windows, RANKED), how).where("repeated") \
        .groupBy("id", "key").agg(F.collect_list(pair).alias("stretches"))
    return settled(rough.select("id", "key", "stretches").union(fine).groupBy("id", "key").agg(F.flatten(F.collect_list("stretches")).alias("stretches")))


CUT = "kept binary, n_symbols long, n_removed long, n_spans long"


def cut_repeats(docs: DataFrame, how: Repeats, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``cut``: what is left of each text without its repeated
    stretches (``kept``, as bytes), its length, the number of symbols removed, and that of maximal
    runs removed. A null text counts as an empty one."""
    found = repeated_stretches(docs, how, id_col, text_col)

    @F.pandas_udf(CUT)
    def cut(texts, starts, stops):
        import pandas as pd
        return pd.DataFrame([_without(t.encode(), a, b, how.unit) for t, a, b in zip(texts, starts, stops)],
                            columns=["kept", "n_symbols", "n_removed", "n_spans"])

    id_, key, text = identity(id_col, text_col)
    ends = F.col("_found.stretches.start"), F.col("_found.stretches.stop")
    none = F.array().cast("array<long>")
    found = found.select(F.struct("id", "key").alias("_found_in"), F.struct("stretches").alias("_found"))
    return docs.withColumn("_in", F.struct(id_.alias("id"), key.alias("key"))) \
        .join(found, F.col("_in") == F.col("_found_in"), "left") \
        .withColumn("cut", cut(text, *(F.coalesce(e, none) for e in ends))) \
        .drop("_in", "_found_in", "_found")


def _without(text: bytes, starts: np.ndarray, stops: np.ndarray, unit: str) -> tuple[bytes, int, int, int]:
    offsets = None if unit == "byte" else np.r_[word_bounds(text)[0], len(text)]
    length = len(text) if unit == "byte" else len(offsets) - 1
    if not len(starts):
        return text, length, 0, 0
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    starts, stops = starts[new], reach[np.r_[new[1:], len(reach)] - 1]
    a, b = (starts, stops) if unit == "byte" else (offsets[starts], offsets[stops])
    kept = b"".join(text[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(text)]))
    return kept, length, int((stops - starts).sum()), len(starts)
