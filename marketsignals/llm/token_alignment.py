"""Alignment of the tokens of two tokenizers, and how often two token ids meet in a corpus.

Both cut the same bytes, so their tokens correspond where they end at the same byte. Over long stretches the two agree
token by token, at a constant shift between the two indexes. Such a stretch is skipped by comparing ever longer slices of
both lists of ends in one go. Where the ends differ, a short walk finds the next common one, and the shift changes.

Counts of id pairs belong to the whole corpus. Texts are therefore handled in chunks, each with a dictionary of its pairs. Spark adds
the dictionaries up, and each chunk gets back the totals of its own pairs only, so no task ever holds all of them.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketsignals.llm import byte_bpe
from marketsignals.session import settled

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Texts are aligned in chunks of about so many characters.
CHUNK = 6_000_000
#: Longer texts are given to the piece tokenizer in parts.
PART = 200_000
#: No piece holds a blank behind another character, so a text can be split before a blank. The tokenizer puts that blank back.
SPLIT = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
#: An id pair as one number.
SHIFT = 20


def byte_values() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself where it is visible, else
    the next free one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Tokens:
    """A vocabulary by id: bytes and lengths, and how an id is written within a group and, with ``mark``, as its last."""

    def __init__(self, tokens: list[bytes], mark: str):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.inner, self.last = (np.array([f"{i}{sign}" for i in range(len(tokens))], object) for sign in (",", mark))


class ByteTokenizer(Tokens):
    """Byte-level BPE from a JSON vocabulary whose ids are in merge order."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        values = byte_values()
        known = {bytes(map(values.__getitem__, token)): i for token, i in vocabulary.items() if all(c in values for c in token)}
        special = {token for token in known if re.fullmatch(rb"<\|.*\|>", token)}
        self.ranks = b"\n".join(b"%s %d" % (base64.b64encode(token), i) for token, i in known.items() if token not in special)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in known.items():
            tokens[i] = token
        super().__init__(tokens, "|")

    def encode(self, text: str) -> np.ndarray:
        return byte_bpe.encode(" " + text, self.ranks)


class PieceTokenizer(Tokens):
    """A sentencepiece model with byte fallback."""

    def __init__(self, folder: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        super().__init__([bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces], ";")

    def encode(self, text: str) -> list[int]:
        ids, start = [], 0
        while len(text) - start > PART and (found := SPLIT.search(text, start + PART)):
            ids += self.model.encode(text[start:found.start()])
            start = found.end()
        return ids + self.model.encode(text[start:])


@lru_cache(maxsize=1)
def tokenizers(folder: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(folder), PieceTokenizer(folder)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For two rising lists with the same last value: how many entries of each lie up to each value that both have."""
    a, b = (np.ascontiguousarray(x, np.int64) for x in (a, b))
    in_a, in_b = a.tobytes(), b.tobytes()  # slices of bytes are compared in one go
    at_a, at_b = memoryview(a), memoryview(b)
    i = j = 0
    found_a, found_b, runs = [], [], []
    while i < len(a):
        first, size = i, 8
        while in_a[8 * i:8 * i + size] == in_b[8 * j:8 * j + size]:
            step = min(size // 8, len(a) - i)
            i, j, size = i + step, j + step, size * 2
            if i == len(a):
                break
        else:
            while size > 8:  # the first difference lies within the last slice
                size //= 2
                if in_a[8 * i:8 * i + size] == in_b[8 * j:8 * j + size]:
                    i, j = i + size // 8, j + size // 8
        if i > first:
            found_a.append(first + 1)
            found_b.append(first + 1 + j - i)
            runs.append(i - first)
        if i < len(a):
            x, y = at_a[i], at_b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = at_a[i]
                else:
                    j += 1
                    y = at_b[j]
            i, j = i + 1, j + 1
            found_a.append(i)
            found_b.append(j)
            runs.append(1)
    runs = np.array(runs, np.int64)
    within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    return np.repeat(np.array(found_a, np.int64), runs) + within, np.repeat(np.array(found_b, np.int64), runs) + within


def written_groups(ids_a, ids_b, groups_a, groups_b, of_a: Tokens, of_b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``a1,a2|b1;a3|b2,b3;`` in order, and how many there are up to the end of each group."""
    before_a, before_b = np.r_[0, groups_a[:-1]], np.r_[0, groups_b[:-1]]
    names_a, names_b = of_a.inner[ids_a], of_b.inner[ids_b]
    names_a[groups_a - 1] = of_a.last[ids_a[groups_a - 1]]
    names_b[groups_b - 1] = of_b.last[ids_b[groups_b - 1]]
    out = np.empty(len(ids_a) + len(ids_b), object)
    out[np.arange(len(ids_a)) + np.repeat(before_b, groups_a - before_a)] = names_a
    out[np.arange(len(ids_b)) + np.repeat(groups_a, groups_b - before_b)] = names_b
    return out, groups_a + groups_b


class Aligner:
    """Aligns chunks of texts with the two tokenizers of a folder."""

    def __init__(self, folder: str):
        self.a, self.b = tokenizers(folder)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers, or none where their bytes are not a blank and the text. Byte-level tokens always are."""
        if text:
            b = self.b.encode(text)
            if b"".join(map(self.b.tokens.__getitem__, b)) == b" " + text.encode():
                return self.a.encode(text), np.array(b, np.int32)
        return np.zeros(0, np.int32), np.zeros(0, np.int32)

    def chunk(self, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
        """Columns with a value for each text; the id pairs of the chunk, and how many links hold each.

        ``links`` holds, for each pair of a text, its place among the chunk's pairs, and then how often the text has it."""
        both = [self.tokens(text) for text in texts]
        sizes = np.array([(len(a), len(b)) for a, b in both], np.int64).reshape(-1, 2)
        last_a, last_b = np.cumsum(sizes, axis=0).T
        ids_a, ids_b = (np.concatenate(side).astype(np.int64) for side in zip(*both))
        del both
        # The texts of a chunk follow each other as one: all tokens end where a text ends.
        ends_a, ends_b = np.cumsum(self.a.sizes[ids_a]), np.cumsum(self.b.sizes[ids_b])
        groups_a, groups_b = common_ends(ends_a, ends_b)
        last_group = np.searchsorted(groups_a, last_a, "right")
        columns = {"n_a": sizes[:, 0], "n_b": sizes[:, 1], "n_groups": np.diff(last_group, prepend=0)}
        # Two tokens overlap in one stretch without an end inside, and each such stretch belongs to one pair.
        columns["n_links"] = columns["n_a"] + columns["n_b"] - columns["n_groups"]
        columns["groups_sha256"] = self.digests(ids_a, ids_b, groups_a, groups_b, last_group)
        is_end = np.zeros((2, int(ends_a[-1]) + 1 if len(ends_a) else 1), bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        at = np.flatnonzero(is_end[0] | is_end[1])
        a, b = (ids[(np.cumsum(ends, dtype=np.int32) - ends)[at]] for ids, ends in zip((ids_a, ids_b), is_end))
        text_of = np.repeat(np.arange(len(texts)), columns["n_links"])
        text_pairs, times = np.unique(text_of << 2 * SHIFT | a << SHIFT | b, return_counts=True)
        pairs, place = np.unique(text_pairs & ((1 << 2 * SHIFT) - 1), return_inverse=True)
        kind = np.uint16 if max(len(pairs), times.max(initial=0)) < 1 << 16 else np.uint32
        cuts = np.searchsorted(text_pairs >> 2 * SHIFT, np.arange(len(texts) + 1)).tolist()
        columns["links"] = [np.concatenate([place[x:y], times[x:y]]).astype(kind).tobytes() for x, y in zip(cuts, cuts[1:])]
        columns["n_pairs"] = np.diff(cuts)
        return columns, pairs, np.bincount(place, times, len(pairs)).astype(np.int64)

    def digests(self, ids_a, ids_b, groups_a, groups_b, last_group) -> list[str]:
        if not len(groups_a):
            return [""] * len(last_group)
        names, upto = written_groups(ids_a, ids_b, groups_a, groups_b, self.a, self.b)
        cuts = np.r_[0, upto][np.r_[0, last_group]].tolist()
        return [hashlib.sha256("".join(names[x:y])[:-1].encode()).hexdigest() if y > x else "" for x, y in zip(cuts, cuts[1:])]


COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _aligned(folder: str, schema: pa.Schema):
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(folder), TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def done() -> pa.RecordBatch:
            columns, pairs, times = aligner.chunk(texts)
            none = [None] * (len(texts) - 1)
            columns |= {"id": ids, "chunk": [number] * len(texts), "pairs": [pairs, *none], "times": [times, *none]}
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)

        for batch in batches:
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(id_)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= CHUNK:
                    yield done()
                    ids, texts, size, number = [], [], 0, number + 1
        if texts:
            yield done()
    return chunks


def _with_counts(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Look the counts of each text's pairs up among those of its chunk."""
    order = np.argsort(pairs["place"].to_numpy())
    total, best = pairs["total"].to_numpy()[order], pairs["is_best"].to_numpy()[order]
    found = np.zeros((2, texts.num_rows), np.int64)
    for i, (links, n) in enumerate(zip(texts["links"], texts["n_pairs"].to_pylist())):
        if n:
            data = links.as_buffer()
            place, times = np.frombuffer(data, np.uint16 if data.size == 4 * n else np.uint32).reshape(2, n).astype(np.int64)
            found[:, i] = times[best[place]].sum(), times @ total[place]
    return texts.drop_columns(["chunk", "links", "n_pairs"]).append_column("n_best", pa.array(found[0])).append_column("count_sum", pa.array(found[1]))


def align_tokenizers(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: its id, the numbers of tokens of both tokenizers, of groups and of links, a digest of the groups,
    ``n_best``, the links whose id pair is the most frequent one of the second tokenizer's id (ties included), and
    ``count_sum``, the corpus-wide counts of the id pairs of all links.

    A group lies between two neighbouring bytes at which tokens of both end. A link is a pair of tokens that share a byte. Texts
    that are null or empty, and those that a tokenizer changes, have no tokens: all numbers are 0 and the digest is empty.
    Rows that repeat a text each count. An empty table gives an empty result. ``folder`` holds both
    vocabulary files on every machine, by default the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    made = T.StructType([texts.schema["id"], *T._parse_datatype_string(
        f"chunk long, {COUNTS}, links binary, n_pairs long, pairs array<long>, times array<long>")])
    rows = settled(texts.mapInArrow(_aligned(folder, to_arrow_schema(made)), made))
    parts = rows.where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "of")) \
        .select("chunk", "place", F.col("of.pairs").alias("pair"), F.col("of.times").alias("times"))
    totals = settled(parts.groupBy("pair").agg(F.sum("times").alias("total")))
    b = F.col("pair").bitwiseAND(F.lit((1 << SHIFT) - 1))
    # One row for each id of the second vocabulary.
    most = F.broadcast(totals.groupBy(b.alias("b")).agg(F.max("total").alias("most")))
    ranked = totals.join(most, b == F.col("b")).select(F.col("pair").alias("_pair"), "total", (F.col("total") == F.col("most")).alias("is_best"))
    counted = parts.join(ranked, F.col("pair") == F.col("_pair")).select(F.col("chunk").alias("_chunk"), "place", "total", "is_best")
    result = T.StructType([texts.schema["id"], *T._parse_datatype_string(f"{COUNTS}, n_best long, count_sum long")])
    return rows.drop("pairs", "times").groupBy("chunk").cogroup(counted.groupBy("_chunk")).applyInArrow(_with_counts, result) \
        .withColumnRenamed("id", id_col)
