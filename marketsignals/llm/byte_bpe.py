"""Byte-level BPE with a local rank file, by the tiktoken library.

A text is cut by a pattern, and merges happen only within its matches. So a long text can be encoded piece by
piece if it is split where a match must start: between a character that isn't white space and a blank or line end.
No match of the pattern holds that pair, and none looks back. A very long stretch of white space offers no such place. All of it but its last
character is one match, so it is merged by itself.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions; then letters, digits or other signs with at most one blank before them; then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Characters of a text that are encoded at a time.
PIECE = 200_000
SAFE_SPLIT = re.compile(r"(?<=\S)[ \n]")
#: White space as the pattern knows it, which leaves out four control characters that Python counts.
LONG_BLANK = re.compile(rf"[^\S\x1c-\x1f]{{{PIECE // 2},}}")


def rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def ranks_of(ranks: bytes) -> dict[bytes, int]:
    """The tokens of a rank file with their ids."""
    lines = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN):
    """The tiktoken encoding of a rank file, without special tokens; built once per process."""
    import tiktoken
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks_of(ranks), special_tokens={})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """``text`` in pieces of ``size`` characters or little more, split where it is safe."""
    start = 0
    while len(text) - start > size and (found := SAFE_SPLIT.search(text, start + size)):
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def encode(text: str, ranks: bytes) -> np.ndarray:
    """Token ids of a whole text."""
    parts, start = [], 0
    for blank in LONG_BLANK.finditer(text) if len(text) > PIECE // 2 else ():
        end = blank.end() - (blank.end() < len(text))  # the last blank belongs to what follows
        parts += [(encoding(ranks), piece) for piece in pieces(text[start:blank.start()])]
        parts.append((encoding(ranks, r"\s+"), text[blank.start():end]))
        start = end
    parts += [(encoding(ranks), piece) for piece in pieces(text[start:])]
    return np.concatenate([by.encode_to_numpy(piece, disallowed_special=()) for by, piece in parts]).astype(np.int32)


def codec(spark, ranks: bytes) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions that encode texts to arrays of ids and decode such arrays to bytes.

    A null text has no ids, like an empty one. A null array decodes to no bytes. Bytes are raw: a cut array of
    ids may end within a character. The rank file's content, under a megabyte for 50,000 tokens, is sent to all tasks.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        ids = [encode(text or "", shared.value) for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))

    by_id = {rank: token.hex() for token, rank in ranks_of(ranks).items()}
    tokens = F.split(F.lit(" ".join(by_id.get(i, "") for i in range(max(by_id) + 1))), " ")

    def to_bytes(ids: Column) -> Column:
        # Not in Python: Spark would put one Python function into the other, and encode each text once more to decode it.
        found = F.transform(ids, lambda i: F.coalesce(F.get(tokens, i), F.raise_error(F.lit("no token has this id"))))
        return F.coalesce(F.unhex(F.array_join(found, "")), F.lit(b""))

    return to_ids, to_bytes
