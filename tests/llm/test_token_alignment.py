"""Token groups, links and their counts against plain loops."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest

from marketsignals.llm import token_alignment
from marketsignals.llm.token_alignment import align_tokenizers, common_ends
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def folder() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_common_ends_against_an_intersection():
    made = random.Random(1)
    for _ in range(500):
        last = made.randrange(1, 200)
        a, b = (np.array(sorted({last, *(x for x in range(1, last) if made.random() < share)})) for share in (made.random(), made.random()))
        for b in (b, a):
            both = np.intersect1d(a, b)
            got = common_ends(a, b)
            assert (got[0] == np.searchsorted(a, both) + 1).all() and (got[1] == np.searchsorted(b, both) + 1).all() and len(got[0]) == len(both)


def plain(texts: list[str | None], folder: str) -> list[tuple]:
    """What every text should give, by the other library for the first vocabulary and one loop over the tokens."""
    import sentencepiece
    import tokenizers
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    values, counts, found = token_alignment.byte_values(), Counter(), []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        in_a = [bytes(values[c] for c in first.id_to_token(i)) for i in a]
        in_b = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
        if text and not b"".join(in_a) == b"".join(in_b) == (" " + text).encode():
            a, b, in_a, in_b = [], [], [], []
        ends_a, ends_b = (list(itertools.accumulate(map(len, side))) for side in (in_a, in_b))
        links, groups, i, j, start = [], [], 0, 0, (0, 0)
        while i < len(a):
            links.append((a[i], b[j]))
            x, y = ends_a[i], ends_b[j]
            i, j = i + (x <= y), j + (y <= x)
            if x == y:
                groups.append(",".join(map(str, a[start[0]:i])) + "|" + ",".join(map(str, b[start[1]:j])))
                start = i, j
        counts.update(links)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(na, nb, n, len(links), digest, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for na, nb, n, links, digest in found]


def test_counts_against_plain_loops(spark, folder, monkeypatch):
    texts = [text for _, text, _ in documents(7)] + ["▁ x", "a  b\n\n c", "<|endoftext|> <s>", "日本語 ß\x00 ", "x" + " " * 300_000 + "y", "\x1c"]
    rows = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, chunk int").repartition(3)
    expected = plain(texts, folder)
    got = {row[0]: tuple(row[1:]) for row in align_tokenizers(rows, folder).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_chunks_of_any_size_give_the_same(folder):
    texts = [text for _, text, _ in documents(3)]
    aligner = token_alignment.Aligner(folder)
    whole, pairs, times = aligner.chunk(texts)
    parts = [aligner.chunk([text]) for text in texts]
    for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs"):
        assert list(whole[name]) == [part[0][name][0] for part in parts]
    total = Counter()
    for _, some, n in parts:
        total.update(dict(zip(some.tolist(), n.tolist())))
    assert total == dict(zip(pairs.tolist(), times.tolist()))


def test_empty_tables_and_repeated_or_missing_ids(spark, folder):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(none, folder).collect() == []
    rows = align_tokenizers(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], none.schema), folder).collect()
    assert sorted((row.doc_id or 0, row.n_links, row.count_sum) for row in rows) == [(0, 2, 4), (0, 2, 4), (1, 0, 0)]
