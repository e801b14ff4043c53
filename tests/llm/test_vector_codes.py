"""Codebooks and codes against exhaustive search with Python integers."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from marketsignals.llm.vector_codes import Gnat, compress_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, code string"


def nearest_of(query: list[int], entries: list[list[int]]) -> tuple[int, int]:
    return min((sum((x - y) ** 2 for x, y in zip(query, entry)), k) for k, entry in enumerate(entries))


@pytest.mark.parametrize("reach", [1, 3, 2000, 1 << 70])
def test_search_is_exact_with_ties_and_copies(reach):
    made = random.Random(reach)
    for _ in range(60):
        width, kind = made.randrange(1, 5), np.int64 if reach < 1 << 26 else object
        entries, queries = ([[made.randrange(-reach, reach + 1) for _ in range(width)] for _ in range(n)] for n in (made.randrange(1, 40), 50))
        entry, apart = nearest(np.array(queries, kind), Gnat(np.array(entries, kind)))
        assert list(zip(apart.tolist(), entry.tolist())) == [nearest_of(query, entries) for query in queries]


def plain(rows: dict[int, list[float]], parts: int, size: int, rounds: int) -> tuple[dict, list]:
    whole = {i: [math.floor(4096 * x) for x in row] for i, row in sorted(rows.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda row, p: row[p * width:(p + 1) * width]
    books = [[cut(row, p) for row in list(whole.values())[:size]] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            near = defaultdict(list)
            for row in whole.values():
                near[nearest_of(cut(row, p), books[p])[1]].append(cut(row, p))
            books[p] = [[sum(c) // len(near[k]) for c in zip(*near[k])] if k in near else old for k, old in enumerate(books[p])]
    found = {i: [nearest_of(cut(row, p), books[p]) for p in range(parts)] for i, row in whole.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("far", [1.0, 1e9])
def test_codes_against_exhaustive_search(spark, far):
    made = random.Random(3)
    rows = {i: np.float32([made.choice([-0.5, 0.0, 0.25, made.gauss(0, 1), far * made.random()]) for _ in range(8)]).tolist() for i in range(300)}
    odd = [(900, None), (901, [None] + [0.0] * 7), (902, [math.nan] + [0.0] * 7), (903, [math.inf] + [0.0] * 7), (904, []), (905, [1.0])]
    table = spark.createDataFrame([(i, row, "x") for i, row in [*rows.items(), *odd]], SCHEMA).repartition(5)
    coded, books = compress_vectors(table, parts=4, entries=8, rounds=3)
    expected, entries = plain(rows, 4, 8, 3)
    assert books.entries == entries
    assert {row.vec_id: (row.code, row.error) for row in coded.collect()} == {i: (code, min(error, 2 ** 63 - 1)) for i, (code, error) in expected.items()}


def test_few_repeated_or_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    coded, books = compress_vectors(none)
    assert coded.collect() == [] and books.text() == ""
    same = [(1, [0.5] * 8, None), (1, [0.5] * 8, None), (None, [0.25] * 8, None)]
    coded, books = compress_vectors(spark.createDataFrame(same, SCHEMA), keep=())
    assert sorted((row.vec_id or 0, row.code, row.error) for row in coded.collect()) == [(0, "02" * 8, 0), (1, "00" * 8, 0), (1, "00" * 8, 0)]
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 9, None)], SCHEMA))
