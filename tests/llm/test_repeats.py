"""Both removals of repeated text against plain scans over all windows."""

import re
from collections import Counter

import pytest

from marketsignals.llm.suffix_dedup import drop_seen_strings
from marketsignals.llm.window_dedup import cleaned, drop_repeated_passages
from tests.llm.rows import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cut(sequence, covered):
    return [x for x, gone in zip(sequence, covered) if not gone], len(sequence), sum(covered), len(re.findall("1+", "".join(map(str, covered))))


@pytest.mark.parametrize("seed", [0, 1])
def test_strings_seen_before_go(spark, seed):
    rows, size = documents(seed), 100
    seen, expected = set(), {}
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        covered = [0] * len(data)
        for at in range(len(data) - size + 1):
            if (string := data[at:at + size]) in seen:
                covered[at:at + size] = [1] * size
            seen.add(string)
        kept, *counts = cut(data, covered)
        expected[doc_id] = bytes(kept), *counts
    found = drop_seen_strings(spark.createDataFrame(rows, SCHEMA).repartition(3), size).select("doc_id", "cut.*").collect()
    assert {row[0]: (bytes(row[1]), *row[2:]) for row in found} == expected


@pytest.mark.parametrize("window", [35, 4, 1])
def test_passages_found_twice_go(spark, window):
    rows = documents(2)
    words = {doc_id: WORD.findall(text or "") for doc_id, text, _ in rows}
    count = Counter(tuple(w[at:at + window]) for w in words.values() for at in range(len(w) - window + 1))
    expected = {}
    for doc_id, w in words.items():
        covered = [0] * len(w)
        for at in range(len(w) - window + 1):
            if count[tuple(w[at:at + window])] > 1:
                covered[at:at + window] = [1] * window
        expected[doc_id] = cut(w, covered)
    found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), window).select("doc_id", "cut.*").collect()
    assert {row.doc_id: (WORD.findall(bytes(row.kept).decode()), *row[2:]) for row in found} == expected


def test_repeated_rows_null_ids_and_other_columns(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(None, long, "a", "b", 1), (None, "short", "a", "b", 1), (5, "only here " * 3, "a", "b", 1), (5, "only here " * 3, "a", "b", 1), (6, long, None, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, stretches string, n_chars long")
    assert sorted((row.doc_id or 0, row.text) for row in cleaned(docs).collect()) == [(0, ""), (0, "short"), (5, rows[2][1]), (5, rows[2][1]), (6, "")]
    kept = drop_seen_strings(docs).select("doc_id", "cut.n_removed").collect()
    assert sorted((row[0] or 0, row[1]) for row in kept) == [(0, 0), (0, len(long)), (5, 0), (5, 0), (6, 0)]
    assert cleaned(docs.limit(0)).count() == drop_seen_strings(docs.limit(0)).count() == 0
