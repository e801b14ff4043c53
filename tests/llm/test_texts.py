"""Tokens, line rules, quality and benchmark passages on small rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketsignals.llm import byte_bpe, line_crf
from marketsignals.llm.decontaminate import align, find_leaks, without_leaks, words_of
from marketsignals.llm.line_rules import clean_lines, judge, line_fault
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.rank_file()


def test_tokens_are_the_librarys_and_decode_to_the_text(spark, ranks):
    to_ids, to_bytes = byte_bpe.codec(spark, ranks)
    whole = byte_bpe.encoding(ranks).encode_ordinary
    for row in spark.createDataFrame(documents(4), SCHEMA).withColumn("ids", to_ids("text")).withColumn("back", to_bytes("ids")).collect():
        assert list(row.ids) == whole(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    some = spark.sql("select * from values (cast(null as array<int>)), (array()), (array(0, 1, 0)) as (ids)")
    assert [bytes(row[0]) for row in some.select(to_bytes("ids")).collect()] == [b"", b"", byte_bpe.encoding(ranks).decode_bytes([0, 1, 0])]


def test_texts_are_encoded_once_even_if_their_tokens_are_decoded(spark, ranks):
    to_ids, to_bytes = byte_bpe.codec(spark, ranks)
    rows = [(1, "twice"), (1, "twice"), (2, None), (None, ""), (3, "é\n 中")]
    both = spark.createDataFrame(rows, "doc_id int, text string").select("text", to_ids("text").alias("ids")).select("text", F.size("ids").alias("n"), to_bytes("ids").alias("back"))
    assert both._jdf.queryExecution().executedPlan().toString().count("to_ids(") == 1
    assert [(bytes(row.back), row.n > 0) for row in both.collect()] == [((text or "").encode(), bool(text)) for _, text in rows]
    for unknown in (-1, 10_000_000):
        with pytest.raises(Exception, match="no token has this id"):
            spark.range(1).select(to_bytes(F.array(F.lit(unknown)))).collect()


def test_splitting_long_texts_changes_no_token(ranks):
    made, whole = random.Random(5), byte_bpe.encoding(ranks).encode_ordinary
    for _ in range(500):
        text = "".join(made.choice(["a", "Ab ", " ", "\n", "'s", "9", "!", "\x1c", "é", "  ", "\u3000", "中", "\t", "\r\n", "'"]) for _ in range(50))
        assert sum(map(whole, byte_bpe.pieces(text, 7)), []) == whole(text)


def test_line_counts_against_plain_ones():
    for _, text, _ in documents(6, 10)[:-1] + [(0, "a b c d e f a b c d e\na b\n\na b\n# $", "")]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = {i + k for i, run in enumerate(runs) if Counter(runs)[run] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        found = judge(text or "")
        assert found[4:9] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))


def test_bad_lines_go_and_documents_that_lose_too_much(spark):
    assert line_fault("Home | News | Sport | About") == "navigation"
    assert line_fault("BUY!! NOW!! CHEAP!!") == "punctuation"
    assert line_fault("Example Ltd. All rights reserved.") == "boilerplate"
    assert [line_fault(line) for line in ("Alle Rechte vorbehalten.", "Lire la suite", "Política de privacidad y más")] == ["boilerplate"] * 3
    good = "The slow river carries old stones past quiet farms, and birds follow it north."
    assert line_fault(good) is None
    rows = [(1, f"Home | News | About\n{good}"), (2, f"{'Home | News | About | ' * 9}\n{good}"), (3, None), (4, "")]
    found = {row.id: row for row in spark.createDataFrame(rows, "id int, text string").select("id", clean_lines(F.col("text")).alias("x")).select("id", "x.*").collect()}
    assert (found[1].text, found[1].kept, found[1].n_lines_removed) == (good, True, 1)
    assert [found[i].kept for i in (2, 3, 4)] == [False, False, False]


def test_marginals_are_those_of_all_labellings():
    made = np.random.default_rng(7)
    field = line_crf.LineField(made.normal(size=3 * line_crf.N + 1), made.normal(size=(2, 2)))
    rows = made.random((5, line_crf.N))
    lift = line_crf.with_neighbours(rows) @ field.weights
    total, good = 0.0, np.zeros(5)
    for labels in np.ndindex(*[2] * 5):
        p = np.exp(sum(x for x, y in zip(lift, labels) if y) + sum(field.follow[a, b] for a, b in zip(labels, labels[1:])))
        total, good = total + p, good + p * np.array(labels)
    assert np.allclose(field.marginals(rows), good / total)


def test_quality_of_held_out_documents(spark):
    made = random.Random(8)
    prose = lambda: "\n".join(" ".join(made.choice("river stone light hill bird wind farm".split()) for _ in range(9)) + "." for _ in range(4))
    junk = lambda: "\n".join(" ".join(made.choice("river stone light".split()).upper() + "!!" for _ in range(9)) for _ in range(4))
    rows = [(i, junk() if i % 3 == 0 else prose()) for i in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(None, 1), (299, None)], "doc_id long, quality int")
    scored = docs.withColumn("score", line_crf.quality(F.col("text"), line_crf.train(docs, labels))).collect()
    assert all((row.score >= line_crf.GOOD) == (row.doc_id % 3 > 0) for row in scored if 150 <= row.doc_id < 300)
    assert all(0 <= row.score <= 1 for row in scored)
    assert line_crf.train(docs, labels.limit(0)).quality("any text") == 0.5


def smith_waterman(a, b):
    best, rows = 0, [[0] * (len(b) + 1)]
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(0, rows[-1][j] + (2 if x == y else -1), rows[-1][j + 1] - 1, row[-1] - 1))
        rows.append(row)
        best = max(best, *row)
    return best


def test_alignment_scores():
    made = random.Random(9)
    for _ in range(200):
        a, b = ([made.randrange(4) for _ in range(made.randrange(1, 15))] for _ in range(2))
        assert align(np.array(a), np.array(b))[0] == smith_waterman(a, b)


def test_exact_and_edited_passages_are_found(spark):
    made = random.Random(10)
    rows = documents(10)
    item = [made.choice("which of these cities lies on a river and has more than two bridges".split()) + str(made.randrange(9)) for _ in range(30)]
    edited = item[:6] + ["other"] + item[7:15] + item[17:22] + ["added", "words"] + item[22:]
    rows += [(900, "start here " + " ".join(item).upper() + " end", "en"), (901, " ".join(edited), "en"), (None, " ".join(item), "en")]
    docs = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "two words"), (None, "no document holds these invented words at all")], "item_id long, text string")
    found = {row.doc_id: row for row in find_leaks(docs, items).collect()}
    assert {doc_id: row.item_id for doc_id, row in found.items()} == {900: 1, 901: 1, None: 1}
    assert (found[900].score, found[900].first_word, found[900].end_word) == (1.0, 2, 32)
    assert found[901].score * 2 * len(item) == smith_waterman(words_of(" ".join(item)).tolist(), words_of(" ".join(edited)).tolist())
    assert without_leaks(docs, items).count() == len(rows) - 3
    assert find_leaks(docs, items.limit(0)).count() == find_leaks(docs.limit(0), items).count() == 0


def test_no_edit_hides_a_passage_that_scores_enough(spark):
    """Against the alignment of all pairs. Items and their edited copies are made up for this test."""
    made = random.Random(11)
    prose = lambda n: [made.choice(["the", "of", "and", f"w{made.randrange(300)}"]) for _ in range(n)]
    items = [prose(n) for n in (3, 12, 25, 30, 40)]
    edits = [
        lambda i, word: [word],
        lambda i, word: [f"new{i}"] if i % 5 == 4 else [word],
        lambda i, word: [f"new{i}"] if i % 3 == 2 else [word],
        lambda i, word: [f"new{i}"] if i % 2 else [word],
        lambda i, word: [] if i % 4 == 3 else [word],
        lambda i, word: [word, f"new{i}"],
    ]
    texts = [prose(30) + [x for i, word in enumerate(item) for x in edit(i, word)] + prose(30) for item in items for edit in edits]
    codes = [words_of(" ".join(x)).tolist() for x in items]
    scores = {(d, i): smith_waterman(item, words_of(" ".join(text)).tolist()) / (2 * len(item))
              for d, text in enumerate(texts) for i, item in enumerate(codes)}
    docs = spark.createDataFrame([(d, " ".join(text), "en") for d, text in enumerate(texts)], SCHEMA)
    tests = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    for least in (0.5, 0.8):
        found = {(row.doc_id, row.item_id): row.score for row in find_leaks(docs, tests, least).collect()}
        assert found == {pair: score for pair, score in scores.items() if score >= least}
