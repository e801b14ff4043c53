"""All stages of the corpus pipeline together, on documents with planted cases, and columns of any name."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from marketsignals.llm import byte_bpe, line_crf
from marketsignals.llm.decontaminate import without_leaks
from marketsignals.llm.simhash import one_of_each
from marketsignals.llm.window_dedup import cleaned

WORDS = "river stone carries light over old hills while birds follow the slow wind north again past every quiet farm".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    made = random.Random(12)
    word = lambda: made.choice(WORDS) + made.choice(WORDS)
    prose = lambda n: "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(n // 12))
    junk = lambda: "\n".join("BUY!!! " + " ".join(word().upper() + "!!" for _ in range(6)) + " ### | %%% | $$$ 99999" for _ in range(8))
    item, other, passage = (" ".join(word() for _ in range(n)) for n in (40, 40, 60))
    texts = {i: prose(240) for i in range(60)} | {i: junk() for i in range(100, 160)}
    texts |= {200: texts[0], 201: texts[1].replace(" ", "  "), 202: f"{prose(120)}\n{item}\n{prose(120)}"}
    texts |= {i: f"{prose(120)}\n{passage}\n{prose(120)}" for i in (210, 211)}
    rows = [(i, text, "en", "web", len(text)) for i, text in texts.items()] + [(None, f"{prose(120)}\n{other}", "en", "web", 1), (300, None, "en", "web", None), (301, "", "en", "web", 0)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in texts if i < 160], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, other)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, passage


def test_planted_cases_are_caught_and_clean_documents_stay_whole(spark, folder):
    root, texts, passage = folder
    ids = {row.doc_id: row for row in corpus_pipeline.run(spark, root).collect()}
    assert all(row.decodes for row in ids.values())
    assert not any(100 <= (i or 0) < 160 for i in ids)  # junk
    assert {0, 1}.issubset(ids) and not {200, 201} & set(ids)  # copies, one of them with other white space
    assert 202 not in ids and None not in ids  # a test item, also in a document without an id
    text = {i: byte_bpe.encoding(byte_bpe.rank_file()).decode(row.ids) for i, row in ids.items()}
    assert all(text[i] == texts[i] for i in range(60))
    assert all(passage not in text[i] and text[i].split() == texts[i].replace(passage, "").split() for i in (210, 211))


def test_columns_of_any_name_survive(spark):
    names = ["cut", "_row", "_leaked", "_id", "_good", "row", "_found", "_in", "_doc", "_text", "label", "item_id"]
    docs = spark.createDataFrame([(i, "$$$ !!! " * (i == 1) + f"text number {i} " + " ".join(WORDS), *names) for i in range(3)] + [(3, None, *names)],
                                 f"doc_id long, text string, {', '.join(f'{name} string' for name in names)}")
    items = spark.createDataFrame([(1, "no such words here")], "item_id long, text string")
    for kept in (cleaned(docs), one_of_each(docs), without_leaks(docs, items)):
        assert kept.columns == docs.columns
        assert all(list(row[2:]) == names for row in kept.collect())
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    assert line_crf.train(docs, labels).weights.any()


def test_empty_tables(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    tables = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
