"""Digests of the jobs over a data folder, against plain versions on odd texts."""

import hashlib
import re

from marketsignals.llm import jobs
from tests.llm.rows import SCHEMA, documents


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_kept_words_are_joined_by_one_blank(spark, scratch):
    texts = [text for _, text, _ in documents(5)] + ["a b  ", "a \x85", "   ", "x\n \n", "a\r\nb \x1c"]
    spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    places = {}
    for i, some in enumerate(words):
        for at in range(len(some) - 34):
            places.setdefault(tuple(some[at:at + 35]), []).append((i, at))
    gone = {(i, at + k) for found in places.values() if len(found) > 1 for i, at in found for k in range(35)}
    kept = [[word for at, word in enumerate(some) if (i, at) not in gone] for i, some in enumerate(words)]
    got = {row.doc_id: (row.n_words, row.n_removed, row.kept_sha256) for row in jobs.unique_passages(spark, scratch).collect()}
    assert got == {i: (len(words[i]), len(words[i]) - len(kept[i]), sha(" ".join(kept[i]))) for i in range(len(texts))}
