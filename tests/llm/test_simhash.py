"""Near duplicates against a comparison of all pairs."""

import random

from marketsignals.llm.simhash import BKTree, fingerprint, near_duplicates, one_of_each
from tests.llm.rows import SCHEMA, documents


def least_reachable(nodes, linked):
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_groups_are_those_of_all_pairs(spark):
    rows = documents(3)
    prints = {doc_id: fingerprint(text) for doc_id, text, _ in rows}
    expected = least_reachable(prints, lambda a, b: ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = near_duplicates(docs).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in found} == {i: (prints[i], expected[i]) for i in prints}
    assert {row.doc_id for row in one_of_each(docs).collect()} == set(expected.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_when_ids_repeat_or_lack(spark):
    texts = [text for _, text, _ in documents(6, 6)[:6]]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[0]),  # a repeated row, a copy and a copy without id
            (2, texts[1]),  # shares its id with a copy
            (None, texts[2]), (None, texts[2]), (None, texts[3]),
            (4, texts[4]), (4, texts[5]), (3, texts[5])]
    docs = spark.createDataFrame([(*row, "en") for row in rows], SCHEMA)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((row.doc_id or 0, row.text) for row in kept.collect())) == \
        sorted([(1, texts[0]), (2, texts[1]), (0, texts[2]), (0, texts[3]), (4, texts[4]), (3, texts[5])])


def test_fingerprint_by_hand():
    from xxhash import xxh64_intdigest
    hashes = [xxh64_intdigest(x.encode(), 42) for x in ("one two three", "two three Éa")]
    both = hashes[0] & hashes[1]  # of two, more than half is both
    assert fingerprint("One two\tthree Éa") & (1 << 64) - 1 == both
    assert fingerprint("One TWO") & (1 << 64) - 1 == xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_tree_links_all_that_lies_within_reach():
    made = random.Random(1)
    prints = list({made.getrandbits(14) - (1 << 13) for _ in range(300)})
    tree = BKTree(2)
    for x in prints:
        tree.add(x)
    expected = least_reachable(prints, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {x: tree.group(x) for x in prints} == expected
