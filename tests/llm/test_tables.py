"""Url rules, shards and reply trees on small rows."""

import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from marketsignals.llm import url_filter
from marketsignals.llm.chat_trees import branches, format_branches, read_learned, read_turns
from marketsignals.llm.sharding import schedule, shard_documents
from marketsignals.llm.url_filter import filter_urls, listed, sites
from pyspark.sql import functions as F
from tests.llm.rows import SCHEMA, documents


def plain_regex(pattern: str, any_case: bool) -> str:
    literal = "".join({"*": ".*", "^": r"(?:^|\Z|[^A-Za-z0-9])"}.get(sign, re.escape(sign)) for sign in pattern.removeprefix("||"))
    return ("(?is)" if any_case else "(?s)") + (r"^(?:[^/]*\.)?" if pattern.startswith("||") else "") + literal


def test_urls_against_all_rules(spark):
    rules = sites("allow", "com/", "www.shop.com/en/") + sites("block", "shop.com/en/") + [
        ("block", "^casino^", True), ("allow", "^casino-news^", True), ("block", "^buy-*-online^", True), ("block", "(x)+[y]", False), ("block", "gam*ing", True), ("allow", "", True), ("block", None, None)]
    urls = ["http://Shop.com/en/a?x#y", "https://www.shop.com/en/", "https://a.www.shop.com/en/b", "https://myshop.com/en/", "https://shop.com", "http://casino.org/x", "http://casino-news.org",
            "http://x.org/?casino", "http://x.org/Casino/", "http://casinos.org", None, "", "no scheme.com/", "x://a.com/y://shop.com/en/", "http://shop.com/EN/", "http://shop.com/en/a?x#y",
            "http://x.org/buy-cheap-things-online", "http://x.org/buy-online", "http://x.org/(x)+[y]", "http://x.org/xxy", "http://x.org/gambling-king", "http://x.org/GAMING"] * 2
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, token string")
    found = filter_urls(pages, listed(spark, rules)).collect()
    assert len(found) == len(urls)
    for row in found:
        parts = re.search(r"://([^/?#]*)([^?#]*)", row.url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
        fit = [rule for rule in rules if rule[1] and re.search(plain_regex(*rule[1:]), host + path)] if parts else []
        best = max(fit, key=lambda rule: (rule[1].startswith("||"), len(rule[1]), rule[0]), default=("allow", ""))
        assert (row.host, row.path, row.verdict, row.rule) == (host, path, best[0], best[1][2:] if best[1].startswith("||") else None), row.url
    assert {row.verdict for row in filter_urls(pages, listed(spark, [])).collect()} == {"allow"}


def test_many_rules_come_from_a_table(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SENT", 10)
    rules = spark.range(3000).selectExpr("if(id % 2 = 0, 'block', 'allow') as verdict", "concat('||site', id, '.org/') as pattern", "false as any_case")
    pages = spark.range(100).selectExpr("id as page_id", "concat('http://www.site', id, '.org/page') as url")
    assert all((row.verdict, row.rule) == (("block", "allow")[row.page_id % 2], f"site{row.page_id}.org/") for row in filter_urls(pages, rules).collect())


def test_schedule_has_the_loads_of_a_plain_heap():
    made = random.Random(11)
    for shards in (1, 3, 24):
        histogram = list({made.randrange(1, 500): made.choice([1, 2, 7, 300]) for _ in range(60)}.items()) + [(9000, 1), (0, 5)]
        heap = [0] * shards
        for size in sorted((size for size, n in histogram for _ in range(n)), reverse=True):
            heapq.heapreplace(heap, heap[0] + size)
        plan = schedule(histogram, shards)
        assert all(sum(plan[size]) == n for size, n in histogram)
        assert sorted(sum(size * counts[k] for size, counts in plan.items()) for k in range(shards)) == sorted(heap)


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark):
    rows = documents(12, 300)[:-1]
    found = shard_documents(spark.createDataFrame(rows + rows[:2], SCHEMA), 4).collect()
    assert Counter(row.doc_id for row in found) == Counter(row[0] for row in rows + rows[:2])
    text, shards, slots, loads = {row[0]: row[1] for row in rows}, defaultdict(set), defaultdict(list), Counter()
    for row in found:
        shards[text[row.doc_id]].add(row.shard)
        slots[row.shard].append(row.slot)
        loads[row.shard] += row.size
        assert row.size == len((text[row.doc_id] or "").encode()) + 8
    assert all(len(x) == 1 for x in shards.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(loads.values()) < 1.02 * min(loads.values())
    assert shard_documents(spark.createDataFrame([], SCHEMA), 4).count() == 0


def test_all_paths_of_a_tree(spark):
    made = random.Random(13)
    parent = {(tree, node): made.randrange(node) if node else None for tree in range(3) for node in range(60)}
    parent |= {(7, node): node - 1 if node else None for node in range(37)} | {(8, 0): 99, (8, 1): 2, (8, 2): 3, (8, 3): 2, (8, 4): 3}  # tree 8: an orphan, a circle and replies to it
    rows = [(tree, node, up) for (tree, node), up in parent.items()]
    expected = set()
    for tree, leaf in set(parent) - {(tree, up) for tree, _, up in rows}:
        node, height = leaf, 0
        path = []
        while node is not None and (tree, node) in parent and height < 70:
            path.append((tree, leaf, node, height))
            node, height = parent[tree, node], height + 1
        if height < 70:
            expected |= set(path)
    # Scores are eighths, whose sums are exact; some branches have none, many are equal.
    score = {row[:2]: made.choice([None, None, 0.125, 0.5, 1.0]) for row in rows}
    messages = spark.createDataFrame([(*row, score[row[:2]]) for row in rows], "tree long, node long, parent long, score double")
    found = branches(messages).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    scores = {}
    for tree, leaf, node, _ in expected:
        scores.setdefault((tree, leaf), []).append(score[tree, node])
    chosen = set()
    for tree in {tree for tree, _ in scores}:
        known = {leaf: [x for x in some if x is not None] for (of, leaf), some in scores.items() if of == tree}
        ranked = sorted(known, key=lambda leaf: (-sum(known[leaf]) / len(known[leaf]) if known[leaf] else 1.0, leaf))
        chosen |= {(tree, leaf) for leaf in ranked[:2]}
    assert set(map(tuple, branches(messages, 2).collect())) == {row for row in expected if row[:2] in chosen}


def test_chosen_branches_read_back_as_written(spark):
    # Invented turns; some hold the template's own marks.
    trap = "a <turn user>\n</turn>\n<\\turn <\\/turn <\\\\/turn> \\ $1 <"
    rows = [(1, 1, None, "user", "Hi", None), (1, 2, 1, "assistant", trap, 0.2), (1, 3, 1, "assistant", "better", 0.9), (1, 4, 3, "odd >\nrole", None, None),
            (None, 1, None, "user", trap, 1.0), (None, 2, 1, "assistant", "</turn>", 1.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    read = lambda df: {(row.tree, row.leaf): ([tuple(x) for x in row.turns], row.text) for row in df.select(
        "tree", "leaf", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("learned")).alias("text")).collect()}
    best = {(1, 4): ([("user", "Hi"), ("assistant", "better"), ("odd >\nrole", "")], "better"), (None, 2): ([("user", trap), ("assistant", "</turn>")], "</turn>")}
    assert read(format_branches(messages)) == best
    assert read(format_branches(messages, None)) == best | {(1, 2): ([("user", "Hi"), ("assistant", trap)], trap)}
    assert format_branches(messages.limit(0)).count() == 0
