"""Stories against a comparison of all pairs of articles."""

import datetime as dt
import random
import re

import pytest

from marketsignals.operators import stories
from marketsignals.operators.components import connected_components

START = dt.datetime(2024, 3, 1)
SCHEMA = "response_id long, item_index int, published_at timestamp, title string, summary string, overall_sentiment_score double"


def brute_force(rows):
    """Stories as sets of article keys, and all matching pairs."""
    words = [set(re.findall(r"[^\W_]+", f"{row[3]} {row[4]}".lower())) for row in rows]
    root, pairs = list(range(len(rows))), []

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(rows):
        for j in range(i):
            shared = len(words[i] & words[j])
            if shared and abs(a[2] - rows[j][2]) <= dt.timedelta(hours=48) and 5 * shared >= 4 * len(words[i] | words[j]):
                pairs.append((i, j))
                root[find(i)] = find(j)
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(find(i), set()).add(row[:2])
    return set(map(frozenset, groups.values())), pairs


def found_groups(spark, rows):
    groups = {}
    for row in stories.with_story(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect():
        groups.setdefault(row.story, set()).add((row.response_id, row.item_index))
    return groups


def made_articles(seed):
    """Invented articles: stories of 10 to 30 words, reworded by up to a quarter and shuffled."""
    made = random.Random(seed)
    vocabulary = [f"word{i}" for i in range(300)]
    rows = []
    for story in range(60):
        base, first = made.sample(vocabulary, made.randrange(10, 30)), made.random() * 40
        for _ in range(made.choice([1, 2, 5, 12])):
            text = [made.choice(vocabulary) if made.random() < made.choice([0, 0.05, 0.12]) else word for word in base]
            made.shuffle(text)
            at = START + dt.timedelta(days=first + made.random() * 5)
            rows.append((len(rows), story % 3, at, " ".join(text[:4]).upper(), ", ".join(text[4:]), None if story % 7 == 0 else made.random()))
    return rows


def test_no_wrong_links_and_few_missed(spark):
    rows = made_articles(5)
    want, pairs = brute_force(rows)
    groups = found_groups(spark, rows)
    assert sum(map(len, groups.values())) == len(rows)
    story_of = {key: name for name, keys in groups.items() for key in keys}
    missed = sum(story_of[rows[i][:2]] != story_of[rows[j][:2]] for i, j in pairs)
    assert len(pairs) > 200 and missed <= 0.05 * len(pairs)
    assert all(any(keys <= whole for whole in want) for keys in groups.values())


def test_unlike_articles_are_kept_once_and_not_for_each_band(spark, monkeypatch):
    kept, settled = [], stories.settled
    monkeypatch.setattr(stories, "settled", lambda df: kept.append(settled(df)) or kept[-1])
    rows = [(i, 0, START + dt.timedelta(hours=i), " ".join(f"word{i}x{j}" for j in range(20)), "", 0.0) for i in range(60)]
    assert len(found_groups(spark, rows)) == 60
    assert sum(df.count() for df in kept if "words" in df.columns) <= 2 * len(rows) and all(df.count() <= len(rows) for df in kept if "words" in df.columns)


def test_time_limit_words_and_daily_means(spark):
    hours = lambda n: START + dt.timedelta(hours=n)
    rows = [(1, 0, hours(20), "Gold rises", "after the vote", 1.0), (2, 0, hours(68), "the VOTE: after", "gold-rises", 0.0),
            (3, 0, hours(116), "Gold rises", "after the vote", None), (4, 0, hours(165), "Gold rises", "after the vote", 0.5),
            (5, 0, hours(21), "", "...", None), (5, 1, hours(21), "", "...", -1.0), (6, 0, hours(22), "Électricité ½", "金 価格", None)]
    articles = stories.with_story(spark.createDataFrame(rows, SCHEMA))
    groups = {}
    for row in articles.collect():
        groups.setdefault(row.story, []).append(row.response_id)
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3], [4], [5], [5], [6]]
    daily = {row.date: tuple(row)[1:] for row in stories.daily_story_sentiment(articles).collect()}
    assert daily == {dt.date(2024, 3, 1): (4, 6, pytest.approx(-0.25)), dt.date(2024, 3, 7): (1, 1, 0.5)}
    assert stories.daily_story_sentiment(stories.with_story(spark.createDataFrame([], SCHEMA))).isEmpty()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (201, 200)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
