"""News payload handling on small made-up response bodies."""

import datetime as dt

from marketsignals.operators import sentiment as sent
from marketsignals.plans import news as news_jobs
from marketsignals.sources import news as news_src
from marketsignals.sources.tables import EXACT_CSV_OPTIONS, table

T0 = dt.datetime(2025, 12, 1, 9)


def responses(spark, bodies):
    # response bodies below are invented for the tests
    rows = [(i, T0 + dt.timedelta(hours=i), None, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, news_src.RESPONSES_SCHEMA)


def test_statuses(spark):
    df = responses(spark, ['{"Note":"x","feed":[{"time_published":"20251205T143000"}]}',
                           '{"Error Message":"x"}', '{}', '{"feed":[]}', '', '<html>',
                           '{"feed":[{"time_published":"2025', '{"feed":[{"time_published":"junk"}]}',
                           '{"Note": null}', '{"feed":[{"time_published":"20251205T143000"}, 5]}'])
    out = {r["response_id"]: (r["status"], r["n_items"]) for r in news_src.classify_payloads(df).collect()}
    assert out == {0: ("rate_limited", 1), 1: ("error", None), 2: ("no_feed", None), 3: ("no_usable_items", 0),
                   4: ("no_feed", None), 5: ("no_feed", None), 6: ("no_feed", None),
                   7: ("no_usable_items", 1), 8: ("rate_limited", None), 9: ("ok", 2)}


def test_publication_times(spark):
    forms = ["20251205T143000", "2025-12-05T23:30:00-05:00", "junk", "", None, "20251205T1430",
             "2025-12-05 23:30:00", "2025-12-05T23:30:00.250Z", " 2025-12-05T23:30:00", "2025-12-05",
             "2025-13-05T23:30:00", "2025-12-05T99:30:00"]
    items = ",".join('{"title":"t"}' if f is None else '{"time_published":"%s"}' % f for f in forms)
    df = responses(spark, ['{"feed":[%s]}' % items])
    got = {r["item_index"]: r["published_at"] for r in news_src.parse_news_time(df).collect()}
    assert got == {0: dt.datetime(2025, 12, 5, 14, 30), 1: dt.datetime(2025, 12, 6, 4, 30),
                   5: dt.datetime(2025, 12, 5, 14, 30), 6: dt.datetime(2025, 12, 5, 23, 30),
                   7: dt.datetime(2025, 12, 5, 23, 30, 0, 250000)}


def test_default_fields(spark):
    df = responses(spark, ['{"feed":[{"time_published":"20251205T143000"},'
                           '{"time_published":"20251205T143000","overall_sentiment_score":"0.25","title":null},'
                           '{"time_published":"20251205T143000","overall_sentiment_score":"abc","source":"S"},'
                           '{"time_published":"20251205T143000","overall_sentiment_score":-1e-3,"summary":" x "}]}'])
    rows = {r["item_index"]: r for r in news_src.default_news_fields(df).collect()}
    assert [rows[i]["overall_sentiment_score"] for i in range(4)] == [0.0, 0.25, None, -0.001]
    assert rows[1]["title"] == "" and rows[3]["summary"] == " x " and rows[2]["source"] == "S"
    assert rows[0]["url"] is None


def test_csv_round_trip_is_exact(spark, scratch):
    # article text below is invented for the test
    rows = [(1, 0, dt.datetime(2025, 1, 2, 3, 4, 5, 123456), "", "line one\nline \"two\", three", 0.1 + 0.2,
             None, " spaced "),
            (1, 1, dt.datetime(2025, 1, 2, 3, 4, 5), "Zürich ＧＯＬＤ", "", -1e-300, "src", None)]
    df = spark.createDataFrame(rows, news_src.ARTICLE_SCHEMA)
    back = table(spark, scratch, "csv").write(df, fmt="csv", options=EXACT_CSV_OPTIONS,
                                              schema=news_src.ARTICLE_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_land_news_writes_status_and_articles(spark, sf0001, scratch):
    arts = news_jobs.land_news(spark, sf0001, out_root=scratch)
    status = table(spark, scratch, "news_status").read()
    assert status.count() == news_src.read_responses(spark, f"{sf0001}/news_responses.parquet").count()
    ok = {r["response_id"] for r in status.where("status = 'ok'").collect()}
    assert {r["response_id"] for r in arts.select("response_id").distinct().collect()} == ok


def test_dedupe_is_idempotent(spark, sf0001):
    arts = news_src.land_news(news_src.read_responses(spark, f"{sf0001}/news_responses.parquet"), True)
    once = sent.dedupe_articles(arts)
    doubled = sent.dedupe_articles(arts.unionByName(arts))
    assert sorted(once.collect()) == sorted(doubled.collect())
