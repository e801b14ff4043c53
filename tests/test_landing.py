"""What counts as landed: the price window in any time zone, payload statuses, and strict times and numbers."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from marketsignals.plans import prices
from marketsignals.plans.daily_run import daily_run
from marketsignals.sources import bars, news
from marketsignals.sources.tables import EXACT_CSV_OPTIONS, path_exists, table


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def zone(request, monkeypatch):
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    yield request.param
    monkeypatch.undo()
    time.tzset()


def test_price_window_is_the_same_in_any_zone(spark, zone):
    rows = spark.sql("""select 'a' as symbol, timestamp '2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, 5 * id) as bar_date, 1D as open, 1D as high, 1D as low,
                        cast('NaN' as double) as close, 1D as adj_close, id as volume, timestamp '2024-02-01' + make_interval(0, 0, 0, id) as landed_at from range(-3, 30)""")
    found = bars.land_prices(rows, dt.date(2024, 1, 5), 4).select(F.col("date").cast("string"), "close", "volume").orderBy("date").collect()
    # Of a day's copies the last to land wins; NaN prices count as missing.
    assert list(map(tuple, found)) == [("2024-01-01", None, 4), ("2024-01-02", None, 9), ("2024-01-03", None, 14), ("2024-01-04", None, 19)]


@pytest.mark.parametrize("body, status, items", [
    ('{"feed":{"a":1}}', "no_usable_items", None), ('{"feed":"x"}', "no_usable_items", None), ('{"feed":null}', "no_feed", None), ("{}", "no_feed", None),
    ("{'feed':[]}", "no_feed", None), ('{"feed":[]}', "no_usable_items", 0), ('{"feed":"x"', "no_feed", None), ('{"Note":"x","feed":[]}', "rate_limited", 0),
    ('{"N\\u006fte":"x"}', "rate_limited", None), ('{"a":"\\\\","feed":[]}', "no_usable_items", 0), (' {"feed":[]}\n', "no_usable_items", 0),
    ('{"feed":[]} <html>', "no_feed", None), ('{"feed":[]}]', "no_feed", None), ('{"feed":[]}}', "no_feed", None), ('{"feed":[]},{}', "no_feed", None),
    ('{"Note":"x"} {}', "no_feed", None), ('[{"feed":[]}]', "no_feed", None), ("", "no_feed", None)])
def test_status_of_a_payload(spark, body, status, items):
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)], "response_id long, fetched_at timestamp, body string")
    assert tuple(news.classify_payloads(rows).first()) == (1, status, items)


def test_times_and_scores_allow_no_line_end(spark):
    texts = ["2025-12-05T23:30:00", "2025-12-05T23:30:00\n", "20251205T2330\n", "0.25", "0.25\n"]
    found = spark.createDataFrame([(text,) for text in texts], "x string").select(news.parse_time(F.col("x")).isNotNull(), news.parse_score(F.col("x"))).collect()
    assert [row[0] for row in found] == [True, False, False, False, False]
    assert [row[1] for row in found] == [None, None, None, 0.25, None]


def test_an_empty_price_window_fails_and_writes_nothing(spark, sf0001, scratch):
    early = dt.date(1990, 1, 1)
    for job in (daily_run, prices.ingest_vendor_bars):
        with pytest.raises(RuntimeError, match="no bars"):
            job(spark, sf0001, early, out_root=scratch)
    with pytest.raises(RuntimeError, match="no bars"):
        prices.coverage(spark, sf0001, early)
    assert not path_exists(spark, f"{scratch}/prices")


def test_texts_that_look_like_a_csv_null_stay_texts(spark, scratch):
    texts = ["\\N", "\\\\N", None, "", "N", "a\\N", "\\N\n", "\\"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    exchanged = table(spark, scratch, "texts")
    back = exchanged.write(df, fmt="csv", options=EXACT_CSV_OPTIONS)
    for found in (back, exchanged.read(schema=df.schema, options=EXACT_CSV_OPTIONS)):
        assert [row.text for row in found.orderBy("id").collect()] == texts
