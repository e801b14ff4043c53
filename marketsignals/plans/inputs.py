"""The landed tables of one data folder, and the derived tables every job shares.

A data folder holds ``bars``, ``quote_panel``, ``news_responses`` and
``prediction_log`` as Parquet. Each accessor returns a lazy DataFrame; nothing
is computed until a job writes or returns a result.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.functions.columns import nan_to_null
from marketsignals.operators import predictions as pred
from marketsignals.operators import sentiment as sent
from marketsignals.plans import features as feat
from marketsignals.session import ensure_utc
from marketsignals.sources import bars as bars_src
from marketsignals.sources import news as news_src
from marketsignals.sources import quotes as quotes_src
from marketsignals.sources.tables import landed_version

#: Run date of the landed snapshot: the price window ends the day before.
DEFAULT_RUN_DATE = dt.date(2026, 1, 1)


class Inputs:
    """Lazy access to one data folder for a given run date.

    With ``landed_before``, a UTC time, bars and news that landed later are left out, so that
    derived tables look as they did then. The quote panel has no landing time.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
                 days: int = bars_src.HISTORY_DAYS, landed_before: dt.datetime | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.as_of = as_of
        self.days = days
        self.landed_before = landed_before
        self.bounds = bars_src.window_bounds(as_of, days)

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def version(self) -> str:
        """Changes when anything that the feature table derives from does."""
        return landed_version(self.spark, [self.path(name) for name in ("bars", "quote_panel", "news_responses")])

    # -- landed tables -----------------------------------------------------
    def _landed(self, rows: DataFrame, at: str) -> DataFrame:
        if self.landed_before is None:
            return rows
        return rows.where(F.col(at) < F.lit(f"{self.landed_before:%Y-%m-%d %H:%M:%S.%f}").cast("timestamp"))

    def bars(self) -> DataFrame:
        return self._landed(bars_src.read_bars(self.spark, self.path("bars")), "landed_at")

    def panel(self) -> DataFrame:
        return quotes_src.read_quote_panel(self.spark, self.path("quote_panel"))

    def responses(self) -> DataFrame:
        return self._landed(news_src.read_responses(self.spark, self.path("news_responses")), "fetched_at")

    def log(self) -> DataFrame:
        """The landed prediction log; NaN counts as missing."""
        log = self.spark.read.schema(pred.LOG_SCHEMA).parquet(self.path("prediction_log"))
        return log.withColumns({c: nan_to_null(c) for c in pred.VALUE_COLUMNS})

    # -- derived -------------------------------------------------------------
    def prices(self) -> DataFrame:
        return bars_src.land_prices(self.bars(), self.as_of, self.days)

    def landed_prices(self) -> DataFrame:
        """The prices, or an error if the window holds none: a broken download must not
        replace the tables of earlier runs."""
        if bars_src.in_window(self.bars(), self.as_of, self.days).isEmpty():
            raise RuntimeError("no bars from {} up to {}".format(*self.bounds))
        return self.prices()

    def context(self) -> DataFrame:
        return quotes_src.context_by_date(self.panel())

    def articles(self, keep_fetched_at: bool = True) -> DataFrame:
        return news_src.land_news(self.responses(), keep_fetched_at)

    def unique_articles(self) -> DataFrame:
        return sent.dedupe_articles(self.articles(keep_fetched_at=True))

    def unique_scores(self) -> DataFrame:
        return sent.unique_scores(self.articles(keep_fetched_at=True))

    def sentiment(self) -> DataFrame:
        return sent.sentiment_table(self.articles(keep_fetched_at=True))

    def all_feature_rows(self) -> DataFrame:
        return feat.all_feature_rows(self.prices(), self.context(), self.sentiment(), self.bounds)

    def features(self, keep_unlabeled: bool = False) -> DataFrame:
        return feat.feature_table(self.prices(), self.context(), self.sentiment(), self.bounds,
                                  keep_unlabeled=keep_unlabeled)

    def latest_log(self, keep_order: bool = False) -> DataFrame:
        return pred.latest_per_key(self.log(), keep_order)

    @cached_property
    def key(self) -> tuple:
        return (self.data_dir, self.as_of.isoformat(), self.days)
