"""The whole daily run as one resumable job.

Stages, each writing a new version of its table tagged with the run:

1. ``prices``      land the bars of the ten-year window
2. ``news``        statuses and articles of every landed response
3. ``sentiment``   daily sentiment over all de-duplicated articles
4. ``features``    the feature table
5. the calibrated ensemble, fitted to the written feature table and kept
6. ``validation_ledger`` backtest over the logged probabilities
7. ``signals``     today's signal per instrument
8. ``prediction_log`` the log with the signals upserted

A run is known by its date and the landed data. A stage whose table already holds
a version tagged with the run is read back instead of recomputed, so a stopped run
resumes at its first unfinished stage, also in another process, and a finished run
changes nothing when started again. All runs share one log: each starts from what
earlier runs and the landed log hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.operators import model as mdl
from marketsignals.operators import predictions as pred
from marketsignals.operators import sentiment as sent
from marketsignals.plans import features as feat
from marketsignals.plans import ledgers as led_jobs
from marketsignals.plans import model as model_jobs
from marketsignals.plans.inputs import DEFAULT_RUN_DATE, Inputs
from marketsignals.plans.news import land_news_tables
from marketsignals.sources import bars as bars_src
from marketsignals.sources.tables import VersionedTable, landed_version, store_root, table


class _Stages:
    def __init__(self, spark: SparkSession, root: str, tag: str):
        self.spark, self.root, self.tag = spark, root, tag

    def table(self, name: str) -> VersionedTable:
        return table(self.spark, self.root, name)

    def done(self, name: str) -> bool:
        return self.table(name).latest_commit(self.tag) is not None

    def run(self, name: str, build, **write_args) -> DataFrame:
        t = self.table(name)
        if t.latest_commit(self.tag) is not None:
            return t.read(tag=self.tag)
        return t.write(build(), tag=self.tag, **write_args)


def daily_run(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
              out_root: str | None = None, params: mdl.BoostingParams = mdl.BoostingParams()) -> DataFrame:
    """Run (or resume) every stage and return the prediction log after the run:
    one row per ``(symbol, date)``."""
    inp = Inputs(spark, data_dir, as_of)
    root = out_root or store_root(spark, data_dir, "daily_run")
    landed = landed_version(spark, [inp.path("prediction_log")])
    st = _Stages(spark, root, f"{as_of.isoformat()}-{inp.version()}-{landed}")

    prices = st.run("prices", inp.landed_prices, schema=bars_src.PRICES_SCHEMA)

    news_table = st.table("news")
    if news_table.latest_commit(st.tag) is None:
        land_news_tables(inp.responses(), root, tag=st.tag, keep_fetched_at=True)
    articles = news_table.read(tag=st.tag)
    sentiment = st.run("sentiment", lambda: sent.sentiment_table(articles))

    features = st.run("features", lambda: feat.feature_table(prices, inp.context(), sentiment, inp.bounds))

    ensemble = model_jobs.ensemble_for(spark, data_dir, as_of, params, features)

    log_table = st.table("prediction_log")
    earlier = log_table.read(schema=pred.LOG_SCHEMA)
    existing = pred.upsert(earlier, inp.log())
    st.run("validation_ledger",
           lambda: led_jobs.validation_ledger_of(existing, features))

    def signals() -> DataFrame:
        next_run = existing.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).first()[0]
        rows = model_jobs.signal_from(ensemble, features)
        return rows.withColumns({"logged_at": F.current_timestamp(), "run_id": F.lit(next_run).cast("bigint")})

    new_rows = st.run("signals", signals)

    columns = pred.LOG_SCHEMA.fieldNames()
    if not st.done("prediction_log"):
        log_table.write(pred.upsert(existing.select(*columns), new_rows.select(*columns)).select(*columns), tag=st.tag, schema=pred.LOG_SCHEMA)
    return log_table.read(schema=pred.LOG_SCHEMA).select(*pred.LOG_COLUMNS)
