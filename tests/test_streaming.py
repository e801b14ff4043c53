"""The streaming jobs agree with their batch counterparts, across file order,
micro-batch size, restarts and replayed batches."""

import os

from pyspark.sql import functions as F

from marketsignals.plans import news as news_jobs
from marketsignals.plans import signals as sig_jobs
from marketsignals.plans.inputs import Inputs
from marketsignals.streaming.prediction_log import PredictionLogStream, run_prediction_log_stream, stream_prediction_log
from marketsignals.streaming.sentiment import SentimentStream, run_sentiment_stream, stream_sentiment
from tests.compare import diff_rows

SENTIMENT_ORDER = ["date"]
LOG_KEY = ["symbol", "date"]


def _split_files(df, folder: str, parts: int, seed: int, names: str = "part") -> None:
    """Write ``df`` as ``parts`` parquet files in a random row order, so later
    files can hold rows older than earlier ones."""
    shuffled = df.withColumn("_bucket", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        (shuffled.where(F.col("_bucket") == i).drop("_bucket").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"{names}{i}")))


def _sentiment_batch(spark, data_dir):
    return news_jobs.build_sentiment_table(spark, data_dir).toPandas()


def test_stream_sentiment_equals_batch_with_late_rows(spark, sf0001, scratch):
    responses = Inputs(spark, sf0001).responses()
    incoming = os.path.join(scratch, "incoming")
    _split_files(responses, incoming, parts=4, seed=7)
    # zero lateness sends every row older than the newest seen to the repair step
    got = run_sentiment_stream(spark, f"{incoming}/*", os.path.join(scratch, "state"),
                               lateness_days=0, max_files_per_trigger=1).toPandas()
    want = _sentiment_batch(spark, sf0001)
    assert len(want) > 0
    assert diff_rows(got[want.columns.tolist()], want) == []
    state = SentimentStream(spark, os.path.join(scratch, "state"))
    assert spark.read.parquet(state.deferred).count() > 0
    assert state.pending_days().isEmpty()
    repaired = state.sentiment.latest_commit()
    state.repair()
    assert state.sentiment.latest_commit() == repaired  # nothing is repaired twice


def test_stream_sentiment_restart_loses_and_repeats_nothing(spark, sf0001, scratch):
    responses = Inputs(spark, sf0001).responses()
    first, second = responses.randomSplit([0.5, 0.5], seed=3)
    incoming = os.path.join(scratch, "incoming")
    state = os.path.join(scratch, "state")
    _split_files(first, incoming, parts=2, seed=1, names="a")
    run_sentiment_stream(spark, f"{incoming}/*", state, max_files_per_trigger=1)
    # the second run resumes from the checkpoint and sees only the new files,
    # plus a repeated copy of an old one (overlapping fetches)
    _split_files(second, incoming, parts=2, seed=2, names="b")
    _split_files(first, incoming, parts=1, seed=4, names="c")
    got = run_sentiment_stream(spark, f"{incoming}/*", state).toPandas()
    want = _sentiment_batch(spark, sf0001)
    assert diff_rows(got[want.columns.tolist()], want) == []


def test_stream_sentiment_reads_a_table_of_several_files(spark, sf0001, scratch):
    Inputs(spark, sf0001).responses().repartition(3).write.parquet(os.path.join(scratch, "news_responses.parquet"))
    got = stream_sentiment(spark, scratch, out_root=os.path.join(scratch, "state")).toPandas()
    want = _sentiment_batch(spark, sf0001)
    assert diff_rows(got[want.columns.tolist()], want) == []


def _log_batch(spark, data_dir):
    return (sig_jobs.size_positions(spark, data_dir)
            .select(*LOG_KEY, "prob_up_5d", "vol_20", "position").toPandas())


def test_stream_prediction_log_equals_batch_in_any_order(spark, sf0001, scratch):
    inp = Inputs(spark, sf0001)
    regimes = inp.all_feature_rows().select(*LOG_KEY, *sig_jobs.REGIME_INPUTS)
    incoming = os.path.join(scratch, "log_in")
    _split_files(inp.log(), incoming, parts=3, seed=11)
    got = run_prediction_log_stream(spark, f"{incoming}/*", regimes, os.path.join(scratch, "s1"),
                                    max_files_per_trigger=1).toPandas()
    want = _log_batch(spark, sf0001)
    assert len(want) > 0
    assert diff_rows(got, want) == []


def test_stream_prediction_log_reads_a_table_of_several_files(spark, sf0001, scratch):
    inp = Inputs(spark, sf0001)
    for name in ("bars", "quote_panel", "news_responses", "prediction_log"):
        spark.read.parquet(inp.path(name)).repartition(2).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    got = stream_prediction_log(spark, scratch, out_root=os.path.join(scratch, "state")).toPandas()
    assert diff_rows(got, _log_batch(spark, sf0001)) == []


def test_replayed_log_batch_changes_nothing(spark, sf0001, scratch):
    inp = Inputs(spark, sf0001)
    regimes = inp.all_feature_rows().select(*LOG_KEY, *sig_jobs.REGIME_INPUTS)
    state = PredictionLogStream(spark, os.path.join(scratch, "s2"), regimes)
    rows = inp.log()
    state.process(rows, 0)
    before = state.log.read().toPandas()
    state.process(rows.limit(1), 0)
    after = state.log.read().toPandas()
    assert diff_rows(after, before) == []
