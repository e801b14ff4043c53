"""Keep the daily sentiment table current while news responses stream in.

Each micro-batch parses its responses, appends their articles to an article log
partitioned by UTC month, and recomputes the sentiment rows of the days it
touched from that log (de-duplicated with the batch survivor rule), upserting
them into the sentiment table as a new version. A day is recomputed from all of
its articles, so a repeat arriving in a later batch counts once.

Event time is tracked with a watermark on ``published_at``: rows more than
``lateness`` behind the newest time seen are still logged but their days are
deferred to the repair step, which runs when the available input has been
consumed and recomputes every day deferred since the last repair. The stream's checkpoint records its
progress; each micro-batch commits under its batch id, so a replayed batch is
skipped and a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.operators import sentiment as sent
from marketsignals.sources import news as news_src
from marketsignals.sources.tables import VersionedTable, path_exists, store_root, table

DEFAULT_LATENESS_DAYS = 2
SENTIMENT_TABLE = "stream_sentiment"
#: Deferred and repaired days, with the batch that deferred them.
DAYS_SCHEMA = "day date, batch_id bigint"


def _batch_articles(batch: DataFrame) -> DataFrame:
    arts = news_src.land_news(batch, keep_fetched_at=True)
    day = F.to_date("published_at")
    return arts.withColumns({"day": day, "month": F.trunc(day, "month")})


def _recompute(article_log: DataFrame, days: DataFrame) -> DataFrame:
    """Sentiment rows of ``days`` from every logged article of those days.

    ``days`` holds at most one row per calendar day, so it is broadcast; joining
    on the partition column ``month`` as well lets the scan skip every month
    the batch did not touch.
    """
    keys = days.select("day", F.trunc("day", "month").alias("month"))
    touched = article_log.join(F.broadcast(keys), ["month", "day"], "left_semi")
    return sent.sentiment_table(touched.drop("day", "month"))


def _upsert_days(sentiment: VersionedTable, fresh: DataFrame, days: DataFrame, tag: str) -> None:
    current = sentiment.read()
    kept = None if current is None else current.join(
        F.broadcast(days.withColumnRenamed("day", "date")), "date", "left_anti")
    merged = fresh if kept is None else kept.unionByName(fresh)
    sentiment.write(merged.select(*["date", *sent.SENTIMENT_COLUMNS]), tag=tag)


class SentimentStream:
    """The state folders of one stream: checkpoint, article log, deferred and repaired days."""

    def __init__(self, spark: SparkSession, root: str, lateness_days: int = DEFAULT_LATENESS_DAYS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lateness_days = lateness_days
        self.checkpoint = f"{self.root}/checkpoint"
        self.article_log = f"{self.root}/articles"
        self.sentiment = table(spark, self.root, SENTIMENT_TABLE)
        self.watermarks = table(spark, self.root, "watermark")
        self.deferred = f"{self.root}/deferred_days"
        self.repaired = f"{self.root}/repaired_days"

    def _watermark(self):
        last = self.watermarks.read()
        return None if last is None else last.agg(F.max("newest")).first()[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if self.sentiment.latest_commit(tag) is not None:
            return
        articles = _batch_articles(batch.drop("day", "month")).persist()
        try:
            newest_before = self._watermark()
            # one file per month and write task: the rebalance hint groups a month's
            # rows into few tasks and splits a month too large for one
            (articles.hint("rebalance", "month").write.mode("append")
             .partitionBy("month").parquet(self.article_log))
            if newest_before is None:
                on_time = articles
                late = articles.limit(0)
            else:
                cutoff = F.lit(newest_before) - F.expr(f"INTERVAL {self.lateness_days} DAYS")
                on_time = articles.where(F.col("published_at") >= cutoff)
                late = articles.where(F.col("published_at") < cutoff)
            (late.select("day", F.lit(batch_id).cast("bigint").alias("batch_id")).distinct()
             .write.mode("append").parquet(self.deferred))
            days = on_time.select("day").distinct()
            log = self.spark.read.parquet(self.article_log)
            _upsert_days(self.sentiment, _recompute(log, days), days, tag)
            newest = articles.agg(F.max("published_at").alias("newest"))
            if newest_before is not None:
                newest = newest.select(F.greatest("newest", F.lit(newest_before)).alias("newest"))
            self.watermarks.write(newest, tag=tag)
        finally:
            articles.unpersist()

    def repair(self) -> DataFrame:
        """Recompute every day deferred since the last repair; return the table.

        Days are marked as repaired after their rows are committed. A repair that stops
        in between is done again by the next one, with the same result.
        """
        pending = self.pending_days()
        if not pending.isEmpty():
            days = pending.select("day").distinct()
            log = self.spark.read.parquet(self.article_log)
            _upsert_days(self.sentiment, _recompute(log, days), days, "repair")
            pending.write.mode("append").parquet(self.repaired)
        return self.sentiment.read()

    def pending_days(self) -> DataFrame:
        """``(day, batch_id)`` of the days that await repair."""
        deferred, repaired = (
            self.spark.read.schema(DAYS_SCHEMA).parquet(path) if path_exists(self.spark, path)
            else self.spark.createDataFrame([], DAYS_SCHEMA) for path in (self.deferred, self.repaired))
        return deferred.subtract(repaired)


def run_sentiment_stream(spark: SparkSession, folder: str, root: str,
                         lateness_days: int = DEFAULT_LATENESS_DAYS,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every available response file in ``folder``, then repair, and return the table.

    ``folder`` may be a pattern that matches files, folders of files or both."""
    state = SentimentStream(spark, root, lateness_days)
    reader = spark.readStream.schema(news_src.RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(folder).writeStream.foreachBatch(state.process)
             .option("checkpointLocation", state.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state.repair()


def stream_sentiment(spark: SparkSession, data_dir: str, lateness_days: int = DEFAULT_LATENESS_DAYS,
                     out_root: str | None = None) -> DataFrame:
    """The daily sentiment table maintained by the stream over the landed responses."""
    root = out_root or store_root(spark, data_dir, "stream_sentiment")
    return run_sentiment_stream(spark, f"{data_dir.rstrip('/')}/news_responses*.parquet", root, lateness_days)
