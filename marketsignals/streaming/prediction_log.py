"""Size scored rows as they stream in and fold them into the keyed prediction log.

The regime inputs of every price row are written as a table before the stream
starts, anew whenever bars, quotes or news have landed since; each micro-batch joins its rows to it, sizes them, and folds
them into the log: per ``(symbol, date)`` the row with the latest
``logged_at``, then the greatest ``run_id``, wins. Every micro-batch writes a
new complete log version committed under its batch id, so a replayed batch is
skipped, and the stream checkpoint makes a restart resume without loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketsignals.operators import predictions as pred
from marketsignals.plans import signals as sig
from marketsignals.plans.inputs import Inputs
from marketsignals.sources.tables import store_root, table

KEY = ["symbol", "date"]


class PredictionLogStream:
    def __init__(self, spark: SparkSession, root: str, regime_inputs: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.log = table(spark, self.root, "prediction_log")
        self.regimes = regime_inputs

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if self.log.latest_commit(tag) is not None:
            return
        rows = batch.select(*pred.LOG_SCHEMA.fieldNames())
        current = self.log.read(schema=pred.LOG_SCHEMA)
        folded = pred.upsert(current, rows)
        resized = sig.sized(sig.with_regime_inputs(folded.drop("position"), self.regimes))
        self.log.write(resized.select(*pred.LOG_SCHEMA.fieldNames()), tag=tag, schema=pred.LOG_SCHEMA)


def run_prediction_log_stream(spark: SparkSession, folder: str, regime_inputs: DataFrame,
                              root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every available log file in ``folder`` and return the folded log.

    ``folder`` may be a pattern that matches files, folders of files or both."""
    state = PredictionLogStream(spark, root, regime_inputs)
    reader = spark.readStream.schema(pred.LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(folder).writeStream.foreachBatch(state.process)
             .option("checkpointLocation", state.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    out = state.log.read(schema=pred.LOG_SCHEMA)
    if out is None:
        return spark.createDataFrame([], pred.LOG_SCHEMA).select(*pred.LOG_COLUMNS)
    return out.select(*pred.LOG_COLUMNS)


def stream_prediction_log(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The prediction log folded from the landed log read as a stream, with
    positions resized from each winning row."""
    inp = Inputs(spark, data_dir)
    root = out_root or store_root(spark, data_dir, "stream_prediction_log")
    regimes = table(spark, root, "regime_inputs")
    landed = inp.version()
    current = regimes.read(tag=landed)
    if current is None:
        current = regimes.write(inp.all_feature_rows().select(*KEY, *sig.REGIME_INPUTS), tag=landed)
    return run_prediction_log_stream(spark, f"{inp.data_dir}/prediction_log*.parquet", current, root)
