"""Model jobs: the training rows, fitting, calibration, scoring and the signal.

Training rows are the feature rows of each symbol's last 900 calendar days with
every input and label present, split into a training period and a final
365-day validation period. One pooled model is fitted over all symbols'
training rows; no validation row reaches any fit.

Fitting is the expensive step, so a fitted ensemble is saved beside the tables,
with its top importances, under the version of the landed data that it was fitted
to. Every job that scores with it, in this session or a later one, loads it; new data lead to a
new fit.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.operators import boosting
from marketsignals.operators import metrics as met
from marketsignals.operators import model as mdl
from marketsignals.functions.columns import by_symbol, symbol_partition
from marketsignals.operators import ledger as led
from marketsignals.operators.selection import VALID_DAYS, latest_row, time_split, trailing_period
from marketsignals.plans import signals as sig
from marketsignals.plans.features import LABEL, MODEL_INPUTS
from marketsignals.plans.inputs import DEFAULT_RUN_DATE, Inputs
from marketsignals.session import checkpoint_dir
from marketsignals.sources.tables import dataset_key, path_exists, store_root, table

KEY = ["symbol", "date"]
_FITTED: dict = {}
_LOCK = threading.Lock()


def usable_rows(features: DataFrame, inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    """Trailing period, then rows with every input, the label and the next-day return."""
    recent = trailing_period(features)
    return recent.dropna(subset=[*inputs, LABEL, "target_ret_1d"])


def split_rows(features: DataFrame, inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    return time_split(usable_rows(features, inputs))


def matrix(features: DataFrame, inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    return mdl.training_matrix(split_rows(features, inputs), inputs)


def fit_ensemble(features: DataFrame, params: mdl.BoostingParams = mdl.BoostingParams(),
                 inputs: list[str] = MODEL_INPUTS) -> mdl.CalibratedEnsemble:
    """Fit on the training rows only."""
    return fit_rows(split_rows(features, inputs), params, inputs)


def fit_rows(split: DataFrame, params: mdl.BoostingParams, inputs: list[str] = MODEL_INPUTS) -> mdl.CalibratedEnsemble:
    """Fit on those of the ``split`` rows that are marked for training.

    They are checkpointed first: fold assignment reads them twice (per-day counts,
    then the rows themselves), and the feature plan beneath them should run once.
    """
    checkpoint_dir(split.sparkSession)
    train = mdl.training_matrix(split, inputs).where(F.col("split") == "train").checkpoint()
    return mdl.fit_calibrated(train, params, inputs)


def ensemble_for(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
                 params: mdl.BoostingParams = mdl.BoostingParams(), features: DataFrame | None = None,
                 embargo: bool = False) -> mdl.CalibratedEnsemble:
    """The kept ensemble for the present data of a folder, fitted on first use.

    ``features`` is the feature table to fit to where a job has already written it.
    """
    inp = Inputs(spark, data_dir, as_of)
    root = store_root(spark, data_dir, "models")
    tag = dataset_key(inp.version(), as_of, params, embargo)
    key = (id(spark.sparkContext), root, tag)
    with _LOCK:
        if key not in _FITTED:
            kept = table(spark, root, "ensembles")
            if kept.latest_commit(tag) is None:
                split = split_rows(inp.features() if features is None else features)
                fitted = fit_rows(without_embargoed(split, inp.prices()) if embargo else split, params)
                path = f"{root}/fitted/{tag}"
                save_ensemble(spark, fitted, path)
                table(spark, root, "top_features").write(mdl.top_features(spark, fitted.base, MODEL_INPUTS), tag=tag)
                kept.write(spark.createDataFrame([(path,)], "path string"), tag=tag)
                _FITTED[key] = fitted
            else:
                _FITTED[key] = load_ensemble(spark, kept.read(tag=tag).first()["path"])
        return _FITTED[key]


def without_embargoed(split: DataFrame, prices: DataFrame) -> DataFrame:
    """``split`` rows without those training rows whose label looks into the
    validation period: the close five price rows on is dated on or after its start."""
    label_date = prices.select(*KEY, F.lead("date", 5).over(by_symbol()).alias("_label_date"))
    everything = symbol_partition()
    has_valid = F.max(F.col("split") == "valid").over(everything)
    cutoff = F.date_sub(F.max("date").over(everything), VALID_DAYS)
    late = has_valid & (F.col("split") == "train") & (F.col("_label_date") >= cutoff)
    return (split.join(label_date, KEY, "left").withColumn("_late", F.coalesce(late, F.lit(False)))
            .where(~F.col("_late")).drop("_late", "_label_date"))


def save_ensemble(spark: SparkSession, ens: mdl.CalibratedEnsemble, path: str) -> None:
    def save(model: mdl.Trees, to: str) -> None:
        if isinstance(model, boosting.BoostedTrees):
            spark.createDataFrame(model.rows(), boosting.TREES).coalesce(1).write.mode("overwrite").parquet(f"{to}/trees")
        else:
            model.write().overwrite().save(to)

    if ens.base is not None:
        save(ens.base, f"{path}/base")
    for i, (model, iso) in enumerate(ens.folds):
        save(model, f"{path}/fold{i}/model")
        iso.write().overwrite().save(f"{path}/fold{i}/isotonic")


def load_ensemble(spark: SparkSession, path: str, folds: int = mdl.FOLDS, inputs: list[str] = MODEL_INPUTS) -> mdl.CalibratedEnsemble:
    def load(at: str) -> mdl.Trees:
        if path_exists(spark, f"{at}/trees"):
            return boosting.BoostedTrees.of(spark.read.schema(boosting.TREES).parquet(f"{at}/trees"))
        return GBTClassificationModel.load(at)

    return mdl.CalibratedEnsemble(
        inputs=list(inputs), base=load(f"{path}/base"),
        folds=[(load(f"{path}/fold{i}/model"), IsotonicRegressionModel.load(f"{path}/fold{i}/isotonic")) for i in range(folds)])


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix(Inputs(spark, data_dir).features()).where(F.col("split") == "valid")


# -- jobs ----------------------------------------------------------------------

def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the feature rows with every key indicator, context value and label."""
    return Inputs(spark, data_dir).features().select(*KEY)


def trailing_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of each symbol's feature rows in its last 900 calendar days."""
    return trailing_period(Inputs(spark, data_dir).features()).select(*KEY)


def time_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable recent rows with their 'train' or 'valid' split."""
    return split_rows(Inputs(spark, data_dir).features()).select(*KEY, "split")


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 42 model inputs as an array and the 5-day direction label."""
    return matrix(Inputs(spark, data_dir).features()).select(*KEY, "split", "features", "label")


def fit_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored by the uncalibrated pooled model."""
    ens = ensemble_for(spark, data_dir)
    return mdl.score_uncalibrated(ens.base, _valid(spark, data_dir)).select(*KEY, "label", "prob_up")


def fit_calibrated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored by the mean of the calibrated fold models."""
    ens = ensemble_for(spark, data_dir)
    return mdl.score(ens, _valid(spark, data_dir)).select(*KEY, "label", "prob_up")


def score_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row scored by the calibrated ensemble (null with a null input)."""
    ens = ensemble_for(spark, data_dir)
    feats = Inputs(spark, data_dir).features()
    return mdl.score(ens, mdl.training_matrix(feats, MODEL_INPUTS)).select(*KEY, "prob_up")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most important inputs of the uncalibrated model."""
    return mdl.top_features(spark, ensemble_for(spark, data_dir).base, MODEL_INPUTS)


def evaluate(scored: DataFrame, split: DataFrame) -> DataFrame:
    """Per symbol: training and validation counts, hold-out accuracy and AUC."""
    counts = split.groupBy("symbol").agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("n_train"),
        F.sum(F.when(F.col("split") == "valid", 1).otherwise(0)).cast("bigint").alias("n_valid"))
    acc = met.direction_accuracy(scored, prob="prob_up", label="label").select("symbol", "accuracy")
    auc = met.roc_auc(scored, prob="prob_up", label="label").select("symbol", "auc")
    return (counts.join(acc, "symbol", "left").join(auc, "symbol", "left")
            .select("symbol", "n_train", "n_valid", "accuracy", "auc"))


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the calibrated model and report hold-out accuracy and AUC per symbol.

    The counts, the accuracy and the AUC are three aggregations of the same
    matrix; it is checkpointed once (its size is bounded by the trailing period)
    so the feature plan beneath it runs once rather than three times.
    """
    feats = Inputs(spark, data_dir).features()
    ens = ensemble_for(spark, data_dir)
    checkpoint_dir(spark)
    m = matrix(feats).checkpoint()
    scored = mdl.score(ens, m.where(F.col("split") == "valid"))
    return evaluate(scored, m)


def signal_from(ens: mdl.CalibratedEnsemble, features: DataFrame) -> DataFrame:
    """Score each symbol's latest feature row and size its position.

    The row keeps its sizing inputs beside the model inputs, so scoring and
    sizing are projections of the same row and need no join back.
    """
    last = latest_row(features)
    rows = last.select(*KEY, "vol_20", *sig.REGIME_INPUTS,
                       F.array(*[F.col(c).cast("double") for c in MODEL_INPUTS]).alias("features"))
    scored = mdl.score(ens, rows, out="prob_up_5d").drop("features")
    return sig.sized(scored).select(*KEY, "prob_up_5d", "vol_20", "position")


def latest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's signal per symbol from its latest labelled feature row."""
    ens = ensemble_for(spark, data_dir)
    return signal_from(ens, Inputs(spark, data_dir).features())


def _with_model_inputs(rows: DataFrame, *more: str) -> DataFrame:
    """What scoring and sizing a row need, so that both are projections of it."""
    return rows.select(*KEY, "vol_20", *sig.REGIME_INPUTS, *more,
                       F.array(*[F.col(c).cast("double") for c in MODEL_INPUTS]).alias("features"))


def holdout_backtest(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
                     out_root: str | None = None) -> DataFrame:
    """What the kept model would have earned in its own validation year.

    Sizes each validation row's calibrated probability and accounts the positions per
    symbol. Writes the ledger and its statistics as new versions and returns the ledger.
    """
    ens = ensemble_for(spark, data_dir, as_of)
    valid = split_rows(Inputs(spark, data_dir, as_of).features()).where(F.col("split") == "valid")
    scored = mdl.score(ens, _with_model_inputs(valid, "target_ret_1d"), out="prob_up_5d").drop("features")
    ledger = led.account(sig.sized(scored)).withColumnRenamed("prob_up_5d", "prob_up").select(*led.LEDGER_COLUMNS)
    root = out_root or store_root(spark, data_dir, as_of)
    written = table(spark, root, "holdout_ledger").write(ledger, tag=as_of.isoformat())
    table(spark, root, "holdout_stats").write(met.validation_stats(written), tag=as_of.isoformat())
    return written


def newest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal of each symbol's newest price row with all model inputs.

    That row's forward returns are not known yet, so it is never part of a fit.
    ``last_price_date`` is later than ``date`` where the newest rows lack an input.
    """
    rows = _with_model_inputs(Inputs(spark, data_dir).all_feature_rows())
    complete = F.forall("features", lambda x: x.isNotNull())
    newest = rows.groupBy("symbol").agg(F.max("date").alias("last_price_date"),
                                        F.max_by(F.struct(*[c for c in rows.columns if c != "symbol"]), F.when(complete, F.col("date"))).alias("row"))
    scored = mdl.score(ensemble_for(spark, data_dir), newest.where("row is not null").select("symbol", "last_price_date", "row.*"), out="prob_up_5d")
    return sig.sized(scored).select(*KEY, "last_price_date", "prob_up_5d", "vol_20", "position")


def embargo_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy and AUC of a model fitted without the training rows whose
    labels reach into the validation period, and how many those are."""
    inp = Inputs(spark, data_dir)
    checkpoint_dir(spark)
    split = split_rows(inp.features()).checkpoint()
    kept = without_embargoed(split, inp.prices())
    valid = mdl.training_matrix(split.where(F.col("split") == "valid"), MODEL_INPUTS)
    report = evaluate(mdl.score(ensemble_for(spark, data_dir, embargo=True), valid), kept)
    before = split.groupBy("symbol").agg(F.count_if(F.col("split") == "train").alias("_before"))
    return report.join(before, "symbol", "right").select(
        "symbol", F.coalesce("n_train", F.lit(0)).alias("n_train"), (F.col("_before") - F.coalesce("n_train", F.lit(0))).alias("n_embargoed"),
        F.coalesce("n_valid", F.lit(0)).alias("n_valid"), "accuracy", "auc")
