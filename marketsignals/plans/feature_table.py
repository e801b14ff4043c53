"""The feature-table job: land, derive and write the daily feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketsignals.plans.inputs import DEFAULT_RUN_DATE, Inputs
from marketsignals.sources.tables import store_root, table


def build_feature_table(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
                        out_root: str | None = None) -> DataFrame:
    """``symbol`` plus the 54 feature columns of every complete price row,
    written as a new version of the feature table and returned read back."""
    feats = Inputs(spark, data_dir, as_of).features()
    root = out_root or store_root(spark, data_dir, as_of)
    return table(spark, root, "features").write(feats, tag=as_of.isoformat())
