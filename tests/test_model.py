"""The direction model: fold assignment, the planted-signal law, the time
split, importances and the resumable daily run.

Fits here use few trees to keep the suite fast; the laws tested hold for any
number of trees.
"""

import datetime as dt

import pandas as pd
import pytest
from marketsignals.operators.selection import time_split
from marketsignals.plans import model as model_jobs
from marketsignals.plans.inputs import Inputs


@pytest.fixture(scope="module")
def feats(spark, sf0001):
    rows = Inputs(spark, sf0001).features().persist()
    yield rows
    rows.unpersist()  # other tests look at the plan of the same table


def test_embargoed_rows_are_the_last_five_training_rows(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(500)]
    prices = spark.createDataFrame([(s, day) for s in "ab" for day in days], "symbol string, date date")
    short = days[:100]
    rows = [("a", day) for day in days[:-5]] + [("b", day) for day in short]
    split = time_split(spark.createDataFrame(rows, "symbol string, date date"))
    kept = {tuple(row) for row in model_jobs.without_embargoed(split, prices).collect()}
    cutoff = days[-6] - dt.timedelta(days=365)
    late = {cutoff - dt.timedelta(days=i) for i in range(1, 6)}
    assert {row[:2] for row in kept} == {row for row in rows if row[0] == "b" or row[1] not in late}
