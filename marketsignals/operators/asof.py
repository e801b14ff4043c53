"""What was known at a point in time.

An as-of join gives each row the latest row of another table that is not later. Both
tables are merged into one ordered stream per key, and the last row of the other table is
carried along. Each row is shuffled once and no pairs are formed, however many versions a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(rows: DataFrame, versions: DataFrame, keys: list[str], at: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with a struct ``known``: the row of ``versions`` with equal ``keys`` and the greatest
    ``at`` that is not after its own, or null.

    Of versions at the same time, the one with the greatest ``ties`` counts. Null keys equal each other. Versions without
    a time are never known.
    """
    own = [F.col(key).alias(f"_key{i}") for i, key in enumerate(keys)]
    left = rows.select(*own, F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    right = versions.where(F.col(at).isNotNull()).select(*own, F.col(at).alias("_at"), F.struct(F.lit(0), *ties).alias("_order"), F.struct(*versions.columns).alias("_version"))
    # Nulls come last: a row sees all versions of its own time.
    stream = Window.partitionBy(*(f"_key{i}" for i in range(len(keys)))).orderBy("_at", F.col("_order").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    return (right.unionByName(left, allowMissingColumns=True)
            .select("_row", F.last("_version", ignorenulls=True).over(stream).alias("known"))
            .where(F.col("_row").isNotNull()).select("_row.*", "known"))


def known_by_day(quotes: DataFrame, days: DataFrame, series: list[str], max_age: int) -> DataFrame:
    """(series, date, value, age) for each of ``days(date)`` and each of ``series`` with a usable quote
    in ``quotes(series, date, value)`` at most ``max_age`` days old; age counts the days since."""
    usable = quotes.where(F.col("value").isNotNull() & ~F.isnan("value"))
    asked = days.select("date", F.explode(F.array(*map(F.lit, series))).alias("series"))
    age = F.date_diff("date", "known.date")
    return (asof_join(asked, usable, ["series"], "date").where(age <= max_age)
            .select("series", "date", "known.value", age.alias("age")))
