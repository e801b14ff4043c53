"""Shards of nearly equal size whose groups stay together.

Longest-processing-time scheduling takes groups by size, the largest first, and gives each to the shard
with the least so far, which a heap finds. Only sizes matter for that, so groups of equal size are dealt together: the
schedule runs over a histogram of sizes, however many groups there are, and says how many of each size go to which shard. Spark
then numbers the groups of each size and looks their shard up.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from marketsignals.session import settled

#: Sizes count to so many binary digits, within 0.05 %. That bounds the histogram to about 110,000 rows.
DIGITS = 11
#: Rows are numbered in so many parts, so that no task numbers a whole shard or size.
PARTS = 1024


def size_class(size: Column) -> Column:
    """``size`` rounded down to :data:`DIGITS` binary digits."""
    drop = F.greatest(F.lit(0), F.length(F.bin(size)) - DIGITS - 1)
    return F.call_function("shiftleft", F.call_function("shiftright", size, drop), drop)


def schedule(histogram: list[tuple[int, int]], shards: int) -> dict[int, list[int]]:
    """For each size of a histogram of (size, groups), how many groups each shard takes.

    Gives the same loads as taking the groups one at a time from a heap of shards. Large counts are first
    filled up to a common level, which a search finds; the heap deals the rest.
    """
    loads, taken = [0] * shards, {}
    for size, groups in sorted(histogram, reverse=True):
        counts = [0] * shards
        if size and groups > 2 * shards:
            low, high = min(loads), max(loads) + size * groups
            while high - low > 1:  # the highest level that doesn't take more groups than there are
                level = (low + high) // 2
                low, high = (level, high) if sum(max(0, -(-(level - x) // size)) for x in loads) <= groups else (low, level)
            counts = [max(0, -(-(low - x) // size)) for x in loads]
        heap = [(load + size * n, n, k) for k, (load, n) in enumerate(zip(loads, counts))]
        heapq.heapify(heap)
        for _ in range(groups - sum(counts)):
            load, n, k = heap[0]
            heapq.heapreplace(heap, (load + size, n + 1, k))
        for load, n, k in heap:
            loads[k], counts[k] = load, n
        taken[size] = counts
    return taken


def _numbered(rows: DataFrame, within: str, order: list[str], name: str) -> DataFrame:
    """Number rows from 0 within each value of ``within``, a part at a time."""
    part = F.pmod(F.xxhash64(*order), F.lit(PARTS))
    rows = rows.withColumn("_part", part)
    before = rows.groupBy(within, "_part").count() \
        .withColumn("_before", F.sum("count").over(W.partitionBy(within).orderBy("_part")) - F.col("count")) \
        .select(F.col(within).alias("_within"), F.col("_part").alias("_p"), "_before")
    inner = F.row_number().over(W.partitionBy(within, "_part").orderBy(*order)) - 1
    return rows.withColumn("_inner", inner) \
        .join(before, (F.col(within) == F.col("_within")) & (F.col("_part") == F.col("_p"))) \
        .withColumn(name, F.col("_before") + F.col("_inner")).drop("_part", "_inner", "_within", "_p", "_before")


def shard_documents(docs: DataFrame, shards: int, overhead: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row of ``docs``.

    A row's size is its text's UTF-8 bytes (null: none) plus ``overhead``. Rows with equal texts form a group and share a
    shard; null and empty texts are two groups. Slots number the rows of a shard from 0 without gaps. One group
    larger than an even share makes its shard larger than the others. An empty table gives an empty result.
    """
    text = F.col(text_col).cast("string").cast("binary")
    rows = settled(docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"), F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b"")).alias("group"))
        .withColumn("size", F.col("bytes") + overhead).drop("bytes"))
    groups = rows.groupBy("group").agg(F.sum("size").alias("total")).withColumn("class", size_class(F.col("total")))
    groups = settled(groups)
    plan = schedule([tuple(row) for row in groups.groupBy("class").count().collect()], shards)
    ends = []
    for size, counts in plan.items():
        last, upto = 0, []
        for n in counts:
            upto.append(last := last + n)
        ends.append((size, upto))
    dealt = docs.sparkSession.createDataFrame(ends, "size_class long, upto array<long>")
    placed = _numbered(groups.select("group", "class"), "class", ["group"], "rank") \
        .join(F.broadcast(dealt), F.col("class") == F.col("size_class")) \
        .select(F.col("group").alias("_group"), F.size(F.filter("upto", lambda end: end <= F.col("rank"))).alias("shard"))
    whole = rows.join(placed, F.col("group") == F.col("_group")).select("doc_id", "size", "text_crc32", "shard", "group")
    return _numbered(settled(whole), "shard", ["doc_id", "group"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
