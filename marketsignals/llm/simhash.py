"""Near-duplicate documents by SimHash fingerprints and BK-trees.

The fingerprint of a text has a bit set where most of its shingles' hashes have it set. Similar
texts have fingerprints that differ in few bits. A BK-tree finds them: each
child hangs under its parent by their distance, so that a search within a radius follows few edges.

One tree over a whole corpus would be as large as the corpus needs, so the fingerprints are sharded first.
Two fingerprints that differ in up to three bits agree in one of four quarters and, in what remains, in one of four
parts again. That gives each fingerprint 16 keys of 28 bits or more. Each key's
fingerprints form one small tree, and no close pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsignals.operators.components import connected_components
from marketsignals.session import settled

SHINGLE = 3
#: The keys below find all pairs up to this distance.
MAX_BITS = 3


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    from xxhash import xxh64_intdigest
    words = (text or "").encode().lower().split()  # for bytes: A-Z only, and the six ASCII white-space characters
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """Column of fingerprints of a column of texts."""
    @F.pandas_udf("long")
    def of(texts):
        return texts.map(lambda text: fingerprint(text, shingle)).astype("int64")

    return of(F.coalesce(text.cast("string"), F.lit("")))


def distance(a: int, b: int) -> int:
    """Bits in which two signed 64-bit fingerprints differ."""
    return ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count()


class BKTree:
    """Fingerprints under their parent by distance, and which of them are linked."""

    def __init__(self, radius: int):
        self.radius, self.top, self.children, self.root, self.groups = radius, None, {}, {}, 0

    def group(self, x: int) -> int:
        while self.root[x] != x:
            self.root[x] = x = self.root[self.root[x]]
        return x

    def add(self, x: int) -> None:
        """Link ``x`` to what lies within the radius, then hang it into the tree."""
        self.root[x], before = x, self.groups
        self.groups += 1
        stack = [] if self.top is None else [self.top]
        while stack and not (self.groups == 1 <= before):  # all linked: further links add nothing
            node = stack.pop()
            apart = distance(node, x)
            if apart <= self.radius and (a := self.group(node)) != (b := self.group(x)):
                self.root[max(a, b)] = min(a, b)
                self.groups -= 1
            stack.extend(child for d, child in self.children[node].items() if abs(d - apart) <= self.radius)
        self.children[x] = {}
        if self.top is None:
            self.top = x
            return
        node = self.top
        while (child := self.children[node].get(apart := distance(node, x))) is not None:
            node = child
        self.children[node][apart] = x

    def links(self) -> Iterator[tuple[int, int]]:
        return ((x, self.group(x)) for x in self.root if self.root[x] != x)


def _keys(print_: Column) -> Column:
    """The 16 shard keys of a fingerprint, each marked with its place."""
    def part(at: int, size: int) -> Column:
        return F.shiftrightunsigned(print_, at).bitwiseAND(F.lit((1 << size) - 1))

    found = []
    for quarter in range(4):
        rest = [(16 * other + at, 4) for other in range(4) if other != quarter for at in range(0, 16, 4)]
        for place in range(4):
            key = part(16 * quarter, 16)
            for at, size in rest[3 * place:3 * place + 3]:
                key = F.shiftleft(key, size).bitwiseOR(part(at, size))
            found.append(F.shiftleft(key, 4).bitwiseOR(F.lit(4 * quarter + place)))
    return F.array(*found)


def _links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each shard of (shard, print) rows that come sorted by shard."""
        tree, shard, last, found = BKTree(radius), None, None, []
        for batch in batches:
            shards, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            same = np.r_[shard is not None and len(shards) > 0 and shards[0] == shard, shards[1:] == shards[:-1]]
            for i in np.flatnonzero(same):
                # Only shards with two prints or more come here; the first opens a tree.
                if i == 0 or not same[i - 1]:
                    if i or last is not None:
                        found.extend(tree.links())
                        tree = BKTree(radius)
                        tree.add(int(prints[i - 1]) if i else last)
                tree.add(int(prints[i]))
                last = None
            if len(shards):
                shard = shards[-1]
                last = None if same[-1] else int(prints[-1])
            if len(found) > 100_000:
                yield _pairs(found)
                found = []
        found.extend(tree.links())
        yield _pairs(found)
    return links


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _with_least(prints: DataFrame, order: str, max_bits: int) -> DataFrame:
    """``prints`` with a column ``least``: the least value of the column ``order`` in the component of each row's fingerprint."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    kinds = settled(prints.groupBy("fingerprint").agg(F.min(order).alias("least")))
    shards = kinds.select(F.explode(_keys(F.col("fingerprint"))).alias("shard"), "fingerprint")
    links = shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(_links(max_bits), "a long, b long")
    roots = connected_components(links)
    rooted = kinds.join(roots, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("_least"))
    of_print = rooted.join(named, "root").select(F.col("fingerprint").alias("_print"), F.col("_least").alias("least"))
    return prints.join(of_print, F.col("fingerprint") == F.col("_print"), "left").drop("_print")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, fingerprint, component_id), a row for each row of ``docs``.

    Documents are linked where their fingerprints differ in ``max_bits`` bits or fewer, and
    component_id is the least id that can be reached over links. Texts without words, nulls included, have
    fingerprint 0 and are linked like any other. Null ids keep their row and never name a component, unless it has no other. An
    empty table gives an empty result.
    """
    prints = settled(docs.select(F.col(id_col), fingerprints(F.col(text_col), shingle).alias("fingerprint")))
    return _with_least(prints, id_col, max_bits).withColumnRenamed("least", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their near duplicates: of each component, one row stays.

    It is the one with the least id, null ids last; among texts that share this id, the one with the least hash. Of rows that
    repeat both id and text, any one stays.
    """
    row = F.struct(F.col(id_col).isNull().alias("nameless"), F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("text"))
    prints = settled(docs.select(row.alias("_row"), fingerprints(F.col(text_col), shingle).alias("fingerprint")))
    rows = settled(_with_least(prints, "_row", max_bits).groupBy("_row").agg((F.min("least") == F.col("_row")).alias("stays"), F.count("*").alias("n")))
    marked = docs.select(F.struct(*docs.columns).alias("_doc"), row.alias("_row"))
    once = marked.join(rows.where("not stays or n > 1").select("_row"), "_row", "left_anti")
    repeated = rows.where("stays and n > 1").select("_row")
    if not repeated.isEmpty():
        once = once.unionByName(marked.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return once.select("_doc.*")
