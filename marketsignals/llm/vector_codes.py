"""Short codes for vectors: the nearest entry of a small codebook for each part of a vector.

Each vector is cut into equal parts, and each part position has its own codebook. Rounds of assigning parts to their nearest entries and moving each
entry to the mean of its parts fit the codebooks. Everything is integer arithmetic, so the result doesn't depend on how rows are
distributed.

The nearest entry is found with a GNAT, a geometric near-neighbour access tree, over the codebook. Some entries are split points; each
other entry hangs under the nearest of them. A split point keeps, for each subtree, the range of distances from itself to the entries there.
A query whose own distance to the split point is too far outside that range can't have its nearest entry in that subtree. Distances are rounded such
that a subtree is only dropped if all its entries are truly farther away, and squared distances in integers decide, ties to the lower index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components count in steps of 1/4096.
STEPS = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Integers below this keep all squared distances exact in 64 bits; larger ones are handled as Python integers.
EXACT = 1 << 26
#: Sums of very large integers are shipped in limbs of so many bits.
LIMB = 40
#: Vectors handled at a time.
BLOCK = 4096


def squared(queries: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows to a point."""
    apart = queries - point
    return (apart * apart).sum(axis=1)


def spread(squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the roots of exact squares."""
    roots = np.sqrt(squares.astype(np.float64))
    return roots * (1 - 1e-12), roots * (1 + 1e-12)


class Gnat:
    """A tree over the rows ``which`` of ``entries``."""

    def __init__(self, entries: np.ndarray, which: np.ndarray | None = None, splits: int = 4):
        which = np.arange(len(entries)) if which is None else which
        self.entries = entries
        self.splits = self._far_apart(which, splits)
        rest = np.setdiff1d(which, self.splits)
        near = np.array([squared(entries[rest], entries[s]) for s in self.splits]).argmin(axis=0) if len(rest) else rest
        groups = [rest[near == k] for k in range(len(self.splits))]
        self.children = [Gnat(entries, group, splits) if len(group) else None for group in groups]
        # ranges[i][k]: least and largest distance from split point i to the entries under split point k.
        self.ranges = [[self._range(s, group) for group in groups] for s in self.splits]

    def _far_apart(self, which: np.ndarray, count: int) -> list[int]:
        """Split points, each as far as possible from those before it."""
        chosen, least = [int(which[0])], None
        while len(chosen) < min(count, len(which)):
            last = squared(self.entries[which], self.entries[chosen[-1]])
            least = last if least is None else np.minimum(least, last)
            if not least.max():
                # Copies of the split points are left; as children they are compared like any other.
                break
            chosen.append(int(which[least.argmax()]))
        return chosen

    def _range(self, split: int, group: np.ndarray) -> tuple[float, float]:
        if not len(group):
            return 0.0, 0.0
        low, high = spread(squared(self.entries[group], self.entries[split]))
        return float(low.min()), float(high.max())

    def search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, entry: np.ndarray) -> None:
        """Improve ``best`` (squared distances) and ``entry`` for the given rows of ``queries``."""
        lows, highs = [], []
        for split in self.splits:
            now = squared(queries[rows], self.entries[split])
            closer = (now < best[rows]) | (now == best[rows]) & (split < entry[rows])
            best[rows[closer]], entry[rows[closer]] = now[closer], split
            low, high = spread(now)
            lows.append(low)
            highs.append(high)
        for k, child in enumerate(self.children):
            if child is None:
                continue
            reach = spread(best[rows])[1]
            stays = np.ones(len(rows), bool)
            for low, high, ranges in zip(lows, highs, self.ranges):
                # Strictly farther: an entry at the same distance may have the lower index.
                stays &= (low - ranges[k][1] <= reach) & (ranges[k][0] - high <= reach)
            if stays.any():
                child.search(queries, rows[stays], best, entry)


def nearest(queries: np.ndarray, tree: Gnat) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, the lowest of equally near ones, and its squared distance."""
    best, entry = squared(queries, tree.entries[0]), np.zeros(len(queries), np.int64)
    tree.search(queries, np.arange(len(queries)), best, entry)
    return entry, best


def whole_steps(values: np.ndarray) -> np.ndarray:
    """floor(4096 x) of finite values, as 64-bit or Python integers."""
    scaled = np.floor(values.astype(np.float64) * STEPS)  # exact: the factor is a power of two
    if np.abs(scaled).max(initial=0) < EXACT:
        return scaled.astype(np.int64)
    return np.array([int(x) for x in scaled.tolist()], object)


def vectors(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Integer rows of a column of vectors with ``size`` finite components each, a block at a time."""
    for at in range(0, len(column), BLOCK):
        part = column.slice(at, BLOCK)
        yield whole_steps(part.flatten().to_numpy(zero_copy_only=False)).reshape(-1, size)


@dataclass(frozen=True)
class Codebooks:
    """``entries[part][index]``: lists of integers."""

    entries: list[list[list[int]]]

    def trees(self) -> list[Gnat]:
        largest = max((abs(x) for part in self.entries for entry in part for x in entry), default=0)
        return [Gnat(np.array(part, np.int64 if largest < EXACT else object).reshape(len(part), -1)) for part in self.entries]

    def text(self) -> str:
        return ",".join(str(x) for part in self.entries for entry in part for x in entry)


def _sums(books: Codebooks, size: int):
    """For each part and entry, the number of parts nearest to it (place -1) and the sums of their components, in limbs."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, width, total = books.trees(), size // len(books.entries), {}
        for batch in batches:
            for rows in vectors(batch.column(0), size):
                for part, tree in enumerate(trees):
                    cut = rows[:, part * width:(part + 1) * width]
                    entry, _ = nearest(cut, tree)
                    order = np.argsort(entry, kind="stable")
                    used, first = np.unique(entry[order], return_index=True)
                    for k, values, n in zip(used.tolist(), np.add.reduceat(cut[order], first).tolist(), np.diff(np.r_[first, len(cut)]).tolist()):
                        old = total.get((part, k), [0] * (width + 1))
                        total[part, k] = [a + b for a, b in zip(old, [n, *values])]
        found = []
        for (part, entry), values in total.items():
            for place, value in enumerate(values, -1):
                limb = 0
                while value or not limb:
                    low = value if abs(value) < 1 << LIMB else value % (1 << LIMB)
                    found.append((part, entry, place, limb, low))
                    value, limb = (value - low) >> LIMB, limb + 1
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 5,
                                         names=["part", "entry", "place", "limb", "value"])
    return sums


def fit(kept: DataFrame, size: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for the rows (id, vector) of ``kept``, all with ``size`` finite components.

    They start as the parts of the ``entries`` rows with the least ids. In each round Spark adds up the parts nearest to each entry, and
    the entry moves to their mean, rounded down. Entries without parts stay.
    """
    width = size // parts
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    first = [whole_steps(np.array(row["vector"])).tolist() for row in first]
    books = Codebooks([[row[part * width:(part + 1) * width] for row in first] for part in range(parts)])
    for _ in range(rounds if first else 0):
        # A few numbers for each component of the codebooks, however many vectors there are.
        sums = kept.select("vector").mapInArrow(_sums(books, size), "part long, entry long, place long, limb long, value long") \
            .groupBy("part", "entry", "place", "limb").agg(F.sum("value").alias("value")).collect()
        total = {}
        for part, entry, place, limb, value in sums:
            total[part, entry, place] = total.get((part, entry, place), 0) + (value << LIMB * limb)
        books = Codebooks([[[total[p, k, i] // total[p, k, -1] for i in range(width)] if (p, k, -1) in total else entry
                            for k, entry in enumerate(part)] for p, part in enumerate(books.entries)])
    return books


def codes(books: Codebooks, size: int):
    """Function of a column of vectors with ``size`` finite components: its ``code``, two hex digits for each part, and ``error``, the
    squared distance to the vector that the code stands for, at most the largest long."""
    @F.arrow_udf("struct<code: string, error: long>")
    def of(column: pa.Array) -> pa.Array:
        trees, code, error = books.trees(), [], []
        width = size // len(trees)
        for rows in vectors(column, size):
            found = [nearest(rows[:, part * width:(part + 1) * width], tree) for part, tree in enumerate(trees)]
            code += [row.tobytes().hex() for row in np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)]
            error += [min(x, (1 << 63) - 1) for x in sum(apart for _, apart in found).tolist()]
        return pa.StructArray.from_arrays([pa.array(code, pa.string()), pa.array(error, pa.int64())], ["code", "error"])
    return of


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Rows (id_col, *keep, code, error) for the vectors of ``table``, and the codebooks behind the codes.

    Components count as 32-bit floats. Null vectors and those with a null or non-finite component are left out, and so are vectors of another length than that
    of the least id. Repeated rows each count, and null ids come last. The length must be a multiple of ``parts``. An empty
    table gives an empty result and empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("an entry has two hex digits: there can be 1 to 256")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector"), F.struct(*keep, F.lit(0)).alias("kept")) \
        .where(finite & (F.size("vector") > 0))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    size = first[0] if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == size)
    books = fit(kept, size, parts, entries, rounds)
    coded = kept.select("id", "kept", codes(books, size)("vector").alias("found"))
    return coded.select(F.col("id").alias(id_col), *(F.col("kept")[c].alias(c) for c in keep), "found.code", "found.error"), books
