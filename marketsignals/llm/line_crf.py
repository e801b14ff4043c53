"""Document quality from a linear-chain conditional random field over lines.

Good and bad lines come in blocks, so a line's neighbours say much about it. The field labels all lines of a document
jointly: from what each line and its two neighbours look like, and from how labels follow each other. The forward-backward
method gives each line's probability of being good, and their mean, weighted by the lines' lengths, is the document's quality.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bounds of the training sample: so many documents, and from each one chain of so many lines.
SAMPLE, CHAIN = 4000, 64
#: So many documents follow each other in a training chain, so that the field sees labels change.
JOINED = 4
#: Documents below this quality are rejected.
GOOD = 0.7

SIGNS = b"#*$%&|<>=_~^{}[]\\@+"
ENDS = (".", "!", "?", ":", ";", '"', "'", ")", "»", "”", "。", "！", "？")
PILED = re.compile(r"([!?#*$%&.,])\1")
#: What a line looks like: values of about 0 to 1.
LOOKS = ("words", "word length", "signs", "piled marks", "separators", "capitals", "digits", "ends as a sentence", "variety", "stutter", "seen before")
N = len(LOOKS)


def looks(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One row of :data:`LOOKS` for each line with words, and the lines' lengths. A text without words has one empty line."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        data = line.encode()
        letters = sum(map(len, words))
        rows.append((min(1, math.log1p(n) / 6), min(1, letters / n / 12), min(1, 4 * (len(data) - len(data.translate(None, SIGNS))) / size),
                     min(1, 2 * len(PILED.findall(line)) / n), min(1, 2 * line.count("|") / n),
                     sum(map(str.isupper, words)) / n, min(1, 4 * sum(map(str.isdigit, line)) / size) if not line.isalpha() else 0.0,
                     float(line.rstrip().endswith(ENDS)), len(set(words)) / n, sum(map(str.__eq__, words, words[1:])) / n, float(line in seen)))
        sizes.append(letters)
        seen.add(line)
    return np.array(rows or [(0.0,) * N]), np.array(sizes or [1])


def with_neighbours(rows: np.ndarray) -> np.ndarray:
    """Each line's looks, those of the lines before and after, and a constant."""
    none = np.zeros((1, rows.shape[1]))
    return np.hstack([rows, np.vstack([none, rows[:-1]]), np.vstack([rows[1:], none]), np.ones((len(rows), 1))])


@dataclass(frozen=True)
class LineField:
    """``weights`` of a line's features for the label good, and ``follow[a][b]``, the score of label b after a."""

    weights: np.ndarray
    follow: np.ndarray

    def marginals(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each line is good, by the forward-backward method."""
        lifts = np.exp(np.clip(with_neighbours(rows) @ self.weights, -30, 30)).tolist()
        (bb, bg), (gb, gg) = np.exp(self.follow).tolist()
        forward, back = [], []
        bad, good = 1.0, 1.0
        for i, lift in enumerate(lifts):
            if i:
                bad, good = bad * bb + good * gb, bad * bg + good * gg
            good *= lift
            total = bad + good
            bad, good = bad / total, good / total
            forward.append((bad, good))
        bad, good = 1.0, 1.0
        for i in range(len(lifts) - 1, -1, -1):
            back.append((bad, good))
            lifted = good * lifts[i]
            bad, good = bb * bad + bg * lifted, gb * bad + gg * lifted
            total = bad + good
            bad, good = bad / total, good / total
        return np.array([g * y / (b * x + g * y) for (b, g), (x, y) in zip(forward, reversed(back))])

    def quality(self, text: str | None) -> float:
        rows, sizes = looks(text or "")
        return float(np.clip(np.average(self.marginals(rows), weights=sizes), 0, 1))


def fit(chains: list[np.ndarray], good: list[np.ndarray], steps: int = 300, decay: float = 1e-3) -> LineField:
    """Fit a field to chains of lines, given which lines are good.

    Gradient ascent (Adam) on the mean log-likelihood per chain. All chains move one line at a time, the longest first.
    """
    order = np.argsort([-len(c) for c in chains], kind="stable")
    chains, good = [chains[i] for i in order], [good[i] for i in order]
    sizes = np.array([len(c) for c in chains])
    active = [int((sizes > t).sum()) for t in range(sizes[0])]
    features = np.vstack([with_neighbours(c) for c in chains])
    first = np.r_[0, np.cumsum(sizes)[:-1]]
    at = [first[:n] + t for t, n in enumerate(active)]
    truth = np.concatenate(good).astype(int)
    weights, follow = np.zeros(features.shape[1]), np.zeros((2, 2))
    seen_follow = np.zeros((2, 2))
    for labels in good:
        np.add.at(seen_follow, (labels[:-1], labels[1:]), 1)
    state = np.concatenate([weights, follow.ravel()])
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, follow = state[:-4], state[-4:].reshape(2, 2)
        lift = np.stack([np.zeros(len(features)), np.clip(features @ weights, -30, 30)], axis=1)
        lift = np.exp(lift - lift.max(axis=1, keepdims=True))
        jump = np.exp(follow)
        forward, back = np.empty_like(lift), np.ones_like(lift)
        for t, rows in enumerate(at):
            now = lift[rows] if t == 0 else (forward[rows - 1] @ jump) * lift[rows]
            forward[rows] = now / now.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for rows in reversed(at[1:]):
            ahead = lift[rows] * back[rows]
            both = forward[rows - 1][:, :, None] * jump * ahead[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            now = ahead @ jump.T
            back[rows - 1] = now / now.sum(axis=1, keepdims=True)
        both = forward * back
        is_good = both[:, 1] / both.sum(axis=1)
        slope = np.concatenate([features.T @ (truth - is_good), (seen_follow - pairs).ravel()]) / len(chains) - decay * state
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        state = state + 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineField(state[:-4], state[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> LineField:
    """Fit a field to ``sample`` labelled documents, chosen by a hash of their id.

    Lines of a document take its label (1 is good). Chains join the lines of several documents, good and bad ones in the order of the hash, so
    that labels change within them as they do in a page with an advertisement. Rows without a label or id are left out. Without both kinds
    of label the field is neutral, and every text scores one half.
    """
    chosen = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_good")).dropna() \
        .orderBy(F.xxhash64("_id"), "_id", "_good").limit(sample)

    @F.pandas_udf("array<double>")
    def chain(ids, texts):
        def one(id_, text):
            rows = looks(text)[0]
            start = CHAIN * (id_ % -(-len(rows) // CHAIN))
            return rows[start:start + CHAIN].ravel()
        return ids.combine(texts.fillna(""), one)

    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).cast("string").alias("_text"))
    rows = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")) \
        .select(F.xxhash64("_id").alias("_at"), "_good", chain(F.xxhash64("_id").bitwiseAND(F.lit((1 << 31) - 1)), F.col("_text")).alias("looks")).collect()
    rows.sort(key=lambda row: (row["_at"], row["looks"]))
    good = np.array([row["_good"] for row in rows])
    if len(set(good.tolist())) < 2:
        return LineField(np.zeros(3 * N + 1), np.zeros((2, 2)))
    looks_of = [np.array(row["looks"]).reshape(-1, N) for row in rows]
    labels = [np.full(len(lines), label) for lines, label in zip(looks_of, good)]
    together = [slice(at, at + JOINED) for at in range(0, len(rows), JOINED)]
    return fit([np.vstack(looks_of[part]) for part in together], [np.concatenate(labels[part]) for part in together])


def quality(text: Column, field: LineField) -> Column:
    """Quality of each text, 0 to 1. Empty and null texts score as one empty line."""
    @F.pandas_udf("double")
    def of(texts):
        return texts.map(field.quality).astype(float)

    return of(F.coalesce(text.cast("string"), F.lit("")))
