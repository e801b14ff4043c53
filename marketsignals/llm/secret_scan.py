"""Secrets in texts: rules for known forms, and a character network for the rest.

Rules find values assigned to a telling name, access keys and long hexadecimal strings. They miss secrets that stand without their name or
in another form. So every long run of letters, digits and signs is also looked at by a small convolutional network: filters slide over the characters of the
run and of its surroundings, the strongest response of each filter counts, and a weighted sum gives a score.

The network learns from what the rules found. Half of these secrets are moved into the surroundings of ordinary runs, and half are spelt anew with
random characters of another alphabet. So it must know a secret by its own looks, and not only in the form that the rules know. Its
scores are calibrated on findings kept apart, and a threshold for each kind of run is the highest that still finds the wanted share of those.

All findings of all texts take part. They are dealt into batches, and for each step the tasks add up the slopes of one batch, each over its own rows.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsignals.session import settled

LEAST = 12
#: Rules by kind: a pattern, its group that must have so many characters, and that number.
RULES = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, LEAST),
    "access": (re.compile("AKIA[A-Z0-9]{14,}"), 0, 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16),
}
#: Spans that only the network finds.
LEARNED = "learned"
KINDS = [*RULES, LEARNED]
#: What the network looks at.
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{LEAST},}}")
#: A sign before a value that is long enough to be assigned.
SIGN = re.compile(rf"""[:=](?=\x20*["']?[A-Za-z0-9+/_.=-]{{{LEAST}}})""")
DIGIT = re.compile("[0-9]")

#: Characters before and after a run that count as its surroundings.
BEFORE, AFTER = 24, 8
TAPS, FILTERS, CODES = 5, 16, 128
#: Longer values are learnt in pieces of at most so many characters.
LONGEST = 200
#: Training steps, most batches and least findings in a batch, and about how many findings a task looks at.
STEPS, BATCHES, BATCH, TASK = 400, 100, 2048, 5000
#: Calibration counts the network's sums in bins of this width.
BIN = 0.001
#: Fewer findings than this can't train a network.
FEWEST = 8
#: Alphabets in which secrets are spelt anew.
ALPHABETS = [string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
             string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "_-", "0123456789ABCDEF"]
#: Share of the held-out secrets that must be found.
RECALL = 0.95


def long_runs(text: str) -> list[tuple[int, int]]:
    return [match.span() for match in CANDIDATE.finditer(text)]


def lines_with_values(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the lines in which a long value follows a sign."""
    end = 0
    while sign := SIGN.search(text, end):
        start = max(end, text.rfind("\n", end, sign.start()) + 1)
        end = text.find("\n", sign.end())
        end = len(text) if end < 0 else end
        yield start, end


def rule_spans(text: str, runs: list[tuple[int, int]] | None = None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the rules' findings, leftmost and without overlaps for each kind, in order of start and kind.

    Each rule looks only where it can match: an assignment stays in its line, and the other forms lie within the ``runs`` of :func:`long_runs`."""
    found = []
    runs = long_runs(text) if runs is None else runs
    for kind, (pattern, group, least) in RULES.items():
        for start, end in lines_with_values(text) if kind == "assign" else runs:
            for match in pattern.finditer(text, start, end) if end - start >= least else ():
                if match.end(group) - match.start(group) >= least:
                    found.append((*match.span(), kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def candidates(text: str, taken: list[tuple[int, int, str]], runs: list[tuple[int, int]] | None = None) -> Iterator[tuple[int, int]]:
    """Spans of the ``runs`` of :func:`long_runs` that share no character with those ``taken``, which are in order of their start."""
    at, reach = 0, 0
    for start, end in long_runs(text) if runs is None else runs:
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start:
            yield start, end


def surroundings(text: str, start: int, end: int) -> tuple[str, str, str]:
    return text[max(0, start - BEFORE):start], text[start:end], text[end:end + AFTER]


def is_mixed(value: str) -> int:
    """The kind of a run for its threshold: 1 with digits, 0 without."""
    return int(bool(DIGIT.search(value)))


def as_codes(runs: list[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all runs one after the other, and where the three parts of each start."""
    parts = [part for before, value, after in runs for part in (before.rjust(BEFORE, "\0"), value, after.ljust(AFTER, "\0"))]
    codes = np.frombuffer(("".join(parts) + "\0" * TAPS).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, CODES - 1).astype(np.intp), np.cumsum([0, *map(len, parts)])[:-1]


@dataclass
class SecretNet:
    """``filters[tap, character, filter]``, their ``bias``, the ``weights`` of each filter's strongest response before, in and after a
    run, and ``scale`` and ``shift``, which turn the sum into a probability. ``least`` has the threshold for each kind of run."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    least: list[float] = field(default_factory=lambda: [2.0, 2.0])

    def responses(self, codes: np.ndarray) -> np.ndarray:
        n = len(codes) - TAPS
        out = self.filters[0][codes[:n]]
        for tap in range(1, TAPS):
            out += self.filters[tap][codes[tap:tap + n]]
        return out

    def strongest(self, codes: np.ndarray, starts: np.ndarray, block: int = 1 << 16) -> np.ndarray:
        """Strongest response of each filter in each part, however long the parts are."""
        best = np.full((len(starts), FILTERS), -np.inf, np.float32)
        for at in range(0, len(codes) - TAPS, block):
            first = np.searchsorted(starts, at, "right") - 1
            inside = starts[first:np.searchsorted(starts, min(at + block, len(codes) - TAPS))]
            now = np.maximum.reduceat(self.responses(codes[at:at + block + TAPS]), np.maximum(inside - at, 0))
            best[first:first + len(now)] = np.maximum(best[first:first + len(now)], now)
        return np.maximum(best + self.bias, 0).reshape(-1, 3 * FILTERS)

    def sums(self, runs: list[tuple[str, str, str]]) -> np.ndarray:
        return self.strongest(*as_codes(runs)) @ self.weights if runs else np.zeros(0)

    def probabilities(self, runs: list[tuple[str, str, str]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.sums(runs) + self.shift, -30, 30)))

    def finds(self, runs: list[tuple[str, str, str]]) -> np.ndarray:
        return self.probabilities(runs) >= np.array([self.least[is_mixed(value)] for _, value, _ in runs]).reshape(-1)


def varied(runs: list[tuple[str, str, str]], others: list[tuple[str, str, str]], share: float, made: np.random.Generator) -> list[tuple[str, str, str]]:
    """The runs, of which a ``share`` moves into the surroundings of ``others``, and another gets random characters of a random alphabet and perhaps fewer."""
    out = []
    for (before, value, after), moved, anew in zip(runs, *(made.random((2, len(runs))) < share)):
        if moved and others:
            before, _, after = others[made.integers(len(others))]
        if anew:
            alphabet = ALPHABETS[made.integers(len(ALPHABETS))]
            size = made.integers(min(len(value), 16), len(value) + 1)
            value = "".join(alphabet[i] for i in made.integers(len(alphabet), size=size))
        out.append((before, value, after))
    return out


def slopes(net: SecretNet, runs: list[tuple[str, str, str]], secret: np.ndarray, weight: np.ndarray, block: int = 1024) -> list[np.ndarray]:
    """Slopes of the loss by filters, bias and weights, summed over runs that count by their ``weight``."""
    total = [np.zeros(part.shape) for part in (net.filters, net.bias, net.weights)]
    for first in range(0, len(runs), block):
        codes, starts = as_codes(runs[first:first + block])
        out = net.responses(codes)
        top = np.maximum.reduceat(out, starts)
        part = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(out)]))
        at = np.empty(top.shape, np.intp)  # where each filter's strongest response stands
        for f in range(FILTERS):
            hits = np.flatnonzero(out[:, f] == top[part, f])
            at[:, f] = hits[np.searchsorted(part[hits], np.arange(len(starts)))]
        active = np.maximum(top + net.bias, 0).reshape(-1, 3 * FILTERS)
        off = (1 / (1 + np.exp(-np.clip(active @ net.weights, -30, 30))) - secret[first:first + block]) * weight[first:first + block]
        back = (off[:, None] * net.weights * (active > 0)).reshape(-1, FILTERS)
        for tap in range(TAPS):
            np.add.at(total[0][tap], (codes[at + tap], np.arange(FILTERS)), back)
        total[1] += back.sum(axis=0)
        total[2] += off @ active
    return total


def fit(look: Callable[[SecretNet, int], list[np.ndarray]], steps: int = STEPS, seed: int = 7) -> SecretNet:
    """Train a network by stochastic gradient descent (Adam). ``look`` gives the :func:`slopes` of each step's batch."""
    made = np.random.default_rng(seed)
    net = SecretNet(made.normal(0, 0.1, (TAPS, CODES, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), made.normal(0, 0.1, 3 * FILTERS).astype(np.float32))
    state = [net.filters, net.bias, net.weights]
    mean, spread = ([np.zeros_like(x) for x in state] for _ in range(2))
    for step in range(1, steps + 1):
        for i, now in enumerate(look(net, step)):
            now = now + 1e-4 * state[i]
            mean[i] = 0.9 * mean[i] + 0.1 * now
            spread[i] = 0.99 * spread[i] + 0.01 * now ** 2
            state[i] -= (0.01 * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(spread[i] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return net


def calibrate(net: SecretNet, sums: np.ndarray, mixed: np.ndarray, secret: np.ndarray, count: np.ndarray, recall: float = RECALL) -> SecretNet:
    """Set scale, shift and thresholds from how often each sum occurs among runs that the network wasn't trained on.

    A kind of run with fewer than :data:`FEWEST` secrets gets no threshold: the network finds none of that kind.
    """
    x, state = np.stack([sums, np.ones(len(sums))], axis=1), np.array([1.0, 0.0])
    for _ in range(25):  # logistic regression by Newton's method, held near the start
        p = 1 / (1 + np.exp(-np.clip(x @ state, -30, 30)))
        slope = x.T @ (count * (secret - p)) - 0.1 * (state - [1, 0])
        state = state + np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    net.scale, net.shift = max(float(state[0]), 1e-3), float(state[1])
    for kind in (0, 1):
        known = np.flatnonzero((mixed == kind) & (secret == 1))
        known = known[np.argsort(-sums[known])]
        reached = count[known].cumsum()
        if len(known) and reached[-1] >= 2 * FEWEST:  # each secret counts twice
            least = sums[known[np.searchsorted(reached, math.ceil(recall * reached[-1]))]]
            net.least[kind] = float(1 / (1 + np.exp(-np.clip(net.scale * least + net.shift, -30, 30))))
    return net


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """A span in equal parts of at most :data:`LONGEST` characters."""
    parts = math.ceil((end - start) / LONGEST)
    edges = [start + (end - start) * i // parts for i in range(parts + 1)]
    return list(zip(edges, edges[1:]))


FINDING = "array<struct<before: string, value: string, after: string, secret: boolean>>"


def labelled_findings(text: Column) -> Column:
    """Runs of a text with their surroundings, and whether they are secrets as far as rules can tell.

    Values assigned to a telling name and access keys are; runs that no rule touches are not. Bare hexadecimal strings can be
    either, so they are left out."""
    @F.pandas_udf(FINDING)
    def of(texts):
        def one(text: str) -> list[tuple]:
            runs = long_runs(text)
            spans = rule_spans(text, runs)
            values = [m.span(g) for m, g in ((RULES[k][0].match(text, start), RULES[k][1]) for start, _, k in spans if k != "hex")]
            found = [(surroundings(text, *piece), label) for label, some in ((True, values), (False, candidates(text, spans, runs))) for span in some for piece in pieces(*span)]
            return [{"before": b, "value": v, "after": a, "secret": label} for (b, v, a), label in found]
        return texts.map(one)

    return of(F.coalesce(text.cast("string"), F.lit("")))


def as_runs(rows) -> tuple[list[tuple[str, str, str]], np.ndarray]:
    """Runs in a fixed order, and whether each is a secret."""
    rows = sorted((row["before"], row["value"], row["after"], row["secret"]) for row in rows)
    return [row[:3] for row in rows], np.array([row[3] for row in rows], int)


def fit_batches(found: DataFrame, counts: dict[bool, int], steps: int = STEPS) -> SecretNet:
    """Fit a network to all rows of ``found``, of which each label has so many. Both labels count alike."""
    batches = min(BATCHES, max(1, sum(counts.values()) // BATCH))
    tasks = math.ceil(sum(counts.values()) / batches / TASK)
    context = found.sparkSession.sparkContext
    runs = found.repartition(batches * tasks, "before", "value", "after").rdd.mapPartitions(lambda rows: [as_runs(rows)]).persist(StorageLevel.MEMORY_AND_DISK)
    worth = np.array([batches / 2 / counts[label] for label in (False, True)])

    def look(net: SecretNet, step: int) -> list[np.ndarray]:
        def add_up(some):
            for runs, secret in some:
                made = np.random.default_rng([step, len(runs)])
                plain, secrets = ([run for run, yes in zip(runs, secret) if yes == label] for label in (0, 1))
                label = np.repeat([0, 1], [len(plain), len(secrets)])
                yield slopes(net, plain + varied(secrets, plain, 0.5, made), label, worth[label])

        found = context.runJob(runs, add_up, range(step % batches, runs.getNumPartitions(), batches))
        return [sum(part) for part in zip(*found)]

    net = fit(look, steps)
    runs.unpersist()
    return net


def counted_sums(found: DataFrame, net: SecretNet) -> DataFrame:
    """How often the network gives each sum, in bins, by label and kind of run.

    Each secret counts as found, and once more spelt anew in the surroundings of another run."""
    def run(frames):
        import pandas as pd
        for frame in frames:
            runs, secret = as_runs(frame.to_dict("records"))
            secrets, plain = ([run for run, yes in zip(runs, secret) if yes == label] for label in (1, 0))
            runs = runs + varied(secrets, plain, 1, np.random.default_rng([8, len(runs)]))
            yield pd.DataFrame({"bin": np.floor(net.sums(runs) / BIN).astype(int), "mixed": [is_mixed(value) for _, value, _ in runs], "secret": np.r_[secret, np.ones(len(secrets), int)]})

    return found.select("before", "value", "after", "secret").mapInPandas(run, "bin long, mixed long, secret long").groupBy("bin", "mixed", "secret").count()


def train(docs: DataFrame, text_col: str = "text", recall: float = RECALL, steps: int = STEPS) -> SecretNet | None:
    """Fit a network to the different findings in all documents, and calibrate it on a third of them, chosen by a hash of their value.

    Without enough findings of both labels there is no network.
    """
    found = settled(docs.select(F.inline(labelled_findings(F.col(text_col)))).distinct().withColumn("apart", F.pmod(F.xxhash64("value"), F.lit(3)) == 0))
    counts = {(row["apart"], row["secret"]): row["count"] for row in found.groupBy("apart", "secret").count().collect()}
    if min(counts.get((apart, label), 0) for apart in (True, False) for label in (True, False)) < FEWEST:
        return None
    net = fit_batches(found.where(~F.col("apart")).drop("apart"), {label: counts[False, label] for label in (True, False)}, steps)
    sums = counted_sums(found.where("apart"), net).orderBy("bin", "mixed", "secret").toPandas()
    return calibrate(net, sums["bin"].to_numpy() * BIN, *(sums[name].to_numpy() for name in ("mixed", "secret", "count")), recall)


def find_secrets(text: Column, net: SecretNet | None) -> Column:
    """Array of (start, end, kind) for each text, in order of start and kind, in characters with the end exclusive.

    Null and empty texts have none. Without a network only the rules count. Learned spans never overlap those of rules.
    """
    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def of(texts):
        import pandas as pd
        texts = texts.tolist()
        spans, places, runs, size = [], [], [], 0

        def look() -> None:
            for (i, start, end), yes in zip(places, net.finds(runs)):
                if yes:
                    spans[i].append((start, end, LEARNED))

        for i, text in enumerate(texts):
            long = long_runs(text)
            ruled = rule_spans(text, long)
            spans.append([*ruled])
            for start, end in candidates(text, ruled, long) if net else ():
                places.append((i, start, end))
                runs.append(surroundings(text, start, end))
                size += end - start
                if len(runs) >= 8192 or size > 1 << 20:
                    look()
                    places, runs, size = [], [], 0
        if runs:
            look()
        keys = ("start", "end", "kind")
        return pd.Series([[dict(zip(keys, span)) for span in sorted(some, key=lambda s: (s[0], KINDS.index(s[2])))] for some in spans])

    return of(F.coalesce(text.cast("string"), F.lit("")))
