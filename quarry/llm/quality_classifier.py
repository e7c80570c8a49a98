"""Score text quality with an additive model of features and pairs of features.

Each feature is cut into bins, and the model is a table of scores for every feature and for
the most useful pairs. Boosting goes round the tables in turn: each gets a shallow tree over
its bins, fitted to what the model still gets wrong, and the trees add up in the table. A text's
score is one look-up and addition for each table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import map_batches, text_bytes
from quarry.sources.tables import read_table

#: Most labelled rows used to fit; all rows are scored.
SAMPLE_ROWS = 20_000
FEATURES = ("words", "characters a word", "distinct words", "words equal to the last", "lines", "distinct lines",
            "capitals", "digits", "full stops", "exclamation marks", "symbols", "bars", "beyond ascii")
_BINS, _PAIR_BINS, _PAIRS, _ROUNDS, _RATE = 32, 8, 6, 120, 0.15


def text_features(text: bytes) -> list[float]:
    """Numbers that describe a text, in the order of FEATURES; all 0 without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, size = len(words), len(text)
    lines = [x for x in text.split(b"\n") if x.strip()]
    share = lambda chars: float(letters[list(chars)].sum()) / n
    return [float(np.log(n)), size / n, len(set(words)) / n, sum(map(bytes.__eq__, words, words[1:])) / n, len(lines) / n,
            len(set(lines)) / len(lines), letters[65:91].sum() / size, letters[48:58].sum() / size, share(b"."), share(b"!"),
            share(b"#*$%&<>"), share(b"|"), letters[128:].sum() / size]


def _shallow_tree(wrong: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Newton steps of the best cuts of a row of bins into up to ``leaves`` stretches."""
    g, h = np.append(0, np.cumsum(wrong)), np.append(0, np.cumsum(weight))
    worth = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    cuts = [0, len(wrong)]
    for _ in range(leaves - 1):
        gains = [(worth(a, k) + worth(k, b) - worth(a, b), k) for a, b in zip(cuts, cuts[1:]) for k in range(a + 1, b)]
        if not gains or max(gains)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(gains)[1]])
    return np.concatenate([np.full(b - a, (g[b] - g[a]) / (h[b] - h[a] + 1.0)) for a, b in zip(cuts, cuts[1:])])


def _quadrants(wrong: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid of bins into four blocks: its gain and the blocks' steps."""
    corner = lambda x: np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    g, h, n = corner(wrong), corner(weight), len(wrong)
    best = (-1.0, np.zeros_like(wrong))
    for i in range(1, n):
        for j in range(1, n):
            steps, gain = np.empty_like(wrong), 0.0
            for a, b in ((0, i), (i, n)):
                for c, d in ((0, j), (j, n)):
                    s, t = (x[b, d] - x[a, d] - x[b, c] + x[a, c] for x in (g, h))
                    steps[a:b, c:d] = s / (t + 1.0)
                    gain += s * s / (t + 1.0)
            if gain > best[0]:
                best = gain, steps
    return best


class AdditiveModel:
    """Tables of scores for single features and for pairs."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from rows of features and their labels 0 or 1; one label alone gives a constant."""
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        width = x.shape[1]
        self.edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, _BINS + 1)[1:-1])) if len(x) else np.empty(0) for f in range(width)]
        self.tables, self.pairs = np.zeros((width, _BINS)), {}
        bins, score = self._bins(x), np.full(len(x), self.base)
        if len(np.unique(y)) < 2:
            return self

        def errors(score):
            p = 1 / (1 + np.exp(-score))
            return y - p, p * (1 - p)

        for _ in range(_ROUNDS):
            for f in range(width):
                step = _RATE * _shallow_tree(*(np.bincount(bins[:, f], v, _BINS) for v in errors(score)))
                self.tables[f] += step
                score += step[bins[:, f]]
        grid = lambda pair: (bins[:, pair[0]] * _PAIR_BINS // _BINS) * _PAIR_BINS + bins[:, pair[1]] * _PAIR_BINS // _BINS
        split = lambda pair: _quadrants(*(np.bincount(grid(pair), v, _PAIR_BINS**2).reshape(_PAIR_BINS, -1) for v in errors(score)))
        chosen = sorted(combinations(range(width), 2), key=lambda pair: -split(pair)[0])[:_PAIRS]
        self.pairs = {pair: np.zeros(_PAIR_BINS**2) for pair in chosen}
        for _ in range(_ROUNDS // 6):
            for pair in chosen:
                step = _RATE * split(pair)[1].ravel()
                self.pairs[pair] += step
                score += step[grid(pair)]
        return self

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        bins = self._bins(x)
        total = self.base + self.tables[np.arange(x.shape[1]), bins].sum(axis=1)
        for (a, b), table in self.pairs.items():
            total += table[(bins[:, a] * _PAIR_BINS // _BINS) * _PAIR_BINS + bins[:, b] * _PAIR_BINS // _BINS]
        return 1 / (1 + np.exp(-total))


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([text_features(t) for t in text_bytes(batch.column("text"))])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` documents with a ``quality`` label of 0 or 1, chosen by a hash
    of their id. Rows without an id or label are left out."""
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    # A fifth more than wanted by hash; texts are only read for these.
    share = min(1.0, 1.2 * rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < F.lit(int(share * (1 << 32))))
    described = map_batches(docs.select("doc_id", "text").join(chosen, "doc_id"), lambda b: {
        "doc_id": b.column("doc_id"), "quality": b.column("quality").cast(pa.int64()), "x": pa.array(_features(b).tolist(), pa.list_(pa.float64()))},
        "doc_id long, quality long, x array<double>")
    sample = described.orderBy(F.xxhash64("doc_id"), "doc_id", "x", "quality").limit(rows).collect()
    return AdditiveModel().fit(np.array([r["x"] for r in sample]).reshape(-1, len(FEATURES)), np.array([r["quality"] for r in sample], float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, which replaces a column of
    that name. Only the text counts; a null text scores as an empty one."""
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    packed = docs.select(rest, "text")
    scored = packed.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({
        "_row": b.column("_row"), "score": model.score(_features(b))}) for b in batches if b.num_rows),
        packed.select("_row").schema.add("score", "double"))
    return scored.select(*[F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c != "score"], "score")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model fitted on ``labels`` scores at 0.5 or more."""
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_given"), "text")
    return score_quality(given, fit_quality(docs, labels)).where("score >= 0.5").select("_given.*")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents. Every third document by a checksum of its id is held
    out: the model never sees its label."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, root, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
