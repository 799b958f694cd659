"""Text quality by a generalised additive model with pairwise interactions.

Each measure of a text is cut into bins, and boosting learns one table of
contributions per measure: in turns, a shallow tree is fitted to what is still
unexplained over that measure alone and added to its table. The pairs of
measures that explain most of the rest get tables of their own. A score is the
sum of the table entries a text falls in, so every part of it can be read off.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LETTERS = [*range(65, 91), *range(97, 123)]
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-"]

MEASURES = ["log_words", "word_bytes", "capitals", "digits", "marks", "stops", "repeats", "distinct_words",
            "repeated_lines", "words_per_line", "short_words"]


def measures(text: str | None) -> list[float]:
    """The measures of a whole text, in the order of ``MEASURES``; NULL is empty, and an empty text has zeros."""
    data = (text or "").encode()
    words, lines = data.split(), data.splitlines()
    n, size = max(1, len(words)), max(1, len(data))
    count = np.bincount(np.frombuffer(data, "uint8"), minlength=256)
    letters = max(1, int(count[_LETTERS].sum()))
    return [
        np.log1p(len(words)), (len(data) - len(words)) / n, count[65:91].sum() / letters, count[48:58].sum() / size,
        count[_MARKS].sum() / n, (count[44] + count[46]) / n, sum(map(eq, words, words[1:])) / n, len(set(words)) / n,
        1 - len(set(lines)) / max(1, len(lines)), len(words) / max(1, len(lines)), sum(len(w) < 4 for w in words) / n,
    ]


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, least: float) -> np.ndarray:
    """A shallow tree over binned measures: the value of each bin.

    Works on a table of one or two axes. The leaf whose best cut explains most
    is cut again until there are ``leaves``; none gets less than ``least`` weight.
    """
    def value(g, w):
        return g / (w + 1.0)

    def best_cut(box):
        g, w = gradient[box], weight[box]
        whole, best = g.sum() * value(g.sum(), w.sum()), (0.0, None)
        for axis in range(g.ndim):
            other = tuple(a for a in range(g.ndim) if a != axis)
            left, mass = g.sum(axis=other).cumsum()[:-1], w.sum(axis=other).cumsum()[:-1]
            right, rest = g.sum() - left, w.sum() - mass
            gain = np.where((mass >= least) & (rest >= least), left * value(left, mass) + right * value(right, rest) - whole, 0)
            if len(gain) and gain.max() > best[0]:
                at = box[axis].start + int(gain.argmax()) + 1
                best = gain.max(), [tuple(slice(*ends) if a == axis else b for a, b in enumerate(box))
                                    for ends in ((box[axis].start, at), (at, box[axis].stop))]
        return best

    boxes = [tuple(slice(0, n) for n in gradient.shape)]
    cuts = [best_cut(boxes[0])]
    while len(boxes) < leaves and max(c[0] for c in cuts) > 0:
        i = max(range(len(cuts)), key=lambda k: cuts[k][0])
        halves = cuts[i][1]
        boxes[i:i + 1], cuts[i:i + 1] = halves, [best_cut(b) for b in halves]
    out = np.zeros(gradient.shape)
    for box in boxes:
        out[box] = value(gradient[box].sum(), weight[box].sum())
    return out


@dataclass
class AdditiveModel:
    """Bin edges per measure, and tables of contributions to the log odds by measure or pair of measures."""

    edges: list[np.ndarray]
    start: float
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 5,
            rate: float = 0.1, leaves: int = 4) -> AdditiveModel:
        """Fit to measures ``x`` (a row per text) and labels ``y`` (0 or 1). Without rows every score is 0.5."""
        share = (y.sum() + 0.5) / (len(y) + 1)
        cuts = np.linspace(0, 1, bins + 1)[1:-1]
        model = cls([np.unique(np.quantile(c, cuts)) if len(c) else np.array([]) for c in x.T], float(np.log(share / (1 - share))))
        if len(y) == 0:
            return model
        binned = model._bins(x)
        odds = np.full(len(y), model.start)
        least = max(2.0, 0.002 * len(y))

        def step(names: tuple[int, ...]) -> np.ndarray:
            shape = tuple(len(model.edges[n]) + 1 for n in names)
            cell = np.ravel_multi_index([binned[n] for n in names], shape)
            p = 1 / (1 + np.exp(-odds))
            size = int(np.prod(shape))
            gradient = np.bincount(cell, y - p, size).reshape(shape)
            return _tree(gradient, np.bincount(cell, p * (1 - p), size).reshape(shape), leaves, least / 4), cell, gradient

        def boost(groups: list[tuple[int, ...]]) -> None:
            for _ in range(rounds):
                for names in groups:
                    tree, cell, _ = step(names)
                    model.tables[names] = model.tables.get(names, 0) + rate * tree
                    odds[:] += rate * tree.ravel()[cell]

        boost([(i,) for i in range(x.shape[1])])
        gains = {}
        for names in combinations(range(x.shape[1]), 2):
            tree, _, gradient = step(names)
            gains[names] = float((tree * gradient).sum())
        boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
        return model

    def _bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of measures."""
        binned = self._bins(x)
        odds = self.start + sum((table[tuple(binned[n] for n in names)] for names, table in self.tables.items()), np.zeros(len(x)))
        return 1 / (1 + np.exp(-odds))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> AdditiveModel:
    """Learn from ``labels`` (doc_id, quality) of ``docs`` (doc_id, text).

    At most ``sample`` labels are used, those with the smallest id hashes; only
    their texts are measured. Rows with a NULL id or label teach nothing.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measures(text.as_py()) for text in texts], pa.list_(pa.float64()))

    # The chosen labels are bounded by ``sample``.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", measured("text").alias("x"))
    rows = rows.toPandas().sort_values(["doc_id", "quality"])
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(MEASURES))
    return AdditiveModel.fit(x, rows["quality"].to_numpy(float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Score of a whole text from 0 to 1, higher for better ones; NULL and empty texts have one too."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([measures(text.as_py()) for text in texts], float).reshape(-1, len(MEASURES))))

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is in the quarter, by checksum of its id, whose labels only measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def scored_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    Labels of held-out documents are not learned from. ``predicted`` is 1 from
    ``threshold`` on. Nothing but the text counts.
    """
    held_out = is_held_out(F.col("doc_id"))
    model = learn_quality(docs, labels.where(~held_out))
    return (
        docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns.

    Labels of held-out documents are not learned from here either, so they can measure the filter.
    """
    model = learn_quality(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return docs.where(quality_score(model, F.col("text")) >= threshold)
