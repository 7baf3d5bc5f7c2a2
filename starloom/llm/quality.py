"""Quality scores by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics (length, letter
case, symbols, repetition).  Good and bad texts each get a Gaussian whose
covariance is shrunk towards its diagonal; a text's score is the posterior of
"good", from the difference of the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.textbuf import IS_SPACE, LOWER, slices, span_hashes, words

# Byte classes counted per text.
OTHER, UPPER, DIGIT, MARK, SYMBOL, BREAK = range(6)
_KIND = np.zeros(256, np.int64)
_KIND[65:91] = UPPER
_KIND[48:58] = DIGIT
_KIND[[ord(c) for c in ".,;:'\"?()-"]] = MARK
_KIND[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = SYMBOL
_KIND[10] = BREAK
N_FEATURES = 9


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``N_FEATURES`` transformed statistics per text."""
    out = [np.zeros((0, N_FEATURES))]
    for first, end, data, offsets in slices(column):
        n = end - first
        size = np.diff(offsets)
        row = np.repeat(np.arange(n), size)
        kinds = np.bincount(row * 6 + _KIND[data], minlength=n * 6).reshape(n, 6)
        starts, ends, bounds = words(data, offsets)
        count = np.diff(bounds)
        hashes = span_hashes(LOWER[data], starts, ends)
        again = np.zeros(len(hashes) + 1)
        again[1:-1] = hashes[1:] == hashes[:-1]
        again[bounds[:-1]] = 0
        repeats = np.diff(np.concatenate([[0], np.cumsum(again)])[bounds])
        lone = np.zeros(len(starts) + 1)
        lone[:-1] = _KIND[data[starts]] == SYMBOL
        lonely = np.diff(np.concatenate([[0], np.cumsum(lone)])[bounds])
        solid = np.maximum(size - np.bincount(row, IS_SPACE[data], n), 1)
        many = np.maximum(count, 1)
        shares = [kinds[:, UPPER] / solid, kinds[:, DIGIT] / solid, kinds[:, MARK] / many,
                  kinds[:, SYMBOL] / many, repeats / many, lonely / many]
        out.append(np.column_stack([
            np.log1p(count), np.log(solid / many + 1), np.log1p(count / (kinds[:, BREAK] + 1)),
            *(np.log(s + 0.01) for s in shares),
        ]))
    return np.concatenate(out)


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverse Cholesky factors and log weights, bad then good."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def posterior(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        density = [
            o - 0.5 * (((x - m) @ f.T) ** 2).sum(1)
            for m, f, o in zip(self.means, self.factors, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -60, 60)))


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality",
    shrinkage: float = 0.1,
) -> QualityModel:
    """Learn from every text whose ``key`` has a label 0 or 1 in ``labels``.

    The driver gets two short rows of sums, whatever the number of texts.
    Other labels and null keys are left out.  When a class has no
    rows, every text gets the smoothed share of good labels as its score.
    """

    @F.arrow_udf("array<double>")
    def statistics(column: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(text_statistics(column).ravel(), N_FEATURES).cast(pa.list_(pa.float64()))

    known = labels.where(F.col(good).isin(0, 1)).select(F.col(key).alias("_k"), F.col(good).cast("int").alias("good"))
    seen = docs.select(F.col(key).alias("_k"), statistics(F.col(text)).alias("stats"))
    # Sums and cross products are Spark's work, so that a task needs no second Python worker.
    pairs = [(i, j) for i in range(N_FEATURES) for j in range(i, N_FEATURES)]
    at = lambda i: F.get("stats", F.lit(i))
    totals = [F.count("*"), *[F.sum(at(i)) for i in range(N_FEATURES)], *[F.sum(at(i) * at(j)) for i, j in pairs]]
    sums = np.zeros((2, 1 + N_FEATURES + N_FEATURES**2))
    for r in seen.join(known, "_k").groupBy("good").agg(*totals).collect():
        cross = np.zeros((N_FEATURES, N_FEATURES))
        for (i, j), total in zip(pairs, r[2 + N_FEATURES :]):
            cross[i, j] = cross[j, i] = total
        sums[r["good"]] = np.concatenate([r[1 : 2 + N_FEATURES], cross.ravel()])
    n = sums[:, 0]
    if not n.all():
        share = (n[1] + 1) / (n.sum() + 2)
        blank = np.zeros((2, N_FEATURES))
        return QualityModel(blank, np.zeros((2, N_FEATURES, N_FEATURES)), np.log([1 - share, share]))
    means, factors, offsets = [], [], []
    for k in (0, 1):
        mean = sums[k, 1 : 1 + N_FEATURES] / n[k]
        cov = sums[k, 1 + N_FEATURES :].reshape(N_FEATURES, N_FEATURES) / n[k] - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + np.diag(shrinkage * np.diag(cov) + 0.01)
        root = np.linalg.cholesky(cov)
        means.append(mean)
        factors.append(np.linalg.inv(root))
        offsets.append(np.log(n[k] / n.sum()) - np.log(np.diag(root)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(offsets))


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Score from 0 to 1, higher for better texts; null and empty texts are
    scored like any other, from their statistics."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.posterior(text_statistics(column)))

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, unchanged."""
    return docs.where(quality_score(fit_quality(docs, labels), F.col("text")) >= least)
