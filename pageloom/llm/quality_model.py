"""Quality classifier: a regularised quadratic discriminant over statistics of the text.

Each text becomes four transformed statistics. For either label the mean and covariance over labelled
documents are computed in one aggregation; covariances are shrunk towards the identity and factored once
(Cholesky). The score of a text follows from the difference of its two log densities, whose Mahalanobis
distances are plain sums of squares after multiplication with the factors' inverses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageloom.session import ship_package

SYMBOLS = b"#*$%&|<>!@^~=+_{}[]\\/"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
N_STATISTICS = 4


def statistics(text: str | None) -> list[float]:
    """Symbols among the characters of words, capitals among ASCII letters, repeated three-word runs (all as square
    roots of shares) and the logarithm of the mean word length. The constants draw short texts to the middle."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n, chars = len(words), sum(map(len, words))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    capitals = len(data) - len(data.translate(None, CAPITALS))
    letters = len(data) - len(data.translate(None, CAPITALS + CAPITALS.lower()))
    repeated = max(0, n - 2) - len(set(zip(words, words[1:], words[2:])))
    shares = symbols / (chars + 1), capitals / (letters + 20), repeated / (n + 20)
    return [*(x**0.5 for x in shares), float(np.log((chars + 50) / (n + 10)))]


def text_statistics(docs: DataFrame) -> Column:
    """The statistics of the column text as an array; docs only gives the session."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return run("text")


@dataclass(frozen=True)
class QualityModel:
    """Score = logistic(constant + the half difference of squared distances). Each class has rows of [weights, offset]."""

    constant: float
    good: tuple[tuple[float, ...], ...] = ()
    bad: tuple[tuple[float, ...], ...] = ()

    def score(self, stats: Column) -> Column:
        def distance(rows: tuple[tuple[float, ...], ...]) -> Column:
            whole = F.lit(0.0)
            for *weights, offset in rows:
                part = sum((stats[i] * F.lit(w) for i, w in enumerate(weights)), F.lit(offset))
                whole = whole + part * part
            return whole

        log_odds = F.lit(self.constant) + (distance(self.bad) - distance(self.good)) / 2
        return 1 / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), log_odds))))


def fit_quality(labelled: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit on all rows of labelled, which has stats and quality (1 good, 0 bad; other values are ignored).

    Only the sums of each class reach the driver. With fewer than two rows in a class there is nothing to
    tell them apart by; then every text scores the smoothed share of good rows.
    """
    x = [F.col("stats")[i] for i in range(N_STATISTICS)]
    pairs = [(i, j) for i in range(N_STATISTICS) for j in range(i, N_STATISTICS)]
    sums = labelled.where(F.col("quality").isin(0, 1)).groupBy("quality").agg(
        F.count("*"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]
    )
    found = {int(q): (int(n), np.array(rest)) for q, n, *rest in sums.collect()}
    n1, n0 = (found[q][0] if q in found else 0 for q in (1, 0))
    if min(n0, n1) < 2:
        return QualityModel(float(np.log((n1 + 1) / (n0 + 1))))

    def moments(n: int, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean, square = totals[:N_STATISTICS] / n, np.zeros((N_STATISTICS, N_STATISTICS))
        for (i, j), total in zip(pairs, totals[N_STATISTICS:]):
            square[i, j] = square[j, i] = total / n
        return mean, square - np.outer(mean, mean)

    centre, spread = moments(n0 + n1, found[0][1] + found[1][1])
    scale = np.sqrt(np.maximum(np.diag(spread), 1e-12))
    constant, rows = float(np.log(n1 / n0)), {}
    for q, sign in ((1, -1), (0, 1)):
        mean, covariance = moments(*found[q])
        shrunk = (1 - shrinkage) * covariance / np.outer(scale, scale) + shrinkage * np.eye(N_STATISTICS)
        factor = np.linalg.cholesky(shrunk)
        constant += sign * float(np.log(np.diag(factor)).sum())
        weights = np.linalg.inv(factor) / scale
        rows[q] = tuple((*map(float, w), float(-w @ mean)) for w in weights)
    return QualityModel(constant, rows[1], rows[0])


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id; their labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents that aren't held out. Texts stay where they are read; only statistics are joined."""
    known = labels.select("doc_id", "quality").where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    return fit_quality(docs.select("doc_id", text_statistics(docs).alias("stats")).join(known, "doc_id"))


def score_quality(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher for likelier good) and predicted (1 from least on) of every row.

    Null and empty texts get the score of a text without any statistics out of the usual; repeated rows are scored
    alike; other columns are not read.
    """
    scored = docs.select("doc_id", text_statistics(docs).alias("stats"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("stats")).alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int")
    )
